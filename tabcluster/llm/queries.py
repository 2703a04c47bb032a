"""Entry points that take ``(spark, data_dir)`` and run each corpus operator on full tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.llm.curriculum import mix_sources
from tabcluster.llm.interpolation import InterpolatedModel
from tabcluster.llm.line_chunks import remove_repeated_chunks
from tabcluster.llm.mask_search import rank_documents
from tabcluster.llm.minhash import cluster_near_duplicates
from tabcluster.llm.packing import PackingRules, pack_contexts
from tabcluster.llm.path_trees import PathForest
from tabcluster.llm.quality import evaluate_quality
from tabcluster.llm.sharding import shard_documents
from tabcluster.llm.simhash import near_duplicate_classes
from tabcluster.llm.subwords import SubwordClassifier
from tabcluster.llm.token_shards import write_token_shards
from tabcluster.llm.tokenizer import BytePairTokenizer
from tabcluster.llm.top_products import quantize, top_inner_products
from tabcluster.llm.toxicity import fit_toxicity, score_toxicity
from tabcluster.operators.ranks import number_rows
from tabcluster.sources.scratch import new_scratch_path

# One in this many documents is held out from training to evaluate each model.
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
NUM_SHARDS = 40
TOP_K = 20
QUERY_STRIDE = 20
TOP_DOCUMENTS = 10
NEAR_DUPLICATE_FOREST = PathForest(percent=85)
PACKING_RULES = PackingRules(capacity=2048, max_sources=4)

# Weights at the start, middle and end of training: decreasing, peaking midway, increasing. They average 3, 1 and 2.
SCHEDULES = ([4.5, 3.0, 1.5], [0.5, 1.5, 0.5], [1.0, 1.5, 4.0])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the held-out fold. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the toxicity classifier on the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(TOXICITY_FOLDS))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_source_schedules(docs: DataFrame) -> DataFrame:
    """Assign the three schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = number_rows(
        docs.select(F.col("source").cast("string")).distinct(),
        [F.asc_nulls_last("source")],
        "turn",
    )
    weights = F.get(
        F.array(*map(F.lit, SCHEDULES)), (F.col("turn") % len(SCHEDULES)).cast("int")
    )
    return sources.select("source", weights.alias("weights"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an interpolated trigram model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = InterpolatedModel.fit(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its first position in the mix."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, build_source_schedules(docs), keep_unused=True)
    first_epoch = mix.where("epoch IS NULL OR epoch = 0").withColumnRenamed(
        "position", "first_position"
    )
    return first_epoch.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 byte-balanced shards, with a checksum of its text after the shuffle."""
    return shard_documents(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to shared storage as shuffled sequences of 2,048 token ids, and list the sequences."""
    tokenizer = BytePairTokenizer.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return write_token_shards(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        tokenizer,
    )


def packed_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-word contexts, each with at most four sources and no duplicate texts."""
    return pack_contexts(read_table(spark, data_dir, "documents"), PACKING_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the multi-line chunks that occur earlier in the corpus."""
    cleaned = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_chunks", "removed_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, return the top 20 other embeddings by inner product after quantisation."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, TOP_K
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's heuristic quality metrics, its perplexity, and whether it passes both filters."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item, to identify possible contamination."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return rank_documents(docs, items, TOP_DOCUMENTS)


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 85% of their five-word shingles, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_FOREST
    )
