"""Five-stage pipeline that turns raw documents into packed training contexts.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. ``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables.

Edge cases are handled as documented by each operator. Null and empty texts pass the first two stages, form a single
near-duplicate group, and are excluded from source mixing. The third stage removes duplicate rows, breaking ties by
lowest id. Null ids and sources are preserved, long texts are processed in full, and empty input produces empty
output. Extra columns, regardless of name, pass through the first four stages and are ignored by the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.llm.corpus import storage_order
from tabcluster.llm.curriculum import select_mixed_documents
from tabcluster.llm.line_chunks import drop_repeated_chunks_and_stubs
from tabcluster.llm.packing import pack_contexts
from tabcluster.llm.queries import (
    PACKING_RULES,
    read_table,
    build_source_schedules,
    train_toxicity_model,
)
from tabcluster.llm.simhash import drop_near_duplicates
from tabcluster.llm.toxicity import drop_toxic
from tabcluster.sources.scratch import temporary_folder, materialize

# After its shared chunks are removed, a near duplicate no longer resembles the original and would survive SimHash.
# Documents that retain at most 20% of their words (at least 80% duplicated) are therefore dropped during line dedup.
STUB_RATIO_THRESHOLD = 0.2


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and drop documents with too little text remaining."""
    deduped = drop_repeated_chunks_and_stubs(docs, stub_share=STUB_RATIO_THRESHOLD)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (SimHash, four-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, in training order. Repeated documents keep their id."""
    return select_mixed_documents(docs, build_source_schedules(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack texts into 2,048-word contexts with no repeats within a context. ``bin_id`` follows storage order."""
    return pack_contexts(docs, PACKING_RULES, position=storage_order())


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Only the final contexts are retained. They include their texts, and training reads them by ascending ``bin_id``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with temporary_folder(spark, "pipeline") as temp_dir:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        return materialize(last_stage(spark, docs, sf_dir))
