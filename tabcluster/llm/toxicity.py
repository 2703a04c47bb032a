"""Score a corpus for toxicity with a subword classifier trained on a bounded sample of labelled texts."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.llm import corpus
from tabcluster.llm.arrays import rebatch_by_text_bytes
from tabcluster.llm.subwords import SubwordClassifier, SubwordSettings
from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import checkpoint

THRESHOLD = 0.5
BATCH_BYTES = 2 * 2**20

# Per-label limits on the training sample. The text that reaches the byte limit is still included.
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 8 * 2**20

_MODEL_SCHEMA = "buckets array<bigint>, embeddings array<double>, output array<double>, bias array<double>"


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> SubwordClassifier:
    """Train a classifier on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    For each label, texts are deduplicated, sampled by hash up to ``sample_rows`` and ``sample_bytes`` without
    truncation, and weighted to restore the class proportions. Null ids and labels are ignored, an id with both labels
    counts as toxic, and null text is treated as empty. With no training examples, nothing is predicted to be toxic.
    """
    valid_labels_df = labels.where(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels_df = valid_labels_df.groupBy(corpus.doc_id()).agg(
        F.max("toxic").cast("int").alias("label")
    )
    hash_col = F.xxhash64(F.lit(settings.seed), corpus.text()).alias("draw")
    sizes_df = docs.select(
        corpus.doc_id(), hash_col, corpus.byte_count(corpus.text()).alias("size")
    )
    examples_df = checkpoint(
        join_lookup(sizes_df, valid_labels_df, ["doc_id"])
        .groupBy("label", "draw", "size")
        .agg(F.min("doc_id"))
    )

    sample = []
    for label, n_examples in examples_df.groupBy("label").count().collect():
        label_sample = (
            examples_df.where(F.col("label") == label).orderBy("draw").take(sample_rows)
        )
        label_sample = label_sample[
            : np.searchsorted(
                np.cumsum([row.size for row in label_sample]), sample_bytes
            )
            + 1
        ]
        sample += [
            (doc_id, text_hash, label, n_examples / len(label_sample))
            for _, text_hash, _, doc_id in label_sample
        ]
    sample_df = create_local_dataframe(
        docs.sparkSession,
        sample,
        "doc_id bigint, draw bigint, label int, weight double",
    )
    texts_df = docs.select(corpus.doc_id(), hash_col, corpus.valid_text()).join(
        F.broadcast(sample_df), ["doc_id", "draw"]
    )
    train_df = texts_df.dropDuplicates(["label", "draw"]).repartition(1)
    for model in train_df.mapInArrow(
        partial(_train_classifier, settings), _MODEL_SCHEMA
    ).collect():
        embeddings = np.reshape(model.embeddings, (-1, settings.dimensions))
        output = np.reshape(model.output, (settings.dimensions, 2))
        return SubwordClassifier(
            settings,
            np.array(model.buckets, np.int64),
            embeddings,
            output,
            np.array(model.bias),
        )
    return SubwordClassifier.fit(
        pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0), settings
    )


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is at least 0.5, else 0.

    The score depends only on the text, which is not truncated. Null and empty texts get the model's baseline score.
    Null ids and duplicate rows are preserved, and existing ``score`` and ``predicted`` columns are overwritten.
    Empty input gives an empty result. No shuffle is required.
    """
    scored_df = corpus.alias_input_columns(
        docs, score=_toxicity_score_column(docs, model)
    )
    scored_df = scored_df.withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
    return corpus.restore_input_columns(scored_df, docs.columns, "score", "predicted")


def drop_toxic(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving all columns unchanged."""
    return docs.where(_toxicity_score_column(docs, model) < THRESHOLD)


def _toxicity_score_column(docs: DataFrame, model: SubwordClassifier) -> Column:
    params_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.buckets, model.embeddings, model.output, model.bias)
    )
    settings = model.settings

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        classifier = SubwordClassifier(settings, *params_broadcast.value)
        batches = rebatch_by_text_bytes([pa.record_batch({"text": texts})], BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [np.zeros(0), *(classifier.predict(batch["text"]) for batch in batches)]
            )
        )

    return predict_toxicity(corpus.valid_text())


def _train_classifier(
    settings: SubwordSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if train_batches := list(batches):
        sample = pa.concat_batches(train_batches).sort_by(
            [("label", "ascending"), ("draw", "ascending")]
        )
        model = SubwordClassifier.fit(
            sample["text"],
            sample["label"].to_numpy(),
            sample["weight"].to_numpy(),
            settings,
        )
        params = model.buckets, model.embeddings, model.output, model.bias
        yield pa.record_batch(
            [[values.ravel()] for values in params],
            ["buckets", "embeddings", "output", "bias"],
        )
