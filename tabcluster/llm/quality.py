"""Quality filtering based on heuristic text metrics and a per-language perplexity band.

Text far above its language's typical perplexity is gibberish, markup or another language. Text far below it is
boilerplate or repetitive. The bands are derived from the median and upper quartile of log perplexity, so they
reject outliers rather than a fixed fraction: almost nothing is dropped from a clean corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.llm import corpus
from tabcluster.llm.arrays import IndexedWords, extend_hashes, segment_sums, sort_hashes
from tabcluster.llm.kneser_ney import KneserNeyModel
from tabcluster.operators.joins import join_lookup

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Quartiles are computed from an exact histogram of log10 perplexity with a bin width of 0.001.
STEPS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the heuristic metrics and parameters for the perplexity bands."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # Upper bound of the band, in spreads above the median log10 perplexity (spread = upper quartile - median).
    upper_reach: float = 4.0
    # Floor for the spread, so that mild variation is not rejected in a very uniform language.
    min_spread: float = 0.1
    # The lower bound is the median perplexity to this power. It is lenient, as duplicates make good text predictable.
    lower_power: float = 0.25


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the quality metrics and a ``kept`` flag for each row of ``docs``.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the
    non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words in five-word windows that occur
    more than once. Texts that are too short or too repetitive are flagged ``base_failed``. The rest determine the
    band for their ``lang``, and are kept if ``perplexity`` is between ``min_perplexity`` and ``max_perplexity``,
    inclusive. If no model is given, one is fitted on ``docs`` and tokens are scored leave-one-out. Duplicated texts
    are still predictable and may fall below their band, so deduplicate first to retain one copy.

    Null text is treated as empty and fails as too short. A null language forms its own group, and a language whose
    texts all fail has a null band. Null ids are preserved, duplicate rows each count, and other columns are ignored.
    Long texts are not truncated. Empty input produces an empty result.
    """
    texts = docs.select(
        corpus.doc_id(), F.col("lang").cast("string").alias("lang"), corpus.text()
    )
    metrics_schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    scored = (model or KneserNeyModel.fit(texts)).score(
        texts, _with_metrics, metrics_schema, leave_out=model is None
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    scored = scored.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )
    with_bands = join_lookup(
        scored,
        compute_perplexity_bands(scored.where("NOT base_failed"), rules),
        ["lang"],
        "left",
    )
    return with_bands.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (
            ~F.col("base_failed")
            & F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
        ).alias("kept"),
        "lang",
        F.pow(10, "log_perplexity").alias("perplexity"),
        F.pow(10, "lowest").alias("min_perplexity"),
        F.pow(10, "highest").alias("max_perplexity"),
    )


def compute_perplexity_bands(
    scored: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` acceptable ``log_perplexity`` for each ``lang``.

    Documents are aggregated into a histogram first, so each language has a few thousand rows regardless of its size.
    """
    histogram = scored.groupBy(
        "lang", F.floor(F.col("log_perplexity") * STEPS_PER_DECADE).alias("step")
    ).count()
    window = Window.partitionBy("lang")
    cdf = histogram.withColumn(
        "share",
        F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window),
    )
    median, q3 = (
        F.min(F.when(F.col("share") >= q, F.col("step"))) / STEPS_PER_DECADE
        for q in (0.5, 0.75)
    )
    lower_bound = rules.lower_power * median
    upper_bound = median + rules.upper_reach * F.greatest(
        q3 - median, F.lit(rules.min_spread)
    )
    return cdf.groupBy("lang").agg(
        lower_bound.alias("lowest"), upper_bound.alias("highest")
    )


def compute_text_metrics(texts: pa.Array, words: IndexedWords) -> dict[str, np.ndarray]:
    """Compute the heuristic metrics for each text, keyed by column name."""
    n_chars = pc.utf8_length(words.distinct)
    n_symbols = pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
    sums = (
        segment_sums(per_word.to_numpy()[words.ids], words.lengths)
        for per_word in (n_chars, n_symbols)
    )
    return dict(
        zip(
            METRIC_COLUMNS,
            (
                words.lengths,
                *sums,
                _count_duplicate_lines(texts),
                _count_repeated_words(words),
            ),
            strict=True,
        )
    )


def _with_metrics(block: pa.RecordBatch, words: IndexedWords) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(block.column_names, block.columns))
        | compute_text_metrics(block["text"], words)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    has_word = pc.match_substring_regex(lines.dictionary, corpus.WORD).to_numpy(
        zero_copy_only=False
    )[line_ids]
    sorted_keys = np.sort(
        (pc.list_parent_indices(lines_per_text).to_numpy() << 32 | line_ids)[has_word]
    )
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: IndexedWords) -> np.ndarray:
    text_ids = np.repeat(np.arange(len(words.lengths), dtype=np.uint64), words.lengths)
    num_windows = max(len(text_ids) - REPEAT_WINDOW + 1, 0)
    word_ids = words.ids.astype(np.uint64)
    hashes = text_ids[:num_windows]
    for offset in range(REPEAT_WINDOW):
        hashes = extend_hashes(hashes, word_ids[offset : offset + num_windows])
    starts = np.flatnonzero(text_ids[:num_windows] == text_ids[REPEAT_WINDOW - 1 :])
    order, is_first = sort_hashes(hashes[starts])
    repeated_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    is_repeated = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.lengths)
