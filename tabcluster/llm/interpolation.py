"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of a uniform distribution and the maximum-likelihood estimates of each
order. The weights depend on the frequency of the token's contexts. To learn them, a fraction of the training
documents is held out from the counts, and expectation-maximisation (EM) finds the weights that maximise the held-out
likelihood given the retained counts. The final model uses the full counts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add, mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.batches import to_list_array
from tabcluster.functions.columns import create_local_dataframe
from tabcluster.llm import corpus
from tabcluster.llm.arrays import segment_sums
from tabcluster.llm.ngram_table import Counting, LookupResult, NgramTable, SizingConfig
from tabcluster.llm.ngrams import END, Entries, Tokens

MAX_ORDER = 5

# Context counts are binned into classes: 0, 1, up to 4, up to 16, etc. A bucket encodes all of a token's classes.
COUNT_CLASS_BOUNDS = np.append(0, 4 ** np.arange(23))
NUM_COUNT_CLASSES = len(COUNT_CLASS_BOUNDS) + 1

# Held-out tokens are binned by the ratios between their estimates, on a logarithmic grid spanning this many octaves.
# By default the grid has about 2^GRID_BITS cells, which bounds task memory per bucket regardless of corpus size.
GRID_OCTAVES = 32
GRID_BITS = 21

EM_STEPS = 200
EM_TOLERANCE = 1e-6

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_COMPONENT_SCHEMA = "bucket bigint, values array<double>"
_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


class CorpusTotals(NamedTuple):
    """The token count, vocabulary size and document count of a corpus."""

    tokens: int = 0
    vocabulary: int = 0
    texts: int = 0


@dataclass(frozen=True)
class InterpolatedModel:
    """N-gram counts, plus mixture weights (uniform, then one per order) for each bucket seen in the held-out data.

    Tokens are words with A-Z lower-cased, plus one end token per document; null text is treated as empty. All
    out-of-vocabulary words share one entry in the uniform distribution. N-grams are identified by 64-bit hashes.
    """

    table: NgramTable
    totals: CorpusTotals
    weights: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        folds: int = 10,
        sizing: SizingConfig = SizingConfig(),
        grid_bits: int = GRID_BITS,
        exact_steps: int = 0,
    ) -> "InterpolatedModel":
        """Count n-grams in ``docs``, duplicates included, and fit weights on one of ``folds`` folds, split by id hash.

        EM first runs on held-out estimates quantised to a grid of ``2 ** grid_bits`` cells, which takes one pass. The
        default grid spacing is a quarter octave at order 3 and two octaves at order 5. Up to ``exact_steps`` further
        iterations use the exact estimates, at one pass each, and stop early on convergence.

        With no held-out documents the weights are equal. With an empty corpus, every token has probability 1.
        """
        if not 1 <= order <= min(MAX_ORDER, grid_bits) or folds < 2:
            raise ValueError(
                f"the order must be from 1 to {MAX_ORDER}, with a grid bit for each and two folds or more"
            )
        texts_df = _select_texts(docs).withColumn(
            "deleted", F.pmod(F.hash("doc_id"), F.lit(folds)) == 0
        )
        counting = Counting.of(texts_df, order, sizing, fold_case=True)
        table, summaries = counting.table(
            counting.sent_in_waves(partial(_emit_ngram_counts, order)),
            [2] * order,
            _summarise_shard,
        )
        totals, retained_totals = (
            CorpusTotals(*stats)
            for stats in summaries.get(1, np.zeros(6, int)).reshape(2, 3).tolist()
        )

        held_out_df = texts_df.where("deleted")
        grid_steps = 2 ** min(grid_bits // order, 8)
        count_cells = partial(_count_held_out_cells, retained_totals, grid_steps)
        cells_df = table.look_up(
            held_out_df, count_cells, "bucket bigint, cell bigint, tokens bigint"
        )
        by_bucket = (
            cells_df.groupBy("bucket", "cell")
            .agg(F.sum("tokens").alias("tokens"))
            .groupBy("bucket")
        )
        weights_df = by_bucket.applyInArrow(
            lambda cell_counts: _fit_bucket(order, grid_steps, cell_counts),
            _COMPONENT_SCHEMA,
        )
        weights = {
            bucket: np.array(values) for bucket, values in sorted(weights_df.collect())
        }
        if exact_steps and weights:
            estimates_df = table.look_up(
                held_out_df,
                partial(_compute_held_out_estimates, retained_totals),
                _COMPONENT_SCHEMA,
            )
            weights = _refine_weights(weights, estimates_df, exact_steps)
        return cls(table, totals, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, including null ids and duplicates. Extra input columns are ignored.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the log10
        probability of the text) and ``base_score`` (the same under an additively smoothed unigram baseline).
        Null or empty text is scored as a single end token, long texts are not truncated, and empty input returns no
        rows. Identical texts get identical scores. A bucket with no held-out tokens falls back to the weights of the
        nearest fitted bucket, with ties going to the lower one.
        """
        return self.table.look_up(
            _select_texts(docs),
            partial(_score_block, self.totals, self.weights),
            _SCORE_SCHEMA,
        )


def expectation_maximisation(
    estimates: np.ndarray, tokens: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    """Fit mixture weights to the rows of ``estimates``, weighting each row by its count in ``tokens``.

    Each active component gets a pseudocount of one, so that its weight stays above zero in a sparse bucket.
    """
    weights = active_mask / active_mask.sum()
    for _ in range(EM_STEPS):
        expected_counts = (
            weights * ((tokens / (estimates @ weights)) @ estimates) + active_mask
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(corpus.doc_id(), corpus.text())


def _emit_ngram_counts(
    order: int, block: pa.RecordBatch, tokens: Tokens
) -> Iterator[Entries]:
    """Emit a total count and a held-out count for each n-gram occurrence."""
    is_held_out = np.repeat(
        block["deleted"].to_numpy(zero_copy_only=False), tokens.lengths
    )
    counts = np.stack([np.ones_like(is_held_out), is_held_out])
    return (
        Entries(n, hashes[None], counts)
        for n, hashes in enumerate(tokens.grams(order), 1)
    )


def _total_counts(counts: np.ndarray) -> np.ndarray:
    return counts[0]


def _retained_counts(counts: np.ndarray) -> np.ndarray:
    return counts[0] - counts[1]


def _summarise_shard(sums: Entries) -> np.ndarray:
    count_arrays = _total_counts(sums.counts), _retained_counts(sums.counts)
    return np.ravel(
        [
            (counts.sum(), np.count_nonzero(counts), counts[sums.keys[0] == END].sum())
            for counts in count_arrays
        ]
    )


def _compute_ml_estimates(
    totals: CorpusTotals,
    select_counts: Callable[[np.ndarray], np.ndarray],
    tokens: Tokens,
    found: Iterator[LookupResult],
) -> tuple[LookupResult, list[np.ndarray], np.ndarray]:
    """Return the tokens' unigram counts, maximum-likelihood estimates at each order, and buckets."""
    lookups = (
        LookupResult(select_counts(lookup.counts).astype(np.float64), lookup.places)
        for lookup in found
    )
    unigrams = lower_order = next(lookups)
    counts = unigrams.counts.take(unigrams.places)
    estimates = [counts / max(totals.tokens, 1)]
    buckets = np.zeros(len(counts), np.int64)
    for higher_order in lookups:
        classes = (
            np.searchsorted(COUNT_CLASS_BOUNDS, lower_order.counts)
            .astype(np.int8)
            .take(lower_order.places)
        )
        buckets *= NUM_COUNT_CLASSES
        buckets += tokens.before(
            classes, np.searchsorted(COUNT_CLASS_BOUNDS, totals.texts)
        )
        context_counts = tokens.before(counts, totals.texts)
        counts = higher_order.counts.take(higher_order.places)
        estimates.append(
            np.divide(
                counts,
                np.maximum(context_counts, 1, out=context_counts),
                out=context_counts,
            )
        )
        lower_order = higher_order
    return unigrams, estimates, buckets


def _decode_context_classes(buckets: np.ndarray | int, order: int) -> np.ndarray:
    """Decode buckets into the count classes of contexts of 1 to ``order - 1`` words, along a new last axis."""
    return (
        np.asarray(buckets, np.int64)[..., None]
        // NUM_COUNT_CLASSES ** np.arange(order - 1)[::-1]
        % NUM_COUNT_CLASSES
    )


def _count_held_out_cells(
    totals: CorpusTotals,
    steps: int,
    docs: pa.Table,
    tokens: Tokens,
    found: Iterator[LookupResult],
) -> pa.Table:
    """Count tokens by bucket and grid cell. EM only needs ratios, so estimates are normalised by their maximum."""
    _, estimates, buckets = _compute_ml_estimates(
        totals, _retained_counts, tokens, found
    )
    uniform = 1 / (totals.vocabulary + 1)
    max_estimate = np.maximum(np.maximum.reduce(estimates), uniform)
    cells = np.zeros_like(buckets)
    for estimate in (uniform, *estimates):
        octaves = -np.log2(np.maximum(estimate / max_estimate, 2.0**-GRID_OCTAVES))
        cells = cells * steps + np.rint(octaves * (steps - 1) / GRID_OCTAVES).astype(
            np.int64
        )
    grouped = pa.table({"bucket": buckets, "cell": cells}).group_by(
        ["bucket", "cell"], use_threads=False
    )
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "tokens"}
    )


def _fit_bucket(order: int, steps: int, cell_counts: pa.Table) -> pa.Table:
    cell_counts = cell_counts.sort_by("cell")
    bucket = cell_counts["bucket"][0].as_py()
    octaves = (
        np.stack(
            np.unravel_index(cell_counts["cell"].to_numpy(), [steps] * (order + 1)), 1
        )
        * GRID_OCTAVES
        / (steps - 1)
    )
    active_mask = np.append([True, True], _decode_context_classes(bucket, order) > 0)
    weights = expectation_maximisation(
        2.0**-octaves, cell_counts["tokens"].to_numpy(), active_mask
    )
    return pa.table({"bucket": [bucket], "values": [weights]})


def _compute_held_out_estimates(
    totals: CorpusTotals, docs: pa.Table, tokens: Tokens, found: Iterator[LookupResult]
) -> pa.Table:
    _, estimates, buckets = _compute_ml_estimates(
        totals, _retained_counts, tokens, found
    )
    uniform = np.full(len(buckets), 1 / (totals.vocabulary + 1))
    values = pa.array(np.column_stack([uniform, *estimates]).ravel())
    return pa.table(
        {
            "bucket": buckets,
            "values": to_list_array(np.full(len(buckets), len(estimates) + 1), values),
        }
    )


def _refine_weights(
    weights: dict[int, np.ndarray], estimates_df: DataFrame, steps: int
) -> dict[int, np.ndarray]:
    """Run up to ``steps`` EM iterations for all buckets at once, each as a single aggregation over the tokens."""
    for _ in range(steps):
        rows = [(bucket, values.tolist()) for bucket, values in weights.items()]
        weights_df = F.broadcast(
            create_local_dataframe(
                estimates_df.sparkSession, rows, "bucket bigint, weights array<double>"
            )
        )
        weighted_df = estimates_df.join(weights_df, "bucket").withColumn(
            "parts", F.zip_with("values", "weights", mul)
        )
        components_df = weighted_df.select(
            "bucket",
            F.aggregate("parts", F.lit(0.0), add).alias("whole"),
            F.posexplode("parts"),
        )
        expected_counts = {
            bucket: (values > 0).astype(np.float64)
            for bucket, values in weights.items()
        }
        for bucket, component, count in (
            components_df.groupBy("bucket", "pos")
            .agg(F.expr("sum(col / whole)"))
            .collect()
        ):
            expected_counts[bucket][component] += count
        weights, prev_weights = {
            bucket: counts / counts.sum() for bucket, counts in expected_counts.items()
        }, weights
        if all(
            np.abs(weights[bucket] - prev_weights[bucket]).max() < EM_TOLERANCE
            for bucket in weights
        ):
            break
    return weights


def _get_bucket_weights(
    bucket: int, order: int, totals: CorpusTotals, fitted: dict[int, np.ndarray]
) -> np.ndarray:
    """Return the nearest fitted bucket's weights, renormalised after zeroing orders with an unseen context."""
    classes = _decode_context_classes(bucket, order)
    weights = np.ones(order + 1)
    if fitted:
        weights = fitted[
            list(fitted)[
                np.abs(_decode_context_classes(list(fitted), order) - classes)
                .sum(axis=1)
                .argmin()
            ]
        ]
    weights = weights * np.append([True, totals.tokens > 0], classes > 0)
    return weights / weights.sum()


def _score_block(
    totals: CorpusTotals,
    fitted: dict[int, np.ndarray],
    docs: pa.Table,
    tokens: Tokens,
    found: Iterator[LookupResult],
) -> pa.Table:
    unigrams, estimates, buckets = _compute_ml_estimates(
        totals, _total_counts, tokens, found
    )
    weights = np.zeros((len(estimates) + 1, buckets.max() + 1))
    for bucket in np.flatnonzero(np.bincount(buckets)):
        weights[:, bucket] = _get_bucket_weights(bucket, len(estimates), totals, fitted)
    probs = weights[0][buckets] / (totals.vocabulary + 1)
    for weight, estimate in zip(weights[1:], estimates):
        probs += weight[buckets] * estimate
    baseline_probs = (unigrams.counts + BASE_SMOOTHING) / (
        totals.tokens + BASE_SMOOTHING * (totals.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": tokens.lengths,
            "n_known": segment_sums(estimates[0] > 0, tokens.lengths),
            "train_tokens": np.full(docs.num_rows, totals.tokens),
            "base_score": segment_sums(
                np.log10(baseline_probs).take(unigrams.places),
                tokens.lengths,
                np.float64,
            ),
            "score": segment_sums(np.log10(probs), tokens.lengths, np.float64),
        }
    )
