"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), fitted on a full corpus.

Top-order n-grams are aggregated by shard. Each distinct n-gram then contributes to its context's statistics and adds
one to its suffix, which gives the continuation counts of the next lower order. The result is one table of sorted hash
arrays. An n-gram's entry holds its count and its context statistics: the total count of its successors, and how many
of them occur once, twice and more often. The three discounts of each order are estimated from its counts of counts.

N-grams are partitioned by their last two words, so suffixes can be aggregated locally and one large shuffle serves
all orders. To avoid skew, those ending in a frequent pair are partitioned by their full hash and aggregated in small
follow-up shuffles. Frequent words are dictionary-encoded for the shuffle, and each wave is smaller than the previous
one to leave disk space for the counts already stored.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.llm import corpus
from tabcluster.llm.arrays import (
    IndexedWords,
    extend_hashes,
    segment_sums,
    concat_ranges,
)
from tabcluster.llm.ngram_table import (
    JOB_SETTINGS,
    Counting,
    LookupResult,
    NgramTable,
    SizingConfig,
)
from tabcluster.llm.ngrams import (
    START,
    NUM_WORD_CODES,
    Codebook,
    Entries,
    Tokens,
    start_key,
)
from tabcluster.sources.scratch import session_settings, temporary_folder, materialize

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# N-grams are shuffled with one key per word, which takes more space than a single hash and so needs more waves.
SIZING = SizingConfig(wave_bytes=32 * 2**20, max_waves=5, extra_lookup_waves=3)

# Size of each wave relative to the previous one. About a sixth of a wave's disk usage persists as stored counts.
WAVE_DECAY = 5 / 6

# A word pair is frequent if its hash slot reaches this count in a sample of this size. Neither value affects results.
FREQUENT_PAIR_THRESHOLD = 16
SAMPLE_BYTES = 8 * 2**20
_NUM_SLOTS = 2**20

# A lower-order entry holds its count, its total successor count, and the numbers of successors seen 1, 2 and 3+ times.
_COUNTS_PER_ENTRY = 5

# Sentinel n-gram length for entries that hold counts of counts, keyed by order.
_SUMMARY = 0


@dataclass(frozen=True)
class SmoothingParams:
    """Model parameters stored outside the n-gram table. ``discounts`` has a row per order, for counts 0, 1, 2 and 3+.

    ``openings`` holds the statistics of the empty context and of the contexts of 1, 2, ... start tokens.
    """

    vocabulary: int
    discounts: np.ndarray
    openings: np.ndarray

    def probabilities(
        self, tokens: Tokens, found: Sequence[LookupResult], leave_out: bool
    ) -> np.ndarray:
        """Compute each token's probability, interpolating one order at a time from the uniform distribution."""
        probs = np.full(len(tokens.hashes), 1 / (self.vocabulary + 1))
        lower_order = None
        contributions = (
            _get_token_contributions(tokens, found) if leave_out else [0] * len(found)
        )
        for discounts, start_stats, lookup, contribution in zip(
            self.discounts, self.openings, found, contributions
        ):
            total = start_stats[0]
            backoff_mass = discounts[1:] @ start_stats[1:]
            if lower_order:
                total = tokens.before(lower_order.counts[1][lower_order.places], total)
                backoff_mass = tokens.before(
                    (discounts[1:] @ lower_order.counts[2:])[lower_order.places],
                    backoff_mass,
                )
            counts = np.maximum(lookup.counts[0][lookup.places], contribution)
            discount = discounts.take(counts - contribution, mode="clip")
            total = total - contribution
            backoff_mass = backoff_mass + discount - discounts.take(counts, mode="clip")
            np.divide(
                counts - contribution - discount + backoff_mass * probs,
                total,
                out=probs,
                where=total > 0,
            )
            lower_order = lookup
        return probs


@dataclass(frozen=True)
class KneserNeyModel:
    """A case-sensitive word n-gram model with one end token per document; null text is treated as empty.

    All out-of-vocabulary words share one entry in the uniform distribution. N-grams are identified by 64-bit hashes.
    """

    table: NgramTable
    smoothing: SmoothingParams

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        prune: bool = True,
        sizing: SizingConfig = SIZING,
    ) -> "KneserNeyModel":
        """Fit the model on all of ``docs``, duplicates included. With an empty corpus, every token has probability 1.

        With ``prune``, singleton n-grams of two or more words are not stored, and all their mass goes to the next
        lower order. This stops a training document from scoring well on word sequences that occur only once.
        """
        if order < 2:
            raise ValueError("the order must be 2 or more")
        spark, counting = docs.sparkSession, Counting.of(
            docs.select(corpus.text()), order, sizing
        )
        frequent_slots, codebook = _find_frequent_pairs_and_words(counting)
        counting, derive_entries = replace(counting, codebook=codebook), partial(
            _derive_entries, order, prune, frequent_slots
        )
        with temporary_folder(spark, "counts") as temp_dir, session_settings(
            spark, JOB_SETTINGS
        ):
            wave_dfs = []
            for wave, slots in enumerate(assign_wave_slots(counting.waves)):
                wave_counting = counting.for_one_wave(
                    len(slots) / _NUM_SLOTS, partial(_address, frequent_slots)
                )
                wave_df = wave_counting.derived(
                    wave_counting.sent(partial(_emit_ngram_counts, order, slots)),
                    derive_entries,
                )
                wave_dfs.append(
                    materialize(
                        wave_counting.derived(wave_df, lambda sums: [sums], counting),
                        f"{temp_dir}/{wave}",
                    )
                )
            counts_df = reduce(DataFrame.unionByName, wave_dfs)
            pending_df = counts_df.where("width > 1")
            for _ in range(order - 2):
                pending_df = counting.derived(pending_df, derive_entries)
            entries_df = counts_df.where("width = 1").unionByName(
                materialize(pending_df, f"{temp_dir}/common")
            )
            entries_by_wave = (
                entries_df.where(F.col("shard") % counting.waves == wave)
                for wave in range(counting.waves)
            )
            table, summaries = counting.table(
                entries_by_wave,
                [_COUNTS_PER_ENTRY] * (order - 1) + [1],
                partial(_summarise_shard, order),
            )
        return cls(table, _estimate_smoothing(order, prune, summaries))

    def score(
        self,
        texts_df: DataFrame,
        add_columns: Callable[
            [pa.RecordBatch, IndexedWords], pa.RecordBatch
        ] = lambda block, words: block,
        extra_schema: str = "",
        leave_out: bool = False,
    ) -> DataFrame:
        """Replace ``text`` with ``log_perplexity``, the negative mean log10 probability of its tokens.

        ``texts_df`` must also have ``doc_id``. ``add_columns`` may append columns, declared in ``extra_schema``, to
        each block. For training documents, ``leave_out`` excludes each token's own occurrence (leave-one-out).
        """
        fields = [
            texts_df.drop("text").schema.toDDL(),
            extra_schema,
            "log_perplexity double",
        ]
        schema = ", ".join(filter(None, fields))
        return self.table.look_up(
            texts_df,
            partial(_score_block, self.smoothing, leave_out),
            schema,
            add_columns,
        )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1, 2, 3 and 4."""
    if counts_of_counts.all():
        n1 = counts_of_counts[0]
        n2 = counts_of_counts[1]
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * n1
            / (n1 + 2 * n2)
            * counts_of_counts[1:]
            / counts_of_counts[:-1]
        )
        if (discounts > 0).all():
            return discounts
    return np.array(FALLBACK_DISCOUNTS)


def assign_wave_slots(num_waves: int) -> list[range]:
    """Split the word-pair hash slots into one range per wave. Each slot is in exactly one range, and none is empty."""
    cumulative_sizes = np.cumsum(WAVE_DECAY ** np.arange(num_waves))
    ends = (
        np.rint(cumulative_sizes / cumulative_sizes[-1] * _NUM_SLOTS)
        .astype(int)
        .tolist()
    )
    return [range(start, end) for start, end in pairwise([0, *ends]) if start < end]


def _get_pair_slots(pair_hashes: np.ndarray) -> np.ndarray:
    return pair_hashes.astype(np.int32) & (_NUM_SLOTS - 1)


def _find_frequent_pairs_and_words(counting: Counting) -> tuple[np.ndarray, Codebook]:
    """Return the slots of frequent pairs and a codebook of the most frequent word per code, both bounded in size."""

    def count_words_and_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, pairs = Tokens.of(batch["text"]).grams(2)
            for n, keys in enumerate([words, _get_pair_slots(pairs)], 1):
                keys, counts = np.unique(keys.astype(np.int64), return_counts=True)
                yield pa.record_batch(
                    {"n": np.full(len(keys), n, np.int8), "key": keys, "hits": counts}
                )

    sample_df = counting.texts.sample(
        min(1.0, SAMPLE_BYTES / max(counting.text_bytes, 1)), seed=0
    )
    batch_counts_df = sample_df.mapInArrow(
        count_words_and_pairs, "n tinyint, key bigint, hits bigint"
    )
    counts_df = batch_counts_df.groupBy("n", "key").agg(F.sum("hits").alias("hits"))
    frequent_df = counts_df.where(
        F.col("hits") >= F.when(F.col("n") == 1, 2).otherwise(FREQUENT_PAIR_THRESHOLD)
    )
    slot = F.pmod("key", F.when(F.col("n") == 1, NUM_WORD_CODES).otherwise(_NUM_SLOTS))
    top_per_slot = (
        frequent_df.groupBy("n", slot)
        .agg(F.max_by("key", "hits").alias("key"))
        .toArrow()
    )
    keys = top_per_slot["key"].to_numpy()
    is_word = top_per_slot["n"].to_numpy() == 1
    return keys[~is_word].astype(np.int32), Codebook.of(keys[is_word].astype(np.uint64))


def _ends_with_frequent_pair(common: np.ndarray, grams: Entries) -> np.ndarray:
    return np.isin(
        _get_pair_slots(extend_hashes(*grams.keys[-2:])), common, kind="table"
    )


def _address(common: np.ndarray, grams: Entries) -> np.ndarray:
    hashes = extend_hashes(*grams.keys[-2:])
    is_frequent = _ends_with_frequent_pair(common, grams)
    hashes[is_frequent] = grams.where(is_frequent).hashes()
    return hashes


def _emit_ngram_counts(
    order: int, slots: range, block: pa.RecordBatch, tokens: Tokens
) -> list[Entries]:
    """Emit the top-order n-grams whose last two words hash into ``slots``."""
    words = [tokens.hashes]
    while len(words) < order:
        words.insert(0, tokens.before(words[0], START))
    pair_slots = _get_pair_slots(extend_hashes(*words[-2:]))
    indices = np.flatnonzero((pair_slots >= slots.start) & (pair_slots < slots.stop))
    return [
        Entries(
            order,
            np.stack([hashes[indices] for hashes in words]),
            np.ones((1, len(indices)), bool),
        )
    ]


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _to_lower_order_entries(grams: Entries, offset: int) -> Entries:
    """Convert aggregated n-grams to lower-order entries, placing their counts at ``offset`` and padding with zeros."""
    padding = (offset, _COUNTS_PER_ENTRY - offset - len(grams.counts)), (0, 0)
    return Entries(grams.n, grams.hashes()[None], np.pad(grams.counts, padding))


def _derive_entries(
    order: int, prune: bool, common: np.ndarray, grams: Entries
) -> Iterator[Entries]:
    """Derive table entries and lower-order counts from fully aggregated n-grams that still have one key per word."""
    if len(grams.keys) == 1:
        yield grams
        return
    n, counts = grams.n, grams.counts[0]
    yield Entries(
        _SUMMARY, np.array([[n]], np.uint64), _counts_of_counts(counts)[:, None]
    )
    retained = grams.where(counts > prune)
    yield (
        Entries(n, retained.hashes()[None], retained.counts)
        if n == order
        else _to_lower_order_entries(retained, 0)
    )

    # Only a start token can precede a start token, so suffixes that begin with one keep their raw counts.
    suffixes = Entries(
        n - 1,
        grams.keys[1:],
        np.stack([np.where(grams.keys[1] == START, counts, 1), counts]),
    ).summed()
    is_complete = (
        ~_ends_with_frequent_pair(common, suffixes)
        if n > 2
        else np.zeros(len(suffixes), bool)
    )
    if n == order:
        yield from _compute_top_order_context_stats(
            grams, suffixes.where(~is_complete | (suffixes.counts[1] > prune))
        )
    else:
        context_stats = np.stack([counts, counts == 1, counts == 2, counts > 2])
        yield _to_lower_order_entries(
            Entries(n - 1, grams.keys[:-1], context_stats).summed(), 1
        )

    continuations = Entries(n - 1, suffixes.keys, suffixes.counts[:1])
    if n == 2:
        yield _to_lower_order_entries(continuations, 0)
    else:
        yield continuations.where(~is_complete)
        yield from _derive_entries(
            order, prune, common, continuations.where(is_complete)
        )


def _compute_top_order_context_stats(
    grams: Entries, suffixes: Entries
) -> Iterator[Entries]:
    """Compute top-order context statistics without shuffling a record for each of the many singleton n-grams.

    A context's total successor count equals its count as a suffix. All successors are first assumed to be distinct,
    and repeated n-grams emit corrections. The start-of-text context is never a suffix, so its successors emit their
    full counts. With pruning, a context that occurs once may be omitted, as it then behaves like an unseen one.
    """
    yield _to_lower_order_entries(
        Entries(suffixes.n, suffixes.keys, suffixes.counts[[1, 1]]), 1
    )
    correction_grams = grams.where((grams.counts[0] > 1) | (grams.keys[-2] == START))
    counts = correction_grams.counts[0]
    assumed_counts = np.where(correction_grams.keys[-2] == START, 0, counts)
    corrections = np.stack(
        [
            counts - assumed_counts,
            (counts == 1) - assumed_counts,
            counts == 2,
            counts > 2,
        ]
    )
    yield _to_lower_order_entries(
        Entries(suffixes.n, correction_grams.keys[:-1], corrections).summed(), 1
    )


def _summarise_shard(order: int, sums: Entries) -> np.ndarray:
    """Return a shard's partial sums, flattened: for each order, four counts of counts, then start-context stats."""
    stats = np.zeros((order, 8), np.int64)
    keys = sums.keys[0]
    counts = sums.counts[0]
    if sums.n == _SUMMARY:
        stats[keys.astype(int) - 1, :4] = sums.counts.T
    elif sums.n < order:
        stats[sums.n, 4:] = sums.counts[1:, keys == start_key(sums.n)].sum(axis=1)
    if sums.n == 1:
        stats[0, :4] = _counts_of_counts(counts)
        stats[0, 4:] = counts.sum(), *stats[0, :2], np.count_nonzero(counts > 2)
    return stats.ravel()


def _estimate_smoothing(
    order: int, prune: bool, summaries: dict[int, np.ndarray]
) -> SmoothingParams:
    counts_of_counts, start_stats = np.hsplit(
        sum(summaries.values(), np.zeros(8 * order, np.int64)).reshape(order, 8), 2
    )
    discounts = np.array([[0, *estimate_discounts(row)] for row in counts_of_counts])
    if prune:
        discounts[1:, 1] = 1
    return SmoothingParams(int(start_stats[0, 1:].sum()), discounts, start_stats)


def _get_token_contributions(
    tokens: Tokens, found: Sequence[LookupResult]
) -> list[np.ndarray]:
    """Flag, per order, the tokens that add to their n-gram's count. Lower orders count distinct longer n-grams."""
    contributions = [np.ones(len(tokens.hashes), bool)]
    positions = concat_ranges(0, tokens.lengths)
    for n in range(len(found) - 1, 0, -1):
        is_singleton = (found[n].counts[0] <= 1)[found[n].places]
        at_text_start = positions < n - 1
        contributions.insert(0, contributions[0] & (is_singleton | at_text_start))
    return contributions


def _score_block(
    smoothing: SmoothingParams,
    leave_out: bool,
    docs: pa.Table,
    tokens: Tokens,
    found: Iterator[LookupResult],
) -> pa.Table:
    scores = segment_sums(
        np.log10(smoothing.probabilities(tokens, list(found), leave_out)),
        tokens.lengths,
        np.float64,
    )
    return docs.append_column("log_perplexity", pa.array(-scores / tokens.lengths))
