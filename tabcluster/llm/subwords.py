"""A bag-of-subwords text classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each word and its character n-grams are hashed into buckets, each with an embedding. A text is represented by the
average of those embeddings and classified with a linear softmax. An out-of-vocabulary misspelling shares most of
its n-grams with the correct word, so it gets a similar representation.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabcluster.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    hash_words,
    index_words,
    concat_ranges,
)

# Pseudocounts for labels 0 and 1, so that a model with no training examples favours label 0.
PRIOR_COUNTS = (0.9, 0.1)

_MARGIN_WEIGHTS = np.array([-1.0, 1.0])

# Size of the boolean prefilter, indexed by a bucket's low bits, that rejects most subwords before the exact lookup.
_FILTER_SIZE = 2**20


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters."""

    shortest: int = 3
    longest: int = 5
    # Only buckets with an embedding are stored, so the hash space can be large enough to avoid collisions.
    bucket_bits: int = 48
    dimensions: int = 8
    # Every text is padded with this many zero-embedding subwords. They act as a prior: without them, a single
    # chance n-gram match could determine the class of a two-word text.
    end_subwords: int = 150
    steps: int = 100
    learning_rate: float = 0.04
    weight_decay: float = 1e-3
    # A bucket's embedding stays zero unless its label distribution is this many standard deviations from chance, or
    # it is among the ``min_buckets`` most informative. This prevents overfitting to rare subwords.
    evidence: float = 4.5
    min_buckets: int = 100
    seed: int = 42


@dataclass(frozen=True)
class Bags:
    """Bags of subwords as two sparse matrices: the weight of each word in each text, and the buckets of each word."""

    texts: int
    words: int
    text_of_use: np.ndarray
    word_of_use: np.ndarray
    shares: np.ndarray
    word_of_subword: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: SubwordSettings) -> "Bags":
        """Build bags from words that are lowercased and trimmed of punctuation. Each distinct word is split once."""
        raw_words = index_words(texts)
        normalized = pc.ascii_trim(
            pc.utf8_lower(raw_words.distinct), string.punctuation
        ).dictionary_encode()
        text_keys = np.repeat(np.arange(len(texts)) << 32, raw_words.lengths)
        pair_keys, counts = np.unique(
            text_keys | normalized.indices.to_numpy()[raw_words.ids], return_counts=True
        )
        text_ids = pair_keys >> 32
        word_ids = pair_keys & (2**32 - 1)
        subword_word_ids, buckets = subword_buckets(normalized.dictionary, settings)
        bag_sizes = np.bincount(
            text_ids, counts * np.bincount(subword_word_ids)[word_ids], len(texts)
        )
        weights = counts / (bag_sizes + settings.end_subwords)[text_ids]
        return cls(
            len(texts),
            len(normalized.dictionary),
            text_ids,
            word_ids,
            weights,
            subword_word_ids,
            buckets,
        )

    def average(self, per_bucket: np.ndarray) -> np.ndarray:
        """Average per-bucket values over each text's subwords. Texts with no subwords get 0."""
        per_word = np.bincount(
            self.word_of_subword, per_bucket[self.buckets], self.words
        )
        return np.bincount(
            self.text_of_use, self.shares * per_word[self.word_of_use], self.texts
        )

    def spread(self, per_text: np.ndarray, num_buckets: int) -> np.ndarray:
        """Apply the transpose of ``average``, propagating each text's value back to its buckets."""
        per_word = np.bincount(
            self.word_of_use, self.shares * per_text[self.text_of_use], self.words
        )
        return np.bincount(self.buckets, per_word[self.word_of_subword], num_buckets)

    def restricted(self, selected_buckets: np.ndarray) -> "Bags":
        """Filter the bags to the sorted ``selected_buckets``, reindexed by position. Weights are not renormalised."""
        prefilter = np.zeros(_FILTER_SIZE, bool)
        prefilter[selected_buckets & (_FILTER_SIZE - 1)] = True
        subwords = np.flatnonzero(prefilter[self.buckets & (_FILTER_SIZE - 1)])
        subwords = subwords[np.isin(self.buckets[subwords], selected_buckets)]
        has_subwords = (
            np.bincount(self.word_of_subword[subwords], minlength=self.words)[
                self.word_of_use
            ]
            > 0
        )
        entries = (
            self.text_of_use[has_subwords],
            self.word_of_use[has_subwords],
            self.shares[has_subwords],
        )
        bucket_indices = np.searchsorted(selected_buckets, self.buckets[subwords])
        return Bags(
            self.texts,
            self.words,
            *entries,
            self.word_of_subword[subwords],
            bucket_indices
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax classifier for labels 0 and 1 that stores only the ``buckets`` with non-zero embeddings."""

    settings: SubwordSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        weights: np.ndarray,
        settings: SubwordSettings = SubwordSettings(),
    ) -> "SubwordClassifier":
        """Jointly train the embeddings and softmax layer on weighted texts.

        Unless both labels are present, the model predicts the smoothed frequency of label 1 for every text.
        """
        output = np.random.default_rng(settings.seed).normal(
            0, 0.1, (settings.dimensions, 2)
        )
        bias = np.log(np.bincount(labels, weights, 2) + PRIOR_COUNTS)
        bags = Bags.of(texts, settings)
        buckets = _select_informative_buckets(bags, labels, settings)
        embeddings = np.zeros((len(buckets), settings.dimensions))
        if len(buckets):
            _optimize_with_adam(
                bags.restricted(buckets),
                labels,
                weights / weights.sum(),
                [embeddings, output, bias],
                settings,
            )
        return cls(settings, buckets, embeddings, output, bias)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Nulls and texts with no words use only the bias.

        A two-class softmax depends only on the margin, so embeddings are projected before averaging.
        """
        bags = Bags.of(texts, self.settings).restricted(self.buckets)
        return _sigmoid(
            bags.average(self.embeddings @ self.output @ _MARGIN_WEIGHTS)
            + self.bias @ _MARGIN_WEIGHTS
        )


def subword_buckets(
    words: pa.Array, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word ids and hash buckets for each whole word and the n-grams of ``<word>``."""
    delimited = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        from_binary(delimited, np.uint8).tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(delimited).to_numpy().astype(np.int64)
    char_word_ids = np.repeat(np.arange(len(words)), lengths)
    remaining_chars = -concat_ranges(-lengths, lengths)
    shift = np.uint64(64 - settings.bucket_bits)
    word_ids = [np.arange(len(words))]
    buckets = [hash_words(delimited) >> shift]
    rolling_hashes = np.zeros(len(code_points), np.uint64)
    for n in range(1, settings.longest + 1):
        rolling_hashes = (rolling_hashes + np.roll(code_points, 1 - n)) * GOLDEN_GAMMA
        if n >= settings.shortest:
            in_bounds = remaining_chars >= n
            word_ids.append(char_word_ids[in_bounds])
            buckets.append(rolling_hashes[in_bounds] >> shift)
    return np.concatenate(word_ids), np.concatenate(buckets).view(np.int64)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _select_informative_buckets(
    bags: Bags, labels: np.ndarray, settings: SubwordSettings
) -> np.ndarray:
    """Select buckets with a likelihood-ratio test (G-test) on their words' document frequencies per label."""
    encoded = pa.array(bags.buckets).dictionary_encode()
    buckets = encoded.dictionary.to_numpy()
    unweighted_bags = replace(
        bags, shares=np.ones(len(bags.shares)), buckets=encoded.indices.to_numpy()
    )
    observed = np.stack(
        [unweighted_bags.spread(labels == label, len(buckets)) for label in (0, 1)]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    g_statistic = 2 * (
        observed
        * np.log(
            np.divide(
                observed, expected, out=np.ones(observed.shape), where=observed > 0
            )
        )
    ).sum(axis=0)
    threshold = np.sort(g_statistic)[::-1][: settings.min_buckets].min(
        initial=settings.evidence**2
    )
    return np.sort(buckets[g_statistic >= max(threshold, 1e-6)])


def _optimize_with_adam(
    bags: Bags,
    labels: np.ndarray,
    weights: np.ndarray,
    parameters: list[np.ndarray],
    settings: SubwordSettings,
) -> None:
    """Minimise cross-entropy with full-batch Adam and linear learning rate decay, updating ``parameters`` in place.

    Each subword has a tiny weight within a text, so embeddings are scaled by the inverse of their bucket's typical
    weight during training.
    """
    embeddings, output, bias = parameters
    mean_squares = replace(bags, shares=bags.shares**2).spread(weights, len(embeddings))
    magnitudes = np.sqrt(mean_squares + bags.spread(weights, len(embeddings)) ** 2)
    scales = 1 / np.maximum(magnitudes, np.median(magnitudes))
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, settings.steps + 1):
        direction = output @ _MARGIN_WEIGHTS
        errors = weights * (
            _sigmoid(
                bags.average(scales * (embeddings @ direction)) + bias @ _MARGIN_WEIGHTS
            )
            - labels
        )
        bucket_gradients = scales * bags.spread(errors, len(embeddings))
        gradients = (
            np.outer(bucket_gradients, direction) + settings.weight_decay * embeddings,
            np.outer(bucket_gradients @ embeddings, _MARGIN_WEIGHTS)
            + settings.weight_decay * output,
            errors.sum() * _MARGIN_WEIGHTS,
        )
        lr = settings.learning_rate * (1 - step / (settings.steps + 1))
        for param, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    embeddings *= scales[:, None]
