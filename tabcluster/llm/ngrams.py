"""N-gram extraction for a block of texts, and compact serialization for shuffling tokens and counts."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from tabcluster.llm.arrays import (
    IndexedWords,
    extend_hashes,
    from_binary,
    hash_words_in_texts,
    hash_words,
    segment_offsets,
    sort_hashes,
    to_binary,
)

# Start- and end-of-text sentinel tokens. They contain a space, so they cannot match a real word.
START, END = hash_words(pa.array([" start", " end"]))

TOKEN_SCHEMA = "vocabulary binary, common binary, rare binary, lengths binary"
COUNT_SCHEMA = "small binary, large binary"
ENTRY_SCHEMA = f"shard int, n int, width int, codes binary, keys binary, {COUNT_SCHEMA}"

NUM_WORD_CODES = 2**16

_BYTE_LIMIT = 2**8 - 1
_COMMON_LIMIT = 2**16 - 1


def start_key(n: int) -> np.uint64:
    """Return the hash of ``n`` start tokens, used as the context of a text's first word."""
    return reduce(extend_hashes, np.full((n, 1), START))[0]


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts stored as word hashes. Each text ends with ``END``, which is counted in ``lengths``."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts, hash their words and append ``END`` to each text."""
        return cls.closed(*hash_words_in_texts(texts))

    @classmethod
    def closed(cls, hashes: np.ndarray, lengths: np.ndarray) -> "Tokens":
        """Append ``END`` to each sequence of word hashes."""
        return cls(np.insert(hashes, np.cumsum(lengths), END), lengths + 1)

    @classmethod
    def decode(cls, row: pa.RecordBatch | pa.Table) -> "Tokens":
        """Decode the tokens from a row produced by ``encode_words``."""
        ids = from_binary(row["common"], np.uint16).astype(np.int64)
        ids[ids == _COMMON_LIMIT] = np.cumsum(from_binary(row["rare"], np.int32))
        return cls.closed(
            from_binary(row["vocabulary"], np.uint64)[ids],
            from_binary(row["lengths"], np.int64),
        )

    def before(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[segment_offsets(self.lengths)] = fill_value
        return shifted

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
        hashes = self.hashes
        yield hashes
        for n in range(1, order):
            hashes = extend_hashes(self.before(hashes, start_key(n)), self.hashes)
            yield hashes


def encode_words(words: IndexedWords) -> dict[str, list[bytes]]:
    """Encode words as one ``TOKEN_SCHEMA`` row. Ids are reassigned by frequency so that most fit in two bytes."""
    by_frequency = np.argsort(-np.bincount(words.ids), kind="stable")
    ranks = np.empty(len(by_frequency), np.int32)
    ranks[by_frequency] = np.arange(len(ranks))
    ranks = ranks[words.ids]
    fields = {
        "vocabulary": hash_words(words.distinct)[by_frequency],
        "common": np.minimum(ranks, _COMMON_LIMIT).astype(np.uint16),
        "rare": np.diff(ranks[ranks >= _COMMON_LIMIT], prepend=0).astype(np.int32),
        "lengths": words.lengths.astype(np.int64),
    }
    return {name: [values.tobytes()] for name, values in fields.items()}


@dataclass(frozen=True)
class Codebook:
    """Dictionary encoding of common words as the low 16 bits of their hashes. ``words`` maps each code to its hash.

    All other words get code 0 and their full hashes are stored separately, so the encoding is lossless.
    """

    words: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Codebook":
        """Build a codebook from word hashes. If words collide on their low bits, only one gets a code."""
        words = np.zeros(NUM_WORD_CODES, np.uint64)
        words[hashes.astype(np.uint16)] = hashes
        return cls(words)

    def encode(self, hashes: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Encode each segment of words as ``codes``, with the hashes of out-of-vocabulary words in ``keys``."""
        codes = hashes.astype(np.uint16)
        codes *= self.words.take(codes) == hashes
        oov = np.flatnonzero(codes == 0)
        return {
            "codes": to_binary(codes, offsets),
            "keys": to_binary(hashes.take(oov), np.searchsorted(oov, offsets)),
        }

    def decode(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Decode rows into a flat array of word hashes."""
        codes = from_binary(rows["codes"], np.uint16)
        hashes = self.words.take(codes)
        hashes[np.flatnonzero(codes == 0)] = from_binary(rows["keys"], np.uint64)
        return hashes


@dataclass(frozen=True)
class Entries:
    """N-gram counts, one column per n-gram. ``keys`` has either one row of n-gram hashes or n rows of word hashes."""

    n: int
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence["Entries"]) -> "Entries":
        """Concatenate entries that have the same ``n`` and layout."""
        keys, counts = zip(*((part.keys, part.counts) for part in parts))
        return cls(
            parts[0].n, np.concatenate(keys, axis=1), np.concatenate(counts, axis=1)
        )

    def __len__(self) -> int:
        return self.keys.shape[1]

    def hashes(self) -> np.ndarray:
        """Return the hash of each n-gram."""
        return reduce(extend_hashes, self.keys)

    def where(self, mask: np.ndarray) -> "Entries":
        """Filter the entries by a boolean mask."""
        return self.take(np.flatnonzero(mask))

    def take(self, indices: np.ndarray) -> "Entries":
        """Return the entries at the given indices."""
        return Entries(
            self.n, self.keys.take(indices, axis=1), self.counts.take(indices, axis=1)
        )

    def summed(self) -> "Entries":
        """Group by n-gram and sum the counts. The result is sorted by hash."""
        order, is_group_start = sort_hashes(self.hashes())
        ends = np.flatnonzero(np.roll(is_group_start, -1))
        running_totals = np.cumsum(
            self.counts.take(order, axis=1), axis=1, dtype=np.int64
        ).take(ends, axis=1)
        return Entries(
            self.n,
            self.keys.take(order[ends], axis=1),
            np.diff(running_totals, axis=1, prepend=0),
        )

    def encode(
        self,
        shards: int,
        span: int = 1,
        address: "Address | None" = None,
        codebook: Codebook | None = None,
    ) -> pa.RecordBatch:
        """Encode summed entries as ``ENTRY_SCHEMA`` rows, one per non-empty range of ``span`` shards.

        N-grams are sharded by their hash, or by ``address`` if it is given and the keys are stored word by word.
        """
        entries, width = self, len(self.keys)
        if address and width > 1:
            hashes = address(self)
            entry_ranges = get_shard_ids(hashes, shards) // span
            order = np.argsort(
                entry_ranges.astype(np.min_scalar_type(shards // span)), kind="stable"
            )
            entries, hashes = self.take(order), hashes[order]
        else:
            hashes = self.hashes()
        range_ids, offsets = find_shard_boundaries(hashes, shards, span)
        keys = entries.keys.T.ravel()
        if codebook and width > 1:
            key_columns = codebook.encode(keys, offsets * width)
        else:
            key_columns = {
                "codes": pa.nulls(len(range_ids), pa.binary()),
                "keys": to_binary(keys, offsets * width),
            }
        return pa.record_batch(
            {
                "shard": range_ids,
                "n": np.full_like(range_ids, self.n),
                "width": np.full_like(range_ids, width),
                **key_columns,
                **encode_counts(entries.counts.T, offsets),
            }
        )

    @classmethod
    def decode(
        cls, rows: pa.RecordBatch | pa.Table, codebook: Codebook | None = None
    ) -> "Entries":
        """Decode the entries from one or more rows with the same ``n`` and ``width``."""
        width = rows["width"][0].as_py()
        keys = (
            codebook.decode(rows)
            if codebook and width > 1
            else from_binary(rows["keys"], np.uint64)
        )
        keys = keys.reshape(-1, width)
        return cls(
            rows["n"][0].as_py(), keys.T, decode_counts(rows).reshape(len(keys), -1).T
        )


# Maps each entry to the hash used as its shard key.
ShardKeyFn = Callable[[Entries], np.ndarray]


def get_shard_ids(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Assign hashes to equal-width range shards, so sorting by hash also sorts by shard."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int32
    )


def find_shard_boundaries(
    hashes: np.ndarray, shards: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted hashes into ranges of ``span`` shards. Return the non-empty ranges' ids and boundary offsets."""
    range_ids = get_shard_ids(hashes, shards) // span
    starts = np.flatnonzero(np.diff(range_ids, prepend=np.int32(-1)))
    return range_ids[starts], np.append(starts, len(hashes))


def encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode segments of matrix rows as ``COUNT_SCHEMA``: one byte per count, with overflows stored separately."""
    flat = counts.ravel()
    offsets = offsets * counts.shape[1]
    overflow = np.flatnonzero((flat < 0) | (flat >= _BYTE_LIMIT))
    small = flat.astype(np.uint8)
    small[overflow] = _BYTE_LIMIT
    return {
        "small": to_binary(small, offsets),
        "large": to_binary(flat[overflow], np.searchsorted(overflow, offsets)),
    }


def take_counts(
    rows: pa.Table, stride: int, indices: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Gather the counts at ``indices`` in ``encode_counts`` format, without decoding ``rows``. Index -1 gives zeros."""
    small = np.append(from_binary(rows["small"], np.uint8), np.zeros(stride, np.uint8))
    selected = small.reshape(-1, stride).take(indices, axis=0).ravel()
    offsets = offsets * stride
    overflow = np.flatnonzero(selected == _BYTE_LIMIT)
    source_indices = indices[overflow // stride] * stride + overflow % stride
    large = from_binary(rows["large"], np.int64)[
        np.searchsorted(np.flatnonzero(small == _BYTE_LIMIT), source_indices)
    ]
    return {
        "small": to_binary(selected, offsets),
        "large": to_binary(large, np.searchsorted(overflow, offsets)),
    }


def decode_counts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Decode ``COUNT_SCHEMA`` rows into a flat array of counts."""
    small = from_binary(rows["small"], np.uint8)
    counts = small.astype(np.int64)
    counts[small == _BYTE_LIMIT] = from_binary(rows["large"], np.int64)
    return counts
