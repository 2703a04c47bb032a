"""Array helpers for a batch of texts within a task. Ragged data is stored as a flat array plus segment lengths."""

from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabcluster.functions.geometry import splitmix64_mix

# The seed of Spark's xxhash64, so that hashes computed in tasks match those computed in SQL.
HASH_SEED = 42

# 2^64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Words hashed per chunk, chosen so that the working arrays fit in the CPU cache.
_CACHED_WORDS = 2**15

# Masks for the first n bytes of a little-endian integer, for n from 0 to 8.
_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` of ``text`` each. Longer texts are never split."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 64
        while len(sizes):
            num_rows = int(np.searchsorted(np.cumsum(sizes), remaining_bytes)) + 1
            pending.append(batch.slice(0, num_rows))
            remaining_bytes -= int(sizes[:num_rows].sum())
            batch = batch.slice(num_rows)
            sizes = sizes[num_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in the flat array."""
    return np.cumsum(lengths) - lengths


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_offsets(lengths)[non_empty], dtype=dtype
    )
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    indices = np.repeat(starts - segment_offsets(lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened words and each text's word count (0 for null)."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    words = tokens.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    empty_token_rows = (
        np.searchsorted(
            tokens.offsets.to_numpy(), np.flatnonzero(~non_empty), side="right"
        )
        - 1
    )
    lengths = tokens.value_lengths().to_numpy() - np.bincount(
        empty_token_rows, minlength=len(texts)
    )
    return words.filter(non_empty) if len(empty_token_rows) else words, lengths


class IndexedWords(NamedTuple):
    """Dictionary-encoded words: the vocabulary, each word's vocabulary index, and each text's word count."""

    distinct: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def index_words(texts: pa.Array) -> IndexedWords:
    """Split texts into words and dictionary-encode them."""
    words, lengths = split_words(texts)
    encoded = words.dictionary_encode()
    return IndexedWords(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def join_words(words: pa.Array, separator: str = " ") -> bytes:
    """Join the words into one UTF-8 byte string."""
    word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
    return (
        pc.binary_join(word_list, pa.scalar(separator, words.type))[0]
        .as_buffer()
        .to_pybytes()
    )


def hash_bytes(items: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each item."""
    return np.fromiter(map(xxhash.xxh64_intdigest, items, repeat(HASH_SEED)), np.uint64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each word using vectorised operations.

    Each 8-byte block is mixed with the number of bytes remaining in the word, and the block hashes are summed.
    """
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    return _hash_spans(from_binary(words, np.uint8), segment_offsets(sizes), sizes)


def hash_words_in_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Equivalent to ``split_words`` followed by ``hash_words``, without materialising the words."""
    texts = texts.fill_null("")
    data = from_binary(texts, np.uint8)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy())
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[text_ends] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word > continues_word[1:])
    return _hash_spans(data, starts, inclusive_ends - starts + 1), np.diff(
        np.searchsorted(starts, text_ends), prepend=0
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    at_every_byte = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    boundaries = range(_CACHED_WORDS, len(starts), _CACHED_WORDS)
    return np.concatenate(
        list(
            map(
                _hash_span_chunk,
                repeat(at_every_byte),
                np.split(starts, boundaries),
                np.split(sizes, boundaries),
            )
        )
    )


def _hash_span_chunk(
    at_every_byte: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        values = at_every_byte[positions] & _BYTE_MASKS.take(remaining, mode="clip")
        return splitmix64_mix(values + remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    num_extra_blocks = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, num_extra_blocks)
    offsets = concat_ranges(1, num_extra_blocks) << 3
    hashes[long_spans] += segment_sums(
        hash_blocks(starts[span_ids] + offsets, sizes[span_ids] - offsets),
        num_extra_blocks,
        np.uint64,
    )
    return hashes


def extend_hashes(prefixes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each unsigned 64-bit prefix hash with one more item to hash the extended sequence."""
    mixed = prefixes * GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(29)
    mixed += items
    mixed *= GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort unsigned hashes, and a mask of each value's first occurrence in that order.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of its hash.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return order, is_first


def to_binary(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Pack the values into a binary array, with one element per slice between consecutive boundaries."""
    offsets = pa.array(boundaries * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Return the concatenated bytes of a binary or string column as an array of ``dtype``."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    _, offsets, data = combined.buffers()
    if not len(combined) or data is None:
        return np.empty(0, dtype)
    start, end = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data[start:end], dtype)
