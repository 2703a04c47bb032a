"""Word shingle sets for a batch of texts, with MinHash signatures (Broder, 1997) and exact intersection sizes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabcluster.functions.geometry import splitmix64_mix
from tabcluster.llm.arrays import (
    extend_hashes,
    hash_words,
    segment_offsets,
    segment_sums,
    sort_hashes,
    concat_ranges,
    split_words,
)

# Number of random permutations in a MinHash signature.
TOKENS = 256

_HASH_MULTIPLIERS = splitmix64_mix(np.arange(1, TOKENS + 1)).astype(np.uint32) | 1

# Number of (set, shingle) matrix entries processed at a time when computing intersections.
_CHUNK_SIZE = 2**22


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes in one flat array, and the size of each set."""

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Shingle ASCII-lowercased texts. A text shorter than a shingle yields one, or none if it has no words."""
        words, lengths = split_words(pc.ascii_lower(texts))
        hashes = hash_words(words)
        counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
        starts = concat_ranges(segment_offsets(lengths), counts)
        text_lengths = np.repeat(lengths, counts)
        shingles = hashes[starts]
        for offset in range(1, shingle_words):
            extended = extend_hashes(
                shingles, hashes.take(starts + offset, mode="clip")
            )
            shingles = np.where(text_lengths > offset, extended, shingles)
        for text_shingles in np.split(shingles, np.cumsum(counts)):
            text_shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[segment_offsets(counts)[counts > 0]] = True
        return cls(shingles[is_first], segment_sums(is_first, counts))

    def digests(self) -> list[bytes | None]:
        """Return a 128-bit digest of each set, or None for an empty set."""
        sets = np.split(self.members, np.cumsum(self.sizes))[:-1]
        return [
            xxhash.xxh3_128_digest(members) if len(members) else None
            for members in sets
        ]

    def tokens(self) -> np.ndarray:
        """Return a 16-bit MinHash value per set and permutation. The match rate estimates Jaccard similarity."""
        min_hashes = np.zeros((TOKENS, len(self.sizes)), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        odd_hashes = (self.members >> np.uint64(32)).astype(np.uint32) | 1
        starts = segment_offsets(self.sizes)[non_empty]
        permuted = np.empty_like(odd_hashes)
        for i, multiplier in enumerate(_HASH_MULTIPLIERS):
            min_hashes[i, non_empty] = np.minimum.reduceat(
                np.multiply(odd_hashes, multiplier, out=permuted), starts
            )
        return np.ascontiguousarray(splitmix64_mix(min_hashes).T, "<u2")

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful.

        Shingles unique to one set never contribute and those common to all sets always do, which leaves few to
        compare among near duplicates. The rest form a binary incidence matrix that is multiplied by its transpose.
        """
        num_sets = len(self.sizes)
        order, is_first = sort_hashes(self.members)
        doc_freqs = np.diff(np.flatnonzero(is_first), append=len(order))
        is_informative = (doc_freqs > 1) & (doc_freqs < num_sets)
        rows = np.repeat(np.arange(num_sets), self.sizes)[
            order[np.repeat(is_informative, doc_freqs)]
        ]
        num_columns = np.count_nonzero(is_informative)
        chunk_width = 1 + _CHUNK_SIZE // num_sets
        columns = np.repeat(np.arange(num_columns), doc_freqs[is_informative])
        intersection_sizes = np.full(
            (num_sets, num_sets), np.count_nonzero(doc_freqs == num_sets)
        )
        for start in range(0, num_columns, chunk_width):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
            incidence = np.zeros(
                (num_sets, min(chunk_width, num_columns - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return intersection_sizes
