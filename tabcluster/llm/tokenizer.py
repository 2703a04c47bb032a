"""Batched byte-level BPE tokenization with a pretrained vocabulary."""

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tabcluster.llm.arrays import from_binary, segment_offsets, concat_ranges, to_binary

# The pre-tokenization regex that byte-level BPE uses to split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"""

# Excludes the four separator characters that Python treats as whitespace but Unicode doesn't.
_LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{64,}")


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokenizer whose merge ranks are its token ids. The id after the highest rank is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "BytePairTokenizer":
        """Load a local rank file with one Base64 token and its id per line. Executors don't need the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_token(self) -> int:
        """The end-of-text token id, also used to pad the last sequence."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_token < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken encoding for single texts. It has no special tokens, so input text can't inject one."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def batch_encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts to flat token ids and per-text counts, both including end tokens."""
        token_bytes = np.zeros(self.end_token, np.int64)
        token_bytes[list(self.ranks.values())] = list(map(len, self.ranks))
        merge = partial(_bpe_encode_words, self.encoding(), token_bytes)
        return partial(_encode_texts, merge, self.end_token, self.dtype)


def _non_whitespace_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that end a one- or two-byte character known not to be whitespace."""
    mask = (data > 0x20) & (data < 0x7F)
    mask[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    return mask


def _encode_texts(
    merge: Callable, end: int, dtype: np.dtype, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of texts, deduplicating words first because BPE merging is the bottleneck.

    ``SPLIT_PATTERN`` always splits before a space that follows non-whitespace, so pre-splitting there is safe.
    """
    texts = texts.fill_null("")
    data = from_binary(texts, np.uint8)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _non_whitespace_end_mask(data)[:-1] & (data[1:] == 0x20)
    is_boundary[0] = is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary)

    words = to_binary(data, boundaries).dictionary_encode()
    word_tokens, starts, sizes = merge(words.dictionary)
    word_ids = words.indices.to_numpy()
    tokens = word_tokens.astype(dtype)[concat_ranges(starts[word_ids], sizes[word_ids])]
    token_ends = np.append(0, np.cumsum(sizes[word_ids]))[
        np.searchsorted(boundaries, text_ends)
    ]
    return np.insert(tokens, token_ends, end), np.diff(token_ends, prepend=0) + 1


def _bpe_encode_words(
    encoding: tiktoken.Encoding, token_bytes: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids of all words as a flat array, with each word's start offset and token count.

    Words that start with a space and end in non-whitespace are concatenated and encoded in one call, since
    ``SPLIT_PATTERN`` splits them again at the same boundaries.
    """
    data = from_binary(words, np.uint8)
    lengths = pc.binary_length(words).to_numpy()
    can_concat = (data[segment_offsets(lengths)] == 0x20) & _non_whitespace_end_mask(
        data
    )[np.cumsum(lengths) - 1]
    texts = [
        from_binary(words.filter(can_concat), np.uint8).tobytes(),
        *words.filter(~can_concat).to_pylist(),
    ]
    parts = (
        part for text in texts for part in _split_on_long_whitespace(text.decode())
    )
    tokens = np.concatenate(list(map(encoding.encode_to_numpy, parts)))
    order = np.argsort(~can_concat, kind="stable")
    ends = (
        np.searchsorted(np.cumsum(token_bytes[tokens]), np.cumsum(lengths[order])) + 1
    )
    starts, sizes = np.empty((2, len(words)), np.int64)
    sizes[order] = np.diff(ends, prepend=0)
    starts[order] = ends - sizes[order]
    return tokens, starts, sizes


def _split_on_long_whitespace(text: str) -> Iterator[str]:
    """Split text at long whitespace runs to avoid a stack overflow in the regex engine.

    ``SPLIT_PATTERN`` backtracks through non-trailing whitespace and splits off the run's last character.
    Pre-splitting there turns the run into trailing whitespace without changing the tokens.
    """
    boundaries = (
        match.end() - 1
        for match in _LONG_WHITESPACE_PATTERN.finditer(text)
        if match.end() < len(text)
    )
    return (text[start:end] for start, end in pairwise([0, *boundaries, len(text)]))
