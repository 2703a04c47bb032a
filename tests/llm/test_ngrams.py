"""Tests for the array helpers and row encodings used by the n-gram models."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_array_equal

from tabcluster.llm.arrays import (
    hash_words_in_texts,
    hash_words,
    index_words,
    rebatch_by_text_bytes,
)
from tabcluster.llm.kneser_ney import assign_wave_slots
from tabcluster.llm.ngrams import Codebook, Entries, Tokens, encode_words, get_shard_ids
from tests.llm.corpora import split_words

HASHES = (
    st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1) | st.integers(0, 2**64 - 1)
)

# Some of these hashes share their low bits, so they collide in the codebook.
WORDS = HASHES | st.builds(
    lambda high, low: high << 16 | low, st.integers(0, 3), st.integers(0, 3)
)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(HASHES, st.sampled_from([-2, -1, 0, 1, 254, 255, 256, 2**40])),
        min_size=1,
    ),
    st.integers(1, 9),
)
def test_entries_round_trip_summed_and_sorted(pairs, num_shards):
    expected = Counter()
    for key, count in pairs:
        expected[key] += count
    keys, counts = zip(*pairs)
    rows = (
        Entries(1, np.array([keys], np.uint64), np.array([counts]))
        .summed()
        .encode(num_shards)
    )
    parts = [Entries.decode(rows.slice(i, 1)) for i in range(rows.num_rows)]
    combined = Entries.concatenate(parts)
    assert list(zip(combined.keys[0].tolist(), combined.counts[0].tolist())) == sorted(
        expected.items()
    )
    assert [set(get_shard_ids(part.hashes(), num_shards)) for part in parts] == [
        {shard} for shard in rows["shard"].to_pylist()
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(WORDS, WORDS, WORDS), min_size=1),
    st.lists(WORDS),
    st.integers(1, 9),
)
def test_entries_with_per_word_keys_round_trip_with_any_codebook(
    ngrams, common_words, num_shards
):
    codebook = Codebook.of(np.array(common_words, np.uint64))
    entries = Entries(
        3, np.array(ngrams, np.uint64).T, np.ones((1, len(ngrams)), bool)
    ).summed()
    rows = entries.encode(num_shards, codebook=codebook)
    parts = [Entries.decode(rows.slice(i, 1), codebook) for i in range(rows.num_rows)]
    for decoded in (Entries.decode(rows, codebook), Entries.concatenate(parts)):
        assert_array_equal(decoded.keys, entries.keys)
        assert_array_equal(decoded.counts, entries.counts)


def test_only_words_missing_from_codebook_are_encoded_as_hashes():
    hashes = hash_words(pa.array(["the", "the", "quince", "of", "the"]))
    rows = Codebook.of(hashes[[0, 3]]).encode(hashes, np.array([0, 2, 5]))
    assert rows["keys"].to_pylist() == [b"", hashes[2].tobytes()]


@given(st.integers(1, 200))
def test_waves_cover_every_slot_once(num_waves):
    slot_ranges, (full_range,) = assign_wave_slots(num_waves), assign_wave_slots(1)
    assert (slot_ranges[0].start, slot_ranges[-1].stop) == (
        full_range.start,
        full_range.stop,
    ) and all(slot_ranges)
    assert all(
        prev.stop == curr.start and len(prev) + 1 >= len(curr)
        for prev, curr in pairwise(slot_ranges)
    )


def test_tokens_round_trip_with_ids_exceeding_16_bits():
    numbers = np.random.default_rng(0).integers(100_000, size=200_000)
    texts = pa.array([" ".join(map(str, numbers)), None, "7"])
    decoded = Tokens.decode(pa.record_batch(encode_words(index_words(texts))))
    assert_array_equal(decoded.hashes, Tokens.of(texts).hashes)
    assert decoded.lengths.tolist() == [200_001, 1, 2]


def test_word_hashes_depend_on_every_byte_but_not_array_layout():
    words = [
        "".join(letters)
        for size in range(1, 18)
        for letters in product("a\x00", repeat=size)
    ]
    words += ["b" * 100_000, "b" * 50_000 + "c" + "b" * 49_999]
    hashes = hash_words(pa.array(words))
    assert len(set(hashes.tolist())) == len(words)
    assert_array_equal(
        hash_words(pa.array(words[::-1], pa.large_string())), hashes[::-1]
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \x08\t\r\x0e\x1c\xa0\U0001f600")))
def test_hash_words_in_texts_matches_hash_words(texts):
    hashes, lengths = hash_words_in_texts(
        pa.array(["sliced off", *texts], pa.string())[1:]
    )
    assert_array_equal(
        hashes,
        hash_words(
            pa.array(
                [word for text in texts for word in split_words(text)], pa.string()
            )
        ),
    )
    assert lengths.tolist() == [len(split_words(text)) for text in texts]


def test_rebatching_preserves_texts_and_order():
    texts = ["x" * size for size in (5000, 0, 10, 700, 700, 700, 3)] + [None]
    input_batches = [
        pa.record_batch({"text": pa.array(part, pa.string())})
        for part in (texts[:4], [], texts[4:])
    ]
    batches = list(rebatch_by_text_bytes(input_batches, 1000))
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:1],
        texts[1:5],
        texts[5:],
    ]
