"""Round-trip tests for token shards, plus tests for the underlying permutation and tokenizer."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_array_equal

from tabcluster.llm import queries, token_shards
from tabcluster.llm.permutation import FeistelPermutation
from tabcluster.llm.token_shards import (
    arrow_uri,
    read_layout,
    read_sequences,
    write_token_shards,
)
from tabcluster.llm.tokenizer import BytePairTokenizer
from tests.llm.corpora import Doc, make_docs_df, make_edge_case_docs, load_docs

PIECES = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "中",
    "\xe9",
    "it",
    "'s",
    "'",
    "12",
    "!?",
    "\U0001f600",
]

LONG_RUNS = [" " * 70, "\n" * 65, "\x1c" * 64]

# The vocabulary's pre-tokenization regex, as originally published.
PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.load(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def encoders(tokenizer):
    reference = tiktoken.Encoding(
        "test",
        pat_str=PUBLISHED_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return tokenizer.batch_encoder(), reference.encode_ordinary, tokenizer.end_token


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(PIECES + LONG_RUNS)).map("".join),
        min_size=1,
    )
)
def test_batch_encoding_matches_single_text_encoding(encoders, texts):
    encode_batch, encode, end_token = encoders
    tokens, sizes = encode_batch(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [
        doc_tokens.tolist() for doc_tokens in np.split(tokens, np.cumsum(sizes)[:-1])
    ]
    assert actual == [[*encode(text or ""), end_token] for text in texts]


@pytest.mark.parametrize("space", [" ", "\n", " \u2003"])
def test_long_whitespace_runs_round_trip(tokenizer, encoders, space):
    text = f"one{space * 2_000_000}two{space * 2_000_000}"
    assert (
        tokenizer.encoding().decode(encoders[0](pa.array([text]))[0][:-1].tolist())
        == text
    )


def test_hadoop_paths_are_converted_and_validated_before_reading_input(
    spark, tokenizer, tmp_path, monkeypatch
):
    assert arrow_uri("s3a://bucket/a b/100%") == "s3://bucket/a%20b/100%25"
    assert arrow_uri("hdfs://host:8020/tokens") == "hdfs://host:8020/tokens"
    monkeypatch.setitem(token_shards._ARROW_SCHEMES, "file", "unheard")
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('a text was read')) AS text"
    )
    with pytest.raises(pa.ArrowInvalid, match="unheard"):
        write_token_shards(unreadable_df, str(tmp_path / "tokens"), tokenizer)
    assert not (tmp_path / "tokens").exists()


@settings(deadline=None)
@given(st.integers(0, 600), st.integers())
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    assert_array_equal(np.sort(permutation.forward(indices)), indices)
    assert_array_equal(permutation.backward(permutation.forward(indices)), indices)


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**13, key).forward(indices) for key in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError, match="from 0 to 4"):
        FeistelPermutation(5, 1).forward(np.array([5]))


def test_edge_case_documents_round_trip(spark, tokenizer, tmp_path):
    docs = [*make_edge_case_docs(), Doc(900, "a <|endoftext|> b")]
    path = str(tmp_path / "with space")
    index = sorted(
        write_token_shards(
            make_docs_df(spark, docs), path, tokenizer, 64, 50, max_waves=2
        ).collect()
    )
    layout = read_layout(path)
    records = np.array(list(read_sequences(path)))
    assert [row[:3] for row in index] == [
        (slot, slot // 50, slot % 50 * 128) for slot in range(len(records))
    ]
    assert [row.crc32 for row in index] == [zlib.crc32(record) for record in records]
    assert_array_equal(
        [row.sequence for row in index],
        layout.permutation.backward(np.arange(len(records))),
    )
    assert sum(row.n_tokens for row in index) == layout.tokens

    stream, padding = np.split(
        records[layout.permutation.forward(np.arange(len(records)))].ravel(),
        [layout.tokens],
    )
    end_offsets = np.flatnonzero(stream == layout.end_token)
    decode = tokenizer.encoding().decode
    texts = [
        decode(doc_tokens[:-1].tolist())
        for doc_tokens in np.split(stream, end_offsets + 1)[:-1]
    ]
    assert (
        Counter(texts) == Counter(doc.text or "" for doc in docs)
        and (padding == layout.end_token).all()
    )
    doc_ids_by_sequence = {row.sequence: row.doc_ids for row in index}
    for text, end_offset in zip(texts, end_offsets):
        assert {doc.doc_id for doc in docs if (doc.text or "") == text} & set(
            doc_ids_by_sequence[end_offset // 64]
        )

    for slot in (73, 100, len(records), len(records) + 1):
        assert_array_equal(
            np.reshape(list(read_sequences(path, slot)), (-1, 64)), records[slot:]
        )
    write_token_shards(
        make_docs_df(spark, docs[::-1], 1), str(tmp_path / "again"), tokenizer, 64, 1000
    )
    assert_array_equal(list(read_sequences(str(tmp_path / "again"))), records)
    with pytest.raises(FileExistsError):
        write_token_shards(make_docs_df(spark, docs), path, tokenizer)


def test_empty_table(spark, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    assert write_token_shards(make_docs_df(spark, []), path, tokenizer).collect() == []
    assert list(read_sequences(path)) == list(Path(path).glob("*.bin")) == []


def test_training_sequences_query(spark, sample_dir, encoders):
    index = queries.training_sequences(spark, sample_dir).collect()
    docs = load_docs(sample_dir)
    assert sum(row.n_tokens for row in index) == sum(
        len(encoders[1](doc.text)) + 1 for doc in docs
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc.doc_id for doc in docs
    }
