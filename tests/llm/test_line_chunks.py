"""Check chunk deduplication against a sequential, line-by-line reference implementation."""

import random
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tabcluster.llm import line_chunks, queries
from tabcluster.llm.line_chunks import ChunkingConfig
from tabcluster.operators import joins
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    load_docs,
    split_words,
)
from tests.support import get_physical_plan


def hash_text(text):
    return xxhash.xxh64_intdigest(text.encode(), 42)


def document_sort_key(document):
    doc_id, text = document
    return doc_id is None, doc_id, hash_text(text or "") ^ 2**63


def chunk_spans(lines, chunking):
    window_hashes = []
    for start in range(len(lines) - chunking.window + 1):
        window_hash = 2**63
        for offset, line_hash in enumerate(
            map(hash_text, lines[start : start + chunking.window])
        ):
            window_hash ^= (line_hash << offset | line_hash >> (64 - offset)) % 2**64
        window_hashes.append(window_hash)
    minima = {
        i
        for i in range(1, len(window_hashes) - 1)
        if window_hashes[i - 1] > window_hashes[i] < window_hashes[i + 1]
    }
    boundaries = [0]
    for line_index in range(1, len(lines) - 1):
        window_start = line_index - chunking.window // 2
        if window_start in minima or (
            line_index - boundaries[-1] == chunking.max_lines
            and window_start + 1 not in minima
        ):
            boundaries.append(line_index)
    return list(pairwise([*boundaries, len(lines)])) if len(lines) > 1 else []


def expected_rows(docs, chunking=ChunkingConfig()):
    """Return each document's id, deduplicated text, and counts of removed chunks and lines."""
    seen, results = set(), {}
    for doc_id, text in sorted({doc[:2] for doc in docs}, key=document_sort_key):
        lines = (text or "").split("\n")
        nonblank_lines = [line for line in lines if split_words(line)]
        starts, removed_lines, removed_chunks = (
            [*(i for i, line in enumerate(lines) if split_words(line)), len(lines)],
            set(),
            0,
        )
        for begin, end in chunk_spans(nonblank_lines, chunking):
            if (chunk := tuple(nonblank_lines[begin:end])) in seen:
                removed_lines.update(range(starts[begin], starts[end]))
                removed_chunks += 1
            seen.add(chunk)
        deduplicated_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            removed_chunks,
            len(removed_lines),
        )
    return sort_rows(results[doc[:2]] for doc in docs)


def extract_results(rows):
    return sort_rows(
        (row.doc_id, row.text, row.removed_chunks, row.removed_lines) for row in rows
    )


def make_corpus_with_repeated_passages():
    rng = random.Random(2)
    passage = [f"shared {generate_text(rng, 8)}" for _ in range(30)]
    docs = [
        Doc(
            300 + offset,
            "\n".join(
                [
                    *(generate_text(rng, 8) for _ in range(offset)),
                    *passage,
                    generate_text(rng, 8),
                ]
            ),
        )
        for offset in range(40)
    ]
    padded_text = "\n\nfirst\r\n\n \nsecond\n\n"
    duplicates = [
        Doc(400, padded_text),
        Doc(401, padded_text),
        Doc(402, docs[5].text),
        *[Doc(403, docs[5].text)] * 3,
    ]
    return [
        *make_edge_case_docs(),
        *docs,
        *duplicates,
        Doc(None, padded_text),
        Doc(404, "a\nb\nc\n" * 900),
        Doc(405, "again\n" * 500),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_removes_only_repeated_passages_at_any_offset(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs = make_corpus_with_repeated_passages()
    rows = line_chunks.remove_repeated_chunks(make_docs_df(spark, docs)).collect()
    assert extract_results(rows) == expected_rows(docs) and {
        row.lines for row in rows
    } == {"mine"}
    texts = {row.doc_id: row.text for row in rows}
    interior_lines = texts[300].split("\n")[6:24]
    assert texts[300].count("shared") == 30 and not any(
        line in texts[doc_id] for line in interior_lines for doc_id in range(301, 340)
    )
    assert (texts[402], texts[403], split_words(texts[401])) == ("", "", [])
    assert len(split_words(texts[404])) <= 12 and len(split_words(texts[405])) == 12


def test_chunk_boundaries_are_content_defined(spark):
    rng = random.Random(1)
    lines = [generate_text(rng, 8) for _ in range(330)]
    docs = [Doc(offset, "\n".join(lines[offset:])) for offset in range(30)]
    chunks = line_chunks.extract_line_chunks(make_docs_df(spark, docs)).collect()
    spans = [
        sorted((row.begin, row.end) for row in chunks if row.doc_id == offset)
        for offset in range(30)
    ]
    assert spans == [
        chunk_spans(lines[offset:], ChunkingConfig()) for offset in range(30)
    ]
    interior_chunks = [row for row in chunks if row.begin + row.doc_id > 31]
    hash_sets = {
        frozenset(row.chunk_hash for row in interior_chunks if row.doc_id == offset)
        for offset in range(30)
    }
    assert len(hash_sets) == 1 and 90 < len(hash_sets.pop()) < 110
    assert {row.end - row.begin for row in chunks} >= {2, 3, 4, 5} and min(
        row.end - row.begin for row in chunks
    ) == 2


def test_keeps_single_repeated_line_regardless_of_length_or_frequency(spark):
    rng = random.Random(3)
    line = generate_text(rng, 500)
    docs = [
        Doc(
            i,
            (
                f"{generate_text(rng, 12)}\n{line}\n{generate_text(rng, 12)}"
                if i % 2
                else line
            ),
        )
        for i in range(20)
    ]
    assert (
        sort_rows(
            row[:4]
            for row in line_chunks.drop_repeated_chunks_and_stubs(
                make_docs_df(spark, docs)
            ).collect()
        )
        == docs
    )


def test_drops_near_duplicate_stub_but_keeps_quoting_document(spark):
    rng = random.Random(4)
    original, unique_lines = (
        [generate_text(rng, 9) for _ in range(60)] for _ in range(2)
    )
    texts = (
        original,
        [*original[:30], "an edited line", *original[31:]],
        [*unique_lines, *original[:20]],
    )
    df = make_docs_df(
        spark, [Doc(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    assert sorted(
        row.doc_id for row in line_chunks.drop_repeated_chunks_and_stubs(df).collect()
    ) == [0, 1, 2]
    assert sorted(
        row.doc_id
        for row in line_chunks.drop_repeated_chunks_and_stubs(
            df, stub_share=0.2
        ).collect()
    ) == [0, 2]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(3, 2), ChunkingConfig(5, 3)]
)
def test_removes_overlapping_repeats_and_keeps_every_distinct_line(spark, chunking):
    rng = random.Random(chunking.window)
    lines = ["a", "b", "c", "d", "e f", " g\th i", ""]
    docs = [
        Doc(i // 2, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for i in range(150)
    ]
    rows = line_chunks.remove_repeated_chunks(
        make_docs_df(spark, docs), chunking
    ).collect()
    assert extract_results(rows) == expected_rows(docs, chunking)
    assert {line for row in rows for line in row.text.split("\n")} == set(lines)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    real_hash = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda value: real_hash(value if "text" in str(value) else F.lit(7)),
    )
    docs = [Doc(1, "a\nb"), Doc(2, "a\nB"), Doc(3, "a\nb"), Doc(4, None)]
    df = make_docs_df(spark, docs)
    assert (
        line_chunks.extract_line_chunks(df).select("chunk_hash").distinct().count() == 1
    )
    result_df = line_chunks.drop_repeated_chunks_and_stubs(df)
    assert result_df.columns == df.columns and sort_rows(
        row[:4] for row in result_df.collect()
    ) == [docs[0], docs[1], docs[3]]


def test_chunking_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        line_chunks.extract_line_chunks(make_docs_df(spark, make_edge_case_docs()))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_empty_table(spark):
    assert line_chunks.remove_repeated_chunks(make_docs_df(spark, [])).collect() == []


def test_query(spark, sample_dir):
    assert extract_results(
        queries.deduplicated_lines(spark, sample_dir).collect()
    ) == expected_rows(load_docs(sample_dir))
