"""Deduplicate passages across a corpus with content-defined chunking, using only DataFrame operations.

A rolling hash is computed over each text's line hashes, with a chunk boundary at every local minimum. A boundary
depends only on the few lines around it, so a passage is chunked the same way wherever it appears. Only chunks with a
duplicate hash have their text extracted. They are compared byte by byte, and only the first occurrence is kept.

The edges of a passage share chunks with the surrounding text, so about three lines at either end are not removed, nor
are most passages of that length or less. The start and end of a text are also boundaries, so an exact duplicate of a
text is removed entirely.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.llm import corpus
from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import (
    RELEASE_SHUFFLES,
    Snapshot,
    session_settings,
    snapshot,
    temporary_folder,
    materialize,
)

_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. The rolling hash covers ``window`` lines; chunks have at least two lines and average three.

    A run of identical lines has no local hash minimum, so long segments are also split every ``max_lines`` lines.
    """

    window: int = 2
    max_lines: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self.window <= 64 or self.max_lines < 2:
            raise ValueError(
                "the window must span 2 to 64 lines, and a chunk have room for two"
            )


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return every row of ``docs`` with duplicate chunks removed from its ``text``.

    A chunk is removed if an identical one occurs earlier, ordered by ``doc_id`` and then by line, including within the
    same text. The first occurrence of every line is therefore kept. Blank lines are ignored for chunking and
    comparison, and are removed with the preceding line. ``removed_chunks`` and ``removed_lines`` are appended,
    replacing any existing columns with those names.

    Null, empty and single-line texts are returned unchanged; a later duplicate of a longer text has all its words
    removed. Rows with the same ``doc_id`` and text are treated as one document and get the same result. Other ties on
    ``doc_id`` are broken by text hash, and null ids sort last. Long texts are not truncated, and empty input returns
    no rows.
    """
    return corpus.restore_input_columns(
        _rewrite_documents(docs, config),
        docs.columns,
        "text",
        "removed_chunks",
        "removed_lines",
    )


def drop_repeated_chunks_and_stubs(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig(), stub_share: float = 0.0
) -> DataFrame:
    """Deduplicate as in ``remove_repeated_chunks``, then drop stub documents and return only the input columns.

    A stub has had a chunk removed and retains at most the fraction ``stub_share`` of its words (by default, none).
    """
    df = _rewrite_documents(docs, config)
    df = _with_non_inlined_column(
        df.withColumnRenamed("text", "rewritten"), "text", F.col("rewritten")
    )
    is_stub = corpus.word_count(F.col("text")) <= stub_share * corpus.word_count(
        F.col("original")
    )
    return corpus.restore_input_columns(
        df.where((F.col("removed_chunks") == 0) | ~is_stub), docs.columns, "text"
    )


def extract_line_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split multi-line texts into one row per chunk: ``doc_id``, ``text_hash``, ``begin``, ``end``, ``chunk_hash``.

    ``begin`` and ``end`` index the non-blank lines, and ``end`` is exclusive.
    """
    df = _with_lines(_with_text_hash(docs), F.col("text")).where(F.size("filled") > 1)
    df = _with_non_inlined_column(
        df,
        "hashes",
        F.transform(
            "filled", lambda line_index: F.xxhash64(F.get("lines", line_index))
        ),
    )

    def compute_rolling_hash(first_hash: Column, position: Column) -> Column:
        """Return the cyclic polynomial hash (buzhash) of the window at ``position``, or null if it is incomplete."""
        terms = (
            _rotate_left(F.get("hashes", position + offset), offset)
            for offset in range(1, config.window)
        )
        return reduce(lambda acc, term: acc.bitwiseXOR(term), terms, first_hash)

    def find_boundary(hash_value: Column, position: Column) -> Column:
        is_minimum = (hash_value < F.get("rolling", position - 1)) & (
            hash_value < F.get("rolling", position + 1)
        )
        return F.when(position == 0, 0).when(is_minimum, position + config.window // 2)

    def get_segment_end(starts_col: str, index: Column) -> Column:
        return F.coalesce(F.get(starts_col, index + 1), F.size("hashes"))

    def split_segment(begin: Column, index: Column) -> Column:
        return F.sequence(
            begin, get_segment_end("cuts", index) - 2, F.lit(config.max_lines)
        )

    def build_chunk(begin: Column, index: Column) -> Column:
        end = get_segment_end("begins", index)
        chunk_hash = F.xxhash64(F.slice("hashes", begin + 1, end - begin))
        return F.struct(
            begin.alias("begin"), end.alias("end"), chunk_hash.alias("chunk_hash")
        )

    df = _with_non_inlined_column(
        df, "rolling", F.transform("hashes", compute_rolling_hash)
    )
    df = _with_non_inlined_column(
        df, "cuts", F.array_compact(F.transform("rolling", find_boundary))
    )
    df = _with_non_inlined_column(
        df, "begins", F.flatten(F.transform("cuts", split_segment))
    )
    return df.select(*_DOCUMENT_KEY, F.inline(F.transform("begins", build_chunk)))


def _find_duplicate_candidates(chunks_df: DataFrame) -> DataFrame:
    """Collect the ``spans`` of chunks with a duplicate hash for each document that has any."""
    duplicate_hashes_df = (
        chunks_df.groupBy("chunk_hash").count().where("count > 1").drop("count")
    )
    spans = F.collect_set(F.struct("begin", "end")).alias("spans")
    return (
        join_lookup(chunks_df, duplicate_hashes_df, ["chunk_hash"], "semi")
        .groupBy(*_DOCUMENT_KEY)
        .agg(spans)
    )


def _rewrite_documents(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    spark = docs.sparkSession
    with session_settings(spark, RELEASE_SHUFFLES):
        with temporary_folder(spark, "chunks") as temp_dir:
            candidates = snapshot(
                _find_duplicate_candidates(
                    materialize(extract_line_chunks(docs, config), f"{temp_dir}/hashes")
                )
            )
        removals = snapshot(_find_lines_to_remove(docs, candidates))
    df = corpus.alias_input_columns(
        docs,
        doc_id=corpus.doc_id(),
        text=corpus.text(),
        text_hash=F.xxhash64(corpus.text()),
    )
    has_removals = F.col("places").isNotNull()
    df = _with_lines(
        join_lookup(df, removals, _DOCUMENT_KEY, "left"),
        F.when(has_removals, F.col("text")),
    )

    def include_trailing_blanks(position: Column) -> Column:
        return F.sequence(
            F.get("filled", position),
            F.coalesce(F.get("filled", position + 1), F.size("lines")) - 1,
        )

    df = _with_non_inlined_column(
        df, "removed", F.flatten(F.transform("places", include_trailing_blanks))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    output_columns = {
        "original": F.col("text"),
        "text": F.when(has_removals, _join_lines(retained_indices)).otherwise(
            F.col("text")
        ),
        "removed_chunks": F.coalesce("removed_chunks", F.lit(0)),
        "removed_lines": F.when(has_removals, F.size("removed"))
        .otherwise(0)
        .cast("bigint"),
    }
    return df.withColumns(output_columns)


def _find_lines_to_remove(docs: DataFrame, candidates: Snapshot) -> DataFrame:
    """Return the line positions to remove (``places``) and the ``removed_chunks`` count for each affected document.

    Chunks are grouped by exact content in one shuffle; with partial aggregation, each task sends a distinct chunk only
    once. The aggregation returns just the position of each first occurrence, and all other candidates are duplicates.
    """
    texts_df = _with_lines(
        join_lookup(_with_text_hash(docs), candidates, _DOCUMENT_KEY), F.col("text")
    )

    def add_chunk_text(span: Column) -> Column:
        return span.withField(
            "chunk",
            _join_lines(
                F.slice("filled", span["begin"] + 1, span["end"] - span["begin"])
            ),
        )

    chunks_df = texts_df.select(
        *_DOCUMENT_KEY, F.inline(F.transform("spans", add_chunk_text))
    )
    first_occurrence = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), *_DOCUMENT_KEY, "begin", "end")
    )
    first_occurrences_df = (
        chunks_df.groupBy(F.xxhash64("chunk"), "chunk")
        .agg(first_occurrence.alias("first"))
        .select("first.*")
        .drop("unnamed")
    )
    duplicates_df = candidates.frame.select(
        *_DOCUMENT_KEY, F.inline("spans")
    ).exceptAll(first_occurrences_df)
    positions = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("begin", F.col("end") - 1)))
    )
    return duplicates_df.groupBy(*_DOCUMENT_KEY).agg(
        positions.alias("places"), F.count("*").alias("removed_chunks")
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return _with_non_inlined_column(
        docs.select(corpus.doc_id(), corpus.text()), "text_hash", F.xxhash64("text")
    )


def _with_lines(df: DataFrame, text: Column) -> DataFrame:
    """Split ``text`` into ``lines`` and add ``filled``, the indices of the lines that contain a word."""
    df = _with_non_inlined_column(df, "lines", F.split(text, "\n"))
    line_indices = F.sequence(F.lit(0), F.size("lines") - 1)
    return _with_non_inlined_column(
        df,
        "filled",
        F.filter(
            line_indices,
            lambda line_index: F.get("lines", line_index).rlike(corpus.WORD),
        ),
    )


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator, so that Catalyst does not inline it into lambdas and re-evaluate it per line."""
    return df.withColumn(name, F.explode(F.array(value)))


def _join_lines(line_indices: Column) -> Column:
    return F.array_join(
        F.transform(line_indices, lambda line_index: F.get("lines", line_index)), "\n"
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
