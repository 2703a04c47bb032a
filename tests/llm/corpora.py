"""Small test corpora with edge cases. All text, including the malformed text, is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.functions.columns import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "Score",
    "count",
    "key",
    "offset",
    "bucket",
    "draw",
    "given_0",
    "text_hash",
    "lookup_key_0",
    "lines",
    "fingerprint",
    "part",
    "a.b",
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace (the reference tokenization)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, prefix: str = "w") -> str:
    """Generate text from a first-order Markov chain over words."""
    word_ids = [rng.randrange(60)]
    while len(word_ids) < num_words:
        word_ids.append((7 * word_ids[-1] + int(rng.paretovariate(0.5))) % 300)
    return " ".join(f"{prefix}{word_id}" for word_id in word_ids)


def make_edge_case_docs() -> list[Doc]:
    """Build a corpus with source skew, nulls, empty and very long texts, and duplicate texts, ids and rows."""
    rng = random.Random(0)
    sources = ["web", "web", "web", "Books", "\U0001f4da", "Ａ", None]
    docs = [
        Doc(doc_id, generate_text(rng, rng.randint(3, 90)), "en", rng.choice(sources))
        for doc_id in range(120)
    ]
    return [
        *docs,
        Doc(200, None),
        Doc(201, ""),
        Doc(202, " \t\n\x0b\x0c\r ", None, None),
        Doc(203, "One"),
        Doc(
            204,
            " \xc9COLE \xe9cole İ no\xa0break line \x1c\x00 \U0001f600\U0001f600 <b>#1</b> & 5% ",
            "fr",
        ),
        Doc(205, "\n".join(generate_text(rng, 10) for _ in range(2500)), source="long"),
        Doc(206, docs[0].text.upper()),
        Doc(207, "same line\n\nsame line\n \n \nsame line \n" + "a b " * 9),
        Doc(-(2**63), generate_text(rng, 30)),
        Doc(2**63 - 1, docs[1].text),
        Doc(None, generate_text(rng, 30)),
        Doc(None, docs[2].text),
        Doc(3, generate_text(rng, 30)),
        *[docs[4]] * 3,
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    df = create_local_dataframe(spark, docs, DOCUMENT_SCHEMA).coalesce(num_partitions)
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def load_docs(folder: str) -> list[Doc]:
    """Load the ``documents`` table from a data directory."""
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{folder}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
