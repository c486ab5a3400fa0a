"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from barsmith.operators.small_tables import create_local_table
from tests.comparing import collect_rows

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc_key",
    "text_hash",
    "word",
    "start",
    "shard",
    "by_shard",
    "blob_id",
    "score",
    "a.b",
)


def sentences(seed: int, n_sentences: int, words: int = 9) -> list[str]:
    """Generate sentences of random words. Different seeds produce distinct sentences."""
    rng = random.Random(seed)
    return [
        " ".join(
            "".join(rng.choices("abcdefghij", k=6)) for _ in range(words)
        ).capitalize()
        + "."
        for _ in range(n_sentences)
    ]


def make_text(seed: int, n_sentences: int = 8) -> str:
    """Join the output of :func:`sentences` into a single text."""
    return " ".join(sentences(seed, n_sentences))


MIXED_TEXT = (
    "Çà et là,  naïve 日本語のテキスト。 🙂🙂\x00 İß\u00a0 x\u2003\n\n"
    "  <s> <|endoftext|> it's 1234.5 "
)
EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \n\t \r\n"),
    (4, "One."),
    (5, make_text(5)),
    (5, make_text(5)),
    (5, make_text(55)),
    (None, make_text(6)),
    (None, make_text(7)),
    (None, None),
    (8, make_text(5)),
    (-9, MIXED_TEXT),
    (10, make_text(10, 3000)),
    (11, "a" * 70_000),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of IDs and texts, with extra columns to expose name collisions and unsupported types."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": create_map(lit("k"), lit(1))
    }
    return create_local_table(spark, rows, "doc_id bigint, text string").withColumns(
        extra_columns
    )


def make_documents(texts: Sequence[str | None], first_id: int = 100) -> list[Document]:
    """Build documents with sequential IDs starting at ``first_id``."""
    return list(enumerate(texts, first_id))


def collect_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row, converting arrays to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in collect_rows(df)
    )
