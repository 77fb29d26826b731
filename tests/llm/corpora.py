"""Builders for small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeferry.session import create_small_df

# Edge cases: null, blank, control characters, non-ASCII text and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "nul\0byte no\N{NO-BREAK SPACE}break\x1cfield\x85next",
    "ÁRVÍZTŰRŐ İstanbul \U0001f6d2 e\N{COMBINING ACUTE ACCENT} \N{KELVIN SIGN}",
    "x" * 5000,
    "x" * 4999 + "y",
]

# Column names that collide with the operators' internal columns or require quoting.
_CONFLICTING_COLUMN_NAMES = (
    "row key size Score spans hits group count fingerprint step range a.b `c`".split()
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Number the texts and edge cases from 0, then add a duplicate of row 0 and a null-ID row."""
    return [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[1])]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    )


def generate_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def find_component_min_ids(ids: Sequence[int | None], has_edge) -> list[int | None]:
    """Return the minimum ID in each row's connected component; ``has_edge`` takes two row indices."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    labeled_ids = [
        (label, row_id) for label, row_id in zip(labels, ids) if row_id is not None
    ]
    return [
        min((n for other, n in labeled_ids if other == label), default=None)
        for label in labels
    ]
