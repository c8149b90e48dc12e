"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ter", "su", "né", "vor", "ß", "chi", "an", "dü", "ro")

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "data",
    "start",
    "offset",
    "row",
    "kept",
    "score",
    "n_words",
    "node",
    "item_id",
    "a.b",
)

# Nulls, blank text, duplicate rows, one ID with two different texts, and unusual characters.
EDGE_CASE_ROWS: list[Row] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-4, "one"),
    (-5, "the same row twice"),
    (-5, "the same row twice"),
    (-6, "one id"),
    (-6, "with another text"),
    (None, "no id at all"),
    (None, None),
    (-7, "nul\x00 no\N{NO-BREAK SPACE}break 漢字かな 🙂🙂"),
    (-8, "İstanbul ǅ e\N{COMBINING ACUTE ACCENT} \x1c\x85 ΟΔΟΣ."),
    (
        -(2**63),
        "it's <|endoftext|> they'll've  <|ENDOFTEXT|>x<|startoftext|>.  \n\n 'S 12,5 ",
    ),
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_prose(rng: random.Random, count: int) -> str:
    """Generate `count` random words with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=count)
    return "".join(
        word + separator for word, separator in zip(words(rng, count), separators)
    ).strip()


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to test for column name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_COLUMNS if name not in column_types
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())
