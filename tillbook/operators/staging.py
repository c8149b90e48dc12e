"""Normalize and deduplicate delivered files, and report the state of the staging tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.operators.orders import SHIPPED
from tillbook.schemas import Table


def apply_default_status(lines: DataFrame) -> DataFrame:
    """Default `status` to shipped for files without that column. Nulls in an existing status column are preserved."""
    return lines.withColumn(
        "status", F.expr(f"if(layout.status >= 0, status, '{SHIPPED}')")
    )


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key and add `copies`, the key's row count. Null keys are grouped like any other value.

    Each task partially aggregates its rows before the shuffle, so a skewed key adds no cost.
    """
    value_columns = [name for name in df.columns if name not in (*keys, order_by)]
    first_row = F.expr(
        f"min_by(struct({', '.join(value_columns)}), {order_by}) AS first_row"
    )
    return (
        df.groupBy(*keys)
        .agg(first_row, F.expr("count(*) AS copies"))
        .selectExpr(*keys, "first_row.*", "copies")
    )


def normalize_batch(lines: DataFrame, has_record_ids: bool) -> DataFrame:
    """Apply the default status to one feed's parsed lines and deduplicate each file, keeping a record's first line.

    Files are identified by `load_date` and their lines ordered by `position`. Malformed lines and files without
    `uniq_id` are not deduplicated. If no file has that column, set `has_record_ids` to false to skip the shuffle.
    """
    lines = apply_default_status(lines)
    if not has_record_ids:
        return lines.drop("layout", "position").withColumn("copies", F.lit(1))
    passthrough_key = F.expr(
        "if(reason IS NULL AND layout.uniq_id >= 0, NULL, position)"
    )
    keyed_lines = lines.withColumn("own_key", passthrough_key).drop("layout")
    return dedup_keep_first(
        keyed_lines, ["uniq_id", "load_date", "own_key"], "position"
    ).drop("own_key")


def staging_state(staging: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's row count and the next load type: snapshot if all tables are empty, else increment."""
    table_names = [table.name for table in staging]
    tagged_rows = union_all(
        df.selectExpr(f"{index} AS source") for index, df in enumerate(staging.values())
    )
    counts = tagged_rows.selectExpr(
        *(
            f"count_if(source = {index}) AS {name}"
            for index, name in enumerate(table_names)
        ),
        "if(count(*) = 0, 'snapshot', 'increment') AS next_load",
    )
    return counts.unpivot(
        "next_load", table_names, "table_name", "row_count"
    ).selectExpr("table_name", "row_count", "row_count = 0 AS is_empty", "next_load")
