"""Erase the ids and names of long-inactive customers while preserving all sales rows."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.operators.orders import filter_not_null
from tillbook.schemas import ACTIVITY, D_CUSTOMER, F_SALES, ORDERS, Table
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse, build_partition_filter

ERASURE_TABLES = (ORDERS, ACTIVITY, D_CUSTOMER, F_SALES)
_NAME_COLUMNS = ("first_name", "last_name")


def erase_inactive_customers(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Erase every customer with no order or activity on or after the cutoff, and return a per-table report.

    Their `d_customer` rows are deleted. Their rows in the order log, activity log and `f_sales` are kept with the id
    and names set to null. Only affected partitions are rewritten, and their earlier versions are not retained. If
    interrupted, rerun this before any other job. Delivered files, malformed lines and the tables written by merge
    and streaming jobs are not covered.
    """
    if external_tables := [
        table.name for table in ERASURE_TABLES if warehouse.adopts(table)
    ]:
        raise ValueError(
            f"rows of {', '.join(external_tables)} lie outside the warehouse, where they cannot be erased"
        )
    for part in (part for table in ERASURE_TABLES for part in table.parts):
        warehouse.finish_rewrite(part)

    def read_customer_recency(table: Table) -> DataFrame:
        is_recent = (
            f"date_time >= TIMESTAMP_NTZ '{cutoff}'"
            if "date_time" in table.types
            else "false"
        )
        return filter_not_null(warehouse.read(table), "customer_id").selectExpr(
            "customer_id", f"{is_recent} AS is_recent"
        )

    inactive_customers = materialize(
        union_all(map(read_customer_recency, ERASURE_TABLES))
        .groupBy("customer_id")
        .agg(F.expr("count_if(is_recent) = 0 AS is_inactive"))
        .where("is_inactive")
    )

    def erase_from_parts(table: Table) -> int:
        return sum(
            _erase_from_table(warehouse, part, inactive_customers)
            for part in table.parts
        )

    erased_counts = run_concurrently(
        warehouse.spark, [partial(erase_from_parts, table) for table in ERASURE_TABLES]
    )
    return union_all(
        _build_erasure_report(warehouse, table, count)
        for table, count in zip(ERASURE_TABLES, erased_counts)
    )


def _erase_from_table(
    warehouse: Warehouse, table: Table, inactive_customers: DataFrame
) -> int:
    """Rewrite the partitions that contain inactive customers, and return the number of affected rows."""
    table = warehouse.as_stored(table)
    df = warehouse.read(table)
    partition_counts = dict(
        df.join(inactive_customers, "customer_id", "left_semi")
        .groupBy(table.partition)
        .count()
        .collect()
    )
    if partition_counts:
        flagged_rows = df.where(build_partition_filter(table, partition_counts)).join(
            inactive_customers, "customer_id", "left"
        )
        is_retained = F.isnull("is_inactive")
        masked_columns = {
            name: F.when(is_retained, F.col(name))
            for name in ("customer_id", *_NAME_COLUMNS)
            if name in table.types
        }
        redacted_rows = (
            flagged_rows.where(is_retained)
            if table == D_CUSTOMER
            else flagged_rows.withColumns(masked_columns)
        )
        warehouse.rewrite_partitions(
            table, redacted_rows.drop("is_inactive"), partition_counts
        )
    return sum(partition_counts.values())


def _build_erasure_report(
    warehouse: Warehouse, table: Table, erased_count: int
) -> DataFrame:
    has_name = (
        " OR ".join(
            f"{name} IS NOT NULL" for name in _NAME_COLUMNS if name in table.types
        )
        or "false"
    )
    return warehouse.read(table).selectExpr(
        f"'{table.name}' AS table_name",
        f"count(*) + {erased_count if table == D_CUSTOMER else 0} AS rows_before",
        f"{erased_count}L AS rows_erased",
        "count(*) AS rows_after",
        "count(DISTINCT customer_id) AS customers_after",
        f"count_if({has_name}) AS named_rows_after",
    )
