"""Streaming jobs that incrementally update the sales tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.functions.dates import hour_start, month_key
from tillbook.functions.money import sum_or_zero
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.orders import (
    IS_REFUNDED,
    IS_SHIPPED,
    shipped,
    filter_shipped_or_refunded,
)
from tillbook.operators.sales import all_sales, is_timely
from tillbook.schemas import F_SALES, ORDERS, TOTAL_TYPE, Table
from tillbook.sources.scratch import cached
from tillbook.sources.warehouse import (
    Warehouse,
    conform_to_schema,
    build_partition_filter,
    collect_partition_values,
)
from tillbook.streaming.runner import start

EXCLUDED_SALES = Table("sales_left_out", ORDERS.types)

HOURLY_CITY_SALES = Table(
    "hourly_city_sales",
    {
        "hour_start": "timestamp_ntz",
        "city_id": "bigint",
        "shipped_rows": "bigint",
        "refunded_rows": "bigint",
        "revenue": TOTAL_TYPE,
        "month_id": "int",
    },
    partition="month_id",
)


def stream_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append shipped orders to `f_sales` if daily runs over the date range would load them, else to `sales_left_out`.

    Lateness is based on `load_date` rather than arrival time, so no state or shuffle is needed. Spark's file sink
    makes both appends exactly-once, but each sink must be the only writer to its table.
    """
    is_on_time = F.coalesce(is_timely(first_day, last_day), F.lit(False))
    outputs = {
        F_SALES: all_sales(orders.where(is_on_time)),
        EXCLUDED_SALES: shipped(orders).where(~is_on_time),
    }
    writers = {
        table: _build_file_sink(warehouse, table, df) for table, df in outputs.items()
    }
    return [
        start(writer, warehouse, table.name, every) for table, writer in writers.items()
    ]


def hourly_city_sales(orders: DataFrame) -> DataFrame:
    """Aggregate shipped and refunded row counts and shipped revenue by hour and city, for batch or streaming input."""
    return (
        filter_shipped_or_refunded(orders, "date_time")
        .groupBy(hour_start("date_time").alias("hour_start"), "city_id")
        .agg(
            F.expr(f"count_if({IS_SHIPPED}) AS shipped_rows"),
            F.expr(f"count_if({IS_REFUNDED}) AS refunded_rows"),
            sum_or_zero("payment_amount", IS_SHIPPED).alias("revenue"),
        )
    )


def stream_hourly_city_sales(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert totals into `hourly_city_sales`, rewriting only the affected month partitions.

    There is no watermark, because one bad timestamp could advance it past all valid orders. The state holds one row
    per hour and city. Micro-batches contain cumulative totals rather than deltas, so retries are idempotent.
    """

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        warehouse.finish_rewrite(HOURLY_CITY_SALES)
        with cached(batch) as updates:
            months = collect_partition_values(updates, HOURLY_CITY_SALES)
            existing = warehouse.read(HOURLY_CITY_SALES).where(
                build_partition_filter(HOURLY_CITY_SALES, months)
            )
            join_keys = ["hour_start", "city_id"]
            merged = union_all(
                [
                    lookup(
                        existing, updates.select(*join_keys), join_keys, "left_anti"
                    ),
                    updates,
                ]
            )
            warehouse.rewrite_partitions(HOURLY_CITY_SALES, merged)

    totals = hourly_city_sales(orders).withColumn("month_id", month_key("hour_start"))
    return start(
        totals.writeStream.outputMode("update").foreachBatch(upsert),
        warehouse,
        HOURLY_CITY_SALES.name,
        every,
    )


def _build_file_sink(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataStreamWriter:
    writer = (
        conform_to_schema(df, table)
        .writeStream.format("parquet")
        .option("path", warehouse.sink_location(table))
    )
    return writer.partitionBy(table.partition) if table.partition else writer
