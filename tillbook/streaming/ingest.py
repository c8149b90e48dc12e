"""Streaming ingestion jobs for staging, dimension loading and deduplication."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.dimensions import Dimension, find_new_members_by_day
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.orders import filter_not_null
from tillbook.plans.load import LoadOptions, load_files
from tillbook.schemas import ORDERS, Table
from tillbook.sources.landing import INCREMENT, LandingFolder
from tillbook.sources.scratch import cached
from tillbook.sources.warehouse import Warehouse, collect_partition_values
from tillbook.streaming.runner import start
from tillbook.streaming.state import with_running_totals

_log = logging.getLogger(__name__)

FIRST_DELIVERIES = Table(
    "first_deliveries", {**ORDERS.types, "batch_id": "bigint"}, partition="batch_id"
)


def stream_increments(
    warehouse: Warehouse,
    landing: LandingFolder,
    feed: Table,
    every: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Stage a feed's increment files as they arrive, in any order, exactly as the batch loader would.

    Each file overwrites its date partition, so micro-batch retries are idempotent. There is no watermark or
    deduplication state, because staging must retain late rows and duplicates across files.
    """

    def stage_batch(batch: DataFrame, _batch_id: int) -> None:
        # A file may arrive in parts, and identifying each record's first occurrence requires all available parts.
        deliveries = [
            landing.find(options.table(feed), INCREMENT, day)
            for day in collect_partition_values(batch, feed)
        ]
        load_files(warehouse, landing, deliveries, options)

    return start(
        landing.stream_arrivals(feed).writeStream.foreachBatch(stage_batch),
        warehouse,
        feed.name,
        every,
    )


def stream_dimension(
    warehouse: Warehouse,
    orders: DataFrame,
    dimension: Dimension,
    every: str | None = None,
) -> StreamingQuery:
    """Insert the dimension members for each new ID from its first load. Loads must arrive complete and in date order.

    IDs are checked against the dimension table itself, so micro-batch retries are idempotent.
    """

    def insert_new_members(batch: DataFrame, _batch_id: int) -> None:
        candidates = batch.withColumnRenamed("load_date", "added_on")
        warehouse.append(
            dimension.table,
            find_new_members_by_day(
                candidates, warehouse.read(dimension.table), dimension
            ),
        )

    members = orders.select(*dimension.table.data_columns, "load_date")
    return start(
        members.writeStream.foreachBatch(insert_new_members),
        warehouse,
        dimension.table.name,
        every,
    )


def stream_first_deliveries(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate order records, however late a duplicate arrives. Loads must arrive complete and in date order.

    Keyed state holds a row count per `uniq_id` and never expires, so previous output is never read. Each micro-batch
    writes its own partition and overwrites it on retry.
    """

    def deduplicate_batch(updates: DataFrame, batch_id: int) -> None:
        # Nearly all records occur only once, so their aggregate rows can be dropped.
        with cached(updates.where("NOT is_total OR copies > 1")) as batch, cached(
            find_duplicate_ids(batch)
        ) as duplicates:
            # count() materializes the cache so Spark knows its size and, if it is small, avoids shuffling full rows.
            _log.info("micro-batch %d repeats %d records", batch_id, duplicates.count())
            deduplicated = first_deliveries(
                batch.where("NOT is_total").select(*ORDERS.columns), duplicates
            )
            warehouse.replace_partitions(
                FIRST_DELIVERIES, deduplicated.withColumn("batch_id", F.lit(batch_id))
            )

    orders_and_counts = with_running_totals(
        orders.withColumn("copies", F.lit(1)), ["uniq_id"], {"copies": "sum"}
    )
    writer = orders_and_counts.writeStream.outputMode("update").foreachBatch(
        deduplicate_batch
    )
    return start(writer, warehouse, FIRST_DELIVERIES.name, every)


def find_duplicate_ids(batch: DataFrame) -> DataFrame:
    """Return each duplicated ID with the `load_date` to keep, or null if an earlier micro-batch already emitted it."""
    already_emitted = "sum(if(is_total, copies, -copies)) > 0"
    return (
        filter_not_null(batch, "uniq_id")
        .groupBy("uniq_id")
        .agg(
            F.expr("bool_or(is_total) AS repeats"),
            F.expr(f"if({already_emitted}, NULL, min(load_date)) AS load_date"),
        )
        .where("repeats")
        .drop("repeats")
    )


def first_deliveries(orders: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the distinct rows from each duplicated ID's retained load, plus all other rows, including null IDs.

    Both joins use `uniq_id` as the only join key, so they share one scan and one shuffle of the orders if
    `duplicates` is too large to broadcast.
    """
    first_loads = duplicates.withColumnRenamed("load_date", "passing_load")
    # No row predates `passing_load`, so <= is equivalent to =, which Spark would treat as an additional join key.
    in_first_load = (
        "load_date <= passing_load OR coalesce(load_date, passing_load) IS NULL"
    )
    deduplicated = (
        lookup(orders, first_loads, ["uniq_id"])
        .where(in_first_load)
        .drop("passing_load")
        .distinct()
    )
    return union_all(
        [lookup(orders, first_loads, ["uniq_id"], "left_anti"), deduplicated]
    )
