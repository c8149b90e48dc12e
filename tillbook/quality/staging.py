"""Data quality checks and profiling for the staging tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, union_all
from tillbook.operators.orders import IS_REFUNDED, IS_SHIPPED
from tillbook.schemas import EVENT_TIME_COLUMNS, Table
from tillbook.sources.scratch import materialize

# Conditions that cause the marts to drop or miscount an order row. A row may fail several checks.
ORDER_CHECKS = {
    "missing_key": "city_id IS NULL OR customer_id IS NULL OR item_id IS NULL",
    "missing_time": "date_time IS NULL",
    "unknown_status": f"status IS NULL OR NOT ({IS_SHIPPED} OR {IS_REFUNDED})",
    "bad_quantity": "quantity IS NULL OR quantity <= 0",
    "bad_amount": "payment_amount IS NULL OR payment_amount < 0",
}


def run_order_checks(orders: DataFrame) -> DataFrame:
    """Count the rows that fail each of `ORDER_CHECKS`, and the exact duplicates (`surplus_copies`), per load date.

    Row hashes identify duplicate candidates first, so only those rows are grouped by all columns.
    """
    failure_counts = orders.groupBy("load_date").agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in ORDER_CHECKS.items()
        ),
    )
    hashed_orders = orders.withColumn("row_hash", F.xxhash64(*orders.columns))
    duplicate_hashes = materialize(
        hashed_orders.groupBy("row_hash").count().where("count > 1").select("row_hash")
    )
    duplicate_counts = (
        hashed_orders.join(duplicate_hashes, "row_hash", "left_semi")
        .groupBy(*orders.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("load_date")
        .agg(F.expr("sum(copies - 1) AS surplus_copies"))
    )
    return lookup(failure_counts, duplicate_counts, ["load_date"], "left").fillna(
        {"surplus_copies": 0}
    )


def profile_load_volumes(
    staging: Mapping[Table, DataFrame],
    end_date: date,
    lookback_days: int = 7,
    factor: float = 1.5,
) -> DataFrame:
    """Compare each feed's daily row count after the snapshot with `usual_rows`, the rolling median of prior loads.

    Loads are expected through at least `end_date`. `is_unusual` flags days that have no staged rows or deviate from
    the median by `factor` or more. Duplicates within a file are never staged; see the journal's `duplicate_lines`.
    """
    feed_names = [feed.name for feed in staging]
    staged_df = union_all(
        df.selectExpr(f"'{feed.name}' AS feed", "load_date")
        for feed, df in staging.items()
    )
    daily_counts = (
        union_all(
            [
                staged_df,
                staged_df.sparkSession.sql(f"SELECT DATE '{end_date}' AS load_date"),
            ]
        )
        .groupBy("load_date")
        .agg(
            F.expr("count(feed) AS all_rows"),
            *(F.expr(f"count_if(feed = '{name}') AS {name}") for name in feed_names),
        )
    )
    feed_window = Window.partitionBy("feed").orderBy(F.unix_date("load_date"))
    is_outlier = (
        f"row_count >= usual_rows * {factor} OR row_count * {factor} <= usual_rows"
    )
    return (
        daily_counts.unpivot(["load_date", "all_rows"], feed_names, "feed", "row_count")
        .withColumn("has_begun", F.sum("all_rows").over(feed_window) > 0)
        .where("has_begun")
        .withColumn("previous", F.lag("load_date").over(feed_window))
        .selectExpr(
            "*",
            "explode(sequence(unix_date(previous) + 1, unix_date(load_date))) AS day",
        )
        .selectExpr(
            "feed",
            "date_from_unix_date(day) AS load_date",
            "if(day = unix_date(load_date), row_count, 0) AS row_count",
        )
        .withColumn(
            "usual_rows",
            F.expr("percentile(nullif(row_count, 0), 0.5)").over(
                feed_window.rangeBetween(-lookback_days, -1)
            ),
        )
        .withColumn("is_unusual", F.expr(f"coalesce({is_outlier}, row_count = 0)"))
    )


def profile_arrival_lags(staging: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows by arrival lag in days (negative if early), per feed and load date.

    `share_within` is the cumulative share of rows up to that lag, excluding rows with no event time.
    """
    lags = union_all(
        df.selectExpr(
            f"'{feed.name}' AS feed",
            "load_date",
            f"datediff(load_date, {EVENT_TIME_COLUMNS[feed]}) AS lag_days",
        )
        for feed, df in staging.items()
    )
    load_window = Window.partitionBy("feed", "load_date")
    dated_row_count = F.expr("sum(if(lag_days IS NULL, NULL, row_count))")
    return (
        lags.groupBy("feed", "load_date", "lag_days")
        .agg(F.expr("count(*) AS row_count"))
        .withColumn(
            "share_within",
            dated_row_count.over(load_window.orderBy("lag_days"))
            / dated_row_count.over(load_window),
        )
    )
