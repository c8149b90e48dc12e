"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.customers import get_purchases
from tillbook.functions.dates import period_start
from tillbook.functions.money import from_cents
from tillbook.operators.dimensions import DIMENSIONS
from tillbook.operators.orders import shipped
from tillbook.schemas import Table

DAILY_BUYER_SKETCHES = Table(
    "daily_buyer_sketches",
    {
        "sale_date": "date",
        "city_id": "bigint",
        "order_rows": "bigint",
        "sketch": "binary",
    },
)
WEEKLY_BUYER_SKETCHES = Table(
    "weekly_buyer_sketches", {"week_start": "date", "sketch": "binary"}
)

PAYMENT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# HyperLogLog with 2^13 registers: at most 8 KB, with a standard error of 1.2%.
_HLL_LG_K = 13
# Theta sketches of 2^15 hashes: at most 512 KB, with a standard error of 0.6% of the union.
_THETA_LG_K = 15
# KLL sketches with this k have a rank error of about 0.04%.
_KLL_K = 8192
# A frequent-items sketch with this many counters has an error below 0.1% of the total row count.
_MAX_ITEMS_TRACKED = 4096
# Shard key for merging large groups in two stages, so that no single task receives every partial sketch.
_SHARD = "spark_partition_id() % 256 AS shard"


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers and an exact count of shipped rows per date and city."""
    return (
        get_purchases(orders)
        .groupBy("sale_date", "city_id")
        .agg(
            F.expr("count(*) AS order_rows"),
            F.hll_sketch_agg("customer_id", _HLL_LG_K).alias("sketch"),
        )
    )


def estimate_buyers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Return each city's row count and estimated distinct buyers per week, per month and over all time."""
    periods_expr = """stack(3,
        'weekly', trunc(sale_date, 'week'), 'monthly', trunc(sale_date, 'month'), 'all', NULL
    ) AS (period_name, period_start)"""
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("period_name", "period_start", "city_id")
        .agg(
            F.expr("sum(order_rows) AS order_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers"),
        )
    )


def weekly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a theta sketch of buyers per week. Unlike HyperLogLog, theta sketches support intersection."""
    return (
        get_purchases(orders)
        .groupBy(period_start("sale_date", "week").alias("week_start"), F.expr(_SHARD))
        .agg(F.theta_sketch_agg("customer_id", _THETA_LG_K).alias("sketch"))
        .groupBy("week_start")
        .agg(F.theta_union_agg("sketch", _THETA_LG_K).alias("sketch"))
    )


def estimate_week_overlaps(
    weekly_sketches: DataFrame, num_weeks: int = 12
) -> DataFrame:
    """Estimate each week's buyer overlap with each of the next `num_weeks` weeks, skipping weeks without sales."""
    return (
        weekly_sketches.selectExpr(
            "*", f"explode(sequence(1, {num_weeks})) AS weeks_later"
        )
        .selectExpr("*", "week_start + 7 * weeks_later AS later_week")
        .join(
            weekly_sketches.selectExpr(
                "week_start AS later_week", "sketch AS later_sketch"
            ),
            "later_week",
        )
        .selectExpr(
            "week_start",
            "later_week",
            "theta_sketch_estimate(theta_intersection(sketch, later_sketch)) AS shared_buyers",
        )
    )


def estimate_payment_quantiles(
    orders: DataFrame, quantiles: Mapping[str, float] = PAYMENT_QUANTILES
) -> DataFrame:
    """Estimate quantiles of shipped payments per city and overall. Each estimate is an observed payment amount."""
    return (
        shipped(orders, "payment_amount")
        .groupBy("city_id", F.expr(_SHARD))
        .agg(
            F.expr(
                f"kll_sketch_agg_bigint(bigint(payment_amount * 100), {_KLL_K}) AS sketch"
            )
        )
        .rollup("city_id")
        .agg(
            F.expr("if(grouping(city_id) = 1, 'total', 'city') AS rollup_level"),
            F.expr(f"kll_merge_agg_bigint(sketch, {_KLL_K}) AS sketch"),
        )
        .select(
            "rollup_level",
            "city_id",
            F.expr("kll_sketch_get_n_bigint(sketch) AS order_rows"),
            *(
                from_cents(
                    f"kll_sketch_get_quantile_bigint(sketch, {probability}D)"
                ).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


def find_heavy_hitters(orders: DataFrame) -> DataFrame:
    """Find customers, items and cities that occur in at least 1% of rows, in one scan without shuffling by key.

    The reporting threshold is an estimated frequency of 0.75% to allow for sketch error: every id at or above 1% is
    returned, and none below 0.5%.
    """
    partial_sketches = orders.groupBy(F.expr(_SHARD)).agg(
        F.expr("count(*) AS all_rows"),
        *(
            F.expr(
                f"approx_top_k_accumulate({dim.key}, {_MAX_ITEMS_TRACKED}) AS {dim.name}"
            )
            for dim in DIMENSIONS
        ),
    )
    # At most 200 ids can each account for 0.5% of rows. Grouping by a constant yields no rows for empty input, where
    # merging the sketches would fail.
    top_keys = partial_sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.expr("sum(all_rows) AS all_rows"),
        *(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({dim.name}, {_MAX_ITEMS_TRACKED}), 200) AS {dim.name}"
            )
            for dim in DIMENSIONS
        ),
    )
    return (
        top_keys.unpivot(
            "all_rows", [dim.name for dim in DIMENSIONS], "dimension_name", "leaders"
        )
        .selectExpr(
            "all_rows", "dimension_name", "inline(leaders) AS (key_id, estimated_rows)"
        )
        .where("key_id IS NOT NULL AND estimated_rows >= all_rows * 0.0075")
        .drop("all_rows")
    )
