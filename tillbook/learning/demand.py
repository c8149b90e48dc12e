"""Weekly demand forecasting per item.

Weekly sales are noisy per item but stable in aggregate, so the forecast is top-down: the recent weekly total is
allocated in proportion to each item's exponentially smoothed sales. The decay factor is selected by backtesting.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.orders import shipped
from tillbook.schemas import Table
from tillbook.sources.scratch import materialize

DEMAND_FORECASTS = Table(
    "demand_forecasts",
    {
        "item_id": "bigint",
        "week_start": "date",
        "forecast_units": "double",
        "actual_units": "bigint",
    },
)

# Candidate weekly decay factors for exponential smoothing.
DECAYS = (0.2, 0.5, 0.7, 0.8, 0.9, 0.95, 0.98)
_RECENT_WEEKS = 3


def forecast_demand(
    orders: DataFrame, cutoff: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return weekly forecast and actual units from the cutoff onward for each item sold before it."""
    weekly_units = materialize(
        aggregate_weekly_units(orders, cutoff).where(f"week < {horizon_weeks}")
    )
    return (
        _compute_forecasts(
            weekly_units,
            0,
            horizon_weeks,
            [select_best_decay(weekly_units, horizon_weeks)],
        )
        .join(weekly_units.where("week >= 0"), ["item_id", "week"], "left")
        .selectExpr(
            "item_id",
            f"DATE '{cutoff}' + 7 * week AS week_start",
            "forecast_units",
            "coalesce(units, 0) AS actual_units",
        )
    )


def aggregate_weekly_units(orders: DataFrame, cutoff: date) -> DataFrame:
    """Sum shipped units per item and `week`. Week 0 starts at the cutoff, so historical weeks are negative."""
    return (
        shipped(orders, "item_id", "date_time")
        .where("quantity > 0")
        .groupBy(
            "item_id",
            F.expr(f"int(floor(datediff(date_time, DATE '{cutoff}') / 7)) AS week"),
        )
        .agg(F.expr("sum(quantity) AS units"))
    )


def select_best_decay(weekly_units: DataFrame, holdout_weeks: int) -> float:
    """Return the decay with the lowest absolute error when backtested on the last `holdout_weeks` of history."""
    errors = (
        _compute_forecasts(weekly_units, -holdout_weeks, holdout_weeks, DECAYS)
        .join(
            weekly_units.where(f"week BETWEEN {-holdout_weeks} AND -1"),
            ["item_id", "week"],
            "left",
        )
        .groupBy("decay")
        .agg(F.expr("sum(abs(forecast_units - coalesce(units, 0)))"))
    )
    error_by_decay = dict(errors.collect())
    return min(DECAYS, key=lambda decay: error_by_decay.get(decay, 0))


def _compute_forecasts(
    weekly_units: DataFrame,
    first_week: int,
    horizon_weeks: int,
    decays: Sequence[float],
) -> DataFrame:
    """Compute `forecast_units` per decay, item and week from `first_week` onward, using only earlier weeks."""
    history = weekly_units.where(f"week < {first_week}").select(
        "item_id",
        "units",
        F.expr(f"{first_week} - week AS age"),
        F.explode(F.lit(list(decays))).alias("decay"),
    )
    # Normalise the weights over the weeks since an item's first sale to avoid underestimating new items.
    levels = history.groupBy("decay", "item_id").agg(
        F.expr(
            "sum(units * pow(decay, age - 1)) * (1 - decay) / (1 - pow(decay, max(age))) AS level"
        ),
        F.expr(
            f"sum(if(age <= {_RECENT_WEEKS}, units, 0)) / least(max(age), {_RECENT_WEEKS}) AS recent"
        ),
    )
    scales = levels.groupBy("decay").agg(
        F.expr("if(sum(recent) > 0, sum(recent) / sum(level), 0) AS scale")
    )
    # Safe to broadcast: there is only one row per decay.
    return levels.join(F.broadcast(scales), "decay").selectExpr(
        "decay",
        "item_id",
        "level * scale AS forecast_units",
        f"explode(sequence({first_week}, {first_week + horizon_weeks - 1})) AS week",
    )
