"""Refund risk model: the probability that a purchase is followed by a refund of the same item."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.learning.glm import Glm
from tillbook.operators.joins import lookup
from tillbook.operators.orders import (
    IS_REFUNDED,
    IS_SHIPPED,
    filter_shipped_or_refunded,
)

FOLLOW_UP_DAYS = 30
TRAINING_DAYS = 90

# Lift compares an item's or customer's refunds with the number expected at the overall rate. Adding this pseudo-count
# to the numerator and denominator shrinks estimates from short histories towards the average.
_PRIOR_REFUNDS = 1.5

RISK_MODEL = Glm(
    "binomial",
    {
        **{
            f"{entity}_lift": f"""ln(coalesce({entity}_refunds, 0) + {_PRIOR_REFUNDS})
                - ln(coalesce({entity}_sales * overall_rate, 0) + {_PRIOR_REFUNDS})"""
            for entity in ("item", "customer")
        },
        "refunded_this_item_before": "log1p(coalesce(pair_refunds, 0))",
    },
)


def purchase_days(orders: DataFrame) -> DataFrame:
    """Count sales and refunds per customer, item and `sale_date`; `refunded` flags a refund in the follow-up window.

    The window runs over daily aggregates rather than order rows, so a high-volume account does not cause skew.
    """
    follow_up_window = (
        Window.partitionBy("customer_id", "item_id")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(0, FOLLOW_UP_DAYS)
    )
    return (
        filter_shipped_or_refunded(orders, "customer_id", "item_id", "date_time")
        .groupBy("customer_id", "item_id", F.to_date("date_time").alias("sale_date"))
        .agg(
            F.expr(f"count_if({IS_SHIPPED}) AS sales"),
            F.expr(f"count_if({IS_REFUNDED}) AS refunds"),
        )
        .withColumn("refunded", F.sum("refunds").over(follow_up_window) > 0)
    )


def train_refund_risk(
    daily_sales: DataFrame,
    cutoff: date,
    model_path: str,
    training_days: int = TRAINING_DAYS,
) -> None:
    """Train and save the model on the latest `training_days` of purchases whose follow-up ended before the cutoff."""
    end = cutoff - timedelta(days=FOLLOW_UP_DAYS)
    RISK_MODEL.train(
        _build_features(daily_sales, end - timedelta(days=training_days), end),
        "refunded",
        model_path,
    )


def score_refund_risk(
    daily_sales: DataFrame, start: date, end: date, model_path: str
) -> DataFrame:
    """Return the refund `probability` and the actual outcome for each purchase in [`start`, `end`)."""
    scored = RISK_MODEL.score(
        _build_features(daily_sales, start, end), model_path, "probability"
    )
    return scored.select(
        "customer_id", "item_id", "sale_date", "probability", "refunded"
    )


def _build_features(daily_sales: DataFrame, start: date, end: date) -> DataFrame:
    """Join purchases in [`start`, `end`) to their item and customer sales and refund totals from before `start`."""
    history = daily_sales.where(f"sale_date < DATE '{start}'")
    purchases = daily_sales.where(
        f"sales > 0 AND sale_date >= DATE '{start}' AND sale_date < DATE '{end}'"
    )
    for entity in ("item", "customer"):
        entity_totals = history.groupBy(f"{entity}_id").agg(
            F.expr(f"sum(sales) AS {entity}_sales"),
            F.expr(f"sum(refunds) AS {entity}_refunds"),
        )
        purchases = lookup(purchases, entity_totals, [f"{entity}_id"], "left")
    pair_keys = ["customer_id", "item_id"]
    refunded_pairs = (
        history.where("refunds > 0")
        .groupBy(*pair_keys)
        .agg(F.expr("sum(refunds) AS pair_refunds"))
    )
    overall_rate = history.selectExpr("try_divide(sum(refunds), sum(sales))").scalar()
    return lookup(purchases, refunded_pairs, pair_keys, "left").withColumn(
        "overall_rate", overall_rate
    )
