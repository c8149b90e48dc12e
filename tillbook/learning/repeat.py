"""Repeat purchase and customer lifetime value models.

Both models train on the most recent window of history as long as their horizon: features are computed as of the start
of the window, and labels come from purchases within it. If history is short, the value model uses a shorter label
window and scales the labels up to the horizon.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.learning.glm import Glm
from tillbook.operators.orders import (
    IS_REFUNDED,
    IS_SHIPPED,
    filter_shipped_or_refunded,
)
from tillbook.schemas import TOTAL_TYPE
from tillbook.sources.scratch import materialize

_BEHAVIOR_FEATURES = {
    "recency": "ln(recency_days)",
    "long_absence": "recency_days / 365",
    "tenure": "ln(tenure_days)",
    "frequency": "ln(purchase_days)",
    "bought_once": "purchase_days = 1",
    "last_month": "log1p(days_in_month)",
    "last_quarter": "log1p(days_in_quarter)",
}
REPEAT_MODEL = Glm("binomial", _BEHAVIOR_FEATURES)

# Scoring may see twice as much history as training. Use rates, since counts would grow with the length of history.
_RATE_FEATURES = {
    "frequency": "ln(purchase_days / (tenure_days + 30))",
    "last_quarter": "ln((days_in_quarter + 1) / (least(tenure_days, 91) + 30))",
}
PURCHASE_DAYS_MODEL = Glm("poisson", _BEHAVIOR_FEATURES | _RATE_FEATURES)

# Prior weight, in purchase days, for shrinking a customer's spend and refunds towards the overall average.
_PRIOR_DAYS = 5

_log = logging.getLogger(__name__)


def aggregate_customer_days(orders: DataFrame) -> DataFrame:
    """Aggregate shipped rows (`sales`) and amounts `spent` and `refunded` per customer and `day`, for both models."""
    return (
        filter_shipped_or_refunded(orders, "customer_id", "date_time")
        .groupBy("customer_id", F.to_date("date_time").alias("day"))
        .agg(
            F.expr(f"count_if({IS_SHIPPED}) AS sales"),
            F.expr(
                f"double(coalesce(sum(if({IS_REFUNDED}, abs(payment_amount), NULL)), 0)) AS refunded"
            ),
            F.expr(
                f"double(greatest(sum(if({IS_SHIPPED}, payment_amount, NULL)), 0)) AS spent"
            ),
        )
    )


def build_customer_features(
    customer_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each existing customer's features from before the cutoff; `later_days` counts purchase days in the horizon."""
    is_past_purchase = "sales > 0 AND age > 0"
    return (
        customer_days.selectExpr("*", f"datediff(DATE '{cutoff}', day) AS age")
        .where(f"age > {-horizon_days}")
        .groupBy("customer_id")
        .agg(
            F.expr(f"min(if({is_past_purchase}, age, NULL)) AS recency_days"),
            F.expr(f"max(if({is_past_purchase}, age, NULL)) AS tenure_days"),
            F.expr(f"count_if({is_past_purchase}) AS purchase_days"),
            F.expr(f"count_if({is_past_purchase} AND age <= 28) AS days_in_month"),
            F.expr(f"count_if({is_past_purchase} AND age <= 91) AS days_in_quarter"),
            F.expr("sum(if(age > 0, refunded, 0)) AS refunded"),
            F.expr("sum(if(age > 0, spent, 0)) AS spent"),
            F.expr("sum(if(age > 0, log1p(spent), 0)) AS log_spent"),
            F.expr("count_if(sales > 0 AND age <= 0) AS later_days"),
        )
        .where("purchase_days > 0")
    )


def train_repeat_purchase(
    customer_days: DataFrame, cutoff: date, model_path: str, horizon_days: int = 28
) -> None:
    """Train and save a model of repeat purchase probability within the horizon, using data before the cutoff."""
    REPEAT_MODEL.train(
        _build_training_examples(customer_days, cutoff, horizon_days),
        "later_days > 0",
        model_path,
    )


def score_repeat_purchase(
    customer_days: DataFrame, cutoff: date, model_path: str, horizon_days: int = 28
) -> DataFrame:
    """Return each existing customer's purchase `probability` and `bought_again` label for the horizon from the cutoff."""
    scored = REPEAT_MODEL.score(
        build_customer_features(customer_days, cutoff, horizon_days),
        model_path,
        "probability",
    )
    return scored.selectExpr(
        "customer_id", "probability", "later_days > 0 AS bought_again"
    )


def train_customer_value(
    customer_days: DataFrame, cutoff: date, model_path: str, horizon_days: int = 182
) -> None:
    """Train and save a model of a customer's purchase day count over the horizon, using data before the cutoff.

    The label window is the horizon or half of the history, whichever is shorter. History length is the 95th percentile
    of purchase age, since bad timestamps would otherwise inflate it.
    """
    past_purchases = customer_days.where(f"sales > 0 AND day < DATE '{cutoff}'")
    (history_days,) = past_purchases.selectExpr(
        f"coalesce(percentile(datediff(DATE '{cutoff}', day), 0.95), 0)"
    ).first()
    if history_days < 2:
        _log.warning(
            "there is too little history before %s to learn how often customers buy",
            cutoff,
        )
    label_window_days = min(horizon_days, max(int(history_days / 2), 1))
    label_expr = f"later_days * {horizon_days} / {label_window_days}"
    PURCHASE_DAYS_MODEL.train(
        _build_training_examples(customer_days, cutoff, label_window_days),
        label_expr,
        model_path,
    )


def score_customer_value(
    customer_days: DataFrame, cutoff: date, model_path: str, horizon_days: int = 182
) -> DataFrame:
    """Return each existing customer's expected revenue, net of refunds, over the horizon from the cutoff.

    The estimate is expected purchase days * spend per purchase day * (1 - refund share). Spend is compared with the
    average on a log scale, so that one outlier, such as a misplaced decimal point, does not inflate a customer's value.
    """
    customers = materialize(build_customer_features(customer_days, cutoff, 0))
    average = customers.selectExpr("""struct(
            sum(spent) / sum(purchase_days) AS spent,
            sum(log_spent) / sum(purchase_days) AS log_spent,
            sum(refunded) / sum(purchase_days) AS refunded
        )""")
    return (
        PURCHASE_DAYS_MODEL.score(customers, model_path, "predicted_days")
        .withColumn("average", average.scalar())
        .selectExpr(
            "customer_id",
            f"least(predicted_days, {horizon_days}) AS expected_purchase_days",
            f"""average.spent * exp((log_spent - purchase_days * average.log_spent) / (purchase_days + {_PRIOR_DAYS}))
                AS spend_per_purchase_day""",
            f"""least(coalesce(
                try_divide(refunded + {_PRIOR_DAYS} * average.refunded, spent + {_PRIOR_DAYS} * average.spent), 0
            ), 1) AS refund_share""",
        )
        .selectExpr(
            "*",
            f"""cast(expected_purchase_days * spend_per_purchase_day * (1 - refund_share) AS {TOTAL_TYPE})
                AS expected_net_revenue""",
        )
    )


def _build_training_examples(
    customer_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    return build_customer_features(
        customer_days, cutoff - timedelta(days=horizon_days), horizon_days
    )
