"""Named queries that train a model on a dataset folder and return its predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.customers import rfm_profiles
from tillbook.learning import demand, refund_risk, repeat, segments, tastes
from tillbook.operators.orders import filter_before_date
from tillbook.sources.dataset import LAST_STAGED_DAY, Dataset
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.warehouse import Warehouse


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 4)
) -> DataFrame:
    """Return each existing customer's probability of buying within four weeks of the cutoff, and the actual outcome."""
    customer_days = materialize(
        repeat.aggregate_customer_days(Dataset(spark, data_dir).orders)
    )
    model_path = new_scratch_path(spark, "model")
    repeat.train_repeat_purchase(customer_days, cutoff, model_path)
    return repeat.score_repeat_purchase(customer_days, cutoff, model_path)


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_STAGED_DAY + timedelta(days=1),
    horizon_days: int = 182,
) -> DataFrame:
    """Return each customer's expected revenue net of refunds over the horizon from the cutoff, and its three factors."""
    customer_days = materialize(
        repeat.aggregate_customer_days(
            filter_before_date(Dataset(spark, data_dir).orders, cutoff)
        )
    )
    model_path = new_scratch_path(spark, "model")
    repeat.train_customer_value(customer_days, cutoff, model_path, horizon_days)
    return repeat.score_customer_value(customer_days, cutoff, model_path, horizon_days)


def predict_refund_risk(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 11, 1),
    end: date = date(2024, 12, 1),
    training_days: int = refund_risk.TRAINING_DAYS,
) -> DataFrame:
    """Return the 30-day refund probability and the actual outcome for each purchase in [`start`, `end`).

    The classifier is trained on `training_days` days of labelled purchases. Its features use all earlier history.
    """
    purchase_days = materialize(
        refund_risk.purchase_days(Dataset(spark, data_dir).orders)
    )
    model_path = new_scratch_path(spark, "model")
    refund_risk.train_refund_risk(purchase_days, start, model_path, training_days)
    return refund_risk.score_refund_risk(purchase_days, start, end, model_path)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = LAST_STAGED_DAY
) -> DataFrame:
    """Fit and write five customer segments and their centroids; return each customer's RFM metrics and segment."""
    warehouse = Warehouse.in_scratch(spark)
    segments.write_segments(
        warehouse, rfm_profiles(Dataset(spark, data_dir).orders, as_of)
    )
    return warehouse.read(segments.CUSTOMER_SEGMENTS)


def forecast_item_demand(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 4)
) -> DataFrame:
    """Write and return each item's forecast and actual units for the four weeks starting at the cutoff."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace(
        demand.DEMAND_FORECASTS,
        demand.forecast_demand(Dataset(spark, data_dir).orders, cutoff),
    )
    return warehouse.read(demand.DEMAND_FORECASTS)


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer product categories, which the item dimension lacks, by community detection on the co-purchase graph."""
    return tastes.detect_item_communities(
        materialize(tastes.get_customer_items(Dataset(spark, data_dir).orders))
    )


def recommend_items(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Write and return the top ten recommendations per customer, based on purchases before the cutoff."""
    customer_items = materialize(
        tastes.get_customer_items(
            filter_before_date(Dataset(spark, data_dir).orders, cutoff)
        )
    )
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace(
        tastes.RECOMMENDATIONS,
        tastes.recommend(
            customer_items, tastes.detect_item_communities(customer_items)
        ),
    )
    return warehouse.read(tastes.RECOMMENDATIONS)
