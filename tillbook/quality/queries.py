"""Named data quality audits over a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.dimensions import DIMENSIONS
from tillbook.plans.marts import backfill_marts
from tillbook.quality import feeds, integrity, marts, staging
from tillbook.sources.dataset import FIRST_STAGED_DAY, LAST_STAGED_DAY, Dataset
from tillbook.sources.warehouse import Warehouse


def quarantine_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every exported line that a load would reject to a quarantine table and return that table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace(
        feeds.QUARANTINE, feeds.damaged_lines(data.feed_files, data.feed_lines)
    )
    return warehouse.read(feeds.QUARANTINE)


def dropped_duplicates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported lines dropped by deduplication and whether each differs from the retained first line."""
    data = Dataset(spark, data_dir)
    return feeds.find_dropped_duplicates(data.feed_files, data.feed_lines)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every exported file to catch header drift and spikes in nulls before loading."""
    data = Dataset(spark, data_dir)
    return feeds.profile_columns(data.feed_files, data.feed_lines)


def staging_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order load for rows that the marts would drop, miscount or double-count."""
    return staging.run_order_checks(Dataset(spark, data_dir).orders)


def unusual_loads(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_STAGED_DAY,
    factor: float = 1.5,
) -> DataFrame:
    """Compare each day's staged row count with the previous week to detect missing, truncated or duplicated loads."""
    return staging.profile_load_volumes(
        Dataset(spark, data_dir).staging, last_day, factor=factor
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how late or early each feed's rows arrive, to size the lookback window for a refresh."""
    return staging.profile_arrival_lags(Dataset(spark, data_dir).staging)


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders' foreign keys that are missing, duplicated or named differently in the stored dimensions."""
    data = Dataset(spark, data_dir)
    return marts.audit_dimension_keys(
        data.orders,
        {dimension: data.stored(dimension.table) for dimension in DIMENSIONS},
    )


def sales_retention_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_STAGED_DAY,
    last_day: date = LAST_STAGED_DAY,
) -> DataFrame:
    """Reconcile weekly revenue between the sales fact and the retention mart."""
    return marts.reconcile_revenue(Dataset(spark, data_dir).orders, first_day, last_day)


def resent_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue comes from order records that were resent or later corrected."""
    return marts.audit_resent_revenue(Dataset(spark, data_dir).orders)


def verify_marts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_STAGED_DAY,
    last_day: date = LAST_STAGED_DAY,
) -> DataFrame:
    """Build the range's marts, validate them against staging and return the checked and failed key counts per mart."""
    warehouse = Warehouse.in_scratch(spark, history=Dataset(spark, data_dir).staging)
    backfill_marts(warehouse, first_day, last_day)
    return integrity.verify_marts(warehouse, first_day, last_day)


def retention_restatements(
    spark: SparkSession, data_dir: str, published_on: date = FIRST_STAGED_DAY
) -> DataFrame:
    """Return the published retention rows that later loads changed."""
    return marts.find_restatements(Dataset(spark, data_dir).orders, published_on)
