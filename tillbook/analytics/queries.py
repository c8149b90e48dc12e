"""Named analytics queries over a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    accounts,
    activity,
    baskets,
    customers,
    prices,
    refunds,
    sales,
    sampling,
    sketches,
)
from tillbook.operators.dimensions import DIMENSIONS
from tillbook.schemas import ACTIVITY, D_CITY, D_ITEM, ORDERS
from tillbook.sources.dataset import LAST_STAGED_DAY, Dataset
from tillbook.sources.warehouse import Warehouse


def net_sales_with_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per item net of refunds, which the sales fact table excludes."""
    return sales.compute_net_sales(Dataset(spark, data_dir).orders)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and buyers by year, month and city, with subtotals and city names."""
    dataset = Dataset(spark, data_dir)
    return sales.rollup(dataset.orders, dataset.stored(D_CITY))


def top_items_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by revenue per city and month, with names from the item dimension."""
    dataset = Dataset(spark, data_dir)
    return sales.get_top_items(dataset.orders, dataset.stored(D_ITEM))


def item_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, rolling 7-day revenue and week-over-week growth per item."""
    return sales.compute_revenue_trend(Dataset(spark, data_dir).orders)


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify items as A, B or C by cumulative share of quarterly revenue."""
    return sales.assign_abc_classes(Dataset(spark, data_dir).orders)


def sales_against_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shop's monthly revenue per item with market research figures for other outlets."""
    dataset = Dataset(spark, data_dir)
    return sales.compare_with_research(dataset.orders, dataset.research)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipped orders priced far from their item's median, such as those with a misplaced decimal point."""
    return prices.find_price_outliers(Dataset(spark, data_dir).orders)


def item_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity from units per order and unit price."""
    return prices.estimate_price_elasticity(Dataset(spark, data_dir).orders)


def match_refunds_to_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the shipment that it most likely reverses, if any."""
    return refunds.match_refunds(Dataset(spark, data_dir).orders)


def item_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's refund rate among its buyers and compare it with the overall rate."""
    return refunds.compute_refund_rates(Dataset(spark, data_dir).orders)


def retention_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly retention, classifying customers per period and counting refunds per item."""
    return customers.retention_by_period(Dataset(spark, data_dir).orders)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend in later weeks for each weekly cohort of first-time buyers."""
    return customers.compute_cohort_retention(Dataset(spark, data_dir).orders)


def weekly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in buyers into first-time, retained, resumed and lapsed customers."""
    return customers.compute_weekly_flows(Dataset(spark, data_dir).orders)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = LAST_STAGED_DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).orders, as_of)


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics on the time between repeat purchases."""
    return customers.compute_monthly_gap_statistics(Dataset(spark, data_dir).orders)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct buyer counts per day and over rolling 7-day and 28-day windows."""
    return customers.count_rolling_buyers(Dataset(spark, data_dir).orders)


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into accounts based on shared order records."""
    return accounts.link_accounts(Dataset(spark, data_dir).orders)


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's site activity and flag sessions that led to an order."""
    dataset = Dataset(spark, data_dir)
    return activity.sessionize(dataset.activity, dataset.orders)


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily customer conversion funnel: visit, view, cart and shipped order."""
    dataset = Dataset(spark, data_dir)
    return activity.build_funnel(dataset.activity, dataset.orders)


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of items bought in the same checkout and compute their lift."""
    return baskets.find_item_pairs(Dataset(spark, data_dir).orders)


def anchor_item_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by centrality in the co-purchase graph."""
    return baskets.rank_anchor_items(Dataset(spark, data_dir).orders)


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size across checkouts."""
    return baskets.find_frequent_itemsets(Dataset(spark, data_dir).orders)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per date and city, then merge them to estimate weekly, monthly and all-time buyers."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace(
        sketches.DAILY_BUYER_SKETCHES,
        sketches.daily_buyer_sketches(Dataset(spark, data_dir).orders),
    )
    return sketches.estimate_buyers_by_period(
        warehouse.read(sketches.DAILY_BUYER_SKETCHES)
    )


def approx_week_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly buyer sketches, then intersect them to estimate overlap with each of the next twelve weeks."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace(
        sketches.WEEKLY_BUYER_SKETCHES,
        sketches.weekly_buyer_sketches(Dataset(spark, data_dir).orders),
    )
    return sketches.estimate_week_overlaps(
        warehouse.read(sketches.WEEKLY_BUYER_SKETCHES)
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payments, per city and overall."""
    return sketches.estimate_payment_quantiles(Dataset(spark, data_dir).orders)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers, items and cities in the order log, such as shared accounts."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).orders)


def sample_customer_histories(
    spark: SparkSession, data_dir: str, share: float = 0.1
) -> DataFrame:
    """Write the full histories of a deterministic sample of customers and return row counts per customer."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    sampling.write_sample(
        warehouse, {ORDERS: dataset.orders, ACTIVITY: dataset.activity}, share
    )
    return sampling.count_rows_per_customer(warehouse)
