"""Named queries that run a batch job over a dataset folder and return its output.

Each query uses a new warehouse in the shared scratch folder, so the dataset is never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import days_between, key_of
from tillbook.operators.dimensions import CITY, CUSTOMER, DIMENSIONS, ITEM, Dimension
from tillbook.operators.joins import union_all
from tillbook.operators.orders import filter_business_date, loaded_after, loaded_by
from tillbook.operators.retention import f_customer_retention
from tillbook.plans import erasure, marts, merges, reports
from tillbook.plans.daily import catch_up, run_day
from tillbook.plans.load import LoadOptions, load_files, load_staging, next_load
from tillbook.schemas import (
    ACTIVITY,
    D_CALENDAR,
    D_CITY,
    D_CUSTOMER,
    D_ITEM,
    DIMENSION_TABLES,
    F_CUSTOMER_RETENTION,
    F_SALES,
    FEEDS,
    MARTS,
    ORDERS,
    RESEARCH,
    Table,
)
from tillbook.session import run_concurrently
from tillbook.sources.dataset import (
    FIRST_EXPORT_DAY,
    FIRST_STAGED_DAY,
    LAST_EXPORT_DAY,
    LAST_STAGED_DAY,
    SALES_DAY,
    Dataset,
)
from tillbook.sources.export import unpack_export
from tillbook.sources.landing import INCREMENT, SNAPSHOT, BadFileError, LandingFolder
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.warehouse import Warehouse, collect_partition_values

_log = logging.getLogger(__name__)


def first_day_run(
    spark: SparkSession, data_dir: str, day: date = FIRST_EXPORT_DAY
) -> DataFrame:
    """Initialize a warehouse from the three snapshots and return row counts and total amounts for its nine tables."""
    warehouse = Warehouse.in_scratch(spark)
    run_day(warehouse, _create_landing_folder(Dataset(spark, data_dir), day, day), day)
    return reports.table_totals(warehouse, [*FEEDS, *MARTS])


def daily_run(
    spark: SparkSession, data_dir: str, day: date = LAST_STAGED_DAY + timedelta(days=1)
) -> DataFrame:
    """Add one day's increments to the dataset's staging and dimensions, and return the rebuilt retention mart.

    If staging is empty, the snapshots are loaded instead.
    """
    data = Dataset(spark, data_dir)

    def unpack_required_files() -> LandingFolder:
        kind = next_load(Warehouse.in_scratch(spark, history=data.staging), day)
        file_filter = (
            f"kind = '{kind}' AND (kind = '{SNAPSHOT}' OR load_date = DATE '{day}')"
        )
        return unpack_export(
            data.feed_files.where(file_filter),
            data.feed_lines,
            new_scratch_path(spark, "landing"),
        )

    warehouse, landing = run_concurrently(
        spark, [partial(_create_warehouse_from_dataset, data), unpack_required_files]
    )
    run_day(warehouse, landing, day)
    return warehouse.read(F_CUSTOMER_RETENTION)


def catch_up_run(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_EXPORT_DAY,
    last_day: date = LAST_EXPORT_DAY,
) -> DataFrame:
    """Run every export day, simulating a restart between the second day's staging and marts, and return `f_sales`."""
    landing = _create_landing_folder(Dataset(spark, data_dir), first_day, last_day)
    interrupted = Warehouse.in_scratch(spark)
    catch_up(interrupted, landing, first_day, first_day)
    load_staging(interrupted, landing, min(first_day + timedelta(days=1), last_day))

    restarted = Warehouse(spark, interrupted.root)
    catch_up(restarted, landing, first_day, last_day)
    return restarted.read(F_SALES)


def stop_on_bad_file(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_EXPORT_DAY,
    last_day: date = LAST_EXPORT_DAY,
    max_damaged_share: float = 0.01,
) -> DataFrame:
    """Run the export days until a file is rejected as malformed, and return each day's run status."""
    landing = _create_landing_folder(Dataset(spark, data_dir), first_day, last_day)
    warehouse = Warehouse.in_scratch(spark)
    try:
        catch_up(
            warehouse,
            landing,
            first_day,
            last_day,
            options=LoadOptions(max_damaged_share=max_damaged_share),
        )
    except BadFileError as error:
        _log.warning("%s", error)
    return reports.run_outcomes(warehouse, first_day, last_day)


def load_staging_by_state(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_EXPORT_DAY,
    last_day: date = LAST_EXPORT_DAY,
) -> DataFrame:
    """Stage the export day by day into an empty warehouse and return the load statistics for each file."""
    landing = _create_landing_folder(Dataset(spark, data_dir), first_day, last_day)
    warehouse = Warehouse.in_scratch(spark)
    for day in days_between(first_day, last_day):
        load_staging(warehouse, landing, day)
    return warehouse.journal.loads()


def resume_stopped_first_load(
    spark: SparkSession, data_dir: str, day: date = FIRST_EXPORT_DAY
) -> DataFrame:
    """Interrupt the initial load after the orders, rerun it, stage the next day and return a summary of each load."""
    next_day = day + timedelta(days=1)
    landing = _create_landing_folder(Dataset(spark, data_dir), day, next_day)
    interrupted = Warehouse.in_scratch(spark)
    load_staging(interrupted, landing, day, feeds=[ORDERS])

    restarted = Warehouse(spark, interrupted.root)
    load_staging(restarted, landing, day)
    load_staging(restarted, landing, next_day)
    return reports.staged_loads(restarted)


def load_order_snapshot(
    spark: SparkSession, data_dir: str, day: date = FIRST_EXPORT_DAY
) -> DataFrame:
    """Stage the order snapshot and return the order table."""
    return _stage_feed(Dataset(spark, data_dir), ORDERS, day, day)


def load_order_increment(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 9)
) -> DataFrame:
    """Load one day's order file into a copy of the dataset's order table and return the full table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    landing, _ = run_concurrently(
        spark,
        [
            partial(_create_landing_folder, data, day, day, ORDERS),
            partial(warehouse.append, ORDERS, data.orders),
        ],
    )
    load_staging(warehouse, landing, day, feeds=[ORDERS], kind=INCREMENT)
    return warehouse.read(ORDERS)


def load_activity_feed(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_EXPORT_DAY,
    last_day: date = LAST_EXPORT_DAY,
) -> DataFrame:
    """Stage the activity snapshot and its increments, tolerating header drift, and return the activity table."""
    return _stage_feed(Dataset(spark, data_dir), ACTIVITY, first_day, last_day)


def load_research_feed(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_EXPORT_DAY,
    last_day: date = LAST_EXPORT_DAY,
) -> DataFrame:
    """Stage the market research snapshot and its increments, and return the research table."""
    return _stage_feed(Dataset(spark, data_dir), RESEARCH, first_day, last_day)


def update_d_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar from the earliest load, extend it from the later loads and return it."""
    staging = Dataset(spark, data_dir).staging
    earliest = _get_earliest_load_date(*staging.values())
    warehouse = Warehouse.in_scratch(spark)
    for load_filter in (loaded_by, loaded_after):
        marts.extend_calendar(
            warehouse,
            {feed: load_filter(df, earliest) for feed, df in staging.items()},
            earliest,
        )
    return warehouse.read(D_CALENDAR).drop("added_on")


def update_d_item(
    spark: SparkSession, data_dir: str, day: date = LAST_STAGED_DAY
) -> DataFrame:
    """Insert missing items into the stored dimension and return it."""
    return _extend_dimension(Dataset(spark, data_dir), ITEM, day)


def update_d_customer(
    spark: SparkSession, data_dir: str, day: date = LAST_STAGED_DAY
) -> DataFrame:
    """Insert missing customers, each with their maximum city id, into the stored dimension and return it."""
    return _extend_dimension(Dataset(spark, data_dir), CUSTOMER, day)


def update_d_city(
    spark: SparkSession, data_dir: str, day: date = LAST_STAGED_DAY
) -> DataFrame:
    """Insert missing cities into the stored dimension and return it."""
    return _extend_dimension(Dataset(spark, data_dir), CITY, day)


def rebuild_f_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the weekly retention mart from the full order log and return it."""
    warehouse = Warehouse.in_scratch(spark)
    marts.rebuild_retention(warehouse, Dataset(spark, data_dir).orders)
    return warehouse.read(F_CUSTOMER_RETENTION)


def refresh_marts_for_day(
    spark: SparkSession, data_dir: str, day: date = SALES_DAY
) -> DataFrame:
    """Refresh all six marts for one day and return row counts before and after, plus total amounts for the facts."""
    warehouse = _create_warehouse_from_dataset(Dataset(spark, data_dir))
    before = materialize(
        reports.table_totals(warehouse, MARTS).selectExpr(
            "table_name", "row_count AS rows_before"
        )
    )
    marts.refresh_marts(warehouse, day)
    after = reports.table_totals(warehouse, MARTS).withColumnRenamed(
        "row_count", "rows_after"
    )
    return before.join(after, "table_name")


def backfill_marts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_STAGED_DAY,
    last_day: date = LAST_STAGED_DAY,
) -> DataFrame:
    """Backfill empty marts for a date range in one pass and return the daily additions to each."""
    warehouse = Warehouse.in_scratch(spark, history=Dataset(spark, data_dir).staging)
    marts.backfill_marts(warehouse, first_day, last_day)
    return reports.daily_additions(warehouse, first_day, last_day)


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 6)
) -> DataFrame:
    """Erase customers inactive since the cutoff from a copy of the warehouse and return a per-table summary."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    sources = {
        ORDERS: data.orders,
        ACTIVITY: data.activity,
        D_CUSTOMER: data.stored(D_CUSTOMER),
        F_SALES: data.sales,
    }
    run_concurrently(
        spark, [partial(warehouse.append, table, df) for table, df in sources.items()]
    )
    return erasure.erase_inactive_customers(warehouse, cutoff)


def upsert_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the loads so that corrections replace earlier versions, and return one current row per order record."""
    return merges.current_orders(
        _build_merged_warehouse(Dataset(spark, data_dir), merges.upsert_orders)
    )


def item_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loads into the item name history and return every version with its validity range."""
    return _build_merged_warehouse(
        Dataset(spark, data_dir), merges.merge_item_names
    ).read(merges.ITEM_NAME_HISTORY)


def upsert_d_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored customers from the orders and return each customer's latest name, city and `change_kind`."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.append(merges.CURRENT_CUSTOMERS, data.stored(CUSTOMER.table))
    merges.upsert_customers(warehouse, data.orders)
    return merges.current_customers(warehouse).drop("load_date", "date_time")


def _create_landing_folder(
    data: Dataset, first_day: date, last_day: date, feed: Table | None = None
) -> LandingFolder:
    """Unpack the export files in the date range into a new landing folder, optionally for a single feed."""
    files = data.feed_files.where(
        f"load_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    )
    if feed:
        files = files.where(f"feed = '{feed.name}'")
    return unpack_export(
        files, data.feed_lines, new_scratch_path(data.spark, "landing")
    )


def _stage_feed(
    data: Dataset, feed: Table, first_day: date, last_day: date
) -> DataFrame:
    """Stage a feed's snapshot on the first day and its increments on later days, and return its table."""
    landing = _create_landing_folder(data, first_day, last_day, feed)
    files = [
        landing.find(feed, SNAPSHOT if day == first_day else INCREMENT, day)
        for day in days_between(first_day, last_day)
    ]
    warehouse = Warehouse.in_scratch(data.spark)
    load_files(warehouse, landing, files)
    return warehouse.read(feed)


def _create_warehouse_from_dataset(data: Dataset) -> Warehouse:
    """Create a warehouse that reads the dataset's staging in place and is seeded with copies of its dimensions."""
    warehouse = Warehouse.in_scratch(data.spark, history=data.staging)
    run_concurrently(
        data.spark,
        [
            partial(warehouse.append, dim.table, data.stored(dim.table))
            for dim in DIMENSIONS
        ],
    )
    return warehouse


def _extend_dimension(data: Dataset, dimension: Dimension, day: date) -> DataFrame:
    warehouse = Warehouse.in_scratch(data.spark)
    warehouse.append(dimension.table, data.stored(dimension.table))
    marts.extend_dimension(warehouse, dimension, data.orders, day, day)
    return warehouse.read(dimension.table).drop("added_on")


def _build_merged_warehouse(
    data: Dataset, merge: Callable[[Warehouse, DataFrame], None]
) -> Warehouse:
    """Create a warehouse and merge in the earliest order load, followed by the later loads."""
    orders = data.orders
    earliest = _get_earliest_load_date(orders)
    warehouse = Warehouse.in_scratch(data.spark)
    merge(warehouse, loaded_by(orders, earliest))
    merge(warehouse, loaded_after(orders, earliest))
    return warehouse


def _loads(data: Dataset) -> list[date]:
    """Return the sorted staging load dates. Empty staging counts as one empty load."""
    load_dates = union_all(df.select("load_date") for df in data.staging.values())
    return collect_partition_values(load_dates, ORDERS) or [FIRST_STAGED_DAY]


def _get_earliest_load_date(*staged_dfs: DataFrame) -> date:
    (earliest,) = (
        union_all(df.select("load_date") for df in staged_dfs)
        .selectExpr("min(load_date)")
        .first()
    )
    return earliest or FIRST_STAGED_DAY
