"""Tests of the daily job: daily runs, reruns, catch-ups and backfills of the same days must produce the same tables."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from tests import shop
from tests.building import list_data_files, deliver, orders
from tests.comparing import to_multiset
from tests.shop import DAYS, MONDAY, SUNDAY, TUESDAY
from tillbook import (
    LoadOptions,
    Warehouse,
    backfill_marts,
    catch_up,
    load_staging,
    refresh_marts,
    run_day,
)
from tillbook.functions.dates import days_between
from tillbook.plans import daily, marts
from tillbook.plans.reports import run_outcomes
from tillbook.schemas import (
    ACTIVITY,
    D_CALENDAR,
    D_ITEM,
    MALFORMED_LINE_TABLES,
    F_CUSTOMER_RETENTION,
    F_SALES,
    FEEDS,
    MARTS,
    ORDERS,
)
from tillbook.sources.dataset import Dataset
from tillbook.sources.landing import BadFileError


@pytest.fixture
def landing(landing):
    return shop.deliver_all_files(landing)


def assert_all_days_done(warehouse):
    assert [warehouse.read(feed).count() for feed in FEEDS] == [11, 2, 3]
    assert to_multiset(
        warehouse.read(D_CALENDAR).select("date_id", "added_on")
    ) == to_multiset(shop.CALENDAR_KEYS)
    for table, expected_rows in shop.MART_ROWS.items():
        assert to_multiset(warehouse.read(table)) == to_multiset(
            expected_rows
        ), table.name
    assert all(map(warehouse.journal.is_finished, DAYS))


def test_daily_runs_build_marts_and_reruns_are_idempotent(warehouse, landing):
    load_kinds = [
        {report.kind for report in run_day(warehouse, landing, day)} for day in DAYS
    ]
    assert load_kinds == [{"snapshot"}, {"increment"}, {"increment"}]
    assert_all_days_done(warehouse)

    for day in (TUESDAY, SUNDAY):
        run_day(warehouse, landing, day)
        assert_all_days_done(warehouse)


@pytest.mark.parametrize("days_per_pass", [1, 7])
def test_catch_up_completes_days_before_missing_day(warehouse, landing, days_per_pass):
    with pytest.raises(FileNotFoundError, match="2025-01-01"):
        catch_up(warehouse, landing, SUNDAY, TUESDAY + timedelta(days=2), days_per_pass)
    assert_all_days_done(warehouse)

    files_before = list_data_files(warehouse.root)
    assert catch_up(warehouse, landing, SUNDAY, TUESDAY, days_per_pass) == []
    assert list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize(
    "step", ["extend_calendar", "extend_dimension", "write_sales", "rebuild_retention"]
)
def test_restart_recovers_from_failed_step(
    spark, warehouse, landing, monkeypatch, step
):
    def fail(*_args):
        raise ConnectionError("the cluster went away")

    run_day(warehouse, landing, SUNDAY)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(marts, step, fail)
        catch_up(warehouse, landing, SUNDAY, TUESDAY)
    assert warehouse.journal.latest_finished() == SUNDAY

    reopened_warehouse = Warehouse(spark, warehouse.root)
    catch_up(reopened_warehouse, landing, SUNDAY, TUESDAY)
    assert_all_days_done(reopened_warehouse)


def test_catch_up_completes_each_day_before_staging_next(
    warehouse, landing, monkeypatch
):
    backfill_calls = []

    def record_backfill_call(_warehouse, first_day, last_day, **_kwargs):
        backfill_calls.append(
            (
                first_day,
                last_day,
                [day for day in DAYS if warehouse.journal.is_loaded(day)],
            )
        )

    monkeypatch.setattr(daily, "backfill_marts", record_backfill_call)
    catch_up(warehouse, landing, SUNDAY, TUESDAY)

    assert backfill_calls == [
        (SUNDAY, SUNDAY, [SUNDAY]),
        (MONDAY, MONDAY, [SUNDAY, MONDAY]),
        (TUESDAY, TUESDAY, list(DAYS)),
    ]


def test_daily_run_counts_orders_with_later_load_date(spark, warehouse, landing):
    warehouse.append(
        ORDERS,
        orders(spark, {"customer_id": 30, "item_id": 200, "load_date": "2025-02-01"}),
    )

    run_day(warehouse, landing, MONDAY)

    retention_df = warehouse.read(F_CUSTOMER_RETENTION).where("item_id = 200")
    assert to_multiset(retention_df) == to_multiset(
        [("weekly", 1, 200, 0, 1, 1, 0, Decimal("17.25"), 1)]
    )


def test_bad_file_blocks_day_until_corrected(warehouse, landing):
    options = LoadOptions(max_damaged_share=0.5)
    deliver(landing, ACTIVITY, MONDAY, "customer_id", "1", "x", "y")
    with pytest.raises(
        BadFileError, match="user_activity_log_inc.csv was not loaded: 2 of its 3"
    ):
        catch_up(warehouse, landing, SUNDAY, TUESDAY, options=options)

    assert to_multiset(run_outcomes(warehouse, SUNDAY, MONDAY)) == to_multiset(
        [(SUNDAY, True, None, 3, 1, 1, 2), (MONDAY, False, ACTIVITY.name, 7, 0, 0, 0)]
    )
    assert to_multiset(
        warehouse.read(MALFORMED_LINE_TABLES[ACTIVITY]).select("line_text")
    ) == to_multiset([("x",), ("y",)])
    assert to_multiset(warehouse.read(D_ITEM)) == to_multiset(
        shop.MART_ROWS[D_ITEM][:2]
    )

    deliver(landing, ACTIVITY, MONDAY, *shop.FILES[ACTIVITY, MONDAY])
    retry_reports = catch_up(warehouse, landing, SUNDAY, TUESDAY, options=options)
    assert {report.load_date for report in retry_reports} == {MONDAY, TUESDAY}
    assert_all_days_done(warehouse)


def test_catch_up_completes_partial_initial_load(warehouse, landing):
    load_staging(warehouse, landing, SUNDAY, feeds=[ORDERS])
    catch_up(warehouse, landing, SUNDAY, TUESDAY)
    assert_all_days_done(warehouse)


def test_catch_up_loads_day_refreshed_before_files_arrived(warehouse, landing):
    load_staging(warehouse, landing, SUNDAY)
    backfill_marts(warehouse, SUNDAY, MONDAY)
    catch_up(warehouse, landing, SUNDAY, TUESDAY)
    assert_all_days_done(warehouse)


def test_corrected_file_propagates_to_later_days(warehouse, landing):
    catch_up(warehouse, landing, SUNDAY, TUESDAY)
    added_line = (
        "8,forgotten,2024-12-31 10:00:00,1,Alpha,10,Ann,Lee,400,rye,1,1.00,shipped"
    )
    deliver(landing, ORDERS, MONDAY, *shop.FILES[ORDERS, MONDAY], added_line)
    load_staging(warehouse, landing, MONDAY)
    catch_up(warehouse, landing, SUNDAY, TUESDAY)

    assert to_multiset(warehouse.read(D_ITEM).where("item_id = 400")) == to_multiset(
        [(400, "rye", MONDAY)]
    )
    assert to_multiset(
        warehouse.read(F_SALES).where("item_id = 400").select("date_id")
    ) == to_multiset([(20241231,)])


def test_backfill_matches_daily_refreshes(spark, awkward_dataset):
    staging = Dataset(spark, awkward_dataset).staging
    first_day = MONDAY
    last_day = MONDAY + timedelta(days=2)
    daily_warehouse = Warehouse.in_scratch(spark, staging)
    backfill_warehouse = Warehouse.in_scratch(spark, staging)
    for day in days_between(first_day, last_day):
        refresh_marts(daily_warehouse, day)
    backfill_marts(backfill_warehouse, first_day, last_day)

    for table in MARTS:
        assert to_multiset(backfill_warehouse.read(table)) == to_multiset(
            daily_warehouse.read(table)
        ), table.name


def test_backfill_rejects_reversed_date_range(warehouse):
    with pytest.raises(ValueError, match="before it starts"):
        backfill_marts(warehouse, TUESDAY, MONDAY)
