"""End-to-end tests of the CLI, from landing files to published marts."""

from __future__ import annotations

import json
import uuid
from decimal import Decimal

import pytest

from tests import shop
from tests.building import deliver
from tests.comparing import to_multiset
from tests.shop import DAYS, MONDAY, SUNDAY, TUESDAY
from tillbook import BadFileError, LandingFolder, Warehouse
from tillbook.catalog import get_named_queries
from tillbook.cli import main
from tillbook.plans.merges import CURRENT_ORDERS
from tillbook.schemas import (
    ACTIVITY,
    D_CITY,
    D_CUSTOMER,
    D_ITEM,
    F_CUSTOMER_RETENTION,
    F_SALES,
)
from tillbook.streaming.carts import ABANDONED_CARTS
from tillbook.streaming.ingest import FIRST_DELIVERIES
from tillbook.streaming.sales import HOURLY_CITY_SALES


def tillbook(*words, **options):
    main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    return shop.deliver_all_files(
        LandingFolder(spark, str(tmp_path_factory.mktemp("landing")))
    ).root


@pytest.fixture(scope="module")
def built(spark, files):
    """Return a shared warehouse with all three days processed. Tests must treat it as read-only."""
    warehouse = Warehouse.in_scratch(spark)
    tillbook("run", files=files, warehouse=warehouse.root, day=SUNDAY)
    tillbook(
        "catch-up",
        files=files,
        warehouse=warehouse.root,
        first_day=SUNDAY,
        last_day=TUESDAY,
    )
    return warehouse


def test_load_and_refresh_as_separate_steps(files, warehouse):
    tillbook("load", files=files, warehouse=warehouse.root, day=SUNDAY)
    tillbook("stream", files=files, warehouse=warehouse.root)
    tillbook("refresh", warehouse=warehouse.root, day=SUNDAY)
    with pytest.raises(
        SystemExit,
        match="d_calendar, d_item, d_customer, d_city, f_sales, f_customer_retention",
    ):
        tillbook("verify", warehouse=warehouse.root, first_day=SUNDAY, last_day=TUESDAY)

    tillbook("backfill", warehouse=warehouse.root, first_day=MONDAY, last_day=TUESDAY)
    tillbook("verify", warehouse=warehouse.root, first_day=SUNDAY, last_day=TUESDAY)
    assert to_multiset(warehouse.read(F_SALES)) == to_multiset(shop.MART_ROWS[F_SALES])

    tillbook("merge", warehouse=warehouse.root, day=SUNDAY)
    assert (
        warehouse.read(CURRENT_ORDERS).count(),
        warehouse.read(F_SALES).count(),
    ) == (3, 7)


def test_load_options_and_erasure(warehouse, landing, tmp_path):
    load_args = {
        "files": shop.deliver_all_files(landing).root,
        "warehouse": warehouse.root,
        "day": SUNDAY,
    }
    column_spec = f"{ACTIVITY.name}.clicks=bigint"
    deliver(
        landing,
        ACTIVITY,
        None,
        "date_time,customer_id,clicks",
        "2020-02-29T10:00:00,77,3",
    )
    with pytest.raises(BadFileError):
        tillbook("load", **load_args, column=column_spec, max_damaged_share=0)

    tillbook(
        "load", "--ordinary-csv", **load_args, column=column_spec, max_damaged_share=0
    )
    tillbook("erase", warehouse=warehouse.root, cutoff=SUNDAY)
    statement = f"SELECT customer_id, clicks FROM {ACTIVITY.name}"
    tillbook(
        "sql",
        statement,
        warehouse=warehouse.root,
        column=column_spec,
        output=tmp_path / "result",
    )

    assert to_multiset(
        warehouse.spark.read.parquet(str(tmp_path / "result"))
    ) == to_multiset([(None, 3)])


def test_streaming_jobs_consume_delivered_loads(built, warehouse, tmp_path):
    for day in DAYS:
        tillbook("deliver", warehouse=built.root, inbox=tmp_path / "inbox", day=day)
    for job in (
        "dimensions",
        "sales",
        "retention",
        "first-deliveries",
        "hourly-sales",
        "abandoned-carts",
    ):
        tillbook("follow", job, inbox=tmp_path / "inbox", warehouse=warehouse.root)

    for table in (D_ITEM, D_CITY, D_CUSTOMER, F_SALES, F_CUSTOMER_RETENTION):
        assert to_multiset(warehouse.read(table)) == to_multiset(
            shop.MART_ROWS[table]
        ), table.name
    expected_counts = {FIRST_DELIVERIES: 11, HOURLY_CITY_SALES: 10, ABANDONED_CARTS: 1}
    assert {
        table: warehouse.read(table).count() for table in expected_counts
    } == expected_counts


def test_deliver_rejects_unstaged_day(warehouse, tmp_path):
    with pytest.raises(SystemExit, match="not staged yet"):
        tillbook(
            "deliver", warehouse=warehouse.root, inbox=tmp_path / "inbox", day=MONDAY
        )


def test_sql_and_totals_commands(spark, built, tmp_path, capsys):
    statement = "SELECT city_name, sum(payment_amount) AS revenue FROM f_sales JOIN d_city USING (city_id) GROUP BY 1"
    tillbook("sql", statement, warehouse=built.root, output=tmp_path / "result")
    tillbook("totals", warehouse=built.root)

    assert to_multiset(spark.read.parquet(str(tmp_path / "result"))) == to_multiset(
        [("Alpha", Decimal("35.75")), ("Gamma", 30)]
    )
    assert "|f_sales|6|67.75|" in capsys.readouterr().out.replace(" ", "")


def test_named_query_runs_against_warehouse(spark, built, tmp_path):
    output_path = str(tmp_path / "result")
    tillbook(
        "query",
        "retention_restatements",
        data=built.root,
        set=f"published_on={MONDAY}",
        output=output_path,
    )

    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        [(52, 200, 1, 0, 0, 1), (1, 200, 1, 1, 0, 1)]
    )


def test_rejects_unknown_query_or_parameter_and_lists_queries(capsys):
    with pytest.raises(SystemExit, match="no query named"):
        tillbook("query", "weather", data="unused")
    with pytest.raises(SystemExit, match="no parameter colour"):
        tillbook("query", "sales_rollup", data="unused", set="colour=red")

    tillbook("list")
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
