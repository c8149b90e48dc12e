"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tillbook.catalog import get_named_queries
from tillbook.operators.dimensions import DIMENSIONS
from tillbook.operators.orders import filter_load_date
from tillbook.plans.daily import catch_up, run_day
from tillbook.plans.erasure import erase_inactive_customers
from tillbook.plans.load import LoadOptions, load_staging
from tillbook.plans.marts import backfill_marts, refresh_marts
from tillbook.plans.merges import compact, merge_day
from tillbook.plans.publish import publish_dimensions, publish_facts, publish_staging
from tillbook.plans.reports import table_totals
from tillbook.quality.integrity import verify_marts
from tillbook.schemas import (
    ACTIVITY,
    MALFORMED_LINE_TABLES,
    DIMENSION_TABLES,
    F_CUSTOMER_RETENTION,
    F_SALES,
    FEEDS,
    MARTS,
    ORDERS,
)
from tillbook.session import get_session
from tillbook.sources.database import Database
from tillbook.sources.inbox import Inbox
from tillbook.sources.journal import LoadReport
from tillbook.sources.landing import LandingFolder
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import carts, ingest, retention, sales
from tillbook.streaming.runner import await_streams

_OPTIONS = {
    "--files": {
        "required": True,
        "help": "the landing folder with the delivered CSV files",
    },
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--inbox": {
        "required": True,
        "help": "the folder through which loads reach the streaming jobs",
    },
    "--day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the business date, as yyyy-MM-dd",
    },
    "--first-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first business date of the range",
    },
    "--last-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the last business date of the range",
    },
    "--days-per-pass": {
        "type": int,
        "default": 1,
        "help": "how many increments may share one pass over the marts",
    },
    "--column": {
        "action": "append",
        "default": [],
        "metavar": "FEED.NAME=TYPE",
        "help": "a further column to stage",
    },
    "--ordinary-csv": {
        "action": "store_true",
        "help": "accept ISO times, fractional seconds and quoted line breaks",
    },
    "--max-damaged-share": {
        "type": float,
        "help": "stop at a file with more than this share of damaged lines",
    },
    "--cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first date that counts as recent",
    },
    "--staging": {"action": "store_true", "help": "publish the staging tables too"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when done"
    },
    "--url": {"required": True, "help": "the database's JDBC URL"},
    "--schema": {"help": "the database schema that holds the tables"},
    "--jdbc-options": {
        "type": Path,
        "help": "a JSON file of Spark JDBC options, such as user and password",
    },
    "--everything": {
        "action": "store_true",
        "help": "replace the database's tables whole, not just the day's rows",
    },
    "job": {
        "choices": (
            "dimensions",
            "first-deliveries",
            "sales",
            "hourly-sales",
            "retention",
            "abandoned-carts",
        )
    },
    "statement": {"help": "a Spark SQL query over the staging tables and marts"},
    "name": {"help": "a name that the list command shows"},
    "--data": {
        "required": True,
        "help": "a dataset folder or a warehouse's root folder",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a date or number of the query's",
    },
    "--output": {
        "help": "a new folder for the result, as Parquet; without it the first rows are shown"
    },
}


def _run(args: Namespace) -> None:
    """Stage one day's files and refresh the marts."""
    _print_load_reports(
        run_day(
            _warehouse(args),
            _get_landing_folder(args),
            args.day,
            _build_load_options(args),
        )
    )


def _catch_up(args: Namespace) -> None:
    """Run the daily pipeline for the incomplete days in a date range, in order."""
    date_range = (args.first_day, args.last_day)
    _print_load_reports(
        catch_up(
            _warehouse(args),
            _get_landing_folder(args),
            *date_range,
            args.days_per_pass,
            _build_load_options(args),
        )
    )


def _load(args: Namespace) -> None:
    """Stage one day's files."""
    _print_load_reports(
        load_staging(
            _warehouse(args),
            _get_landing_folder(args),
            args.day,
            options=_build_load_options(args),
        )
    )


def _refresh(args: Namespace) -> None:
    """Refresh the marts from staging for one day."""
    refresh_marts(_warehouse(args), args.day)


def _backfill(args: Namespace) -> None:
    """Backfill the marts from staging for a date range in one pass."""
    backfill_marts(_warehouse(args), args.first_day, args.last_day)


def _merge(args: Namespace) -> None:
    """Merge one day's corrections, renames and late-arriving sales."""
    merge_day(_warehouse(args), args.day)


def _compact(args: Namespace) -> None:
    """Compact the merged changes into the current orders and customers tables."""
    compact(_warehouse(args))


def _erase(args: Namespace) -> None:
    """Erase the ids and names of customers who have been inactive since the cutoff date."""
    for row in erase_inactive_customers(_warehouse(args), args.cutoff).collect():
        print(json.dumps(row.asDict()))


def _verify(args: Namespace) -> None:
    """Reconcile the marts against staging for a date range and fail on any mismatch."""
    checks = verify_marts(_warehouse(args), args.first_day, args.last_day).collect()
    for check in checks:
        print(json.dumps(check.asDict()))
    failed_tables = [check.table_name for check in checks if check.failed]
    if failed_tables:
        raise SystemExit(
            f"these marts disagree with staging: {', '.join(failed_tables)}"
        )


def _publish(args: Namespace) -> None:
    """Publish one day's dimension rows and sales, and the retention mart, to a database."""
    warehouse = _warehouse(args)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    database = Database(warehouse.spark, args.url, options, args.schema)
    day = None if args.everything else args.day
    written = publish_dimensions(
        database, {table: warehouse.read(table) for table in DIMENSION_TABLES}, day
    )
    written |= publish_facts(
        database, warehouse.read(F_SALES), warehouse.read(F_CUSTOMER_RETENTION), day
    )
    if args.staging:
        feeds = map(LoadOptions(_parse_extra_columns(args)).table, FEEDS)
        written |= publish_staging(
            database, {feed: warehouse.read(feed) for feed in feeds}, day
        )
    print(json.dumps(written))


def _stream(args: Namespace) -> None:
    """Stage each feed's incremental files that have arrived since the last run."""
    warehouse = _warehouse(args)
    landing = _get_landing_folder(args)
    await_streams(
        *(
            ingest.stream_increments(
                warehouse, landing, feed, args.every, _build_load_options(args)
            )
            for feed in FEEDS
        )
    )


def _deliver(args: Namespace) -> None:
    """Write one day's staged orders and activity to the inbox for the streaming jobs."""
    warehouse = _warehouse(args)
    if not warehouse.journal.is_loaded(args.day):
        raise SystemExit(
            f"{args.day} is not staged yet, and a day can be delivered only once"
        )
    for feed in (ORDERS, ACTIVITY):
        Inbox(warehouse.spark, feed, args.inbox).deliver(
            str(args.day), filter_load_date(warehouse.read(feed), args.day)
        )


def _follow(args: Namespace) -> None:
    """Run a streaming job on the loads delivered since the last run."""
    warehouse, interval = _warehouse(args), args.every
    orders, activity = (
        Inbox(warehouse.spark, feed, args.inbox).stream() for feed in (ORDERS, ACTIVITY)
    )
    match args.job:
        case "dimensions":
            await_streams(
                *(
                    ingest.stream_dimension(warehouse, orders, dim, interval)
                    for dim in DIMENSIONS
                )
            )
        case "first-deliveries":
            await_streams(ingest.stream_first_deliveries(warehouse, orders, interval))
        case "sales":
            await_streams(*sales.stream_sales(warehouse, orders, every=interval))
        case "hourly-sales":
            await_streams(sales.stream_hourly_city_sales(warehouse, orders, interval))
        case "retention":
            await_streams(retention.stream_retention(warehouse, orders, interval))
        case "abandoned-carts":
            await_streams(
                carts.stream_abandoned_carts(warehouse, activity, orders, interval)
            )


def _totals(args: Namespace) -> None:
    """Show the row count and total amount for each staging table and mart."""
    table_totals(_warehouse(args), [*FEEDS, *MARTS]).orderBy("table_name").show(
        truncate=False
    )


def _sql(args: Namespace) -> None:
    """Query the warehouse with Spark SQL."""
    warehouse = _warehouse(args)
    warehouse.register_views(
        [
            *map(LoadOptions(_parse_extra_columns(args)).table, FEEDS),
            *MALFORMED_LINE_TABLES.values(),
            *MARTS,
        ]
    )
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def _list(_args: Namespace) -> None:
    """List the named queries and their parameters."""
    for name, query in get_named_queries().items():
        parameters = "".join(
            f" [{parameter}={default}]"
            for parameter, default in _get_query_defaults(query).items()
        )
        print(f"{name}{parameters}: {query.__doc__.splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a named query over a dataset directory or a warehouse."""
    query = get_named_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"there is no query named {args.name}; the list command shows them all"
        )
    query_kwargs = _get_query_defaults(query)
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in query_kwargs:
            raise SystemExit(
                f"{args.name} has no parameter {name}; the list command shows them all"
            )
        param_type = type(query_kwargs[name])
        query_kwargs[name] = (
            date.fromisoformat(raw_value)
            if param_type is date
            else param_type(raw_value)
        )
    _write_or_show(query(get_session(), args.data, **query_kwargs), args.output)


_LOAD_FLAGS = [
    "--files",
    "--warehouse",
    "--column",
    "--ordinary-csv",
    "--max-damaged-share",
]
_DATABASE_FLAGS = ["--url", "--schema", "--jdbc-options"]
_COMMANDS: dict[str, tuple[Callable[[Namespace], None], list[str]]] = {
    "run": (_run, [*_LOAD_FLAGS, "--day"]),
    "catch-up": (
        _catch_up,
        [*_LOAD_FLAGS, "--first-day", "--last-day", "--days-per-pass"],
    ),
    "load": (_load, [*_LOAD_FLAGS, "--day"]),
    "refresh": (_refresh, ["--warehouse", "--day"]),
    "backfill": (_backfill, ["--warehouse", "--first-day", "--last-day"]),
    "merge": (_merge, ["--warehouse", "--day"]),
    "compact": (_compact, ["--warehouse"]),
    "erase": (_erase, ["--warehouse", "--cutoff"]),
    "verify": (_verify, ["--warehouse", "--first-day", "--last-day"]),
    "publish": (
        _publish,
        [
            "--warehouse",
            "--day",
            *_DATABASE_FLAGS,
            "--everything",
            "--staging",
            "--column",
        ],
    ),
    "stream": (_stream, [*_LOAD_FLAGS, "--every"]),
    "deliver": (_deliver, ["--warehouse", "--inbox", "--day"]),
    "follow": (_follow, ["job", "--inbox", "--warehouse", "--every"]),
    "totals": (_totals, ["--warehouse"]),
    "sql": (_sql, ["statement", "--warehouse", "--column", "--output"]),
    "list": (_list, []),
    "query": (_query, ["name", "--data", "--set", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tillbook", description="A retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.action(args)


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(get_session(), args.warehouse)


def _get_landing_folder(args: Namespace) -> LandingFolder:
    return LandingFolder(get_session(), args.files)


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(
        _parse_extra_columns(args), args.ordinary_csv, args.max_damaged_share
    )


def _parse_extra_columns(args: Namespace) -> dict[str, dict[str, str]]:
    """Parse `--column` options into column types per feed. The type defaults to string."""
    columns: dict[str, dict[str, str]] = {}
    for column, _, data_type in (
        column_spec.partition("=") for column_spec in args.column
    ):
        feed_name, _, name = column.partition(".")
        columns.setdefault(feed_name, {})[name] = data_type or "string"
    return columns


def _get_query_defaults(query: Callable) -> dict[str, date | int | float]:
    """Return the defaults of the query's date and numeric parameters, which `--set` can override."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if isinstance(param.default, date | int | float)
    }


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _print_load_reports(reports: Sequence[LoadReport]) -> None:
    for report in reports:
        print(json.dumps(asdict(report), default=str))
