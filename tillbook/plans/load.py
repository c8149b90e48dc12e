"""Load delivered CSV files into staging."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from tillbook.functions.fields import FIELD_TYPES
from tillbook.operators.lines import build_file_layout, parse_lines
from tillbook.operators.records import assemble_multiline_records
from tillbook.operators.staging import normalize_batch
from tillbook.schemas import MALFORMED_LINE_TABLES, EVENT_TIME_COLUMNS, FEEDS, Table
from tillbook.session import run_concurrently
from tillbook.sources.journal import LoadReport
from tillbook.sources.landing import (
    INCREMENT,
    SNAPSHOT,
    BadFileError,
    Delivery,
    DeliveryError,
    LandingFolder,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import TABLE_COLUMN, Warehouse, build_partition_filter

_log = logging.getLogger(__name__)

# Extra column names must be lowercase identifiers that do not collide with the loader's internal columns.
_UNRESERVED_NAME_PATTERN = re.compile(
    r"""(?!(bad_column|copies|due_on|fault|fields|first_row|fits|id|is_header|layout|own_key|position|reason|table
        |.*_text)$)[a-z][a-z0-9_]*""",
    re.VERBOSE,
)


@dataclass(frozen=True)
class LoadOptions:
    """Options that override the default load behavior.

    - `extra_columns`: additional columns to stage and their types, keyed by feed name.
    - `ordinary_csv`: also accept ISO timestamps, fractional seconds and line breaks inside quotes. A multiline record
      counts as one line.
    - `max_damaged_share`: reject a file if more than this fraction of its lines is malformed. Requires an extra scan.
    """

    extra_columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    ordinary_csv: bool = False
    max_damaged_share: float | None = None

    def __post_init__(self):
        feed_schemas = {feed.name: feed.types for feed in FEEDS}
        for feed_name, columns in self.extra_columns.items():
            if feed_name not in feed_schemas:
                raise ValueError(f"there is no feed named {feed_name}")
            for name, data_type in columns.items():
                if (
                    name in feed_schemas[feed_name]
                    or not _UNRESERVED_NAME_PATTERN.fullmatch(name)
                    or data_type not in FIELD_TYPES
                ):
                    raise ValueError(
                        f"{name} needs a name that is free, and one of the types {', '.join(FIELD_TYPES)}"
                    )
        if not 0 <= (self.max_damaged_share or 0) <= 1:
            raise ValueError("the allowed share of damaged lines must be from 0 to 1")

    def table(self, feed: Table) -> Table:
        """Return the feed's staging table with its extra columns."""
        return feed.with_columns(self.extra_columns.get(feed.name, {}))


def load_staging(
    warehouse: Warehouse,
    landing: LandingFolder,
    day: date,
    feeds: Sequence[Table] = FEEDS,
    kind: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> list[LoadReport]:
    """Stage one business day's files. If `kind` is omitted, `next_load` chooses between snapshots and increments.

    Nothing is written unless every file exists and has a valid header. Reloading a day overwrites it.
    """
    kind = kind or next_load(warehouse, day)
    return load_files(
        warehouse,
        landing,
        [landing.find(options.table(feed), kind, day) for feed in feeds],
        options,
    )


def next_load(warehouse: Warehouse, day: date) -> str:
    """Return `snapshot` if all three staging tables are empty, else `increment`.

    Rows staged by runs for this day or later are ignored, so the first day reloads the snapshots if it was
    interrupted or is rerun.
    """
    excluded_days = [
        day,
        *(
            journal_day
            for journal_day in warehouse.journal.noted_days()
            if journal_day > day
        ),
    ]
    is_empty = (
        warehouse.read(feed)
        .where(~build_partition_filter(feed, excluded_days))
        .isEmpty()
        for feed in FEEDS
    )
    return SNAPSHOT if all(is_empty) else INCREMENT


def load_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    deliveries: Sequence[Delivery],
    options: LoadOptions = LoadOptions(),
) -> list[LoadReport]:
    """Stage the given files with one job per feed. The files may span feeds, days and layouts.

    Raises `BadFileError` for the first file that exceeds `max_damaged_share`, after staging the files before it. Only
    the rejected file's malformed lines are stored, and its day stays open in the journal.
    """
    if len({(delivery.feed, delivery.load_date) for delivery in deliveries}) < len(
        deliveries
    ):
        raise DeliveryError("a feed takes one file per business date")

    def check_malformed_ratio(delivery: Delivery) -> BadFileError | None:
        counts = (
            _parse_deliveries(landing, [delivery], options)
            .selectExpr("count(reason)", "count(*)")
            .first()
        )
        malformed_count, line_count = (count - delivery.parts for count in counts)
        exceeds_threshold = (
            malformed_count > Fraction(str(options.max_damaged_share)) * line_count
        )
        return (
            BadFileError(delivery, malformed_count, line_count)
            if exceeds_threshold
            else None
        )

    def parse_and_load(feed_deliveries: Sequence[Delivery]) -> list[LoadReport]:
        return _load_feed(
            warehouse,
            feed_deliveries,
            _parse_deliveries(landing, feed_deliveries, options),
        )

    to_validate = deliveries if options.max_damaged_share is not None else []
    error = next(
        filter(
            None,
            run_concurrently(
                warehouse.spark,
                [partial(check_malformed_ratio, delivery) for delivery in to_validate],
            ),
        ),
        None,
    )
    accepted = deliveries[: deliveries.index(error.delivery)] if error else deliveries
    for day in sorted({delivery.load_date for delivery in accepted}):
        warehouse.journal.open_day(day)
    feed_batches = (
        [delivery for delivery in accepted if delivery.feed == feed] for feed in FEEDS
    )
    feed_reports = run_concurrently(
        warehouse.spark,
        [partial(parse_and_load, batch) for batch in feed_batches if batch],
    )
    if error:
        _reject_delivery(
            warehouse,
            error.delivery,
            _parse_deliveries(landing, [error.delivery], options),
        )
        raise error
    return [report for reports in feed_reports for report in reports]


def _parse_deliveries(
    landing: LandingFolder, deliveries: Sequence[Delivery], options: LoadOptions
) -> DataFrame:
    """Parse one feed's lines into fields. Only headers and malformed lines get a `reason` and keep their raw text."""
    ordinary_csv = options.ordinary_csv
    lines = (
        assemble_multiline_records(landing.read_lines(deliveries, "\n"))
        if ordinary_csv
        else landing.read_lines(deliveries)
    )
    return parse_lines(
        _with_layouts(lines, deliveries), deliveries[0].feed, iso_times=ordinary_csv
    ).withColumns(
        {
            "reason": F.expr("if(is_header, 'header', reason)"),
            "line_text": F.expr("if(reason IS NULL, NULL, line_text)"),
        }
    )


def _reject_delivery(
    warehouse: Warehouse, delivery: Delivery, parsed_lines: DataFrame
) -> None:
    malformed_table = MALFORMED_LINE_TABLES[delivery.feed]
    warehouse.journal.refuse_day(delivery.load_date, delivery.feed.name)
    malformed_lines = parsed_lines.where("reason IS NOT NULL AND NOT is_header").select(
        *malformed_table.columns
    )
    warehouse.replace_partitions(malformed_table, malformed_lines, [delivery.load_date])


def _load_feed(
    warehouse: Warehouse, deliveries: Sequence[Delivery], parsed_lines: DataFrame
) -> list[LoadReport]:
    """Write the staged rows, malformed lines and load metrics in a single pass, parsing each line once."""
    feed = deliveries[0].feed
    tables = [feed, MALFORMED_LINE_TABLES[feed]]
    days = [delivery.load_date for delivery in deliveries]
    has_record_ids = any("uniq_id" in delivery.header for delivery in deliveries)

    # Collect the metrics in the write stage, where Spark counts each task once even if it is retried.
    observation = Observation()
    df = (
        normalize_batch(parsed_lines, has_record_ids)
        .observe(observation, *map(_build_line_count_metrics, days))
        .where("NOT is_header")
        .drop("is_header", "copies")
        .withColumn(
            TABLE_COLUMN,
            F.expr(
                f"if(reason IS NULL, '{feed.name}', '{MALFORMED_LINE_TABLES[feed].name}')"
            ),
        )
        .withColumn(
            "due_on", F.greatest(F.to_date(EVENT_TIME_COLUMNS[feed]), "load_date")
        )
    )
    # A later day's sales need only this load's future-dated rows. Sorting by `due_on` lets Parquet skip the rest.
    warehouse.distribute(
        tables, df.sortWithinPartitions(TABLE_COLUMN, "load_date", "due_on"), days
    )

    counts_by_delivery = {
        delivery: observation.get[str(delivery.load_date)] for delivery in deliveries
    }
    _validate_headers(
        warehouse,
        {
            delivery: file_counts.headers
            for delivery, file_counts in counts_by_delivery.items()
        },
    )
    reports = [
        _build_load_report(delivery, file_counts)
        for delivery, file_counts in counts_by_delivery.items()
    ]
    for report in reports:
        warehouse.journal.record_load(report)
        _log.info("%s", report)
    return reports


def _validate_headers(
    warehouse: Warehouse, header_counts: Mapping[Delivery, int]
) -> None:
    """Check that each file has one header per part.

    Extra headers are recorded as malformed lines, since they have a column name in place of a value. Too few mean
    that a part has a different header and was misparsed: that file's partitions are cleared, its day stays open, and
    `DeliveryError` is raised.
    """
    mismatched = [
        delivery for delivery, count in header_counts.items() if count < delivery.parts
    ]
    for delivery, count in header_counts.items():
        malformed_table = MALFORMED_LINE_TABLES[delivery.feed]
        if delivery in mismatched:
            for table in (delivery.feed, malformed_table):
                warehouse.replace_partitions(
                    table, warehouse.read(table).limit(0), [delivery.load_date]
                )
        elif count > delivery.parts:
            malformed_row = (
                "value",
                delivery.first_typed_column,
                delivery.header_line,
                delivery.load_date,
            )
            extra_headers = warehouse.spark.range(count - delivery.parts)
            warehouse.append(
                malformed_table,
                extra_headers.select(*map(F.lit, malformed_row)).toDF(
                    *malformed_table.columns
                ),
            )
    if mismatched:
        raise DeliveryError(
            f"the parts of {mismatched[0].path} do not all start with the same header"
        )


def _with_layouts(lines: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Add the `layout` of each line's file, and `is_header`.

    A line that matches the header is usually not valid data, so it does not matter which occurrence came first. If
    all columns are strings it could be valid, so an extra scan finds the first occurrence in each part.
    """

    def lookup_by_load_date(values: Iterable[Column]) -> Column:
        days = F.lit([delivery.load_date for delivery in deliveries])
        return F.try_element_at(F.map_from_arrays(days, F.array(*values)), "load_date")

    layout = lookup_by_load_date(
        build_file_layout(repr(",".join(delivery.header)), delivery.feed)
        for delivery in deliveries
    )
    is_header = F.equal_null(
        "line_text",
        lookup_by_load_date(F.lit(delivery.header_line) for delivery in deliveries),
    )
    if all(delivery.first_typed_column for delivery in deliveries):
        return lines.withColumns({"layout": layout, "is_header": is_header})
    header_positions = (
        lines.where(is_header)
        .groupBy("load_date", "position.part")
        .agg(F.expr("min(position) AS position"))
    )
    headers = materialize(
        header_positions.selectExpr("load_date", "position", "true AS is_header")
    )
    flagged_lines = lines.join(headers, ["load_date", "position"], "left")
    return flagged_lines.withColumns(
        {"layout": layout, "is_header": F.isnotnull("is_header")}
    )


def _build_line_count_metrics(day: date) -> Column:
    file_filter = f"load_date = DATE '{day}'"
    return F.expr(f"""struct(
            sum(if({file_filter}, copies, 0)) AS lines,
            count_if({file_filter} AND is_header) AS headers,
            count_if({file_filter} AND reason IS NOT NULL) AS set_aside,
            count_if({file_filter} AND reason IS NULL) AS staged
        ) AS `{day}`""")


def _build_load_report(delivery: Delivery, counts: Row) -> LoadReport:
    # Each part's first line is its header. All other lines counted in `set_aside` are malformed.
    return LoadReport(
        feed=delivery.feed.name,
        load_date=delivery.load_date,
        kind=delivery.kind,
        lines_read=counts.lines - delivery.parts,
        damaged_lines=counts.set_aside - delivery.parts,
        duplicate_lines=counts.lines - counts.set_aside - counts.staged,
        rows_staged=counts.staged,
    )
