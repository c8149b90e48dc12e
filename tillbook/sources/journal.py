"""The warehouse's record of which files were loaded and which days are finished."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import FEEDS
from tillbook.sources.files import FileStore

_STATUS_OPEN = "open"
_STATUS_FINISHED = "finished"
_STATUS_REJECTED_PREFIX = "refused "
_LOADS_SCHEMA = """feed string, load_date date, kind string,
    lines_read bigint, damaged_lines bigint, duplicate_lines bigint, rows_staged bigint"""


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for one file. The malformed, duplicate and staged counts sum to `lines_read`."""

    feed: str
    load_date: date
    kind: str
    lines_read: int
    damaged_lines: int
    duplicate_lines: int
    rows_staged: int


class Journal:
    """Tracks load state with one status file per business date and one report per loaded file.

    A day is open from just before its staging rows change until its marts are refreshed. A truncated status file
    is treated as open, so an interrupted run can at worst cause reprocessing.
    """

    def __init__(self, spark: SparkSession, files: FileStore, journal_dir: str):
        self._spark = spark
        self._files = files
        self._days = f"{journal_dir}/days"
        self._loads = f"{journal_dir}/loads"
        self._retention = f"{journal_dir}/retention"

    def open_day(self, day: date) -> None:
        self._files.write_line(f"{self._days}/{day}", _STATUS_OPEN)

    def finish_day(self, day: date) -> None:
        self._files.write_line(f"{self._days}/{day}", _STATUS_FINISHED)

    def refuse_day(self, day: date, feed_name: str) -> None:
        """Record which feed's file was rejected, leaving the day open."""
        self._files.write_line(
            f"{self._days}/{day}", _STATUS_REJECTED_PREFIX + feed_name
        )

    def is_finished(self, day: date) -> bool:
        return self._note(f"{self._days}/{day}") == _STATUS_FINISHED

    def refused_feed(self, day: date) -> str | None:
        """Return the feed whose file was rejected in the day's latest run, if any."""
        return (
            self._note(f"{self._days}/{day}").partition(_STATUS_REJECTED_PREFIX)[2]
            or None
        )

    def record_retention(self, last_load_date: date) -> None:
        self._files.write_line(self._retention, str(last_load_date.toordinal()))

    def retention_covers(self) -> date:
        """Return the retention mart's high-water mark: the latest load date in scope for its last rebuild."""
        return date.fromordinal(int(self._note(self._retention) or 1))

    def latest_finished(self) -> date | None:
        return next(filter(self.is_finished, reversed(self.noted_days())), None)

    def settled_before(self, day: date) -> date | None:
        """Return the latest date before `day` through which all loads have been applied to the dimensions, if any."""
        finished_through = None
        for recorded_day in self.noted_days():
            if recorded_day >= day or not self.is_finished(recorded_day):
                break
            finished_through = recorded_day
        return finished_through

    def record_load(self, report: LoadReport) -> None:
        self._files.write_line(
            self._load_note(report.load_date, report.feed),
            json.dumps(asdict(report), default=str),
        )

    def is_loaded(self, day: date) -> bool:
        """Return whether every feed has a staged file for the day."""
        return all(
            self._files.exists(self._load_note(day, feed.name)) for feed in FEEDS
        )

    def loads(self) -> DataFrame:
        """Read the latest `LoadReport` of each loaded file as a DataFrame. At least one file must have been loaded."""
        return self._spark.read.schema(_LOADS_SCHEMA).json(self._loads)

    def noted_days(self) -> list[date]:
        """Return all days with a recorded load or refresh, in ascending order."""
        return [date.fromisoformat(name) for name in self._files.names(self._days)]

    def _load_note(self, day: date, feed_name: str) -> str:
        return f"{self._loads}/{day}-{feed_name}.json"

    def _note(self, path: str) -> str:
        return self._files.first_line(path) if self._files.exists(path) else ""
