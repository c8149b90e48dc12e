"""The landing directory for the shop's CSV files.

    <root>/snapshot/<feed>.csv
    <root>/increments/load_date=<yyyy-MM-dd>/<feed>_inc.csv

A large file may arrive as a directory of that name containing numbered part files, each with the same header.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import FEEDS, Table
from tillbook.sources.files import FileStore

SNAPSHOT = "snapshot"
INCREMENT = "increment"

# The exporter's row number. It may appear in a header, but is never validated or staged.
SOURCE_ID_COLUMN = "id"

_INCREMENT_LINES_SCHEMA = "value string, load_date date"
_INCREMENT_FILES_SCHEMA = "path string, modificationTime timestamp, length long, content binary, load_date date"


class DeliveryError(ValueError):
    """Raised when a delivered file fails file-level validation."""


@dataclass(frozen=True)
class Delivery:
    """A delivered file and the business date it is loaded on."""

    feed: Table
    kind: str
    load_date: date
    path: str
    parts: int
    header_line: str

    def __post_init__(self):
        header = self.header
        unknown_columns = [
            name
            for name in header
            if name != SOURCE_ID_COLUMN and name not in self.feed.data_columns
        ]
        if unknown_columns:
            raise DeliveryError(
                f"{self.path} has columns that {self.feed.name} lacks: {', '.join(unknown_columns)}"
            )
        if not header or len(set(header)) < len(header):
            raise DeliveryError(
                f"{self.path} needs a header that names each column once"
            )

    @property
    def header(self) -> list[str]:
        return next(csv.reader([self.header_line]))

    @property
    def first_typed_column(self) -> str | None:
        """The first non-string column. Without one, the header would also parse as a valid data row."""
        return next(
            (
                name
                for name in self.header
                if self.feed.types.get(name, "string") != "string"
            ),
            None,
        )


class BadFileError(DeliveryError):
    """Raised when a delivered file's share of malformed lines exceeds the allowed threshold."""

    def __init__(self, delivery: Delivery, damaged_lines: int, lines_read: int):
        super().__init__(
            f"{delivery.path} was not loaded: {damaged_lines} of its {lines_read} lines are damaged"
        )
        self.delivery = delivery


class LandingFolder:
    """Locates delivered files and reads their lines without modifying them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileStore(spark, self.root)

    def path(self, feed_name: str, kind: str, load_date: date | str) -> str:
        if kind == SNAPSHOT:
            return f"{self.root}/snapshot/{feed_name}.csv"
        return f"{self.root}/increments/load_date={load_date}/{feed_name}_inc.csv"

    def has_increments(self, load_date: date) -> bool:
        """Return whether every feed's increment for the load date has been delivered."""
        return all(
            self._files.exists(self.path(feed.name, INCREMENT, load_date))
            for feed in FEEDS
        )

    def find(self, feed: Table, kind: str, load_date: date) -> Delivery:
        """Locate the feed's snapshot or daily increment. Raises if it is missing or its header is invalid."""
        path = self.path(feed.name, kind, load_date)
        if not self._files.exists(path):
            raise FileNotFoundError(
                f"no {kind} of {feed.name} for {load_date}: {path} is missing"
            )
        parts = (
            [f"{path}/{name}" for name in self._files.names(path)]
            if self._files.is_folder(path)
            else [path]
        )
        return Delivery(
            feed,
            kind,
            load_date,
            path,
            len(parts),
            self._files.first_line(parts[0]) if parts else "",
        )

    def read_lines(
        self, deliveries: Sequence[Delivery], line_sep: str | None = None
    ) -> DataFrame:
        """Read all lines of one feed's files, including headers, as `load_date`, `position` and `line_text`.

        Files are read in splits, and all increments share one scan. `line_sep` defaults to any standard line ending.
        """
        scans = [
            _with_line_position(
                self.spark.read.text(delivery.path, lineSep=line_sep),
                f"DATE '{delivery.load_date}'",
            )
            for delivery in deliveries
            if delivery.kind == SNAPSHOT
        ]
        increment_paths = [
            delivery.path for delivery in deliveries if delivery.kind == INCREMENT
        ]
        if increment_paths:
            reader = self.spark.read.schema(_INCREMENT_LINES_SCHEMA).option(
                "basePath", f"{self.root}/increments"
            )
            scans.append(
                _with_line_position(reader.text(increment_paths, lineSep=line_sep))
            )
        return reduce(DataFrame.unionByName, scans)

    def stream_arrivals(self, feed: Table) -> DataFrame:
        """Stream the `load_date` of each existing and future increment file or part, without reading its content."""
        reader = self.spark.readStream.format("binaryFile").schema(
            _INCREMENT_FILES_SCHEMA
        )
        # By default Spark ignores files a week older than the newest, but late-arriving files must still be loaded.
        reader = reader.options(basePath=f"{self.root}/increments", maxFileAge="36500d")
        return reader.load(self.path(feed.name, INCREMENT, "*")).select("load_date")


def _with_line_position(
    lines_df: DataFrame, load_date_expr: str = "load_date"
) -> DataFrame:
    """Add a `position` column that sorts lines in file order: by part file, then split, then row within the split.

    It is computed at scan time, where a retried task sees the same lines in the same order. Shorter part names
    sort first, so that part 10 follows part 9.
    """
    position_expr = """struct(
        octet_length(_metadata.file_name) AS name_length,
        _metadata.file_name AS part,
        _metadata.file_block_start AS split,
        monotonically_increasing_id() AS line
    )"""
    return lines_df.selectExpr(
        f"{load_date_expr} AS load_date",
        f"{position_expr} AS position",
        "value AS line_text",
    )
