"""Inputs for the named queries: either a directory of `<name>.parquet` tables or a warehouse root."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import (
    ACTIVITY,
    F_SALES,
    FEED_FILES,
    FEED_LINES,
    FEEDS,
    ORDERS,
    RESEARCH,
    Table,
)
from tillbook.sources.warehouse import Warehouse

# Default business dates for the named queries. Staging covers `FIRST_STAGED_DAY` through `LAST_STAGED_DAY`; the export
# starts with a new snapshot on the last staged day and continues for a week.
FIRST_STAGED_DAY = date(2024, 12, 29)
SALES_DAY = date(2025, 1, 2)
LAST_STAGED_DAY = date(2025, 1, 5)
FIRST_EXPORT_DAY = date(2025, 1, 5)
LAST_EXPORT_DAY = date(2025, 1, 12)

STORED_SALES = Table("stored_f_sales", {**F_SALES.types, "date_id": "bigint"})


def get_legacy_table(dimension: Table) -> Table:
    """Return the dataset table that stores a dimension's rows from a legacy warehouse."""
    return Table(
        f"stored_{dimension.name}",
        {name: dimension.types[name] for name in dimension.data_columns},
    )


@dataclass(frozen=True)
class Dataset:
    """Reads staging tables, dimensions migrated from a legacy warehouse, and an export that is not yet loaded."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        if self._warehouse:
            return self._warehouse.read(table)
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def stored(self, dimension: Table) -> DataFrame:
        """Read the dimension from the warehouse if there is one, otherwise from its legacy table."""
        return self.read(
            dimension if self._warehouse else get_legacy_table(dimension)
        ).select(*dimension.data_columns)

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.folder)
        return warehouse if warehouse.holds(ORDERS) else None

    @property
    def staging(self) -> dict[Table, DataFrame]:
        return {feed: self.read(feed) for feed in FEEDS}

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def activity(self) -> DataFrame:
        return self.read(ACTIVITY)

    @property
    def research(self) -> DataFrame:
        return self.read(RESEARCH)

    @property
    def sales(self) -> DataFrame:
        """The sales fact table written by previous runs. A `date_id` that overflows an int is read as null."""
        if self._warehouse:
            return self.read(F_SALES)
        return self.read(STORED_SALES).selectExpr(
            "try_cast(date_id AS int) AS date_id", *F_SALES.data_columns
        )

    @property
    def feed_files(self) -> DataFrame:
        return self.read(FEED_FILES)

    @property
    def feed_lines(self) -> DataFrame:
        return self.read(FEED_LINES)
