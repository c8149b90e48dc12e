"""A warehouse of Parquet tables under one root, each in a directory named `table=<name>`."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import Table
from tillbook.sources.files import FileStore
from tillbook.sources.journal import Journal
from tillbook.sources.scratch import new_scratch_path

TABLE_COLUMN = "table"

_VERSIONS = ("a", "b")
_SWAP_MARKER = "swapping"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast `df` to the table's schema by column name. Missing columns become null; unknown columns raise an error."""
    input_columns = df.columns
    unknown_columns = [name for name in input_columns if name not in table.types]
    if unknown_columns:
        raise ValueError(f"{table.name} has no column {', '.join(unknown_columns)}")
    return df.selectExpr(
        *(
            f"cast({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in table.types.items()
        )
    )


def rebalance_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance by the partition column to avoid writing small files. Spark splits oversized partitions."""
    return df.hint("rebalance", table.partition)


def collect_partition_values(df: DataFrame, table: Table) -> list:
    """Collect the distinct partition values in `df`, sorted. Partitions are days or months, so the result is small."""
    return sorted(value for (value,) in df.select(table.partition).distinct().collect())


def build_partition_filter(table: Table, partition_values: Iterable) -> Column:
    """Build a predicate matching the given partitions. Values are passed as strings to keep very old dates intact."""
    partition_values = list(partition_values)
    predicate = F.col(table.partition).isin(
        [str(value) for value in partition_values if value is not None]
    )
    return (
        predicate | F.isnull(table.partition) if None in partition_values else predicate
    )


class Warehouse:
    """Reads and writes tables using their declared schemas. Assumes one writer per table at a time.

    An unpartitioned table has two version directories. An overwrite writes the inactive one and then switches the
    pointer, so an interruption always leaves a complete version. Partitioned tables use dynamic partition overwrite,
    which swaps directories only after every task has succeeded. Either way, a job may read the data it overwrites.

    `history` registers external rows for partitioned tables without copying them. They are never modified; a
    partition written to the warehouse takes precedence over the external rows of that partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._history = dict(history or {})
        self._files = FileStore(spark, self.root)
        self.journal = Journal(spark, self._files, f"{self.root}/journal")

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, history: Mapping[Table, DataFrame] | None = None
    ) -> Warehouse:
        """Create a warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), history)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists under the warehouse root."""
        return self._files.exists(self.location(table))

    def adopts(self, table: Table) -> bool:
        """Return whether the table has external rows registered through `history`."""
        return table in self._history

    def location(self, table: Table) -> str:
        """Return the directory of the table's partitions, or of its current version if it is unpartitioned."""
        if table.partition:
            return self._folder(table)
        sequence_numbers = self._serials(table)
        return f"{self._folder(table)}/version={max(sequence_numbers, key=sequence_numbers.get)}"

    def as_stored(self, table: Table) -> Table:
        """Return the table extended with any extra columns in its files, so that a rewrite preserves them."""
        if not self._files.any_name(self.location(table)):
            return table
        return table.with_columns(
            dict(self.spark.read.parquet(self.location(table), mergeSchema=True).dtypes)
        )

    def progress_location(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It shares the tables' root, so both are kept or lost together."""
        return f"{self.root}/streams/{stream_name}"

    def sink_location(self, table: Table) -> str:
        """Return the table's path for a streaming file sink. Raises if it has batch data, which the sink would hide."""
        if self._files.any_name(self.location(table)) and not self._is_sink(table):
            raise ValueError(
                f"{table.name} is written by batch jobs, so a stream cannot append to it"
            )
        return self.location(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents, which are empty if it was never written. Re-read after any overwrite."""
        location = self.location(table)
        if self._files.exists(location):
            df = (
                self.spark.read.schema(table.ddl)
                .parquet(location)
                .selectExpr(*table.columns)
            )
        else:
            df = conform_to_schema(self.spark.range(0).limit(0).drop("id"), table)
        if table.annex and self.holds(table.annex):
            df = df.unionByName(self.read(table.annex).selectExpr(*table.columns))
        if not self.adopts(table):
            return df
        written_partitions = [
            name.partition("=")[2] for name in self._files.names(location)
        ]
        history_df = self._history[table].where(
            ~build_partition_filter(table, written_partitions)
        )
        return conform_to_schema(history_df, table).unionByName(df)

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register each table's current contents as a temporary view of the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table, matching columns by name."""
        self._refuse_sinks([table])
        # With the default attempt ID, this job would also commit task output left behind by a killed job.
        writer = conform_to_schema(df, table).write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.parquet(self.location(table), mode="append", partitionBy=table.partition)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite an unpartitioned table with `df`."""
        if table.partition:
            raise ValueError(
                f"{table.name} is partitioned; name the partitions to replace"
            )
        self._refuse_sinks([table])
        sequence_numbers = self._serials(table)
        inactive_version = min(reversed(sequence_numbers), key=sequence_numbers.get)
        conform_to_schema(df, table).write.parquet(
            f"{self._folder(table)}/version={inactive_version}", "overwrite"
        )
        self._files.write_line(
            self._pointer(table, inactive_version),
            str(max(sequence_numbers.values()) + 1),
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, partition_values: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any in `partition_values` that receive no rows."""
        self.distribute(
            [table],
            conform_to_schema(df, table).withColumn(TABLE_COLUMN, F.lit(table.name)),
            partition_values,
        )

    def rewrite_partitions(
        self, table: Table, df: DataFrame, partition_values: Iterable = ()
    ) -> None:
        """Run a recoverable `replace_partitions` for data that comes from the table itself and cannot be recomputed.

        An overwrite deletes each directory before its replacement is in place, so the data is first saved outside the
        table. A job that calls this must call `finish_rewrite` before it reads the table.
        """
        rewrite_dir = self._rewrite_location(table)
        rebalance_for_write(conform_to_schema(df, table), table).write.parquet(
            rewrite_dir, "overwrite"
        )
        self._files.write_line(f"{rewrite_dir}/_state", _SWAP_MARKER)
        self.finish_rewrite(table, partition_values)

    def finish_rewrite(self, table: Table, partition_values: Iterable = ()) -> None:
        """Commit the saved data of a pending rewrite, if there is one."""
        rewrite_dir = self._rewrite_location(table)
        if (
            self._files.exists(f"{rewrite_dir}/_state")
            and self._files.first_line(f"{rewrite_dir}/_state") == _SWAP_MARKER
        ):
            df = self.spark.read.parquet(rewrite_dir)
            self.replace_partitions(
                table.with_columns(dict(df.dtypes)), df, partition_values
            )
            self._files.write_line(f"{rewrite_dir}/_state", "done")
            self.spark.range(0).write.parquet(rewrite_dir, "overwrite")

    def distribute(
        self, tables: Sequence[Table], df: DataFrame, partition_values: Iterable
    ) -> None:
        """Like `replace_partitions`, but write several tables with the same partition column in a single pass.

        `df` has the columns of all the tables, plus each row's target table name in `TABLE_COLUMN`.
        """
        self._refuse_sinks(tables)
        (partition_column,) = {table.partition for table in tables}
        dir_names = [
            f"{partition_column}={_NULL_PARTITION if value is None else value}"
            for value in partition_values
        ]
        partition_dirs = [
            f"{self.location(table)}/{dir_name}"
            for dir_name in dir_names
            for table in tables
        ]
        previous_files = {
            partition_dir: self._files.any_name(partition_dir)
            for partition_dir in partition_dirs
        }
        # Tables are partitions of the root, so one dynamic overwrite replaces only the directories that receive rows.
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.root, "overwrite", [TABLE_COLUMN, partition_column])
        # It skips partitions with no new rows. File names are unique per job, so a leftover file marks a stale one.
        has_history = any(map(self.adopts, tables))
        for partition_dir, file_name in previous_files.items():
            is_stale = file_name and self._files.exists(f"{partition_dir}/{file_name}")
            if is_stale or (has_history and not self._files.exists(partition_dir)):
                df.drop(TABLE_COLUMN, partition_column).limit(0).write.parquet(
                    partition_dir, "overwrite"
                )

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{TABLE_COLUMN}={table.name}"

    def _rewrite_location(self, table: Table) -> str:
        return f"{self.root}/rewriting/{table.name}"

    def _pointer(self, table: Table, version: str) -> str:
        return f"{self._folder(table)}/_serial_{version}"

    def _serials(self, table: Table) -> dict[str, int]:
        """Return each version's sequence number; the highest is current. A truncated pointer can only read too low."""
        pointers = {version: self._pointer(table, version) for version in _VERSIONS}
        return {
            version: (
                int(self._files.first_line(pointer) or 0)
                if self._files.exists(pointer)
                else 0
            )
            for version, pointer in pointers.items()
        }

    def _is_sink(self, table: Table) -> bool:
        return self._files.exists(f"{self.location(table)}/_spark_metadata")

    def _refuse_sinks(self, tables: Sequence[Table]) -> None:
        for table in tables:
            if self._is_sink(table):
                raise ValueError(
                    f"{table.name} is written by a stream, so a batch job cannot change it"
                )
