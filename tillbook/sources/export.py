"""Exports: delivered CSV files archived as two tables, one row per file and one per line."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.files import FileStore
from tillbook.sources.landing import LandingFolder

# The lower 33 bits of this ID are the zero-based row index within the partition.
_IS_FIRST_ROW_IN_PARTITION = (
    "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
)


def unpack_export(
    feed_files: DataFrame, feed_lines: DataFrame, landing_dir: str
) -> LandingFolder:
    """Write the files listed in `feed_files` as CSV to a landing directory, which must not already contain them.

    Lines are range-partitioned, so a large file is written by many tasks, as ordered parts that each start with the
    header. Each file is moved into place once complete. Only the file manifest, three rows per day, is collected.
    """
    spark = feed_files.sparkSession
    landing = LandingFolder(spark, landing_dir)
    manifest = feed_files.collect()
    if not manifest:
        return landing

    # Prepend a placeholder row to each file, so that empty files still get a header.
    lines_df = (
        feed_lines.where(F.col("file_id").isin([file.file_id for file in manifest]))
        .unionByName(feed_files.select("file_id"), allowMissingColumns=True)
        .repartitionByRange("file_id", "line_id")
        .sortWithinPartitions("file_id", "line_id")
    )
    headers = F.map_from_arrays(
        F.lit([file.file_id for file in manifest]),
        F.lit([file.header for file in manifest]),
    )
    header = F.when(
        F.expr(f"{_IS_FIRST_ROW_IN_PARTITION} OR line_id IS NULL"),
        F.try_element_at(headers, "file_id"),
    )
    temp_dir = f"{landing.root}/_unpacking-{uuid.uuid4().hex}"
    output_df = lines_df.select(
        "file_id", F.concat_ws("\n", header, "line_text").alias("text")
    )
    output_df.write.option("maxRecordsPerFile", 0).partitionBy("file_id").text(temp_dir)

    file_store = FileStore(spark, landing.root)
    for file in manifest:
        file_store.move(
            f"{temp_dir}/file_id={file.file_id}",
            landing.path(file.feed, file.kind, file.load_date),
        )
    return landing
