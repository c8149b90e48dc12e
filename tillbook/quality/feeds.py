"""Pre-load audits of an export. Lines are parsed with the same logic as the loader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.operators.lines import get_field_types, build_file_layout, parse_lines
from tillbook.schemas import FEEDS, Table
from tillbook.sources.scratch import materialize

QUARANTINE = Table(
    "quarantine",
    {
        "line_id": "bigint",
        "feed": "string",
        "load_date": "date",
        "reason": "string",
        "bad_column": "string",
        "line_text": "string",
    },
)


def parse_export(
    feed_files: DataFrame, feed_lines: DataFrame, *feeds: Table
) -> DataFrame:
    """Parse the lines of the listed files with `parse_lines`, adding each file's `feed` and `load_date`."""
    files = feed_files.select(
        "file_id",
        "feed",
        "load_date",
        build_file_layout("header", *feeds).alias("layout"),
    )
    return parse_lines(feed_lines.join(files, "file_id"), *feeds)


def damaged_lines(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Return the malformed lines that a load would reject, with the rejection reason and raw text."""
    return (
        parse_export(feed_files, feed_lines, *FEEDS)
        .where("reason IS NOT NULL")
        .select(*QUARANTINE.columns)
    )


def find_dropped_duplicates(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Return valid lines that duplicate a `uniq_id` in their file, with the retained line and whether values differ.

    Lines are parsed once. Only ids are shuffled to find the few duplicate records, and only those are compared.
    """
    feeds = [feed for feed in FEEDS if "uniq_id" in feed.types]
    value_columns = [name for name in get_field_types(*feeds) if name != "uniq_id"]
    dedup_keys = ["file_id", "uniq_id"]
    valid_lines = materialize(
        parse_export(
            feed_files.where("find_in_set('uniq_id', header) > 0"), feed_lines, *feeds
        )
        .where("reason IS NULL")
        .select(
            "line_id",
            "feed",
            "load_date",
            *dedup_keys,
            F.struct(*value_columns).alias("content"),
        )
    )
    duplicate_groups = materialize(
        valid_lines.groupBy(*dedup_keys)
        .agg(F.expr("min(line_id) AS kept_line_id"), F.expr("count(*) AS copies"))
        .where("copies > 1")
    )
    line_contents = valid_lines.selectExpr(
        "line_id AS kept_line_id", "content AS kept_content"
    )
    return (
        lookup(valid_lines, duplicate_groups, dedup_keys)
        .where("line_id != kept_line_id")
        .transform(
            lookup,
            line_contents.join(duplicate_groups, "kept_line_id", "left_semi"),
            ["kept_line_id"],
        )
        .withColumn("differs", F.expr("content IS DISTINCT FROM kept_content"))
        .select("line_id", "feed", "load_date", "uniq_id", "kept_line_id", "differs")
    )


def profile_columns(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Profile each staging column per file: header position and counts of valid lines, nulls and distinct typed values."""
    column_names = list(get_field_types(*FEEDS))
    values = F.array(*(F.col(name).cast("string") for name in column_names))
    counts = (
        parse_export(feed_files, feed_lines, *FEEDS)
        .where("reason IS NULL")
        .select("file_id", F.posexplode(values).alias("column_no", "value"))
        .groupBy("file_id", "column_no")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count(DISTINCT value) AS distinct_count"),
        )
        .withColumn("column_name", F.get(F.lit(column_names), "column_no"))
    )
    columns_by_feed = F.create_map(
        *(F.lit(part) for feed in FEEDS for part in (feed.name, feed.data_columns))
    )
    return (
        feed_files.withColumn("column_name", F.explode(columns_by_feed[F.col("feed")]))
        .join(counts, ["file_id", "column_name"], "left")
        .selectExpr(
            "feed",
            "load_date",
            "column_name",
            "nullif(find_in_set(column_name, header), 0) AS header_position",
            *(
                f"coalesce({metric}, 0) AS {metric}"
                for metric in ("line_count", "null_count", "distinct_count")
            ),
        )
    )
