"""Skew-resistant joins that keep work distributed when a hot key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import time_slot
from tillbook.operators.orders import filter_not_null
from tillbook.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `summary` that has one row per key, using null-safe equality.

    Use this instead of a plain join when the summary was just aggregated by the same keys. Spark would run that
    aggregation and the join in one stage, which adaptive query execution cannot split, sending a hot key to one task.
    Null-safe join keys force a separate exchange for the summary, so skewed partitions can be split.
    """
    aliases = {key: f"summary_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys are all non-null and have a match in `other_df`. Either side may be skewed."""
    return lookup(
        filter_not_null(rows, *keys),
        other_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def filter_new_keys(
    rows: DataFrame, existing: DataFrame, key: str, null_aware: bool = False
) -> DataFrame:
    """Return the rows whose key is non-null and not in `existing`, using an anti join.

    With `null_aware`, follow SQL `NOT IN` semantics: an empty `existing` keeps every row, even with a null key, and a
    null in `existing` drops every row. Spark's `NOT IN` broadcasts `existing` regardless of size; this version can shuffle.
    """
    existing_keys = existing.select(key)
    is_eligible = F.isnotnull(key)
    if null_aware:
        has_null_key = existing_keys.selectExpr(f"bool_or({key} IS NULL)").scalar()
        is_eligible = has_null_key.isNull() | (is_eligible & ~has_null_key)
    return lookup(rows.where(is_eligible), existing_keys.distinct(), [key], "left_anti")


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    prefer: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each row to the latest event with the same keys at or before the row's timestamp.

    The event is added as a struct column called `name`, holding `time` and the `prefer` columns. Timestamp ties go to
    the lowest `prefer` values. The struct is null if there is no match; null keys and timestamps never match.

    No task sorts a key's full history, or even its busiest day. Rows and events are deduplicated by key and timestamp
    and matched within each minute. A second window, with one row per key and minute, forward-fills the last event.
    """
    lookup_keys = filter_not_null(rows, *keys, time).select(*keys, time)
    candidate_events = semi_join(filter_not_null(events, time), lookup_keys, keys)
    timeline = materialize(
        union_all(
            [
                lookup_keys,
                candidate_events.select(
                    *keys, time, F.struct(time, *prefer).alias("event")
                ),
            ]
        )
        .groupBy(*keys, time)
        .agg(F.min("event").alias("event"))
        .withColumn("slot", time_slot(time, minutes=1))
    )
    prior_slots_window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        timeline.groupBy(*keys, "slot")
        .agg(F.max("event").alias("event"))
        .withColumn("event", F.last("event", ignorenulls=True).over(prior_slots_window))
    )
    # Forward-filled rows have a null timestamp, so they sort first within their slot.
    slot_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = union_all([timeline, filter_not_null(forward_filled, "event")]).select(
        *keys, time, F.last("event", ignorenulls=True).over(slot_window).alias(name)
    )
    return rows.join(matches, [*keys, time], "left")
