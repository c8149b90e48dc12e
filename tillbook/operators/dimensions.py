"""Insert-only item, customer and city dimensions. An id is inserted when it first appears in orders and never updated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, filter_new_keys
from tillbook.operators.orders import filter_not_null
from tillbook.schemas import D_CITY, D_CUSTOMER, D_ITEM, Table


@dataclass(frozen=True)
class Dimension:
    """A dimension derived from orders. Each member is a distinct combination of the `key` and `names` columns.

    The `largest` columns take their maximum value across the member's orders.
    """

    name: str
    table: Table
    key: str
    names: tuple[str, ...]
    largest: tuple[str, ...] = ()


ITEM = Dimension("item", D_ITEM, "item_id", ("item_name",))
CUSTOMER = Dimension(
    "customer",
    D_CUSTOMER,
    "customer_id",
    ("first_name", "last_name"),
    largest=("city_id",),
)
CITY = Dimension("city", D_CITY, "city_id", ("city_name",))
DIMENSIONS = (ITEM, CUSTOMER, CITY)


def get_distinct_members(
    orders: DataFrame, dimension: Dimension, *extra_keys: str
) -> DataFrame:
    """Return the distinct members in orders of any status. Names are compared exactly, and null counts as a value."""
    group_keys = (dimension.key, *dimension.names, *extra_keys)
    if not dimension.largest:
        return orders.select(*group_keys).distinct()
    return orders.groupBy(*group_keys).agg(
        *(F.expr(f"max({column}) AS {column}") for column in dimension.largest)
    )


def find_new_members(
    orders: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members to insert: those with a non-null id that is not in `existing`. Existing null ids are ignored."""
    return filter_new_keys(
        get_distinct_members(orders, dimension), existing, dimension.key
    )


def find_new_members_by_day(
    orders: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows that would be inserted by running `find_new_members` for each `added_on` date in order.

    Only orders from an id's first day are used, since the id already exists on later days.
    """
    first_seen_dates = orders.groupBy(dimension.key).agg(
        F.expr("min(added_on) AS added_on")
    )
    new_keys = filter_new_keys(first_seen_dates, existing, dimension.key)
    return lookup(
        get_distinct_members(orders, dimension, "added_on"),
        new_keys,
        [dimension.key, "added_on"],
    )


def with_stored_names(
    df: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the lexicographically smallest stored name for each row's id, or null if there is none.

    A dimension has one row per id and name variant, so it is deduplicated by id to avoid join fan-out.
    """
    names = (
        filter_not_null(dimension_df, dimension.key)
        .dropna(how="all", subset=list(dimension.names))
        .groupBy(dimension.key)
        .agg(F.min(F.struct(*dimension.names)).alias("smallest"))
        .select(dimension.key, "smallest.*")
    )
    return lookup(df, names, [dimension.key], "left")
