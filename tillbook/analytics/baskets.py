"""Market basket analysis. A basket is the set of items in one customer's shipped orders with the same timestamp.

To avoid a self-join, each basket is exploded into suffixes (an item and the items with larger IDs), and identical
suffixes are aggregated into one weighted row. That shuffle also distributes a very large basket's suffixes across the
cluster. Pairs are partially aggregated in the task that holds the suffix, so only pair counts are shuffled afterwards.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.graph import page_rank
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.orders import shipped
from tillbook.sources.scratch import materialize


def build_baskets(orders: DataFrame) -> DataFrame:
    """Return one row per basket with its sorted `items`, deduplicated so that the catalogue size bounds the array."""
    return (
        shipped(orders, "customer_id", "date_time", "item_id")
        .groupBy("customer_id", "date_time")
        .agg(F.expr("sort_array(collect_set(item_id)) AS items"))
        .selectExpr("items", "1L AS weight")
    )


def find_item_pairs(orders: DataFrame) -> DataFrame:
    """Return co-occurring item pairs with basket counts and `lift`, the ratio of observed to expected co-occurrence."""
    suffixes = materialize(_build_suffixes(build_baskets(orders)))
    item_counts = suffixes.groupBy("item_a").agg(F.expr("sum(weight) AS baskets_a"))
    total_baskets = _count_baskets(suffixes).scalar()
    return (
        _count_pairs(suffixes)
        .transform(lookup, item_counts, ["item_a"])
        .transform(lookup, item_counts.toDF("item_b", "baskets_b"), ["item_b"])
        .select(
            "item_a",
            "item_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            (F.expr("baskets_both / baskets_a / baskets_b") * total_baskets).alias(
                "lift"
            ),
        )
    )


def rank_anchor_items(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Score items by PageRank on the co-occurrence graph, with edges weighted by shared basket count."""
    edges = _count_pairs(_build_suffixes(build_baskets(orders))).toDF(
        "source", "target", "weight"
    )
    return page_rank(edges, iterations).selectExpr(
        "node AS item_id", "degree AS neighbour_count", "score"
    )


def find_frequent_itemsets(
    orders: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return itemsets of two or more items found in at least `min_baskets` baskets and `min_support` of all baskets.

    Itemsets grow by one item per pass until none is frequent. Each pass counts the pairs that extend each frequent
    `prefix` and prunes infrequent extensions from the suffixes, so the data shrinks quickly.
    """
    suffixes = materialize(
        _build_suffixes(build_baskets(orders)).withColumn("prefix", F.lit(""))
    )
    min_count = max(
        min_baskets, math.ceil(_count_baskets(suffixes).first()[0] * min_support)
    )
    itemsets_by_size = []
    while True:
        frequent_pairs = materialize(
            _count_pairs(suffixes, "prefix").where(f"baskets_both >= {min_count}")
        )
        itemsets_by_size.append(frequent_pairs)
        if frequent_pairs.isEmpty():
            break
        suffixes = materialize(
            _build_suffixes(
                _extend_frequent_prefixes(suffixes, frequent_pairs), "prefix"
            ).where("size(tail) > 0")
        )
    return (
        union_all(itemsets_by_size)
        .selectExpr("concat(prefix, item_a, ',', item_b) AS item_ids", "baskets_both")
        .selectExpr(
            "item_ids",
            "size(split(item_ids, ',')) AS set_size",
            "baskets_both AS baskets",
        )
    )


def _build_suffixes(item_lists: DataFrame, *group_cols: str) -> DataFrame:
    """Explode sorted lists into suffixes (`item_a` and its `tail` of larger items) and sum `weight` per suffix."""
    return (
        item_lists.selectExpr("*", "posexplode(items) AS (place, item_a)")
        .groupBy(
            *group_cols,
            "item_a",
            F.expr("slice(items, place + 2, size(items)) AS tail"),
        )
        .agg(F.expr("sum(weight) AS weight"))
    )


def _count_baskets(suffixes: DataFrame) -> DataFrame:
    """Count baskets from their suffixes. Each basket has exactly one suffix with an empty tail."""
    return suffixes.where("size(tail) = 0").selectExpr("coalesce(sum(weight), 0)")


def _count_pairs(suffixes: DataFrame, *group_cols: str) -> DataFrame:
    return (
        suffixes.selectExpr(*group_cols, "item_a", "explode(tail) AS item_b", "weight")
        .groupBy(*group_cols, "item_a", "item_b")
        .agg(F.expr("sum(weight) AS baskets_both"))
    )


def _extend_frequent_prefixes(
    suffixes: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Append each suffix's first item to its prefix and keep only the frequent extensions as `items`.

    `suffixes` must be materialized, because its rows are identified by file metadata.
    """
    return (
        suffixes.selectExpr(
            "*", "_metadata.file_name AS file", "_metadata.row_index AS file_row"
        )
        .where("size(tail) > 1")
        .selectExpr(
            "file", "file_row", "prefix", "item_a", "explode(tail) AS item_b", "weight"
        )
        .join(frequent_pairs, ["prefix", "item_a", "item_b"], "left_semi")
        .groupBy("file", "file_row", "prefix", "item_a", "weight")
        .agg(F.expr("sort_array(collect_list(item_b)) AS items"))
        .selectExpr("concat(prefix, item_a, ',') AS prefix", "items", "weight")
    )
