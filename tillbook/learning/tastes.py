"""Product categories inferred from co-purchases, and recommendations based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.graph import detect_communities
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.orders import shipped
from tillbook.operators.partitions import repartition_by_memory
from tillbook.operators.ranking import running_total
from tillbook.schemas import Table
from tillbook.sources.scratch import materialize

RECOMMENDATIONS = Table(
    "recommendations",
    {"customer_id": "bigint", "item_rank": "int", "item_id": "bigint"},
)

# Estimated memory per scored candidate during aggregation and ranking.
_CANDIDATE_BYTES = 128


def get_customer_items(orders: DataFrame) -> DataFrame:
    """Return the distinct customer-item pairs in shipped orders, the input to the other functions in this module."""
    return (
        shipped(orders, "customer_id", "item_id")
        .select("customer_id", "item_id")
        .distinct()
    )


def detect_item_communities(
    customer_items: DataFrame, resolution: float = 2.0
) -> DataFrame:
    """Return each item's `buyers` count and its community, an inferred category identified by its minimum item id.

    Each shared buyer links two items, regardless of the time between purchases; customers who buy many items are
    down-weighted. Items are grouped only if they are linked `resolution` times more than expected by chance. The
    default suits a catalogue with many categories; use 1 for only a few. Isolated items form singleton communities.
    """
    memberships = customer_items.selectExpr("item_id AS node", "customer_id AS group")
    assignments = detect_communities(memberships, resolution).withColumnRenamed(
        "node", "item_id"
    )
    items = materialize(
        customer_items.groupBy("item_id")
        .agg(F.expr("count(*) AS buyers"))
        .join(assignments, "item_id", "left")
        .withColumn("community", F.coalesce("community", "item_id"))
    )
    communities = items.groupBy("community").agg(
        F.expr("min(item_id) AS community_id"),
        F.expr("count(*) AS community_size"),
        F.expr("sum(buyers) AS community_purchases"),
    )
    return lookup(items, communities, ["community"]).selectExpr(
        "item_id",
        "community_id",
        "community_size",
        "buyers",
        "buyers / community_purchases AS community_share",
    )


def recommend(
    customer_items: DataFrame,
    item_communities: DataFrame,
    top_k: int = 10,
    prior_purchases: int = 5,
) -> DataFrame:
    """Recommend the `top_k` likeliest unpurchased items per customer, using the output of `detect_item_communities`.

    An item's score is the customer's purchase count in its community times the item's share of that community.
    Short histories are smoothed with `prior_purchases` pseudo-purchases, distributed by global popularity.

    Popularity rankings, both per community and global, are the same for all customers. A customer's best unpurchased
    items are therefore within the first `top_k` + purchased-count entries of each, so scoring only those is exact.
    """
    rankings = materialize(_rank_items_by_popularity(item_communities, prior_purchases))
    # Size partitions for the fan-out: each purchased item yields its own row and up to `top_k` + 1 in each of two rankings.
    memory_bytes = customer_items.count() * (2 * top_k + 3) * _CANDIDATE_BYTES
    customer_items = repartition_by_memory(
        customer_items, ["customer_id"], memory_bytes
    )
    purchase_counts = (
        customer_items.join(rankings.select("item_id", "shelf", "is_range"), "item_id")
        .groupBy("customer_id", "shelf", "is_range")
        .agg(F.expr("count(*) AS bought"))
    )
    candidates = (
        purchase_counts.selectExpr(
            "*", f"explode(sequence(1, bought + {top_k})) AS place"
        )
        .join(rankings, ["shelf", "is_range", "place"])
        .selectExpr(
            "customer_id",
            "item_id",
            "prior + if(is_range, 0, bought * community_share) AS score",
        )
    )
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item_id")
    # The aggregation and window share one shuffle. A customer has at most three rows per item, regardless of order volume.
    return (
        repartition_by_memory(
            union_all([candidates, customer_items.select("customer_id", "item_id")]),
            ["customer_id"],
            memory_bytes,
        )
        .groupBy("customer_id", "item_id")
        .agg(
            F.expr("max(score) AS score"),
            F.expr("count(score) = count(*) AS is_unowned"),
        )
        .where("is_unowned")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("item_rank"),
            "item_id",
        )
        .where(f"item_rank <= {top_k}")
    )


def _rank_items_by_popularity(
    item_communities: DataFrame, prior_purchases: int
) -> DataFrame:
    """Compute each item's rank (`place`) by buyer count, both within its community and globally (`is_range`)."""
    total_purchases = item_communities.selectExpr("sum(buyers)").scalar()
    stacked_items = item_communities.withColumn(
        "prior", F.col("buyers") * prior_purchases / total_purchases
    ).selectExpr(
        "*",
        "-buyers AS most_first",
        "1 AS one",
        "stack(2, community_id, false, 0L, true) AS (shelf, is_range)",
    )
    return running_total(
        materialize(stacked_items),
        ["shelf", "is_range"],
        ["most_first", "item_id"],
        "one",
    ).selectExpr(
        "shelf",
        "is_range",
        "running_total AS place",
        "item_id",
        "prior",
        "community_share",
    )
