"""Identity resolution: link customer IDs that belong to the same buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.graph import connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.orders import filter_not_null
from tillbook.sources.scratch import materialize


def link_accounts(orders: DataFrame) -> DataFrame:
    """Map each customer to an account: a connected component of customer IDs linked by shared order records.

    The account ID is the smallest customer ID in the component. Each record links its customers only to its smallest
    customer ID, which yields the same components as generating all pairwise edges.
    """
    records = filter_not_null(orders, "uniq_id", "customer_id").select(
        "uniq_id", "customer_id"
    )
    shared_ids = materialize(
        records.groupBy("uniq_id")
        .agg(
            F.expr("min(customer_id) AS lowest"), F.expr("max(customer_id) AS highest")
        )
        .where("lowest < highest")
    )
    edges = (
        lookup(records, shared_ids, ["uniq_id"])
        .selectExpr("lowest AS source", "customer_id AS target")
        .distinct()
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_id")
    )
    accounts = components.groupBy("component").agg(
        F.expr("min(customer_id) AS account_id"), F.expr("count(*) AS account_size")
    )
    customers = filter_not_null(orders, "customer_id").select("customer_id").distinct()
    return customers.join(
        lookup(components, accounts, ["component"]), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(account_id, customer_id) AS account_id",
        "coalesce(account_size, 1) AS account_size",
    )
