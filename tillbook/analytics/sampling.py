"""Customer-level sampling of the logs that preserves each sampled customer's full history."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.operators.orders import filter_not_null
from tillbook.schemas import ACTIVITY, ORDERS, Table
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse

_HASH_BUCKETS = 1_000_000


def sample_customers(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for a fraction of customers. Hashing the id keeps the sample consistent across logs and runs."""
    return filter_not_null(df, "customer_id").where(
        f"pmod(xxhash64(customer_id, {seed}), {_HASH_BUCKETS}) < {fraction * _HASH_BUCKETS}"
    )


def write_sample(
    warehouse: Warehouse, logs: Mapping[Table, DataFrame], fraction: float
) -> None:
    """Stage the sampled customers' rows in a separate warehouse that any other job can run against."""
    jobs = [
        partial(warehouse.replace_partitions, table, sample_customers(df, fraction))
        for table, df in logs.items()
    ]
    run_concurrently(warehouse.spark, jobs)


def count_rows_per_customer(warehouse: Warehouse) -> DataFrame:
    """Count each customer's rows in the order log and in the activity log."""
    combined_logs = union_all(
        warehouse.read(table).selectExpr(
            "customer_id", f"{table == ORDERS} AS is_order"
        )
        for table in (ORDERS, ACTIVITY)
    )
    return combined_logs.groupBy("customer_id").agg(
        F.expr("count_if(is_order) AS order_rows"),
        F.expr("count_if(NOT is_order) AS activity_rows"),
    )
