"""Test physical plan properties that determine cost at scale but are not visible in small test results."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import deliver
from tillbook.catalog import get_named_queries
from tillbook.operators.joins import lookup
from tillbook.operators.retention import f_customer_retention
from tillbook.plans.load import load_staging
from tillbook.plans.marts import read_due_orders
from tillbook.quality.feeds import profile_columns
from tillbook.schemas import ORDERS
from tillbook.sources.dataset import FIRST_STAGED_DAY, SALES_DAY, Dataset
from tillbook.streaming.ingest import first_deliveries

REPORTS = [
    "activity_funnel",
    "activity_sessions",
    "dimension_key_audit",
    "item_abc_classes",
    "item_refund_rates",
    "match_refunds_to_shipments",
    "new_keys_null_aware",
    "retention_by_period",
    "rolling_active_customers",
    "sales_rollup",
    "top_items_per_city",
]

# The JVM does not JIT-compile methods above this bytecode size.
COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def data(spark, small_dataset):
    return Dataset(spark, small_dataset)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_of_older_load_is_pruned_to_early_arriving_rows(
    warehouse, landing, configure
):
    configure({"parquet.page.row.count.limit": "100"})
    days = [
        SALES_DAY if i % 100 == 0 else date(2024, 1 + i % 12, 1) for i in range(5000)
    ]
    deliver(
        landing,
        ORDERS,
        None,
        "uniq_id,date_time",
        *(f"r{i},{day}" for i, day in enumerate(days)),
    )
    load_staging(warehouse, landing, FIRST_STAGED_DAY, feeds=[ORDERS])
    due_orders_df = read_due_orders(warehouse, SALES_DAY, SALES_DAY)

    assert len(due_orders_df.collect()) == 50
    scan = due_orders_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 200


def test_retention_scans_sales_once_without_window_or_sort_merge_join(data, plan_of):
    plan = plan_of(f_customer_retention(data.orders))

    assert plan.count("EqualTo(status,shipped)") == 1
    assert not re.search("SortMergeJoin|Window|uniq_id|item_name", plan)


def test_first_deliveries_scans_and_shuffles_orders_once(
    spark, data, configure, plan_of
):
    # Stateful streaming micro-batches run without adaptive query execution (AQE).
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    duplicates_df = spark.createDataFrame(
        [("r1", SALES_DAY)], "uniq_id string, load_date date"
    )
    plan = plan_of(first_deliveries(data.orders, duplicates_df), "simple")

    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_line_parser_codegen_stays_under_jit_method_size_limit(
    data, configure, plan_of
):
    configure({"spark.sql.adaptive.enabled": "false"})
    generated_code = plan_of(
        profile_columns(data.feed_files, data.feed_lines), "codegen"
    )

    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < COMPILED_METHOD_BYTES
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_require_no_broadcast_cross_join_or_python_udf(
    spark, small_dataset, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas",
        plan_of(get_named_queries()[name](spark, small_dataset)),
    )


def test_lookup_uses_skew_join_for_hot_key(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
    )
    joined_df = lookup(
        skewed_df,
        skewed_df.groupBy("key").agg(F.max("value").alias("largest")),
        ["key"],
    )

    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)
