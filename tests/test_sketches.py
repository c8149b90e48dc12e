"""Compare sketch estimates with exact results, on edge cases and on a log large enough to force approximation."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import duckdb
import pytest

from tests.comparing import to_multiset
from tillbook.analytics import queries
from tillbook.analytics.sampling import sample_customers
from tillbook.analytics.sketches import PAYMENT_QUANTILES
from tillbook.sources.dataset import Dataset

PURCHASES = """(
    SELECT *, date_trunc('week', date_time)::DATE AS week, date_trunc('month', date_time)::DATE AS month
    FROM orders WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
)"""


@pytest.fixture(scope="module")
def crowded_dataset(spark, tmp_path_factory):
    """Synthetic log with ~80,000 buyers a week, one hot customer on a third of the rows, and keys near each threshold."""
    dataset_dir = tmp_path_factory.mktemp("crowded")
    spark.range(0, 600_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 7, pmod(xxhash64(id), 300000)) AS customer_id",
        "CASE WHEN id < 6000 THEN -1 WHEN id < 8990 THEN -2 WHEN id < 50000 THEN NULL ELSE id % 40000 END AS item_id",
        "nullif(id % 4, 0) AS city_id",
        "TIMESTAMP_NTZ '2024-11-18' + make_dt_interval(pmod(hash(id), 28)) AS date_time",
        "cast(pmod(hash(id, 1), 1000000) / 100 - 50 AS decimal(14,2)) AS payment_amount",
        "'shipped' AS status",
    ).write.parquet(str(dataset_dir / "user_order_log.parquet"))
    return str(dataset_dir)


@pytest.fixture(params=["awkward_dataset", "crowded_dataset"])
def data(spark, request):
    return Dataset(spark, request.getfixturevalue(request.param))


def run_exact_query(data, query):
    with duckdb.connect() as connection:
        return (
            connection.register("orders", data.orders.toArrow()).sql(query).fetchall()
        )


def test_distinct_buyers(spark, data):
    query = " UNION ALL ".join(
        f"SELECT '{name}', {start}, city_id, count(*), count(DISTINCT customer_id) FROM {PURCHASES} GROUP BY ALL"
        for name, start in {"weekly": "week", "monthly": "month", "all": "NULL"}.items()
    )
    exact_counts = {row[:4]: row[4] for row in run_exact_query(data, query)}
    estimates = {
        row[:4]: row.buyers
        for row in queries.approx_distinct_buyers(spark, data.folder).collect()
    }

    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_week_overlap(spark, data):
    buyers = dict(
        run_exact_query(
            data,
            f"SELECT week, list(DISTINCT customer_id) FROM {PURCHASES} GROUP BY week",
        )
    )
    pairs = [
        (week_a, week_b)
        for week_a in buyers
        for week_b in buyers
        if 0 < (week_b - week_a).days <= 12 * 7
    ]
    estimates = queries.approx_week_overlap(spark, data.folder).collect()

    assert to_multiset([row[:2] for row in estimates]) == to_multiset(pairs)
    for week_a, week_b, overlap in estimates:
        buyers_a = set(buyers[week_a])
        buyers_b = set(buyers[week_b])
        assert (
            overlap >= 0
            and abs(overlap - len(buyers_a & buyers_b))
            <= 0.03 * len(buyers_a | buyers_b) + 2
        )


def test_payment_quantiles(spark, data):
    payments = {
        (level, city): sorted(amounts)
        for level, city, amounts in run_exact_query(
            data,
            """SELECT if(grouping(city_id) = 1, 'total', 'city'), city_id, list(payment_amount) FROM orders
            WHERE status = 'shipped' AND payment_amount IS NOT NULL GROUP BY ROLLUP (city_id)""",
        )
    }
    estimates = queries.approx_payment_quantiles(spark, data.folder).collect()

    assert to_multiset([row[:3] for row in estimates]) == to_multiset(
        [(*group, len(amounts)) for group, amounts in payments.items()]
    )
    for row in estimates:
        amounts = payments[row[:2]]
        tolerance = 0.001 * len(amounts) + 1
        for name, quantile in PAYMENT_QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_heavy_keys(spark, data):
    total_rows = data.orders.count()
    exact_counts = {
        (name, key): count
        for name in ("customer", "item", "city")
        for key, count in run_exact_query(
            data,
            f"SELECT {name}_id, count(*) FROM orders WHERE {name}_id NOT NULL GROUP BY 1",
        )
    }
    estimates = {
        row[:2]: row.estimated_rows
        for row in queries.approx_heavy_keys(spark, data.folder).collect()
    }

    assert {
        key for key, count in exact_counts.items() if count >= total_rows / 100
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= total_rows / 200
            and abs(estimate - exact_counts[key]) <= total_rows / 500
        )


@pytest.mark.parametrize("dataset", ["awkward_dataset", "large_dataset"])
def test_sampling_preserves_full_customer_histories(spark, request, dataset):
    data = Dataset(spark, request.getfixturevalue(dataset))
    order_counts, action_counts = (
        Counter(log.select("customer_id").dropna().toArrow()[0].to_pylist())
        for log in (data.orders, data.activity)
    )
    num_customers = len(order_counts | action_counts)
    sample = queries.sample_customer_histories(spark, data.folder).collect()

    assert abs(len(sample) - num_customers / 10) <= 1 + 1.5 * math.sqrt(num_customers)
    assert all(
        row[1:] == (order_counts[row.customer_id], action_counts[row.customer_id])
        for row in sample
    )


def test_sampling_depends_only_on_customer_id(spark):
    small_df, large_df = (
        spark.range(0, size, numPartitions=size // 500).toDF("customer_id")
        for size in (500, 2000)
    )

    assert to_multiset(sample_customers(small_df, 0.1)) == to_multiset(
        sample_customers(large_df, 0.1).where("customer_id < 500")
    )
