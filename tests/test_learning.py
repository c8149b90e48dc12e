"""ML model tests: holdout accuracy, no future data leakage, and valid output on edge-case data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice, permutations
from random import Random

import numpy as np
import pytest

from tests.building import orders
from tests.comparing import assert_same_rows, to_multiset, connect
from tillbook.definitions import load_definition
from tillbook.learning import queries, segments, tastes
from tillbook.operators import partitions
from tillbook.operators.orders import filter_before_date
from tillbook.sources.dataset import Dataset

SHIPPED = """(
    SELECT *, date_time::DATE AS day FROM user_order_log WHERE status = 'shipped' AND date_time IS NOT NULL
)"""

REPEAT_OUTCOMES = f"""
    SELECT customer_id, bool_or(day BETWEEN '2024-11-04' AND '2024-12-01') AS bought_again,
           max(day) FILTER (day < '2024-11-04') - DATE '2024-11-04' AS baseline
    FROM {SHIPPED} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING baseline IS NOT NULL
"""

REFUND_OUTCOMES = f"""
    SELECT DISTINCT customer_id, item_id, day,
        EXISTS (
            FROM user_order_log refund
            WHERE refund.status = 'refunded' AND refund.date_time::DATE - sale.day BETWEEN 0 AND 30
                AND refund.customer_id = sale.customer_id AND refund.item_id = sale.item_id
        ) AS refunded,
        (
            SELECT coalesce(count_if(status = 'refunded') / nullif(count_if(status = 'shipped'), 0), 0)
            FROM user_order_log WHERE item_id = sale.item_id AND customer_id IS NOT NULL AND date_time < '2024-11-01'
        ) AS baseline
    FROM {SHIPPED} sale
    WHERE customer_id IS NOT NULL AND item_id IS NOT NULL AND day BETWEEN '2024-11-01' AND '2024-11-30'
"""

DEMAND_OUTCOMES = f"""
    SELECT item_id, DATE '2024-11-04' + 7 * step::INT AS week_start,
           coalesce(sum(quantity) FILTER (day - week_start BETWEEN 0 AND 6), 0) AS actual_units,
           coalesce(sum(quantity) FILTER (day BETWEEN '2024-10-28' AND '2024-11-03'), 0) AS baseline
    FROM {SHIPPED}, range(4) steps(step)
    WHERE quantity > 0 AND item_id IS NOT NULL GROUP BY item_id, week_start HAVING min(day) < '2024-11-04'
"""


def select(dataset, sql):
    with connect(dataset) as connection:
        return connection.sql(sql).fetchall()


def align_with_outcomes(result_df, prediction_col, dataset, outcomes_sql):
    """Assert that the non-prediction columns match the outcomes; return prediction, outcome and baseline arrays."""
    baselines = {row[:-1]: row[-1] for row in select(dataset, outcomes_sql)}
    rows = result_df.select(
        *(name for name in result_df.columns if name != prediction_col), prediction_col
    ).collect()
    assert rows and to_multiset([row[:-1] for row in rows]) == to_multiset(
        list(baselines)
    )
    return np.array(
        [(row[-1], row[-2], baselines[row[:-1]]) for row in rows], dtype=float
    ).T


def area_under_curve(scores, labels):
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def split_purchases_at_cutoff(dataset, cutoff):
    """Return the items each customer bought before the cutoff, and the (customer, item) pairs on or after it."""
    items_by_customer = defaultdict(set)
    holdout_pairs = set()
    sql = f"SELECT customer_id, item_id, day FROM {SHIPPED} WHERE customer_id NOT NULL AND item_id NOT NULL"
    for customer, item, day in select(dataset, sql):
        if day < cutoff:
            items_by_customer[customer].add(item)
        else:
            holdout_pairs.add((customer, item))
    return items_by_customer, holdout_pairs


PROBABILITY_CASES = pytest.mark.parametrize(
    ("query", "outcomes"),
    [
        (queries.predict_repeat_purchase, REPEAT_OUTCOMES),
        (queries.predict_refund_risk, REFUND_OUTCOMES),
    ],
    ids=["repeat", "refund"],
)


@PROBABILITY_CASES
def test_classifiers_outperform_baselines(spark, large_dataset, query, outcomes):
    scores, labels, baseline = align_with_outcomes(
        query(spark, large_dataset), "probability", large_dataset, outcomes
    )

    assert area_under_curve(scores, labels) > area_under_curve(baseline, labels)
    assert np.mean((scores - labels) ** 2) < labels.var()


@PROBABILITY_CASES
def test_probabilities_are_in_range_on_edge_cases(
    spark, awkward_dataset, query, outcomes
):
    scores, _, _ = align_with_outcomes(
        query(spark, awkward_dataset), "probability", awkward_dataset, outcomes
    )

    assert np.all((scores >= 0) & (scores <= 1))


def test_forecasts_outperform_last_week_baseline(spark, large_dataset):
    result_df = queries.forecast_item_demand(spark, large_dataset)
    forecast, actual, last_week = align_with_outcomes(
        result_df, "forecast_units", large_dataset, DEMAND_OUTCOMES
    )

    assert np.abs(forecast - actual).sum() < np.abs(last_week - actual).sum()


def test_forecasts_are_finite_and_non_negative_on_edge_cases(spark, awkward_dataset):
    result_df = queries.forecast_item_demand(spark, awkward_dataset)
    forecast, _, _ = align_with_outcomes(
        result_df, "forecast_units", awkward_dataset, DEMAND_OUTCOMES
    )

    assert np.all(np.isfinite(forecast) & (forecast >= 0))


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (queries.predict_repeat_purchase, date(2024, 11, 4), "bought_again"),
        (queries.predict_refund_risk, date(2024, 11, 1), "refunded"),
        (queries.forecast_item_demand, date(2024, 11, 4), "actual_units"),
        (queries.recommend_items, date(2024, 12, 1), ""),
    ],
    ids=["repeat", "refund", "demand", "recommend"],
)
def test_predictions_have_no_future_data_leakage(
    spark, awkward_dataset, tmp_path, query, cutoff, outcome
):
    orders_df = Dataset(spark, awkward_dataset).orders
    future_df = orders_df.where(
        f"date_time >= '{cutoff}' AND status = 'shipped' AND month(date_time) = 11"
    )
    altered_df = (
        filter_before_date(orders_df, cutoff)
        .unionByName(future_df)
        .unionByName(future_df)
    )
    altered_df.write.parquet(str(tmp_path / "user_order_log.parquet"))

    assert_same_rows(
        *(
            query(spark, folder).drop(outcome).collect()
            for folder in (awkward_dataset, str(tmp_path))
        )
    )


def test_lifetime_value_accuracy_on_holdout_quarter(spark, large_dataset):
    rows = queries.customer_lifetime_value(
        spark, large_dataset, date(2024, 10, 1), horizon_days=91
    ).collect()
    sql = """
        SELECT customer_id, sum(if(status = 'shipped', payment_amount, -abs(payment_amount))) FROM user_order_log
        WHERE status IN ('shipped', 'refunded') AND date_time::DATE - DATE '2024-10-01' BETWEEN {} AND {} GROUP BY 1
    """
    quarters = [
        dict(select(large_dataset, sql.format(*day_range)))
        for day_range in ((0, 90), (-91, -1))
    ]
    actual, last_quarter = (
        np.array([float(net.get(row.customer_id) or 0) for row in rows])
        for net in quarters
    )
    predicted = np.array([float(row.expected_net_revenue) for row in rows])

    def sum_top_quintile_revenue(scores):
        return actual[np.argsort(-scores)[: len(scores) // 5]].sum()

    assert sum_top_quintile_revenue(predicted) > sum_top_quintile_revenue(last_quarter)
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_lifetime_value_fits_short_history_and_accounts_for_refunds(spark, tmp_path):
    def make_purchases(customer, interval_days):
        days = (
            datetime(2024, 8, 5) + timedelta(days=day)
            for day in range(customer % 10 * 5, 154, interval_days)
        )
        return [{"customer_id": customer, "date_time": day} for day in days]

    refunds = [
        {"customer_id": n, "status": "refunded", "payment_amount": amt}
        for n, amt in ((1, "1"), (2, "-100"))
    ]
    rows = [
        row
        for customer in range(20)
        for row in make_purchases(customer, 7 if customer < 10 else 60)
    ]
    orders(spark, *rows, *refunds).write.parquet(
        str(tmp_path / "user_order_log.parquet")
    )

    predictions = {
        row.customer_id: row
        for row in queries.customer_lifetime_value(spark, str(tmp_path)).collect()
    }

    assert predictions[0].expected_purchase_days == pytest.approx(26, rel=0.5)
    assert (
        predictions[0].expected_purchase_days
        > 3 * predictions[10].expected_purchase_days
    )
    assert predictions[1].refund_share < 0.02 and predictions[2].refund_share > 0.35
    assert predictions[1].expected_net_revenue > predictions[2].expected_net_revenue


def test_lifetime_value_is_valid_on_edge_cases(spark, awkward_dataset):
    rows = queries.customer_lifetime_value(spark, awkward_dataset).collect()

    buyers = select(
        awkward_dataset, f"SELECT customer_id FROM ({load_definition('rfm_profiles')})"
    )
    assert to_multiset([row[:1] for row in rows]) == to_multiset(buyers)
    assert all(
        row.expected_net_revenue >= 0 and 0 <= row.refund_share <= 1 for row in rows
    )


@pytest.mark.parametrize("dataset", ["awkward_dataset", "large_dataset"])
def test_segments_have_low_within_cluster_variance(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    rows = queries.customer_segments(spark, folder).collect()
    assert to_multiset([row[:4] for row in rows]) == to_multiset(
        select(folder, load_definition("rfm_profiles"))
    )

    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    distances = np.array(
        [
            ((features - features[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert distances[labels, np.arange(len(labels))].sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("customers", [1, 3])
def test_writes_single_centroid_for_identical_customers(spark, warehouse, customers):
    rfm_df = spark.range(customers).selectExpr(
        "id customer_id", "3 recency_days", "1 purchase_days", "9.5 revenue"
    )
    segments.write_segments(warehouse, rfm_df)

    (centroid,) = warehouse.read(segments.SEGMENT_CENTRES).collect()
    assert tuple(centroid) == pytest.approx((0, customers, 3, 1, 9.5))


def test_communities_recover_synthetic_categories(spark):
    rng = Random(0)
    purchases = [
        (
            customer,
            (
                customer % 8 * 100 + rng.randrange(12)
                if rng.random() < 0.85
                else rng.randrange(8) * 100
            ),
        )
        for customer in range(800)
        for _ in range(6)
    ]
    shared_account_purchases = [(-1, item) for _, item in purchases]
    rows = [*purchases, *shared_account_purchases, (-2, 9900), (None, 9800), (1, None)]
    orders_df = orders(
        spark, *({"customer_id": customer, "item_id": item} for customer, item in rows)
    )

    result_df = tastes.detect_item_communities(
        tastes.get_customer_items(orders_df)
    ).select("item_id", "community_id")
    assert dict(result_df.collect()) == {
        item: item // 100 * 100 for _, item in [*purchases, (-2, 9900)]
    }


def test_communities_use_all_co_purchases_and_reach_local_modularity_optimum(spark):
    rng = Random(1)
    categories = [range(start, start + 14) for start in range(0, 84, 14)]
    baskets = [
        {*rng.sample(categories[n % 6], rng.randint(1, 12)), rng.randrange(84)}
        for n in range(150)
    ]
    # Items 900 and 911 share one buyer, who bought ten other items in between.
    baskets.append([900, *range(901, 911), 911])
    rows = [
        {"customer_id": customer, "item_id": item, "date_time": f"2024-03-{day:02}"}
        for customer, basket in enumerate(baskets)
        for day, item in enumerate(basket, 1)
    ]
    adjacency = np.zeros((912, 912))
    for basket in baskets:
        for pair in permutations(basket, 2):
            adjacency[pair] += 1 / (len(basket) - 1)
    modularity_matrix = (
        adjacency
        - 2 * np.outer(adjacency.sum(axis=0), adjacency.sum(axis=0)) / adjacency.sum()
    )
    np.fill_diagonal(modularity_matrix, 0)

    communities = defaultdict(list)
    for row in tastes.detect_item_communities(
        tastes.get_customer_items(orders(spark, *rows))
    ).collect():
        communities[row.community_id].append(row.item_id)

    assert sorted(communities[900]) == baskets[-1]
    for source, target in permutations(communities.values(), 2):
        gains = modularity_matrix[np.ix_(source, target)].sum(axis=1)
        assert gains.sum() <= 0 and np.all(
            gains <= modularity_matrix[np.ix_(source, source)].sum(axis=1)
        )


def test_recommendations_outperform_popularity_baseline(spark, large_dataset):
    items_by_customer, holdout_pairs = split_purchases_at_cutoff(
        large_dataset, date(2024, 12, 1)
    )
    buyer_counts = Counter(
        item for items in items_by_customer.values() for item in items
    )
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        (customer, item)
        for customer, purchased in items_by_customer.items()
        for item in islice((item for item in best_sellers if item not in purchased), 10)
    }
    recommendations = set(
        to_multiset(
            queries.recommend_items(spark, large_dataset).select(
                "customer_id", "item_id"
            )
        )
    )

    assert len(recommendations) == len(baseline)
    assert len(recommendations & holdout_pairs) > len(baseline & holdout_pairs)


def test_recommendations_exclude_purchased_items_and_have_consecutive_ranks(
    spark, awkward_dataset
):
    items_by_customer, _ = split_purchases_at_cutoff(awkward_dataset, date(2024, 12, 1))
    known_items = set().union(*items_by_customer.values())
    recommendations = defaultdict(dict)
    for customer, rank, item in queries.recommend_items(
        spark, awkward_dataset
    ).collect():
        recommendations[customer][item] = rank

    assert set(recommendations) <= set(items_by_customer)
    for customer, purchased in items_by_customer.items():
        assert set(recommendations[customer]) <= known_items - purchased
        assert sorted(recommendations[customer].values()) == list(
            range(1, min(10, len(known_items - purchased)) + 1)
        )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_recommendation_ranking_bounds_partition_size(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    monkeypatch.setattr(partitions, "TASK_BYTES", 256 << 10)
    purchases_df = spark.range(4000).selectExpr(
        "id AS customer_id", "id % 20 AS item_id"
    )
    items_df = spark.range(20).selectExpr(
        "id AS item_id",
        "0L AS community_id",
        "20 - id AS buyers",
        "(20 - id) / 210 AS community_share",
    )

    recommendations = (
        tastes.recommend(purchases_df, items_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )

    assert (
        max(Counter(row.task for row in recommendations if row.item_rank == 1).values())
        < 150
    )
    assert sorted(row[:3] for row in recommendations) == [
        (customer, rank, item)
        for customer in range(4000)
        for rank, item in enumerate(
            [item for item in range(11) if item != customer % 20][:10], 1
        )
    ]
