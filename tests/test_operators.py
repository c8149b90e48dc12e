"""Test the generic join, ranking and graph operators against brute-force results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.building import orders
from tests.comparing import to_multiset
from tillbook.analytics.baskets import find_frequent_itemsets
from tillbook.operators.graph import connected_components, detect_communities
from tillbook.operators.joins import as_of_join, lookup, semi_join, filter_new_keys
from tillbook.operators.ranking import exact_quantiles, running_total


def make_keys_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "key bigint")


def group_by_label(df):
    """Group (node, label) rows into one set of nodes per label."""
    nodes_by_label = defaultdict(set)
    for node, label in df.collect():
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


@pytest.mark.parametrize(
    ("stored", "admitted", "admitted_by_not_in"),
    [
        ([], [1, 2, 2], [1, 2, 2, None]),
        ([1, 1], [2, 2], [2, 2]),
        ([1, None], [2, 2], []),
    ],
)
def test_filter_new_keys_excludes_existing_keys(
    spark, stored, admitted, admitted_by_not_in
):
    df = make_keys_df(spark, 1, 2, 2, None)
    existing_df = make_keys_df(spark, *stored)

    assert to_multiset(filter_new_keys(df, existing_df, "key")) == to_multiset(
        make_keys_df(spark, *admitted)
    )
    assert to_multiset(
        filter_new_keys(df, existing_df, "key", null_aware=True)
    ) == to_multiset(make_keys_df(spark, *admitted_by_not_in))


def test_lookup_is_null_safe_but_semi_join_is_not(spark):
    left_df = make_keys_df(spark, 1, 1, 2, None)
    right_df = make_keys_df(spark, 1, None)

    assert to_multiset(lookup(left_df, right_df, ["key"])) == to_multiset(
        [(1,), (1,), (None,)]
    )
    assert to_multiset(semi_join(left_df, right_df, ["key"])) == to_multiset(
        [(1,), (1,)]
    )


def test_as_of_join(spark):
    rng = Random(0)
    times = [
        None,
        *(
            datetime(2024, 1, 1) + timedelta(seconds=step**4 / 1000)
            for step in range(40)
        ),
    ]
    left_rows = [
        (rng.choice([1, 1, 2, 3, None]), rng.choice(times)) for _ in range(200)
    ]
    events = [
        (rng.choice([1, 2, None]), rng.choice(times), rng.randrange(3))
        for _ in range(50)
    ]

    def find_as_of_match(key, time):
        key_events = [
            (ts, -rank)
            for event_key, ts, rank in events
            if None not in (key, time, ts) and event_key == key
        ]
        candidates = [event for event in key_events if event[0] <= time]
        return (max(candidates)[0], -max(candidates)[1]) if candidates else None

    joined_df = as_of_join(
        spark.createDataFrame(left_rows, "key bigint, time timestamp_ntz"),
        spark.createDataFrame(events, "key bigint, time timestamp_ntz, rank int"),
        keys=["key"],
        time="time",
        prefer=["rank"],
        name="found",
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*row, find_as_of_match(*row)) for row in left_rows]
    )


def test_running_totals_and_quantiles(spark):
    rng = Random(0)
    values = [
        0,
        0,
        -1,
        1,
        2**62,
        2**62 + 1,
        -(2**63),
        *(rng.randrange(-(10**6), 10**6) for _ in range(60)),
    ]
    rows = [
        (rng.choice("ab") if i % 5 else None, rng.choice(values), i) for i in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, value bigint, weight bigint")
    groups = {
        key: sorted(row[1:] for row in rows if row[0] == key)
        for key in ("a", "b", None)
    }

    def compute_totals(key, *sort_key):
        return sum(row[1] for row in groups[key] if row <= sort_key), sum(
            row[1] for row in groups[key]
        )

    result_df = running_total(df, ["key"], ["value", "weight"], "weight")
    expected = [row + compute_totals(*row) for row in rows]
    assert to_multiset(
        result_df.select(*df.columns, "running_total", "group_total")
    ) == to_multiset(expected)

    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    assert to_multiset(exact_quantiles(df, ["key"], "value", quantiles)) == to_multiset(
        [
            (
                key,
                *(group[math.ceil(len(group) * q) - 1][0] for q in quantiles.values()),
            )
            for key, group in groups.items()
        ]
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(0).sample(range(1000), 600)
    star = [(2000, leaf) for leaf in range(2001, 2300)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, *star, (5000, 5000)], "source bigint, target bigint"
    )

    assert group_by_label(connected_components(edges_df)) == {
        frozenset(chain),
        frozenset(range(2000, 2300)),
    }


def test_detect_communities_separates_loosely_connected_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    clique_edges = [
        (*pair, 5) for clique in cliques for pair in combinations(clique, 2)
    ]
    bridge_edges = [(left[0], right[1], 1) for left, right in pairwise(cliques)]
    edges = [
        pair for *pair, weight in clique_edges + bridge_edges for _ in range(weight)
    ]
    df = spark.createDataFrame(
        [(node, n) for n, pair in enumerate(edges) for node in pair],
        "node bigint, group int",
    )

    assert group_by_label(detect_communities(df, resolution=1.0)) == set(
        map(frozenset, cliques)
    )


def test_finds_frequent_itemsets_of_any_size(spark):
    rng = Random(0)
    baskets = [sorted(rng.sample(range(-2, 13), rng.randint(1, 5))) for _ in range(60)]
    baskets += [[-1, 2, 9, 10, 11, 100]] * 3
    rows = [
        {"customer_id": customer, "item_id": item}
        for customer, basket in enumerate(baskets)
        for item in basket
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 7)
        for itemset in combinations(basket, size)
    )

    expected = [
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in counts.items()
        if count >= 3
    ]
    assert to_multiset(
        find_frequent_itemsets(orders(spark, *rows, *rows))
    ) == to_multiset(expected)
