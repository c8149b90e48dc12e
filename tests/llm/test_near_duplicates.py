"""Test the Hamming join and near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, Row, documents, table, words
from tillbook.llm import crowds
from tillbook.llm.components import smallest_reachable
from tillbook.llm.hamming import SignaturePlan, hamming_join
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.shingles import Similarity


def shingles(text: str | None) -> set[str]:
    tokens = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {" ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {""}


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_similar_pairs(rows: list[Row], threshold_pct: int) -> list[tuple[int, int]]:
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]


def make_variant(rng: random.Random, base_tokens: list[str], n_edits: int) -> list[str]:
    tokens = base_tokens[rng.choice([0, 0, 0, 2, 5]) :]
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = rng.choice(["x", "y", *words(rng, 1)])
    return tokens


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    template = words(rng, 150)
    short_doc = words(rng, 24)
    long_doc = words(rng, 30_000)
    chain = [words(rng, 100)]
    for _ in range(12):
        chain.append(chain[-1][5:] + words(rng, 5))
    texts = [
        *(make_variant(rng, template, rng.randint(1, 4)) for _ in range(150)),
        *(
            make_variant(rng, base, rng.randint(0, 2))
            for _ in range(20)
            for base in [words(rng, 120)] * 3
        ),
        *chain,
        *[short_doc, short_doc[:21], short_doc[4:]],
        *[long_doc, long_doc[900:]],
        *[["Short", "TEXT"], ["short", "text"], ["É"], ["é"]],
        *[words(rng, 40)] * 30,
    ]
    rng.shuffle(texts)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(map(" ".join, texts)),
        (None, " ".join(short_doc)),
        (1000, "with another text"),
    ]
    labels = find_connected_components(find_similar_pairs(rows, 85))

    groups = group_near_duplicates(documents(spark, rows), Similarity(percent=85))

    assert to_multiset(groups) == to_multiset(
        [
            (n, len(shingles(text)), labels.get(n, n), labels.get(n, n) == n)
            for n, text in rows
        ]
    )


def test_prefix_filter_connects_components_when_initial_samples_miss(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "_FIRST_DRAW", 1)
    rng = random.Random(2)
    template = words(rng, 90)
    rows = list(
        enumerate(
            " ".join(make_variant(rng, template, rng.randint(1, 2))) for _ in range(200)
        )
    )

    edges = crowds.link_by_prefix_filter(
        documents(spark, rows).select("doc_id", "text"), Similarity(percent=85)
    ).collect()

    assert find_connected_components(edges) == find_connected_components(
        find_similar_pairs(rows, 85)
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("errors", [1, 2])
def test_hamming_join_returns_exactly_the_pairs_within_max_distance(spark, errors):
    plan = SignaturePlan(chunks=3, chunk_symbols=5, errors=errors)
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 2, (60, 3, 5)) * 4095
    packed = (symbols << 12 * np.arange(5)).sum(axis=2).tolist()
    signatures = table(
        spark, enumerate(packed), doc_id=pa.int64(), signature=pa.list_(pa.int64())
    )

    pairs = hamming_join(
        signatures.select("doc_id", "signature"), plan, max_bucket=60
    ).pairs

    expected = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if (symbols[a] != symbols[b]).sum() <= plan.max_distance
    ]
    assert to_multiset(pairs) == to_multiset(expected)


def test_signature_distance_distribution_matches_jaccard_similarity():
    plan = SignaturePlan.for_similarity(0.85, 1e-5)
    rng = np.random.default_rng(2)
    shingle_hashes = rng.integers(0, 2**64, (2000, 40), np.uint64)

    diff_bits = plan.sign(list(shingle_hashes[:, :37])) ^ plan.sign(
        list(shingle_hashes[:, 3:])
    )
    distances = sum((diff_bits & mask != 0).sum(axis=1) for mask in plan.symbol_masks)

    assert distances.mean() == pytest.approx(0.15 * plan.symbols, rel=0.03)
    assert distances.var() == pytest.approx(0.15 * 0.85 * plan.symbols, rel=0.15)


@pytest.mark.parametrize("links_per_block", [5, 1000])
def test_connected_components_are_independent_of_block_size(spark, links_per_block):
    rng = random.Random(3)
    edges = [
        *(tuple(rng.sample(range(-20, 20), 2)) for _ in range(22)),
        *((n, n + 1) for n in range(100, 160)),
        *((2**63 - 1, n) for n in [*range(200, 260), 200]),
    ]
    ignored_edges = [(300, 300), (None, 301), (200, None)]

    actual = smallest_reachable(
        table(spark, edges + ignored_edges, source=pa.int64(), target=pa.int64()),
        links_per_block,
    )

    assert to_multiset(actual) == to_multiset(
        list(find_connected_components(edges).items())
    )
