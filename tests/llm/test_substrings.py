"""Tests of repeated substring removal against a brute-force count of every byte window in the corpus."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, Row, documents, random_prose
from tillbook.llm.substrings import remove_repeated_substrings


def brute_force(rows: list[Row], window: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + window]
        for _, data in encoded_docs
        for start in range(len(data) - window + 1)
    )
    results = []
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        removed_spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                len(data),
                removed_spans,
                bytes(byte for byte, masked in zip(data, mask) if not masked),
            )
        )
    return results


def assert_equals_brute_force(spark, rows: list[Row], window: int, **options) -> None:
    actual = remove_repeated_substrings(
        documents(spark, rows), window, **options
    ).collect()

    assert to_multiset(
        [(r.doc_id, r.n_bytes, tuple(r.removed), r.kept) for r in actual]
    ) == to_multiset(brute_force(rows, window))


def test_removes_shared_passages_duplicates_and_overlapping_repeats(spark):
    rng = random.Random(1)
    shared_passage = random_prose(rng, 80)
    duplicate_text = random_prose(rng, 200)
    split_text = random_prose(rng, 70)
    letters = "".join(rng.choices("abcdefgh", k=799))
    texts = [
        *(
            random_prose(rng, 60) + shared_passage + random_prose(rng, n)
            for n in range(12)
        ),
        *[duplicate_text] * 3,
        duplicate_text[:900] + "!" + duplicate_text[901:],
        f"1{letters[:400]}2{letters[400:]}3",
        f"4{letters[:400]}5{letters[400:]}6",
        "é" * 201,
        "z" * 400,
        "period " * 20_000,
        split_text,
        split_text[:280],
        split_text[280:],
        random_prose(rng, 15_000) + shared_passage,
    ]

    assert_equals_brute_force(
        spark,
        [*EDGE_CASE_ROWS, *enumerate(texts), *[(None, random_prose(rng, 90))] * 2],
        400,
    )


@pytest.mark.parametrize(
    ("window", "max_anchor_segments"), [(2, 1000), (13, 1000), (13, 2)]
)
def test_dense_repeats_with_and_without_skewed_anchors(
    spark, window, max_anchor_segments
):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(40)]

    assert_equals_brute_force(
        spark,
        [*EDGE_CASE_ROWS, *enumerate(texts)],
        window,
        max_anchor_segments=max_anchor_segments,
    )


def test_handles_empty_input(spark):
    assert_equals_brute_force(spark, [], 400)
