"""Tests of the maximal segment search against brute force, and of the toxicity model on unseen documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_prose, table
from tillbook.llm.segments import maximal_segments
from tillbook.llm.toxicity import (
    ExtremeValueParams,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

# Made-up words used as placeholders for real insults.
INSULTS = "Grubnik, you zorf blarg"


def find_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Select the highest-scoring segment (shortest on ties), then recurse on the scores to its left and right."""
    ranges = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        ranges, key=lambda r: (sum(scores[r[0] : r[1]]), r[0] - r[1]), default=(0, 0)
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    best_segment = (offset + start, offset + end, total)
    return [
        *find_maximal_segments(scores[:start], offset),
        best_segment,
        *find_maximal_segments(scores[end:], offset + end),
    ]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{random_prose(rng, 40)} {INSULTS if n % 6 == 0 else 'you'} {random_prose(rng, 40)}"
        for n in range(240)
    ]
    label_rows = [
        *((n, int(n % 6 == 0)) for n in range(240)),
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)]),
        labels(spark, label_rows),
    )


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, int)) == find_maximal_segments(scores)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    text = f"🙂 {random_prose(rng, 20_000)} {INSULTS}! {random_prose(rng, 20_000)} {INSULTS}"

    result = score_toxicity(documents(spark, [(1, text)]), model).first()

    assert [text[passage.start : passage.end] for passage in result.passages] == [
        INSULTS,
        INSULTS,
    ]
    assert result.score > 0.9


def test_edge_case_and_clean_rows_score_low_and_are_retained(spark, model):
    clean_rows = [*EDGE_CASE_ROWS, (1, random_prose(random.Random(3), 30_000))]
    docs_df = documents(
        spark, [*clean_rows, (2, INSULTS), (None, INSULTS), (-6, INSULTS)]
    )

    scores = score_toxicity(documents(spark, clean_rows), model).collect()
    filtered_df = drop_toxic(docs_df, model, 0.3)

    assert [(0 < row.score < 0.05, row.passages) for row in scores] == [
        (True, [])
    ] * len(clean_rows)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(clean_rows)


def test_model_fit_without_labels_flags_nothing(spark):
    untrained_model = fit_toxicity(documents(spark, EDGE_CASE_ROWS), labels(spark, []))

    assert (
        score_toxicity(documents(spark, [(1, INSULTS)]), untrained_model).first().score
        < 0.1
    )
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_p_values_of_random_texts_are_calibrated():
    rng = np.random.default_rng(4)
    token_scores = np.where(
        rng.random((3000, 400)) < 0.002, 2.5 + rng.exponential(1, (3000, 400)), -0.5
    )
    segment_scores = [
        [segment.score for segment in maximal_segments(scores)]
        for scores in token_scores
    ]

    params = ExtremeValueParams.fit(
        1500 * 400, [score for scores in segment_scores[:1500] for score in scores]
    )

    false_positives = [
        bool(scores) and np.exp(-params.surprise(400, max(scores))) <= 0.05
        for scores in segment_scores[1500:]
    ]
    assert 0.03 < np.mean(false_positives) < 0.07
