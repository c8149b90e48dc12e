"""Test the CRF against exhaustive label path enumeration, and PII detection against regexes and unseen examples.

All names, addresses, numbers and credentials in this module are synthetic.
"""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_prose
from tillbook.llm.crf import SequenceBatch, LinearChainCRF
from tillbook.llm.personal_data import (
    find_personal_data,
    find_pattern_spans,
    redact_personal_data,
)
from tillbook.llm.span_examples import generate_labelled_spans
from tillbook.llm.tagger import fit_tagger

RNG = np.random.default_rng(1)
CRF = LinearChainCRF(RNG.normal(size=(6, 3)), RNG.normal(size=(3, 3)))
BOUNDS = np.array([0, 2, 7, 8, 12])
FEATURES = RNG.integers(0, 6, (2, 12))
FRAGMENTS = [*"a@.-+ (é0٣", "@b.c", "1.2", ".255", ".0256", "4242", "4242 4242", "+1"]


def compute_path_scores(
    crf: LinearChainCRF, start: int, end: int
) -> dict[tuple, float]:
    return {
        path: crf.weights[FEATURES[:, start:end], path].sum()
        + crf.transitions[(0, *path[:-1]), path].sum()
        for path in product(range(3), repeat=end - start)
    }


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(number):
        return (
            sum(
                int("0246813579"[int(d)] if i % 2 else d)
                for i, d in enumerate(number[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_viterbi_finds_best_path_for_each_sequence():
    scores = [compute_path_scores(CRF, start, end) for start, end in pairwise(BOUNDS)]

    assert CRF.decode(SequenceBatch(FEATURES, BOUNDS)).tolist() == [
        label for s in scores for label in max(s, key=s.get)
    ]


def test_log_likelihood_gradients_match_finite_differences():
    labels = RNG.integers(0, 3, 12)
    directions = RNG.normal(size=(6, 3)), RNG.normal(size=(3, 3))

    def log_likelihood(step):
        crf = LinearChainCRF(
            CRF.weights + step * directions[0], CRF.transitions + step * directions[1]
        )
        sequences = [
            (compute_path_scores(crf, a, b), tuple(labels[a:b]))
            for a, b in pairwise(BOUNDS)
        ]
        return sum(
            scores[gold_path] - np.logaddexp.reduce(list(scores.values()))
            for scores, gold_path in sequences
        )

    derivative = sum(
        (g * d).sum()
        for g, d in zip(
            CRF.gradients(SequenceBatch(FEATURES, BOUNDS), labels), directions
        )
    )

    assert derivative == pytest.approx(
        (log_likelihood(1e-5) - log_likelihood(-1e-5)) / 2e-5, rel=1e-5
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == find_reference_spans(text)


def test_tagger_precision_and_recall_on_unseen_examples(spark, tagger):
    holdout = generate_labelled_spans(spark, count=1000, seed=1).collect()

    predictions = tagger.tag(pa.array([row.text for row in holdout]))

    actual = {(n, *span) for n, spans in enumerate(predictions) for span in spans}
    expected = {(n, *span) for n, row in enumerate(holdout) for span in row.spans}
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_redaction_replaces_only_pii(spark, tagger):
    redactions = {
        "🙂 Write to jo.do@example.com from 192.0.2.7 today.": "🙂 Write to [EMAIL] from [IP] today.",
        "Pay with 4242 4242 4242 4242 or dial +1 (202) 555-0100.": "Pay with [CARD] or dial [PHONE].",
        "Yesterday Dr. Vela Quorn moved to 12 Elm Street in town.": "Yesterday Dr. [NAME] moved to [ADDRESS] in town.",
        "set password=3f9a0c77be12d4e5 now\nor call 202-555-0142": "set password=[SECRET] now\nor call [LOCAL_PHONE]",
        "we met with Dr. Vela Quorn and " * 700: "we met with Dr. [NAME] and " * 700,
        "mail 10.0.0.1@example.com now": "mail [EMAIL] now",
    }
    clean_rows = [
        *EDGE_CASE_ROWS,
        (
            20,
            "The Northern Railway opened on 2019-04-01, with version 3.2.1 and 1,250 seats at 999.1.1.1.",
        ),
        (21, random_prose(random.Random(1), 20_000)),
    ]
    docs = documents(spark, [*enumerate(redactions), *clean_rows])

    redacted = redact_personal_data(docs, tagger)

    assert redacted.columns == docs.columns
    assert to_multiset(redacted.select("doc_id", "text")) == to_multiset(
        [*enumerate(redactions.values()), *clean_rows]
    )


def test_span_detection_on_edge_case_rows_and_after_long_runs(spark, tagger):
    text = f"{'a' * 300_000} {'1' * 300_000}.1.1.1 {'word ' * 5000}x@example.org"

    actual = find_personal_data(
        documents(spark, [*EDGE_CASE_ROWS, (1, text)]), tagger
    ).collect()

    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert [(row.doc_id, row.spans[-1]) for row in actual if row.spans] == [
        (1, ("email", len(text) - 13, len(text)))
    ]


def test_empty_tables(spark):
    untrained_tagger = fit_tagger(generate_labelled_spans(spark, count=10).limit(0))

    assert untrained_tagger.tag(pa.array(["Dr. Vela Quorn", ""])) == [[], []]
    assert untrained_tagger.tag(pa.array([""])) == [[]]
    assert find_personal_data(documents(spark, []), untrained_tagger).collect() == []
