"""Test decontamination against a brute-force comparison of all document and benchmark item windows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table, words
from tillbook.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)

RNG = random.Random(5)
LONG, EXACT, SHORT, TINY = (words(RNG, count) for count in (30, 13, 9, 7))
ITEMS = [
    (1, " ".join(LONG)),
    (2, " ".join(EXACT)),
    (3, " ".join(SHORT)),
    (4, " ".join(TINY)),
]
EDGE_CASE_ITEMS = [
    (5, None),
    (6, ""),
    (7, " ".join(LONG)),
    (None, "a b c d e f g h i j k l m n"),
]


def substitute_tokens(tokens: list[str], positions) -> list[str]:
    return [
        "other" if position in positions else token
        for position, token in enumerate(tokens)
    ]


def pad_with_random_words(tokens: list[str]) -> str:
    return " ".join(
        [*words(RNG, RNG.randint(0, 3)), *tokens, *words(RNG, RNG.randint(0, 3))]
    )


TEXTS = [
    *(
        pad_with_random_words(substitute_tokens(EXACT, positions))
        for positions in combinations(range(13), 2)
    ),
    *(
        pad_with_random_words(
            substitute_tokens(LONG, RNG.sample(range(30), RNG.randint(3, 10)))
        )
        for _ in range(40)
    ),
    pad_with_random_words(substitute_tokens(EXACT, (0, 1, 2))),
    pad_with_random_words(SHORT),
    pad_with_random_words(substitute_tokens(SHORT, [8])),
    pad_with_random_words(TINY),
    " ".join(LONG[:12]),
    "\N{EM DASH}\n".join(LONG).replace("k", "K"),
    pad_with_random_words(EXACT + words(RNG, 3000) + LONG),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(TEXTS),
    (-6, TEXTS[0]),
    (None, TEXTS[1]),
    (0, TEXTS[0]),
]


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def brute_force(text: str | None) -> tuple:
    tokens = re.findall(r"\w+", (text or "").lower())
    covered_positions = set()
    matched_ids = []
    for item_id, item in ((1, LONG), (2, EXACT), (3, SHORT)):
        size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
        for start in range(len(tokens) - size + 1):
            windows = (item[i : i + size] for i in range(len(item) - size + 1))
            if any(
                sum(a != b for a, b in zip(tokens[start : start + size], w))
                <= max_mismatches
                for w in windows
            ):
                covered_positions.update(range(start, start + size))
                matched_ids.append(item_id)
    return (
        bool(covered_positions),
        len(covered_positions),
        min(matched_ids, default=None),
    )


def test_flags_and_filter_match_brute_force(spark):
    docs = documents(spark, ROWS)
    items = benchmark(spark, ITEMS + EDGE_CASE_ITEMS)
    expected = [(doc_id, *brute_force(text)) for doc_id, text in ROWS]

    clean_docs = drop_contaminated(docs, items)

    assert to_multiset(flag_contamination(docs, items)) == to_multiset(expected)
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(
        [row for row, result in zip(ROWS, expected) if not result[1]]
    )


@pytest.mark.parametrize("max_contexts", [0, 1])
def test_flags_match_brute_force_with_low_max_contexts(spark, max_contexts):
    # Item 8 adds a second context for some seeds without introducing any new matches.
    items = benchmark(spark, [*ITEMS, *EDGE_CASE_ITEMS, (8, " ".join(LONG[:15]))])

    actual = flag_contamination(
        documents(spark, ROWS), items, SpacedSeeds(max_contexts=max_contexts)
    )

    assert to_multiset(actual) == to_multiset(
        [(doc_id, *brute_force(text)) for doc_id, text in ROWS]
    )


def test_shared_template_is_flagged_only_with_question_text(spark):
    template = "which of the following best describes the main".split()
    questions = {n: [*template, *(f"q{n}w{i}" for i in range(8))] for n in range(200)}
    template_only = [(n, " ".join([*template, *words(RNG, 9)])) for n in range(300)]
    contaminated = [
        (300, " ".join(questions[7])),
        (301, " ".join(["x", *substitute_tokens(questions[9], (8, 10))[:13]])),
    ]
    items = benchmark(
        spark, [(n, " ".join(question)) for n, question in questions.items()]
    )

    overlaps = find_overlaps(documents(spark, template_only + contaminated), items)

    assert to_multiset(overlaps) == to_multiset([(300, 0, 16, 7), (301, 1, 14, 9)])


def test_overlaps_report_word_offsets_for_latin_and_cjk_text(spark):
    cjk_text = "天地玄黄宇宙洪荒日月盈昃辰宿"
    docs = documents(
        spark, [(1, " ".join(["x", *EXACT, "y", *SHORT])), (2, f"前言。{cjk_text}")]
    )

    overlaps = find_overlaps(docs, benchmark(spark, [*ITEMS, (None, cjk_text)]))

    assert to_multiset(overlaps) == to_multiset(
        [(1, 1, 14, 2), (1, 15, 24, 3), (2, 2, 16, None)]
    )


def test_empty_tables(spark):
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)


def test_rejects_masks_with_incomplete_window_coverage():
    with pytest.raises(ValueError, match="miss some windows"):
        SpacedSeeds(masks=("1111111",))
