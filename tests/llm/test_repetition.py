"""Tests of the repetition metrics against brute-force n-gram counting."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import takewhile

from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words
from tillbook.llm.repetition import RepetitionRules, evaluate_repetition


def find_repeated_ngram_starts(tokens: list[str], size: int) -> list[int]:
    ngrams = [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def brute_force(text: str) -> tuple:
    tokens = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    repeat_indices = {
        start + offset
        for start in find_repeated_ngram_starts(tokens, 5)
        for offset in range(5)
    }
    longest_repeat = max(
        takewhile(
            lambda size: find_repeated_ngram_starts(tokens, size), range(5, len(tokens))
        ),
        default=0,
    )
    n_chars = sum(map(len, tokens))
    n_repeat_chars = sum(len(tokens[index]) for index in repeat_indices)
    base_failed = len(tokens) < 10 or 5 * len(repeat_indices) > len(tokens)
    is_kept = not base_failed and 5 * n_repeat_chars <= n_chars
    counts = (
        len(tokens),
        n_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeat_indices),
        n_repeat_chars,
        longest_repeat,
        base_failed,
        is_kept,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "b#\n", "çç ", "a\t", "<d> ", "\n", " \n", "e ", "f|f "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 9)], k=rng.randint(0, 70)))
        for _ in range(300)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]

    metrics_df = evaluate_repetition(documents(spark, rows)).drop("repeats")

    assert to_multiset(metrics_df) == to_multiset(
        [(doc_id, *brute_force(text or "")) for doc_id, text in rows]
    )


def test_maximal_repeats_are_reported_and_thresholds_are_inclusive(spark):
    filler = words(random.Random(1), 48)
    text = " ".join([*"abcdef", *filler, *"abcdef"])
    long_word_text = " ".join(
        [
            *(letter * 30 for letter in "abcde"),
            *filler,
            *(letter * 30 for letter in "abcde"),
        ]
    )
    docs_df = documents(spark, [(1, text), (2, long_word_text)])

    at_limit, over_char_limit = (
        evaluate_repetition(docs_df, RepetitionRules(max_repeat_words=6))
        .orderBy("doc_id")
        .collect()
    )
    over_word_limit = (
        evaluate_repetition(docs_df, RepetitionRules(max_repeat_words=5))
        .orderBy("doc_id")
        .first()
    )

    assert (at_limit.repeats, at_limit.n_repeat_words, at_limit.kept) == (
        [(0, 6), (54, 60)],
        12,
        True,
    )
    assert (over_char_limit.base_failed, over_char_limit.kept) == (False, False)
    assert (over_word_limit.base_failed, over_word_limit.kept) == (False, False)


def test_handles_very_long_repeat_and_empty_input(spark):
    metrics = evaluate_repetition(documents(spark, [(1, "again " * 200_000)])).first()

    assert (metrics.n_repeat_words, metrics.longest_repeat, metrics.kept) == (
        200_000,
        199_999,
        False,
    )
    assert evaluate_repetition(documents(spark, [])).collect() == []
