"""Quality filters for intra-document repetition, computed with a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import select_document_texts, map_slices
from tillbook.llm.suffixes import build_suffix_array_doubling, compute_permuted_lcp
from tillbook.llm.text import (
    Tokens,
    flatten_bytes,
    split_on_whitespace,
    build_struct_lists,
    sum_per_text,
)

# Characters that are typical of markup, tables and spam.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_chars long, longest_repeat long, repeats array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds. A repeat is a sequence of at least `shortest_repeat` words that recurs in the same text."""

    shortest_repeat: int = 5
    min_words: int = 10
    max_percent_of_words: int = 20
    max_percent_of_characters: int = 20
    max_repeat_words: int = 200


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the `doc_id`, repetition metrics and filter flags for each row.

    Words are split on ASCII whitespace and compared without normalisation.

    - `n_words`, `word_chars` (code points in words), `n_symbols`, and `n_dup_lines` (non-blank lines that duplicate
      an earlier line).
    - `repeats`: word ranges of the maximal repeats not contained in a longer one. `n_repeat_words` and `repeat_chars`
      measure their union, and `longest_repeat` is the length of the longest in words.
    - `base_failed`: the document has too few words, or too many of them are in repeats.
    - `kept`: the document passes the base check and the limits on repeated characters and on the longest repeat.
      All limits are inclusive.

    Null and empty texts have zero metrics and fail. Rows are evaluated independently, even with null or duplicate ids.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    metrics = map_slices(
        select_document_texts(documents),
        partial(_compute_repetition_metrics, rules.shortest_repeat),
        _METRICS_SCHEMA,
    )
    base_failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_percent_of_words} * n_words"
    kept_expr = f"""NOT base_failed AND 100 * repeat_chars <= {rules.max_percent_of_characters} * word_chars
        AND longest_repeat <= {rules.max_repeat_words}"""
    return metrics.withColumn("base_failed", F.expr(base_failed_expr)).withColumn(
        "kept", F.expr(kept_expr)
    )


def _compute_repetition_metrics(shortest_repeat: int, batch: pa.RecordBatch) -> list:
    words = split_on_whitespace(batch["text"])
    word_lengths = pc.utf8_length(words.strings).to_numpy()
    word_indices = np.arange(len(word_lengths))

    repeat_lengths = _compute_repeat_lengths(words)
    repeat_lengths[repeat_lengths < shortest_repeat] = 0
    in_repeat = np.maximum.accumulate(word_indices + repeat_lengths) > word_indices
    # A repeat that is a suffix of the previous one can be extended to the left, so it is not maximal.
    maximal_indices = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    longest_repeat = np.zeros(batch.num_rows, np.int64)
    np.maximum.at(
        longest_repeat, words.rows[maximal_indices], repeat_lengths[maximal_indices]
    )

    starts = words.positions[maximal_indices]
    return [
        batch["doc_id"],
        words.counts,
        sum_per_text(word_lengths, words.bounds),
        _count_symbols(batch["text"]),
        _count_duplicate_lines(batch["text"]),
        sum_per_text(in_repeat, words.bounds),
        sum_per_text(word_lengths * in_repeat, words.bounds),
        longest_repeat,
        build_struct_lists(
            np.searchsorted(maximal_indices, words.bounds),
            start=starts,
            end=starts + repeat_lengths[maximal_indices],
        ),
    ]


def _compute_repeat_lengths(words: Tokens) -> np.ndarray:
    """Return, for each word, the length of the longest word sequence that starts there and recurs in the same text.

    Suffixes that share a prefix form nested intervals of the suffix array, so a suffix's longest match is the larger
    of its longest common prefixes (LCP) with its two neighbours. All texts share one suffix array, but each has its
    own symbol range and sentinel, so no interval spans two texts.
    """
    vocabulary, word_ids = words.distinct()
    alphabet_size = len(vocabulary) + 1
    positions = np.arange(len(word_ids)) + words.rows
    symbols = np.repeat(np.arange(len(words.counts)) * alphabet_size, words.counts + 1)
    symbols[positions] += word_ids + 1

    suffix_array = build_suffix_array_doubling(symbols)
    previous_lcp = compute_permuted_lcp(symbols, suffix_array)
    next_lcp = np.zeros_like(previous_lcp)
    next_lcp[suffix_array[:-1]] = previous_lcp[suffix_array[1:]]
    return np.maximum(previous_lcp, next_lcp)[positions]


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, bounds = flatten_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol.take(data)), bounds))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Tokens.from_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.not_equal(pc.ascii_trim_whitespace(lines.strings), ""))
    distinct_lines, line_ids = lines.distinct()
    _, first_indices = np.unique(
        lines.rows * len(distinct_lines) + line_ids, return_index=True
    )
    return lines.counts - np.bincount(lines.rows[first_indices], minlength=len(texts))
