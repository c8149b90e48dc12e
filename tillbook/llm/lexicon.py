"""A toxicity lexicon that scores words by their log-odds under a Dirichlet prior.

A word gets its own score only if it is much more frequent in toxic texts and the difference is significant. Other words
are grouped by prefix, which catches rare inflections, and all remaining words share one negative default score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import checkpoint, map_slices
from tillbook.llm.segments import Segment, maximal_segments
from tillbook.llm.text import as_list, plain_words

FOLDS = 4
MIN_LOG_ODDS = 2.5

_STEM_LETTERS = 4
_STEM_MARK = "-"
# Scores are stored as integer thousandths so that their sums are exact.
_SCORE_SCALE = 1000
_MIN_DECLINE = 0.005

# SQL expressions over the per-word counts `toxic` and `clean` and the totals `all_toxic` and `all_clean`.
# The prior gives each word a pseudocount of 0.5 plus 1% of its combined count in both classes.
_PRIOR = "0.5D + 0.01D * (toxic + clean)"
_LOG_ODDS = f"ln((toxic + {_PRIOR}) / all_toxic) - ln((clean + {_PRIOR}) / all_clean)"
_POOLED_RATE = "((toxic + clean) / (all_toxic + all_clean))"
_LOG_LIKELIHOOD_RATIO = f"""if(toxic > 0, toxic * ln(toxic / all_toxic / {_POOLED_RATE}), 0)
    + if(clean > 0, clean * ln(clean / all_clean / {_POOLED_RATE}), 0)"""


@dataclass(frozen=True)
class Lexicon:
    """Scores for toxic words, fallback stem scores for rarer words, and a default score for all other words."""

    points: dict[str, int]
    other_points: int

    def scan(self, texts: pa.Array) -> list[tuple[int, list[Segment]]]:
        """Return each text's word count and maximal segments, with code point offsets and log-odds scores."""
        words, offsets = plain_words(texts)
        vocab, word_ids = words.distinct()
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocab, 0, _STEM_LETTERS), _STEM_MARK, ""
        )
        stem_scores = map(self.points.get, as_list(stems), repeat(self.other_points))
        scores = np.fromiter(
            map(self.points.get, as_list(vocab), stem_scores), np.int64, len(vocab)
        )[word_ids]

        def to_char_segment(first_word: int, segment: Segment) -> Segment:
            start_word = first_word + segment.start
            last_word = first_word + segment.end - 1
            end = int(offsets[last_word]) + len(words.strings[last_word].as_py())
            return Segment(int(offsets[start_word]), end, segment.score / _SCORE_SCALE)

        return [
            (
                end - start,
                [
                    to_char_segment(start, segment)
                    for segment in maximal_segments(scores[start:end])
                ],
            )
            for start, end in pairwise(words.bounds.tolist())
        ]


def fit_lexicons(examples: DataFrame, max_entries: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then a final one on all folds, from rows of `text`, `toxic` and `fold`."""
    count_cols = [
        f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
    ]
    fold_counts = checkpoint(
        map_slices(
            examples,
            _count_words_by_fold,
            ", ".join(["word string", *(f"{col} long" for col in count_cols)]),
        )
        .groupBy("word")
        .agg(*(F.sum(col).alias(col) for col in count_cols))
    )
    models = range(FOLDS + 1)
    totals = fold_counts.selectExpr(*map(_out_of_fold_totals_sql, models)).first()
    model_structs = ", ".join(f"""struct(
            {model} AS model,
            {_out_of_fold_count_sql(model, "toxic")} AS toxic,
            {_out_of_fold_count_sql(model, "clean")} AS clean,
            {totals[model].toxic}D AS all_toxic,
            {totals[model].clean}D AS all_clean
        )""" for model in models)
    counts = fold_counts.selectExpr("word", f"inline(array({model_structs}))")
    entries = _select_significant_entries(
        counts, fold_counts.count(), max_entries
    ).collect()
    return [
        _build_lexicon(
            [entry for entry in entries if entry.model == model], totals[model]
        )
        for model in models
    ]


def _count_words_by_fold(batch: pa.RecordBatch) -> list:
    """Compute each word's document frequency in the clean and toxic texts of each fold."""
    words, _ = plain_words(batch["text"])
    vocab, word_ids = words.distinct()
    pair_keys = np.sort(word_ids.astype(np.int64) * batch.num_rows + words.rows)
    word_ids, rows = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], batch.num_rows
    )
    col_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
        zero_copy_only=False
    )
    counts = np.bincount(
        col_indices[rows] * len(vocab) + word_ids, minlength=2 * FOLDS * len(vocab)
    )
    return [vocab, *counts.reshape(2 * FOLDS, len(vocab))]


def _out_of_fold_count_sql(left_out: int, label: str) -> str:
    return " + ".join(f"{label}_{fold}" for fold in range(FOLDS) if fold != left_out)


def _out_of_fold_totals_sql(left_out: int) -> str:
    """Build SQL for the out-of-fold class totals. Adding 1 keeps the logarithms finite when a class has no words."""
    totals = (
        f"1 + coalesce(sum({_out_of_fold_count_sql(left_out, label)}), 0) AS {label}"
        for label in ("toxic", "clean")
    )
    return f"struct({', '.join(totals)})"


def _select_significant_entries(
    counts: DataFrame, vocab_size: int, max_entries: int
) -> DataFrame:
    """Select each model's most significant words and stems. Expect about one false positive across the vocabulary."""
    is_toxic = f"{_LOG_ODDS} >= {MIN_LOG_ODDS}D AND {_LOG_LIKELIHOOD_RATIO} >= {math.log(vocab_size + 1)}D"
    word_or_stem = f"if({is_toxic}, word, concat(left(word, {_STEM_LETTERS}), '{_STEM_MARK}')) AS unit"
    significance_window = Window.partitionBy("model").orderBy(
        F.expr(_LOG_LIKELIHOOD_RATIO).desc(), "unit"
    )
    return (
        counts.groupBy("model", "all_toxic", "all_clean", F.expr(word_or_stem))
        .agg(F.expr("sum(toxic) AS toxic"), F.expr("sum(clean) AS clean"))
        .where(is_toxic)
        .withColumn("rank", F.row_number().over(significance_window))
        .where(F.col("rank") <= max_entries)
        .selectExpr("model", "unit", f"{_LOG_ODDS} AS log_odds", "toxic", "clean")
    )


def _build_lexicon(entries: list[Row], totals: Row) -> Lexicon:
    """Build a lexicon with a negative default score, so that segments do not extend past the last toxic word."""
    other_toxic_rate = 1 - sum(entry.toxic for entry in entries) / totals.toxic
    other_clean_rate = 1 - sum(entry.clean for entry in entries) / totals.clean
    default_score = min(math.log(other_toxic_rate / other_clean_rate), -_MIN_DECLINE)
    return Lexicon(
        {entry.unit: round(_SCORE_SCALE * entry.log_odds) for entry in entries},
        round(_SCORE_SCALE * default_score),
    )
