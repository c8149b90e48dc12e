"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds of coming from a toxic document rather than a clean one. One linear scan finds all
maximal-scoring segments (Ruzzo and Tompa, 1999). In clean text, the number of segments that reach a given score decays
exponentially with the score and grows with text length (Karlin and Altschul, 1990). This extreme-value distribution,
fitted to the clean examples, determines which segments are significant. Their evidence is summed to score the document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    bounded_sample,
    checkpoint,
    select_document_texts,
    map_slices,
    make_text_udf,
    sanitize_text,
)
from tillbook.llm.lexicon import FOLDS, MIN_LOG_ODDS, Lexicon, fit_lexicons
from tillbook.llm.text import plain_words, hash_windows

_SCORES_SCHEMA = """doc_id long, score double,
    passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"""


@dataclass(frozen=True)
class ExtremeValueParams:
    """Null model: a clean text of n words has an expected `rate` * n * exp(-`decay` * s) segments scoring at least s."""

    rate: float
    decay: float
    significance: float = 0.05

    @classmethod
    def fit(cls, n_words: int, scores: list[float]) -> ExtremeValueParams:
        """Fit to segment scores from clean texts. The prior decay is 1, as for true log-odds, weighted as five observations."""
        decay = (len(scores) + 5) / (sum(score - MIN_LOG_ODDS for score in scores) + 5)
        return cls(
            (len(scores) + 1) / (n_words + 1) * math.exp(decay * MIN_LOG_ODDS), decay
        )

    def surprise(self, n_words: int, score: float) -> float:
        """Return the surprisal -log(p), where p is the probability that a clean text's best segment reaches `score`."""
        log_expected = math.log(self.rate * n_words) - self.decay * score
        return (
            -log_expected
            if log_expected < -30
            else -math.log(-math.expm1(-math.exp(log_expected)))
        )

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """Return log1p of the total surprisal of significant segments, or of the highest surprisal if there are none."""
        surprisals = [self.surprise(n_words, score) for score in scores]
        significant_total = sum(
            surprisal
            for surprisal in surprisals
            if surprisal >= -math.log(self.significance)
        )
        return math.log1p(significant_total or max(surprisals, default=0))


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based classifier. `intercept` and `slope` map a text's evidence to the log-odds that it is toxic."""

    lexicon: Lexicon
    extremes: ExtremeValueParams
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's toxicity probability and its significant passages with their p-values."""
        evidence, passages = [], []
        for n_words, segments in self.lexicon.scan(texts):
            evidence.append(
                self.extremes.evidence(n_words, [segment.score for segment in segments])
            )
            candidates = [
                (*segment, math.exp(-self.extremes.surprise(n_words, segment.score)))
                for segment in segments
            ]
            passages.append(
                [
                    passage
                    for passage in candidates
                    if passage[-1] <= self.extremes.significance
                ]
            )
        return _sigmoid(self.intercept + self.slope * np.array(evidence)), passages


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_lexicon: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the texts of at most `max_examples` documents that have `labels` (`doc_id`, `toxic` as 0 or 1).

    The model keeps the `max_lexicon` most significant words and is calibrated on out-of-fold scores. Labels that are
    null or have no matching document are ignored, and an id with conflicting labels is treated as toxic.
    Without toxic examples, every text gets a low score.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels = bounded_sample(
        labels_by_doc.agg(F.expr("max(int(toxic)) > 0 AS toxic")), max_examples
    )
    # Deduplicate by phrase MinHash, since duplicate texts would make their rare words look significant.
    examples = checkpoint(
        select_document_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("family", make_text_udf(_min_phrase_hash, "long")("text"))
        .groupBy("family", "toxic")
        .agg(F.expr("min(text) AS text"))
        .selectExpr("text", "toxic", f"int(pmod(family, {FOLDS})) AS fold")
    )
    *fold_lexicons, lexicon = fit_lexicons(examples, max_lexicon)

    score_batch = partial(_score_out_of_fold, fold_lexicons)
    scored_rows = sorted(
        map_slices(
            examples, score_batch, "toxic boolean, n_words long, scores array<double>"
        ).collect()
    )
    clean_rows = [row for row in scored_rows if not row.toxic]
    null_model = ExtremeValueParams.fit(
        sum(row.n_words for row in clean_rows),
        [score for row in clean_rows for score in row.scores],
    )
    evidence = np.array(
        [null_model.evidence(row.n_words, row.scores) for row in scored_rows]
    )
    return ToxicityModel(
        lexicon,
        null_model,
        *_fit_logistic_regression(
            evidence, np.array([row.toxic for row in scored_rows])
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, and all significant `passages`, with offsets in code points.

    Scores depend only on the text. Null and empty texts get the zero-evidence score and no passages. Each row is scored
    independently, even if its id is null or duplicated. When nested segments tie, the shorter one is kept. Long texts
    are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    return map_slices(
        select_document_texts(documents),
        lambda batch: [batch["doc_id"], *model.judge(batch["text"])],
        _SCORES_SCHEMA,
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, preserving all columns."""
    score_udf = make_text_udf(lambda texts: pa.array(model.judge(texts)[0]), "double")
    return documents.where(score_udf(sanitize_text()) < threshold)


def _min_phrase_hash(texts: pa.Array) -> pa.Array:
    words, _ = plain_words(texts)
    hashes, padded_indices = words.padded_hashes(2)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        words.rows,
        hash_windows(hashes, range(3)).view(np.int64)[padded_indices],
    )
    return pa.array(min_hashes)


def _score_out_of_fold(lexicons: list[Lexicon], batch: pa.RecordBatch) -> list:
    labels, word_counts, scores = [], [], []
    for fold, lexicon in enumerate(lexicons):
        held_out = batch.filter(pc.equal(batch["fold"], fold))
        labels += held_out["toxic"].to_pylist()
        for n_words, segments in lexicon.scan(held_out["text"]):
            word_counts.append(n_words)
            scores.append([segment.score for segment in segments])
    return [labels, word_counts, scores]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the intercept and slope by damped Newton steps, with a weak L2 prior that treats zero-evidence texts as clean."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    prior, l2_penalty = np.array([-3.0, 1.0]), 0.1
    weights = prior.copy()
    for _ in range(60):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probabilities) - l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights.tolist()
