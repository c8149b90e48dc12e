"""Span tagging with a conditional random field (CRF) over word shape features.

A token is an alphanumeric run or any other single non-whitespace character, and each line is a sequence. Features are
the shape, length, spacing and cue word match of the tokens at several context offsets.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.batches import bounded_sample, sanitize_text
from tillbook.llm.crf import SequenceBatch, LinearChainCRF
from tillbook.llm.text import (
    CharacterClasses,
    Characters,
    as_list,
    bounds_to_row_indices,
)

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
_SPACE = 16
# Punctuation shapes are ASCII codes, or 127 for non-ASCII. Word shapes are below 32 and encode the class of the first
# character and the classes of the rest.
_NUM_SHAPES = 128
_LENGTH_BUCKET_BOUNDS = (2, 3, 4, 5, 6, 8, 12, 16, 20, 21, 32)
_SHAPE_OFFSETS = (-2, -1, 0, 1)
_LENGTH_OFFSETS = (-2, -1, 0, 1, 2)
_CUE_OFFSETS = (-3, -2, -1, 0, 1, 2)
_CONTEXT_RADIUS = 3
# The shape of a lowercase word with whitespace on both sides.
_PLAIN_WORD_SHAPE = _LOWER
_CHAIN_TOKENS = 512
_MIN_CUE_COUNT = 16
_MINIBATCH_SIZE = 48


class Span(NamedTuple):
    """A range of code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


def _classify(character: str) -> int:
    if character.isalnum():
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    return _SPACE if character.isspace() else _MARK


_CHARACTER_CLASSES = CharacterClasses(_classify)


class _TokenizedLines:
    """The tokens of a batch of texts, grouped by line."""

    def __init__(self, texts: pa.Array):
        self.characters = characters = Characters(texts)
        self._classes = _CHARACTER_CLASSES(characters.codes)
        self.starts, self.ends = characters.runs(
            self._classes < _MARK, self._classes == _MARK
        )
        self.words = pc.utf8_lower(characters.tokens(self.starts, self.ends).strings)
        line_breaks = np.append(
            characters.bounds, np.flatnonzero(characters.codes == ord("\n"))
        )
        self.bounds = np.unique(np.searchsorted(self.starts, line_breaks))

    def batch(self, cues: tuple[str, ...]) -> SequenceBatch:
        """Build the CRF features. Each (attribute, offset) pair has its own id range, where 0 is out-of-line padding."""
        padded_positions = np.arange(len(self.starts)) + _CONTEXT_RADIUS * (
            bounds_to_row_indices(self.bounds) + 1
        )
        attributes = self._attributes(cues)
        features = []
        base_feature_id = 0
        for values, (cardinality, offsets) in zip(
            attributes, _build_feature_templates(cues)
        ):
            padded = np.zeros(
                len(values) + _CONTEXT_RADIUS * len(self.bounds), np.int32
            )
            padded[padded_positions] = values + 1
            for offset in offsets:
                features.append(
                    padded.take(padded_positions + offset) + base_feature_id
                )
                base_feature_id += cardinality
        return SequenceBatch(
            np.stack(features),
            self._chain_bounds(is_plain=attributes[0] == _PLAIN_WORD_SHAPE),
        )

    def _chain_bounds(self, is_plain: np.ndarray) -> np.ndarray:
        """Split very long lines into chunks that are decoded in parallel, between two plain words if possible."""
        line_indices = bounds_to_row_indices(self.bounds)
        target_splits = np.flatnonzero(
            (np.arange(len(line_indices)) - self.bounds[line_indices] + 1)
            % _CHAIN_TOKENS
            == 0
        )
        preferred_splits = np.append(
            np.flatnonzero(is_plain[1:] & is_plain[:-1]) + 1, len(line_indices)
        )
        split_limits = np.minimum(
            target_splits + _CHAIN_TOKENS, self.bounds[line_indices[target_splits] + 1]
        )
        return np.union1d(
            self.bounds,
            np.minimum(
                preferred_splits[np.searchsorted(preferred_splits, target_splits)],
                split_limits,
            ),
        )

    def _attributes(self, cues: tuple[str, ...]) -> list[np.ndarray]:
        first_classes = self._classes[self.starts]
        remaining_classes = self._classes & (_MARK - 1)
        remaining_classes[self.starts] = 0
        word_shapes = (first_classes >> 1) * 8 + np.bitwise_or.reduceat(
            remaining_classes, self.starts
        )
        punctuation_shapes = np.clip(
            self.characters.codes[self.starts], 32, _NUM_SHAPES - 1
        )
        shapes = np.where(
            first_classes == _MARK, punctuation_shapes, word_shapes
        ).astype(np.int32)

        no_space_before = np.zeros(len(shapes) + 1, np.int32)
        no_space_before[1:-1] = self.starts[1:] == self.ends[:-1]
        no_space_before[self.bounds] = 0
        bucket_by_length = np.searchsorted(
            _LENGTH_BUCKET_BOUNDS, np.arange(_LENGTH_BUCKET_BOUNDS[-1] + 1), "right"
        )
        length_buckets = bucket_by_length.take(self.ends - self.starts, mode="clip")
        cue_ids = (
            pc.index_in(self.words, pa.array(cues, pa.string()))
            .fill_null(len(cues))
            .to_numpy()
        )
        return [
            shapes + _NUM_SHAPES * (2 * no_space_before[:-1] + no_space_before[1:]),
            shapes + _NUM_SHAPES * length_buckets,
            cue_ids,
        ]


def _build_feature_templates(
    cues: tuple[str, ...],
) -> list[tuple[int, tuple[int, ...]]]:
    """Return the cardinality and context offsets of each attribute: shape with spacing, shape with length, and cue."""
    return [
        (4 * _NUM_SHAPES + 1, _SHAPE_OFFSETS),
        ((len(_LENGTH_BUCKET_BOUNDS) + 1) * _NUM_SHAPES + 1, _LENGTH_OFFSETS),
        (len(cues) + 2, _CUE_OFFSETS),
    ]


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with BIO labels: 0 is outside any span; 2k + 1 begins and 2k + 2 continues a span of `kinds[k]`."""

    kinds: tuple[str, ...]
    cues: tuple[str, ...]
    field: LinearChainCRF

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans of each text, in order. Spans never cross a line break."""
        lines = _TokenizedLines(texts)
        labels = self.field.decode(lines.batch(self.cues))
        is_continuation = (labels > 0) & (labels % 2 == 0)
        first_tokens = np.flatnonzero(labels % 2 == 1)
        last_tokens = np.flatnonzero(
            (labels > 0) & ~np.append(is_continuation, False)[1:]
        )
        bounds = lines.characters.bounds
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for label, start, end in zip(
            labels[first_tokens], lines.starts[first_tokens], lines.ends[last_tokens]
        ):
            row = np.searchsorted(bounds, start, "right") - 1
            spans[row].append(
                Span(
                    self.kinds[label // 2],
                    int(start - bounds[row]),
                    int(end - bounds[row]),
                )
            )
        return spans


def fit_tagger(labelled_df: DataFrame, max_examples: int = 10_000) -> Tagger:
    """Train a tagger on at most `max_examples` short rows of `text` and disjoint `spans` (`kind`, `start`, `end`).

    Frequent words in these rows become cue words. Null texts and null spans are treated as empty, and training data
    without any spans produces a tagger that predicts none.
    """
    rows = bounded_sample(
        labelled_df.select(sanitize_text(), "spans"), max_examples
    ).collect()
    examples = [
        (row.text, [span for span in row.spans or () if span and None not in span])
        for row in rows
    ]
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    word_counts = Counter(
        as_list(
            _TokenizedLines(pa.array([text for text, _ in examples], pa.string())).words
        )
    )
    cues = tuple(
        sorted(
            word
            for word, count in word_counts.items()
            if count >= _MIN_CUE_COUNT and word.isalpha()
        )
    )

    batches = []
    for minibatch in batched(examples, _MINIBATCH_SIZE):
        lines = _TokenizedLines(pa.array([text for text, _ in minibatch]))
        labels = np.zeros(len(lines.starts), np.int64)
        for text_offset, (_, spans) in zip(lines.characters.bounds, minibatch):
            for span in spans:
                span_tokens = np.flatnonzero(
                    (lines.ends > text_offset + span.start)
                    & (lines.starts < text_offset + span.end)
                )
                is_span_start = np.isin(span_tokens, [*span_tokens[:1], *lines.bounds])
                labels[span_tokens] = 2 * kinds.index(span.kind) + 2 - is_span_start
        if len(labels):
            batches.append((lines.batch(cues), labels))

    from_label, to_label = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (to_label == 0)
        | (to_label % 2 == 1)
        | (from_label == to_label)
        | (from_label == to_label - 1)
    )
    n_features = sum(
        cardinality * len(offsets)
        for cardinality, offsets in _build_feature_templates(cues)
    )
    return Tagger(
        kinds, cues, LinearChainCRF.fit(batches, n_features, allowed_transitions)
    )
