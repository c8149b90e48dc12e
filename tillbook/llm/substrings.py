"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so data is partitioned by content. The anchor (minimizer) of a
byte window is the minimum hash of its shorter substrings, so identical windows have identical anchors. Consecutive
windows with the same anchor form a segment, and segments are partitioned by anchor. Anchor hashes are only used for
partitioning; the suffix array determines equality.

Three optimisations keep shards small. Segments with a unique anchor are filtered out. Identical segments are
deduplicated and carry a count. Skewed anchors with too many distinct segments are split by re-segmenting with longer
anchors, up to the full window size in the worst case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    SLICE_BYTES,
    checkpoint,
    document_key,
    map_batches,
    map_slices,
    iter_slices,
)
from tillbook.llm.suffixes import build_suffix_array_sais, compute_permuted_lcp
from tillbook.llm.text import (
    HASH_MULTIPLIER,
    as_list,
    lengths_to_bounds,
    flatten_bytes,
    bounds_to_row_indices,
)
from tillbook.operators.joins import lookup, union_all

# Small enough for a slice's hashes to fit in the CPU cache.
_HASH_CHUNK_SIZE = 1 << 16
_SLACK_DIVISOR = 8
_SEGMENTS_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, offset long, anchor long, data binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    documents: DataFrame, window: int = 400, max_anchor_segments: int = 2048
) -> DataFrame:
    """Remove every byte covered by a sequence of `window` UTF-8 bytes that occurs more than once in the corpus.

    Returns `doc_id`, `n_bytes`, the maximal `removed` byte ranges, and the `kept` bytes, which may begin or end
    mid-character. All occurrences are removed, including the first. They may overlap or be in the same document, but
    never span two. `max_anchor_segments` caps each anchor's contribution to a shard and does not affect the result.

    Null and empty texts have zero bytes. Every row is a separate document, so repeated rows count as duplicates; null
    or duplicate ids have no effect. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    if window < 2 or max_anchor_segments < 1:
        raise ValueError(
            "a window needs at least two bytes, and an anchor at least one segment"
        )
    texts = documents.select(
        document_key().alias("key"),
        F.expr("coalesce(CAST(text AS binary), X'') AS data"),
    )
    spans = (
        _find_repeated_spans(texts, window, max_anchor_segments)
        .groupBy("key")
        .agg(F.expr("sort_array(collect_set(struct(start, end))) AS spans"))
    )
    return map_slices(
        lookup(texts, spans, ["key"], "left"), _remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, max_anchor_segments: int
) -> DataFrame:
    """Return possibly overlapping byte ranges (`start`, `end`) that cover the repeated windows of each `key`."""
    chunks = texts.withColumn("offset", F.lit(0).cast("long"))
    segmenter = _AnchorSegmenter(window, slack=2 * window // 3)
    span_dfs = []
    while True:
        segments = checkpoint(_find_shared_anchor_segments(chunks, segmenter))
        skewed_anchors = checkpoint(
            segments.groupBy("anchor")
            .agg(F.expr("count(DISTINCT digest) AS segments"))
            .where(
                (F.col("segments") > max_anchor_segments) & F.lit(segmenter.slack > 0)
            )
        )
        span_dfs.append(
            checkpoint(
                _find_repeats_by_shard(
                    segments.join(skewed_anchors, "anchor", "left_anti"), window
                )
            )
        )
        if skewed_anchors.isEmpty():
            return union_all(span_dfs)
        chunks = segments.join(skewed_anchors, "anchor", "left_semi").select(
            "key", "data", "offset"
        )
        segmenter = _AnchorSegmenter(window, segmenter.slack // _SLACK_DIVISOR)


@dataclass(frozen=True)
class _AnchorSegmenter:
    """Splits bytes into segments, using anchors that are `slack` bytes shorter than a window."""

    window: int
    slack: int

    def list_anchors(self, batch: pa.RecordBatch) -> list:
        """Emit each segment's anchor, twice if it recurs within the segment, which may then contain its own repeat."""
        rows, _, _, anchor_recurs, anchors = self._segments(
            *flatten_bytes(batch["data"])
        )
        return [
            batch["piece"].to_numpy()[rows].repeat(1 + anchor_recurs),
            anchors.repeat(1 + anchor_recurs),
        ]

    def cut_wanted(self, batch: pa.RecordBatch) -> list:
        data, bounds = flatten_bytes(batch["data"])
        segments = self._segments(data, bounds)
        rows, starts, ends, _, anchors = segments[
            :, np.isin(segments[-1], batch["wanted"].flatten().to_numpy())
        ]
        offsets = batch["offset"].to_numpy()[rows] + starts - bounds[rows]
        return [
            batch["key"].take(rows),
            offsets,
            anchors,
            [data[start:end].tobytes() for start, end in zip(starts, ends)],
        ]

    def _segments(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each segment's row, start, end, anchor recurrence flag and anchor. Every window is in one segment."""
        if len(data) < self.window:
            return np.zeros((5, 0), np.int64)
        hashes = anchors = self._hashes(data)
        for step in _doubling_steps(self.slack + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[np.clip([bounds, bounds - self.window + 1], 0, len(anchors))] = True
        # Only periodic text keeps the same anchor for longer than a window.
        split_points = np.flatnonzero(is_boundary)
        for run in np.flatnonzero(np.diff(split_points) > self.window):
            is_boundary[split_points[run] : split_points[run + 1] : self.window] = True
        split_points = np.flatnonzero(is_boundary)
        starts = split_points[:-1]
        ends = split_points[1:] + self.window - 1
        rows = np.searchsorted(bounds, starts, "right") - 1
        # If the segment continues after its anchor slides out of the window, the anchor must occur again.
        recurrence_positions = np.flatnonzero(
            (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
        )
        anchor_recurs = np.diff(np.searchsorted(recurrence_positions, split_points)) > 0
        return np.stack([rows, starts, ends, anchor_recurs, anchors[starts]])[
            :, ends <= bounds[rows + 1]
        ]

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Return a polynomial hash of every anchor-length substring."""
        hashes = data * HASH_MULTIPLIER
        for step in _doubling_steps(self.window - self.slack):
            shifted = hashes[:-step] * np.uint64(
                pow(int(HASH_MULTIPLIER), step, 1 << 64)
            )
            hashes = np.add(shifted, hashes[step:], out=shifted)
        return hashes.view(np.int64)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the offsets that build a sliding-window aggregate over `width` values by repeated doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _find_shared_anchor_segments(
    chunks: DataFrame, segmenter: _AnchorSegmenter
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, each with a `digest` of its bytes."""
    chunks = chunks.withColumn("piece", F.xxhash64("key", "offset"))
    anchors = checkpoint(
        map_slices(
            chunks.select("piece", "data"),
            segmenter.list_anchors,
            "piece long, anchor long",
            _HASH_CHUNK_SIZE,
        )
    )
    shared_anchors = anchors.groupBy("anchor").count().where("count > 1")
    anchors_by_chunk = (
        lookup(anchors, shared_anchors, ["anchor"], "left_semi")
        .groupBy("piece")
        .agg(F.expr("collect_set(anchor) AS wanted"))
    )
    segments = map_slices(
        lookup(chunks, anchors_by_chunk, ["piece"]),
        segmenter.cut_wanted,
        _SEGMENTS_SCHEMA,
        _HASH_CHUNK_SIZE,
    )
    return segments.withColumn("digest", F.unhex(F.sha2("data", 256)))


def _find_repeats_by_shard(segments: DataFrame, window: int) -> DataFrame:
    """Find the repeats in each distinct segment and join them back to all occurrences of that segment."""
    distinct_segments = segments.groupBy("anchor", "digest", "data").agg(
        F.expr("count(*) AS copies")
    )
    repeats = map_batches(
        distinct_segments.repartition("anchor").sortWithinPartitions("anchor"),
        partial(_find_partition_repeats, window),
        "digest binary, start long, end long",
    )
    return segments.join(repeats, "digest").selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )


def _find_partition_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for shard in _iter_shards(batches):
        # Skip suffix sorting for segments that share their anchor only with exact duplicates.
        _, anchor_ids, segment_counts = np.unique(
            shard["anchor"].to_numpy(), return_inverse=True, return_counts=True
        )
        has_only_duplicates = (segment_counts[anchor_ids] == 1) & (
            shard["copies"].to_numpy() > 1
        )
        duplicates = shard.filter(has_only_duplicates)
        yield [
            duplicates["digest"],
            np.zeros(duplicates.num_rows, np.int64),
            pc.binary_length(duplicates["data"]),
        ]
        yield _find_repeated_windows(shard.filter(~has_only_duplicates), window)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in iter_slices(batches, SLICE_BYTES // 2):
        combined = pa.concat_batches([*pending, batch])
        anchors = combined["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        pending = [combined[last_anchor_start:]]
        if last_anchor_start:
            yield combined[:last_anchor_start]
    yield from pending


def _find_repeated_windows(shard: pa.RecordBatch, window: int) -> list:
    """Find repeated byte ranges by grouping adjacent suffix array entries that share their first `window` bytes."""
    data, bounds = flatten_bytes(shard["data"])
    suffix_array = build_suffix_array_sais(data)
    group_ids = np.empty(len(data), np.int32)
    group_ids[suffix_array] = np.cumsum(
        (compute_permuted_lcp(data, suffix_array) < window)[suffix_array],
        dtype=np.int32,
    )

    # Only count windows that end within their segment.
    rows = bounds_to_row_indices(lengths_to_bounds(np.diff(bounds) - window + 1))
    starts = np.arange(len(rows)) + rows * (window - 1)
    occurrences = np.bincount(group_ids[starts], shard["copies"].to_numpy()[rows])
    repeated_starts = starts[occurrences[group_ids[starts]] > 1]

    first_window_starts = repeated_starts[np.diff(repeated_starts, prepend=-2) > 1]
    last_window_starts = repeated_starts[
        np.diff(repeated_starts, append=len(data) + 1) > 1
    ]
    rows = np.searchsorted(bounds, first_window_starts, "right") - 1
    return [
        shard["digest"].take(rows),
        first_window_starts - bounds[rows],
        last_window_starts + window - bounds[rows],
    ]


def _remove_spans(batch: pa.RecordBatch) -> list:
    removed_spans, kept_bytes = [], []
    for data, spans in zip(as_list(batch["data"]), batch["spans"].to_pylist()):
        merged = []
        for span in spans or ():
            if merged and span["start"] <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
            else:
                merged.append((span["start"], span["end"]))
        removed_spans.append(merged)
        kept_bytes.append(
            b"".join(
                data[start:end]
                for (_, start), (end, _) in pairwise([(0, 0), *merged, (None, None)])
            )
        )
    return [
        batch["key"].field("doc_id"),
        pc.binary_length(batch["data"]),
        removed_spans,
        kept_bytes,
    ]
