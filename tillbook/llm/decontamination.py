"""Detect benchmark passages in training documents, tolerating a few word substitutions.

A spaced seed hashes the words at the positions selected by a fixed mask and ignores the rest. Masks are chosen so that
at least one avoids the substitutions wherever they fall in a window. The benchmark and the documents are joined on
seed, and the context of each hit is checked for a matching window.

Question templates cause skew: one seed can have a different context in each of thousands of items, and may also occur
in a large share of the documents. Hits on these hot seeds are not compared with every context. Their windows are
rehashed with tight masks, which ignore only as many words as may differ, so the cost is linear in hits plus items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    SLICE_BYTES,
    checkpoint,
    document_key,
    map_slices,
    sanitize_text,
)
from tillbook.llm.text import HASH_MULTIPLIER, plain_words, hash_windows
from tillbook.operators.joins import lookup

# The Bloom filter of benchmark seeds is capped at 16 MiB. Saturation only lets more false positives reach the join.
_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (0, 12, 24, 36)
# Each window expands to about 80 tight seeds, so use smaller slices than usual.
_WINDOW_SLICE_BYTES = SLICE_BYTES // 4

_KEY_COLUMN = "key struct<doc_id: long, text_hash: long>"
_SEED_COLUMNS = "seed long, n_words int, context_start int, context array<long>"
_TIGHT_SEED_COLUMNS = "seed long, start int, length int"


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced seed matching.

    Two sequences of `window` words match if they differ in at most `substitutions` positions. A 0 in a mask ignores the
    word at that position. Seeds with more than `max_contexts` benchmark contexts are matched using tight masks, which
    gives the same result.
    """

    masks: tuple[str, ...] = ("10111111", "11101111", "11110010011")
    window: int = 13
    substitutions: int = 2
    max_contexts: int = 32

    def __post_init__(self) -> None:
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window <= 31
            for mask in self.masks
        ):
            raise ValueError(
                "masks must start and end with 1, and fit in a window of at most 31 words"
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            substitution_mask = sum(1 << position for position in positions)
            if all(shifted_mask & substitution_mask for shifted_mask in shifted_masks):
                raise ValueError(
                    f"these masks miss some windows with {self.substitutions} substitutions"
                )

    @property
    def margin(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def tight_masks(self) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield (length, ignored positions) for exact matches of short items and for windows with substitutions."""
        yield from (
            (length, ()) for length in range(self.window - self.margin, self.window)
        )
        yield from (
            (self.window, positions)
            for positions in combinations(range(self.window), self.substitutions)
        )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the document passages that match an item of `benchmark` (`item_id`, `text`), with no false negatives.

    Overlapping or adjacent windows are merged into one passage with `doc_id`, the word positions `start` and `end`, and
    the smallest matching `item_id`. Words are runs of letters and digits, compared case-insensitively. Items shorter
    than a window must match exactly and in full. Items shorter than every mask are ignored to avoid chance matches.

    Null and empty texts match nothing. Ids may be null or duplicated; duplicate rows yield their passages once. Long
    texts are not truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    return _find_passages(documents, benchmark, seeds).select(
        "key.doc_id", "start", "end", "item_id"
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, and the word count and smallest item id from `find_overlaps`.

    Rows without overlaps, such as those with null text, get 0 words and a null item id. Duplicate rows are preserved.
    """
    overlaps = (
        _find_passages(documents, benchmark, seeds)
        .groupBy("key")
        .agg(
            F.expr("sum(end - start) AS words"), F.expr("min(item_id) AS first_item_id")
        )
    )
    return lookup(
        documents.select(document_key().alias("key")), overlaps, ["key"], "left"
    ).selectExpr(
        "key.doc_id",
        "words IS NOT NULL AS contaminated",
        "coalesce(words, 0) AS n_overlap_words",
        "first_item_id",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows in which `find_overlaps` finds a match, keeping all columns."""
    contaminated_keys = checkpoint(
        _find_matching_windows(documents, benchmark, seeds).select("key").distinct()
    )
    return documents.join(
        contaminated_keys, document_key() == contaminated_keys["key"], "left_anti"
    )


def _find_passages(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _find_matching_windows(documents, benchmark, seeds)
        .groupBy("key", "start", "end")
        .agg(F.expr("min(item_id) AS item_id"))
        .withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("passage", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "passage")
        .agg(
            F.expr("min(start) AS start"),
            F.expr("max(end) AS end"),
            F.expr("min(item_id) AS item_id"),
        )
    )


def _find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return every matching window (`key`, `item_id`, `start`, `end`), at least once with its smallest item id."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("key"), sanitize_text()
    )
    # Deduplicate contexts shared by multiple items so that each is joined only once.
    item_seeds = checkpoint(
        map_slices(
            items,
            partial(_build_seed_rows, seeds, None),
            f"item_id long, {_SEED_COLUMNS}",
        )
        .groupBy(
            "seed",
            F.expr("context AS item_context"),
            F.expr(f"least(n_words, {seeds.window}) AS length"),
        )
        .agg(F.expr("min(item_id) AS item_id"))
    )
    texts = documents.select(document_key().alias("key"), sanitize_text())
    hits = map_slices(
        texts,
        partial(_build_seed_rows, seeds, _build_bloom_filter(item_seeds)),
        f"{_KEY_COLUMN}, {_SEED_COLUMNS}",
    )

    hot_seeds = checkpoint(
        item_seeds.groupBy("seed").count().where(F.col("count") > seeds.max_contexts)
    )
    if hot_seeds.isEmpty():
        return _compare_contexts(hits, item_seeds, seeds)
    join_inputs = checkpoint(hits), item_seeds
    context_matches = _compare_contexts(
        *(df.join(hot_seeds, "seed", "left_anti") for df in join_inputs), seeds
    )
    return context_matches.unionByName(
        _look_up_windows(
            *(df.join(hot_seeds, "seed", "left_semi") for df in join_inputs), seeds
        )
    )


def _compare_contexts(
    hits: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join on seed, compare the contexts using bitmasks, and keep the windows within the substitution limit."""

    def build_bitmask(condition: str) -> str:
        return " + ".join(
            f"if({condition.format(i)}, {1 << i}L, 0L)"
            for i in range(seeds.margin + seeds.window)
        )

    def count_in_window(bitmask_col: str) -> str:
        return (
            f"bit_count(shiftright({bitmask_col}, shift) & (shiftleft(1L, length) - 1))"
        )

    return (
        hits.join(item_seeds, "seed")
        .withColumn(
            "present",
            F.expr(build_bitmask("context[{0}] != 0 AND item_context[{0}] != 0")),
        )
        .withColumn(
            "changed", F.expr(build_bitmask("context[{0}] != item_context[{0}]"))
        )
        .withColumn("shift", _explode_window_offsets(seeds))
        .where(f"{count_in_window('present')} = length")
        .where(
            f"{count_in_window('changed')} <= if(length = {seeds.window}, {seeds.substitutions}, 0)"
        )
        .selectExpr(
            "key",
            "item_id",
            "context_start + shift AS start",
            "context_start + shift + length AS end",
        )
    )


def _look_up_windows(
    hits: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Match the windows around each hit by joining on tight seeds.

    Equal tight seeds imply a match, so only the smallest item id is kept for each.
    """
    item_windows = (
        item_seeds.withColumn("shift", _explode_window_offsets(seeds))
        .groupBy(
            F.expr(f"slice(item_context, shift + 1, {seeds.window}) AS words"),
            F.expr("length AS shortest"),
        )
        .agg(F.expr("min(item_id) AS key"), F.expr("0 AS start"))
    )
    item_tight_seeds = checkpoint(
        map_slices(
            item_windows,
            partial(_build_tight_seed_rows, seeds, None),
            f"item_id long, {_TIGHT_SEED_COLUMNS}",
            _WINDOW_SLICE_BYTES,
        )
        .groupBy("seed", "length")
        .agg(F.expr("min(item_id) AS item_id"))
    )
    doc_windows = hits.withColumn("shift", _explode_window_offsets(seeds)).selectExpr(
        "key",
        "context_start + shift AS start",
        "0 AS shortest",
        f"slice(context, shift + 1, {seeds.window}) AS words",
    )
    doc_tight_seeds = map_slices(
        doc_windows,
        partial(_build_tight_seed_rows, seeds, _build_bloom_filter(item_tight_seeds)),
        f"{_KEY_COLUMN}, {_TIGHT_SEED_COLUMNS}",
    )
    return doc_tight_seeds.join(item_tight_seeds, ["seed", "length"]).selectExpr(
        "key", "item_id", "start", "start + length AS end"
    )


def _explode_window_offsets(seeds: SpacedSeeds) -> Column:
    """Generate one row for each possible window start offset within a context."""
    return F.explode(F.lit(list(range(seeds.margin + 1))))


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the benchmark seeds, setting one bit per probe for each seed."""
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (item_seeds.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_cells = (
        item_seeds.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.expr("bit DIV 64 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitset)


def _apply_bloom_filter(
    indices: np.ndarray, values: np.ndarray, screen: Broadcast | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the seeds that may be in the Bloom filter `screen`, or of all if it is None."""
    for shift in _PROBE_SHIFTS if screen else ():
        bit = (values >> shift) & (64 * len(screen.value) - 1)
        passed = np.flatnonzero((screen.value[bit >> 6] >> (bit & 63)) & 1)
        indices, values = indices[passed], values[passed]
    return indices, values


def _build_seed_rows(
    seeds: SpacedSeeds, screen: Broadcast | None, batch: pa.RecordBatch
) -> list:
    """Return each seed that passes the Bloom filter with its context of word hashes, padded with 0."""
    words, _ = plain_words(batch["text"])
    hashes, padded_indices = words.padded_hashes(seeds.window)
    remaining_words = words.counts[words.rows] - words.positions
    results = []
    for mask_index, mask in enumerate(seeds.masks):
        offsets = [offset for offset, flag in enumerate(mask) if flag == "1"]
        starts = np.flatnonzero(remaining_words >= len(mask))
        values = hash_windows(hashes, offsets, salt=mask_index).view(np.int64)[
            padded_indices[starts]
        ]
        results.append(_apply_bloom_filter(starts, values, screen))

    starts, values = map(np.concatenate, zip(*results))
    rows = words.rows[starts]
    context_offsets = np.arange(-seeds.margin, seeds.window)
    contexts = hashes.view(np.int64)[padded_indices[starts, None] + context_offsets]
    return [
        batch["key"].take(rows),
        values,
        words.counts[rows],
        words.positions[starts] - seeds.margin,
        pa.ListArray.from_arrays(
            np.arange(len(starts) + 1) * len(context_offsets), contexts.ravel()
        ),
    ]


def _build_tight_seed_rows(
    seeds: SpacedSeeds, screen: Broadcast | None, batch: pa.RecordBatch
) -> list:
    """Return the Bloom-filtered tight seeds of each window and of its prefixes of at least `shortest` words."""
    words = (
        batch["words"].flatten().to_numpy().view(np.uint64).reshape(-1, seeds.window)
    )
    max_lengths = np.cumprod(words != 0, axis=1).sum(axis=1)
    min_lengths = batch["shortest"].to_numpy()
    terms = np.ascontiguousarray(
        (words * np.cumprod(np.full(seeds.window, HASH_MULTIPLIER))).T
    )
    prefix_sums = terms.cumsum(axis=0)
    results = []
    for length, ignored in seeds.tight_masks():
        rows = np.flatnonzero((min_lengths <= length) & (length <= max_lengths))
        values = (prefix_sums[length - 1] - terms[list(ignored)].sum(axis=0)).view(
            np.int64
        )
        rows, values = _apply_bloom_filter(rows, values[rows], screen)
        results.append((rows, values, np.full(len(rows), length)))
    rows, values, lengths = map(np.concatenate, zip(*results))
    return [batch["key"].take(rows), values, batch["start"].take(rows), lengths]
