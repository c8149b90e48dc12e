"""Exact clustering of documents in oversized signature buckets, without an all-pairs comparison.

These buckets hold variants of one template. Most pairs fall just below the similarity threshold, so signatures cannot
identify the matches. Prefix filtering can: with shingles sorted by ascending document frequency, two matching documents
must share a shingle early enough in both orderings to reach the required overlap (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008). This prunes variants with a lot of unique content. The others
remain candidates, but one edge each to a pivot document connects them, and documents in the same component are not
compared again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import checkpoint, map_slices
from tillbook.llm.components import smallest_reachable
from tillbook.llm.shingles import Similarity, verify_candidate_pairs
from tillbook.operators.joins import lookup

_FIRST_DRAW = 16
_SAMPLE_GROWTH_FACTOR = 32


def link_by_prefix_filter(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return verified edges (`source`, `target`) that give the same connected components as an all-pairs comparison."""
    prefixes = checkpoint(_build_prefix_index(texts, similarity))
    checked_pairs = checkpoint(_pair_with_pivots(prefixes, similarity))
    links = verify_candidate_pairs(checked_pairs, texts, similarity)
    sample_size = _FIRST_DRAW
    while True:
        pairs = checkpoint(
            _find_cross_component_pairs(
                prefixes, smallest_reachable(links), similarity, sample_size
            )
        )
        max_group_size = pairs.agg(F.max("members")).first()[0]
        if max_group_size is None:
            return links
        links = links.union(
            verify_candidate_pairs(
                pairs.join(checked_pairs, ["source", "target"], "left_anti"),
                texts,
                similarity,
            )
        )
        if max_group_size <= sample_size:
            return links
        checked_pairs = checked_pairs.union(pairs.drop("members"))
        sample_size = sample_size * _SAMPLE_GROWTH_FACTOR


def _build_prefix_index(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest one it shares with a matching document.

    `size` is the document's shingle count, and `room` counts this shingle and those ranked after it. `indexed` is true
    if `room` allows enough overlap with a document of equal or greater size.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingle_sets = similarity.hashed_sets(batch["text"])
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        doc_columns = [batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy(), sizes]
        return [
            *(column.repeat(sizes) for column in doc_columns),
            np.concatenate(shingle_sets).view(np.int64),
        ]

    hashed_texts = texts.withColumn("text_hash", F.xxhash64("text"))
    shingles = map_slices(
        hashed_texts,
        explode_shingles,
        "doc_id long, text_hash long, size long, shingle long",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.expr("count(*) AS holders"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        F.desc("holders"), "shingle"
    )
    percent = similarity.percent
    return (
        lookup(shingles, shared_shingles, ["shingle"])
        .select(
            "doc_id",
            "shingle",
            "size",
            F.row_number().over(frequency_window).cast("long").alias("room"),
        )
        .where(f"100 * room >= {percent} * size")
        .withColumn(
            "indexed", F.expr(f"{100 + percent} * room >= {2 * percent} * size")
        )
    )


def _positional_filter(similarity: Similarity) -> str:
    """Return a SQL predicate for whether two documents can match, assuming this is their rarest shared shingle."""
    return f"{100 + similarity.percent} * least(room, other.room) >= {similarity.percent} * (size + other.size)"


def _ordered_pair() -> list:
    return [
        F.expr("least(doc_id, other.doc_id) AS source"),
        F.expr("greatest(doc_id, other.doc_id) AS target"),
    ]


def _pair_with_pivots(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each shingle's documents with a pivot: the one with the least unique content, and so the likeliest match."""
    pivots = (
        prefixes.where("indexed")
        .groupBy("shingle")
        .agg(F.expr("min(struct(size / room AS rarity, doc_id, size, room)) AS other"))
    )
    return (
        lookup(prefixes, pivots, ["shingle"])
        .where(f"doc_id != other.doc_id AND {_positional_filter(similarity)}")
        .select(*_ordered_pair())
        .distinct()
    )


def _find_cross_component_pairs(
    prefixes: DataFrame, components: DataFrame, similarity: Similarity, sample_size: int
) -> DataFrame:
    """Return candidate pairs that could merge two components, with each pair's largest source group size as `members`.

    Documents with the same component, shingle, `size` and `room` have the same candidate matches. Each such group is
    sampled down to about `sample_size` documents, or kept whole if it is no larger. One edge is enough to merge two
    components, so most merge before the sample size needs to grow.
    """
    labelled_prefixes = checkpoint(
        prefixes.join(components, "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
    )
    group_keys = ["shingle", "component_id", "size", "room"]
    groups = labelled_prefixes.groupBy(*group_keys).agg(
        F.expr("count(*) AS members"), F.expr("min(doc_id) AS first_id")
    )
    sampled = checkpoint(
        lookup(labelled_prefixes, groups, group_keys).where(
            f"doc_id = first_id OR pmod(xxhash64(doc_id), members) < {sample_size}"
        )
    )
    indexed = sampled.where("indexed").selectExpr(
        "shingle", "struct(doc_id, component_id, size, room, members) AS other"
    )
    return (
        sampled.join(indexed, "shingle")
        .where(
            f"component_id != other.component_id AND size >= other.size AND {_positional_filter(similarity)}"
        )
        .groupBy(*_ordered_pair())
        .agg(F.expr("max(greatest(members, other.members)) AS members"))
    )
