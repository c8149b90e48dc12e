"""A multi-index Hamming join over b-bit MinHash signatures.

A signature is a sequence of b-bit symbols split into m chunks. The distance between two signatures is the number of
symbols that differ. By the pigeonhole principle, two signatures within distance (e + 1) m - 1 have a chunk with at
most e errors (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Masking
every combination of e symbols in every chunk therefore puts each such pair in a common bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import checkpoint
from tillbook.llm.text import HASH_MULTIPLIER, lengths_to_bounds
from tillbook.operators.joins import lookup

_CHUNK_BITS = 60
_MAX_SYMBOLS = 128


@dataclass(frozen=True)
class SignaturePlan:
    """Signature layout: `chunks` integers, each packing `chunk_symbols` symbols and allowing `errors` mismatches."""

    chunks: int
    chunk_symbols: int
    errors: int = 1

    @classmethod
    def for_similarity(cls, similarity: float, miss_chance: float) -> SignaturePlan:
        """Return the most selective plan with a false negative rate <= `miss_chance` at this Jaccard similarity."""
        for chunk_symbols in range(10, 1, -1):
            for chunks in range(1, _MAX_SYMBOLS // chunk_symbols + 1):
                if (plan := cls(chunks, chunk_symbols)).miss_chance(
                    similarity
                ) <= miss_chance:
                    return plan
        raise ValueError(
            f"{_MAX_SYMBOLS} symbols cannot find a similarity of {similarity} so surely"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def symbol_bits(self) -> int:
        return _CHUNK_BITS // self.chunk_symbols

    @property
    def symbol_masks(self) -> list[int]:
        return [
            ((1 << self.symbol_bits) - 1) << position * self.symbol_bits
            for position in range(self.chunk_symbols)
        ]

    @property
    def max_distance(self) -> int:
        return (self.errors + 1) * self.chunks - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity have a signature distance above `max_distance`."""
        p_mismatch = (1 - similarity) * (1 - 0.5**self.symbol_bits)
        return sum(
            math.comb(self.symbols, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (self.symbols - distance)
            for distance in range(self.max_distance + 1, self.symbols + 1)
        )

    def sign(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each hash set as a row of packed chunks. Empty sets produce zeros."""
        bounds = lengths_to_bounds([len(hash_set) for hash_set in hash_sets])
        nonempty_rows = np.flatnonzero(np.diff(bounds))
        values = (np.concatenate(hash_sets) >> 32).astype(np.uint32)
        min_hashes = np.zeros((len(hash_sets), self.symbols), np.uint64)
        for symbol in range(self.symbols):
            multiplier, offset = divmod(
                xxhash.xxh3_64_intdigest(b"", seed=symbol), 1 << 32
            )
            permuted = values * np.uint32(multiplier | 1)
            permuted += np.uint32(offset)
            min_hashes[nonempty_rows, symbol] = np.minimum.reduceat(
                permuted, bounds[nonempty_rows]
            )
        symbols = ((min_hashes * HASH_MULTIPLIER) >> (64 - self.symbol_bits)).astype(
            np.int64
        )
        shifts = np.arange(self.chunk_symbols) * self.symbol_bits
        return (symbols.reshape(-1, self.chunks, self.chunk_symbols) << shifts).sum(
            axis=2
        )


class HammingJoin(NamedTuple):
    """Result of `hamming_join`. Every pair within the plan's distance is in `pairs` unless both rows are `crowded`."""

    pairs: DataFrame
    candidates: DataFrame


def hamming_join(
    signatures: DataFrame, plan: SignaturePlan, max_bucket: int
) -> HammingJoin:
    """Self-join (`doc_id`, `signature`) rows by Hamming distance.

    `candidates` holds the rows that share a bucket, flagged `crowded` if any of their buckets exceeds `max_bucket` rows.
    `pairs` (`source` < `target`) omits only the matches between two `crowded` rows, whose count can be quadratic.
    """
    wildcard_masks = ", ".join(
        f"{sum(masks)}L" for masks in combinations(plan.symbol_masks, plan.errors)
    )
    # Repartition first: each signature explodes into about 100 entries, so an input partition would overload one task.
    n_partitions = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        signatures.repartition(n_partitions, "signature")
        .selectExpr("doc_id", "posexplode(signature) AS (place, chunk)")
        .selectExpr("*", f"explode(array({wildcard_masks})) AS blank")
        .selectExpr("doc_id", "xxhash64(place, blank, chunk | blank) AS bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.expr("count(*) AS members"))
        .where("members > 1")
    )
    bucket_members = checkpoint(lookup(entries, shared_buckets, ["bucket"]))
    oversized_flags = bucket_members.groupBy("doc_id").agg(
        F.expr(f"max(members) > {max_bucket} AS crowded")
    )
    candidates = checkpoint(signatures.join(oversized_flags, "doc_id"))

    mismatches_sql = " + ".join(
        f"int(((a ^ b) & {mask}L) != 0)" for mask in plan.symbol_masks
    )
    distance_sql = f"aggregate(zip_with(source_signature, target_signature, (a, b) -> {mismatches_sql}), 0, (sum, n) -> sum + n)"
    candidate_signatures = candidates.select("doc_id", "signature")
    pairs = (
        bucket_members.where(F.col("members") <= max_bucket)
        .join(candidates.select("doc_id", "crowded"), "doc_id")
        .groupBy("bucket")
        .agg(
            F.expr("collect_set(doc_id) FILTER (WHERE NOT crowded) AS free"),
            F.expr("collect_set(doc_id) AS ids"),
        )
        .select("free", "ids")
        .distinct()
        .selectExpr("explode(free) AS one", "ids")
        .selectExpr("one", "explode(array_remove(ids, one)) AS other")
        .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
        .distinct()
        .join(candidate_signatures.toDF("source", "source_signature"), "source")
        .join(candidate_signatures.toDF("target", "target_signature"), "target")
        .where(f"{distance_sql} <= {plan.max_distance}")
        .select("source", "target")
    )
    return HammingJoin(pairs, candidates.select("doc_id", "crowded"))
