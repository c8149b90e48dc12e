"""Near-duplicate detection using a Hamming join over MinHash signatures, with exact verification of candidate pairs."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    SLICE_BYTES,
    checkpoint,
    select_document_texts,
    map_slices,
)
from tillbook.llm.components import smallest_reachable
from tillbook.llm.crowds import link_by_prefix_filter
from tillbook.llm.hamming import SignaturePlan, hamming_join
from tillbook.llm.shingles import Similarity, verify_candidate_pairs
from tillbook.operators.joins import lookup, union_all

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, set_digest binary, signature array<long>"
)


def group_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    miss_probability: float = 1e-5,
    max_bucket_size: int = 16,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    Every match is verified on the full shingle sets. A pair exactly at the threshold is missed with probability at most
    `miss_probability`, and more similar pairs far less often. Buckets with more than `max_bucket_size` signatures are
    not expanded into pairs; their documents are matched by an exact search instead.

    Null and empty texts have no shingles and match nothing. Rows with the same id are treated as one document, which
    matches whatever any of its texts matches. A row with a null id matches nothing, has a null component, and is kept.
    Long texts are compared in full, other columns are ignored, and empty input returns no rows.
    """
    signatures, components = _compute_signatures_and_components(
        documents, similarity, miss_probability, max_bucket_size
    )
    return (
        signatures.join(components, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    miss_probability: float = 1e-5,
    max_bucket_size: int = 16,
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their columns."""
    _, components = _compute_signatures_and_components(
        documents, similarity, miss_probability, max_bucket_size
    )
    duplicate_ids = components.where("doc_id != component_id").select("doc_id")
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures_and_components(
    documents: DataFrame,
    similarity: Similarity,
    miss_probability: float,
    max_bucket_size: int,
) -> tuple[DataFrame, DataFrame]:
    plan = SignaturePlan.for_similarity(similarity.percent / 100, miss_probability)
    texts = select_document_texts(documents)
    signatures = checkpoint(
        map_slices(
            texts,
            partial(_compute_signatures, similarity, plan),
            _SIGNATURES_SCHEMA,
            SLICE_BYTES // 2,
        )
    )

    # Deduplicate identical shingle sets so that only the document with the smallest id enters the search.
    eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = checkpoint(
        eligible.groupBy("set_digest", "signature").agg(F.expr("min(doc_id) AS doc_id"))
    )
    exact_matches = lookup(
        eligible,
        representatives.selectExpr("set_digest", "doc_id AS source"),
        ["set_digest"],
    )
    edges = [
        checkpoint(
            exact_matches.selectExpr("source", "doc_id AS target").where(
                "source != target"
            )
        )
    ]

    pairs, candidates = hamming_join(
        representatives.select("doc_id", "signature"), plan, max_bucket_size
    )
    candidate_texts = checkpoint(texts.join(candidates, "doc_id").distinct())
    edges.append(verify_candidate_pairs(pairs, candidate_texts, similarity))
    oversized_bucket_texts = candidate_texts.where("crowded").drop("crowded")
    if not oversized_bucket_texts.isEmpty():
        edges.append(link_by_prefix_filter(oversized_bucket_texts, similarity))
    return signatures, smallest_reachable(union_all(edges))


def _compute_signatures(
    similarity: Similarity, plan: SignaturePlan, batch: pa.RecordBatch
) -> list:
    shingle_sets = similarity.hashed_sets(batch["text"])
    return [
        batch["doc_id"],
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * plan.chunks,
            plan.sign(shingle_sets).ravel(),
        ),
    ]
