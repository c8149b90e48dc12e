"""Connected components of linked documents, computed by blockwise graph contraction.

Each task contracts the local components in a bounded block of edges to their roots. Documents that span several blocks
produce edges between those roots, which form the smaller graph for the next iteration. Roots are chosen at random and
each document's edges are co-located, so even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import checkpoint, map_batches
from tillbook.operators.graph import symmetrize_edges, compose_component_mappings
from tillbook.operators.joins import lookup


def smallest_reachable(links: DataFrame, links_per_block: int = 250_000) -> DataFrame:
    """Label each `doc_id` in the edge list (`source`, `target`) with its component's minimum id as `component_id`.

    Edges are counted before each iteration, and the graph is contracted until they fit in one block of a few megabytes.
    `links_per_block` does not affect the result. The first iteration uses the existing partitioning, so even a skewed
    node with a third of all edges is reduced to one edge per block before any shuffle. Self-loops and edges with a null
    endpoint are ignored, and duplicate edges count once.
    """
    links = links.select("source", "target").where("source != target")
    mappings = []
    while (n_blocks := math.ceil(links.count() / links_per_block)) > 1:
        if mappings:
            rebalanced = (
                symmetrize_edges(links)
                .hint("rebalance", "source")
                .coalesce(2 * n_blocks)
            )
            links = rebalanced.sortWithinPartitions("source", "target")
        mapping, links = _contract_once(links, links_per_block, seed=len(mappings))
        mappings.append(mapping)

    final_mapping = _find_roots(
        links.coalesce(1), links_per_block, lot=F.col
    ).selectExpr("node", "root AS component")
    if not mappings:
        return final_mapping.toDF("doc_id", "component_id")
    members = checkpoint(compose_component_mappings([*mappings, final_mapping]))
    min_ids = members.groupBy("component").agg(F.expr("min(node) AS component_id"))
    return checkpoint(
        lookup(members, min_ids, ["component"]).selectExpr(
            "node AS doc_id", "component_id"
        )
    )


def _contract_once(
    links: DataFrame, links_per_block: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step and return the `node` to root (`component`) mapping and the edges between roots."""
    roots = _find_roots(links, links_per_block, lot=partial(F.xxhash64, F.lit(seed)))
    # Prefer the root of the block containing the node's outgoing edges, so both directions of an edge deduplicate.
    preferred_root = F.expr(
        "coalesce(min(root) FILTER (WHERE is_source), min(root)) AS component"
    )
    mapping = checkpoint(roots.groupBy("node").agg(preferred_root))
    contracted_links = (
        roots.join(mapping, "node")
        .where("root != component")
        .selectExpr(
            "least(root, component) AS source", "greatest(root, component) AS target"
        )
        .distinct()
    )
    return mapping, checkpoint(contracted_links)


def _find_roots(
    links: DataFrame, links_per_block: int, lot: Callable[[str], Column]
) -> DataFrame:
    prioritized = links.select(
        "source",
        "target",
        lot("source").alias("source_lot"),
        lot("target").alias("target_lot"),
    )
    contract = partial(_contract_blocks, links_per_block)
    return checkpoint(
        map_batches(prioritized, contract, "node long, root long, is_source boolean")
    )


def _contract_blocks(
    links_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Buffer rows of (source, target, source priority, target priority) into blocks and contract each block."""
    buffer = np.zeros((0, 4), np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, np.column_stack(batch.columns)])
        while len(buffer) >= links_per_block:
            block, buffer = np.split(buffer, [links_per_block])
            yield _contract_block(*np.hsplit(block, 2))
    if len(buffer):
        yield _contract_block(*np.hsplit(buffer, 2))


def _contract_block(endpoints: np.ndarray, priorities: np.ndarray) -> list:
    """Return each node, its root (lowest priority value reachable in the block), and whether it is an edge source."""
    ids, first_indices, links = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities.ravel()[first_indices], kind="stable")
    ids = ids[priority_order]
    links = np.argsort(priority_order)[links]
    return [
        ids,
        ids[_union_find(links, len(ids))],
        np.bincount(links[:, 0], minlength=len(ids)) > 0,
    ]


def _union_find(links: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return each node's root by repeatedly attaching each edge's larger root to the smaller and compressing paths."""
    parents = np.arange(n_nodes)
    while len(links := links[links[:, 0] != links[:, 1]]):
        np.minimum.at(parents, links.max(axis=1), links.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        links = parents[links]
    return parents
