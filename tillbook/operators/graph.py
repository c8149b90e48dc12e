"""Graph algorithms implemented with joins and aggregations. Edges have `source` and `target` columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import compress, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

# Iterations between lineage truncations: few enough to keep plans small and limit recomputation after executor loss.
_CHECKPOINT_INTERVAL = 5
_ROUNDING_TOLERANCE = 1e-12


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    other_columns = [
        column for column in edges.columns if column not in ("source", "target")
    ]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has an edge to another node, with its `component`, identified by an arbitrary member.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each node is mapped to the node with the lowest hash among itself and its neighbors, and self-loops are dropped.
    The graph shrinks by a constant factor per iteration, so even a long chain takes O(log n) iterations.
    """
    mappings = []
    edges = materialize(edges.where("source != target"))
    for seed in count():
        mapping = materialize(
            symmetrize_edges(edges)
            .selectExpr("source AS node", "explode(array(source, target)) AS choice")
            .groupBy("node")
            .agg(F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS component"))
        )
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("source", "new_source"), "source")
            .join(mapping.toDF("target", "new_target"), "target")
            .where("new_source != new_target")
            .selectExpr(
                "least(new_source, new_target) AS source",
                "greatest(new_source, new_target) AS target",
            )
            .distinct()
        )
        if edges.isEmpty():
            return compose_component_mappings(mappings)


def compose_component_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive mappings to get the final `component` of each `node` in the first mapping.

    Mappings are joined in reverse, starting with the smallest. A component with no later mapping is already final.
    """
    *earlier_mappings, components = mappings
    for mapping in reversed(earlier_mappings):
        components = mapping.join(
            components.toDF("component", "later"), "component", "left"
        ).selectExpr("node", "coalesce(later, component) AS component")
    return components


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run `iterations` rounds of weighted PageRank on an undirected graph, returning `node`, `degree` and `score`.

    `edges` must list each pair once, with a positive `weight`. Scores start uniform and always sum to 1.
    """
    symmetric_edges = materialize(symmetrize_edges(edges))
    nodes = materialize(
        symmetric_edges.groupBy(F.expr("source AS node")).agg(
            F.expr("count(*) AS degree"), F.expr("sum(weight) AS strength")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        # Edges are symmetric, so a node's incoming edges also give its degree and strength.
        scores = (
            symmetric_edges.join(
                scores.selectExpr("node AS source", "score / strength AS offer"),
                "source",
            )
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.expr("count(*) AS degree"),
                F.expr("sum(weight) AS strength"),
                F.expr(
                    f"{(1 - damping) * uniform_score}D + {damping}D * sum(offer * weight) AS score"
                ),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.drop("strength")


def detect_communities(memberships: DataFrame, resolution: float) -> DataFrame:
    """Detect communities among nodes that share groups, returning each non-isolated `node` and its `community`.

    `memberships` holds distinct `node` and `group` pairs. A group of n nodes connects each pair with weight
    1 / (n - 1), which down-weights large groups. These edges are never materialized: a group's nodes are counted per
    community, and the counts are joined back. A higher `resolution` gives smaller communities.

    This is a parallel variant of the Louvain method. Nodes are first clustered around a few seed nodes. It then
    alternates between moving individual nodes and merging communities until neither increases modularity.
    """
    group_sizes = (
        memberships.groupBy("group")
        .agg(F.expr("count(*) - 1 AS others"))
        .where("others > 0")
    )
    # Integer weights keep sums deterministic regardless of aggregation order.
    members = materialize(
        lookup(memberships, group_sizes, ["group"]).selectExpr(
            "*", "ceil(100000 / others) AS weight"
        )
    )
    nodes = materialize(
        members.groupBy("node")
        .agg(
            F.expr("sum(weight * others) AS strength"),
            F.expr("sum(weight) AS self_weight"),
        )
        .withColumn("community", F.col("node"))
    )
    total_strength, mean_strength = nodes.selectExpr(
        "coalesce(sum(strength), 1)", "coalesce(avg(strength), 0)"
    ).first()
    # Under the null model, the expected weight between two node sets is this factor times the product of their strengths.
    evaluate_moves = partial(
        _evaluate_community_moves, members, resolution / total_strength
    )

    is_seed = f"strength > {2 * mean_strength}D OR pmod(xxhash64(node), 20) = 0"
    seeded_nodes = evaluate_moves(nodes, is_seed).withColumn(
        "community", F.expr(f"if({is_seed}, community, after_move)")
    )
    current, last_step = (
        _CommunityAssignment.of(evaluate_moves(seeded_nodes)),
        "after_merge",
    )
    while True:
        for step in sorted(current.open_steps, key=lambda step: step == last_step):
            candidate = _CommunityAssignment.of(
                evaluate_moves(current.nodes.withColumn("community", F.col(step)))
            )
            if (
                candidate.quality
                > current.quality + total_strength * _ROUNDING_TOLERANCE
            ):
                current, last_step = candidate, step
                break
        else:
            return current.nodes.select("node", "community")


class _CommunityAssignment(NamedTuple):
    """Evaluated nodes, their modularity scaled by the total weight, and the steps that would change the assignment."""

    nodes: DataFrame
    quality: float
    open_steps: list[str]

    @classmethod
    def of(cls, nodes: DataFrame) -> _CommunityAssignment:
        steps = ("after_merge", "after_move")
        quality, *has_changes = nodes.selectExpr(
            "sum(fit)", *(f"bool_or({step} != community)" for step in steps)
        ).first()
        return cls(nodes, quality, list(compress(steps, has_changes)))


def _evaluate_community_moves(
    members: DataFrame, chance: float, nodes: DataFrame, attracts: str = "true"
) -> DataFrame:
    """Add each node's modularity contribution (`fit`) and its proposed communities (`after_merge`, `after_move`).

    `chance` scales the null model's expected weight. Only edges to nodes matching the `attracts` predicate count.
    Communities merge into the one with the higher volume, which prevents two communities from swapping labels.
    """
    nodes = nodes.select("node", "strength", "self_weight", "community")
    volumes = nodes.groupBy("community").agg(F.expr("sum(strength) AS volume"))
    group_weights = (
        members.join(
            nodes.where(attracts).selectExpr("node", "community AS choice"), "node"
        )
        .groupBy("group", "choice")
        .agg(F.expr("sum(weight) AS weight"))
    )
    candidate_weights = (
        members.select("node", "group")
        .join(group_weights, "group")
        .groupBy("node", "choice")
        .agg(F.sum("weight"))
    )
    enriched_weights = candidate_weights.toDF("node", "choice", "weight").join(
        lookup(nodes, volumes, ["community"]), "node"
    )
    candidates = materialize(
        lookup(enriched_weights, volumes.toDF("choice", "choice_volume"), ["choice"])
    )

    excess_weight = f"weight - if(choice = community, self_weight, 0) - {chance}D * strength * choice_volume"
    modularity_gain = (
        f"{excess_weight} + if(choice = community, {chance}D * strength * strength, 0)"
    )
    moves = (
        candidates.where(f"choice = community OR {modularity_gain} > 0")
        .groupBy("node")
        .agg(
            F.expr(f"max(if(choice = community, {excess_weight}, NULL)) AS fit"),
            F.expr(
                f"max_by(choice, struct({modularity_gain}, choice = community, choice)) AS after_move"
            ),
        )
    )
    merges = (
        candidates.where(
            "volume < choice_volume OR (volume = choice_volume AND community > choice)"
        )
        .groupBy("community", "choice")
        .agg(
            F.expr(
                f"sum(weight) - {chance}D * max(volume) * max(choice_volume) AS gain"
            )
        )
        .where("gain > 0")
        .groupBy("community")
        .agg(F.expr("max_by(choice, struct(gain, choice)) AS after_merge"))
    )
    proposals = lookup(nodes, merges, ["community"], "left").join(moves, "node", "left")
    coalesced_columns = {
        step: F.coalesce(step, "community") for step in ("after_merge", "after_move")
    }
    return materialize(proposals.withColumns(coalesced_columns))
