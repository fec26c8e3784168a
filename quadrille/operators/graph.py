"""Iterative graph algorithms implemented as repeated joins, checkpointed every few iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from quadrille.runtime import broadcast_if_small, checkpoint, checkpoint_with_metrics

RANK_STEPS_PER_CHECKPOINT = 8
PATH_STEPS_PER_CHECKPOINT = 4


def compute_degrees(edges_df: DataFrame) -> DataFrame:
    """Compute weighted degrees ``(node, outgoing, incoming)`` from ``(source, target, weight)`` edges."""
    return (
        edges_df.selectExpr(
            "stack(2, source, weight, 0 * weight, target, 0 * weight, weight) AS (node, sent, taken)"
        )
        .groupBy("node")
        .agg(F.sum("sent").alias("outgoing"), F.sum("taken").alias("incoming"))
    )


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute ``(node, pagerank)`` from checkpointed ``(source, target, weight)`` edges. Ranks sum to 1.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node, it
    teleports to a random node. Teleports go through a virtual node with a null ID, so each iteration is
    a single join and aggregation with no global total to propagate. Iteration stops when the L1 change
    in ranks, relative to the total rank, is within ``tolerance``.
    """
    nodes_df, (n_nodes,) = checkpoint_with_metrics(
        compute_degrees(edges_df), "count(*)"
    )
    edge_transitions_df = edges_df.join(
        nodes_df.withColumnRenamed("node", "source"), "source"
    ).selectExpr(
        "source AS node",
        "target",
        f"{damping}D * weight / outgoing AS share",
        "0 AS stays",
    )
    # The third row is a zero-weight self-loop that retains the previous rank for the convergence check.
    teleports_df = nodes_df.selectExpr(
        f"""stack(3, node, string(NULL), IF(outgoing > 0, 1 - {damping}D, 1D), 0,
                     string(NULL), node, 1D / {max(n_nodes, 1)}, 0,
                     node, node, 0D, 1)"""
    )
    transitions_df, (n_transitions,) = checkpoint_with_metrics(
        edge_transitions_df.union(teleports_df).withColumnRenamed("node", "source"),
        "count(*)",
    )
    transitions_df = broadcast_if_small(transitions_df, n_transitions)
    # Initialize the virtual node to its steady-state rank: 1 - damping times the total of the other nodes.
    ranks_df = nodes_df.selectExpr("node", "1D AS rank").union(
        edges_df.sparkSession.sql(f"SELECT NULL, (1 - {damping}D) * {n_nodes}")
    )
    rank_delta = float(n_nodes)
    while rank_delta > tolerance * n_nodes:
        for _ in range(RANK_STEPS_PER_CHECKPOINT):
            ranks_df = (
                ranks_df.join(transitions_df, expr("node <=> source"))
                .groupBy(expr("target AS node"))
                .agg(
                    expr("sum(rank * share) AS rank"),
                    expr("sum(rank * stays) AS old_rank"),
                )
            )
        ranks_df = checkpoint(ranks_df)
        rank_delta = (
            ranks_df.filter("node IS NOT NULL")
            .selectExpr("sum(abs(rank - old_rank))")
            .first()[0]
        )
    ranks_df = ranks_df.filter("node IS NOT NULL")
    return ranks_df.select(
        "node", (col("rank") / ranks_df.agg(F.sum("rank")).scalar()).alias("pagerank")
    )


def find_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Find the shortest path ``(source, target, cost, path)`` for every connected pair of distinct nodes.

    The edges must be checkpointed ``(source, target, cost)`` rows with non-negative costs. This runs
    Bellman-Ford from all sources at once: iteration ``s`` extends only the paths with ``s`` edges, which
    are those improved by the previous iteration. Cost ties are broken by hop count, so no path
    contains a cycle.
    """
    n_edges = edges_df.count()
    next_hops_df = broadcast_if_small(
        edges_df.selectExpr("source AS target", "target AS next", "cost next_cost"),
        n_edges,
    )
    paths_df = edges_df.filter("source <> target").selectExpr(
        "source", "target", "cost", "array(source, target) AS path"
    )
    n_hops = 0
    while True:
        for _ in range(PATH_STEPS_PER_CHECKPOINT):
            n_hops += 1
            paths_df = _extend_paths(paths_df, next_hops_df, n_hops)
        paths_df = checkpoint(paths_df)
        if paths_df.filter(size("path") > n_hops + 1).isEmpty():
            return paths_df


def _extend_paths(
    paths_df: DataFrame, next_hops_df: DataFrame, n_hops: int
) -> DataFrame:
    """Extend paths with ``n_hops`` edges by one hop and keep the lowest-cost path per ``(source, target)``."""
    join_condition = f"known.target = onward.target AND size(path) = {n_hops + 1} AND NOT array_contains(path, next)"
    return (
        paths_df.alias("known")
        .join(next_hops_df.alias("onward"), expr(join_condition), "left")
        .selectExpr(
            "source",
            """stack(2, known.target, cost, path, next, cost + next_cost, array_append(path, next))
               AS (target, cost, path)""",
        )
        .filter("target IS NOT NULL")
        .groupBy("source", "target")
        .agg(expr("min((cost, size(path), path)) AS cheapest"))
        .select("source", "target", "cheapest.cost", "cheapest.path")
    )
