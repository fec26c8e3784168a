"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from quadrille.runtime import broadcast_if_small, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the materialized edge list ``(a, b)``.

    Each component is labeled with one of its node ids. Every iteration relabels each node with the minimum
    of itself and its neighbors, then drops self-loops, so converged components add no further work.
    Iterations alternate between ordering nodes by id, which collapses a star in one step, and by a
    reseeded hash, which shrinks a chain by a constant factor. High-degree nodes only go through partial
    aggregations and joins whose skewed partitions Spark can split.
    """
    steps = []
    while n_edges := edges.count():
        sort_key = f"xxhash64({{}}, {len(steps)})" if len(steps) % 2 else "{}"
        min_endpoint = (
            f"IF({sort_key.format('a')} < {sort_key.format('b')}, a, b) AS offer"
        )
        mapping_df = stage(
            edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
            .groupBy("node")
            .agg(expr(f"min_by(offer, {sort_key.format('offer')}) AS component"))
        )
        steps.append((mapping_df, 2 * n_edges))
        edges = _relabel_nodes(_relabel_nodes(edges, "a", *steps[-1]), "b", *steps[-1])
        edges = stage(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    if not steps:
        return edges.selectExpr("a AS node", "b AS component")
    (labels, _), *later_steps = steps
    for step in later_steps:
        labels = _relabel_nodes(labels, "component", *step)
    return stage(labels.select("node", "component")) if later_steps else labels


def _relabel_nodes(
    df: DataFrame, column: str, mapping_df: DataFrame, n_nodes: int
) -> DataFrame:
    lookup_df = broadcast_if_small(mapping_df.toDF(column, "new_name"), n_nodes)
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .drop("new_name")
    )
