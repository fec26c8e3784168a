"""A Bayesian network over a small number of nullable binary (0/1) columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count

from quadrille.runtime import broadcast_if_small, collect_bounded, create_local_df

MAX_NODES = 12


@dataclass(frozen=True)
class BeliefNetwork:
    """Each node's parents and conditional probability table, indexed by parent values, then node value."""

    parents: Mapping[str, Sequence[str]]
    tables: Mapping[str, np.ndarray]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return ``(node, given, probability)`` with P(node = 1) for each combination of parent values."""
        rows = [
            (
                node,
                ", ".join(map("{}={}".format, parents, values)),
                float(self.tables[node][values][1]),
            )
            for node, parents in self.parents.items()
            for values in product((0, 1), repeat=len(parents))
        ]
        return create_local_df(
            spark, rows, "node string, given string, probability double"
        )

    def with_beliefs(
        self, df: DataFrame, evidence_cols: Sequence[str], targets: Sequence[str]
    ) -> DataFrame:
        """Add ``p_TARGET``, the exact posterior probability that a target is 1 given the row's non-null evidence.

        There are few evidence patterns, so posteriors are computed once per pattern and joined to the rows.
        """
        axis_by_node = {node: index for index, node in enumerate(self.parents)}
        factors = []
        for node, parents in self.parents.items():
            factors += [
                self.tables[node],
                [axis_by_node[name] for name in (*parents, node)],
            ]
        joints = [
            np.einsum(
                *factors, [axis_by_node[name] for name in (*evidence_cols, target)]
            )
            for target in targets
        ]
        posterior_rows = []
        for pattern in product((0, 1, None), repeat=len(evidence_cols)):
            evidence_index = tuple(
                slice(None) if value is None else value for value in pattern
            )
            marginals = [
                joint[evidence_index].reshape(-1, 2).sum(axis=0) for joint in joints
            ]
            posterior_rows.append(
                (
                    list(pattern),
                    *[float(marginal[1] / marginal.sum()) for marginal in marginals],
                )
            )
        schema = ", ".join(
            ["_pattern array<int>", *[f"p_{target} double" for target in targets]]
        )
        lookup_df = broadcast_if_small(
            create_local_df(df.sparkSession, posterior_rows, schema),
            len(posterior_rows),
        )
        return (
            df.withColumn("_pattern", array(*evidence_cols))
            .join(lookup_df, "_pattern", "left")
            .drop("_pattern")
        )


def fit_belief_network(
    df: DataFrame, parents: Mapping[str, Sequence[str]]
) -> BeliefNetwork:
    """Estimate all conditional probability tables from a single aggregation, with add-one smoothing.

    Each node's table uses only the rows where the node and all its parents are non-null.
    """
    if len(parents) > MAX_NODES:
        raise ValueError(f"Exact inference is limited to {MAX_NODES} nodes.")
    pattern_counts_df = df.groupBy(*parents).agg(count("*").alias("n_rows"))
    patterns = collect_bounded(
        pattern_counts_df, 3 ** len(parents), "patterns of 0, 1 and null"
    )
    tables = {}
    for node, node_parents in parents.items():
        counts = np.ones((2,) * (len(node_parents) + 1))
        for pattern in patterns:
            table_index = tuple(pattern[name] for name in (*node_parents, node))
            if None not in table_index:
                counts[table_index] += pattern.n_rows
        tables[node] = counts / counts.sum(axis=-1, keepdims=True)
    return BeliefNetwork(parents, tables)
