"""Assign rows to shards with hierarchical weighted rendezvous hashing, using only built-in Spark functions.

Each row is routed from the root through a region and a rack to a shard. At each level, every child draws
an exponential waiting time seeded by the row's key, with its weight as the rate, and the smallest wins
(Weil et al., CRUSH, 2006). A child's draw is independent of its siblings, so rows move only into or out of
subtrees whose weights change.

A layout may reserve vacant shards. They take part in the draw but never receive rows, which fall through
to the next-best shard. Activating a vacant shard or adding a region therefore moves rows only to the new shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from quadrille.llm.documents import unique_column_name
from quadrille.runtime import broadcast_if_small, stage

N_CELLS = 1 << 16
CELL_ROWS = 100_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. It receives rows in proportion to its weight, or none if it is vacant."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    n_shards: int, *, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards 0 to ``n_shards - 1``. Adding a shard moves rows only to that shard."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            shard_id,
            f"region-{shard_id // shards_per_region}",
            f"rack-{shard_id // shards_per_rack}",
            vacant=shard_id >= n_shards,
        )
        for shard_id in range(-(-n_shards // shards_per_region) * shards_per_region)
    ]


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    *,
    key: str = "doc_id",
    column: str = "shard",
) -> DataFrame:
    """Add each row's shard number as ``column``. The assignment depends only on the key and the layout.

    Does not shuffle. Equal keys map to the same shard, as do all null keys. Ties go to the first child.
    Empty input returns no rows. Other columns pass through unread, and ``column`` is overwritten if it exists.
    """
    if (
        all(shard.vacant for shard in layout)
        or min(shard.weight for shard in layout) <= 0
    ):
        raise ValueError(
            "A layout needs a shard that is not vacant, and positive weights."
        )
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be distinct.")
    seed_col = unique_column_name(df, f"{column}_seed")
    node_col = unique_column_name(df, f"{column}_node")
    df = df.withColumns({seed_col: xxhash64(key), node_col: lit(0)})
    level = [_PlacementNode((), sorted(layout, key=_path))]
    while level[0].children:
        next_level, branches = [], []
        for node_idx, node in enumerate(level):
            children = [child for child in node.children if child.in_use]
            indexed_children = enumerate(children, start=len(next_level))
            candidates = [
                f"struct({child.arrival(seed_col)} AS wait, {child_idx} AS node)"
                for child_idx, child in indexed_children
            ]
            branches.append(f"WHEN {node_idx} THEN {_least_sql(candidates)}.node")
            next_level += children
        df, level = (
            df.withColumn(
                node_col, expr(f"CASE `{node_col}` {' '.join(branches)} END")
            ),
            next_level,
        )
    shard_ids = lit([node.shards[0].number for node in level])
    return df.withColumn(column, shard_ids[col(node_col)]).drop(seed_col, node_col)


def assign_slots(
    df: DataFrame, *, key: str = "doc_id", tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add ``slot``, a consecutive zero-based row index within each ``shard``, ordered by a hash of the key.

    Each shard is range-partitioned into cells by that hash. Cell sizes are computed from the keys alone and
    cells are numbered in parallel, so rows are shuffled once and no task processes a whole shard. Rows with
    duplicate or null keys are ordered by ``tie_breakers``, unless they skew their cell, in which case its rows
    are salted across several tasks in arbitrary order. An existing ``slot`` column is overwritten.
    """
    hash_col, cell_col, salt_col, offset_col = (
        unique_column_name(df, f"slot_{name}")
        for name in ("order", "cell", "part", "first")
    )
    n_rows, n_shards = df.selectExpr("count(*)", "count(DISTINCT shard)").first()
    cell_bits = max(1, (N_CELLS // max(1, n_shards)).bit_length() - 1)
    n_cells = max(1, n_shards) << cell_bits
    max_cell_rows = max(CELL_ROWS, 4 * n_rows // n_cells)
    df = df.withColumn(hash_col, xxhash64(key, lit("slot")))
    df = df.withColumn(
        cell_col, struct("shard", shiftright(hash_col, 64 - cell_bits).alias("range"))
    )
    skewed_cells_df = stage(
        df.groupBy(cell_col)
        .agg(ceil(count("*") / max_cell_rows).alias(salt_col))
        .filter(col(salt_col) > 1)
    )
    if n_skewed := skewed_cells_df.count():
        skewed_cells_df = broadcast_if_small(skewed_cells_df, n_skewed)
        salted_df = df.join(skewed_cells_df, cell_col).withColumn(
            salt_col, xxhash64(monotonically_increasing_id()) % col(salt_col)
        )
        df = (
            df.join(skewed_cells_df, cell_col, "left_anti")
            .withColumn(salt_col, lit(0))
            .union(stage(salted_df))
        )
        df = df.withColumn(cell_col, col(cell_col).withField("part", col(salt_col)))
    shard_window = Window.partitionBy(col(cell_col)["shard"]).orderBy(cell_col)
    offsets_df = (
        df.groupBy(cell_col)
        .count()
        .select(
            cell_col,
            (F.sum("count").over(shard_window) - col("count")).alias(offset_col),
        )
    )
    cell_row_number = row_number().over(
        Window.partitionBy(cell_col).orderBy(hash_col, key, *tie_breakers)
    )
    return (
        df.join(broadcast_if_small(offsets_df, 2 * n_cells), cell_col)
        .withColumn("slot", col(offset_col) + cell_row_number - 1)
        .drop(hash_col, cell_col, salt_col, offset_col)
    )


def write_shards(df: DataFrame, path: str, *, rows_per_file: int = 100_000) -> None:
    """Write rows with ``shard`` and ``slot`` to a new path as ``shard=N/part=M`` Parquet partitions sorted by slot."""
    part_col = unique_column_name(df, "part")
    partitioned_df = df.withColumn(
        part_col, expr(f"slot DIV {rows_per_file}")
    ).repartition("shard", part_col)
    partitioned_df.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(path)


class _PlacementNode:
    """A node of the placement tree that generates the SQL expressions for its waiting times."""

    def __init__(self, path: tuple, shards: list[Shard]) -> None:
        self.path, self.shards = path, shards
        self.in_use = not all(shard.vacant for shard in shards)
        groups = (
            groupby(shards, lambda shard: _path(shard)[: len(path) + 1])
            if path != _path(shards[0])
            else ()
        )
        self.children = [
            _PlacementNode(child_path, list(child_shards))
            for child_path, child_shards in groups
        ]

    def draw(self, seed: str) -> str:
        """Return SQL for the waiting time of the earliest shard under this node, including vacant shards."""
        path_hash = int.from_bytes(sha256(repr(self.path).encode()).digest()[:7], "big")
        weight = float(sum(shard.weight for shard in self.shards))
        return f"(-ln((shiftrightunsigned(xxhash64(`{seed}`, {path_hash}L), 11) + 1) / {2**53}D) / {weight!r}D)"

    def arrival(self, seed: str) -> str:
        """Return SQL for the waiting time of the earliest non-vacant shard under this node.

        The exponential distribution is memoryless, so each child's draw minus the smallest gives its delay
        relative to the node's earliest shard. Only subtrees with vacant shards need this lookahead.
        """
        if not any(shard.vacant for shard in self.shards):
            return self.draw(seed)
        min_arrival = _least_sql(
            [child.arrival(seed) for child in self.children if child.in_use]
        )
        return f"({self.draw(seed)} + ({min_arrival} - {_least_sql([child.draw(seed) for child in self.children])}))"


def _path(shard: Shard) -> tuple[str, str, int]:
    return shard.region, shard.rack, shard.number


def _least_sql(values: list[str]) -> str:
    return f"least({', '.join(values)})" if len(values) > 1 else values[0]
