"""Tests for weighted shard assignment, minimal row movement on rebalancing, and contiguous slots."""

from collections import Counter
from dataclasses import replace

import pytest

from quadrille.llm import sharding
from quadrille.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    assign_slots,
    write_shards,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

N_ROWS = 60_000
UNEVEN_LAYOUT = [
    Shard(n, f"it's {n // 4}", f"rack-{n // 2}", weight)
    for n, weight in enumerate([1, 2, 3, 1, 1, 1, 4, 0.5, 2])
]


def count_shard_moves(spark, old_layout, new_layout):
    df = assign_shards(
        assign_shards(spark.range(N_ROWS), old_layout, key="id"),
        new_layout,
        key="id",
        column="after",
    )
    return Counter(collect_tuples(df.select("shard", "after")))


def assert_proportional_to_weights(moves, layout):
    weights = {shard.number: shard.weight for shard in layout if not shard.vacant}
    counts = Counter(after for _, after in moves.elements())
    assert counts.keys() == weights.keys()
    for shard_number, weight in weights.items():
        expected = N_ROWS * weight / sum(weights.values())
        assert abs(counts[shard_number] - expected) < 4.5 * expected**0.5


@pytest.mark.parametrize("n_shards", [1, 4, 7, 16, 17, 21])
def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, n_shards):
    moves = count_shard_moves(
        spark, build_uniform_layout(n_shards), build_uniform_layout(n_shards + 1)
    )
    assert all(after in (before, n_shards) for before, after in moves)
    assert_proportional_to_weights(moves, build_uniform_layout(n_shards + 1))


def test_increasing_shard_weight_moves_rows_only_into_its_subtrees(spark):
    reweighted_layout = [
        replace(shard, weight=5) if shard.number == 4 else shard
        for shard in UNEVEN_LAYOUT
    ]
    moves = count_shard_moves(spark, UNEVEN_LAYOUT, reweighted_layout)
    for before, after in moves:
        assert before == after or after in (
            {4} if before in (4, 5) else {4, 5} if before in (6, 7) else {4, 5, 6, 7}
        )
    assert_proportional_to_weights(moves, reweighted_layout)


def test_vacating_shards_moves_only_their_rows(spark):
    vacated_layout = [
        replace(shard, vacant=shard.number in (2, 4, 5, 8)) for shard in UNEVEN_LAYOUT
    ]
    moves = count_shard_moves(spark, UNEVEN_LAYOUT, vacated_layout)
    assert all(before == after or before in (2, 4, 5, 8) for before, after in moves)
    assert_proportional_to_weights(moves, vacated_layout)


@pytest.mark.parametrize("cell_rows", [100_000, 10])
def test_slots_are_contiguous_with_hot_and_null_keys(
    spark, scattered, monkeypatch, cell_rows
):
    monkeypatch.setattr(sharding, "CELL_ROWS", cell_rows)
    rows = (
        [(n, str(n)) for n in range(300)]
        + [(7, "hot")] * 150
        + [(None, None)] * 40
        + [(1, ""), (2, make_text(50_000, 0))]
    )
    slotted_df = assign_slots(
        assign_shards(
            with_conflicting_columns(make_documents_df(spark, rows)),
            build_uniform_layout(5),
        ),
        tie_breakers=["text"],
    )
    actual = collect_tuples(slotted_df.select("doc_id", "text", "shard", "slot"))
    assert_same_rows([row[:2] for row in actual], rows)
    assert len({(doc_id, shard) for doc_id, _, shard, _ in actual}) == 301
    shard_sizes = Counter(row[2] for row in actual)
    assert sorted(row[2:] for row in actual) == [
        (shard, slot) for shard in range(5) for slot in range(shard_sizes[shard])
    ]
    assert_conflicting_columns_preserved(slotted_df)


def test_slots_are_independent_of_partitioning_and_preserved_on_write(
    spark, output_dir
):
    df = assign_shards(spark.range(500).toDF("doc_id"), build_uniform_layout(3))
    write_shards(assign_slots(df.repartition(7)), output_dir, rows_per_file=100)
    assert_same_rows(
        collect_tuples(
            spark.read.parquet(output_dir).select("doc_id", "shard", "slot")
        ),
        collect_tuples(assign_slots(df)),
    )


def test_handles_empty_input_and_rejects_invalid_layouts(spark):
    assert (
        collect_tuples(
            assign_slots(
                assign_shards(make_documents_df(spark, []), build_uniform_layout(16))
            )
        )
        == []
    )
    for layout in (
        [],
        [Shard(0, "a", "b", 0)],
        [Shard(0, "a", "b"), Shard(0, "a", "c")],
    ):
        with pytest.raises(ValueError):
            assign_shards(make_documents_df(spark, []), layout)
