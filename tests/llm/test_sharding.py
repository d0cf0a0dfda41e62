"""Tests for sharding with rendezvous hashing."""

from collections import Counter

import pytest

from highwater.llm.sharding import (
    assign_shards,
    find_moved_records,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpora import make_edge_case_rows, documents, collect_sorted


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(40_000)
        .groupBy(rendezvous_shard("id", {0: 1, 3: 2, 7: 5}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 5_000, 3: 10_000, 7: 25_000}, rel=0.04)


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moves = find_moved_records(spark.range(41_000), 40, 41, key="id").collect()
    assert {row.new_shard for row in moves} == {40}
    assert len(moves) == pytest.approx(1_000, rel=0.1)


def test_removing_shard_moves_only_its_records(spark):
    moves = find_moved_records(spark.range(3_000), 3, {0: 1, 2: 1}, key="id").collect()
    assert {(row.old_shard, row.new_shard) for row in moves} == {(1, 0), (1, 2)}


def test_slots_are_contiguous_regardless_of_keys_and_partitioning(spark):
    rows = make_edge_case_rows() + [(7, "hot")] * 50
    actual = collect_sorted(assign_shards(documents(spark, rows), 4))
    assert actual == collect_sorted(
        assign_shards(documents(spark, rows, partitions=5), 4)
    )
    sizes = Counter(row["shard"] for row in actual)
    expected_slots = [
        (shard, slot) for shard in range(4) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in actual) == expected_slots
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == len(
        {doc_id for doc_id, _ in rows}
    )


def test_write_shards_preserves_all_records(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    output_dir = str(tmp_path / "shards")
    write_shards(docs, output_dir, 4)
    assert collect_sorted(spark.read.parquet(output_dir)) == collect_sorted(
        assign_shards(docs, 4).drop("slot")
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: float("inf")}])
def test_rejects_invalid_shard_config(shards):
    with pytest.raises(ValueError):
        rendezvous_shard("id", shards)
