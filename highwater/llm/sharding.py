"""Assign records to weighted shards using rendezvous hashing."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highwater.functions.sql import array, number, quoted
from highwater.llm.tables import pack_rows, unpack_rows
from highwater.operators.ordering import with_running_totals
from highwater.runtime import ScratchStorage

ShardSpec = int | Mapping[int, float]


def rendezvous_shard(key: str, shards: ShardSpec) -> Column:
    """Return the shard for each value of column `key`. `shards` is a shard count or a mapping of shard id to weight.

    Each shard is scored by hashing its id with the key, and the highest score wins. A shard's share of the keys
    is proportional to its weight. Adding, removing or reweighting a shard only moves keys into or
    out of that shard. All null keys map to the same shard, and ties go to the lowest shard id.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0)
        if isinstance(shards, int)
        else dict(sorted(shards.items()))
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive and finite"
        )
    scores = array(
        f"{number(-weight)} / ln({_uniform_hash(key, shard)})"
        for shard, weight in weights.items()
    )
    return F.expr(
        f"element_at({array(map(str, weights))}, int(array_position({scores}, array_max({scores}))))"
    )


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Add each record's `shard` and `slot`, its consecutive zero-based index within the shard in key order.

    Null keys sort first. Records with the same key share a shard and are ordered by a content hash, and
    duplicate rows each get their own slot. Numbering never pulls an entire shard or key into a single task.
    Other columns pass through unless their names collide with the two output columns.
    """
    sharded = pack_rows(
        records,
        rendezvous_shard(key, shards).alias("shard"),
        F.col(quoted(key)).alias("key"),
    )
    tiebreakers = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "copy": F.monotonically_increasing_id(),
    }
    with ScratchStorage() as scratch:
        rows = scratch.keep(
            sharded.withColumns(tiebreakers | {"records": F.lit(1).cast("long")})
        )
        numbered = with_running_totals(
            rows, ["shard"], ["key", *tiebreakers], ["records"]
        )
    return unpack_rows(
        numbered, {"shard": F.col("shard"), "slot": F.col("running_records") - 1}
    )


def write_shards(
    records: DataFrame, output_dir: str, shards: ShardSpec, key: str = "doc_id"
) -> None:
    """Write the records to a new directory as Parquet, partitioned by `shard`. Large shards are split across tasks."""
    sharded = records.withColumn("shard", rendezvous_shard(key, shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def find_moved_records(
    records: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key: str = "doc_id",
) -> DataFrame:
    """Return the records whose shard differs between two layouts, with `old_shard` and `new_shard` columns."""
    sharded = records.withColumns(
        {
            "old_shard": rendezvous_shard(key, old_shards),
            "new_shard": rendezvous_shard(key, new_shards),
        }
    )
    return sharded.filter("old_shard != new_shard")


def _uniform_hash(key: str, shard: int) -> str:
    """Return SQL for a uniform hash strictly between 0 and 1.

    Keys are hashed as strings, so widening their type does not change shard assignments.
    """
    return f"(shiftrightunsigned(xxhash64(xxhash64(string({quoted(key)})), {shard}), 12) + 0.5D) / {number(2**52)}"
