"""Cluster similar lines with MinHash LSH, without enumerating every pair in a bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from highwater.functions.sql import aggregate, over
from highwater.llm.components import connected_components
from highwater.llm.line_similarity import LineSimilarity
from highwater.llm.row_ids import filter_by_ids
from highwater.operators.joins import hot_key_condition, salted_join
from highwater.runtime import ScratchStorage, clean_up_shuffle_files

# Lines per tile side when a bucket's remaining pairwise comparisons are split into tiles.
_TILE_LINES = 128
_TILE_KEYS = ["bucket", "tile_row", "tile_column"]


def cluster_similar_lines(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the connected components of similar lines, in the format of `connected_components`.

    `lines` is a materialized table of distinct `line` values, with ids from `with_row_ids` and bucketed by `part`.
    Each line in an LSH bucket is first compared with the bucket's leader (its smallest id), which resolves
    a group of near-duplicates in linear time. Members of a bucket that remain in different components
    are then compared exhaustively, so the result is the same as verifying every candidate pair.
    """
    with ScratchStorage() as scratch:
        band_keys = scratch.keep(similarity.band_keys(lines))
        clean_up_shuffle_files(lines.sparkSession)
        members = scratch.keep(find_candidate_buckets(band_keys))
        scratch.release(band_keys)
        clean_up_shuffle_files(lines.sparkSession)
        texts = scratch.keep(similarity.with_outlines(filter_by_ids(lines, members)))
        roots = connected_components(
            _edges_to_leaders(members, texts, similarity, scratch)
        )
        clean_up_shuffle_files(lines.sparkSession)
        unresolved = scratch.keep(_unresolved_members(members, roots, scratch)).join(
            texts, "id"
        )
        edges = scratch.keep(_edges_within_tiles(unresolved, similarity).distinct())
        return roots if edges.isEmpty() else connected_components(edges.union(roots))


def find_candidate_buckets(band_keys: DataFrame) -> DataFrame:
    """Return each member `id` of every `bucket` with multiple members, along with the bucket's `leader` and `size`.

    Nearly all buckets are singletons, so a single sort is the cheapest way to find the rest.
    Hot buckets that may be too large for one task are pre-aggregated and use a salted join instead.
    """
    entries = band_keys.select(F.explode("buckets").alias("bucket"), "id")
    aggregations = {"leader": "min(id)", "size": "count(*)"}
    window_exprs = [
        f"{agg_expr} {over(['bucket'])} AS {name}"
        for name, agg_expr in aggregations.items()
    ]
    is_hot = hot_key_condition(entries, "bucket")
    if is_hot is None:
        return entries.selectExpr("*", *window_exprs).filter("size > 1")
    hot = entries.filter(is_hot)
    cold = entries.filter(f"NOT {is_hot}")
    joined = salted_join(hot, aggregate(hot, ["bucket"], aggregations), "bucket", "id")
    return cold.selectExpr("*", *window_exprs).unionByName(joined).filter("size > 1")


def _edges_to_leaders(
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return edges (a, b) from each line's id to the ids of the bucket leaders it is similar to."""
    pairs = scratch.keep(
        members.filter("id != leader").select("id", "leader").distinct()
    )
    leaders = salted_join(
        pairs, texts.withColumnRenamed("id", "leader"), "leader", "id"
    )
    matches = texts.alias("a").join(
        leaders.alias("b"), F.expr(f"a.id = b.id AND {similarity.alike('a', 'b')}")
    )
    return matches.selectExpr("a.id AS a", "b.leader AS b")


def _edges_within_tiles(unresolved: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return edges (a, b) between component roots where a non-core line is similar to another line in its tile.

    A pair is skipped if it is already in one component, is compared in reverse order, or shares an `earlier` bucket.
    """
    non_core, all_members = _assign_tiles(unresolved)
    conditions = [
        *(f"a.{key} = b.{key}" for key in _TILE_KEYS),
        "a.root != b.root AND (b.root = b.core OR a.id < b.id) AND NOT arrays_overlap(a.earlier, b.earlier)",
        similarity.alike("a", "b"),
    ]
    matches = non_core.alias("a").join(
        all_members.alias("b").hint("merge"), F.expr(" AND ".join(conditions))
    )
    return matches.selectExpr("a.root AS a", "b.root AS b")


def _unresolved_members(
    members: DataFrame, roots: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Return the non-leader members of buckets in which those members span multiple components.

    `core` is the root of the bucket's largest component, and `strays` counts the members outside it.
    `earlier` lists the line's unresolved buckets with smaller keys.
    """
    non_leaders = members.filter("size > 2 AND id != leader").join(
        roots.toDF("id", "root"), "id", "left"
    )
    non_leaders = scratch.keep(
        non_leaders.selectExpr("bucket", "id", "coalesce(root, id) AS root")
    )
    aggregations = {
        "core": "max_by(root, count)",
        "size": "sum(count)",
        "strays": "sum(count) - max(count)",
    }
    mixed_buckets = aggregate(
        non_leaders.groupBy("bucket", "root").count(), ["bucket"], aggregations
    ).filter("strays > 0")
    preceding_rows = (
        Window.partitionBy("id")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unresolved = salted_join(non_leaders, scratch.keep(mixed_buckets), "bucket", "id")
    return unresolved.withColumn(
        "earlier", F.collect_list("bucket").over(preceding_rows)
    )


def _assign_tiles(unresolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each bucket's cross join of non-core members with all members into tiles of bounded size."""

    def hashed_tile_expr(count_col: str) -> str:
        return f"pmod(xxhash64(id), ceil({count_col} / {_TILE_LINES}))"

    def all_tiles_expr(count_col: str) -> str:
        return f"explode(sequence(0, ceil({count_col} / {_TILE_LINES}) - 1))"

    non_core = unresolved.filter("root != core")
    return (
        non_core.selectExpr(
            "*",
            f"{hashed_tile_expr('strays')} AS tile_row",
            f"{all_tiles_expr('size')} AS tile_column",
        ),
        unresolved.selectExpr(
            "*",
            f"{all_tiles_expr('strays')} AS tile_row",
            f"{hashed_tile_expr('size')} AS tile_column",
        ),
    )
