"""Distributed union-find using only DataFrame operations."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.operators.joins import MIN_ROWS_PER_SALT, salted_join
from highwater.runtime import ScratchStorage, durable

_ROWS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (a, b) to `root`, the smallest node in its component. Roots are omitted.

    Each round hooks every node to its smallest neighbour, applies pointer jumping until every node
    points at a root, and contracts the edges onto those roots. Both loops take a logarithmic number
    of steps. Every step is written to shared storage, and joins on a large component's root are salted.
    """
    with ScratchStorage() as scratch:
        edges = scratch.keep(_orient_edges(edges))
        forests, max_nodes = [], 0
        while num_edges := edges.count():
            parents = scratch.keep(
                _coalesce_to_size(
                    edges.groupBy("node").agg(F.min("root").alias("root")), num_edges
                )
            )
            forests.append(_compress_paths(parents, num_edges, scratch))
            contracted = _replace_with_parents(
                _replace_with_parents(
                    edges.toDF("a", "b"), "a", "b", forests[-1], num_edges
                ),
                "b",
                "a",
                forests[-1],
                num_edges,
            )
            prev_edges, edges = edges, scratch.keep(
                _coalesce_to_size(_orient_edges(contracted).distinct(), num_edges)
            )
            scratch.release(prev_edges)
            max_nodes += num_edges
        if len(forests) > 1:
            return durable(
                _compress_paths(
                    scratch.keep(reduce(DataFrame.union, forests)), max_nodes, scratch
                )
            )
        return durable(forests[0] if forests else edges)


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )


def _compress_paths(
    parents: DataFrame, num_rows: int, scratch: ScratchStorage
) -> DataFrame:
    """Point every node of a materialized forest directly at the root of its tree."""
    while True:
        forest = parents.select("node", "root")
        grandparents = _replace_with_parents(
            forest.withColumn("before", F.col("root")), "root", "node", forest, num_rows
        )
        grandparents = scratch.keep(
            _coalesce_to_size(
                grandparents.selectExpr("node", "root", "root != before AS moved"),
                num_rows,
            )
        )
        scratch.release(parents)
        parents = grandparents
        if parents.filter("moved").isEmpty():
            return parents.drop("moved")


def _replace_with_parents(
    df: DataFrame, node_col: str, salt_col: str, forest: DataFrame, num_rows: int
) -> DataFrame:
    """Replace each node in `node_col` with its parent, if it has one."""
    parents = forest.toDF(node_col, "parent")
    may_be_skewed = num_rows > MIN_ROWS_PER_SALT
    joined = (
        salted_join(df, parents, node_col, salt_col, "left")
        if may_be_skewed
        else df.join(parents, node_col, "left")
    )
    return joined.withColumn(node_col, F.coalesce("parent", node_col)).drop("parent")


def _coalesce_to_size(df: DataFrame, num_rows: int) -> DataFrame:
    """Coalesce to a partition count proportional to `num_rows`, since the graph shrinks every round."""
    return df.coalesce(math.ceil(num_rows / _ROWS_PER_TASK))
