"""Cluster near-duplicate documents by SimHash fingerprint, using vantage-point trees for the neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highwater.functions.sql import aggregate
from highwater.llm.components import connected_components
from highwater.llm.tables import document_key, pack_rows, unpack_rows
from highwater.llm.vantage import (
    VantagePointTree,
    find_pairs_within_distance,
    depth_for_leaves,
)
from highwater.operators.joins import salted_join
from highwater.runtime import ScratchStorage, broadcast_by_value, durable

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_FINGERPRINTS = 1 << 18

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_MIN_SHARD_FINGERPRINTS = 1 << 11
# The shard tree has at most 2^18 leaves and is fitted on about 24 fingerprints per leaf. This caps
# the sample at 50 MB and the broadcast at a few MB. The sample only affects shard balance.
_MAX_DEPTH = 18
_SAMPLE_PER_SHARD = 24
# A hot shard's queries are salted into lanes of this many times the shard size, and its own fingerprints are replicated to each.
_SHARDS_PER_LANE = 4


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a signed long.

    ASCII letters are lowercased, and every shingle of `shingle_words` words is hashed with XXH64, including
    duplicates. A bit is set if it is set in more than half of the hashes. A text with fewer words forms
    a single shingle, and null or blank text has fingerprint 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        contents = (content.as_py() or b"" for content in texts.cast(pa.large_binary()))
        return pa.array(
            [_simhash(content, shingle_words) for content in contents], pa.int64()
        )

    return F.arrow_udf(simhash_batch, "long")(text)


def group_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest id in its near-duplicate cluster.

    Fingerprints within a Hamming distance of `max_distance` are linked, and clusters are the connected components.
    The search is exact. Null and blank texts share fingerprint 0 and are linked like any others.
    `component_id` is null only if every id in the cluster is null. Duplicate rows get identical results.
    Other columns pass through unless their names collide with the two output columns.
    """
    clusters = _cluster_documents(docs, shingle_words, max_distance, shard_size)
    rows = pack_rows(docs, document_key()).join(clusters, "document")
    return unpack_rows(
        rows,
        {"fingerprint": F.col("fingerprint"), "component_id": F.col("first.doc_id")},
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Keep exactly one row from each `group_near_copies` cluster, unchanged: the one with the smallest id.

    Null ids sort last, and ties are broken by a hash of the text and then of the whole row.
    """
    canonical = (
        _cluster_documents(docs, shingle_words, max_distance, shard_size)
        .filter("document = first")
        .select("document")
    )
    rows = pack_rows(docs, document_key()).join(canonical, "document", "semi")
    return unpack_rows(
        rows.groupBy("document").agg(
            F.expr("min_by(row, xxhash64(string(row))) AS row")
        )
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values with the same connectivity as all pairs within `max_distance`.

    Shards are the leaves of a single vantage-point tree. Each fingerprint is indexed in its home shard (`resident`)
    and also queries any lower-numbered shards that its search radius overlaps. Each shard searches a local tree
    of its own fingerprints and reduces the matching pairs to a spanning forest.
    """
    spark = fingerprints.sparkSession
    tree = _build_shard_tree(
        fingerprints, shard_size, spark.sparkContext.defaultParallelism
    )
    broadcast_tree = broadcast_by_value(spark, tree)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            home_shards = broadcast_tree.value.leaves(values.view(np.uint64))
            for query_indices, shards in broadcast_tree.value.visits(
                values.view(np.uint64), max_distance
            ):
                routes = {
                    "shard": shards,
                    "fingerprint": values[query_indices],
                    "resident": shards == home_shards[query_indices],
                }
                yield pa.record_batch(routes).filter(
                    shards <= home_shards[query_indices]
                )

    routed = fingerprints.select("fingerprint").mapInArrow(
        route_to_shards, "shard long, fingerprint long, resident boolean"
    )
    with ScratchStorage() as scratch:
        routed = scratch.keep(routed)
        salt_counts = aggregate(
            routed,
            ["shard"],
            {"lanes": f"ceil(count(*) / {_SHARDS_PER_LANE * shard_size})"},
        )
        salt_expr = "explode(IF(resident, sequence(0, lanes - 1), array(pmod(xxhash64(fingerprint), lanes)))) AS lane"
        salted = routed.join(F.broadcast(salt_counts), "shard").selectExpr(
            "shard", "fingerprint", "resident", salt_expr
        )
        groups = salted.repartition(1 << tree.depth, "shard", "lane").groupBy(
            "shard", "lane"
        )
        return durable(
            groups.applyInArrow(
                lambda group: _spanning_edges(group, max_distance), "a long, b long"
            )
        )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row per distinct `document`, with its `fingerprint` and the `first` document of its cluster."""
    with ScratchStorage() as scratch:
        fingerprinted = docs.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
        fingerprinted = scratch.keep(fingerprinted.distinct())
        deduped = scratch.keep(
            fingerprinted.groupBy("fingerprint").agg(F.min("document").alias("first"))
        )
        roots = connected_components(
            link_fingerprints(deduped, max_distance, shard_size)
        ).toDF("fingerprint", "root")
        with_roots = deduped.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        with_roots = scratch.keep(with_roots)
        canonical = with_roots.groupBy("root").agg(F.min("first").alias("first"))
        canonical_by_fingerprint = salted_join(
            with_roots.drop("first"), canonical, "root", "fingerprint"
        ).drop("root")
        return durable(
            salted_join(
                fingerprinted, canonical_by_fingerprint, "fingerprint", "document"
            )
        )


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return np.packbits(2 * bit_counts > num_hashes).view(np.int64).item()


def _build_shard_tree(
    fingerprints: DataFrame, shard_size: int, parallelism: int
) -> VantagePointTree:
    count = fingerprints.count()
    depth = min(
        depth_for_leaves(
            max(
                count / shard_size,
                min(2 * parallelism, count / _MIN_SHARD_FINGERPRINTS),
            )
        ),
        _MAX_DEPTH,
    )
    if not depth:
        return VantagePointTree(np.empty(0, np.uint64), depth)
    sample_modulus = count // (_SAMPLE_PER_SHARD << depth) + 1
    sample = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    ).select("fingerprint")
    return VantagePointTree(
        sample.toArrow()["fingerprint"].to_numpy().view(np.uint64), depth
    )


def _spanning_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    values = shard["fingerprint"].to_numpy()
    home_indices = np.flatnonzero(shard["resident"].to_numpy())
    points = values.view(np.uint64)
    parents = np.arange(len(values))
    for query_indices, match_indices in find_pairs_within_distance(
        points[home_indices], points, max_distance
    ):
        _union(parents, query_indices, home_indices[match_indices])
    non_roots = np.flatnonzero(parents != np.arange(len(values)))
    return pa.table({"a": values[non_roots], "b": values[parents[non_roots]]})


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(roots := parents[nodes], parents[roots]):
        parents[nodes] = parents[roots]
    return roots
