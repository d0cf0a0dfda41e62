"""K-means clustering that summarises a DataFrame as a few weighted centroid profiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from highwater.domain import FACTORS, SEED
from highwater.functions.sql import aggregate, array

NUM_CLUSTERS = 10

# A centroid has converged once every coordinate is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.09
_CENTROID_DECIMALS = 6


class Centroid(NamedTuple):
    profile: list[float]
    members: int
    squared_error: float


def fit_kmeans(
    profiles_df: DataFrame,
    key: str,
    factors: Sequence[str] = FACTORS,
    k: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> list[Centroid]:
    """Run k-means on profiles with no missing values. Returns fewer than `k` clusters only if fewer profiles are distinct.

    Initial centroids are sampled by key hash and every iteration uses all rows, so the result does
    not depend on partitioning or row order. An empty cluster is reinitialised at the farthest row.
    """
    initial_rows = (
        profiles_df.orderBy(F.xxhash64(key, F.lit(seed)), key).select(*factors).take(k)
    )
    if not initial_rows:
        return []
    centroids = np.array(initial_rows)
    while True:
        centroids = np.unique(centroids.round(_CENTROID_DECIMALS), axis=0)
        clusters = _summarise_clusters(profiles_df.select(*factors), centroids)
        new_centroids = np.array([cluster.mean for cluster in clusters])
        max_distance, farthest_point = max(cluster.farthest for cluster in clusters)
        if len(clusters) < k and max_distance > 10.0**-_CENTROID_DECIMALS:
            new_centroids = np.vstack([new_centroids, farthest_point])
        elif (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() <= CONVERGENCE_TOLERANCE
        ):
            return [
                Centroid(coords, cluster.members, cluster.squared_error)
                for coords, cluster in zip(centroids.tolist(), clusters)
            ]
        centroids = new_centroids


def _summarise_clusters(profiles_df: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Assign each row to its nearest centroid (the first on ties) and return cluster statistics in centroid order."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack(batch.columns)
            distances = np.array(
                [np.square(points - centroid).sum(axis=1) for centroid in centroids]
            )
            assignments = distances.argmin(axis=0)
            partials = []
            for cluster_id in np.unique(assignments):
                members = points[assignments == cluster_id]
                errors = distances[cluster_id, assignments == cluster_id]
                sums = {
                    "centre": cluster_id,
                    "n": len(members),
                    "sums": members.sum(axis=0),
                    "error": errors.sum(),
                }
                partials.append(
                    sums | {"reach": errors.max(), "outlier": members[errors.argmax()]}
                )
            yield pa.RecordBatch.from_pylist(partials)

    schema = "centre bigint, n bigint, sums array<double>, error double, reach double, outlier array<double>"
    agg_exprs = {
        "members": "sum(n)",
        "squared_error": "sum(error)",
        "mean": array(f"sum(sums[{i}]) / sum(n)" for i in range(centroids.shape[1])),
        "farthest": "max(struct(reach, outlier))",
    }
    return sorted(
        aggregate(
            profiles_df.mapInArrow(compute_partial_sums, schema), ["centre"], agg_exprs
        ).collect()
    )
