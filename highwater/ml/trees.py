"""Tree ensembles: a random forest trained on all rows, and gradient boosting trained on a bounded sample."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.domain import RISK_LEVELS, PROBABILITY_COLUMNS, SEED
from highwater.functions.levels import encode_level
from highwater.functions.matrices import as_lists, to_matrix, distinct_columns, softmax
from highwater.functions.sql import with_column_no_inline, with_columns
from highwater.ml.bagging import Bagging, bag
from highwater.ml.boosting import Block, SpreadBlocks, boost
from highwater.ml.linear import (
    MllibClassifier,
    MllibModel,
    balanced_weights,
    level_counts,
)
from highwater.ml.stage import VECTOR_COLUMN, ArrayFunction, Learner, Stage
from highwater.ml.tree_growth import BINS, Growth
from highwater.ml.tree_table import TREE_SCHEMA, leaf_adder, pack_trees
from highwater.operators.quantiles import evenly_spaced_quantiles, exact_quantiles
from highwater.operators.sampling import simple_random_sample
from highwater.runtime import run_concurrently

MAX_FIT_ROWS = 1_000_000

# Every random forest task sends one histogram per node, so partition size scales along with partition count:
# with n partitions, each holds n times this many rows.
_FOREST_ROWS_PER_TASK = 2_000


@dataclass(eq=False)
class RandomForest(Learner):
    """Class-balanced random forest that chooses every split from histograms aggregated over all rows.

    Each leaf holds at least `min_leaf_share` of the total weight, so model size does not grow with the input.

    Inputs of up to `block_rows` rows are fitted with MLlib. It stores a bootstrap count per tree and row (over
    1 KB per row for 300 trees), so larger inputs are partitioned into blocks of about that size and fitted with
    `bagging`. Both sample rows with replacement, consider sqrt(num_features) features per node, and split on Gini
    impurity. Their random samples differ, and `bagging` uses 64 bins per feature where MLlib uses 32.
    """

    key: str
    label: str
    trees: int = 300
    max_depth: int = 15
    min_leaf_share: float = 0.005
    seed: int = SEED
    block_rows: int = 100_000

    def _fit(self, df: DataFrame) -> MllibModel | ForestModel:
        counts = level_counts(df, self.label)
        if sum(counts.values()) > self.block_rows:
            return self._fit_blocks(df, counts)
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minWeightFractionPerNode=self.min_leaf_share,
            weightCol="weight",
            seed=self.seed,
        )
        # MLlib's sampling depends on partitioning and row order, so derive both from the key for reproducibility.
        num_partitions = math.isqrt(sum(counts.values()) // _FOREST_ROWS_PER_TASK) + 1
        partitioned_df = df.repartition(num_partitions, self.key).sortWithinPartitions(
            self.key
        )
        return MllibClassifier(self.label, forest).fit(partitioned_df)

    def _fit_blocks(self, df: DataFrame, counts: Mapping[str, int]) -> ForestModel:
        edges = _compute_bin_edges(df)
        weights = balanced_weights(counts)
        class_weights = np.array([weights.get(level, 1.0) for level in RISK_LEVELS])
        min_weight = self.min_leaf_share * sum(
            weights[level] * counts[level] for level in counts
        )
        params = Bagging(
            self.trees, self.max_depth, len(edges), class_weights, min_weight, self.seed
        )

        def serialise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                bins = _bin_features(to_matrix(batch[VECTOR_COLUMN]).T, edges)
                hashes = batch["hash"].to_numpy().astype(np.uint32)
                yield pa.record_batch(
                    {"piece": [pickle.dumps((bins, batch["code"].to_numpy(), hashes))]}
                )

        def concat_chunks(
            partition: Iterator[tuple[bytes]],
        ) -> Iterator[tuple[np.ndarray, ...]]:
            if chunks := [pickle.loads(chunk) for (chunk,) in partition]:
                yield tuple(map(np.hstack, zip(*chunks)))

        encoded_df = df.selectExpr(
            VECTOR_COLUMN,
            f"tinyint({encode_level(self.label)}) AS code",
            f"xxhash64({self.key}) AS hash",
        )
        num_blocks = math.ceil(sum(counts.values()) / self.block_rows)
        chunks_df = (
            encoded_df.filter("code IS NOT NULL")
            .mapInArrow(serialise_batches, "piece binary")
            .repartition(num_blocks)
        )
        # Every task sends histograms for all open nodes, so limit the number of tasks to the number of cores.
        blocks_rdd = chunks_df.rdd.mapPartitions(concat_chunks).coalesce(
            df.sparkSession.sparkContext.defaultParallelism
        )
        try:
            trees = pack_trees(
                bag(blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK), params)
            )
        finally:
            blocks_rdd.unpersist()
        return ForestModel(edges, pa.Table.from_batches([trees]))


@dataclass(eq=False)
class TreeEnsembleModel(Stage):
    """Predict probabilities from leaf values summed across trees. Model size is bounded by tree count and depth."""

    edges: Sequence[Sequence[float]]
    trees: pa.Table

    def _link(self) -> ArrayFunction:
        """Return the function that maps summed leaf values to probabilities."""
        raise NotImplementedError

    def on_arrays(self) -> ArrayFunction:
        return _make_scorer(self.edges, self.trees, self._link())

    def _transform(self, df: DataFrame) -> DataFrame:
        edges = self.edges
        link = self._link()
        broadcast_trees = df.sparkSession.sparkContext.broadcast(self.trees)

        @F.arrow_udf("array<double>")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score = _make_scorer(edges, broadcast_trees.value, link)
            return (as_lists(score(to_matrix(vectors).T).T) for vectors in batches)

        probability_exprs = {
            column: f"_shares[{i}]" for i, column in enumerate(PROBABILITY_COLUMNS)
        }
        return with_columns(
            with_column_no_inline(df, "_shares", predict_proba(VECTOR_COLUMN)),
            probability_exprs,
            drop=["_shares"],
        )


class ForestModel(TreeEnsembleModel):
    """Random forest model that averages the leaf class proportions across trees."""

    def _link(self) -> ArrayFunction:
        return lambda sums: sums / sums.sum(axis=0)


class BoostedModel(TreeEnsembleModel):
    """Gradient-boosted model that applies softmax to the leaf values summed across trees."""

    def _link(self) -> ArrayFunction:
        return softmax


@dataclass(eq=False)
class BoostedTrees(Learner):
    """Newton boosting with softmax loss. Each iteration adds one tree whose leaves hold one value per class.

    Rows are partitioned into blocks of at most roughly `block_rows`. Every split is chosen from histograms
    built per block and aggregated by Spark, in one job per tree level. A single block needs no aggregation,
    so one task runs all iterations. The fitted model does not depend on the number of blocks.

    Inputs of up to `max_fit_rows` rows are used in full for every split. Larger inputs use a reproducible
    random sample of exactly that size. Bin edges and class weights are always computed from all rows.
    """

    key: str
    label: str
    max_depth: int
    balanced: bool
    iterations: int = 300
    learning_rate: float = 0.05
    ridge: float = 1.0
    min_leaf_weight: float = 5.0
    min_split_gain: float = 2.0
    max_fit_rows: int = MAX_FIT_ROWS
    seed: int = SEED
    block_rows: int = 125_000

    def _fit(self, df: DataFrame) -> BoostedModel:
        spark = df.sparkSession
        counts, edges = run_concurrently(
            spark, lambda: level_counts(df, self.label), lambda: _compute_bin_edges(df)
        )
        weights = balanced_weights(counts) if self.balanced else {}
        class_weights = np.array([weights.get(level, 1.0) for level in RISK_LEVELS])
        params = Growth(
            self.max_depth, self.min_leaf_weight, self.ridge, self.min_split_gain
        )
        learning_rate = self.learning_rate
        iterations = self.iterations

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            if non_empty_batches := [batch for batch in batches if len(batch)]:
                table = pa.Table.from_batches(non_empty_batches)
                bins = _bin_features(to_matrix(table[VECTOR_COLUMN]).T, edges)
                labels = table["code"].to_numpy()
                yield Block(
                    bins,
                    labels.astype(np.int8),
                    class_weights,
                    np.zeros((len(RISK_LEVELS), len(table))),
                )

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pack_trees(boost(block, params, learning_rate, iterations))
                for block in build_blocks(batches)
            )

        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"block": [pickle.dumps(block.arrays())]})
                for block in build_blocks(batches)
            )

        encoded_df = df.selectExpr(
            f"{self.key} AS key", VECTOR_COLUMN, f"{encode_level(self.label)} AS code"
        )
        sample_df = simple_random_sample(
            encoded_df, "key", self.max_fit_rows, f"fit{self.seed}"
        )
        num_blocks = math.ceil(
            min(sum(counts.values()), self.max_fit_rows) / self.block_rows
        )
        if num_blocks <= 1:
            return BoostedModel(
                edges,
                sample_df.repartition(1)
                .mapInArrow(fit_partition, TREE_SCHEMA)
                .toArrow(),
            )
        with SpreadBlocks(
            sample_df.repartition(num_blocks, "key").mapInArrow(
                serialise_blocks, "block binary"
            ),
            len(edges),
        ) as blocks:
            return BoostedModel(
                edges,
                pa.Table.from_batches(
                    [pack_trees(boost(blocks, params, learning_rate, iterations))]
                ),
            )


def _make_scorer(
    edges: Sequence[Sequence[float]], trees: pa.Table, link: ArrayFunction
) -> ArrayFunction:
    sum_leaf_values = leaf_adder(trees)

    def score(features: np.ndarray) -> np.ndarray:
        # Deduplicate before scoring: variants of one profile (attributions, interventions) often share the same bins.
        unique_bins, inverse_indices = distinct_columns(_bin_features(features, edges))
        return link(sum_leaf_values(unique_bins).T.take(inverse_indices, axis=0).T)

    return score


def _bin_features(features: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return the bin index of each value in a `features x rows` matrix."""
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features)
        ],
        np.int8,
    )


def _compute_bin_edges(df: DataFrame) -> list[list[float]]:
    """Return midpoints between each feature's distinct quantiles, so rounding error cannot change a value's bin."""
    values_df = df.selectExpr(f"posexplode({VECTOR_COLUMN}) AS (position, value)")
    quantiles = exact_quantiles(
        values_df, ["position"], evenly_spaced_quantiles(BINS - 1)
    )
    unique_quantiles = [
        np.unique(np.round(values, 12)) for _, values in sorted(quantiles.items())
    ]
    return [
        ((values[:-1] + values[1:]) / 2 + 1e-9).tolist() for values in unique_quantiles
    ]
