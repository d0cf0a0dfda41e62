"""Feature engineering stages. Each is fitted on training rows only, so held-out data never leaks in."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame

from highwater.domain import (
    FACTORS,
    FEATURES,
    INDICES,
    INTERACTION_PAIRS,
    ROW_AGGREGATE_COLUMNS,
)
from highwater.errors import HighwaterError
from highwater.functions.features import derived_features, compute_feature_arrays
from highwater.functions.ratings import filled, finite_or_null
from highwater.functions.sql import array, case_when, number, quoted, with_columns
from highwater.ml.stage import VECTOR_COLUMN, ArrayFunction, Learner, Stage
from highwater.operators.quantiles import column_medians, column_quantiles
from highwater.operators.significance import rank_features

CAP_QUANTILES = (0.01, 0.99)
NUM_SELECTED_FEATURES = 12


@dataclass(eq=False)
class MedianImputerModel(Stage):
    """Replace each column's missing values by a fixed one."""

    values: Mapping[str, float | None]

    def on_arrays(self) -> ArrayFunction:
        return lambda complete_features: complete_features

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_columns(
            df, {column: filled(column, value) for column, value in self.values.items()}
        )


@dataclass(eq=False)
class MedianImputer(Learner):
    """Learn exact medians to fill missing values with."""

    columns: Sequence[str] = FACTORS

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        return MedianImputerModel(column_medians(df, self.columns))


@dataclass(eq=False)
class OutlierCapperModel(Stage):
    """Clip each column, including infinite values, to its `(low, high)` bounds. Null and NaN become null."""

    bounds: Mapping[str, Sequence[float | None]]

    def on_arrays(self) -> ArrayFunction | None:
        if list(self.bounds) != list(FACTORS):
            return None
        low, high = np.array(list(self.bounds.values()), float).T[:, :, None]
        return lambda x: np.vstack(
            [np.fmin(np.fmax(x[: len(FACTORS)], low), high), x[len(FACTORS) :]]
        )

    def expression(self, column: str) -> str:
        low, high = map(number, self.bounds[column])
        cases = [
            (f"isnan({column})", "NULL"),
            (f"{column} < {low}", low),
            (f"{column} > {high}", high),
        ]
        return case_when(cases, column)

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_columns(
            df,
            {name: self.expression(name) for name in df.columns if name in self.bounds},
        )


@dataclass(eq=False)
class OutlierCapper(Learner):
    """Compute lower and upper clipping bounds from two exact quantiles of each column."""

    columns: Sequence[str] = FACTORS
    shares: Sequence[float] = CAP_QUANTILES

    def _fit(self, df: DataFrame) -> OutlierCapperModel:
        return OutlierCapperModel(column_quantiles(df, self.columns, self.shares))


@dataclass(eq=False)
class DomainFeatureTransformer(Stage):
    """Add the derived features whose input columns are present, and drop row-level aggregate columns."""

    indices: Mapping[str, Sequence[str]] = field(default_factory=INDICES.copy)
    product_pairs: Sequence[Sequence[str]] = INTERACTION_PAIRS

    def on_features(self, names: Sequence[str]) -> tuple[ArrayFunction, Sequence[str]]:
        input_exprs = {name: name for name in names}
        feature_spec = (self.indices, self.product_pairs)

        def add_derived_features(features: np.ndarray) -> np.ndarray:
            return np.array(
                list(
                    compute_feature_arrays(
                        dict(zip(names, features)), *feature_spec
                    ).values()
                )
            )

        return add_derived_features, list(
            input_exprs | derived_features(input_exprs, *feature_spec)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        base_df = df.drop(*ROW_AGGREGATE_COLUMNS)
        input_exprs = {
            column: finite_or_null(quoted(column)) for column in base_df.columns
        }
        return with_columns(
            base_df, derived_features(input_exprs, self.indices, self.product_pairs)
        )


@dataclass(eq=False)
class ScaledVectorAssembler(Stage):
    """Standardise the selected features and assemble them into `vector`. Missing values are imputed with the mean."""

    centres: Mapping[str, float | None]
    spreads: Mapping[str, float | None]
    selected: Sequence[str]

    def on_features(
        self, names: Sequence[str]
    ) -> tuple[ArrayFunction | None, Sequence[str]]:
        if not set(self.selected) <= set(names):
            return None, self.selected
        selected_indices = [names.index(name) for name in self.selected]
        scaling_params = np.array(
            [(self.centres[name], self.spreads[name]) for name in self.selected], float
        )

        def standardise(features: np.ndarray) -> np.ndarray:
            values = features[selected_indices] - scaling_params[:, :1]
            values /= scaling_params[:, 1:]
            values[~np.isfinite(values)] = 0
            return values

        return standardise, self.selected

    def _transform(self, df: DataFrame) -> DataFrame:
        z_scores = (
            f"({name} - {number(self.centres[name])}) / {number(self.spreads[name])}"
            for name in self.selected
        )
        return with_columns(
            df,
            {VECTOR_COLUMN: array(f"coalesce({z_score}, 0D)" for z_score in z_scores)},
        )


@dataclass(eq=False)
class FeatureSelector(Learner):
    """Compute means, population standard deviations and the top `keep` features by F-statistic in one pass."""

    label: str
    columns: Sequence[str] = FEATURES
    keep: int = NUM_SELECTED_FEATURES

    def _fit(self, df: DataFrame) -> ScaledVectorAssembler:
        stats = {
            row.feature: row
            for row in rank_features(df, self.columns, self.label, self.keep).collect()
        }
        if all(row.centre is None for row in stats.values()):
            raise HighwaterError("There are no values to select features from")
        return ScaledVectorAssembler(
            centres={name: stats[name].centre for name in self.columns},
            spreads={name: stats[name].spread for name in self.columns},
            selected=[name for name in self.columns if stats[name].selected],
        )


def build_feature_pipeline(
    label: str, num_features: int = NUM_SELECTED_FEATURES
) -> Pipeline:
    """Build the pipeline from imputed factors to classifier input: cap outliers, then derive, scale and select features."""
    return Pipeline(
        stages=[
            OutlierCapper(),
            DomainFeatureTransformer(),
            FeatureSelector(label, keep=num_features),
        ]
    )
