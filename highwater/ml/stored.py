"""Linear models stored in a registry table and a terms table, and scored with SQL expressions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from highwater.domain import FACTORS, FEATURES, RISK_LEVELS
from highwater.errors import HighwaterError
from highwater.functions.features import all_features, compute_feature_arrays
from highwater.functions.matrices import softmax
from highwater.functions.ratings import fill_and_clip
from highwater.functions.sql import (
    alias_exprs,
    number,
    text,
    sum_exprs,
    explode_variants,
)
from highwater.ml.stage import ArrayFunction, Stage, with_softmax
from highwater.runtime import collect_settings, map_concurrently

_UNCAPPED = (None, None)


@dataclass(eq=False)
class StoredModel(Stage):
    """A linear model that imputes and caps the factors, derives features, and takes the softmax of three scores."""

    biases: Sequence[float]
    caps: Mapping[str, Sequence[float | None]]
    scales: Mapping[str, Sequence[float]]
    weights: Mapping[str, Sequence[float]]
    version: str | None = None

    @property
    def features_used(self) -> list[str]:
        return [feature for feature in FEATURES if any(self.weights.get(feature, ()))]

    def seen_factors(self) -> dict[str, str]:
        """Return the SQL expression for each factor after imputation and capping."""
        return {
            factor: fill_and_clip(factor, *self.caps.get(factor, _UNCAPPED))
            for factor in FACTORS
        }

    def seen_features(self) -> dict[str, str]:
        return all_features(self.seen_factors(), complete=True)

    def scores(self, feature_exprs: Mapping[str, str] | None = None) -> list[str]:
        """Return each risk level's score expression, from the raw factors unless `feature_exprs` supplies every feature."""
        feature_exprs = feature_exprs or self.seen_features()
        terms = [[number(bias)] for bias in self.biases]
        for name, centre, coefficients in self._terms():
            for level_terms, coefficient in zip(terms, coefficients):
                level_terms.append(
                    f"{number(coefficient)} * coalesce({feature_exprs[name]} - {number(centre)}, 0D)"
                )
        return [sum_exprs(level_terms) for level_terms in terms]

    def on_arrays(self) -> ArrayFunction:
        caps = np.array([self.caps.get(factor, _UNCAPPED) for factor in FACTORS], float)
        feature_names = self.features_used
        centres = np.array([centre for _, centre, _ in self._terms()])[:, None]
        coefficients = (
            np.array([feature_coefs for *_, feature_coefs in self._terms()])
            .reshape(-1, len(RISK_LEVELS))
            .T
        )
        biases = np.array(self.biases)[:, None]

        def predict_proba(profiles: np.ndarray) -> np.ndarray:
            features = compute_feature_arrays(
                dict(zip(FACTORS, np.fmin(np.fmax(profiles, caps[:, :1]), caps[:, 1:])))
            )
            feature_matrix = np.array(
                [features[name] for name in feature_names]
            ).reshape(-1, profiles.shape[1])
            return softmax(biases + coefficients @ (feature_matrix - centres))

        return predict_proba

    def _terms(self) -> Iterator[tuple[str, float, list[float]]]:
        """Yield each used feature's name, centre and per-level coefficients in the feature's original units."""
        for name in self.features_used:
            centre, scale = self.scales[name]
            yield name, centre, [weight / scale for weight in self.weights[name]]

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_softmax(df, self.scores())


def parse_models(registry_df: DataFrame, terms_df: DataFrame) -> list[StoredModel]:
    """Return all registered models, ordered from oldest to newest."""
    entries, term_rows = map_concurrently(
        registry_df.sparkSession, collect_settings, [registry_df, terms_df]
    )
    if not entries:
        raise HighwaterError("The model registry is empty")
    suffixes = [level.lower() for level in RISK_LEVELS]
    models = []
    for entry in sorted(
        entries, key=lambda entry: (entry.trained_at, entry.model_version)
    ):
        model_terms = [
            term for term in term_rows if term.model_version == entry.model_version
        ]
        models.append(
            StoredModel(
                version=entry.model_version,
                biases=[entry[f"bias_{suffix}"] for suffix in suffixes],
                caps={
                    term.feature: (term.cap_low, term.cap_high) for term in model_terms
                },
                scales={
                    term.feature: (term.centre, term.spread) for term in model_terms
                },
                weights={
                    term.feature: [term[f"weight_{suffix}"] for suffix in suffixes]
                    for term in model_terms
                },
            )
        )
    return models


def score_with_models(
    df: DataFrame, models: Sequence[StoredModel], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Score in a single scan, returning one row per input row and model with `model_version` and the probabilities."""
    score_exprs, variants = {}, []
    for i, model in enumerate(models):
        score_cols = {level: f"_{level}_{i}" for level in RISK_LEVELS}
        score_exprs |= dict(zip(score_cols.values(), model.scores()))
        variants.append({"model_version": text(model.version)} | score_cols)
    wide_df = df.selectExpr(*passthrough_cols, *alias_exprs(score_exprs))
    return with_softmax(
        explode_variants(wide_df, variants),
        RISK_LEVELS,
        drop=[*RISK_LEVELS, *score_exprs],
    )
