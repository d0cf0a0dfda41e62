"""Ablation helpers for overriding the derived features passed to a fitted model's classifier."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from highwater.domain import DERIVED_FEATURES, FACTORS
from highwater.errors import HighwaterError
from highwater.functions.features import derived_features
from highwater.functions.ratings import fill_default_ratings
from highwater.functions.sql import with_columns
from highwater.ml.calibration import CalibratedEnsemble
from highwater.ml.stage import with_softmax
from highwater.ml.stored import StoredModel
from highwater.ml.transforms import OutlierCapper, ScaledVectorAssembler

# Takes SQL expressions keyed by feature name and returns their replacements.
FeatureOverride = Callable[[Mapping[str, str]], dict[str, str]]


def seen_factors(profiles_df: DataFrame, model: Transformer) -> DataFrame:
    """Impute and cap the factors, using a `StoredModel`'s own caps or otherwise caps fitted on the profiles."""
    if isinstance(model, StoredModel):
        return with_columns(profiles_df, model.seen_factors())
    imputed_df = with_columns(profiles_df, fill_default_ratings())
    return OutlierCapper().fit(imputed_df).transform(imputed_df)


def with_feature_override(model: Transformer, override: FeatureOverride) -> Transformer:
    """Return a copy of the model that applies `override` to its derived features just before scaling."""
    if isinstance(model, CalibratedEnsemble):
        return replace(
            model,
            models=[with_feature_override(member, override) for member in model.models],
        )
    if isinstance(model, StoredModel):
        factor_exprs = {factor: factor for factor in FACTORS}
        score_exprs = model.scores(
            factor_exprs | override(derived_features(factor_exprs, complete=True))
        )
        return _FunctionTransformer(
            lambda df: with_softmax(with_columns(df, model.seen_factors()), score_exprs)
        )
    for i, stage in enumerate(model.stages if isinstance(model, PipelineModel) else ()):
        if isinstance(stage, ScaledVectorAssembler):
            override_stage = _FunctionTransformer(
                lambda df: with_columns(
                    df, override({name: name for name in DERIVED_FEATURES})
                )
            )
            return PipelineModel([*model.stages[:i], override_stage, *model.stages[i:]])
    raise HighwaterError(
        f"A {type(model).__name__} does not show where it derives its features"
    )


class _FunctionTransformer(Transformer):
    def __init__(self, transform_fn: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self._change = transform_fn

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._change(df)
