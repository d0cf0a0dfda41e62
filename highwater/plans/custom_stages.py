"""Train, score and explain models with user-supplied pipeline stages."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import CATEGORIES, FACTORS, FEATURES, KEY
from highwater.functions.ratings import fill_default_ratings
from highwater.functions.sql import number, numbers, with_columns
from highwater.ml.linear import MllibClassifier
from highwater.ml.transforms import (
    DomainFeatureTransformer,
    FeatureSelector,
    MedianImputer,
    OutlierCapper,
)
from highwater.ml.validation import cross_validate, summarise_scores
from highwater.operators import attribution
from highwater.operators.metrics import F1_MACRO
from highwater.plans.explanation import build_median_background
from highwater.runtime import run_concurrently
from highwater.sources.model_store import can_store, save_models
from highwater.sources.tables import read_labelled_surveys
from highwater.sources.workspace import Workspace

log = logging.getLogger(__name__)


def fit_with_user_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stages: Sequence[Estimator | Transformer] | None = None,
    new_features: Sequence[str] = (),
    classifier: Estimator | None = None,
    rule: str = F1_MACRO,
) -> DataFrame:
    """Cross-validate, fit and explain a pipeline with user-supplied stages, and save it if every stage is persistable.

    `stages` are any `pyspark.ml` stages; they run after imputation and outlier capping, and the
    `new_features` they add are candidates for feature selection. `classifier` is any probabilistic MLlib
    classifier, or an estimator that predicts `level` from `vector` and appends the three probability columns.
    `rule` is the scoring metric, given as any SQL expression over the columns of
    `metrics.aggregate_confusion_stats`. Every stage is refitted within each fold. By default, the factor
    categories are added as index features, and a Gaussian naive Bayes classifier is evaluated by macro F1.

    Returns each factor's importance in the final model, along with the `rule` score for every fold.
    """
    if stages is None:
        stages = [DomainFeatureTransformer(indices=CATEGORIES, product_pairs=())]
        new_features = list(CATEGORIES)
    selector = FeatureSelector("level", columns=[*FEATURES, *new_features])
    feature_stages = [
        MedianImputer(),
        OutlierCapper(),
        DomainFeatureTransformer(),
        *stages,
        selector,
    ]
    classifier = classifier or NaiveBayes(modelType="gaussian", weightCol="weight")
    estimator = (
        MllibClassifier("level", classifier)
        if classifier.hasParam("featuresCol")
        else classifier
    )
    surveys_df = read_labelled_surveys(spark, data_dir, KEY)
    fold_results, model, background = run_concurrently(
        spark,
        lambda: cross_validate(
            surveys_df,
            KEY,
            "level",
            Pipeline(stages=feature_stages),
            {"custom": estimator},
            rule,
        ),
        lambda: Pipeline(stages=[*feature_stages, estimator]).fit(surveys_df),
        lambda: build_median_background(surveys_df),
    )
    if can_store(model):
        save_models(Workspace(spark, out_dir), {"custom": model})
    else:
        log.warning(
            "The model is not stored, since one of its stages is neither a Stage nor has an MLlib writer"
        )

    profiles_df = with_columns(surveys_df.select(KEY, *FACTORS), fill_default_ratings())
    importance_df = attribution.feature_importance(
        attribution.shapley_values(profiles_df, KEY, model, background)
    )
    cv_mean, cv_std = map(number, summarise_scores(fold_results, "custom"))
    score_exprs = {
        "fold_scores": numbers(fold.scores["custom"] for fold in fold_results),
        "cv_mean": cv_mean,
        "cv_std": cv_std,
    }
    return with_columns(
        importance_df.filter("level = 'ALL'").select(
            "factor", "n", "mean_abs_phi", "rank"
        ),
        score_exprs,
    )
