"""Cross-validation that refits every transform without the held-out fold."""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from highwater.domain import SEED
from highwater.ml.stage import VECTOR_COLUMN
from highwater.ml.trees import TreeEnsembleModel
from highwater.operators.metrics import F1_WEIGHTED, measure
from highwater.operators.sampling import NUM_FOLDS, with_folds
from highwater.runtime import ScratchStorage, map_concurrently


@dataclass(frozen=True)
class FoldResult:
    """The transforms fitted with one fold held out, and each classifier's score on that fold.

    `ensembles` retains only the tree models: they are expensive to fit and no longer depend on their training data.
    """

    fold: int
    n_train: int
    n_valid: int
    transforms: PipelineModel
    scores: dict[str, float | None]
    ensembles: dict[str, TreeEnsembleModel]


def cross_validate(
    df: DataFrame,
    key: str,
    label: str,
    transforms: Pipeline,
    classifiers: Mapping[str, Estimator],
    rule: str = F1_WEIGHTED,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> list[FoldResult]:
    """Score classifiers on the same stratified folds. `transforms` is fitted once per fold and shared between them.

    `transforms` must output the `vector` column; `rule` is a metric expression over `metrics.aggregate_confusion_stats`.
    """
    spark = df.sparkSession

    def run_fold(fold: int) -> FoldResult:
        feature_model = transforms.fit(folds_df.filter(f"fold != {fold}"))
        vectors_df = scratch.keep(
            feature_model.transform(folds_df).selectExpr(
                key, label, VECTOR_COLUMN, f"fold = {fold} AS held_out"
            )
        )
        train = vectors_df.filter("NOT held_out")
        valid = vectors_df.filter("held_out")
        results = map_concurrently(
            spark,
            partial(_fit_and_score, train, valid, label, rule),
            classifiers.values(),
        )
        scratch.release(vectors_df)
        n_valid = fold_sizes.get(fold, 0)
        scores = {name: score for name, (_, score) in zip(classifiers, results)}
        ensembles = {
            name: model
            for name, (model, _) in zip(classifiers, results)
            if isinstance(model, TreeEnsembleModel)
        }
        return FoldResult(
            fold,
            sum(fold_sizes.values()) - n_valid,
            n_valid,
            feature_model,
            scores,
            ensembles,
        )

    with ScratchStorage() as scratch:
        folds_df = scratch.keep(with_folds(df, key, label, num_folds, f"fold{seed}"))
        fold_sizes = dict(folds_df.groupBy("fold").count().collect())
        return map_concurrently(spark, run_fold, range(num_folds))


def summarise_scores(
    results: Sequence[FoldResult], classifier_name: str
) -> tuple[float, float]:
    """Return the mean and population standard deviation of a classifier's scores, skipping empty folds."""
    scores = [
        result.scores[classifier_name]
        for result in results
        if result.scores[classifier_name] is not None
    ]
    return statistics.fmean(scores), statistics.pstdev(scores)


def _fit_and_score(
    train: DataFrame, valid: DataFrame, label: str, rule: str, classifier: Estimator
) -> tuple[Transformer, float | None]:
    model = classifier.fit(train)
    return model, measure(model.transform(valid), label, rule)
