"""Jobs that fit feature transformers on the surveys and apply them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from highwater.domain import FACTORS, FEATURES, INDICES, KEY, LABEL, INTERACTION_PAIRS
from highwater.functions.ratings import is_missing
from highwater.functions.sql import names_where, texts, sum_exprs, with_columns
from highwater.ml.stage import VECTOR_COLUMN
from highwater.ml.transforms import (
    DomainFeatureTransformer,
    MedianImputerModel,
    MedianImputer,
    OutlierCapper,
    build_feature_pipeline,
)
from highwater.operators.significance import rank_features
from highwater.plans.preparation import materialize_survey_split
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.model_store import save_models
from highwater.sources.tables import (
    read_labelled_surveys,
    read_table,
    requests,
    get_table_path,
)
from highwater.sources.workspace import Workspace

CAPS_PATH = "parameters/caps.json"
MEDIANS_PATH = "parameters/medians.json"


def cap_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip each request's factors to the surveys' 1st and 99th percentiles, counting clipped values in `capped`.

    This prevents data entry errors from dominating a score. The bounds are saved for reuse on new data.
    """
    capper_model = OutlierCapper().fit(read_table(spark, data_dir, "surveys"))
    Workspace(spark, out_dir).write_document(CAPS_PATH, capper_model.bounds)
    capped_count_expr = sum_exprs(
        f"int(({capper_model.expression(factor)} != {factor}) IS TRUE)"
        for factor in FACTORS
    )
    requests_df = with_columns(requests(spark, data_dir), {"capped": capped_count_expr})
    return capper_model.transform(requests_df).selectExpr(
        "request_id", *FACTORS, "capped"
    )


def impute_medians(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute each request's missing factors with the saved survey medians, listing those factors in `imputed`.

    The medians are computed from the surveys only, so live traffic cannot shift them.
    """
    workspace = Workspace(spark, out_dir)
    workspace.write_document(
        MEDIANS_PATH, MedianImputer().fit(read_table(spark, data_dir, "surveys")).values
    )
    missing_factors_expr = names_where(
        {factor: is_missing(factor) for factor in FACTORS}
    )
    requests_df = with_columns(
        requests(spark, data_dir), {"imputed": missing_factors_expr}
    )
    return (
        MedianImputerModel(workspace.read_document(MEDIANS_PATH))
        .transform(requests_df)
        .selectExpr("request_id", *FACTORS, "imputed")
    )


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    indices: Mapping[str, Sequence[str]] = INDICES,
    product_pairs: Sequence[Sequence[str]] = INTERACTION_PAIRS,
) -> DataFrame:
    """Derive the fourteen index, interaction and pressure features from each survey's raw factors.

    No imputation or capping is applied. The surveys are read without enforcing a schema, and a
    feature is skipped if its input columns are missing.
    """
    surveys_df = spark.read.parquet(get_table_path(data_dir, "surveys"))
    features_df = DomainFeatureTransformer(indices, product_pairs).transform(surveys_df)
    return features_df.drop(*(set(surveys_df.columns) - {KEY}))


def select_top_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all features of the imputed and capped surveys by ANOVA F-statistic, and select the top twelve.

    `centre` and `spread` are the mean and population standard deviation that scaling would use.
    """
    surveys_df = read_labelled_surveys(spark, data_dir, KEY)
    for estimator in (MedianImputer(), OutlierCapper()):
        surveys_df = estimator.fit(surveys_df).transform(surveys_df)
    return rank_features(
        DomainFeatureTransformer().transform(surveys_df),
        FEATURES,
        "level",
        settings.kept_features,
    )


def model_input_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the feature pipeline on the training set, save it, and return each row's twelve-element feature vector.

    The pipeline caps the factors, derives the other features, standardises them and selects those with the highest
    F-statistic.
    """
    split = materialize_survey_split(spark, data_dir, settings)
    pipeline_model = build_feature_pipeline(LABEL, settings.kept_features).fit(
        split.train
    )
    save_models(Workspace(spark, out_dir), {"transforms": pipeline_model})
    feature_names_expr = f"{texts(pipeline_model.stages[-1].selected)} AS features"
    return pipeline_model.transform(split.rows).selectExpr(
        KEY, "split", LABEL, feature_names_expr, VECTOR_COLUMN
    )
