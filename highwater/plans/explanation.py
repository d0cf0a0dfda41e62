"""Jobs that explain the current model's predictions with Shapley values."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import DEFAULT_RATING, FACTORS, KEY
from highwater.errors import HighwaterError
from highwater.functions.levels import top_level
from highwater.functions.ratings import fill_default_ratings, all_in_range
from highwater.functions.sql import alias_exprs, with_columns_no_inline
from highwater.ml.stage import with_probabilities
from highwater.operators import attribution
from highwater.operators.attribution import BackgroundSample
from highwater.operators.clustering import Centroid, fit_kmeans
from highwater.operators.quantiles import column_medians
from highwater.runtime import durable, create_small_df
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.registry import load_current_model
from highwater.sources.tables import read_table, read_valid_districts
from highwater.sources.workspace import Workspace

BACKGROUND_PATH = "explanation/background.json"
ATTRIBUTIONS_PATH = "explanation/attributions.parquet"
IMPORTANCE_PATH = "explanation/importance.csv"
NUM_TOP_DRIVERS = 5

# Permutations are evaluated per background sample, so a ten-sample background needs fewer per sample.
_CLUSTERED_STARTING_POINTS = 2
_DISTRICT_KEY = "district_id"
_ATTRIBUTION_COLUMNS = ("factor", "factor_value", "base_value", "probability", "phi")


def background_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the in-range surveys as ten weighted k-means centroids.

    Explanations use these as the background dataset instead of the full survey table. `centre` lists the
    ratings in factor order, and `weight` is the fraction of surveys assigned to the cluster.
    """
    centroids = _compute_survey_centroids(spark, data_dir)
    total = sum(centroid.members for centroid in centroids)
    rows = [
        (i, c.profile, c.members, total, c.members / total, c.squared_error)
        for i, c in enumerate(centroids)
    ]
    schema = "centre_id int, centre array<double>, members bigint, n_total bigint, weight double, squared_error double"
    return create_small_df(spark, rows, schema)


def shapley_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each district's Shapley values for all three risk levels, using the median survey as the baseline.

    For each level, `base_value` plus the sum of `phi` over the twenty factors equals the district's `probability`.
    """
    background = build_median_background(read_table(spark, data_dir, "surveys"))
    districts_df = _load_district_profiles(spark, data_dir)
    model = load_current_model(spark, data_dir, settings)
    attributions_df = attribution.explanations(
        districts_df, _DISTRICT_KEY, model, background
    )
    return attributions_df.select(_DISTRICT_KEY, "level", *_ATTRIBUTION_COLUMNS)


def high_risk_waterfall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build waterfall chart data for each High-risk district, using the median survey as the baseline.

    Steps are ordered from largest to smallest contribution, and `running_total` ends at the probability of High.
    """
    model = load_current_model(spark, data_dir, settings)
    background = build_median_background(read_table(spark, data_dir, "surveys"))
    scored_df = with_probabilities(model, _load_district_profiles(spark, data_dir))
    high_risk_df = with_columns_no_inline(scored_df, {"top": top_level()}).filter(
        "top = 'High'"
    )
    waterfall_df = attribution.waterfall(
        attribution.explanations(high_risk_df, _DISTRICT_KEY, model, background),
        _DISTRICT_KEY,
        "High",
    )
    return waterfall_df.select(
        _DISTRICT_KEY, *_ATTRIBUTION_COLUMNS, "step", "running_total"
    )


def global_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the factors by mean absolute Shapley value over all surveys, per level and overall.

    This shows what the model relies on in practice. Derived features are attributed to their input factors.
    """
    background = build_median_background(read_table(spark, data_dir, "surveys"))
    profiles_df = read_table(spark, data_dir, "surveys", KEY).selectExpr(
        KEY, *alias_exprs(fill_default_ratings())
    )
    model = load_current_model(spark, data_dir, settings)
    return attribution.feature_importance(
        attribution.shapley_values(profiles_df, KEY, model, background)
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top five factors for each district's most likely level, using ten centroids as the background.

    Also writes the background, all attributions and the mean absolute attribution per level and factor.
    """
    return publish_explanations(
        Workspace(spark, out_dir),
        data_dir,
        load_current_model(spark, data_dir, settings),
    )


def publish_explanations(
    workspace: Workspace, data_dir: str, model: Transformer
) -> DataFrame:
    """Write and return the outputs of `explain_predictions` for the given model."""
    spark = workspace.spark
    centroids = _compute_survey_centroids(spark, data_dir)
    if not centroids:
        raise HighwaterError("There are no in-range surveys to make a background of")
    total = sum(centroid.members for centroid in centroids)
    background = [
        BackgroundSample(centroid.profile, centroid.members / total)
        for centroid in centroids
    ]
    records = [
        {"weight": sample.weight, **dict(zip(FACTORS, sample.profile))}
        for sample in background
    ]
    workspace.write_document(BACKGROUND_PATH, records)
    districts_df = _load_district_profiles(spark, data_dir)
    attributions_df = durable(
        attribution.explanations(
            districts_df, _DISTRICT_KEY, model, background, _CLUSTERED_STARTING_POINTS
        )
    )
    workspace.write_all(
        {
            ATTRIBUTIONS_PATH: attributions_df.drop("position"),
            IMPORTANCE_PATH: attribution.feature_importance(attributions_df),
        }
    )
    return attribution.top_factors(
        attributions_df, _DISTRICT_KEY, NUM_TOP_DRIVERS
    ).selectExpr(
        _DISTRICT_KEY,
        "rank",
        "top_level",
        "probability",
        "base_value",
        "factor",
        "factor_value",
        "phi",
        "other_phi",
    )


def build_median_background(surveys_df: DataFrame) -> list[BackgroundSample]:
    """Build a single-sample background with every factor set to its median."""
    medians = column_medians(surveys_df, FACTORS).values()
    return [
        BackgroundSample(
            [DEFAULT_RATING if median is None else median for median in medians]
        )
    ]


def _load_district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_districts(spark, data_dir, _DISTRICT_KEY).selectExpr(
        _DISTRICT_KEY, *alias_exprs(fill_default_ratings())
    )


def _compute_survey_centroids(spark: SparkSession, data_dir: str) -> list[Centroid]:
    surveys_df = read_table(spark, data_dir, "surveys").filter(all_in_range())
    return fit_kmeans(
        surveys_df.selectExpr(KEY, *alias_exprs(fill_default_ratings())), KEY
    )
