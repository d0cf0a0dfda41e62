"""Exploratory data analysis jobs that compute summary statistics and chart data for the surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highwater.domain import (
    CATEGORIES,
    DERIVED_FEATURES,
    FACTORS,
    FEATURES,
    INDICES,
    KEY,
    LABEL,
    OTHER_CATEGORY,
)
from highwater.functions.sql import (
    alias_exprs,
    case_when,
    map_lookup,
    number,
    text,
    texts,
)
from highwater.ml.transforms import NUM_SELECTED_FEATURES, DomainFeatureTransformer
from highwater.operators import profiling
from highwater.operators.correlation import correlation_matrix
from highwater.operators.sampling import simple_random_sample
from highwater.operators.significance import rank_features
from highwater.plans.preparation import get_split_workspace
from highwater.runtime import map_concurrently
from highwater.sources.splits import materialize_subset
from highwater.sources.tables import read_labelled_surveys, read_table
from highwater.sources.workspace import Workspace

# Number of features per chart type, and the maximum number of points that keeps a scatter plot readable.
NUM_HISTOGRAM_FEATURES = 8
NUM_BOX_PLOT_FEATURES = 6
NUM_PAIR_PLOT_FEATURES = 4
PAIR_PLOT_SAMPLE_SIZE = 1200
NUM_TOP_FACTORS = 10


def explore_training_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write class counts and distributions for the top twelve training features, and return their correlations.

    Features are selected by ANOVA F-statistic across the risk levels. The test set is not used.
    """
    return explore(get_split_workspace(spark, data_dir, out_dir))


def explore(workspace: Workspace) -> DataFrame:
    """Run exploratory analysis on the saved training set. Fails if it does not exist."""
    train_df = DomainFeatureTransformer().transform(
        materialize_subset(workspace, "train")
    )
    ranked_df = rank_features(train_df, FEATURES, LABEL, NUM_SELECTED_FEATURES)
    f_statistics = dict(
        ranked_df.filter("selected").select("feature", "f_statistic").collect()
    )
    selected_features = [name for name in FEATURES if name in f_statistics]
    f_literals = {name: number(f_statistics[name]) for name in selected_features}
    pair_exprs = {"feature_a": "later", "feature_b": "earlier"}
    pair_exprs |= {
        "f_a": map_lookup(f_literals, "later"),
        "f_b": map_lookup(f_literals, "earlier"),
    }
    pair_plot_df = train_df.select(
        KEY, LABEL, *selected_features[:NUM_PAIR_PLOT_FEATURES]
    )
    chart_builders = {
        "correlations": lambda: correlation_matrix(
            train_df, selected_features
        ).selectExpr(*alias_exprs(pair_exprs), "n", "correlation"),
        "class_counts": lambda: profiling.class_balance(train_df, LABEL).select(
            "level", "n", "percent"
        ),
        "histograms": lambda: profiling.histograms(
            train_df, selected_features[:NUM_HISTOGRAM_FEATURES], LABEL
        ),
        "box_plots": lambda: profiling.box_plots(
            train_df, selected_features[:NUM_BOX_PLOT_FEATURES], LABEL
        ),
        "pair_plot": lambda: simple_random_sample(
            pair_plot_df, KEY, PAIR_PLOT_SAMPLE_SIZE
        ),
    }

    def publish_chart(name: str) -> DataFrame:
        return workspace.publish(f"exploration/{name}.csv", chart_builders[name]())

    correlations_df, *_ = map_concurrently(
        workspace.spark, publish_chart, chart_builders
    )
    return correlations_df


def factor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each factor over all surveys, labelled with the factor's category.

    Missing values are excluded. Out-of-range ratings are included, so data entry errors show up in the range.
    """
    category_cases = [
        (f"array_contains({texts(factors)}, factor)", text(name))
        for name, factors in CATEGORIES.items()
    ]
    stats_df = profiling.describe(read_table(spark, data_dir, "surveys"), FACTORS)
    return stats_df.selectExpr(
        "factor",
        f"{case_when(category_cases, text(OTHER_CATEGORY))} AS category",
        "* EXCEPT (factor)",
    )


def derived_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the fourteen derived features, showing how zero ratings skew the ratios."""
    features_df = DomainFeatureTransformer().transform(
        read_table(spark, data_dir, "surveys")
    )
    return profiling.describe(features_df, DERIVED_FEATURES).withColumnRenamed(
        "factor", "feature"
    )


def level_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 25-bin density histogram of every feature for each risk level.

    Bin ranges are computed per feature and level, and empty bins are included.
    """
    return profiling.histograms(
        _load_survey_features(spark, data_dir), FEATURES, "level"
    )


def level_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of every feature for each risk level.

    An outlier is a value more than 1.5 * IQR below the first quartile or above the third.
    """
    return profiling.box_plots(
        _load_survey_features(spark, data_dir), FEATURES, "level"
    )


def level_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed 200-point density curve of each index for each risk level.

    The area under each curve equals that level's fraction of the surveys, so all three can be plotted together.
    """
    return profiling.density_curves(
        _load_survey_features(spark, data_dir), list(INDICES), "level"
    )


def pair_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of labelled surveys that is small enough for a pair plot of the indices."""
    sample_df = simple_random_sample(
        read_labelled_surveys(spark, data_dir), KEY, PAIR_PLOT_SAMPLE_SIZE
    )
    return (
        DomainFeatureTransformer().transform(sample_df).select(KEY, "level", *INDICES)
    )


def top_factors_per_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated factors of every survey, with their ratings.

    Ties are broken by factor order, and missing ratings are excluded.
    """
    return profiling.top_values_per_row(
        read_table(spark, data_dir, "surveys", KEY), KEY, FACTORS, NUM_TOP_FACTORS
    )


def _load_survey_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return DomainFeatureTransformer().transform(
        read_labelled_surveys(spark, data_dir, KEY)
    )
