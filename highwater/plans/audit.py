"""Jobs that run statistical tests on the flood risk factors, individually or as a combined audit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from highwater.domain import (
    DERIVED_FEATURES,
    DOMAIN_FEATURES,
    FACTORS,
    FEATURES,
    KEY,
    LABEL,
    SIGNIFICANCE_LEVEL,
    TARGET,
)
from highwater.functions.levels import encode_level
from highwater.functions.ratings import fill_default_ratings
from highwater.functions.sql import (
    aggregate,
    alias_exprs,
    number,
    over,
    text,
    with_columns,
)
from highwater.ml.transforms import DomainFeatureTransformer
from highwater.operators import correlation, significance, stress
from highwater.operators.splitting import Split
from highwater.plans.preparation import (
    compare_train_test_distributions,
    get_split_workspace,
)
from highwater.runtime import (
    durable,
    map_concurrently,
    materialize_report,
    create_small_df,
)
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.registry import load_current_model
from highwater.sources.splits import read_split
from highwater.sources.tables import read_labelled_surveys, read_table
from highwater.sources.workspace import Workspace

AUDIT_REPORT_PATH = "audit/report.json"
AUDIT_COUNTS_PATH = "audit/summary_counts.csv"

_VIF_BANDS = ("SEVERE", "MODERATE", "LOW")

# For each audit section, maps the summary columns to expressions over that section's full result.
_SUMMARY_COLUMNS = {
    "anova": {"item": "factor", "statistic": "f_statistic", "p_value": "p_value"},
    "chi2": {"item": "factor", "statistic": "chi2", "p_value": "p_value"},
    "pearson": {"item": "factor", "statistic": "correlation", "p_value": "p_value"},
    "vif": {"item": "factor", "statistic": "vif"},
    "ks_drift": {"item": "factor", "statistic": "ks_stat", "p_value": "p_value"},
    "ablation": {"item": "ablated", "statistic": "f1_drop"},
    "noise_stress": {"item": "string(noise_percent)", "noisy_f1": "f1_mean"},
}


def tertile_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each factor into tertiles and count the surveys per bin and risk level.

    Equal ratings always fall in the same bin, so a low-cardinality factor can have fewer than three bins.
    """
    return significance.quantile_contingency(
        read_labelled_surveys(spark, data_dir), FACTORS, "level"
    ).drop("position")


def anova_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA on each factor across the risk levels, and rank the factors by F-statistic.

    A factor that is constant or entirely missing within any level cannot be tested and gets a `note` instead.
    """
    return significance.anova(read_labelled_surveys(spark, data_dir), FACTORS, "level")


def chi_square_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each tertile-binned factor for independence from the risk level, and rank the factors.

    Unlike a comparison of means, this also detects non-monotonic effects.
    """
    return significance.chi_square(
        read_labelled_surveys(spark, data_dir), FACTORS, "level"
    )


def level_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each factor with the risk level encoded as 0, 1, 2, and test for significance.

    The sign indicates whether a higher rating is associated with higher or lower risk.
    """
    return correlation.correlation_tests(
        read_labelled_surveys(spark, data_dir), FACTORS, encode_level("level")
    )


def factor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and p-value for each pair of factors, using the surveys where both are present.

    Strongly correlated factors are redundant and make each other's coefficients unreliable.
    """
    matrix_df = correlation.correlation_matrix(
        read_table(spark, data_dir, "surveys"), FACTORS
    )
    return correlation.with_p_value(matrix_df).withColumnsRenamed(
        {"earlier": "factor_a", "later": "factor_b"}
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's variance inflation factor (VIF) over the surveys with no missing ratings.

    The regressions have no intercept, so even independent ratings near 5 reach a `vif` of about 5. `concern` is
    MODERATE above 5, and SEVERE above 10 or for a perfect fit.
    """
    return correlation.variance_inflation(
        read_table(spark, data_dir, "surveys"), FACTORS
    )


def derived_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VIF of each derived feature. The regressions include an intercept, so 1 means no collinearity."""
    features_df = DomainFeatureTransformer().transform(
        read_table(spark, data_dir, "surveys")
    )
    report_df = correlation.variance_inflation(
        features_df, DERIVED_FEATURES, centred=True
    )
    return report_df.withColumnRenamed("factor", "feature")


def target_leakage_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the raw and derived features for target leakage. If `strict`, raise an error listing any leaking features.

    A feature `leaks` if its absolute correlation with the target is at least 0.85. Training on it would
    greatly inflate the model's metrics.
    """
    features_df = DomainFeatureTransformer().transform(
        read_table(spark, data_dir, "surveys", KEY)
    )
    report_df = correlation.leakage_report(features_df, FEATURES, TARGET)
    if strict:
        report_df = materialize_report(report_df)
        correlation.require_no_leakage(report_df)
    return report_df


def statistical_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run all seven checks on the stored splits, write the results as one JSON report and as CSV, and return a summary.

    A row is `flagged` if its p-value is below 0.05 or its VIF is above 5.
    """
    workspace = get_split_workspace(spark, data_dir, out_dir, settings)
    return publish_audit(
        workspace, workspace, load_current_model(spark, data_dir, settings), settings
    )


def publish_audit(
    workspace: Workspace,
    split_workspace: Workspace,
    model: Transformer,
    settings: Settings,
) -> DataFrame:
    """Write and return the `statistical_audit` results for the given model and the split stored in `split_workspace`."""
    spark = workspace.spark
    split = read_split(split_workspace)
    sections = _build_audit_sections(
        replace(split, rows=durable(split.rows)), model, settings
    )

    def run_section(name: str) -> tuple[list[dict], DataFrame]:
        section_df = sections[name]()
        rows = sorted(section_df.collect(), key=lambda row: row[0])
        sorted_df = create_small_df(spark, rows, section_df.schema).coalesce(1)
        workspace.write(f"audit/{name}.csv", sorted_df)
        summary_exprs = (
            dict.fromkeys(["item", "statistic", "p_value", "noisy_f1"], number(None))
            | _SUMMARY_COLUMNS[name]
        )
        return [row.asDict() for row in rows], sorted_df.selectExpr(
            f"{text(name)} AS section", *alias_exprs(summary_exprs)
        )

    section_records, summary_dfs = zip(*map_concurrently(spark, run_section, sections))
    workspace.write_document(AUDIT_REPORT_PATH, dict(zip(sections, section_records)))
    is_high_vif = (
        f"section = 'vif' AND statistic > {correlation.MODERATE_VIF_THRESHOLD}"
    )
    is_flagged = f"(p_value < {number(SIGNIFICANCE_LEVEL)} OR {is_high_vif}) IS TRUE"
    summary_df = with_columns(
        reduce(DataFrame.union, summary_dfs), {"flagged": is_flagged}
    )
    agg_exprs = {
        "items": "count(*)",
        "flagged": "count_if(flagged)",
        "largest_statistic": "max(abs(statistic))",
    }
    vif_band_counts = Counter(
        record["concern"] for record in section_records[list(sections).index("vif")]
    )
    agg_exprs |= {
        f"vif_{band.lower()}": f"IF(section = 'vif', {vif_band_counts[band]}, NULL)"
        for band in _VIF_BANDS
    }
    workspace.write(
        AUDIT_COUNTS_PATH, aggregate(summary_df.coalesce(1), ["section"], agg_exprs)
    )
    return summary_df.selectExpr(
        "*", f"sum(int(flagged)) {over(['section'])} AS section_flagged"
    )


def _build_audit_sections(
    split: Split, model: Transformer, settings: Settings
) -> dict[str, Callable[[], DataFrame]]:
    train_df = split.train
    test_df = with_columns(split.test, fill_default_ratings())

    def run_ablation() -> DataFrame:
        medians = stress.compute_preprocessed_medians(train_df, model, DOMAIN_FEATURES)
        return stress.ablation(test_df, LABEL, model, medians, settings.ablation_metric)

    return {
        "anova": lambda: significance.anova(train_df, FACTORS, LABEL),
        "chi2": lambda: significance.chi_square(train_df, FACTORS, LABEL),
        "pearson": lambda: correlation.correlation_tests(
            train_df, FACTORS, encode_level(LABEL)
        ),
        "vif": lambda: correlation.variance_inflation(train_df, FACTORS),
        "ks_drift": lambda: compare_train_test_distributions(split),
        "ablation": run_ablation,
        "noise_stress": lambda: stress.noise_stress(
            test_df, KEY, LABEL, model, settings.noise_percents, seed=settings.seed
        ),
    }
