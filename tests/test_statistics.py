"""Tests for significance testing, collinearity, target leakage and the audit that combines them."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from highwater.domain import TARGET
from highwater.errors import LeakageError
from highwater.functions import tails
from highwater.operators import correlation, significance
from highwater.plans import audit
from highwater.runtime import create_small_df
from tests import samples
from tests.support import NAN, collect_by_key, to_sorted_pandas


def compute_vif(pdf: pd.DataFrame) -> dict[str, float]:
    rss_by_column = {
        name: np.linalg.lstsq(pdf.drop(columns=name), values)[1][0]
        for name, values in pdf.items()
    }
    return {
        name: np.square(pdf[name]).sum() / rss for name, rss in rss_by_column.items()
    }


def test_p_values_match_tabulated_critical_values(spark):
    five_percent_cases = [
        tails.f_p_value("4.102821", "2", "10"),
        tails.f_p_value("3.841459", "1", "1e12"),
        tails.chi_square_p_value("3.841459", "1"),
        tails.chi_square_p_value("9.487729", "4"),
        tails.correlation_p_value("0.6318969", "10"),
        F.expr(tails.kolmogorov_p_value("1.358099D")),
    ]
    edge_cases = [
        tails.correlation_p_value("1", "10"),
        tails.chi_square_p_value("1400", "2"),
        tails.f_p_value("NULL", "2", "9"),
    ]
    p_values = spark.range(1).select(*five_percent_cases, *edge_cases).first()
    assert p_values[:6] == pytest.approx([0.05] * 6, rel=1e-5)
    assert p_values[6:] == (0, 0, None)


def test_untestable_columns_are_annotated_and_ranked_last(spark):
    rows = [
        ("Low", 1.0, 3.0, None),
        ("Low", 2.0, 3.0, NAN),
        ("High", 5.0, 3.0, 1.0),
        ("High", 8.0, 3.0, 2.0),
    ]
    df = create_small_df(
        spark, rows, "level string, telling double, constant double, partial double"
    )
    columns = ["constant", "partial", "telling"]
    anova_results = collect_by_key(significance.anova(df, columns, "level"), "factor")
    chi2_results = collect_by_key(
        significance.chi_square(df, columns, "level", bins=2), "factor"
    )
    assert anova_results["telling"].f_statistic == pytest.approx(10)
    assert (
        chi2_results["telling"].chi2,
        chi2_results["telling"].p_value,
    ) == pytest.approx((1, math.erfc(0.5**0.5)))
    for results in (anova_results, chi2_results):
        assert [(results[name].rank, bool(results[name].note)) for name in columns] == [
            (2, True),
            (3, True),
            (1, False),
        ]


def test_correlation_is_numerically_stable_with_large_offset(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(2).normal(size=(500, 2)).cumsum(axis=1),
        columns=["a", "b"],
    )
    result = to_sorted_pandas(
        correlation.correlation_matrix(spark.createDataFrame(pdf + 1e9), ["a", "b"])
    )
    assert result.correlation.item() == pytest.approx(pdf.a.corr(pdf.b), abs=1e-6)


def test_vif_flags_perfect_collinearity_and_excludes_constant_columns(spark):
    df = spark.range(50).selectExpr(
        "id % 7 AS a", "2 * (id % 7) AS twice", "id % 3 - 1 AS free", "4 AS fixed"
    )
    results = collect_by_key(correlation.variance_inflation(df, df.columns), "factor")
    assert {name: row.concern for name, row in results.items()} == {
        "a": "SEVERE",
        "twice": "SEVERE",
        "free": "LOW",
    }
    assert results["a"].vif is None
    assert correlation.variance_inflation(df, ["a", "fixed"]).isEmpty()


def test_strict_leakage_check_reports_leaking_column(spark, tables):
    surveys = [
        row | {"watersheds": row[TARGET]} for row in samples.default_rows()["surveys"]
    ]
    with pytest.raises(LeakageError, match="watersheds"):
        audit.target_leakage_check(spark, tables(surveys=surveys), strict=True)
