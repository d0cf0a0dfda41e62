"""Classification metrics for scored rows, grouped by arbitrary keys.

A scored DataFrame has a label column and three class probabilities. `aggregate_confusion_stats`
computes each group's confusion matrix in one aggregation, and metrics are SQL expressions on that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.domain import RISK_LEVELS, PROBABILITY_COLUMNS
from highwater.functions.levels import (
    MAX_PROBABILITY_EXPR,
    encode_level,
    probability_bucket,
    top_level,
)
from highwater.functions.sql import (
    aggregate,
    alias_exprs,
    number,
    over,
    round_half_up,
    text,
    sum_exprs,
    explode_variants,
)
from highwater.operators.ordering import with_running_totals
from highwater.operators.reshape import melt_all, column_name_at
from highwater.runtime import create_small_df

# Cost of a false negative for High, relative to a false positive.
FALSE_NEGATIVE_COST = 5

# Candidate decision thresholds for the probability of High, and the fallback threshold, in percent.
THRESHOLD_PERCENTS = range(10, 90, 5)
FALLBACK_THRESHOLD_PERCENT = 50

# Candidate confidence floors, in percent. The highest class probability is always at least 1/3.
CONFIDENCE_FLOOR_PERCENTS = range(30, 100, 5)


def cell(actual: str, predicted: str) -> str:
    """Return the column name of the confusion matrix cell for an actual and a predicted level."""
    return f"{actual}_as_{predicted}".lower()


def support(level: str) -> str:
    return sum_exprs(cell(level, predicted) for predicted in RISK_LEVELS)


def predicted_count(level: str) -> str:
    return sum_exprs(cell(actual, level) for actual in RISK_LEVELS)


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def f1(level: str) -> str:
    return ratio_or_zero(
        f"2 * {cell(level, level)}", f"{support(level)} + {predicted_count(level)}"
    )


ACCURACY = f"try_divide({sum_exprs(cell(level, level) for level in RISK_LEVELS)}, n)"
F1_WEIGHTED = f"try_divide({sum_exprs(f'{support(level)} * {f1(level)}' for level in RISK_LEVELS)}, n)"
_NUM_OBSERVED_LEVELS = sum_exprs(
    f"int({support(level)} + {predicted_count(level)} > 0)" for level in RISK_LEVELS
)
F1_MACRO = f"try_divide({sum_exprs(map(f1, RISK_LEVELS))}, {_NUM_OBSERVED_LEVELS})"
BRIER_SUM = sum_exprs(f"brier_{level.lower()}" for level in RISK_LEVELS)
BRIER_MEAN = f"({BRIER_SUM} / {len(RISK_LEVELS)})"


def aggregate_confusion_stats(
    scored_df: DataFrame,
    label_col: str,
    keys: Sequence[str] = (),
    also: dict[str, str] | None = None,
) -> DataFrame:
    """Compute `n`, the nine confusion counts, per-level Brier scores and any aggregates in `also` for each group.

    Unlabelled rows contribute only to the aggregates in `also`.
    """
    encoded_df = scored_df.selectExpr(
        "*",
        f"{encode_level(label_col)} AS _actual",
        f"{encode_level(top_level())} AS _predicted",
    )
    agg_exprs = {"n": "count(_actual)"}
    for actual_code, (level, probability_col) in enumerate(
        zip(RISK_LEVELS, PROBABILITY_COLUMNS)
    ):
        agg_exprs[f"brier_{level.lower()}"] = (
            f"avg(pow({probability_col} - int(_actual = {actual_code}), 2))"
        )
        for predicted_code, predicted_level in enumerate(RISK_LEVELS):
            agg_exprs[cell(level, predicted_level)] = (
                f"count(IF(_actual = {actual_code} AND _predicted = {predicted_code}, 1, NULL))"
            )
    return aggregate(encoded_df, keys, agg_exprs | (also or {}))


def aggregate_confusion_stats_by_key(
    scored_df: DataFrame, label_col: str, key: str, key_values: Sequence[str]
) -> DataFrame:
    """Compute confusion stats per `key`, including any of `key_values` that have no rows."""
    placeholder_df = create_small_df(
        scored_df.sparkSession, zip(key_values), f"{key} string"
    )
    return aggregate_confusion_stats(
        scored_df.unionByName(placeholder_df, allowMissingColumns=True),
        label_col,
        [key],
    )


def compute_accuracy_and_f1(
    scored_df: DataFrame, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, accuracy and support-weighted F1 per group."""
    return aggregate_confusion_stats(scored_df, label_col, keys).selectExpr(
        *keys, "n", f"{ACCURACY} AS accuracy", f"{F1_WEIGHTED} AS f1_weighted"
    )


def measure(
    scored_df: DataFrame, label_col: str, metric_expr: str = F1_WEIGHTED
) -> float | None:
    """Compute one metric over all rows. `metric_expr` is any expression on the output of `aggregate_confusion_stats`."""
    return (
        aggregate_confusion_stats(scored_df, label_col)
        .selectExpr(f"double({metric_expr})")
        .collect()[0][0]
    )


def unpivot_confusion_counts(
    stats_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each confusion matrix into nine rows, including zero counts."""
    cells = (
        {"actual": text(a), "predicted": text(b), "_count": cell(a, b)}
        for a in RISK_LEVELS
        for b in RISK_LEVELS
    )
    return explode_variants(stats_df, cells).selectExpr(
        *keys, "actual", "predicted", "_count AS n"
    )


def classification_report(stats_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one-vs-rest metrics, with one row per group and risk level."""
    level_metrics = [
        {
            "level": text(level),
            "support": support(level),
            "predicted": predicted_count(level),
            "precision": ratio_or_zero(cell(level, level), predicted_count(level)),
            "recall": ratio_or_zero(cell(level, level), support(level)),
            "f1": f1(level),
            "brier": f"brier_{level.lower()}",
        }
        for level in RISK_LEVELS
    ]
    return explode_variants(stats_df, level_metrics).select(*keys, *level_metrics[0])


def miss_cost(
    stats_df: DataFrame,
    keys: Sequence[str] = (),
    false_negative_cost: int = FALSE_NEGATIVE_COST,
) -> DataFrame:
    """Compute the misclassification cost for High, both raw and normalised by the cost of never predicting High."""
    true_positives = cell("High", "High")
    count_exprs = {
        "high_support": support("High"),
        "missed": f"{support('High')} - {true_positives}",
        "false_alarms": f"{predicted_count('High')} - {true_positives}",
    }
    cost_df = stats_df.selectExpr(*keys, *alias_exprs(count_exprs)).selectExpr(
        "*", f"{false_negative_cost} * missed + false_alarms AS cost"
    )
    return cost_df.selectExpr(
        "*",
        f"try_divide(cost, {false_negative_cost} * high_support) AS normalised_cost",
    )


def compute_roc_auc(
    scored_df: DataFrame, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact one-vs-rest `auc` per group and level, counting tied probabilities as half.

    AUC is the fraction of positive-negative pairs in which the positive has the higher score.
    Scores are split into a bounded number of narrow buckets. Pairs within a bucket are counted
    in that bucket's partition, and pairs across buckets need only the bucket totals.
    """
    curve_keys = [*keys, "position"]
    counts_df = _count_by_score(
        scored_df, label_col, keys, PROBABILITY_COLUMNS
    ).selectExpr("*", f"{probability_bucket('value')} AS band")

    def count_concordant_pairs(
        df: DataFrame, group_keys: list[str], order_by: str
    ) -> DataFrame:
        cumulative_df = df.selectExpr(
            "*", f"sum(negatives) {over(group_keys, order_by)} - negatives AS beaten"
        )
        agg_exprs = {
            "wins": "sum(wins + double(positives) * beaten)",
            "positives": "sum(positives)",
            "negatives": "sum(negatives)",
        }
        return aggregate(cumulative_df, group_keys, agg_exprs)

    buckets_df = count_concordant_pairs(
        counts_df.selectExpr("*", "double(positives) * negatives / 2 AS wins"),
        ["band", *curve_keys],
        "value",
    )
    auc_expr = "try_divide(wins, double(positives) * negatives)"
    return count_concordant_pairs(buckets_df, curve_keys, "band").selectExpr(
        *keys, f"{column_name_at(RISK_LEVELS)} AS level", f"{auc_expr} AS auc"
    )


def roc_points(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return each level's ROC curve and AUC, with one point per distinct probability in parts per million."""
    ppm_exprs = [
        round_half_up(f"{probability_col} * 1e6D", 0)
        for probability_col in PROBABILITY_COLUMNS
    ]
    counts_df = _count_by_score(scored_df, label_col, [], ppm_exprs)
    cumulative_df = with_running_totals(
        counts_df, ["position"], [F.desc("value")], ["positives", "negatives"]
    )
    trapezoid_area = "try_divide(negatives * (running_positives - positives / 2), double(total_positives) * total_negatives)"
    auc_df = aggregate(cumulative_df, ["position"], {"auc": f"sum({trapezoid_area})"})
    return cumulative_df.join(F.broadcast(auc_df), "position").selectExpr(
        f"{column_name_at(RISK_LEVELS)} AS level",
        "int(value) AS score_ppm",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
        "auc",
    )


def build_leaderboard(stats_df: DataFrame, auc_df: DataFrame, key: str) -> DataFrame:
    """Return summary metrics for each model, ranked by weighted F1 rounded to four decimals."""
    macro_auc_df = aggregate(
        auc_df,
        [key],
        {"roc_auc": f"IF(count(auc) = {len(RISK_LEVELS)}, avg(auc), NULL)"},
    )
    metric_exprs = {
        "accuracy": ACCURACY,
        "f1_weighted": F1_WEIGHTED,
        "f1_macro": F1_MACRO,
        "roc_auc": "roc_auc",
        "brier": BRIER_SUM,
    }
    metrics_df = stats_df.join(macro_auc_df, key, "left").selectExpr(
        key, "n", *alias_exprs(metric_exprs)
    )
    return metrics_df.selectExpr(
        "*", f"row_number() {over(order=f'round(f1_weighted, 4) DESC, {key}')} AS rank"
    )


def threshold_sweep(
    scored_df: DataFrame, label_col: str, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute precision, recall and F1 for High at each threshold, marking the lowest threshold with the best F1."""
    metric_exprs = {
        "precision": ratio_or_zero("hits", "passed"),
        "recall": ratio_or_zero("hits", "all_hits"),
        "f1": ratio_or_zero("2 * hits", "passed + all_hits"),
    }
    counts_df = _count_at_thresholds(
        scored_df, "p_high", f"{label_col} = 'High'", percents
    )
    metrics_df = counts_df.selectExpr(
        "percent AS threshold_percent",
        "passed AS flagged",
        "hits",
        *alias_exprs(metric_exprs),
    )
    order_by = f"f1 DESC, (f1 = 0 AND threshold_percent = {FALLBACK_THRESHOLD_PERCENT}) DESC, threshold_percent"
    return metrics_df.selectExpr(
        "*", f"row_number() {over(order=order_by)} = 1 AS is_best"
    )


def floor_sweep(
    scored_df: DataFrame,
    label_col: str,
    percents: Sequence[int] = CONFIDENCE_FLOOR_PERCENTS,
) -> DataFrame:
    """Return the count (`answered`), coverage and accuracy of the predictions that meet each confidence floor."""
    return _count_at_thresholds(
        scored_df, MAX_PROBABILITY_EXPR, f"{label_col} = {top_level()}", percents
    ).selectExpr(
        "percent AS floor_percent",
        "passed AS answered",
        "try_divide(passed, n) AS coverage",
        "try_divide(hits, passed) AS accuracy",
    )


def _count_at_thresholds(
    scored_df: DataFrame, score_expr: str, hit_condition: str, percents: Sequence[int]
) -> DataFrame:
    """Count the rows at or above each threshold (`passed`) and their `hits`, with overall totals `n` and `all_hits`."""
    num_thresholds_met = sum_exprs(
        f"int({score_expr} >= {number(percent / 100)})" for percent in percents
    )
    counts_df = (
        scored_df.selectExpr(
            f"{num_thresholds_met} AS reached", f"{hit_condition} AS is_hit"
        )
        .groupBy("reached", "is_hit")
        .count()
    )
    conditions, variants = {"n": "true", "all_hits": "is_hit"}, []
    for i, percent in enumerate(sorted(percents)):
        conditions |= {
            f"passed_{i}": f"reached > {i}",
            f"hits_{i}": f"reached > {i} AND is_hit",
        }
        variants.append(
            {"percent": percent, "passed": f"passed_{i}", "hits": f"hits_{i}"}
        )
    agg_exprs = {
        name: f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"
        for name, condition in conditions.items()
    }
    return explode_variants(aggregate(counts_df, [], agg_exprs), variants)


def _count_by_score(
    scored_df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    score_exprs: Sequence[str],
) -> DataFrame:
    """Count one-vs-rest positives and negatives per group, level and distinct score."""
    encoded_df = scored_df.selectExpr(
        *keys, *PROBABILITY_COLUMNS, f"{encode_level(label_col)} AS _actual"
    )
    agg_exprs = {
        "positives": "count_if(_actual = position)",
        "negatives": "count_if(_actual != position)",
    }
    return aggregate(
        melt_all(encoded_df, score_exprs, [*keys, "_actual"]),
        [*keys, "position", "value"],
        agg_exprs,
    )
