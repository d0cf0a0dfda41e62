"""Expressions that map target values to risk levels and class probabilities to predictions."""

from __future__ import annotations

from collections.abc import Sequence

from highwater.domain import (
    CONFIDENCE_THRESHOLD,
    RISK_LEVEL_THRESHOLDS,
    RISK_LEVELS,
    PROBABILITY_COLUMNS,
    TARGET,
    UNCERTAIN,
)
from highwater.functions.ratings import is_missing
from highwater.functions.sql import case_when, number, round_half_up, text, sum_exprs

MAX_PROBABILITY_EXPR = f"greatest({', '.join(PROBABILITY_COLUMNS)})"

# Risk score weight of each class probability, and the exclusive upper bounds of the lower bands.
RISK_SCORE_WEIGHTS = {"p_high": 100, "p_medium": 50, "p_low": 10}
RISK_BAND_THRESHOLDS = {"LOW": 33.3, "MEDIUM": 66.6}


def to_risk_level(
    target: str = TARGET, cuts: Sequence[float | None] = RISK_LEVEL_THRESHOLDS
) -> str:
    """Bin a target value into a risk level, using `cuts` as inclusive upper bounds."""
    level_cases = [
        (f"{target} <= {number(cut)}", text(level))
        for cut, level in zip(cuts, RISK_LEVELS)
    ]
    return case_when(
        [(is_missing(target), "NULL"), *level_cases], text(RISK_LEVELS[-1])
    )


def encode_level(level: str, levels: Sequence[str] = RISK_LEVELS) -> str:
    """Encode a level as a zero-based ordinal."""
    return case_when(
        (f"{level} = {text(name)}", str(code)) for code, name in enumerate(levels)
    )


def top_level(scores: Sequence[str] = PROBABILITY_COLUMNS) -> str:
    """Return the level with the highest score, breaking ties alphabetically."""
    low, medium, high = scores
    cases = [
        (f"{high} >= {low} AND {high} >= {medium}", "'High'"),
        (f"{low} >= {medium}", "'Low'"),
    ]
    return case_when(cases, "'Medium'")


def served_class(min_confidence: float = CONFIDENCE_THRESHOLD) -> str:
    """Return the most probable level, or `UNCERTAIN` if its probability is below `min_confidence`."""
    return f"IF({MAX_PROBABILITY_EXPR} < {number(min_confidence)}, {text(UNCERTAIN)}, {top_level()})"


def decision(min_confidence: float = CONFIDENCE_THRESHOLD) -> str:
    return f"IF({MAX_PROBABILITY_EXPR} < {number(min_confidence)}, {text(UNCERTAIN)}, 'PREDICTED')"


def probability_bucket(probability: str) -> str:
    """Assign one of about 160,000 ordered buckets, evenly spaced in log-odds to separate near-certain scores."""
    return f"floor(200 * (ln(greatest({probability}, 1e-320D)) - ln(greatest(1 - {probability}, 1e-17D))))"


def display_probability(probability: str) -> str:
    """Round a probability for display."""
    return round_half_up(probability, 4)


def answer(min_confidence: float = CONFIDENCE_THRESHOLD) -> dict[str, str]:
    """Return the prediction columns: served class, confidence in percent and the three class probabilities."""
    prediction = {
        "served_class": served_class(min_confidence),
        "confidence": round_half_up(f"100 * {MAX_PROBABILITY_EXPR}", 2),
    }
    return prediction | {
        probability: display_probability(probability)
        for probability in PROBABILITY_COLUMNS
    }


def risk_score() -> str:
    """Compute the 0-100 risk score from the rounded display probabilities."""
    return round_half_up(
        sum_exprs(
            f"{weight} * {display_probability(name)}"
            for name, weight in RISK_SCORE_WEIGHTS.items()
        ),
        3,
    )


def risk_band(score: str) -> str:
    return case_when(
        (
            (f"{score} < {number(upper_bound)}", text(band))
            for band, upper_bound in RISK_BAND_THRESHOLDS.items()
        ),
        "'HIGH'",
    )
