"""Expressions for validating and imputing ratings and profiles. Null, NaN and infinite values count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from highwater.domain import DEFAULT_RATING, FACTORS, MAX_RATING, MIN_RATING
from highwater.functions.sql import case_when, number, text


def is_present(value: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs({value}) < double('inf'))"


def is_missing(value: str) -> str:
    return f"({is_present(value)} IS NOT TRUE)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_present(value)}, {value}, NULL)"


def filled(value: str, default: float | None = DEFAULT_RATING) -> str:
    """Replace a missing value with `default`."""
    return f"coalesce({finite_or_null(value)}, {number(default)})"


def clip(value: str, lower: float | None, upper: float | None) -> str:
    """Clip a non-missing value to the given bounds; None means unbounded."""
    lower_clipped = value if lower is None else f"greatest({value}, {number(lower)})"
    return (
        lower_clipped if upper is None else f"least({lower_clipped}, {number(upper)})"
    )


def fill_and_clip(value: str, lower: float | None, upper: float | None) -> str:
    """Replace a missing value with the default rating, then clip to the given bounds."""
    if lower is None and upper is None:
        return filled(value)
    return f"IF({is_present(value)}, {clip(value, lower, upper)}, {clip(number(DEFAULT_RATING), lower, upper)})"


def fill_default_ratings(factors: Sequence[str] = FACTORS) -> dict[str, str]:
    """Return an expression per factor that replaces missing values with the default rating."""
    return {factor: filled(factor) for factor in factors}


def is_out_of_range(value: str) -> str:
    """Check whether a rating is out of range. True for infinities; never true for null or NaN."""
    return (
        f"({value} < {number(MIN_RATING)} OR nanvl({value}, 0D) > {number(MAX_RATING)})"
    )


def first_out_of_range_factor(factors: Sequence[str] = FACTORS) -> str:
    """Return the name of the first out-of-range factor, or null if there is none."""
    return case_when((is_out_of_range(factor), text(factor)) for factor in factors)


def quarantine_reason_columns(factors: Sequence[str] = FACTORS) -> dict[str, str]:
    """Return the columns explaining why a profile is quarantined: the first out-of-range factor and its rating."""
    invalid_rating = case_when((is_out_of_range(factor), factor) for factor in factors)
    return {
        "bad_factor": first_out_of_range_factor(factors),
        "bad_value": invalid_rating,
    }


def all_in_range(factors: Sequence[str] = FACTORS) -> str:
    """Check that no factor in the profile is out of range."""
    lower = number(MIN_RATING)
    upper = number(MAX_RATING)
    nan_safe_exprs = (f"nanvl({factor}, {upper})" for factor in factors)
    return f"(least({lower}, {', '.join(factors)}) >= {lower} AND greatest({upper}, {', '.join(nan_safe_exprs)}) <= {upper})"
