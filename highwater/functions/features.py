"""Expressions for the index, interaction and stress features derived from a profile."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from highwater.domain import (
    DIVISION_EPSILON,
    INDICES,
    STRESS_FEATURES,
    INTERACTION_PAIRS,
)
from highwater.functions.sql import number, sum_exprs


def mean_ignoring_nulls(values: Sequence[str]) -> str:
    """Return the mean of the non-null values, or null if all are null."""
    non_null_count = sum_exprs(f"IF({value} IS NULL, 0D, 1D)" for value in values)
    return f"try_divide({sum_exprs(f'coalesce({value}, 0D)' for value in values)}, {non_null_count})"


def derived_features(
    factors: Mapping[str, str],
    indices: Mapping[str, Sequence[str]] = INDICES,
    interaction_pairs: Sequence[Sequence[str]] = INTERACTION_PAIRS,
    complete: bool = False,
) -> dict[str, str]:
    """Build derived features from `factors`, which maps each name to an expression that is null where missing.

    Each index is the mean of its available members. Features whose inputs are absent are skipped.
    Set `complete` to omit null handling when the factors are known to have no missing values.
    """
    features = {}
    for name, members in indices.items():
        if inputs := [factors[member] for member in members if member in factors]:
            features[name] = (
                f"({sum_exprs(inputs)} / {len(inputs)}D)"
                if complete
                else mean_ignoring_nulls(inputs)
            )
    for name, (left, operator, right) in _pairwise_feature_specs(
        interaction_pairs
    ).items():
        if left in factors and right in factors:
            features[name] = _binary_op_expr(factors[left], operator, factors[right])
    return features


def all_features(factors: Mapping[str, str], complete: bool = False) -> dict[str, str]:
    """Return the factors followed by all derived features."""
    return dict(factors) | derived_features(factors, complete=complete)


def compute_feature_arrays(
    factors: Mapping[str, np.ndarray],
    indices: Mapping[str, Sequence[str]] = INDICES,
    interaction_pairs: Sequence[Sequence[str]] = INTERACTION_PAIRS,
) -> dict[str, np.ndarray]:
    """Return the factors and their `derived_features` as NumPy arrays inside a task. Assumes no missing values."""
    features = {}
    for name, members in indices.items():
        if inputs := [factors[member] for member in members if member in factors]:
            features[name] = sum(inputs) / len(inputs)
    for name, (left, operator, right) in _pairwise_feature_specs(
        interaction_pairs
    ).items():
        if left in factors and right in factors:
            lhs, rhs = factors[left], factors[right]
            features[name] = (
                lhs * rhs if operator == "*" else lhs / (rhs + DIVISION_EPSILON)
            )
    return dict(factors) | features


def _pairwise_feature_specs(
    interaction_pairs: Sequence[Sequence[str]],
) -> dict[str, tuple[str, str, str]]:
    return {
        f"{left}_x_{right}": (left, "*", right) for left, right in interaction_pairs
    } | STRESS_FEATURES


def _binary_op_expr(left: str, operator: str, right: str) -> str:
    if operator == "*":
        return f"({left} * {right})"
    return f"try_divide({left}, {right} + {number(DIVISION_EPSILON)})"
