"""Base classes for pipeline stages configured through plain dataclass fields."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame

from highwater.domain import FACTORS, PROBABILITY_COLUMNS
from highwater.functions.sql import (
    alias_exprs,
    quoted,
    sum_exprs,
    with_columns,
    with_columns_no_inline,
)

# The feature vector column (a numeric array) that feature stages pass to classifiers.
VECTOR_COLUMN = "vector"

ArrayFunction = Callable[[np.ndarray], np.ndarray]


class Stage(Transformer):
    """A transformer that is fully defined by its fields and can be serialised from them."""

    known: dict[str, type[Stage]] = {}

    def __init_subclass__(cls, **kwargs):
        super().__init_subclass__(**kwargs)
        Stage.known[cls.__name__] = cls

    def __post_init__(self):
        super().__init__()

    def on_arrays(self) -> ArrayFunction | None:
        """Return this stage as a NumPy function for use in a task, or None if unsupported; see `to_array_function`."""
        return None

    def on_features(
        self, feature_names: Sequence[str]
    ) -> tuple[ArrayFunction | None, Sequence[str]]:
        """Like `on_arrays` for a matrix of the named features, but also return the output feature names."""
        return self.on_arrays(), feature_names


class Learner(Estimator):
    """An estimator configured through its fields."""

    def __post_init__(self):
        super().__init__()


def to_array_function(model: Transformer) -> ArrayFunction | None:
    """Convert a model to a NumPy function, or return None if any stage does not support it.

    Input and output matrices have one column per sample. A full model takes profiles with no missing
    values, in factor order, and returns probabilities in risk level order.
    """
    steps, feature_names = [], FACTORS
    for stage in _flatten_stages(model):
        step, feature_names = (
            stage.on_features(feature_names)
            if isinstance(stage, Stage)
            else (None, feature_names)
        )
        steps.append(step)
    return (
        (lambda matrix: reduce(lambda acc, step: step(acc), steps, matrix))
        if all(steps)
        else None
    )


def _flatten_stages(model: Transformer) -> list[Transformer]:
    if isinstance(model, PipelineModel):
        return [
            substage for stage in model.stages for substage in _flatten_stages(stage)
        ]
    return [model]


def with_softmax(
    df: DataFrame, score_exprs: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    """Append the three softmax probabilities given one score per risk level, dropping the helper columns in `drop`."""
    score_cols = [f"_score_{i}" for i in range(len(score_exprs))]
    exp_scores = {
        f"{name}_odds": f"exp({name} - greatest({', '.join(score_cols)}))"
        for name in score_cols
    }
    prob_exprs = {
        prob_col: f"{exp_col} / {sum_exprs(exp_scores)}"
        for prob_col, exp_col in zip(PROBABILITY_COLUMNS, exp_scores)
    }
    scored_df = with_columns(df, dict(zip(score_cols, score_exprs)), drop)
    return with_columns(
        with_columns_no_inline(scored_df, exp_scores),
        prob_exprs,
        drop=[*score_cols, *exp_scores],
    )


def with_probabilities(
    model: Transformer, df: DataFrame, output_cols: Sequence[str] = PROBABILITY_COLUMNS
) -> DataFrame:
    """Append a model's probabilities to the original columns, discarding any other changes its stages make."""
    prefix = f"_input_{uuid4().hex[:8]}"
    backup_cols = {column: f"{prefix}_{i}" for i, column in enumerate(df.columns)}
    scored_df = model.transform(
        with_columns(
            df, {backup: quoted(column) for column, backup in backup_cols.items()}
        )
    )
    return scored_df.selectExpr(
        *alias_exprs(backup_cols | dict(zip(output_cols, PROBABILITY_COLUMNS)))
    )
