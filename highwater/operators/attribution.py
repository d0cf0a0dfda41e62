"""Model-agnostic Shapley values for the raw factors, estimated by permutation sampling.

Each permutation (a `walk` in the column names) starts from a background profile and switches the factors
to the row's values one at a time. The resulting change in probability is that factor's marginal contribution,
and the Shapley value is its mean over all permutations. A few permutations per row give a good estimate when
each is paired with its reverse (antithetic sampling; Mitchell et al., 2022) and rotated by evenly spaced offsets.

Every permutation ends at the row itself, so the contributions sum exactly to the prediction minus the
base value, and a factor that equals the background contributes zero.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from highwater.domain import FACTORS, RISK_LEVELS, PROBABILITY_COLUMNS, SEED
from highwater.functions.levels import top_level
from highwater.functions.matrices import as_lists
from highwater.functions.sql import (
    aggregate,
    alias_exprs,
    array,
    numbers,
    over,
    text,
    explode_variants,
)
from highwater.ml.stage import ArrayFunction, to_array_function, with_probabilities
from highwater.operators.reshape import column_name_at
from highwater.runtime import create_small_df

# Each starting offset yields two permutations: one forward and one reversed.
STARTING_POINTS = 4

# Each row is assigned one of several permutation sets, so sampling errors average out across rows.
_NUM_DESIGNS = 64
_CACHED_ROWS = 512
_PHI_COLUMNS = tuple(f"phi_{level.lower()}" for level in RISK_LEVELS)


class BackgroundSample(NamedTuple):
    """A reference profile that predictions are compared against. Weights sum to 1 across the background set."""

    profile: Sequence[float]
    weight: float = 1.0


def shapley_values(
    profiles_df: DataFrame,
    key: str,
    model: Transformer,
    background: Sequence[BackgroundSample],
    starting_points: int = STARTING_POINTS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the Shapley value `phi` per profile, `level` and factor `position`. Profiles must have no missing values."""
    designs = np.array(
        list(_generate_permutation_designs(len(background), starting_points, seed))
    )
    assigned_df = profiles_df.selectExpr(
        key, *FACTORS, f"pmod(hash({', '.join(FACTORS)}), {len(designs)}) AS design"
    )
    baselines = [
        BackgroundSample(sample.profile, sample.weight / (2 * starting_points))
        for sample in background
    ]
    baselines = [baseline for baseline in baselines for _ in range(2 * starting_points)]
    if predict_proba := to_array_function(model):
        phi_df = _shapley_via_arrays(
            assigned_df, key, predict_proba, designs, baselines
        )
    else:
        phi_df = _shapley_via_transform(assigned_df, key, model, designs, baselines)
    level_variants = (
        {"level": text(level), "phi": phi}
        for level, phi in zip(RISK_LEVELS, _PHI_COLUMNS)
    )
    return explode_variants(phi_df, level_variants).drop(*_PHI_COLUMNS)


def explanations(
    profiles_df: DataFrame,
    key: str,
    model: Transformer,
    background: Sequence[BackgroundSample],
    starting_points: int = STARTING_POINTS,
) -> DataFrame:
    """Return Shapley values together with the factor name, factor value, base value and prediction."""
    predictions_df = with_probabilities(
        model, profiles_df.selectExpr(key, *FACTORS)
    ).selectExpr(
        key,
        f"{array(FACTORS)} AS profile",
        f"{array(PROBABILITY_COLUMNS)} AS probabilities",
        f"{top_level()} AS top_level",
    )
    level_index = f"array_position({array(map(text, RISK_LEVELS))}, level) - 1"
    columns = {
        "factor": column_name_at(FACTORS),
        "factor_value": "profile[position]",
        "base_value": f"{numbers(base_values(profiles_df, model, background))}[{level_index}]",
        "probability": f"probabilities[{level_index}]",
    }
    shapley_df = shapley_values(profiles_df, key, model, background, starting_points)
    return shapley_df.join(predictions_df, key).selectExpr(
        key, "top_level", "level", "position", *alias_exprs(columns), "phi"
    )


def base_values(
    profiles_df: DataFrame, model: Transformer, background: Sequence[BackgroundSample]
) -> list[float]:
    """Return each level's weighted mean probability over the background set."""
    schema = ", ".join(f"{name} double" for name in ("share", *FACTORS))
    background_df = create_small_df(
        profiles_df.sparkSession,
        [(sample.weight, *sample.profile) for sample in background],
        schema,
    )
    scored = np.array(
        sorted(
            model.transform(background_df)
            .select("share", *PROBABILITY_COLUMNS)
            .collect()
        )
    )
    return (scored[:, 0] @ scored[:, 1:]).tolist()


def top_factors(explanations_df: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the `top_n` factors by absolute contribution to each row's top level, with the rest summed as `other_phi`."""
    ranked_df = _rank_by_contribution(
        explanations_df.filter("level = top_level"), key, "rank"
    )
    with_other_df = ranked_df.selectExpr(
        "*", f"sum(IF(rank > {top_n}, phi, 0D)) {over([key])} AS other_phi"
    )
    return with_other_df.filter(f"rank <= {top_n}")


def waterfall(explanations_df: DataFrame, key: str, level: str) -> DataFrame:
    """Return the running total from the base value to one level's probability, largest absolute contribution first."""
    steps_df = _rank_by_contribution(
        explanations_df.filter(f"level = {text(level)}"), key, "step"
    )
    return steps_df.selectExpr(
        "*", f"base_value + sum(phi) {over([key], 'step')} AS running_total"
    )


def feature_importance(shapley_df: DataFrame) -> DataFrame:
    """Compute mean and mean absolute `phi` per level and factor, plus their average across levels as level ALL."""
    means_df = aggregate(
        shapley_df,
        ["level", "position"],
        {"n": "count(*)", "mean": "avg(phi)", "size": "avg(abs(phi))"},
    )
    agg_exprs = {"n": "max(n)", "mean_phi": "avg(mean)", "mean_abs_phi": "avg(size)"}
    exploded_df = means_df.selectExpr(
        "* EXCEPT (level)", "explode(array(level, 'ALL')) AS level"
    )
    rollup_df = aggregate(exploded_df, ["level", "position"], agg_exprs)
    rank_expr = f"row_number() {over(['level'], 'mean_abs_phi DESC, position')} AS rank"
    return rollup_df.selectExpr(
        "level", f"{column_name_at(FACTORS)} AS factor", *agg_exprs, rank_expr
    )


def _shapley_via_transform(
    profiles_df: DataFrame,
    key: str,
    model: Transformer,
    designs: np.ndarray,
    baselines: Sequence[BackgroundSample],
) -> DataFrame:
    """Compute Shapley values for any model by exploding each permutation step into a row and calling `transform` once."""
    designs_expr = (
        f"from_json({text(json.dumps(designs.tolist()))}, 'array<array<array<int>>>')"
    )
    permutations_df = profiles_df.selectExpr(
        key, *FACTORS, f"posexplode({designs_expr}[design]) AS (walk, turns)"
    )
    masked_factors = {
        factor: f"IF(turns[{i}] < step, {factor}, {numbers(baseline.profile[i] for baseline in baselines)}[walk])"
        for i, factor in enumerate(FACTORS)
    }
    steps_df = permutations_df.selectExpr(
        "*", f"explode(sequence(0, {len(FACTORS)})) AS step"
    ).selectExpr(
        key,
        f"{numbers(baseline.weight for baseline in baselines)}[walk] AS share",
        "int(array_position(turns, step - 1)) - 1 AS last_switched",
        "int(array_position(turns, step)) - 1 AS next_switched",
        *alias_exprs(masked_factors),
    )
    # Each step's probability is added to the factor switched last and subtracted from the factor switched next.
    signed_weights = [
        {"position": "last_switched", "credit": "share"},
        {"position": "next_switched", "credit": "-share"},
    ]
    terms_df = explode_variants(model.transform(steps_df), signed_weights).filter(
        "position >= 0"
    )
    return aggregate(
        terms_df,
        [key, "position"],
        {
            phi: f"sum(credit * {p})"
            for phi, p in zip(_PHI_COLUMNS, PROBABILITY_COLUMNS)
        },
    )


def _shapley_via_arrays(
    profiles_df: DataFrame,
    key: str,
    predict_proba: ArrayFunction,
    designs: np.ndarray,
    baselines: Sequence[BackgroundSample],
) -> DataFrame:
    """Compute Shapley values map-side for a model that scores arrays, without exploding steps into rows or shuffling."""
    baseline_probs = predict_proba(
        np.array([baseline.profile for baseline in baselines], float).T
    )
    inner_steps = np.arange(1, len(FACTORS))[:, None]

    def compute_phi(chunk: pa.RecordBatch) -> np.ndarray:
        inputs = np.array([chunk[factor] for factor in FACTORS])
        phi = 0
        step_probs = np.empty((len(RISK_LEVELS), len(FACTORS) + 1, len(chunk)))
        step_probs[:, -1] = predict_proba(inputs)
        for i, (baseline, weight) in enumerate(baselines):
            ranks = designs[chunk["design"], i].T.copy()
            masked = np.where(
                ranks[:, None] < inner_steps,
                inputs[:, None],
                np.array(baseline)[:, None, None],
            )
            step_probs[:, 0] = baseline_probs[:, i, None]
            step_probs[:, 1:-1] = predict_proba(
                masked.reshape(len(FACTORS), -1)
            ).reshape(len(RISK_LEVELS), -1, len(chunk))
            phi += weight * np.take_along_axis(
                np.diff(step_probs, axis=1), ranks[None], axis=1
            )
        return phi

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(_CACHED_ROWS):
                yield pa.record_batch(
                    [chunk[key], *map(as_lists, compute_phi(chunk).transpose(0, 2, 1))],
                    [key, *_PHI_COLUMNS],
                )

    schema = ", ".join(
        [
            f"{key} {dict(profiles_df.dtypes)[key]}",
            *(f"{phi} array<double>" for phi in _PHI_COLUMNS),
        ]
    )
    exploded_df = profiles_df.mapInArrow(explain_batches, schema).selectExpr(
        "*", f"explode(sequence(0, {len(FACTORS) - 1})) AS position"
    )
    return exploded_df.selectExpr(
        key, "position", *(f"{phi}[position] AS {phi}" for phi in _PHI_COLUMNS)
    )


def _rank_by_contribution(
    explanations_df: DataFrame, key: str, rank_column: str
) -> DataFrame:
    return explanations_df.selectExpr(
        "*", f"row_number() {over([key], 'abs(phi) DESC, position')} AS {rank_column}"
    )


def _generate_permutation_designs(
    background_size: int, starting_points: int, seed: int
) -> Iterator[list[list[int]]]:
    """Yield sets of permutations, ordered by background sample. A permutation lists each factor's zero-based rank."""
    rng = np.random.default_rng(seed)
    num_factors = len(FACTORS)
    offsets = [i * num_factors // starting_points for i in range(starting_points)]
    for _ in range(max(1, _NUM_DESIGNS // background_size)):
        permutations = [rng.permutation(num_factors) for _ in range(background_size)]
        rotations = [
            (ranks + offset) % num_factors
            for ranks in permutations
            for offset in offsets
        ]
        yield [
            permutation.tolist()
            for ranks in rotations
            for permutation in (ranks, num_factors - 1 - ranks)
        ]
