"""Slow and obvious versions, in pandas and numpy, of what the jobs compute."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd

from highwater.domain import (
    FACTORS,
    FEATURES,
    INDICES,
    RISK_LEVELS,
    STRESS_FEATURES,
    INTERACTION_PAIRS,
    TARGET,
)

Scorer = Callable[[pd.DataFrame], np.ndarray]


def read(data_dir: str, name: str) -> pd.DataFrame:
    """A table without copies, ordered and indexed by its first column."""
    table = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return (
        table.drop_duplicates(table.columns[0]).set_index(table.columns[0]).sort_index()
    )


def ratings(table: pd.DataFrame) -> pd.DataFrame:
    return table[list(FACTORS)].replace([np.inf, -np.inf], np.nan)


def filled(table: pd.DataFrame) -> pd.DataFrame:
    return ratings(table).fillna(5.0)


def filter_in_range(table: pd.DataFrame) -> pd.DataFrame:
    given = table[list(FACTORS)]
    return table[~((given < 0) | (given > 15)).any(axis=1)]


def read_labelled_surveys(data_dir: str) -> pd.DataFrame:
    surveys = read(data_dir, "surveys")
    known = surveys[np.isfinite(surveys[TARGET])]
    return known.assign(
        level=pd.cut(
            known[TARGET], [-np.inf, 0.475, 0.52, np.inf], labels=RISK_LEVELS
        ).astype(str)
    )


def add_derived_features(factors: pd.DataFrame) -> pd.DataFrame:
    derived = {
        name: factors[list(members)].mean(axis=1) for name, members in INDICES.items()
    }
    derived |= {f"{a}_x_{b}": factors[a] * factors[b] for a, b in INTERACTION_PAIRS}
    for name, (a, operation, b) in STRESS_FEATURES.items():
        derived[name] = (
            factors[a] * factors[b]
            if operation == "*"
            else factors[a] / (factors[b] + 1e-6)
        )
    return factors.assign(**derived)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def load_current_scorer(data_dir: str) -> Scorer:
    entry = (
        read(data_dir, "model_registry")
        .sort_values(["trained_at", "model_version"])
        .iloc[-1]
    )
    terms = pd.read_parquet(f"{data_dir}/model_terms.parquet")
    terms = (
        terms[terms.model_version == entry.name]
        .set_index("feature")
        .loc[list(FEATURES)]
    )
    caps = terms.loc[list(FACTORS)].fillna({"cap_low": -np.inf, "cap_high": np.inf})
    biases = entry.filter(like="bias_").to_numpy(float)
    weights = terms.filter(like="weight_").to_numpy()

    def score(table: pd.DataFrame) -> np.ndarray:
        capped = np.clip(
            filled(table).to_numpy(), caps.cap_low.to_numpy(), caps.cap_high.to_numpy()
        )
        scaled = (
            add_derived_features(pd.DataFrame(capped, columns=FACTORS)) - terms.centre
        ) / terms.spread
        return softmax(biases + scaled.to_numpy() @ weights)

    return score


def argmax_levels(probabilities: np.ndarray) -> np.ndarray:
    by_name = np.argsort(RISK_LEVELS)
    return np.array(RISK_LEVELS)[by_name][
        np.asarray(probabilities)[:, by_name].argmax(axis=1)
    ]


def one_hot(levels: Iterable[str]) -> np.ndarray:
    return (np.asarray(levels)[:, None] == np.array(RISK_LEVELS)).astype(float)


def weighted_f1(actual: Iterable[str], predicted: Iterable[str]) -> float:
    truth = one_hot(actual)
    guesses = one_hot(predicted)
    return float(
        truth.mean(axis=0)
        @ (2 * (truth * guesses).sum(axis=0) / (truth + guesses).sum(axis=0).clip(1))
    )


def ks_distance(first: pd.Series, second: pd.Series) -> float:
    sides = [np.sort(side[np.isfinite(side)]) for side in (first, second)]
    before, after = (
        np.searchsorted(side, np.concatenate(sides), side="right") / len(side)
        for side in sides
    )
    return float(np.abs(before - after).max())


def fit_balanced_logistic(
    vectors: np.ndarray, levels: Iterable[str]
) -> Callable[[np.ndarray], np.ndarray]:
    """The exact minimiser of the balanced log loss with a unit penalty, by Newton's method."""
    truth = one_hot(levels)
    design = np.column_stack([vectors, np.ones(len(vectors))])
    weights = truth @ (len(truth) / (3 * truth.sum(axis=0)))
    penalised = np.repeat([1.0] * vectors.shape[1] + [0.0], 3)
    found = np.zeros(len(penalised))
    for _ in range(30):
        shares = softmax(design @ found.reshape(-1, 3))
        slope = (design.T * weights @ (shares - truth)).ravel() + penalised * found
        spread = shares[:, :, None] * (np.eye(3) - shares[:, None, :])
        curvature = np.einsum(
            "n,ni,nj,nab->iajb", weights, design, design, spread
        ).reshape(len(found), -1)
        found -= np.linalg.lstsq(curvature + np.diag(penalised), slope, rcond=1e-10)[0]
    return lambda rows: softmax(
        np.column_stack([rows, np.ones(len(rows))]) @ found.reshape(-1, 3)
    )


def compute_shapley_values(
    score: Scorer,
    row: Sequence[float],
    background: Sequence[float],
    players: Sequence[str],
) -> np.ndarray:
    """The exact `factors x levels` Shapley values, from all subsets of the factors that matter to the model."""
    places = [FACTORS.index(name) for name in players]
    subsets = np.arange(2 ** len(places))
    members = (subsets[:, None] >> np.arange(len(places))) & 1
    mixed = np.tile(np.array(background, float), (len(subsets), 1))
    mixed[:, places] = np.where(
        members, np.asarray(row, float)[places], mixed[:, places]
    )
    worth = score(pd.DataFrame(mixed, columns=FACTORS))
    phi = np.zeros((len(FACTORS), 3))
    for bit, place in enumerate(places):
        without = subsets[members[:, bit] == 0]
        sizes = members[without].sum(axis=1)
        phi[place] = (1 / np.bincount(sizes)[sizes] / len(places)) @ (
            worth[without + 2**bit] - worth[without]
        )
    return phi


def find_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of and distances to each query's k nearest points, the smaller id first on a tie."""
    squared = np.array([np.square(points - query).sum(axis=1) for query in queries])
    order = np.array([np.lexsort((ids, row.round(9)))[:k] for row in squared])
    return ids[order], np.sqrt(np.take_along_axis(squared, order, axis=1))
