"""User-configurable run settings, supplied in code, in a config file or on the command line."""

from __future__ import annotations

import dataclasses
import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from highwater.domain import CONFIDENCE_THRESHOLD, SEED
from highwater.errors import SettingsError
from highwater.ml.transforms import NUM_SELECTED_FEATURES
from highwater.ml.trees import MAX_FIT_ROWS
from highwater.operators.drift import KS_THRESHOLD
from highwater.operators.perturbation import STRESS_PERCENTS
from highwater.operators.sampling import NUM_FOLDS, HOLDOUT_FRACTION
from highwater.operators.stress import METRIC_DROP_COLUMNS, NOISE_PERCENTS, SCALE_SHIFTS


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs. Each job reads only the settings it needs.

    - `confidence_floor`: a prediction is UNCERTAIN if the probability of its risk level is below this threshold.
    - `drift_threshold`: a Kolmogorov-Smirnov distance above this threshold is flagged as drift.
    - `test_share`, `folds`, `kept_features`: test fraction, cross-validation fold count and selected feature count.
    - `seed`: random seed for the train/test split, the folds, the trees and all perturbations.
    - `max_fit_rows`: maximum number of training rows for boosted trees; larger sets are sampled down to this size.
    - `stress_percents`, `scale_shifts`, `noise_percents`: perturbation sizes for the robustness report and noise test.
    - `ablation_metric`: accuracy or f1_weighted; ablated features are ranked by the drop in this metric.
    - `model_dir`: output directory of a training run, whose active model is used instead of the pretrained one.
    - `model_name`: another model in `model_dir`, such as a candidate, to use instead of the active one.
    """

    confidence_floor: float = CONFIDENCE_THRESHOLD
    drift_threshold: float = KS_THRESHOLD
    test_share: float = float(HOLDOUT_FRACTION)
    folds: int = NUM_FOLDS
    kept_features: int = NUM_SELECTED_FEATURES
    seed: int = SEED
    max_fit_rows: int = MAX_FIT_ROWS
    stress_percents: Sequence[int] = STRESS_PERCENTS
    scale_shifts: Sequence[float] = SCALE_SHIFTS
    noise_percents: Sequence[int] = NOISE_PERCENTS
    ablation_metric: str = "f1_weighted"
    model_dir: str | None = None
    model_name: str | None = None

    def __post_init__(self) -> None:
        checks = {
            "confidence_floor": _is_number_in_range(self.confidence_floor, 0, 1),
            "drift_threshold": _is_number_in_range(self.drift_threshold, 0, 1),
            "test_share": _is_number_in_range(self.test_share, 0, 1)
            and 0 < self.test_share < 1,
            "folds": _is_int_at_least(self.folds, 2),
            "kept_features": _is_int_at_least(self.kept_features, 1),
            "seed": _is_int_at_least(self.seed, 0),
            "max_fit_rows": _is_int_at_least(self.max_fit_rows, 1),
            "stress_percents": _is_percent_list(self.stress_percents),
            "scale_shifts": _is_unique_nonempty_list(self.scale_shifts),
            "noise_percents": _is_percent_list(self.noise_percents),
            "ablation_metric": self.ablation_metric in list(METRIC_DROP_COLUMNS),
        }
        if invalid := [
            f"{name} = {getattr(self, name)!r}"
            for name, is_valid in checks.items()
            if not is_valid
        ]:
            raise SettingsError(f"Unusable settings: {', '.join(invalid)}")

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML or JSON file whose top-level keys override the defaults."""
        parse = json.loads if str(path).endswith(".json") else tomllib.loads
        try:
            overrides = dict(parse(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(
                f"{path} cannot be read as settings: {error}"
            ) from error
        return cls().changed(overrides)

    def changed(self, overrides: Mapping[str, object]) -> Settings:
        if unknown := sorted(
            overrides.keys() - {field.name for field in dataclasses.fields(self)}
        ):
            raise SettingsError(f"Unknown settings: {', '.join(unknown)}")
        return dataclasses.replace(
            self,
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in overrides.items()
            },
        )


def _is_number_in_range(value: object, low: float, high: float) -> bool:
    return type(value) in (int, float) and low <= value <= high


def _is_int_at_least(value: object, minimum: int) -> bool:
    return type(value) is int and value >= minimum


def _is_unique_nonempty_list(values: object) -> bool:
    is_valid_list = isinstance(values, list | tuple) and all(
        _is_number_in_range(value, 0, 100) for value in values
    )
    return is_valid_list and 0 < len(values) == len(set(values))


def _is_percent_list(values: object) -> bool:
    return _is_unique_nonempty_list(values) and all(
        _is_int_at_least(value, 0) for value in values
    )


DEFAULT_SETTINGS = Settings()
