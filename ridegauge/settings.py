"""Typed settings for all jobs, with project defaults and a TOML loader."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any

from ridegauge.schema import CATEGORICAL, COUNT_COLUMNS, NUMERIC, TARGET


@dataclass(frozen=True)
class Paths:
    """Default input and output directories for the CLI."""

    data_dir: str | None = None
    out_dir: str | None = None


@dataclass(frozen=True)
class Ingest:
    """Ingestion settings. The clean table excludes identifiers and the two counts that sum to the target.

    ``first_year`` is the calendar year encoded as yr = 0.
    """

    drop_columns: tuple[str, ...] = ("instant", "dteday", "casual", "registered")
    first_year: int = 2023


@dataclass(frozen=True)
class Split:
    """Split fractions. The reference set is sampled from the first year, then the test set from the remainder."""

    reference_share: float = 0.1
    test_share: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class Features:
    """Feature, target and preprocessing settings.

    ``numeric`` and ``categorical`` select feature columns. ``target`` selects a count column, aliased to ``cnt``
    in results. ``k`` is the number of encoded features to keep, and ``cyclic`` enables sine/cosine encoding of hour
    and month. Missing values are imputed with "median" or "most_frequent"; numeric features also support "mean".
    """

    k: int = 14
    cyclic: bool = True
    numeric_fill: str = "median"
    categorical_fill: str = "most_frequent"
    numeric: tuple[str, ...] = NUMERIC
    categorical: tuple[str, ...] = CATEGORICAL
    target: str = TARGET

    def __post_init__(self):
        for selected, allowed in (
            (self.numeric, NUMERIC),
            (self.categorical, CATEGORICAL),
            ([self.target], COUNT_COLUMNS),
        ):
            if not selected or not set(selected) <= set(allowed):
                raise ValueError(
                    f"choose from {', '.join(allowed)} instead of {list(selected)}"
                )


@dataclass(frozen=True)
class Trees:
    """Tree ensemble hyperparameters. ``max_iter`` is the number of boosting stages, or of trees in a forest.

    ``tolerance`` enables early stopping: boosting holds out 10% of the rows and stops at the first stage whose
    relative improvement in validation loss is below it. ``partitions`` is the minimum partition count. It affects
    random sampling, so it is configured explicitly rather than derived from the cluster size.
    """

    model_type: str = "boosting"
    max_iter: int = 10
    learning_rate: float = 0.4
    max_depth: int | None = 5
    max_leaf_nodes: int | None = None
    min_samples_leaf: int = 10
    l2_regularization: float = 0.0
    tolerance: float | None = None
    partitions: int = 2
    seed: int = 42


@dataclass(frozen=True)
class SearchSpace:
    """Candidate values for each tree hyperparameter."""

    max_iter: tuple[int, ...] = (200, 400, 700)
    learning_rate: tuple[float, ...] = (0.03, 0.05, 0.1)
    max_depth: tuple[int | None, ...] = (4, 8, None)
    max_leaf_nodes: tuple[int, ...] = (31, 63, 127)
    min_samples_leaf: tuple[int, ...] = (10, 20, 40)
    l2_regularization: tuple[float, ...] = (0.0, 0.1, 1.0)


@dataclass(frozen=True)
class Search:
    """Hyperparameter search settings: ``trials``, cross-validation ``folds`` and early-stopping ``tolerance``."""

    trials: int = 60
    folds: int = 3
    tolerance: float | None = 1e-4
    seed: int = 42
    space: SearchSpace = SearchSpace()


@dataclass(frozen=True)
class QualityGate:
    """A model passes with an R2 of at least ``min_r2`` and an RMSE below ``max_rmse``."""

    min_r2: float = 0.70
    max_rmse: float = 80.0
    min_subgroup_rows: int = 30


@dataclass(frozen=True)
class Drift:
    """Thresholds for column drift detection, alerting and escalation."""

    distance: float = 0.1
    significance: float = 0.05
    ks_coefficient: float = 1.358
    alert_share: float = 0.20
    dataset_share: float = 0.5
    retrain_streak: int = 2
    min_rows: int = 30
    log_tail: int = 500
    replay_months: int = 2


@dataclass(frozen=True)
class SyntheticDrift:
    """Perturbations used to simulate drift in a monitoring drill."""

    temp_factor: float = 1.10
    hum_factor: float = 0.85
    wind_noise: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class Units:
    """Min-max scaling bounds for the weather columns, in physical units."""

    temp_c: tuple[float, float] = (-8, 39)
    atemp_c: tuple[float, float] = (-16, 50)
    hum_pct: tuple[float, float] = (0, 100)
    wind_kmh: tuple[float, float] = (0, 67)


@dataclass(frozen=True)
class Serving:
    """Request limits and service monitoring settings."""

    max_body_bytes: int = 262_144
    max_batch: int = 100
    recent: int = 20
    latency_objective_ms: float = 500.0


@dataclass(frozen=True)
class Streams:
    """Structured Streaming settings.

    Without a trigger ``interval`` such as "30 seconds", a stream processes the available data and stops.
    Late rows are never dropped. A ``horizon`` such as "14 days" bounds the deduplication state: a key
    expires that long after it was read, so a duplicate arriving after that is counted again.
    """

    interval: str | None = None
    horizon: str | None = None
    files_per_batch: int = 1000
    late_minutes: int = 10


@dataclass(frozen=True)
class Settings:
    """Top-level settings for all jobs.

    ``trees`` configures the model trained without a hyperparameter search. ``stand_in`` is the small
    fallback forest that serves requests when no saved model is specified. ``forest`` and ``boosting``
    are the two large ensembles used in the confidence studies.
    """

    paths: Paths = Paths()
    ingest: Ingest = Ingest()
    split: Split = Split()
    features: Features = Features()
    ridge_alpha: float = 1.0
    trees: Trees = Trees()
    stand_in: Trees = Trees("forest", max_iter=20, max_depth=8, min_samples_leaf=1)
    forest: Trees = Trees("forest", max_iter=100, max_depth=8, min_samples_leaf=1)
    boosting: Trees = Trees("boosting", max_iter=200, learning_rate=0.05, max_depth=4)
    search: Search = Search()
    gate: QualityGate = QualityGate()
    model_name: str = "rental_demand"
    drift: Drift = Drift()
    drill: SyntheticDrift = SyntheticDrift()
    units: Units = Units()
    serving: Serving = Serving()
    streams: Streams = Streams()

    def updated(self, **changes: Any) -> "Settings":
        """Return a copy with nested overrides applied, e.g. ``updated(gate={"min_r2": 0.8})``."""
        return _merged(self, changes)


DEFAULTS = Settings()


def parse_settings(toml_text: str, base: Settings = DEFAULTS) -> Settings:
    """Parse TOML overrides and apply them to ``base``. The string "none" is parsed as None."""
    return base.updated(**tomllib.loads(toml_text))


def _merged(current: Any, override: Any) -> Any:
    if is_dataclass(current) and isinstance(override, Mapping):
        unknown_keys = sorted(set(override) - {field.name for field in fields(current)})
        if unknown_keys:
            raise ValueError(
                f"unknown {type(current).__name__} settings: {', '.join(unknown_keys)}"
            )
        merged = {
            name: _merged(getattr(current, name), value)
            for name, value in override.items()
        }
        return replace(current, **merged)
    if isinstance(override, list):
        return tuple(_merged(None, item) for item in override)
    return None if override == "none" else override
