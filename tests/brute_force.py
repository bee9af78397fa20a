"""Plain Python and NumPy versions of what the jobs compute, to compare them with."""

import json
import math
import re
from decimal import Decimal

import numpy as np
import pandas as pd

from ridegauge.schema import CATEGORICAL, WEATHER_COLUMNS


def number(text: str) -> Decimal | None:
    text = text.strip()
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) and math.isfinite(float(text)):
        return Decimal(text)
    return None


def parse_json_object(text: str | None) -> dict | None:
    def refuse(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def member(value, name: str, *types: type):
    """An object's member if it has one of the types, else None."""
    found = value.get(name) if isinstance(value, dict) else None
    return found if type(found) in types else None


def ks_statistic(first, second) -> float:
    first, second = np.sort(first), np.sort(second)
    points = np.concatenate([first, second])
    curves = [
        np.searchsorted(side, points, "right") / len(side) for side in (first, second)
    ]
    return float(np.abs(curves[0] - curves[1]).max())


def wasserstein(first, second) -> float:
    first, second = np.sort(first), np.sort(second)
    points = np.sort(np.concatenate([first, second]))
    curves = [
        np.searchsorted(side, points[:-1], "right") / len(side)
        for side in (first, second)
    ]
    return float(np.abs(curves[0] - curves[1]) @ np.diff(points))


def drift_distance(feature: str, first: pd.Series, second: pd.Series) -> float:
    if feature not in CATEGORICAL:
        return wasserstein(first, second) / max(first.std(ddof=0), 0.001)
    shares = pd.concat(
        [side.value_counts(normalize=True) for side in (first, second)], axis=1
    )
    middle = shares.fillna(0).mean(axis=1)
    return math.sqrt((shares * np.log(shares.div(middle, axis=0))).sum().sum() / 2)


def r2(actual, predicted) -> float:
    spread = np.var(actual)
    return (
        float(1 - np.mean((np.asarray(actual) - predicted) ** 2) / spread)
        if spread
        else 0.0
    )


def ridge_predictions(
    train: pd.DataFrame, test: pd.DataFrame, cyclic: bool = True
) -> np.ndarray:
    """Encode, select 14 features and solve the ridge problem on the rows themselves."""

    def numeric(rows: pd.DataFrame) -> pd.DataFrame:
        columns = {
            name: rows[name]
            for name in (
                WEATHER_COLUMNS if cyclic else (*WEATHER_COLUMNS, "hr", "mnth")
            )
        }
        if cyclic:
            for name, angle in (("hr", rows.hr / 24), ("mnth", (rows.mnth - 1) / 12)):
                columns |= {
                    f"{name}_sin": np.sin(2 * np.pi * angle),
                    f"{name}_cos": np.cos(2 * np.pi * angle),
                }
        return pd.DataFrame(columns).add_prefix("num__")

    def encoded(rows: pd.DataFrame) -> pd.DataFrame:
        spread = numeric(train).std(ddof=0)
        scaled = (numeric(rows) - numeric(train).mean()) / spread.where(
            spread >= 1e-9, 1.0
        )
        flags = {
            f"cat__{name}_{v}": rows[name] == v
            for name in CATEGORICAL
            for v in train[name].unique()
        }
        return scaled.assign(**flags).astype(float)

    x, y = encoded(train), train.cnt.astype(float)
    strength = {
        name: x[name].corr(y) ** 2 if min(x[name].std(), y.std()) > 1e-9 else 0.0
        for name in x
    }
    best = sorted(strength, key=lambda name: (-float(f"{strength[name]:.7e}"), name))[
        :14
    ]
    centred = x[best] - x[best].mean()
    weights = np.linalg.solve(
        centred.T @ centred + np.eye(len(best)), centred.T @ (y - y.mean())
    )
    return ((encoded(test)[best] - x[best].mean()) @ weights + y.mean()).to_numpy()
