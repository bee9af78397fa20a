"""Tests comparing the preprocessor and ridge models with results computed directly from the rows."""

import numpy as np
import pandas as pd
import pytest

from ridegauge.errors import InputError
from ridegauge.ml.moments import Moments, cell_moments, collect_cells, rank_features
from ridegauge.ml.preprocessor import Preprocessor
from ridegauge.plans.features import featurize_train_split, fit_preprocessor_statistics
from ridegauge.settings import DEFAULTS
from ridegauge.sources.tables import read_table
from tests.brute_force import r2
from tests.support import index_by, document, make_log_record, records, make_rental


def errors(actual: pd.Series, predicted: np.ndarray) -> dict:
    residuals = predicted - actual
    return {
        "rmse": float(np.sqrt((residuals**2).mean())),
        "mae": float(residuals.abs().mean()),
        "r2": r2(actual, predicted),
    }


def test_rank_features_breaks_near_ties_by_name():
    assert rank_features(
        {"b": 5.0 + 1e-12, "a": 5.0, "z": 6.0, "d": 0.0, "c": 0.0}
    ) == ["z", "a", "b", "c", "d"]


def test_covariance_is_numerically_stable_for_low_variance_column(spark, tables):
    rentals = [
        make_rental(
            n, temp=0.5 + n % 7 * 1e-8, weekday=n % 3, cnt=10**9 + n % 7 + n % 2
        )
        for n in range(60)
    ]
    df = read_table(spark, tables.add("hourly_rentals", rentals).dir, "hourly_rentals")
    moments = Moments.from_cells(
        collect_cells(cell_moments(df, [], {"temp": "temp"})), ["temp"], ["weekday"]
    )
    rentals_pdf = pd.DataFrame(rentals).assign(sunday=lambda pdf: pdf.weekday == 0)[
        ["sunday", "temp", "cnt"]
    ]
    names = ["cat__weekday_0", "num__temp", "cnt"]
    expected = np.cov(rentals_pdf.to_numpy(float).T, ddof=0)
    assert moments.covariance.loc[names, names].to_numpy() == pytest.approx(
        expected, rel=1e-5, abs=0
    )


def test_saved_preprocessor_imputes_missing_values_and_ignores_unseen_categories(
    spark, small, tables, out
):
    featurize_train_split(
        spark, small.dir, out, DEFAULTS.updated(features={"k": 99, "cyclic": False})
    )
    preprocessor = Preprocessor.load(spark, f"{out}/preprocessor")
    scores = document(f"{out}/preprocessor/feature_scores.json")[
        "all_features_ranked_by_f_score"
    ]
    assert [entry["feature"] for entry in scores] == preprocessor.selected

    tables.add(
        "prediction_log",
        [make_log_record("a", temp=float("nan"), season=99, holiday=None)],
    )
    (row,) = records(
        preprocessor.transform(read_table(spark, tables.dir, "prediction_log"))
    )
    train = small.clean().query("split == 'train'")
    assert row["num__temp"] == pytest.approx(
        (train.temp.median() - train.temp.mean()) / train.temp.std(ddof=0)
    )
    assert row["num__hr"] == pytest.approx((8 - train.hr.mean()) / train.hr.std(ddof=0))
    assert [row[f"cat__season_{code}"] for code in range(1, 5)] == [0] * 4 and row[
        "cat__holiday_0"
    ] == 1


@pytest.mark.parametrize(("strategy", "fill"), [("mean", 0.4), ("most_frequent", 0.1)])
def test_numeric_imputation_strategies(spark, tables, strategy, fill):
    temperatures = [0.1, 0.1, 0.5, 0.9, None]
    tables.add(
        "hourly_rentals",
        [make_rental(key, temp=temp) for key, temp in enumerate(temperatures)],
    )
    settings = DEFAULTS.updated(features={"numeric_fill": strategy})
    temp_stats = index_by(
        "column_name", fit_preprocessor_statistics(spark, tables.dir, settings)
    )["temp"]
    assert (temp_stats["fill_value"], temp_stats["scale"]) == pytest.approx(
        (fill, np.std([*temperatures[:4], fill]))
    )


def test_empty_train_split_raises_input_error(spark, tables, out):
    with pytest.raises(InputError):
        featurize_train_split(
            spark, tables.add("hourly_rentals", [make_rental(1, yr=1)]).dir, out
        )
