"""Tests for one-time data cleaning and for feature preparation settings and edge cases."""

import numpy as np
import pytest

from ridegauge.plans.exploration import correlation_matrix
from ridegauge.plans.features import featurize_train_split, fit_preprocessor_statistics
from ridegauge.settings import DEFAULTS
from tests.support import index_by, to_pandas, make_rental


def test_correlation_and_f_score_are_numerically_stable_for_low_variance_column(
    spark, tables
):
    temp_offsets = np.arange(40) % 7
    counts = np.arange(40) % 7 * 3 + np.arange(40) % 5 + 1
    tables.add(
        "hourly_rentals",
        [
            make_rental(n, temp=0.5 + temp_offsets[n] * 1e-7, cnt=int(counts[n]))
            for n in range(40)
        ],
    )
    expected = np.corrcoef(temp_offsets, counts)[0, 1]
    actual = (
        correlation_matrix(spark, tables.dir)
        .where("column_a = 'temp' AND column_b = 'cnt'")
        .first()
    )
    assert actual.correlation == pytest.approx(expected, abs=1e-9)
    train_only_settings = DEFAULTS.updated(
        split={"reference_share": 0, "test_share": 0}
    )
    scores = index_by(
        "feature",
        featurize_train_split(spark, tables.dir, settings=train_only_settings),
    )
    assert scores["num__temp"]["f_score"] == pytest.approx(
        38 * expected**2 / (1 - expected**2)
    )


def test_statistics_include_every_column_when_first_year_is_empty(spark, tables):
    statistics = to_pandas(
        fit_preprocessor_statistics(
            spark, tables.add("hourly_rentals", [make_rental(1, yr=1)]).dir
        )
    )
    assert statistics.n_missing.tolist() == [0] * 13
    assert (
        statistics[["fill_value", "mean_value", "scale", "categories"]]
        .isna()
        .all(axis=None)
    )


def test_categorical_columns_support_median_imputation(spark, tables):
    tables.add(
        "hourly_rentals",
        [make_rental(n, weekday=day) for n, day in enumerate([0, 0, 5, 6, None])],
    )
    settings = DEFAULTS.updated(features={"categorical_fill": "median"})
    weekday_stats = index_by(
        "column_name", fit_preprocessor_statistics(spark, tables.dir, settings)
    )["weekday"]
    assert (weekday_stats["fill_value"], weekday_stats["categories"]) == (
        2,
        [0, 2, 5, 6],
    )
