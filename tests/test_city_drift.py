"""Tests for per-city column drift: shuffle counts and edge-case handling. All rows are synthetic."""

import re

import pandas as pd
import pytest

from ridegauge.plans.drift import column_drift_by_city
from ridegauge.schema import FEATURES
from tests.brute_force import drift_distance
from tests.support import get_executed_plan, records, make_rental

HOURLY_RENTALS = [
    make_rental(
        n,
        city_id=1 + n % 3 // 2,
        yr=n // 60,
        hr=n % 24,
        weekday=n % 7,
        temp=n / 120,
        hum=n % 11 / 10,
    )
    for n in range(120)
]


def count_shuffle_reads(df, column: str) -> int:
    """Execute ``df`` and count reads of shuffles that use ``column`` directly as a partition key."""
    df.collect()
    final_plan = get_executed_plan(df).partition("== Initial Plan ==")[0]
    return len(
        re.findall(rf"Exchange hashpartitioning\((?:\w+#\w+, )*{column}#", final_plan)
    )


def test_cleaned_rows_are_read_once_for_all_features(spark, tables):
    assert (
        count_shuffle_reads(
            column_drift_by_city(
                spark, tables.add("hourly_rentals", HOURLY_RENTALS).dir
            ),
            "instant",
        )
        == 1
    )


def test_partial_counts_are_merged_in_one_shuffle(spark, tables):
    assert (
        count_shuffle_reads(
            column_drift_by_city(
                spark, tables.add("hourly_rentals", HOURLY_RENTALS).dir
            ),
            "value",
        )
        == 1
    )


def test_ignores_invalid_rows_duplicates_and_single_year_cities(spark, tables):
    assert not records(
        column_drift_by_city(spark, tables.add("hourly_rentals", []).dir)
    )

    invalid = [
        make_rental(None),
        make_rental(200, city_id=None),
        make_rental(201, hr=None),
        make_rental(202, temp=float("nan")),
    ]
    conflicting = [make_rental(203), make_rental(203, cnt=11)]
    single_year = [make_rental(204, city_id=3), make_rental(205, city_id=4, yr=1)]
    tables.add(
        "hourly_rentals",
        [*HOURLY_RENTALS, *HOURLY_RENTALS[:20], *invalid, *conflicting, *single_year],
    )
    actual = {
        (row.city_id, row.feature): row.distance
        for row in column_drift_by_city(spark, tables.dir).collect()
    }
    expected = {
        (city_id, feature): drift_distance(
            feature,
            rentals[feature][rentals.yr == 0],
            rentals[feature][rentals.yr == 1],
        )
        for city_id, rentals in pd.DataFrame(HOURLY_RENTALS).groupby("city_id")
        for feature in FEATURES
    }
    assert actual == pytest.approx(expected)
