"""Tests for the shared operators on skewed data: one key and one value each account for a third of the rows."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ridegauge.frames import (
    join_summary,
    repeat_rows,
    create_dataframe,
    aggregate_by,
    top_n_per_group,
)
from ridegauge.operators.distributions import count_values, describe
from ridegauge.operators.ordered import (
    with_running_aggregates,
    lag_rows,
    magnitude_slice,
)
from ridegauge.operators.two_sample import (
    compare,
    compare_windows,
    reference_curve,
    count_values_by_sample,
)
from ridegauge.session import session_options
from tests.brute_force import ks_statistic, wasserstein
from tests.support import assert_same_rows, index_by, get_executed_plan


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    rng, n = np.random.default_rng(7), 6000
    value = np.where(
        rng.random(n) < 1 / 3, 2.5, rng.normal(0, 1, n) * 10.0 ** rng.integers(-3, 4, n)
    )
    value[:5] = [0.0, -0.0, 5e-324, -5e-324, 1e9]
    key = np.where(rng.random(n) < 1 / 3, 0, rng.integers(1, 6, n))
    return pd.DataFrame(
        {"id": range(n), "key": key, "value": value, "is_current": rng.random(n) < 0.4}
    )


@pytest.fixture(scope="module")
def rows(spark, sample):
    return spark.createDataFrame(pa.Table.from_pandas(sample))


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def test_running_aggregates_span_range_buckets(rows, sample):
    sorted_pdf = sample.sort_values(["value", "id"])
    ids = sorted_pdf.groupby("key").id
    expected = sorted_pdf.assign(
        total_so_far=ids.cumsum(),
        total_overall=ids.transform("sum"),
        least_so_far=ids.cummin(),
        least_overall=ids.transform("min"),
    )
    bucket_expr = magnitude_slice(rows, "value")
    actual = with_running_aggregates(
        rows,
        ["key"],
        "value, id",
        bucket_expr,
        total=("sum", "id"),
        least=("min", "id"),
    )
    assert_same_rows(actual, expected)


def test_lag_crosses_partition_and_block_boundaries(spark, rows, sample):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lagged = index_by(
            "id", lag_rows(rows, ["key"], ["id"], 168, {"before": "id"}, block_rows=200)
        )
    expected = sample.groupby("key").id.shift(168, fill_value=-1)
    assert [lagged[row_id]["before"] for row_id in sample.id] == [
        None if row_id < 0 else row_id for row_id in expected
    ]


def test_summary_statistics_are_exact(rows, sample):
    counts_df = count_values(rows, ["key"], {"x": "value"})
    stats_by_key = index_by(
        "key", describe(counts_df, ["key"], {"low": 0.0, "p37": 0.37, "high": 1.0})
    )
    for key, values in sample.groupby("key").value:
        actual = [
            stats_by_key[key][name]
            for name in ("low", "p37", "high", "std_value", "skew", "top_value")
        ]
        assert actual == pytest.approx(
            [*values.quantile([0, 0.37, 1]), values.std(), values.skew(), 2.5]
        )


def test_two_sample_statistics_are_exact(rows, sample):
    stats_by_key = index_by(
        "key", compare(count_values_by_sample(rows, ["key"], {"x": "value"}), ["key"])
    )
    for key, group in sample.groupby("key"):
        samples = group.value[~group.is_current], group.value[group.is_current]
        assert stats_by_key[key]["ks"] == pytest.approx(
            ks_statistic(*samples), abs=1e-12
        )
        assert stats_by_key[key]["wasserstein"] == pytest.approx(
            wasserstein(*samples), rel=1e-9
        )


def test_windows_are_compared_with_full_reference_sample(rows, sample):
    reference_df = count_values(rows.where("NOT is_current"), [], {"x": "value"})
    windows_df = count_values(rows.where("is_current"), ["key"], {"x": "value"})
    stats_by_key = index_by(
        "key", compare_windows(reference_curve(reference_df, []), windows_df, [], "key")
    )
    for key, values in sample[sample.is_current].groupby("key").value:
        assert stats_by_key[key]["ks"] == pytest.approx(
            ks_statistic(sample.value[~sample.is_current], values), abs=1e-12
        )


def test_join_summary_uses_skew_join_when_summary_is_too_large_to_broadcast(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    facts_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    with session_options(spark, options):
        joined_df = join_summary(
            facts_df, aggregate_by(facts_df, ["key"], n="count(*)"), ["key"]
        )
        assert "skew=true" in get_final_plan(
            aggregate_by(joined_df, ["key"], share="max(id / n)")
        )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_final_plan(top_n_per_group(rows, ["key"], "id", 500, "place"))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_repeat_rows_handles_chunk_boundaries(spark):
    counts_df = create_dataframe(
        spark,
        [{"key": n, "times": n} for n in (0, 1, 10, 11, 35)],
        "key int, times bigint",
    )
    repeated_df = repeat_rows(counts_df, "times", chunk=10)
    assert dict(repeated_df.groupBy("key").count().collect()) == {
        1: 1,
        10: 10,
        11: 11,
        35: 35,
    }
