"""Test that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd

from ridegauge.plans.drift import ks_drift_by_city_approx
from ridegauge.plans.exploration import UPPER_QUANTILES, data_quality_profile_approx
from ridegauge.plans.telemetry import latency_objective_approx
from tests.brute_force import ks_statistic
from tests.support import records


def assert_near_rank(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_approx_ks_statistic_is_within_error_bounds(spark, rough):
    clean = rough.clean()
    actual = records(ks_drift_by_city_approx(spark, rough.dir))
    assert len(actual) == 5 * (clean.groupby("city_id").yr.nunique() == 2).sum()
    for row in actual:
        city_rows = clean[clean.city_id == row["city_id"]]
        samples = [
            city_rows[city_rows.yr == year][row["column_name"]] for year in (0, 1)
        ]
        assert [row["n_reference"], row["n_current"]] == [
            len(sample) for sample in samples
        ]
        assert abs(row["statistic"] - ks_statistic(*samples)) <= 0.01
        assert row["drifted"] == (
            row["statistic"] > 1.358 * sum(1 / len(sample) for sample in samples) ** 0.5
        )


def test_approx_data_quality_profile_is_within_error_bounds(spark, rough):
    scored_hours = pd.DataFrame(rough.rows("scored_hours")).query("yr in (0, 1)")
    unpivoted = scored_hours.melt(
        ["city_id", "yr"], ["temp", "atemp", "hum", "windspeed", "target", "prediction"]
    )
    groups = {
        key: values
        for key, values in unpivoted.groupby(["city_id", "yr", "variable"]).value
    }
    actual = records(data_quality_profile_approx(spark, rough.dir))
    assert len(actual) == sum(np.isfinite(values).any() for values in groups.values())
    for row in actual:
        values = groups[row["city_id"], row["yr"], row["column_name"]]
        finite = values[np.isfinite(values)]
        assert (row["n"], row["n_missing"]) == (len(finite), len(values) - len(finite))
        assert abs(row["n_distinct"] - finite.nunique()) <= max(
            2, 0.05 * finite.nunique()
        )
        for name, quantile in UPPER_QUANTILES.items():
            assert_near_rank(finite, row[name], quantile, 0.01)


def test_approx_latency_percentiles_are_within_error_bounds(spark, rough):
    log = pd.DataFrame(rough.distinct("prediction_log", "request_id", "record_no"))
    log = log[np.isfinite(log.latency_ms)]
    groups = log.groupby([log.logged_at.dt.floor("h"), "endpoint"]).latency_ms
    actual = records(latency_objective_approx(spark, rough.dir))
    assert len(actual) == groups.ngroups
    for row in actual:
        latencies = groups.get_group((pd.Timestamp(row["hour_start"]), row["endpoint"]))
        assert (row["n"], row["n_slow"]) == (len(latencies), (latencies >= 500).sum())
        assert row["objective_met"] == (row["p99_ms"] < 500)
        for percentile in (50, 95, 99):
            assert_near_rank(
                latencies, row[f"p{percentile}_ms"], percentile / 100, 0.002
            )
