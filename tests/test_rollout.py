"""End-to-end tests of tuning, the model registry, serving and monitoring, without hand-built tables."""

import json
from pathlib import Path

import pytest

from ridegauge.errors import InputError
from ridegauge.plans.evaluation import saved_model_report, subgroup_metrics_report
from ridegauge.plans.forecasts import baseline_report
from ridegauge.plans.monitoring import online_drift_check
from ridegauge.plans.requests import request_feature_hashes
from ridegauge.plans.runs import latest_drift_run
from ridegauge.plans.telemetry import latency_objective_approx
from ridegauge.streaming.served_drift import served_drift_report
from ridegauge.streaming.serving import serve_from_registry
from tests.brute_force import ks_statistic, r2
from tests.support import FAST_SETTINGS, index_by, to_pandas, records, read_parquet_rows


def test_drift_report_compares_prediction_log_with_training_reference(
    spark, small, out
):
    report = to_pandas(served_drift_report(spark, small.dir, out, FAST_SETTINGS))
    log = to_pandas(read_parquet_rows(f"{out}/prediction_log.parquet"))
    train = small.clean().query("split == 'train'")
    city_logs = {city: rows for city, rows in log.groupby("city_id") if len(rows) >= 30}
    assert report.groupby("city_id").size().to_dict() == dict.fromkeys(city_logs, 12)
    for row in report.query("column_name == 'hum'").itertuples():
        assert row.statistic == pytest.approx(
            ks_statistic(train.hum, city_logs[row.city_id].hum)
        )
    assert report.query("column_name == 'prediction'").statistic.between(0, 0.4).all()
    assert sorted(
        int(run["params"]["city_id"])
        for run in read_parquet_rows(f"{out}/tracking_runs.parquet")
    ) == sorted(city_logs)
    assert [row["available"] for row in records(latest_drift_run(spark, out))] == [True]
    with pytest.raises(InputError, match="drift reference"):
        online_drift_check(spark, out, drift_reference=f"{out}/nowhere")
