"""Tests for batch drift monitoring, the online drift check and synthetic drift simulations."""

import json
import math
import re
from pathlib import Path

import numpy as np
import pytest

from ridegauge.errors import InputError
from ridegauge.plans import monitoring
from ridegauge.plans.drift import inject_synthetic_drift, synthetic_drift_drill
from ridegauge.plans.monitoring import monitor_batch_drift, online_drift_check
from ridegauge.schema import FEATURES
from ridegauge.settings import DEFAULTS
from tests.brute_force import drift_distance, ks_statistic, ridge_predictions
from tests.support import (
    index_by,
    document,
    get_executed_plan,
    make_log_record,
    records,
    make_rental,
    make_report,
    make_feature_scores_document,
    make_scored_hour,
    read_parquet_rows,
    read_output_lines,
)


def test_batch_monitor_reports_drift_and_quality_metrics(spark, small, tables, out):
    score_reports = [
        make_report(1, "feature_scores.json", make_feature_scores_document(num__hum=9)),
        make_report(
            2,
            "feature_scores.json",
            make_feature_scores_document(
                num__hr_sin=10, num__hr_cos=40, cat__season_2=-1, x=80
            ),
        ),
        make_report(
            3, "feature_scores.json", make_feature_scores_document(num__hum=None)
        ),
    ]
    tables.add("hourly_rentals", small.rows("hourly_rentals")).add(
        "report_files", score_reports
    )
    (summary,) = records(monitor_batch_drift(spark, tables.dir, out))

    clean = tables.clean()
    reference = clean.query("yr == 0 and u < 0.05")
    current = clean.query("yr == 1")
    for table, comparison in (
        ("drift", current),
        ("baseline", clean.query("yr == 0 and 0.05 <= u < 0.1")),
    ):
        actual = index_by("column_name", read_parquet_rows(f"{out}/{table}"))
        for name in FEATURES:
            distance = drift_distance(name, reference[name], comparison[name])
            assert (actual[name]["distance"], actual[name]["flag"]) == (
                pytest.approx(distance),
                distance >= 0.1,
            )

    drifted = sorted(
        name
        for name in FEATURES
        if drift_distance(name, reference[name], current[name]) >= 0.1
    )
    weights = dict.fromkeys(FEATURES, 1.0) | {"hr": 0.6, "season": 0.2}
    drift_share = sum(map(weights.get, drifted)) / sum(weights.values())
    assert summary == {
        "n_reference": len(reference),
        "n_current": len(current),
        "skipped": False,
        "drifted_features": drifted,
        "unweighted_share": pytest.approx(len(drifted) / 11),
        "drift_share": pytest.approx(drift_share),
        "alert": drift_share > 0.2,
        "severity": "P2" if drift_share > 0.2 else "P3",
    }
    assert (
        document(f"{out}/drift_summary.json")["drift_share_weighted_inputs"]
        == summary["drift_share"]
    )
    assert len(read_parquet_rows(f"{out}/data_quality")) == 2 * 12
    errors = ridge_predictions(clean.query("split == 'train'"), current) - current.cnt
    quality = index_by("side", read_parquet_rows(f"{out}/regression_quality"))
    assert quality["current"]["mean_error"] == pytest.approx(errors.mean())
    assert quality["reference"]["n"] == len(reference)


def test_batch_monitor_skips_without_inputs_or_rows(spark, tables, out):
    tables.add("hourly_rentals", [make_rental(instant) for instant in range(100)])
    with pytest.raises(InputError, match="report_files"):
        monitor_batch_drift(spark, tables.dir, out)
    assert document(f"{out}/drift_summary.json") == {
        "skipped": True,
        "missing_inputs": ["report_files"],
    }

    (summary,) = records(
        monitor_batch_drift(spark, tables.add("report_files", []).dir, out)
    )
    assert (summary["skipped"], summary["n_current"], summary["alert"]) == (
        True,
        0,
        None,
    )


def test_batch_monitor_does_not_reaggregate_or_rescan_value_counts(
    spark, tables, out, monkeypatch
):
    plans, write_table = {}, monitoring.write_table

    def capture_plan_and_write(df, path):
        df.collect()
        plans[path.rpartition("/")[2]] = get_executed_plan(df).partition(
            "== Initial Plan =="
        )[0]
        return write_table(df, path)

    monkeypatch.setattr(monitoring, "write_table", capture_plan_and_write)
    rentals = [
        make_rental(instant, yr=instant // 200, temp=instant / 300)
        for instant in range(300)
    ]
    monitor_batch_drift(
        spark, tables.add("hourly_rentals", rentals).add("report_files", []).dir, out
    )
    for table in ("drift", "baseline", "data_quality"):
        assert plans[table].count("Scan ExistingRDD") == 1
        assert not re.search(r"Aggregate\(keys?=\[[^\]]*value#", plans[table])


def test_batch_monitor_profiles_cleaned_reference_and_current_data_separately(
    spark, tables, out
):
    rentals = [
        make_rental(instant, yr=instant // 200, temp=instant / 300, hr=instant % 24)
        for instant in range(300)
    ]
    # Synthetic edge cases: exact duplicates, a duplicate key with a different count, null keys and invalid readings.
    edge_cases = [
        *rentals[:50],
        make_rental(0, cnt=11),
        make_rental(None),
        make_rental(300, yr=None),
        make_rental(301, yr=1, temp=math.nan),
    ]
    monitor_batch_drift(
        spark,
        tables.add("hourly_rentals", rentals + edge_cases).add("report_files", []).dir,
        out,
    )

    clean = tables.clean()
    samples = {
        "reference": clean.query("yr == 0 and u < 0.05"),
        "current": clean.query("yr == 1"),
    }
    profiles = read_parquet_rows(f"{out}/data_quality")
    assert len(profiles) == 2 * 12
    for row in profiles:
        values = samples[row["side"]][row["column_name"]]
        actual = [
            row[name]
            for name in (
                "n",
                "n_missing",
                "n_distinct",
                "min_value",
                "p50",
                "max_value",
            )
        ]
        assert actual == pytest.approx(
            [
                len(values),
                0,
                values.nunique(),
                values.min(),
                values.median(),
                values.max(),
            ]
        )
    for table, comparison in (
        ("drift", samples["current"]),
        ("baseline", clean.query("yr == 0 and 0.05 <= u < 0.1")),
    ):
        temp_drift = index_by("column_name", read_parquet_rows(f"{out}/{table}"))[
            "temp"
        ]
        distance = drift_distance("temp", samples["reference"].temp, comparison.temp)
        assert (temp_drift["n_current"], temp_drift["distance"]) == (
            len(comparison),
            pytest.approx(distance),
        )


@pytest.mark.parametrize("has_train_rows", [True, False])
def test_batch_monitor_calls_is_empty_only_if_fit_finds_no_rows(
    spark, tables, out, monkeypatch, has_train_rows
):
    dataframe_cls = type(spark.range(0))
    is_empty_calls = []
    is_empty = dataframe_cls.isEmpty
    monkeypatch.setattr(
        dataframe_cls, "isEmpty", lambda df: is_empty_calls.append(df) or is_empty(df)
    )
    tables.add(
        "hourly_rentals",
        [
            make_rental(instant, yr=instant // 200, temp=instant / 300)
            for instant in range(300)
        ],
    )
    settings = (
        DEFAULTS if has_train_rows else DEFAULTS.updated(split={"test_share": 1.0})
    )
    (summary,) = records(
        monitor_batch_drift(spark, tables.add("report_files", []).dir, out, settings)
    )

    assert (summary["skipped"], summary["drifted_features"]) == (False, ["temp"])
    assert bool(document(f"{out}/drift_summary.json")["scored_with"]) == has_train_rows
    assert (
        Path(out, "model").exists()
        == Path(out, "regression_quality").exists()
        == has_train_rows
    )
    assert bool(is_empty_calls) != has_train_rows


def test_online_check_records_a_run_for_each_checked_city(spark, tables, out):
    with pytest.raises(InputError, match="prediction_log, scored_hours"):
        online_drift_check(spark, tables.dir, out)

    tables.add(
        "scored_hours", [make_scored_hour(key, prediction=150.0) for key in range(40)]
    )
    tables.add(
        "prediction_log",
        [
            make_log_record(str(n), n, temp=0.9, city_id=1 if n < 35 else 2)
            for n in range(40)
        ],
    )
    results_by_city = index_by("city_id", online_drift_check(spark, tables.dir, out))

    assert (results_by_city[1]["status"], results_by_city[2]["status"]) == (
        "ok",
        "too_few_rows",
    )
    reports = map(json.loads, read_output_lines(f"{out}/column_report"))
    assert [report["column_name"] for report in reports if report["drifted"]] == [
        "temp"
    ]
    (run,) = read_parquet_rows(f"{out}/tracking_runs.parquet")
    assert run["metrics"] == {
        "share_drifted": 0.083,
        "drifted_features": 1,
        "total_features": 12,
    }
    assert run["tags"]["dataset_drift"] == "false"


def test_online_check_is_exact_with_bounded_histogram_size(
    spark, tables, out, monkeypatch
):
    reference = [key / 4 for key in range(2000)]
    served = [float(n * 7 % 400) for n in range(300)]
    tables.add(
        "scored_hours",
        [
            make_scored_hour(key, prediction=value)
            for key, value in enumerate([*reference, None])
        ],
    )
    tables.add(
        "prediction_log",
        [
            make_log_record(f"{n:03}", n // 3, prediction=value)
            for n, value in enumerate(served)
        ]
        * 2,
    )
    histogram_sizes, compare = [], monitoring.compare

    def record_size_and_compare(counts_df, *args, **kwargs):
        histogram_sizes.append(counts_df.count())
        return compare(counts_df, *args, **kwargs)

    monkeypatch.setattr(monitoring, "compare", record_size_and_compare)
    online_drift_check(spark, tables.dir, out, DEFAULTS.updated(drift={"log_tail": 32}))
    reports = {
        report["column_name"]: report
        for report in map(json.loads, read_output_lines(f"{out}/column_report"))
    }
    assert {
        (report["n_reference"], report["n_current"]) for report in reports.values()
    } == {(2000, 32)}
    assert reports["prediction"]["statistic"] == pytest.approx(
        ks_statistic(reference, served[-32:]), abs=1e-12
    )
    # The 32 predictions, the 33 intervals around them, and one value for the year and for each feature.
    assert histogram_sizes == [32 + 33 + 1 + len(FEATURES)]


def test_injected_drift_is_gaussian_clipped_and_independent_of_row_order(
    spark, rough, tables
):
    original_rows = {
        row["score_id"]: row for row in rough.rows("scored_hours") if row["yr"] == 1
    }
    perturbed_rows = index_by("score_id", inject_synthetic_drift(spark, rough.dir))
    assert perturbed_rows.keys() == original_rows.keys()
    for key, row in perturbed_rows.items():
        for name, factor, shift in (
            ("temp", 1.1, 0),
            ("hum", 0.85, 0),
            ("windspeed", 1, row["noise"]),
        ):
            value = original_rows[key][name]
            is_finite = value is not None and math.isfinite(value)
            assert row[name] == (
                min(max(value * factor + shift, 0), 1) if is_finite else None
            )

    noise = np.array([row["noise"] for row in perturbed_rows.values()])
    assert (
        abs(noise.mean()) < 0.25 / len(noise) ** 0.5
        and abs(noise.std() - 0.05) < 0.2 / len(noise) ** 0.5
    )
    assert np.mean(abs(noise) < 0.05) == pytest.approx(0.683, abs=0.03)
    tables.add("scored_hours", list(original_rows.values())[::-1])
    assert (
        index_by("score_id", inject_synthetic_drift(spark, tables.dir))
        == perturbed_rows
    )


def test_synthetic_drift_affects_only_perturbed_features(spark, small, out):
    results = index_by("feature", synthetic_drift_drill(spark, small.dir, out))
    clean = small.clean()
    reference = clean.query("yr == 0")
    current = clean.query("yr == 1")
    perturbed = current.assign(
        temp=(current.temp * 1.1).clip(0, 1), hum=current.hum * 0.85
    )
    for name in FEATURES:
        tolerance = (
            0.05 / reference.windspeed.std(ddof=0) if name == "windspeed" else 1e-9
        )
        assert results[name]["distance_before"] == pytest.approx(
            drift_distance(name, reference[name], current[name])
        )
        expected_after = drift_distance(name, reference[name], perturbed[name])
        assert results[name]["distance_after"] == pytest.approx(
            expected_after, abs=tolerance
        )
    assert (
        results["windspeed"]["distance_after"]
        != results["windspeed"]["distance_before"]
    )
    assert results["hum"]["drifted_after"]
