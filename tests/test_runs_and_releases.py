"""Test the outputs and rerun behaviour of the run tracking and model registry jobs."""

import csv
import math
from pathlib import Path

import pytest

from ridegauge.errors import InputError, VerificationError
from ridegauge.plans.housekeeping import cleanup_run_records, export_experiment_log
from ridegauge.plans.runs import runs_per_author, tuning_curves
from ridegauge.sources.sinks import read_csv
from tests.support import (
    assert_same_rows,
    index_by,
    document,
    make_experiment,
    run,
    read_parquet_rows,
    version,
    read_output_lines,
)


def test_exported_log_round_trips(spark, rough, out):
    cells = {}
    for row in rough.rows("tracking_runs"):
        uri = row["artifact_uri"] or ""
        if "mlruns" in uri.lower():
            row["artifact_uri"] = uri[uri.lower().index("mlruns") :].replace("\\", "/")
        for map_column in ("metrics", "params", "tags"):
            row |= {
                f"{map_column}.{key}": value
                for key, value in (row.pop(map_column) or {}).items()
            }
        for name, value in row.items():
            has_value = (
                math.isfinite(value)
                if isinstance(value, float)
                else value not in (None, "")
            )
            if has_value and name not in ("run_id", "parent_run_id"):
                cells[row["run_id"], name] = (
                    (None, value) if isinstance(value, float) else (str(value), None)
                )
    columns = ("run_id", "column_name", "text_value", "number_value")
    expected = [dict(zip(columns, key + values)) for key, values in cells.items()]
    assert_same_rows(
        export_experiment_log(spark, rough.dir, out), expected, tolerance=0
    )

    csv_rows = {}
    for part_path in Path(f"{out}/experiment_log").glob("part-*"):
        with part_path.open(newline="") as csv_file:
            csv_rows |= index_by("run_id", list(csv.DictReader(csv_file)))
    assert all(
        csv_rows[key][name] == text for (key, name), (text, _) in cells.items() if text
    )


@pytest.mark.parametrize(
    ("runs", "error"), [([], InputError), ([run("a", 0.8)], VerificationError)]
)
def test_export_fails_on_empty_log_or_missing_params(spark, tables, out, runs, error):
    with pytest.raises(error):
        export_experiment_log(spark, tables.add("tracking_runs", runs).dir, out)


def test_cleanup_writes_only_when_applied(spark, tables, out):
    complete_tags = {
        "stage": "train",
        "algo": "rf",
        "dataset_hash": "abc",
        "author": "me",
        "git_commit": "1",
        "note": "Enough",
    }
    incomplete_run = run(
        "a",
        0.8,
        64.125,
        run_name="brave-owl-7",
        params={"max_depth": "4"},
        tags={"kept": "yes"},
    )
    tables.add("tracking_runs", [incomplete_run, run("b", tags=complete_tags)])
    cleanup_run_records(spark, tables.dir, out).collect()
    assert not Path(out).exists()

    cleanup_run_records(spark, tables.dir, out, apply=True)
    merged = index_by("run_id", read_parquet_rows(f"{out}/runs/snapshot=1"))
    original = index_by("run_id", tables.rows("tracking_runs"))
    assert document(f"{out}/cleanup.json") == {"runs_changed": 1}
    assert merged["b"] == original["b"]
    tags = dict.fromkeys(complete_tags, "unknown") | {
        "stage": "train",
        "note": "unknown run. depth=4 test RMSE 64.13",
    }
    assert merged["a"] == original["a"] | {
        "run_name": "train__unknown__24030907",
        "tags": {"kept": "yes", **tags},
    }


def test_curves_and_ranking_are_written_with_headers(spark, tables, out):
    trial = run(
        "t", run_name="hpo_trial_3", parent_run_id="p", metrics={"cv_rmse": 7.5}
    )
    tables.add(
        "tracking_runs",
        [trial, run("a", tags={"author": "Zoë "}), run("b", tags={"author": "ZOË"})],
    )
    tuning_curves(spark, tables.dir, out)
    runs_per_author(spark, tables.dir, out)
    assert read_output_lines(f"{out}/curves")[-2:] == [
        "run_id,parent_run_id,trial,cv_rmse,best_so_far,is_best",
        "t,p,3,7.5,7.5,true",
    ]
    assert read_output_lines(f"{out}/ranking") == [
        "author,n_runs,n_experiments,author_rank",
        "zoë,2,1,1",
        "unknown,1,1,2",
    ]


@pytest.fixture
def challenged(tables):
    """Return tables with a Production model and a better-scoring, unregistered challenger run."""
    tables.add("experiments", [make_experiment(1, "demand")])
    tables.add(
        "tracking_runs", [run("old", 0.75), run("new", 0.85, 40.0, params={"k": "14"})]
    )
    tables.add(
        "model_versions",
        [version("demand", "9", "old", "Production", tags={"kept": "yes"})],
    )
    return tables.add("run_artifacts", [{"run_id": "new", "path": "model/model.bin"}])


def test_read_csv_supports_very_wide_logs(spark, tmp_path):
    headers = ['"tags.two\nlines"', *(f"tags.{i}" for i in range(21_000))]
    (tmp_path / "log.csv").write_text(f"{','.join(headers)}\n{',' * 21_000}last\n")
    log_df, columns = read_csv(spark, str(tmp_path / "log.csv"))
    assert (
        len(columns) == 21_001
        and log_df.select(columns["tags.20999"]).first()[0] == "last"
    )
