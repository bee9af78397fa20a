"""Tests for importing flat files into tables and for the CLI."""

import hashlib
import json
from types import SimpleNamespace

import pytest

from ridegauge import cli
from ridegauge.errors import InputError
from ridegauge.plans import imports
from ridegauge.plans.deliveries import rental_file_audit
from ridegauge.session import shared_folder
from ridegauge.settings import DEFAULTS, parse_settings
from tests.odd_rows import CSV_HEADER, make_csv_line
from tests.support import assert_same_rows, index_by, make_rental, read_parquet_rows


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_import_rentals_loads_csv_into_hourly_rentals(command, tables, tmp_path):
    source = tmp_path / "hours.csv"
    source.write_text(
        "\n".join(
            [CSV_HEADER, make_csv_line(1), make_csv_line(2, hr="3.0", temp="warm")]
        )
    )
    assert (
        command(
            "import_rentals",
            "--data-dir",
            tables.dir,
            "--source",
            source,
            "--station-id",
            7,
        )
        == 0
    )
    location = {"city_id": 0, "station_id": 7}
    expected = [
        make_rental(7_000_000_001, **location),
        make_rental(7_000_000_002, **location, hr=3, temp=None),
    ]
    assert_same_rows(tables.rows("hourly_rentals"), expected)

    source.write_text(f"{CSV_HEADER},remark\n")
    assert command("import_rentals", "--data-dir", tables.dir, "--source", source) == 1


def test_import_experiment_log_loads_csv_into_tracking_runs(spark, tables, tmp_path):
    source = tmp_path / "log.csv"
    source.write_text(
        "run_id,experiment_id,start_time,metrics.test_r2,params.max.depth,params.Max.Depth\n"
        "a,1,2024-03-09 07:05:00.750000+00:00,0.8,4,5\n"
        "b,1,1709967900750,bad,,\n"
    )
    imports.import_experiment_log(spark, tables.dir, str(source))
    runs = index_by(
        "run_id", imports.import_experiment_log(spark, tables.dir, str(source))
    )
    assert len(tables.rows("tracking_runs")) == 2
    assert (runs["a"]["metrics"], runs["a"]["params"]) == (
        {"test_r2": 0.8},
        {"max.depth": "4", "Max.Depth": "5"},
    )
    assert (runs["b"]["metrics"], runs["b"]["start_time"]) == (
        {},
        runs["a"]["start_time"],
    )


def test_release_gate_sets_the_exit_status(command, tables, tmp_path, capsys):
    paths = ("metrics.json", "model/model.bin", "preprocessor/preprocessor.bin")
    tables.add(
        "run_artifacts",
        [
            {"run_id": "a", "path": path, "content": '{"test": {"rmse": 70}}'}
            for path in paths
        ],
    )
    config = tmp_path / "settings.toml"
    config.write_text(f"[paths]\ndata_dir = '{tables.dir}'\n")

    assert (
        command(
            "require_releasable",
            "--config",
            config,
            "--run-id",
            "a",
            "--save",
            tmp_path / "result",
        )
        == 0
    )
    assert read_parquet_rows(tmp_path / "result")[0]["verdict"] == "ok"
    assert command("require_releasable", "--config", config, "--run-id", "unknown") == 1
    assert (
        command(
            "require_releasable",
            "--config",
            config,
            "--run-id",
            "a",
            "--set",
            "gate.max_rmse=70",
        )
        == 1
    )
    assert "rmse_too_high" in capsys.readouterr().err


def test_parse_settings_supports_nesting_and_rejects_unknown_keys():
    settings = parse_settings("[search.space]\nmax_depth = [3, 'none']")
    assert (
        settings.search.space.max_depth == (3, None) and settings.gate == DEFAULTS.gate
    )
    with pytest.raises(ValueError, match="min_r3"):
        parse_settings("gate.min_r3 = 1")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
