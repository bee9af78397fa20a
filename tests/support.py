"""Shared test helpers: table directories, row builders and assertions."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegauge.schema import FEATURES
from ridegauge.settings import DEFAULTS
from ridegauge.sources.tables import SCHEMAS
from ridegauge.sql_definitions import expand_sql

NOON = datetime(2025, 1, 6, 12, tzinfo=UTC)
DEFAULT_CONDITIONS = {
    **{
        "season": 1,
        "yr": 0,
        "mnth": 4,
        "hr": 8,
        "holiday": 0,
        "weekday": 1,
        "workingday": 1,
    },
    **{"weathersit": 1, "temp": 0.5, "atemp": 0.45, "hum": 0.6, "windspeed": 0.2},
}
FEATURE_RECORD = {name: DEFAULT_CONDITIONS[name] for name in FEATURES}
# Small ensembles and a small hyperparameter search that must still pass the production quality gate.
FAST_SETTINGS = DEFAULTS.updated(
    trees={"max_iter": 3},
    forest={"max_iter": 10},
    boosting={"max_iter": 4, "learning_rate": 0.5},
    search={
        **{"trials": 4, "folds": 2},
        "space": {
            **{
                "max_iter": [1, 3],
                "learning_rate": [0.5],
                "max_depth": [5],
                "max_leaf_nodes": [63],
            },
            **{"min_samples_leaf": [10], "l2_regularization": [0.0, 1.0]},
        },
    },
)


class Tables:
    """A directory of Parquet input tables, read and written without Spark."""

    def __init__(self, folder: Path):
        self.folder, self.dir = folder, str(folder)

    def add(self, name: str, rows: list[dict]) -> "Tables":
        """Append rows to a table as one Parquet file, filling missing columns with null."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = table_dir / f"_{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
        temp_path.rename(table_dir / temp_path.name.removeprefix("_"))
        return self

    def rows(self, name: str) -> list[dict]:
        return read_parquet_rows(self.folder / f"{name}.parquet")

    def distinct(self, name: str, *key_columns: str) -> list[dict]:
        return list(
            {
                tuple(row[column] for column in key_columns): row
                for row in self.rows(name)
            }.values()
        )

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
            return connection.sql(expand_sql(statement)).to_arrow_table()

    def clean(self) -> pd.DataFrame:
        """Return the cleaned rentals with their sampling value ``u`` and assigned ``split``."""
        return self.sql("FROM {{clean_rentals}} ORDER BY instant").to_pandas()


def read_parquet_rows(path: str | Path) -> list[dict]:
    return pq.read_table(path).to_pylist(maps_as_pydicts="strict")


def document(path: str) -> dict:
    return json.loads(Path(path).read_text())


def read_output_lines(output_dir: str) -> list[str]:
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def records(result: DataFrame | pa.Table | pd.DataFrame | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pd.DataFrame):
        result = pa.Table.from_pandas(result, preserve_index=False)
    return (
        result.to_pylist(maps_as_pydicts="strict")
        if isinstance(result, pa.Table)
        else result
    )


def to_pandas(result) -> pd.DataFrame:
    return pd.DataFrame(records(result))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def index_by(key: str, result) -> dict:
    return {row[key]: row for row in records(result)}


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, records(result)), key=_row_sort_key)
        for result in (actual, expected)
    )
    assert expected_rows, "nothing to compare"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_row(row: dict) -> dict:
    def normalize_value(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return float(value) if isinstance(value, Decimal) else value

    return {name: normalize_value(value) for name, value in sorted(row.items())}


def _row_sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def make_rental(instant: int, **changes) -> dict:
    base_fields = {
        "instant": instant,
        "city_id": 1,
        "station_id": 1,
        "dteday": "2023-04-03",
    }
    return {
        **base_fields,
        **DEFAULT_CONDITIONS,
        "casual": 2,
        "registered": 8,
        "cnt": 10,
        **changes,
    }


def make_scored_hour(score_id: int, **changes) -> dict:
    base_fields = {"score_id": score_id, "city_id": 1, "model_version": "v1"}
    return {
        **base_fields,
        **DEFAULT_CONDITIONS,
        "target": 10,
        "prediction": 12.0,
        **changes,
    }


def make_log_record(
    request_id: str, minutes: float = 0, delay: float = 0, **changes
) -> dict:
    """Build a prediction record logged ``minutes`` after noon that reaches the collector ``delay`` minutes later."""
    logged_at = NOON + timedelta(minutes=minutes)
    return {
        **{
            "request_id": request_id,
            "record_no": 0,
            "city_id": 1,
            "endpoint": "/predict",
        },
        **{
            "logged_at": logged_at,
            "arrived_at": logged_at + timedelta(minutes=delay),
            "model_version": "v1",
        },
        **{
            **FEATURE_RECORD,
            "prediction": 150.0,
            "confidence": 0.9,
            "latency_ms": 20.0,
            **changes,
        },
    }


def make_request(request_id: str, body, endpoint: str = "/predict") -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "request_id": request_id,
        "city_id": 1,
        "received_at": NOON,
        "endpoint": endpoint,
        "body": text,
    }


def make_scrape(instance: str, seconds: float, body: str | None) -> dict:
    return {
        "instance": instance,
        "scraped_at": NOON + timedelta(seconds=seconds),
        "body": body,
    }


def make_report(
    report_id: int, file_name: str, content, monitor_id: int = 1, day: int = 1
) -> dict:
    text = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    file_metadata = {
        "window_day": date(2024, 3, day),
        "written_at": NOON,
        "file_name": file_name,
    }
    return {
        "report_id": report_id,
        "monitor_id": monitor_id,
        **file_metadata,
        "content": text,
    }


def make_feature_scores_document(**scores) -> dict:
    ranked = [{"feature": name, "f_score": score} for name, score in scores.items()]
    return {"k_selected": 14, "all_features_ranked_by_f_score": ranked}


def make_drift_document(**flags) -> dict:
    columns = {name: {"drift_detected": flag} for name, flag in flags.items()}
    return {
        "metrics": [
            {"metric": "DataDriftTable", "result": {"drift_by_columns": columns}}
        ]
    }


def run(
    run_id: str, r2: float | None = None, rmse: float | None = 50.0, **changes
) -> dict:
    metrics = {} if r2 is None else {"test_r2": r2, "test_rmse": rmse}
    base_fields = {
        "run_id": run_id,
        "experiment_id": 1,
        "run_name": "named by hand",
        "status": "FINISHED",
    }
    return {
        **base_fields,
        "start_time": 1_709_967_900_750,
        "metrics": metrics,
        **changes,
    }


def make_experiment(
    experiment_id: int, model_name: str | None, purpose: str = "training"
) -> dict:
    return {
        "experiment_id": experiment_id,
        "name": "study",
        "purpose": purpose,
        "model_name": model_name,
    }


def version(
    model_name: str,
    version_number: str,
    run_id: str | None,
    stage: str | None = "None",
    **changes,
) -> dict:
    base_fields = {
        "model_name": model_name,
        "version": version_number,
        "run_id": run_id,
        "current_stage": stage,
    }
    return {**base_fields, "source": "elsewhere", "creation_time": 1, **changes}
