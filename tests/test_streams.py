"""Test that streaming results do not depend on micro-batch boundaries, interruptions or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegauge.cli import discover_jobs
from ridegauge.frames import create_dataframe
from ridegauge.plans.telemetry import recent_predictions
from ridegauge.session import session_options
from ridegauge.settings import DEFAULTS
from ridegauge.sql_definitions import sql_definitions
from ridegauge.streaming import drift
from ridegauge.streaming.drift import stream_drift_escalation
from ridegauge.streaming.ingest import stream_log_ingest
from ridegauge.streaming.serving import serve_request_stream
from ridegauge.streaming.tables import AppendTable, UpsertTable, WindowedTable
from ridegauge.streaming.telemetry import (
    stream_inference_counts,
    stream_window_averages,
)
from tests.support import (
    FEATURE_RECORD,
    assert_same_rows,
    make_log_record,
    records,
    make_request,
    make_scored_hour,
    read_parquet_rows,
)

SOURCE_TABLES = {
    "stream_log_ingest": "prediction_log",
    "stream_histogram_rates": "prediction_log",
    "stream_running_stats": "prediction_log",
    "stream_window_drift": "prediction_log",
    "stream_drift_escalation": "prediction_log",
    "stream_latest_gauges": "metric_scrapes",
    "stream_target_uptime": "metric_scrapes",
}


def interrupt_before_commit(monkeypatch, run_stream) -> None:
    """Run a stream and inject a failure after its next write, before the micro-batch is committed."""

    def fail_after(write):
        def write_and_fail(*args):
            write(*args)
            raise InterruptedError

        return write_and_fail

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        for table_cls in (AppendTable, WindowedTable):
            patch.setattr(table_cls, "write", fail_after(table_cls.write))
        run_stream()


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_restart_with_late_and_duplicate_rows(
    spark, small, tables, out, monkeypatch, name
):
    job = discover_jobs()[name]
    rows = small.rows(SOURCE_TABLES[name])
    random.Random(1).shuffle(rows)
    tables.add("scored_hours", small.rows("scored_hours")).add(
        SOURCE_TABLES[name], rows[: len(rows) * 2 // 3]
    )
    job(spark, tables.dir, out)
    tables.add(SOURCE_TABLES[name], rows[len(rows) // 3 :])
    interrupt_before_commit(monkeypatch, lambda: job(spark, tables.dir, out))
    assert_same_rows(job(spark, tables.dir, out), small.sql(sql_definitions()[name]))


def test_running_stream_processes_new_files(spark, small, tables, out):
    settings = DEFAULTS.updated(streams={"interval": "1 second"})
    rows = small.rows("prediction_log")
    tables.add("prediction_log", rows[::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_window_averages, spark, tables.dir, out, settings)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            tables.add("prediction_log", rows)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result(), small.sql(sql_definitions()["stream_window_averages"])
    )


def test_late_records_update_drift_status_and_subsequent_streaks(spark, tables, out):
    def make_window_records(
        window_index: int, id_prefix: str, n_records: int, **overrides
    ) -> list[dict]:
        return [
            make_log_record(f"{id_prefix}-{n}", 360 * window_index, **overrides)
            for n in range(n_records)
        ]

    def compute_streaks() -> list[int]:
        history_df = stream_drift_escalation(
            spark, tables.dir, out, DEFAULTS.updated(streams={"files_per_batch": 1})
        )
        return [row.streak for row in history_df.orderBy("window_start").collect()]

    drifted = {"temp": 0.9, "hum": 0.9, "windspeed": 0.9}
    tables.add("scored_hours", [make_scored_hour(key) for key in range(40)])
    tables.add("prediction_log", make_window_records(2, "c", 30, **drifted))
    tables.add(
        "prediction_log",
        make_window_records(0, "a", 30, **drifted)
        + make_window_records(1, "b", 30, **drifted),
    )
    assert compute_streaks() == [1, 2, 3]
    tables.add("prediction_log", make_window_records(1, "late", 600))
    assert compute_streaks() == [1, 0, 1]


def test_requests_are_served_exactly_once(spark, small, tables, out, monkeypatch):
    night = {**FEATURE_RECORD, "hr": 3}
    rush_hour = {**FEATURE_RECORD, "hr": "17"}
    first_batch = [
        make_request("night", night),
        make_request(
            "mixed", {"records": [rush_hour, {**rush_hour, "hum": 2}]}, "/predict/batch"
        ),
    ]
    second_batch = [
        make_request("both", {"records": [rush_hour, night]}, "/predict/batch"),
        make_request("cut", "{"),
    ]
    tables.add("hourly_rentals", small.rows("hourly_rentals")).add(
        "predict_requests", first_batch
    )
    serve_request_stream(spark, tables.dir, out)
    tables.add(
        "predict_requests",
        [
            *first_batch,
            *second_batch,
            make_request("what-if", night, "/api/scenario/hourly"),
        ],
    )
    interrupt_before_commit(
        monkeypatch, lambda: serve_request_stream(spark, tables.dir, out)
    )

    log = records(
        serve_request_stream(spark, tables.dir, out).orderBy("request_id", "record_no")
    )
    assert [(row["request_id"], row["record_no"], row["hr"]) for row in log] == [
        ("both", 0, 17),
        ("both", 1, 3),
        ("night", 0, 3),
    ]
    assert log[0]["prediction"] > 100 and log[1]["output_class"] == "very_low"
    assert (
        log[1] | {"request_id": "night", "record_no": 0} == log[2]
        and 0 < log[1]["confidence"] < 1
    )
    rejected = sorted(
        (row["request_id"], row["verdict"], *row["bad_fields"])
        for row in read_parquet_rows(f"{out}/quarantine")
    )
    assert rejected == [("cut", "malformed"), ("mixed", "bad_record", "hum")]
    assert recent_predictions(spark, out).count() == 3


def test_horizon_setting_does_not_drop_late_rows(spark, tables, out):
    settings = DEFAULTS.updated(streams={"horizon": "1 hour"})
    for rows in (
        [make_log_record("now")],
        [
            make_log_record("now"),
            make_log_record("late", -30, 30),
            make_log_record("beyond", -100, 100),
        ],
    ):
        tables.add("prediction_log", rows)
        counts = records(
            stream_inference_counts(spark, tables.dir, f"{out}/counts", settings)
        )
        routed = records(stream_log_ingest(spark, tables.dir, f"{out}/log", settings))
    assert sorted((row["window_start"].minute, row["n"]) for row in counts) == [
        (0, 1),
        (20, 1),
        (30, 1),
    ]
    destinations = sorted((row["request_id"], row["destination"]) for row in routed)
    assert destinations == [("beyond", "late"), ("late", "late"), ("now", "accepted")]


def test_counts_for_single_city_and_window_avoid_partition_skew(
    spark, tables, out, monkeypatch
):
    original_fn = drift._counts_within
    partition_sizes = []

    def record_partition_sizes(counts, groups):
        partition_sizes.append(
            [
                row[1]
                for row in original_fn(counts, groups)
                .groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return original_fn(counts, groups)

    monkeypatch.setattr(drift, "_counts_within", record_partition_sizes)
    tables.add(
        "scored_hours", [make_scored_hour(n, temp=n / 2000) for n in range(2000)]
    )
    tables.add(
        "prediction_log", [make_log_record(str(n), temp=n / 2000) for n in range(2000)]
    )
    with session_options(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert stream_drift_escalation(spark, tables.dir, out).first().n_current == 2000
    assert len(partition_sizes) == 2 and all(
        len(sizes) == 4 and max(sizes) < 0.4 * sum(sizes) for sizes in partition_sizes
    )


def test_windowed_table_reads_only_requested_windows(spark, out):
    def make_batch(value: int, *starts: int):
        starts_df = spark.range(1).select(F.explode(F.lit(list(starts))).alias("start"))
        return starts_df.selectExpr(
            "timestamp_seconds(start) AS window_start", f"{value} AS value"
        )

    table = WindowedTable(out, StructType.fromDDL("window_start timestamp, value int"))
    assert table.read(spark).isEmpty()
    for batch_id, starts in ((0, (-60, 0)), (1, (0, 60)), (1, (0, 60))):
        table.write(make_batch(batch_id, *starts), batch_id)
    assert [
        row.value
        for row in table.newest(spark, ["window_start"])
        .orderBy("window_start")
        .collect()
    ] == [0, 1, 1]
    assert (
        len(table.read(spark, [60, 120]).inputFiles()) == 1
        and table.read(spark).count() == 4
    )


def test_upserts_are_preserved_across_compaction_and_batch_replay(spark, out):
    schema = "key int, value int"
    table = UpsertTable(out, StructType.fromDDL(schema), ("key",), merge_every=2)
    expected = {}
    assert table.read(spark).isEmpty()
    for batch_id in (0, 1, 2, 2, 3):
        updates = {batch_id: batch_id, batch_id + 1: batch_id}
        table.write(
            create_dataframe(
                spark, [{"key": k, "value": v} for k, v in updates.items()], schema
            ),
            batch_id,
        )
        expected |= updates
        assert sorted(map(tuple, table.read(spark).collect())) == sorted(
            expected.items()
        )


def test_compaction_rewrites_only_batches_in_its_tier(spark, out):
    schema = "key int, value int"
    table = UpsertTable(out, StructType.fromDDL(schema), ("key",), merge_every=3)
    for batch_id in range(14):
        table.write(
            create_dataframe(
                spark,
                [{"key": key, "value": batch_id} for key in (-1, batch_id)],
                schema,
            ),
            batch_id,
        )
    keys_by_batch = {
        batch_id: sorted(
            row["key"] for row in read_parquet_rows(f"{out}/batch={batch_id}")
        )
        for batch_id in (6, 9, 12)
    }
    assert keys_by_batch == {
        6: [-1, 4, 5, 6],
        9: [-1, *range(1, 10)],
        12: [-1, 10, 11, 12],
    }
    assert dict(table.read(spark).collect()) == {
        -1: 13,
        **{batch_id: batch_id for batch_id in range(14)},
    }
    assert {path.split("/")[-2] for path in table.read(spark).inputFiles()} == {
        f"batch={n}" for n in (0, 9, 12, 13)
    }
