"""Windowed drift detection for served records.

Exact tests need all of a window's data, and late records can update any window. Each micro-batch
therefore appends its counts per window, column and value to ``counts``, and only the affected
windows are retested, using their accumulated counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridegauge.frames import with_columns, project, aggregate_by
from ridegauge.functions.times import window_start
from ridegauge.operators.alerts import drift_alerts, with_streaks
from ridegauge.operators.distributions import count_values
from ridegauge.operators.two_sample import (
    compare_windows,
    flag_by_test,
    reference_curve,
)
from ridegauge.schema import CODE_COLUMNS, CONTINUOUS, FEATURES
from ridegauge.session import cached, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.files import exists
from ridegauge.sources.sinks import write_table
from ridegauge.sources.tables import read_deduplicated
from ridegauge.streaming.runner import read_deduplicated_stream, run_stream
from ridegauge.streaming.tables import WindowedTable

SECONDS_PER_HOUR = 3600
SALTS_PER_PARTITION = 8

# A constant pseudo-column, counted like the others, whose weight gives the record count.
_RECORDS = "records"
_IS_RECORD_COUNT = f"column_name = '{_RECORDS}'"
_TESTS_SCHEMA = (
    "window_start timestamp, column_name string, test string, n_current bigint, "
    "statistic double, drifted boolean"
)
_ALERTS_SCHEMA = "city_id bigint, window_start timestamp, n_current bigint, drift_share double, alert boolean"


@dataclass(frozen=True)
class _MonitorSpec:
    """Grouping keys, window duration and columns to compare against the reference."""

    keys: tuple[str, ...]
    seconds: int
    columns: tuple[str, ...]


@dataclass(frozen=True)
class _BatchDriftResult:
    """A batch's testable ``windows`` and their ``tests``. No window starts before ``earliest`` (epoch seconds)."""

    batch: int
    earliest: int
    windows: DataFrame
    tests: DataFrame


def stream_window_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test each hour's served inputs and predictions against the reference, column by column.

    A window is written to the ``drift`` table once it has enough records, and late records update it.
    """
    out_dir = output_folder(spark, out_dir, "stream_window_drift")
    table = WindowedTable(f"{out_dir}/drift", StructType.fromDDL(_TESTS_SCHEMA))
    watch = _MonitorSpec((), SECONDS_PER_HOUR, (*CODE_COLUMNS, *CONTINUOUS))
    _run_drift_stream(
        spark,
        data_dir,
        out_dir,
        settings,
        watch,
        lambda result: table.write(result.tests, result.batch),
    )
    return table.newest(spark, ("window_start", "column_name"))


def stream_drift_escalation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor input drift per city in six-hour windows and flag retraining after consecutive alerts.

    ``alerts`` stores each window's alert status and ``history`` adds the streaks. Streaks are recomputed
    from the statuses rather than incremented, so batch replays are idempotent, and a late record
    that changes a window's status also corrects the subsequent streaks.
    """
    out_dir = output_folder(spark, out_dir, "stream_drift_escalation")
    drift_settings = settings.drift
    watch = _MonitorSpec(("city_id",), 6 * SECONDS_PER_HOUR, FEATURES)
    keys = ("city_id", "window_start")
    alerts_table = WindowedTable(
        f"{out_dir}/alerts", StructType.fromDDL(_ALERTS_SCHEMA)
    )
    history_table = WindowedTable(
        f"{out_dir}/history",
        StructType.fromDDL(f"{_ALERTS_SCHEMA}, streak int, retrain boolean"),
    )

    def update_alerts_and_history(result: _BatchDriftResult) -> None:
        session = result.tests.sparkSession
        earliest_start = result.earliest
        flags_df = result.windows.join(
            result.tests.drop("n_current"), list(keys), "left"
        )
        alerts_table.write(
            drift_alerts(flags_df, [*keys, "n_current"], drift_settings), result.batch
        )

        # Recompute streaks from the earliest affected window, carrying over the preceding window's streak.
        revisions_df = aggregate_by(
            result.windows, ["city_id"], revised_from="min(window_start)"
        )
        prior_streaks_df = project(
            history_table.newest(session, keys, [earliest_start - watch.seconds]),
            "city_id",
            carried="streak",
        )
        alerts_df = alerts_table.newest(
            session,
            keys,
            [
                start
                for start in alerts_table.windows(session)
                if start >= earliest_start
            ],
        )
        window_index = (
            f"(unix_seconds(window_start) - {earliest_start}) DIV {watch.seconds}"
        )
        recomputed_df = with_streaks(
            alerts_df.join(revisions_df, "city_id"), ["city_id"], window_index
        )
        streaks_df = with_columns(
            recomputed_df.filter("window_start >= revised_from").join(
                prior_streaks_df, "city_id", "left"
            ),
            streak=f"streak + IF(streak > {window_index}, coalesce(carried, 0), 0)",
        )
        history_table.write(
            with_columns(
                streaks_df, retrain=f"streak >= {drift_settings.retrain_streak}"
            ),
            result.batch,
        )

    _run_drift_stream(
        spark, data_dir, out_dir, settings, watch, update_alerts_and_history
    )
    return history_table.newest(spark, keys)


def _run_drift_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings,
    watch: _MonitorSpec,
    on_retest: Callable[[_BatchDriftResult], object],
) -> None:
    """Run the stream, passing each batch's testable windows and test results to ``on_retest``."""
    window_keys = [*watch.keys, "window_start"]
    drift_settings = settings.drift
    reference_df = _get_or_create_reference(
        spark, data_dir, f"{out_dir}/reference_curve", watch
    )
    records_df = with_columns(
        read_deduplicated_stream(
            spark,
            data_dir,
            "prediction_log",
            settings.streams,
            (*watch.keys, *watch.columns),
        ),
        window_start=window_start("logged_at", watch.seconds),
    )
    schema = _value_counts(records_df, window_keys, watch).schema
    counts_table = WindowedTable(f"{out_dir}/counts", schema)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with cached(_value_counts(rows, window_keys, watch)) as batch_counts_df:
            affected_windows_df = batch_counts_df.filter(_IS_RECORD_COUNT).select(
                *window_keys
            )
            window_starts = [
                start
                for (start,) in affected_windows_df.selectExpr(
                    "unix_seconds(window_start)"
                )
                .distinct()
                .collect()
            ]
            if not window_starts:
                return
            counts_table.write(batch_counts_df, batch_id)
            affected_counts_df = _counts_within(
                counts_table.read(rows.sparkSession, window_starts), affected_windows_df
            )
            with cached(
                aggregate_by(
                    affected_counts_df,
                    [*window_keys, "column_name", "value"],
                    weight="sum(weight)",
                )
            ) as totals_df:
                batch_reference_df = (
                    _counts_within(
                        reference_df, affected_windows_df.select(*watch.keys).distinct()
                    )
                    if watch.keys
                    else reference_df
                )
                window_sizes_df = totals_df.filter(
                    f"{_IS_RECORD_COUNT} AND weight >= {drift_settings.min_rows}"
                )
                testable_windows_df = window_sizes_df.join(
                    reference_df, [*watch.keys, "column_name"], "left_semi"
                )
                statistics_df = compare_windows(
                    batch_reference_df,
                    totals_df.filter(f"NOT {_IS_RECORD_COUNT}"),
                    watch.keys,
                    "window_start",
                )
                tests_df = flag_by_test(
                    statistics_df.join(testable_windows_df, window_keys, "left_semi"),
                    CONTINUOUS,
                    drift_settings,
                )
                on_retest(
                    _BatchDriftResult(
                        batch_id,
                        min(window_starts),
                        project(testable_windows_df, *window_keys, n_current="weight"),
                        tests_df,
                    )
                )

    run_stream(records_df, process_batch, out_dir, settings.streams)


def _get_or_create_reference(
    spark: SparkSession, data_dir: str, path: str, watch: _MonitorSpec
) -> DataFrame:
    """Load the reference distribution, building it only on the first run so all windows share a baseline."""
    scored_df = read_deduplicated(
        spark, data_dir, "scored_hours", *watch.keys, *watch.columns, where="yr = 0"
    )
    curve_df = reference_curve(_value_counts(scored_df, watch.keys, watch), watch.keys)
    if exists(spark, f"{path}/_SUCCESS"):
        return spark.read.schema(curve_df.schema).parquet(path)
    return write_table(curve_df, path)


def _counts_within(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter ``counts`` to the given ``groups`` with a salted semi join.

    The data may be skewed to one window or city, and adaptive query execution is unavailable in streams. The
    counts are therefore salted by column and value, and each group is replicated for every salt.
    """
    n_salts = SALTS_PER_PARTITION * int(
        counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = with_columns(counts, salt=f"pmod(hash(column_name, value), {n_salts})")
    replicated_df = with_columns(groups, salt=f"explode(sequence(0, {n_salts - 1}))")
    return salted_df.join(replicated_df, replicated_df.columns, "left_semi").select(
        *counts.columns
    )


def _value_counts(
    rows: DataFrame, keys: Sequence[str], watch: _MonitorSpec
) -> DataFrame:
    value_exprs = {_RECORDS: "0", **{name: name for name in watch.columns}}
    return count_values(rows, keys, value_exprs).filter("value IS NOT NULL")
