"""Operational drift checks: batch monitoring and an online check of the latest served predictions."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridegauge.errors import InputError
from ridegauge.formats.report_documents import DRIFT_SUMMARY_FILE
from ridegauge.frames import (
    with_columns,
    join_summary,
    unpivot_columns,
    project,
    create_dataframe,
    aggregate_by,
)
from ridegauge.functions.literals import sql_string_list, sql_map, quoted
from ridegauge.functions.numbers import finite_or_null, is_finite
from ridegauge.functions.text import first_matching_label
from ridegauge.functions.times import iso_seconds
from ridegauge.ml.model import DemandModel
from ridegauge.ml.store import load_model
from ridegauge.ml.tracking import now_millis, record_experiment
from ridegauge.operators.accuracy import error_profile
from ridegauge.operators.alerts import (
    NOT_INPUTS,
    dataset_verdict,
    drift_alerts,
    input_weights,
)
from ridegauge.operators.distributions import count_values, profile
from ridegauge.operators.splits import is_reference
from ridegauge.operators.telemetry import latest_records
from ridegauge.operators.two_sample import (
    bucketize_values,
    union_samples,
    compare,
    compare_windows,
    flag_by_distance,
    flag_by_test,
    repartition_by_slice,
    reference_curve,
    count_values_by_sample,
)
from ridegauge.schema import CODE_COLUMNS, CONTINUOUS, FEATURES, TARGET, WEATHER_COLUMNS
from ridegauge.session import cached, checkpoint, run_concurrently, output_folder
from ridegauge.settings import DEFAULTS, Drift, Settings
from ridegauge.sources.files import exists, write_document
from ridegauge.sources.reports import read_scores
from ridegauge.sources.sinks import write_json_lines, write_table
from ridegauge.sources.tables import (
    SCHEMAS,
    append_rows,
    missing_tables,
    read_with_duplicates,
    read_deduplicated,
    read_modelling_rows,
    require_tables,
)

COLUMN_REPORT_SCHEMA = (
    "city_id bigint, column_name string, test string, n_reference bigint, n_current int, "
    "statistic double, drifted boolean"
)

_LOGGED_COLUMNS = (*CODE_COLUMNS, *CONTINUOUS)
_IS_REFERENCE_OR_CURRENT = "side IN ('reference', 'current')"
_SUMMARY_SCHEMA = (
    "n_reference bigint, n_current bigint, skipped boolean, drifted_features array<string>, "
    "unweighted_share double, drift_share double, alert boolean, severity string"
)


def monitor_batch_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare production with half of the reference set and alert on the weighted share of drifted features.

    Features are weighted by the latest stored feature scores. Besides ``drift_summary.json``, the job writes
    ``drift`` (per feature), ``baseline`` (against the other half, where no drift is expected),
    ``data_quality`` and ``regression_quality``. The last scores both samples with the model in
    ``model_dir``, or with a ridge baseline that the job fits and saves first. The summary records that model as
    ``scored_with``, which is null if scoring was skipped because there were no training rows.

    If either sample is empty, the summary is marked as skipped. A missing input does the same, then fails the job.
    """
    out_dir = output_folder(spark, out_dir, "monitor_batch_drift")
    summary_path = f"{out_dir}/{DRIFT_SUMMARY_FILE}"
    missing = missing_tables(spark, data_dir, "hourly_rentals", "report_files")
    if model_dir and not exists(spark, model_dir):
        missing.append(model_dir)
    if missing:
        write_document(
            spark, summary_path, {"skipped": True, "missing_inputs": missing}
        )
        raise InputError(f"monitoring skipped, missing inputs: {', '.join(missing)}")

    reference_halves = {
        "reference": is_reference(settings.split, Fraction(1, 2)),
        "other_half": "split = 'reference'",
    }
    side = first_matching_label({"current": "yr = 1", **reference_halves})
    row_filter = "side IS NOT NULL" if model_dir else "split != 'test'"
    with cached(
        with_columns(read_modelling_rows(spark, data_dir, settings), side=side).filter(
            row_filter
        )
    ) as rows:
        count_exprs = {
            f"in_{name}": f"count_if(side = '{name}')"
            for name in ("current", *reference_halves)
        }
        counts = checkpoint(
            count_values(
                rows.filter("side IS NOT NULL"), [], (*FEATURES, TARGET), **count_exprs
            )
        )
        size_exprs = {
            f"n_{name}": _sample_size(name) for name in ("reference", "current")
        }
        summary = (
            aggregate_by(counts.filter(f"column_name = '{TARGET}'"), [], **size_exprs)
            .first()
            .asDict()
        )
        summary["skipped"] = not all(summary.values())
        if not summary["skipped"]:
            latest_scores = (
                read_scores(spark, data_dir)
                .orderBy("report_id", ascending=False)
                .limit(1)
            )
            alert_result, *_, scored_with = run_concurrently(
                spark,
                lambda: _evaluate_drift_alert(
                    counts, input_weights(latest_scores), settings.drift, out_dir
                ),
                lambda: _write_drift(
                    counts, "other_half", settings.drift, f"{out_dir}/baseline"
                ),
                lambda: _write_data_quality(counts, f"{out_dir}/data_quality"),
                lambda: _write_model_quality(rows, settings, model_dir, out_dir),
            )
            summary |= {**alert_result, "scored_with": scored_with}
    write_document(spark, summary_path, _summary_document(summary, settings.drift))
    return create_dataframe(spark, [summary], _SUMMARY_SCHEMA)


def usable_drift_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, find the columns that have finite values in both the reference data and the prediction log.

    Only those can be tested, and a city is testable only if at least one of them is a model input.
    """
    reference = read_deduplicated(
        spark,
        data_dir,
        "scored_hours",
        "city_id",
        *_LOGGED_COLUMNS,
        "target",
        where="yr = 0",
    )
    samples = union_samples(
        reference,
        read_deduplicated(
            spark, data_dir, "prediction_log", "city_id", *_LOGGED_COLUMNS
        ),
    )
    count_exprs = {
        name: f"struct(count_if(NOT is_current AND {is_finite(name)}) AS n_reference, "
        f"count_if(is_current AND {is_finite(name)}) AS n_current)"
        for name in (*_LOGGED_COLUMNS, "target")
    }
    city_counts = aggregate_by(samples, ["city_id"], **count_exprs)
    is_testable = " OR ".join(
        f"least({name}.*) > 0" for name in (*CODE_COLUMNS, *WEATHER_COLUMNS)
    )
    column_counts = unpivot_columns(
        with_columns(city_counts, city_testable=is_testable),
        ["city_id", "city_testable"],
        count_exprs,
    )
    return column_counts.selectExpr(
        "city_id",
        "column_name",
        "value.*",
        "least(value.*) > 0 AS usable",
        "city_testable",
    )


def online_drift_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    drift_reference: str | None = None,
) -> DataFrame:
    """Test each city's latest logged predictions for drift against its reference data.

    The reference is either the city's held-out hours in ``scored_hours`` or the shared ``drift_reference`` written
    during training. ``status`` is 'too_few_rows' or 'no_overlap' when no test is possible. ``column_report`` holds
    every test result as JSON, and each tested city is logged as a run of the model's drift experiment.
    """
    require_tables(
        spark,
        data_dir,
        "prediction_log",
        *([] if drift_reference else ["scored_hours"]),
    )
    if drift_reference and not exists(spark, drift_reference):
        raise InputError(f"missing drift reference: {drift_reference}")
    out_dir = output_folder(spark, out_dir, "online_drift_check")
    drift = settings.drift
    prediction_log = read_with_duplicates(
        spark, data_dir, "prediction_log", "city_id", "logged_at", *_LOGGED_COLUMNS
    )
    with cached(latest_records(prediction_log, drift.log_tail)) as latest:
        city_counts = aggregate_by(latest, ["city_id"], n_current="int(count(*))")
        current = latest.join(
            city_counts.filter(f"n_current >= {drift.min_rows}"), "city_id", "left_semi"
        )
        if drift_reference:
            statistics = _compare_to_shared_reference(
                spark.read.schema(SCHEMAS["scored_hours"]).parquet(drift_reference),
                current,
            )
        else:
            reference = read_deduplicated(
                spark,
                data_dir,
                "scored_hours",
                "city_id",
                *_LOGGED_COLUMNS,
                where="yr = 0",
            )
            statistics = _compare_to_city_reference(reference, current, drift.log_tail)
        test_results = flag_by_test(statistics, CONTINUOUS, drift).select(
            *StructType.fromDDL(COLUMN_REPORT_SCHEMA).names
        )
        report = write_json_lines(test_results, f"{out_dir}/column_report")
        city_results = write_table(
            _summarize_city_drift(city_counts, report, drift), f"{out_dir}/cities"
        )
    experiment_id = record_experiment(spark, out_dir, "drift", settings.model_name)
    append_rows(
        _drift_runs(city_results.filter("status = 'ok'"), experiment_id, out_dir),
        out_dir,
        "tracking_runs",
    )
    return city_results


def _compare_to_city_reference(
    reference: DataFrame, current: DataFrame, log_tail: int
) -> DataFrame:
    """Compare each city with its own reference. If both samples have predictions, rows without one are dropped.

    Continuous values are bucketed by the city's current values, so the counts table does not grow with the reference.
    """
    has_prediction = is_finite("prediction")
    boundaries_sql = ", ".join(
        (
            f"sort_array(collect_set({finite_or_null(name)}))"
            if name in CONTINUOUS
            else "NULL"
        )
        for name in _LOGGED_COLUMNS
    )
    city_summary = aggregate_by(
        current,
        ["city_id"],
        latest_scored=f"bool_or({has_prediction})",
        points=f"array({boundaries_sql})",
    )
    city_summary = city_summary.join(
        aggregate_by(
            reference, ["city_id"], archive_scored=f"bool_or({has_prediction})"
        ),
        "city_id",
    )

    def unpivot_and_bucketize(joined: DataFrame) -> DataFrame:
        filtered = joined.filter(
            f"{has_prediction} OR NOT (latest_scored AND archive_scored)"
        )
        unpivoted = filtered.selectExpr(
            "*", f"posexplode(array({', '.join(_LOGGED_COLUMNS)})) AS (number, value)"
        )
        values = project(
            unpivoted,
            "city_id",
            "is_current",
            "number",
            "value",
            points="points[number]",
        )
        return bucketize_values(values.filter(is_finite("value")), log_tail)

    samples = union_samples(reference, current).select(
        "city_id", "is_current", *_LOGGED_COLUMNS
    )
    counts = aggregate_by(
        join_summary(
            samples, city_summary, ["city_id"], "inner", unpivot_and_bucketize
        ),
        ["city_id", "number", "value"],
        in_reference="count_if(NOT is_current)",
        in_current="count_if(is_current)",
    )
    return compare(
        with_columns(
            counts, column_name=f"array({sql_string_list(_LOGGED_COLUMNS)})[number]"
        ),
        ["city_id"],
        few_values=True,
    )


def _compare_to_shared_reference(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compare every city with a shared reference, without replicating it per city."""
    curve = reference_curve(
        count_values(reference, [], _LOGGED_COLUMNS).filter("value IS NOT NULL"), []
    )
    current_counts = count_values(current, ["city_id"], _LOGGED_COLUMNS).filter(
        "value IS NOT NULL"
    )
    return compare_windows(checkpoint(curve), current_counts, [], "city_id")


def _sample_size(side: str) -> str:
    return f"coalesce(sum(in_{side}), 0)"


def _write_drift(counts: DataFrame, side: str, drift: Drift, path: str) -> DataFrame:
    """Write each feature's distribution distance between the reference sample and the ``side`` sample."""
    observed = counts.filter(
        f"column_name != '{TARGET}' AND in_reference + in_{side} > 0"
    )
    paired_counts = project(
        observed, "column_name", "value", "in_reference", in_current=f"in_{side}"
    )
    flags = flag_by_distance(
        compare(repartition_by_slice(paired_counts, []), []), drift
    )
    columns = ("column_name", "kind", "n_reference", "n_current", "distance", "drifted")
    return write_table(project(flags, *columns, flag="int(drifted)"), path)


def _write_data_quality(counts: DataFrame, path: str) -> None:
    """Write the profile of each column in the reference window and in production."""
    unpivot_expr = (
        "stack(2, 'reference', in_reference, 'current', in_current) AS (side, weight)"
    )
    observed = project(counts, "column_name", "value", unpivot_expr).filter(
        "weight > 0"
    )
    write_table(profile(repartition_by_slice(observed, ["side"]), ["side"]), path)


def _evaluate_drift_alert(
    counts: DataFrame, weights: DataFrame, drift: Drift, out_dir: str
) -> dict:
    flags = _write_drift(counts, "current", drift, f"{out_dir}/drift").join(
        weights, "column_name", "left"
    )
    return drift_alerts(flags, [], drift, "weight").first().asDict()


def _write_model_quality(
    rows: DataFrame, settings: Settings, model_dir: str | None, out_dir: str
) -> str | None:
    """Write ``regression_quality`` and return the folder of the model used, if there is one."""
    spark = rows.sparkSession
    if model_dir is None:
        model_dir = f"{out_dir}/model"
        train = rows.filter("split = 'train'")
        try:
            DemandModel.fit_ridge(train, settings.features, settings.ridge_alpha).save(
                spark, model_dir
            )
        except InputError:
            # The fit's first pass raises on empty input, so checking only here saves successful runs an extra scan.
            if train.isEmpty():
                return None
            raise
    scored = load_model(spark, model_dir, settings.model_name).predict(
        rows.filter(_IS_REFERENCE_OR_CURRENT)
    )
    write_table(
        error_profile(scored, ["side"], TARGET), f"{out_dir}/regression_quality"
    )
    return model_dir


def _summary_document(summary: dict, drift: Drift) -> dict:
    """Build the summary document with the field names that downstream report jobs expect."""
    return {
        **summary,
        "monitoring_mode": "operational",
        "drift_share_weighted_inputs": summary.get("drift_share"),
        "drift_share_inputs_only": summary.get("unweighted_share"),
        "threshold": drift.alert_share,
        "excluded_from_share": sorted(NOT_INPUTS),
        "retrain_after_alerts": drift.retrain_streak,
    }


def _summarize_city_drift(
    city_counts: DataFrame, test_results: DataFrame, drift: Drift
) -> DataFrame:
    feature_counts = aggregate_by(
        test_results,
        ["city_id"],
        total_features="int(count(*))",
        drifted_features="int(count_if(drifted))",
        overlap="bool_or(column_name != 'prediction')",
    ).filter("overlap")
    status_conditions = {
        "too_few_rows": f"n_current < {drift.min_rows}",
        "ok": "overlap",
    }
    return project(
        city_counts.join(feature_counts, "city_id", "left"),
        "city_id",
        f"{first_matching_label(status_conditions, 'no_overlap')} AS status",
        "n_current",
        "total_features",
        "drifted_features",
        **dataset_verdict("drifted_features", "total_features", drift),
    )


def _drift_runs(city_results: DataFrame, experiment_id: int, out_dir: str) -> DataFrame:
    now = f"{now_millis()}L"
    metric_names = ("share_drifted", "drifted_features", "total_features")
    return project(
        city_results,
        run_id=f"md5(concat_ws(':', 'drift', string({now}), string(city_id)))",
        experiment_id=f"{experiment_id}L",
        parent_run_id="string(NULL)",
        run_name="concat('drift_city_', string(city_id))",
        status="'FINISHED'",
        start_time=now,
        end_time=now,
        artifact_uri=quoted(f"{out_dir}/column_report"),
        metrics=sql_map({name: f"double({name})" for name in metric_names}),
        params=sql_map({name: f"string({name})" for name in ("city_id", "n_current")}),
        tags=sql_map(
            {"dataset_drift": "string(dataset_drift)", "generated_at": iso_seconds(now)}
        ),
    )
