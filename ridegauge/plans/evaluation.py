"""Model evaluation: deployed models on archived predictions, and saved models on the test set."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import with_columns, create_dataframe, union_by_name, aggregate_by
from ridegauge.functions.literals import double
from ridegauge.ml.model import DemandModel
from ridegauge.ml.store import load_model
from ridegauge.operators.accuracy import (
    SUBGROUP_FIELDS,
    error_profile,
    regression_metrics,
    subgroup_metrics,
)
from ridegauge.operators.baselines import NAIVE_FORECASTERS, with_naive_forecasts
from ridegauge.operators.labels import with_label
from ridegauge.schema import TARGET
from ridegauge.session import cached, run_concurrently, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.sinks import write_json_lines, write_table
from ridegauge.sources.tables import read_modelling_rows, read_scored_hours, read_table

_MEASURES = ("n", "rmse", "mae", "r2")


def subgroup_metrics_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute error metrics overall and by season, weather and working day to find underperforming subgroups.

    Scores the test set with the model in ``model_dir`` if given, otherwise uses archived predictions.
    Subgroups below the minimum row count are excluded. ``report`` holds the same metrics as one JSON document.
    """
    out_dir = output_folder(spark, out_dir, "subgroup_metrics_report")
    if model_dir:
        test_df = read_modelling_rows(spark, data_dir, settings).filter(
            "yr = 0 AND split = 'test'"
        )
        scored_df = with_columns(
            load_model(spark, model_dir, settings.model_name).predict(test_df),
            target=TARGET,
        )
    else:
        scored_df = read_scored_hours(spark, data_dir, *SUBGROUP_FIELDS)
    # An all-null row does not affect the metrics, but ensures the overall group exists when the input is empty.
    padded_df = union_by_name(scored_df, create_dataframe(spark, [{}], "target bigint"))
    metrics_df = subgroup_metrics(
        padded_df, [], "target", settings.gate.min_subgroup_rows
    )
    labels_df = read_table(spark, data_dir, "code_labels")
    labelled_df = with_label(metrics_df, labels_df, "field", "try_cast(value AS int)")
    report_df = write_table(
        labelled_df.select("field", "value", "label", *_MEASURES),
        f"{out_dir}/subgroups",
    )
    _write_report(report_df, f"{out_dir}/report")
    return report_df


def saved_model_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the test error of saved models with the two naive baselines, overall and by subgroup.

    If ``model_dir`` points to a model or registry, it is reported as 'model' and nothing is fitted. Otherwise a
    'boosted' and a 'ridge' model are fitted, saved and reloaded. ``lift_pct`` is the percentage RMSE reduction relative
    to persistence in the same group. Writes ``comparison``, and each model's metrics as JSON in ``reports``.
    """
    out_dir, features = (
        output_folder(spark, out_dir, "saved_model_report"),
        settings.features,
    )
    first_year_df = read_modelling_rows(
        spark, data_dir, settings, "station_id", "dteday"
    ).filter("yr = 0")
    with cached(first_year_df) as rentals_df:
        train_df, model_paths = rentals_df.filter("split = 'train'"), {
            "model": model_dir
        }
        if not model_dir:
            model_paths = {
                name: f"{out_dir}/models/{name}" for name in ("boosted", "ridge")
            }
            run_concurrently(
                spark,
                lambda: DemandModel.fit(train_df, features, settings.trees).save(
                    spark, model_paths["boosted"]
                ),
                lambda: DemandModel.fit_ridge(
                    train_df, features, settings.ridge_alpha
                ).save(spark, model_paths["ridge"]),
            )
        test_df, forecasters = with_naive_forecasts(rentals_df), [
            *model_paths,
            *NAIVE_FORECASTERS,
        ]
        for name, model_path in model_paths.items():
            test_df = load_model(spark, model_path, settings.model_name).predict(
                test_df, name
            )
        forecasts_df = test_df.unpivot(
            [*SUBGROUP_FIELDS, TARGET], forecasters, "forecaster", "prediction"
        )
        padded_df = union_by_name(
            forecasts_df,
            create_dataframe(
                spark,
                [{"forecaster": name} for name in forecasters],
                "forecaster string",
            ),
        )
        metrics_df = subgroup_metrics(
            padded_df, ["forecaster"], TARGET, settings.gate.min_subgroup_rows
        )
        baseline_rmse = "max(IF(forecaster = 'persistence', rmse, NULL)) OVER (PARTITION BY field, value)"
        lift_df = with_columns(
            metrics_df, lift_pct=f"100 * (1 - try_divide(rmse, {baseline_rmse}))"
        )
        comparison_df = write_table(lift_df, f"{out_dir}/comparison")
    for name in model_paths:
        _write_report(
            comparison_df.filter(f"forecaster = '{name}'").drop("forecaster"),
            f"{out_dir}/reports/{name}",
        )
    return comparison_df


def model_quality_gates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each model version against the minimum R2 and maximum RMSE thresholds per city and year."""
    group_keys = ["city_id", "model_version", "yr"]
    scored_df = read_scored_hours(spark, data_dir, *group_keys).filter("yr IS NOT NULL")
    checks_df = with_columns(
        regression_metrics(scored_df, group_keys, "target").drop("skill", "smape"),
        r2_passed=f"coalesce(r2 >= {double(settings.gate.min_r2)}, false)",
        rmse_passed=f"rmse < {double(settings.gate.max_rmse)}",
    )
    return with_columns(checks_df, passed="r2_passed AND rmse_passed")


def regression_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's bias, error magnitude and error quantiles on held-out ('reference')
    and production ('current') data."""
    scored_df = read_scored_hours(spark, data_dir, "model_version", "yr").filter(
        "yr IN (0, 1)"
    )
    tagged_df = with_columns(scored_df, side="IF(yr = 0, 'reference', 'current')")
    return error_profile(tagged_df, ["model_version", "side"], "target")


def _write_report(metrics_df: DataFrame, path: str) -> None:
    """Write one JSON document with the overall metrics and each field's subgroups sorted by value."""
    detail_columns = ", ".join(metrics_df.drop("field", "value").columns)
    entry_expr = f"struct(try_cast(value AS int) AS value, {detail_columns})"
    subgroup_exprs = ", ".join(
        f"sort_array(collect_list({entry_expr}) FILTER (WHERE field = '{name}')) AS {name}"
        for name in SUBGROUP_FIELDS
    )
    overall_expr = (
        f"max(struct({', '.join(_MEASURES)})) FILTER (WHERE field = 'overall')"
    )
    write_json_lines(
        aggregate_by(
            metrics_df, [], overall=overall_expr, subgroups=f"struct({subgroup_exprs})"
        ),
        path,
    )
