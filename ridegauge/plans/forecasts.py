"""Naive baseline forecasts and a report comparing the model against them."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import with_columns, project, union_by_name, aggregate_by
from ridegauge.functions.text import first_matching_label
from ridegauge.functions.times import hour_timestamp
from ridegauge.ml.store import load_model
from ridegauge.operators.accuracy import regression_metrics
from ridegauge.operators.baselines import (
    CALENDAR_GROUP,
    NAIVE_FORECASTERS,
    WEEK_HOURS,
    with_group_mean,
    with_hour,
    with_naive_forecasts,
    with_overall_mean,
    with_week_ago,
)
from ridegauge.operators.ordered import lag_rows
from ridegauge.schema import TARGET
from ridegauge.session import output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.sinks import write_table
from ridegauge.sources.tables import (
    read_clean_rentals,
    read_modelling_rows,
    read_scored_hours,
)

_TIMELINE = ("station_id", "dteday", "hr", "yr", TARGET)


def group_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each production hour as its station's first-year mean for that hour, weekday and season.

    If the group has no history, falls back to the station mean and then the overall mean; ``basis``
    records which was used.
    """
    rentals_df = read_clean_rentals(
        spark, data_dir, "station_id", "yr", *CALENDAR_GROUP, TARGET
    )
    history_df = rentals_df.filter("yr = 0")
    production_df = with_group_mean(
        rentals_df.filter("yr = 1"),
        history_df,
        ["station_id", *CALENDAR_GROUP],
        "usual",
    )
    production_df = with_overall_mean(
        with_group_mean(production_df, history_df, ["station_id"], "local"), history_df
    )
    return project(
        production_df,
        "instant",
        "station_id",
        TARGET,
        prediction="coalesce(usual, local, overall_mean)",
        basis=first_matching_label(
            {"group": "usual IS NOT NULL", "station": "local IS NOT NULL"}, "overall"
        ),
    )


def week_ago_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hour as its station's rentals exactly one week earlier, falling back to the first-year mean."""
    rentals_df = with_hour(read_clean_rentals(spark, data_dir, *_TIMELINE))
    return project(
        with_overall_mean(
            with_week_ago(rentals_df, rentals_df), rentals_df.filter("yr = 0")
        ),
        "instant",
        "station_id",
        observed_at=hour_timestamp("hour"),
        cnt=TARGET,
        prediction="coalesce(week_ago, overall_mean)",
        used_fallback="week_ago IS NULL",
    )


def row_lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hour as its station's rentals lagged by 168 rows, falling back to the first-year mean.

    The lag equals one week only if no hours are missing; ``hours_back`` gives the actual lag in hours.
    """
    rentals_df = with_hour(read_clean_rentals(spark, data_dir, *_TIMELINE))
    time_series_df = with_overall_mean(rentals_df, rentals_df.filter("yr = 0")).drop(
        "dteday", "hr", "yr"
    )
    lag_columns = {"then_cnt": TARGET, "then_hour": "hour"}
    return project(
        lag_rows(
            time_series_df, ["station_id"], ["hour", "instant"], WEEK_HOURS, lag_columns
        ),
        "instant",
        "station_id",
        TARGET,
        prediction="coalesce(double(then_cnt), overall_mean)",
        hours_back="hour - then_hour",
    )


def baseline_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the model's held-out error with two naive baselines and write ``comparison``.

    'persistence' predicts the value from one week earlier, and 'hourly_mean' the training mean for the hour,
    weekday and season. ``lift_pct`` is the percentage RMSE reduction relative to persistence. Scores the
    test set with the model in ``model_dir`` if given, otherwise uses archived predictions.
    """
    out_dir = output_folder(spark, out_dir, "baseline_report")
    first_year_df = read_modelling_rows(
        spark, data_dir, settings, "station_id", "dteday"
    ).filter("yr = 0")
    if model_dir:
        scored_df = load_model(spark, model_dir, settings.model_name).predict(
            first_year_df.filter("split = 'test'")
        )
        held_out_df = with_columns(scored_df, target=TARGET)
    else:
        held_out_df = read_scored_hours(spark, data_dir, "yr").filter("yr = 0")
    test_df = with_naive_forecasts(first_year_df)
    metrics_by_forecaster = {
        name: regression_metrics(test_df, [], TARGET, name)
        for name in NAIVE_FORECASTERS
    }
    metrics_by_forecaster["model"] = regression_metrics(held_out_df, [], "target")
    metrics_df = aggregate_by(
        union_by_name(
            *(
                with_columns(df, forecaster=f"'{name}'")
                for name, df in metrics_by_forecaster.items()
            )
        ),
        [],
        entries="collect_list(struct(forecaster, n, mae, rmse, skill AS r2, smape))",
        to_beat="max(IF(forecaster = 'persistence', rmse, NULL))",
    ).selectExpr("inline(entries)", "to_beat")
    comparison_df = with_columns(
        metrics_df, lift_pct="100 * (1 - try_divide(rmse, to_beat))"
    ).drop("to_beat")
    return write_table(comparison_df, f"{out_dir}/comparison")
