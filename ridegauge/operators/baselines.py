"""Naive baseline forecasts for benchmarking demand models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridegauge.frames import with_columns, join_summary, project, aggregate_by
from ridegauge.functions.times import epoch_hour

WEEK_HOURS = 168
CALENDAR_GROUP = ("hr", "weekday", "season")
NAIVE_FORECASTERS = ("persistence", "hourly_mean")


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour``, the observation time in hours since the Unix epoch."""
    return with_columns(df, hour=epoch_hour("dteday", "hr"))


def with_overall_mean(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``overall_mean``, the mean count in ``history_df``, as a scalar subquery."""
    return df.withColumn(
        "overall_mean", aggregate_by(history_df, [], mean="avg(cnt)").scalar()
    )


def with_group_mean(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the mean count of the ``history_df`` rows with matching keys, or null if there are none."""
    return join_summary(
        df, aggregate_by(history_df, keys, **{output_col: "avg(cnt)"}), keys
    )


def with_week_ago(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``week_ago``: the station's mean count exactly one week before the row's ``hour``.

    Joining on time instead of using a row-based lag keeps the forecast correct when the series has gaps.
    """
    shifted_df = with_columns(history_df, hour=f"hour + {WEEK_HOURS}")
    return with_group_mean(df, shifted_df, ["station_id", "hour"], "week_ago")


def with_naive_forecasts(df: DataFrame) -> DataFrame:
    """Return the test rows with a column for each forecast in ``NAIVE_FORECASTERS``.

    'persistence' is the station's count one week earlier, taken from train and test rows. 'hourly_mean' is the
    training mean for the hour, weekday and season. Both fall back to the overall training mean.
    """
    history_df = with_hour(df).filter("split IN ('train', 'test')")
    train_df = history_df.filter("split = 'train'")
    test_df = with_group_mean(
        with_week_ago(history_df.filter("split = 'test'"), history_df),
        train_df,
        CALENDAR_GROUP,
        "usual",
    )
    return project(
        with_overall_mean(test_df, train_df),
        *df.columns,
        persistence="coalesce(week_ago, overall_mean)",
        hourly_mean="coalesce(usual, overall_mean)",
    )
