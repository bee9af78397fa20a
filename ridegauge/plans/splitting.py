"""Dataset splitting into train, test, reference and production sets."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators.splits import exact_split, stable_split, verify_partition
from ridegauge.schema import CODE_COLUMNS, TARGET, WEATHER_COLUMNS
from ridegauge.session import cached, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.sinks import write_table
from ridegauge.sources.tables import read_clean_rentals


def split_four_way(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the clean rows into four sets of exact sizes and write each to ``sets/split=<name>``.

    The second year is production. The first is sorted by a seeded hash of ``instant`` and split into
    reference, test and train. The job fails unless the written sets contain each row exactly once.
    """
    out_dir = output_folder(spark, out_dir, "split_four_way")
    with cached(
        read_clean_rentals(spark, data_dir, *CODE_COLUMNS, *WEATHER_COLUMNS, TARGET)
    ) as rows:
        splits = write_table(
            exact_split(rows, settings.split), f"{out_dir}/sets", "split"
        )
        verify_partition(rows, splits)
    return splits


def split_by_hash(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each clean row to a split by hash, so assignments stay stable as the table grows.

    All training jobs use this assignment, so test rows never leak into a later training set.
    """
    rows = read_clean_rentals(spark, data_dir, "yr")
    return stable_split(rows, settings.split).select("instant", "split")
