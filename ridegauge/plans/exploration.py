"""Exploratory analysis and data quality profiling of the rental data."""

from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import (
    with_columns,
    unpivot_columns,
    project,
    combine_single_rows,
    aggregate_by,
    top_n_per_group,
)
from ridegauge.functions.literals import double, named_struct
from ridegauge.functions.numbers import finite_or_null
from ridegauge.operators.distributions import (
    correlation,
    count_values,
    describe,
    equal_width_histogram,
    profile,
)
from ridegauge.operators.labels import with_label
from ridegauge.operators.two_sample import compare, count_values_by_sample
from ridegauge.schema import (
    COUNT_COLUMNS,
    FEATURES,
    NUMERIC,
    RENTAL_COLUMNS,
    TARGET,
    WEATHER_COLUMNS,
)
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.tables import read_clean_rentals, read_table

PEAK_HOURS = 5
DEMAND_BINS = 50
TEMP_BINS = 40
UPPER_QUANTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}
CALENDAR_FIELDS = ("hr", "weekday", "mnth", "season", "yr")
LABEL_COLUMNS = {
    "season": "season_label",
    "mnth": "month_label",
    "weekday": "weekday_label",
    "weathersit": "weather_label",
}
# Sketch sizes: quantile rank error within 0.1%, and distinct counts with a standard error below 1%.
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14


def eda_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of exploratory checks to run before modelling.

    Covers missing values, demand skewness, collinearity of temp and atemp, peak hours, row counts per
    year, temperature drift, and target leakage through casual and registered.
    """
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in RENTAL_COLUMNS)
    nan_count_expr = " + ".join(f"int(isnan({name}))" for name in WEATHER_COLUMNS)
    completeness_df = aggregate_by(
        read_table(spark, data_dir, "hourly_rentals"),
        [],
        total_rows="count(*)",
        missing_cells=f"coalesce(sum({null_count_expr} + {nan_count_expr}), 0)",
    )
    rentals_df = read_clean_rentals(
        spark, data_dir, "yr", "hr", "temp", "atemp", *COUNT_COLUMNS
    )
    bias_correction = "sqrt(count(*) * (count(*) - 1D)) / (count(*) - 2)"
    stats_df = aggregate_by(
        rentals_df,
        [],
        cnt_skew=f"IF(count(*) > 2, skewness(cnt) * {bias_correction}, NULL)",
        temp_atemp_corr=correlation("temp", "atemp"),
        **{f"rows_yr{year}": f"count_if(yr = {year})" for year in (0, 1)},
        **{
            f"mean_temp_yr{year}": f"avg(IF(yr = {year}, temp, NULL))"
            for year in (0, 1)
        },
        counts_add_up="bool_and(casual = cnt - registered)",
    )
    hourly_df = aggregate_by(rentals_df, ["hr"], quietness="-avg(cnt)").orderBy(
        "quietness", "hr"
    )
    peaks_df = aggregate_by(
        hourly_df.limit(PEAK_HOURS),
        [],
        peak_hours="sort_array(collect_list((quietness, hr))).hr",
    )
    drift_df = project(
        compare(count_values_by_sample(rentals_df, [], ["temp"], "yr = 1"), []),
        temp_ks="ks",
    )
    return combine_single_rows(completeness_df, stats_df, peaks_df, drift_df).select(
        "total_rows",
        "missing_cells",
        "cnt_skew",
        "temp_atemp_corr",
        "peak_hours",
        "rows_yr0",
        "rows_yr1",
        "mean_temp_yr0",
        "mean_temp_yr1",
        "temp_ks",
        "counts_add_up",
    )


def demand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and upper quantiles of hourly rentals, per city and overall ('all')."""
    rentals_df = read_clean_rentals(spark, data_dir, "city_id", TARGET)
    scoped_df = with_columns(rentals_df, scope="explode(array(string(city_id), 'all'))")
    return project(
        describe(
            count_values(scoped_df, ["scope"], [TARGET]), ["scope"], UPPER_QUANTILES
        ),
        "scope",
        "n",
        "bigint(min_value) AS min_cnt",
        "bigint(max_value) AS max_cnt",
        "mean_value AS mean_cnt",
        "std_value AS std_cnt",
        "skew",
        *UPPER_QUANTILES,
    )


def demand_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw and log1p hourly rentals to show how much the transform reduces skew."""
    scale_exprs = {"cnt": "cnt", "log1p": "log1p(cnt)"}
    counts_df = count_values(
        read_clean_rentals(spark, data_dir, TARGET), [], scale_exprs
    )
    histograms_df = equal_width_histogram(counts_df, ["column_name"], DEMAND_BINS)
    return histograms_df.withColumnRenamed("column_name", "scale").drop("density")


def temp_density_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a temperature density histogram per year, so years with different row counts are comparable."""
    counts_df = count_values(
        read_clean_rentals(spark, data_dir, "yr", "temp"), ["yr"], ["temp"]
    )
    return equal_width_histogram(counts_df, ["yr"], TEMP_BINS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and the target to detect collinearity."""
    columns = (*NUMERIC, TARGET)
    pair_exprs = ", ".join(
        f"named_struct('column_a', '{a}', 'column_b', '{b}', "
        f"'correlation', {correlation(*sorted((a, b)))})"
        for a, b in product(columns, repeat=2)
    )
    matrix_df = aggregate_by(
        read_clean_rentals(spark, data_dir, *columns), [], cells=f"array({pair_exprs})"
    )
    return matrix_df.selectExpr("inline_outer(cells)")


def demand_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and mean rentals by hour, weekday, month, season and year."""
    rentals_df = read_clean_rentals(spark, data_dir, *CALENDAR_FIELDS, TARGET)
    unpivoted_df = unpivot_columns(rentals_df, [TARGET], CALENDAR_FIELDS, "field")
    totals_df = aggregate_by(
        unpivoted_df, ["field", "value"], n="count(*)", total="sum(cnt)"
    )
    # Integer arithmetic guarantees half-up rounding, which floating point does not.
    mean_hundredths = "(CAST(total AS decimal(19, 0)) * 200 + n) DIV (2 * n)"
    labelled_df = with_label(
        totals_df, read_table(spark, data_dir, "code_labels"), "field", "value"
    )
    return project(
        labelled_df,
        "field",
        "value AS code",
        "label",
        "n",
        mean_cnt=f"({mean_hundredths}) / 100D",
    )


def peak_hours_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's five busiest hours of the day by mean rentals; ties go to the earlier hour."""
    rentals_df = read_clean_rentals(spark, data_dir, "city_id", "hr", TARGET)
    hourly_df = aggregate_by(
        rentals_df, ["city_id", "hr"], n="count(*)", mean_cnt="avg(cnt)"
    )
    peaks_df = top_n_per_group(
        hourly_df, ["city_id"], "mean_cnt DESC, hr", PEAK_HOURS, "hour_rank"
    )
    return peaks_df.select("city_id", "hour_rank", "hr", "n", "mean_cnt")


def weather_in_physical_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the clean rows with weather denormalized to degrees, percent and km/h, and codes mapped to labels."""
    rentals_df = read_clean_rentals(
        spark, data_dir, *WEATHER_COLUMNS, *LABEL_COLUMNS, TARGET
    )
    labels_df = read_table(spark, data_dir, "code_labels")
    for code_column, label_column in LABEL_COLUMNS.items():
        rentals_df = with_label(
            rentals_df, labels_df, f"'{code_column}'", code_column, label_column
        )
    unit_exprs = {
        name: f"{double(high - low)} * {scaled_column} + {double(low)}"
        for scaled_column, (name, (low, high)) in zip(
            WEATHER_COLUMNS, asdict(settings.units).items(), strict=True
        )
    }
    return with_columns(rentals_df, **unit_exprs).select(
        "instant", *unit_exprs, *LABEL_COLUMNS.values(), TARGET
    )


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each feature and the target per year on the raw, uncleaned rows."""
    raw_df = read_table(spark, data_dir, "hourly_rentals").filter("yr IN (0, 1)")
    return profile(count_values(raw_df, ["yr"], (*FEATURES, TARGET)), ["yr"])


def data_quality_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate profile of weather, targets and predictions in ``scored_hours`` per city and year.

    Distinct counts and quantiles come from mergeable sketches, so only sketches are shuffled.
    """
    scored_df = read_table(spark, data_dir, "scored_hours").filter("yr IN (0, 1)")
    columns = (*WEATHER_COLUMNS, "target", "prediction")
    probabilities = ", ".join(map(double, UPPER_QUANTILES.values()))

    def build_profile_exprs(name: str) -> dict[str, str]:
        hash_expr = f"IF({name} IS NULL, NULL, xxhash64({name}))"
        quantiles_expr = (
            f"percentile_approx({name}, array({probabilities}), {QUANTILE_ACCURACY})"
        )
        return {
            "n": f"count({name})",
            "n_missing": f"count(*) - count({name})",
            "n_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}))",
            **{
                label: f"{quantiles_expr}[{index}]"
                for index, label in enumerate(UPPER_QUANTILES)
            },
        }

    finite_df = with_columns(
        scored_df, **{name: finite_or_null(name) for name in columns}
    )
    stats_df = aggregate_by(
        finite_df,
        ["city_id", "yr"],
        **{name: named_struct(build_profile_exprs(name)) for name in columns},
    )
    return (
        unpivot_columns(stats_df, ["city_id", "yr"], columns)
        .select("*", "value.*")
        .drop("value")
        .filter("n > 0")
    )
