"""Drift detection between the first year, used for training, and later data."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import with_columns, project, aggregate_by
from ridegauge.functions.literals import double
from ridegauge.functions.numbers import in_range, in_range_or_null
from ridegauge.functions.p_values import chi_square_p_value, ks_p_value
from ridegauge.operators.alerts import dataset_verdict, drift_alerts, with_streaks
from ridegauge.operators.perturbation import perturbed_weather, wind_noise
from ridegauge.operators.splits import is_reference, with_shuffled_position
from ridegauge.operators.two_sample import (
    union_samples,
    compare,
    flag_by_distance,
    flag_by_test,
    ks_critical_value,
    repartition_by_slice,
    count_values_by_sample,
    sketched_ks,
)
from ridegauge.schema import FEATURES, NUMERIC, TARGET, WEATHER_COLUMNS
from ridegauge.session import output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.sinks import write_table
from ridegauge.sources.tables import read_clean_rentals, read_deduplicated

# P-values below these thresholds add no information and are reported as 0.
MIN_KS_P_VALUE = 1e-12
MIN_CHI_SQUARE_P_VALUE = 1e-8

_IS_PRODUCTION = "yr = 1"


def ks_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test each numeric feature and the target for drift between the two years (Kolmogorov-Smirnov)."""
    columns = (*NUMERIC, TARGET)
    rentals = read_clean_rentals(spark, data_dir, "yr", *columns)
    statistics = with_columns(
        compare(count_values_by_sample(rentals, [], columns, _IS_PRODUCTION), []),
        scaled="ks * sqrt(double(n_reference) * n_current / (n_reference + n_current))",
    )
    test_results = project(
        statistics,
        "column_name",
        "n_reference",
        "n_current",
        statistic="ks",
        p_value=ks_p_value("scaled"),
    )
    return _with_drift_flag(test_results, MIN_KS_P_VALUE, settings)


def chi_square_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test each discrete feature for drift between the two years (chi-square test of homogeneity)."""
    columns = [name for name in FEATURES if name not in WEATHER_COLUMNS]
    rentals = read_clean_rentals(spark, data_dir, "yr", *columns)
    test_results = project(
        compare(
            count_values_by_sample(rentals, [], columns, _IS_PRODUCTION),
            [],
            few_values=True,
        ),
        "column_name",
        statistic="chi_square",
        dof="dof",
        p_value=chi_square_p_value("chi_square", "dof"),
    )
    return _with_drift_flag(test_results, MIN_CHI_SQUARE_P_VALUE, settings)


def ks_drift_by_city_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Screen each city's weather and demand for drift using quantile sketches, with a KS error of at most 0.01."""
    columns = (*WEATHER_COLUMNS, TARGET)
    rentals = read_clean_rentals(spark, data_dir, "city_id", "yr", *columns)
    statistics = sketched_ks(
        rentals, ["city_id"], columns, _IS_PRODUCTION
    ).withColumnRenamed("ks", "statistic")
    test_results = with_columns(
        statistics, critical_value=ks_critical_value(settings.drift)
    )
    return with_columns(test_results, drifted="statistic > critical_value")


def binned_drift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index and Jensen-Shannon distance between each city's training
    and serving inputs. Weather values are grouped into ten bins, and invalid values are ignored.
    """
    training_df = read_clean_rentals(
        spark, data_dir, "city_id", "yr", *FEATURES
    ).filter("yr = 0")
    serving_df = read_deduplicated(
        spark, data_dir, "prediction_log", "city_id", *FEATURES
    )
    bin_exprs = {
        name: _weather_bin(name) if name in WEATHER_COLUMNS else in_range_or_null(name)
        for name in FEATURES
    }
    counts = count_values_by_sample(
        union_samples(training_df, serving_df), ["city_id"], bin_exprs
    )
    return compare(counts, ["city_id"], few_values=True).selectExpr(
        "city_id",
        "column_name AS feature",
        "n_reference",
        "n_current",
        "psi",
        "js_distance",
    )


def column_drift_by_city(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag each city's feature drift by the distance between years, and dataset drift by the share of drifted features.

    On samples this large a significance test would flag every feature, however small its shift.
    """
    rentals = read_clean_rentals(spark, data_dir, "city_id", "yr", *FEATURES)
    counts = count_values_by_sample(rentals, ["city_id"], FEATURES, _IS_PRODUCTION)
    statistics = compare(repartition_by_slice(counts, ["city_id"]), ["city_id"])
    feature_drift = project(
        flag_by_distance(statistics, settings.drift),
        "city_id",
        "column_name AS feature",
        "kind",
        "distance",
        "drifted",
        n_drifted="int(count_if(drifted) OVER (PARTITION BY city_id))",
    )
    return with_columns(
        feature_drift,
        **dataset_verdict("n_drifted", str(len(FEATURES)), settings.drift),
    )


def target_prediction_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test each model version for target drift and prediction drift in production.

    Target drift without prediction drift indicates a stale model.
    """
    keys = ["model_version"]
    columns = ("target", "prediction")
    scored_df = read_deduplicated(
        spark, data_dir, "scored_hours", *keys, "yr", *columns, where="yr IN (0, 1)"
    )
    return project(
        compare(count_values_by_sample(scored_df, keys, columns, _IS_PRODUCTION), keys),
        *keys,
        "column_name",
        "n_reference",
        "n_current",
        "mean_reference",
        "mean_current",
        ks_statistic="ks",
        wasserstein="wasserstein",
        drifted=f"ks > {ks_critical_value(settings.drift)}",
    )


def reference_halves_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run an A/A test on two random halves of the reference set. Any detected drift is a false positive."""
    rentals = read_clean_rentals(spark, data_dir, "yr", *FEATURES)
    reference_df = rentals.filter(f"yr = 0 AND {is_reference(settings.split)}")
    ranked_df = with_shuffled_position(reference_df, settings.split.seed)
    statistics = compare(
        count_values_by_sample(ranked_df, [], FEATURES, "position > group_size DIV 2"),
        [],
    )
    return project(
        flag_by_test(statistics, NUMERIC, settings.drift),
        feature="column_name",
        test="test",
        n_first="n_reference",
        n_second="n_current",
        statistic="statistic",
        drifted="drifted",
    )


def monthly_drift_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each production month with the same month a year earlier in a single pass, and
    flag where alerts in consecutive months would have triggered retraining."""
    drift = settings.drift
    rentals = read_clean_rentals(spark, data_dir, "yr", *FEATURES)
    statistics = compare(
        count_values_by_sample(rentals, ["mnth"], FEATURES, _IS_PRODUCTION), ["mnth"]
    )
    flagged_df = flag_by_distance(
        statistics.filter(f"least(n_reference, n_current) >= {drift.min_rows}"), drift
    )
    monthly_alerts = drift_alerts(
        flagged_df, ["mnth", "n_reference", "n_current"], drift
    )
    return project(
        with_streaks(monthly_alerts, [], "mnth"),
        "mnth",
        "n_reference",
        "n_current",
        "drifted_features",
        "drift_share",
        "alert",
        retrain=f"streak >= {drift.retrain_streak}",
    )


def inject_synthetic_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return archived production weather with higher temperature, lower humidity and wind noise, to test monitoring."""
    weather_df = read_deduplicated(
        spark, data_dir, "scored_hours", "temp", "hum", "windspeed", where="yr = 1"
    )
    noisy_df = with_columns(weather_df, noise=wind_noise("score_id", settings.drill))
    return with_columns(noisy_df, **perturbed_weather("noise", settings.drill))


def synthetic_drift_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each feature's drift before and after injecting synthetic drift into production weather.

    The perturbed values are never persisted; the job's only output is ``drill_report``.
    """
    out_dir = output_folder(spark, out_dir, "synthetic_drift_drill")
    perturbed_exprs = perturbed_weather("noise", settings.drill)
    columns = {name: name for name in FEATURES}
    columns |= {
        f"drill_{name}": f"IF({_IS_PRODUCTION}, {expr}, {name})"
        for name, expr in perturbed_exprs.items()
    }
    rentals = read_clean_rentals(spark, data_dir, "yr", *FEATURES)
    noisy_df = with_columns(rentals, noise=wind_noise("instant", settings.drill))
    flagged_df = with_columns(
        flag_by_distance(
            compare(count_values_by_sample(noisy_df, [], columns, _IS_PRODUCTION), []),
            settings.drift,
        ),
        feature="replace(column_name, 'drill_', '')",
        is_drill="startswith(column_name, 'drill_')",
    )
    report = aggregate_by(
        flagged_df,
        ["feature"],
        distance_before="min_by(distance, is_drill)",
        drifted_before="min_by(drifted, is_drill)",
        distance_after="max_by(distance, is_drill)",
        drifted_after="max_by(drifted, is_drill)",
    )
    return write_table(report, f"{out_dir}/drill_report")


def _with_drift_flag(
    test_results: DataFrame, min_p_value: float, settings: Settings
) -> DataFrame:
    return with_columns(
        test_results,
        p_value=f"IF(p_value < {double(min_p_value)}, 0D, p_value)",
        drifted=f"p_value < {double(settings.drift.significance)}",
    )


def _weather_bin(column: str) -> str:
    """Return SQL for a value's bin index: the number of edges from 0.1 to 0.9 it exceeds, or null if invalid."""
    bin_index = " + ".join(
        f"int({column} > {double(edge / 10)})" for edge in range(1, 10)
    )
    return f"IF({in_range(column)}, {bin_index}, NULL)"
