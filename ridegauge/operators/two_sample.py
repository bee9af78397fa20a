"""Exact two-sample statistics between a reference sample and a current sample.

Rows are first reduced to counts per column and distinct value, in one shuffle for all columns.
Every statistic is then an aggregate over those counts, and Spark prunes the ones not selected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.frames import (
    with_columns,
    unpivot_columns,
    project,
    union_by_name,
    aggregate_by,
)
from ridegauge.functions.feature_names import feature_group
from ridegauge.functions.literals import double, sql_string_list
from ridegauge.functions.p_values import chi_square_p_value
from ridegauge.operators.distributions import count_values
from ridegauge.operators.ordered import with_running_aggregates, magnitude_slice
from ridegauge.settings import Drift

# Proportion substituted for an empty bin in the population stability index.
EMPTY_BIN_SHARE = 0.0001
# Lower bound on the standard deviation used to normalise a Wasserstein distance.
MIN_SPREAD = 0.001
# The error of the approximate KS statistic is at most 1 / SKETCH_POINTS + 2 / SKETCH_ACCURACY.
SKETCH_POINTS = 250
SKETCH_ACCURACY = 1000

_N = "double(reference_overall)"
_M = "double(current_overall)"
_CDF_GAP_AT = f"abs(reference_so_far * {_M} - current_so_far * {_N}) / ({_N} * {_M})"
_CDF_GAP_BELOW = (
    f"abs((reference_so_far - in_reference) * {_M} - (current_so_far - in_current) * {_N})"
    f" / ({_N} * {_M})"
)
_CHI_SQUARE_TERM = f"pow(in_reference * {_M} - in_current * {_N}, 2) / ({_N} * {_M} * (in_reference + in_current))"


def union_samples(reference_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union two samples and add an ``is_current`` flag. Columns missing from either are filled with nulls."""
    return with_columns(reference_df, is_current="false").unionByName(
        with_columns(current_df, is_current="true"), allowMissingColumns=True
    )


def count_values_by_sample(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
    is_current: str = "is_current",
) -> DataFrame:
    """Count each finite ``value`` of each column per sample, as ``in_reference`` and ``in_current``."""
    count_exprs = {
        "in_reference": f"count_if(NOT ({is_current}))",
        "in_current": f"count_if({is_current})",
    }
    return count_values(df, keys, columns, **count_exprs).filter("value IS NOT NULL")


def bucketize_values(df: DataFrame, max_points: int) -> DataFrame:
    """Replace each ``value`` with its bucket index by binary search of the sorted ``points`` array, if non-null.

    Odd indices are the points themselves and even ones the intervals between them. If the points are one sample's
    values, this preserves the Kolmogorov-Smirnov statistic and bounds cardinality however large the other sample is.
    """
    search_df = with_columns(df, passed="0")
    for step in (1 << bit for bit in reversed(range(max_points.bit_length()))):
        search_df = with_columns(
            search_df,
            passed=f"passed | IF(get(points, passed | {step - 1}) <= value, {step}, 0)",
        )
    bucket_index = "2 * passed - int(get(points, passed - 1) <=> value)"
    return with_columns(
        search_df, value=f"IF(points IS NULL, value, {bucket_index})"
    ).drop("passed", "points")


def repartition_by_slice(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition the counts by the slices within which :func:`compare` and ``profile`` sort them.

    The slice totals and running totals then reuse this shuffle. Otherwise each rereads the counts and, unless they
    are materialised, merges the map-side partial aggregates, which are several times larger with many groups.
    """
    return counts.repartition(
        *keys, "column_name", F.expr(magnitude_slice(counts, "value"))
    )


def compare(
    counts: DataFrame, keys: Sequence[str], few_values: bool = False
) -> DataFrame:
    """Compute all statistics for each group and column of :func:`count_values_by_sample` present in both samples.

    Set ``few_values`` to avoid a shuffle when the values are known to be validated category codes or bins.
    """
    group_keys = [*keys, "column_name"]
    cumulative_df = with_running_aggregates(
        counts,
        group_keys,
        "value",
        None if few_values else magnitude_slice(counts, "value"),
        reference=("sum", "in_reference"),
        current=("sum", "in_current"),
        mass=("sum", "value * in_reference"),
    ).filter("least(reference_overall, current_overall) > 0")
    proportions = with_columns(
        cumulative_df, p=f"in_reference / {_N}", q=f"in_current / {_M}"
    )
    divergence = " + ".join(
        f"IF({prob} > 0, {prob} * ln(2 * {prob} / (p + q)), 0D)" for prob in "pq"
    )
    smoothed_p, smoothed_q = (
        f"IF({prob} > 0, {prob}, {double(EMPTY_BIN_SHARE)})" for prob in "pq"
    )
    return aggregate_by(
        proportions,
        group_keys,
        n_reference="max(reference_overall)",
        n_current="max(current_overall)",
        mean_reference="sum(value * in_reference) / max(reference_overall)",
        mean_current="sum(value * in_current) / max(current_overall)",
        std_reference=f"sqrt(sum(p * pow(value - mass_overall / {_N}, 2)))",
        ks=f"max({_CDF_GAP_AT})",
        # The area between the two CDFs, using summation by parts so that no row depends on an adjacent row.
        wasserstein=f"greatest(0D, sum(value * ({_CDF_GAP_BELOW} - {_CDF_GAP_AT})))",
        chi_square=f"sum({_CHI_SQUARE_TERM})",
        dof="int(count(*) - 1)",
        js_distance=f"sqrt(greatest(0D, sum({divergence}) / 2))",
        psi=f"sum(({smoothed_q} - {smoothed_p}) * ln({smoothed_q} / {smoothed_p}))",
    )


def reference_curve(reference_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the reference CDF for :func:`compare_windows` from a ``weight`` per keys, column_name and value."""
    return with_running_aggregates(
        reference_df,
        [*keys, "column_name"],
        "value",
        magnitude_slice(reference_df, "value"),
        reference=("sum", "weight"),
        categories=("sum", "1L"),
    ).drop("categories_so_far")


def compare_windows(
    reference_cdf: DataFrame,
    window_counts: DataFrame,
    keys: Sequence[str],
    window_column: str,
) -> DataFrame:
    """Compute Kolmogorov-Smirnov and chi-square statistics for many windows against one :func:`reference_curve`.

    ``window_counts`` holds a ``weight`` per keys, ``window_column``, column_name and value. The reference is
    not replicated per window. The maximum difference between the two CDFs occurs at or just below one of the
    window's values, so the reference CDF is only looked up there. The chi-square contribution of values
    missing from a window is computed in closed form.
    """
    group_keys = [*keys, "column_name"]
    slice_expr = magnitude_slice(window_counts, "value")
    cumulative_df = with_running_aggregates(
        window_counts.withColumnRenamed("weight", "in_current"),
        [*group_keys, window_column],
        "value",
        slice_expr,
        current=("sum", "in_current"),
    )
    cdf_step = (
        "struct(value, weight, reference_so_far, reference_overall, categories_overall)"
    )
    combined_df = union_by_name(
        cumulative_df, project(reference_cdf, *group_keys, "value", step=cdf_step)
    )
    asof_df = with_running_aggregates(
        combined_df, group_keys, "value, step IS NULL", slice_expr, last=("max", "step")
    )
    aligned_df = with_columns(
        asof_df.filter("step IS NULL AND last_overall IS NOT NULL"),
        in_reference="IF(last_so_far.value <=> value, last_so_far.weight, 0L)",
        reference_so_far="coalesce(last_so_far.reference_so_far, 0L)",
        **{
            name: f"last_overall.{name}"
            for name in ("reference_overall", "categories_overall")
        },
    )
    unmatched_term = f"(max({_N}) - sum(in_reference)) * max({_M}) / max({_N})"
    return aggregate_by(
        aligned_df,
        [*keys, window_column, "column_name"],
        n_reference="max(reference_overall)",
        n_current="max(current_overall)",
        ks=f"max(greatest({_CDF_GAP_AT}, {_CDF_GAP_BELOW}))",
        chi_square=f"sum({_CHI_SQUARE_TERM}) + {unmatched_term}",
        dof="int(max(categories_overall) + count_if(in_reference = 0) - 1)",
    )


def sketched_ks(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], is_current: str
) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov statistic for columns with no missing values, shuffling only sketches.

    Each sample is reduced to evenly spaced quantiles. Both lists are scanned in value order, and
    the running difference between their counts approximates the difference between the two CDFs.
    """
    probabilities = f"array({', '.join(double((i + 1) / SKETCH_POINTS) for i in range(SKETCH_POINTS))})"
    sketch_exprs = {
        name: f"percentile_approx(double({name}), {probabilities}, {SKETCH_ACCURACY})"
        for name in columns
    }
    sample_quantiles = aggregate_by(
        with_columns(df, step=f"IF({is_current}, -1, 1)"),
        [*keys, "step"],
        n="count(*)",
        **sketch_exprs,
    )
    merged_df = aggregate_by(
        unpivot_columns(sample_quantiles, [*keys, "step", "n"], columns),
        [*keys, "column_name"],
        n_reference="max(IF(step > 0, n, NULL))",
        n_current="max(IF(step < 0, n, NULL))",
        points="sort_array(flatten(collect_list(transform(value, x -> struct(x, step)))))",
    )
    max_gap = "IF(point.x = walk.x, walk.widest, greatest(walk.widest, abs(walk.gap)))"
    scan_expr = (
        "aggregate(points, named_struct('x', 0D, 'gap', 0, 'widest', 0), (walk, point) -> "
        f"named_struct('x', point.x, 'gap', walk.gap + point.step, 'widest', {max_gap}))"
    )
    return with_columns(
        merged_df.dropna(), ks=f"{scan_expr}.widest / {SKETCH_POINTS}"
    ).drop("points")


def ks_critical_value(drift: Drift) -> str:
    """Return SQL for the Kolmogorov-Smirnov critical value, given the two sample sizes."""
    size_factor = "(n_reference + n_current) / (double(n_reference) * n_current)"
    return f"{double(drift.ks_coefficient)} * sqrt({size_factor})"


def flag_by_test(
    statistics: DataFrame, continuous_columns: Sequence[str], drift: Drift
) -> DataFrame:
    """Add ``test``, ``statistic`` and ``drifted`` using significance tests, which suit small samples.

    Uses the Kolmogorov-Smirnov test for ``continuous_columns`` and the chi-square test for all others.
    """
    is_continuous = f"column_name IN ({sql_string_list(continuous_columns)})"
    is_significant = (
        f"{chi_square_p_value('chi_square', 'dof')} < {double(drift.significance)}"
    )
    return with_columns(
        statistics,
        test=f"IF({is_continuous}, 'ks', 'chi_square')",
        statistic=f"IF({is_continuous}, ks, chi_square)",
        drifted=f"IF({is_continuous}, ks > {ks_critical_value(drift)}, {is_significant})",
    )


def flag_by_distance(statistics: DataFrame, drift: Drift) -> DataFrame:
    """Add ``kind``, ``distance`` and ``drifted`` using effect size, which suits large samples.

    Uses the Jensen-Shannon distance for categorical features, and otherwise the Wasserstein
    distance normalised by the reference standard deviation.
    """
    normalised_wasserstein = (
        f"wasserstein / greatest(std_reference, {double(MIN_SPREAD)})"
    )
    classified_df = with_columns(statistics, kind=feature_group("column_name"))
    distances = with_columns(
        classified_df,
        distance=f"IF(kind = 'categorical', js_distance, {normalised_wasserstein})",
    )
    return with_columns(distances, drifted=f"distance >= {double(drift.distance)}")
