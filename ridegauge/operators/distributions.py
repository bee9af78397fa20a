"""Exact moments, quantiles and histograms, computed from value counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.frames import with_columns, project, aggregate_by
from ridegauge.functions.literals import double, sql_string_list
from ridegauge.functions.numbers import finite_or_null
from ridegauge.operators.ordered import with_running_aggregates, magnitude_slice

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def count_values(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
    **counts: str,
) -> DataFrame:
    """Count rows as ``weight``, grouped by ``keys``, ``column_name`` and ``value``.

    ``columns`` lists column names or maps names to SQL expressions. Aggregates in ``counts`` replace the weight.
    Non-finite values are treated as null. All columns share one shuffle, which carries only the
    distinct values left after map-side aggregation.
    """
    column_exprs = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    values = ", ".join(f"double({expr})" for expr in column_exprs.values())
    unpivoted_df = with_columns(
        rows.selectExpr("*", f"posexplode(array({values})) AS (_place, _cell)"),
        value=finite_or_null("_cell"),
    )
    counts = counts or {"weight": "count(*)"}
    value_counts_df = aggregate_by(unpivoted_df, [*keys, "_place", "value"], **counts)
    return value_counts_df.selectExpr(
        *keys,
        f"array({sql_string_list(column_exprs)})[_place] AS column_name",
        "value",
        *counts,
    )


def describe(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    **extra_aggs: str,
) -> DataFrame:
    """Compute summary statistics for each group of :func:`count_values`, treating nulls as missing.

    Quantiles are exact, interpolated linearly at position q * (n - 1). ``extra_aggs`` may reference
    ``value`` and ``weight``. Spark prunes any statistics the caller does not select.
    """
    cumulative_df = with_running_aggregates(
        with_columns(counts, present="IF(value IS NULL, 0L, weight)"),
        keys,
        "value",
        magnitude_slice(counts, "value"),
        seen=("sum", "present"),
        mass=("sum", "double(value) * weight"),
    )
    stats_df = aggregate_by(
        with_columns(
            cumulative_df, deviation="value - try_divide(mass_overall, seen_overall)"
        ),
        keys,
        n="sum(present)",
        n_missing="sum(weight - present)",
        n_distinct="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="try_divide(max(mass_overall), sum(present))",
        squares="IF(count(value) = 1, 0D, sum(weight * deviation * deviation))",
        cubes="sum(weight * pow(deviation, 3))",
        top_value="min_by(value, IF(value IS NULL, NULL, struct(-weight, value)))",
        top_count="nullif(max(present), 0)",
        **{name: _quantile(probability) for name, probability in quantiles.items()},
        **extra_aggs,
    )
    skew = "cubes / n / pow(squares / n, 1.5D) * sqrt(n * (n - 1D)) / (n - 2)"
    return with_columns(
        stats_df,
        std_value="IF(n > 1, sqrt(squares / (n - 1)), NULL)",
        skew=f"CASE WHEN n < 3 THEN NULL WHEN squares = 0 THEN 0D ELSE {skew} END",
    )


def profile(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a data quality profile for each column of :func:`count_values`, over its finite values."""
    group_cols = [*keys, "column_name"]
    count_cols = ("n", "n_missing", "n_distinct")
    moment_cols = ("mean_value", "std_value")
    return describe(counts, group_cols, QUARTILES).select(
        *group_cols,
        *count_cols,
        *moment_cols,
        "min_value",
        *QUARTILES,
        "max_value",
        "top_value",
        "top_count",
    )


def equal_width_histogram(
    counts: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Build a histogram of ``n_bins`` equal-width bins over each group's value range, including empty bins.

    A value on an edge falls in the upper bin, and the maximum in the last bin. The per-group ranges are
    broadcast, so ``keys`` must have bounded cardinality, as years and column names do.
    """
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = aggregate_by(
        counts,
        keys,
        low=f"min(value) - {padding}",
        high=f"max(value) + {padding}",
        total="sum(weight)",
    )
    binned_df = with_columns(
        counts.join(F.broadcast(ranges_df), list(keys)),
        bin=f"int(least(floor(({n_bins} * (value - low)) / (high - low)), {n_bins - 1}))",
    )
    bin_counts_df = aggregate_by(
        binned_df, [*ranges_df.columns, "bin"], n="sum(weight)"
    )
    grouped_df = aggregate_by(
        bin_counts_df,
        ranges_df.columns,
        filled="map_from_entries(collect_list((bin, n)))",
    )
    all_bins_df = with_columns(grouped_df, bin=f"explode(sequence(0, {n_bins - 1}))")
    width = f"((high - low) / {n_bins})"
    bin_count = "coalesce(filled[bin], 0L)"
    return project(
        all_bins_df,
        *keys,
        "bin",
        lower_edge=f"low + bin * {width}",
        upper_edge=f"IF(bin = {n_bins - 1}, high, low + (bin + 1) * {width})",
        n=bin_count,
        density=f"{bin_count} / (total * {width})",
    )


def equal_weight_bins(counts: DataFrame, keys: Sequence[str], n_bins: int) -> DataFrame:
    """Return the ``low`` and ``high`` bounds of up to ``n_bins`` roughly equal-weight bins. Values must not be null.

    A value is never split across bins. Groups with at most ``n_bins`` distinct values get one bin per value.
    """
    slice_expr = magnitude_slice(counts, "value")
    cumulative_df = with_running_aggregates(
        counts, keys, "value", slice_expr, seen=("sum", "weight"), values=("sum", "1L")
    )
    quantile_bin = f"floor({n_bins} * (seen_so_far - weight / 2) / seen_overall)"
    binned_df = with_columns(
        cumulative_df,
        bin=f"IF(values_overall <= {n_bins}, values_so_far - 1, {quantile_bin})",
    )
    return aggregate_by(binned_df, [*keys, "bin"], low="min(value)", high="max(value)")


def correlation(x_col: str, y_col: str) -> str:
    """Return a SQL aggregate for the Pearson correlation of two non-null columns; null if either is constant.

    ``corr`` fails on a constant column. These aggregates use deviations, so low-variance columns lose no precision.
    """
    return f"try_divide(covar_pop({x_col}, {y_col}), stddev_pop({x_col}) * stddev_pop({y_col}))"


def _quantile(probability: float) -> str:
    position = f"{double(probability)} * (seen_overall - 1)"
    lower = f"min(IF(seen_so_far > floor({position}), value, NULL))"
    upper = f"min(IF(seen_so_far > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"
