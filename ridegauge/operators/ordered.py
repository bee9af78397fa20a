"""Running aggregates, ranks and lags within groups of any size.

A window over a whole group sorts it in a single task. To avoid that, each group is split into ordered
slices: one window runs within each slice, and a second window over one summary row per slice
propagates the result across slices.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.frames import with_columns, project, aggregate_by
from ridegauge.session import checkpoint

LAG_BLOCK_ROWS = 10_000
# Slices are hash-partitioned, so several are needed per partition to avoid skew.
SLICES_PER_PARTITION = 4

_RUNNING_AGG_TEMPLATES = {
    "sum": "coalesce({before}, 0) + {within}",
    "min": "least({before}, {within})",
    "max": "greatest({before}, {within})",
}


def magnitude_slice(df: DataFrame, value: str) -> str:
    """Return a log-scale slice expression for finite numbers, without scanning the data. Nulls sort first.

    Each power-of-two range is split into enough slices to fill the session's shuffle partitions, so
    granularity scales with the cluster while the number of slices stays bounded.
    """
    # The smallest positive double is 2 ** -1074, so the offset keeps the logarithm positive.
    magnitude = f"floor((log2(abs({value})) + 1100) * {_slice_count(df)})"
    return f"coalesce(bigint(sign({value})) * {magnitude}, IF({value} = 0, 0L, {-(2**62)}L))"


def digest_slice(df: DataFrame, digest: str) -> str:
    """Return a prefix-based slice expression for hex digests, which are uniformly distributed."""
    prefix_length = math.ceil(math.log(_slice_count(df), 16))
    return f"coalesce(left({digest}, {prefix_length}), '')"


def with_range_slice(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Range-partition by ``order_by``, which must have no ties, adding the partition ID as ``range_slice``
    and an ID that is consecutive within each slice as ``range_row``.

    Spark samples the range boundaries, so the result is checkpointed to keep the assignment stable.
    """
    sliced_df = with_columns(
        df.orderBy(*order_by),
        range_slice="spark_partition_id()",
        range_row="monotonically_increasing_id()",
    )
    return checkpoint(sliced_df)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slice_expr: str | None,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running and whole-group aggregates.

    Each ``name=(function, expression)``, with function "sum", "min" or "max", adds ``name_so_far`` (up to and
    including the row) and ``name_overall``. ``keys`` and ``slice_expr`` must not evaluate to null, and sorting by
    ``slice_expr`` must be consistent with ``order_by``. Set ``slice_expr`` to None only for groups known to be small.
    """
    if slice_expr is None:
        columns = {}
        for name, (agg_func, expr) in aggregates.items():
            columns[f"{name}_so_far"] = (
                f"{agg_func}({expr}) {_window_clause(keys, order_by, 'CURRENT ROW')}"
            )
            columns[f"{name}_overall"] = (
                f"{agg_func}({expr}) {_window_clause(keys, order_by)}"
            )
        return with_columns(df, **columns)

    sliced_df = with_columns(df, _slice=slice_expr)
    slice_keys = [*keys, "_slice"]
    slice_aggs = {}
    cross_slice_aggs = {}
    running_aggs = {}
    for name, (agg_func, expr) in aggregates.items():
        slice_aggs[name] = f"{agg_func}({expr})"
        cross_slice_aggs[f"_{name}_before"] = (
            f"{agg_func}({name}) {_window_clause(keys, '_slice', '1 PRECEDING')}"
        )
        cross_slice_aggs[f"{name}_overall"] = (
            f"{agg_func}({name}) {_window_clause(keys, '_slice')}"
        )
        within_slice = (
            f"{agg_func}({expr}) {_window_clause(slice_keys, order_by, 'CURRENT ROW')}"
        )
        running_aggs[f"{name}_so_far"] = _RUNNING_AGG_TEMPLATES[agg_func].format(
            before=f"_{name}_before", within=within_slice
        )
    slice_summary_df = project(
        aggregate_by(sliced_df, slice_keys, **slice_aggs),
        *slice_keys,
        **cross_slice_aggs,
    )
    joined_df = with_columns(
        sliced_df.join(slice_summary_df, slice_keys), **running_aggs
    )
    return joined_df.drop("_slice", *(f"_{name}_before" for name in aggregates))


def number_rows(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add ``position``, the one-based global row number by ``order_by``, which must have no ties."""
    sliced_df = with_range_slice(df, *order_by)
    sizes_df = aggregate_by(
        sliced_df, ["range_slice"], n="count(*)", last_row="max(range_row)"
    )
    offsets_df = project(
        sizes_df, "range_slice", shift="sum(n) OVER (ORDER BY range_slice) - last_row"
    )
    # Safe to broadcast: there is at most one slice per shuffle partition.
    return project(
        sliced_df.join(F.broadcast(offsets_df), "range_slice"),
        *df.columns,
        position="range_row + shift",
    )


def lag_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    offset: int,
    column_exprs: Mapping[str, str],
    block_rows: int = LAG_BLOCK_ROWS,
) -> DataFrame:
    """Add each of ``column_exprs`` lagged by ``offset`` rows within its group.

    Sorted rows are processed in fixed-size blocks, regardless of group size. The trailing rows of each
    block are replicated into the next, so every lag can be computed within a single task.
    """
    numbered_df = number_rows(df, *keys, *order_by)
    block_size = max(block_rows, offset)
    source_block = f"position DIV {block_size}"
    target_block = f"(position + {offset}) DIV {block_size}"
    blocks_df = numbered_df.selectExpr(
        "*", f"explode(sequence({source_block}, {target_block})) AS _block"
    )
    window = f"OVER (PARTITION BY {', '.join([*keys, '_block'])} ORDER BY position)"
    lag_exprs = {
        name: f"lag({expr}, {offset}) {window}" for name, expr in column_exprs.items()
    }
    return (
        with_columns(blocks_df, **lag_exprs)
        .filter(f"_block = {source_block}")
        .drop("_block", "position")
    )


def _slice_count(df: DataFrame) -> int:
    return SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _window_clause(
    keys: Sequence[str], order_by: str, frame_end: str = "UNBOUNDED FOLLOWING"
) -> str:
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition}ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
