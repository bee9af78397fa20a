"""DataFrame helpers shared across jobs."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.functions.literals import sql_string_list, named_struct

# Larger than the partition count of any DataFrame.
_SALT_RANGE = 2**30


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are expensive to compute, such as parsed text.

    Spark inlines a regular column's expression into every downstream filter that references it. It does
    not inline generator output, so each expression here is evaluated once per row.
    """
    return rows.selectExpr("*", f"inline(array({named_struct(expressions)}))")


def project(rows: DataFrame, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, followed by one column per named SQL expression."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in expressions.items())
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str | Column], **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )


def create_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a model's scores, and a DDL ``schema``."""
    parsed = F.from_json(
        F.lit(json.dumps(records)), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    union_df = union_by_name(*single_row_dfs)
    return aggregate_by(
        union_df, [], **{name: f"any_value({name}, true)" for name in union_df.columns}
    )


def unpivot_columns(
    rows: DataFrame,
    kept: Sequence[str],
    columns: Iterable[str],
    name_col: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` into ``name_col`` and ``value``, using ``kept`` as the identifier columns."""
    return rows.unpivot(list(kept), list(columns), name_col, "value")


def cross_join_values(
    rows: DataFrame, output_col: str, values: Sequence[str]
) -> DataFrame:
    """Cross join the rows with a fixed list of strings."""
    return rows.selectExpr(
        "*", f"explode(array({sql_string_list(values)})) AS {output_col}"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return each group's first ``limit`` rows sorted by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark also applies limits of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` before the
    shuffle, so a large group shuffles at most ``limit`` rows per map task.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(rows, **{rank_col: row_number}).filter(f"{rank_col} <= {limit}")


def first_per_group(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each group's first row sorted by ``order_by``."""
    return top_n_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    post_join: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a summary with one row per join key.

    Adaptive query execution broadcasts the summary if it is small at runtime, and otherwise splits the skewed
    partitions of ``rows``. It will not split a join that shares its partitioning with an upstream or downstream
    aggregation, so a no-op ``coalesce`` before and after the join discards the known output partitioning.
    ``post_join`` is pipelined with the join, so a wide summary column that it drops is never copied into each row.
    """
    return post_join(
        rows.join(summary_df.coalesce(_SALT_RANGE), list(keys), how)
    ).coalesce(_SALT_RANGE)


def repeat_rows(rows: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts into chunks across tasks."""
    columns = [name for name in rows.columns if name != count_col]
    chunks_df = rows.filter(f"{count_col} > 0").selectExpr(
        *columns, f"explode(sequence({count_col}, 1L, -{chunk}L)) AS _left"
    )
    repartitioned_df = chunks_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.selectExpr(
        *columns, f"explode(sequence(1L, least(_left, {chunk}L))) AS _copy"
    ).drop("_copy")
