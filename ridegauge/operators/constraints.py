"""Declarative data quality checks on columns and rows."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ridegauge.errors import InputError
from ridegauge.frames import with_columns, aggregate_by
from ridegauge.functions.numbers import in_range
from ridegauge.functions.times import is_date
from ridegauge.schema import RANGES, SOURCE_COLUMNS, WEATHER_COLUMNS


class Check(NamedTuple):
    """A named constraint on one column, with a SQL predicate that is true for violating rows."""

    column: str
    name: str
    violated: str


RENTAL_CHECKS = (
    *(
        Check(
            name,
            "not_null",
            f"{name} IS NULL"
            + (f" OR isnan({name})" if name in WEATHER_COLUMNS else ""),
        )
        for name in SOURCE_COLUMNS
    ),
    *(
        Check(name, "in_range", f"NOT {in_range(name)} AND NOT isnan({name})")
        for name in RANGES
    ),
    Check("dteday", "is_date", f"dteday IS NOT NULL AND NOT {is_date('dteday')}"),
)


def require_columns(
    actual: Collection[str], expected: Sequence[str], closed: bool = False
) -> None:
    """Raise ``InputError`` listing any missing columns and, if ``closed`` is set, any unexpected ones."""
    mismatches = {
        "missing": set(expected) - set(actual),
        "unknown": set(actual) - set(expected) if closed else set(),
    }
    errors = [
        f"{kind} columns: {', '.join(sorted(names))}"
        for kind, names in mismatches.items()
        if names
    ]
    if errors:
        raise InputError("; ".join(errors))


def violation_counts(
    df: DataFrame, checks: Sequence[Check], unique_col: str
) -> DataFrame:
    """Count violating rows, returning one row per check and one for the uniqueness of ``unique_col``.

    All row-level checks share one scan; only the unique column is shuffled.
    """
    count_structs = ", ".join(
        f"named_struct('column_name', '{check.column}', 'check_name', '{check.name}', "
        f"'n_violations', count_if({check.violated}))"
        for check in checks
    )
    row_checks_df = aggregate_by(
        df, [], n_rows="count(*)", tallies=f"array({count_structs})"
    )
    unique_check_df = aggregate_by(
        aggregate_by(df, [unique_col], n="count(*)"),
        [],
        column_name=f"'{unique_col}'",
        check_name="'unique'",
        n_rows="coalesce(sum(n), 0)",
        n_violations="coalesce(sum(IF(n > 1, n, 0)), 0)",
    )
    report_df = unique_check_df.unionByName(
        row_checks_df.selectExpr("n_rows", "inline(tallies)")
    )
    return with_columns(report_df, passed="n_violations = 0")
