"""Validation, deduplication and quarantine of raw observations.

A row is valid if no column is null, NaN or out of range and its date is a real calendar date. Cleaning keeps
valid rows, removes exact duplicates and drops any instant that has conflicting valid rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridegauge.frames import (
    with_columns,
    join_summary,
    project,
    repeat_rows,
    union_by_name,
    aggregate_by,
)
from ridegauge.functions.literals import named_struct
from ridegauge.functions.numbers import in_range
from ridegauge.functions.text import all_matching_labels, first_matching_label
from ridegauge.functions.times import is_date
from ridegauge.schema import RANGES, RENTAL_COLUMNS, WEATHER_COLUMNS
from ridegauge.session import checkpoint

_COLUMN_VALIDATIONS = {
    **{name: f"{name} IS NOT NULL" for name in ("instant", "city_id", "station_id")},
    **{name: in_range(name) for name in RANGES},
    "dteday": is_date("dteday"),
}
_VALID_ROW = " AND ".join(_COLUMN_VALIDATIONS.values())

# One bit per invalid column, so errors can be aggregated across rows in a fixed-size buffer.
_ERROR_BITS = {name: 1 << index for index, name in enumerate(_COLUMN_VALIDATIONS)}
_ERROR_MASK = " + ".join(
    f"IF({_COLUMN_VALIDATIONS[name]}, 0, {bit})" for name, bit in _ERROR_BITS.items()
)
_BAD_COLUMNS = all_matching_labels(
    {name: f"faults & {bit} > 0" for name, bit in _ERROR_BITS.items()}
)

# Hashes are only compared within an instant, so a collision hides a conflict with probability 1 in 2 ** 64.
_ROW_HASH = f"xxhash64({', '.join(RENTAL_COLUMNS)})"


def drop_exact_duplicates(
    raw_df: DataFrame, *kept: str, **expressions: str
) -> DataFrame:
    """Deduplicate raw rows, valid or not, and return the requested columns. Other columns are not shuffled."""
    hashed_df = project(raw_df, "instant", *kept, fingerprint=_ROW_HASH, **expressions)
    return hashed_df.distinct().drop("fingerprint")


def clean_rows(raw_df: DataFrame, columns: Sequence[str] = RENTAL_COLUMNS) -> DataFrame:
    """Return ``instant`` and ``columns`` of the clean rows, with dteday cast to a date.

    Runs as a single hash aggregation by instant. Unselected columns only contribute to the row hash,
    and map-side aggregation combines the rows of a frequent instant before the shuffle.
    """
    agg_exprs = {
        name: "min(try_cast(dteday AS date))" if name == "dteday" else f"min({name})"
        for name in columns
        if name != "instant"
    }
    valid_df = with_columns(raw_df.filter(_VALID_ROW), fingerprint=_ROW_HASH)
    deduped_df = aggregate_by(
        valid_df, ["instant"], agreed="min(fingerprint) = max(fingerprint)", **agg_exprs
    )
    # There are no nulls here. dropna references every column, which stops Spark from pruning different
    # columns in different plan branches, so the branches reuse this scan and shuffle.
    return deduped_df.filter("agreed").drop("agreed").dropna()


def classify_rows(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw row with its ``copies`` count, ``faults`` bitmask and ``kept`` flag.

    For instants with an invalid row or multiple rows, ``account`` holds audit counts over all of their rows.

    Only the rows of those instants are compared and checkpointed. All other rows pass through unchanged,
    so the audit and quarantine outputs never read them.
    """
    keyed_df = raw_df.filter("instant IS NOT NULL")
    instants_df = aggregate_by(
        keyed_df,
        ["instant"],
        troubled=f"count(*) > 1 OR bool_or(({_VALID_ROW}) IS NOT TRUE)",
    )
    flagged_keys_df = checkpoint(instants_df.filter("troubled").select("instant"))
    flagged_df = union_by_name(
        keyed_df.join(flagged_keys_df, "instant", "left_semi"),
        raw_df.filter("instant IS NULL"),
    )
    clean_df = keyed_df.join(flagged_keys_df, "instant", "left_anti").select(
        *RENTAL_COLUMNS
    )
    # Adding zero normalizes -0.0 to 0.0, as grouping does for the flagged rows.
    weather_exprs = {name: f"{name} + 0D" for name in WEATHER_COLUMNS}
    return union_by_name(
        with_columns(clean_df, **weather_exprs, copies="1L", faults="0", kept="true"),
        checkpoint(_classify_by_instant(flagged_df)),
    )


def _classify_by_instant(raw_df: DataFrame) -> DataFrame:
    """Compute the :func:`classify_rows` result by comparing all rows of each instant."""
    # A struct join key is never null, so Spark infers no filter on one side of the join and both sides share a scan.
    distinct_df = with_columns(
        aggregate_by(raw_df, RENTAL_COLUMNS, copies="count(*)"),
        faults=_ERROR_MASK,
        key="struct(instant)",
    )
    instants_df = aggregate_by(
        distinct_df,
        ["key"],
        n_rows="sum(copies)",
        n_invalid="sum(IF(faults > 0, copies, 0))",
        n_versions="count_if(faults = 0)",
        faults="bit_or(faults)",
    )
    audit_fields = {
        "n_rows": "n_rows",
        "n_invalid": "n_invalid",
        "n_repeats": "n_rows - n_invalid - n_versions",
        "n_conflicting": "IF(n_versions = 1, 0L, n_versions)",
        "n_kept": "bigint(n_versions = 1)",
        "bad_columns": _BAD_COLUMNS,
    }
    audit_df = project(
        instants_df.filter("n_rows > 1 OR n_invalid > 0"),
        "key",
        account=named_struct(audit_fields),
    )
    return with_columns(
        join_summary(distinct_df, audit_df, ["key"]),
        kept="faults = 0 AND NOT account.n_kept <=> 0",
    )


def accepted_rows(classified_df: DataFrame) -> DataFrame:
    """Return the same rows as :func:`clean_rows`, given the output of :func:`classify_rows`."""
    return with_columns(
        classified_df.filter("kept").select(*RENTAL_COLUMNS),
        dteday="try_cast(dteday AS date)",
    )


def quarantined_rows(classified_df: DataFrame) -> DataFrame:
    """Return every rejected raw row, unchanged, with its ``reason`` and ``bad_columns``."""
    labeled_df = project(
        classified_df,
        *RENTAL_COLUMNS,
        reason=first_matching_label(
            {"invalid": "faults > 0", "repeat": "kept"}, "conflict"
        ),
        bad_columns=_BAD_COLUMNS,
        times="copies - int(kept)",
    )
    return repeat_rows(labeled_df, "times")


def build_cleaning_audit(classified_df: DataFrame) -> DataFrame:
    """Return one audit record for each instant with a rejected row."""
    return (
        classified_df.filter("account IS NOT NULL")
        .select("instant", "account.*")
        .distinct()
    )
