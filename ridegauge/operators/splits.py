"""Seeded assignment of observations to the train, test, reference and production sets."""

import math
from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from ridegauge.errors import VerificationError
from ridegauge.frames import with_columns, project, aggregate_by
from ridegauge.functions.draws import uniform_draw, is_below
from ridegauge.functions.literals import sql_string_list
from ridegauge.functions.text import first_matching_label
from ridegauge.operators.ordered import with_running_aggregates, digest_slice
from ridegauge.settings import Split

HASH_DIGITS = 32
# Number of hex digits added to the hash prefix in each pass of the cutoff search.
SLICE_DIGITS = 3


def _split_fractions(split: Split) -> tuple[Fraction, Fraction]:
    fractions = Fraction(str(split.reference_share)), Fraction(str(split.test_share))
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"shares must lie between 0 and 1: {split}")
    return fractions


def is_reference(split: Split, sample_fraction: Fraction = Fraction(1)) -> str:
    """Return a SQL predicate for rows that hash into the reference range, or the first ``sample_fraction`` of it."""
    reference_fraction, _ = _split_fractions(split)
    return is_below(
        uniform_draw("instant", split.seed), reference_fraction * sample_fraction
    )


def is_held_out(split: Split) -> str:
    """Return a SQL predicate for rows that hash into the reference or test range."""
    reference_fraction, test_fraction = _split_fractions(split)
    return is_below(
        uniform_draw("instant", split.seed),
        reference_fraction + (1 - reference_fraction) * test_fraction,
    )


def stable_split(rows: DataFrame, split: Split) -> DataFrame:
    """Add ``split`` from each row's seeded hash. Sizes are approximate, but a row's assignment never changes."""
    conditions = {
        "production": "yr = 1",
        "reference": is_reference(split),
        "test": is_held_out(split),
    }
    return with_columns(rows, split=first_matching_label(conditions, "train"))


def with_shuffled_position(rows: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``position`` within its year, ordered by seeded hash, and the ``group_size``."""
    hashed_df = with_columns(rows, _draw=uniform_draw("instant", seed))
    ranked_df = with_running_aggregates(
        hashed_df,
        ["yr"],
        "_draw, instant",
        digest_slice(rows, "_draw"),
        seen=("sum", "1L"),
    )
    return project(
        ranked_df, *rows.columns, position="seen_so_far", group_size="seen_overall"
    )


def exact_split(rows: DataFrame, split: Split) -> DataFrame:
    """Add ``split`` so that the reference and test sets match their fractions exactly, with sizes rounded up.

    Both hash cutoffs are found together from prefix counts, so the input is neither sorted nor shuffled.
    Cache the input: it is scanned twice, plus once for each factor of 4,096 beyond 16 million first-year rows.
    """
    reference_fraction, test_fraction = _split_fractions(split)
    hash_expr = uniform_draw("instant", split.seed)
    hashes = project(rows.filter("yr = 0 AND instant IS NOT NULL"), drawn=hash_expr)
    slices = _count_by_hash_prefix(hashes, SLICE_DIGITS)
    n_rows = sum(hash_slice.n for hash_slice in slices)
    n_reference = math.ceil(n_rows * reference_fraction)
    boundaries = {
        "reference": n_reference,
        "test": n_reference + math.ceil((n_rows - n_reference) * test_fraction),
    }
    slices = _refine_slices(hashes, slices, boundaries.values())
    conditions = {
        name: f"_draw <= '{_hash_cutoff_at(slices, boundary)}'"
        for name, boundary in boundaries.items()
    }
    hashed_df = with_columns(rows, _draw=f"IF(yr = 1, NULL, {hash_expr})")
    return with_columns(
        hashed_df,
        split=first_matching_label({"production": "yr = 1", **conditions}, "train"),
    ).drop("_draw")


def _count_by_hash_prefix(hashes: DataFrame, prefix_length: int) -> list[Row]:
    """Count hashes by their first ``prefix_length`` digits and return the counts sorted by prefix."""
    return sorted(
        aggregate_by(
            with_columns(hashes, prefix=f"left(drawn, {prefix_length})"),
            ["prefix"],
            n="count(*)",
        ).collect()
    )


def _refine_slices(
    hashes: DataFrame, slices: list[Row], positions: Collection[int]
) -> list[Row]:
    """Subdivide slices until each position is on a boundary or among equal hashes. Each pass handles all positions."""
    prefix_length = SLICE_DIGITS
    while prefix_length < HASH_DIGITS and (
        spanning := _slices_spanning(slices, positions)
    ):
        candidates = hashes.filter(
            f"left(drawn, {prefix_length}) IN ({sql_string_list(hash_slice.prefix for hash_slice in spanning)})"
        )
        # Once a slice has no more hashes than the fan-out of one pass, collecting the full hashes is just as cheap.
        all_small = all(hash_slice.n <= 16**SLICE_DIGITS for hash_slice in spanning)
        prefix_length = HASH_DIGITS if all_small else prefix_length + SLICE_DIGITS
        slices = sorted(
            [hash_slice for hash_slice in slices if hash_slice not in spanning]
            + _count_by_hash_prefix(candidates, prefix_length)
        )
    return slices


def _slices_spanning(slices: list[Row], positions: Collection[int]) -> list[Row]:
    """Return the slices that contain hashes on both sides of any of the positions."""
    spanning, offset = [], 0
    for hash_slice in slices:
        if any(offset < position < offset + hash_slice.n for position in positions):
            spanning.append(hash_slice)
        offset += hash_slice.n
    return spanning


def _hash_cutoff_at(slices: list[Row], position: int) -> str:
    """Return the inclusive cutoff that selects the first ``position`` hashes, given slices refined at that position."""
    for prefix, count in slices if position else ():
        if position <= count:
            return prefix.ljust(HASH_DIGITS, "f")
        position -= count
    return ""


def verify_partition(rows: DataFrame, assignments: DataFrame) -> None:
    """Raise unless ``assignments`` contains every ``instant`` in ``rows`` exactly once, and no others."""
    combined_df = project(rows, "instant", given="1", placed="0").unionByName(
        project(assignments, "instant", given="0", placed="1")
    )
    counts = aggregate_by(
        combined_df, ["instant"], given="sum(given)", placed="sum(placed)"
    )
    n_mismatched = counts.filter("given != 1 OR placed != 1").count()
    if n_mismatched:
        raise VerificationError(f"{n_mismatched} instants are not in exactly one set")
