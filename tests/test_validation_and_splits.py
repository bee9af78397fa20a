"""Test the outputs and failure cases of data validation and dataset splitting."""

import hashlib
import math
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridegauge.errors import VerificationError
from ridegauge.frames import create_dataframe
from ridegauge.operators import splits
from ridegauge.operators.splits import exact_split, verify_partition
from ridegauge.plans.splitting import split_four_way
from ridegauge.settings import DEFAULTS
from tests.support import index_by, get_executed_plan, make_rental, read_parquet_rows


def test_splits_have_exact_sizes_and_can_be_read_independently(spark, tables, out):
    tables.add(
        "hourly_rentals",
        [make_rental(instant, yr=int(instant >= 100)) for instant in range(130)],
    )
    first_run = index_by("instant", split_four_way(spark, tables.dir, out))
    # 100 * 0.07 is slightly above 7 in floating point, but the split must still have 7 rows.
    settings = DEFAULTS.updated(
        split={"reference_share": 0.07, "test_share": 0.5, "seed": 1}
    )
    second_run = index_by("instant", split_four_way(spark, tables.dir, out, settings))

    rows_by_split = {
        name: read_parquet_rows(f"{out}/sets/split={name}")
        for name in ("reference", "test", "train", "production")
    }
    assert [len(rows) for rows in rows_by_split.values()] == [7, 47, 46, 30]
    assert not {"dteday", "casual", "registered"} & rows_by_split["train"][0].keys()
    assert any(
        first_run[key]["split"] == "train" and second_run[key]["split"] == "reference"
        for key in first_run
    )


def test_split_finds_both_boundaries_in_two_scans_and_hashes_once_to_label(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    df = (
        spark.range(40_000)
        .filter(count_reads_udf("id"))
        .selectExpr("id AS instant", "0 AS yr")
    )
    labelled_df = exact_split(df, DEFAULTS.split)
    assert rows_read.value == 2 * 40_000
    assert get_executed_plan(labelled_df).count("md5(") == 1
    assert dict(labelled_df.groupBy("split").count().collect()) == {
        "reference": 4000,
        "test": 7200,
        "train": 28_800,
    }


@pytest.mark.parametrize(
    "shares", [("0.1", "0.2"), ("0", "0.5"), ("0.5", "0"), ("0.3", "0.001"), ("1", "1")]
)
def test_split_boundaries_keep_duplicates_together_and_ignore_null_keys(
    spark, monkeypatch, shares
):
    # Use one hash digit per pass so this small dataset needs as many passes as a very large table.
    monkeypatch.setattr(splits, "SLICE_DIGITS", 1)
    first_year_keys = [*range(900), *range(300), *[7] * 300]
    rows = [
        *((instant, 0) for instant in first_year_keys),
        *[(None, 0)] * 50,
        (None, 1),
        (7, 1),
        (7, None),
    ]
    df = create_dataframe(
        spark,
        [{"instant": instant, "yr": yr} for instant, yr in rows],
        "instant bigint, yr int",
    )

    reference_share, test_share = map(Fraction, shares)
    sorted_keys = sorted(
        first_year_keys,
        key=lambda instant: hashlib.md5(f"42:{instant}".encode()).hexdigest(),
    )
    n_reference = math.ceil(len(sorted_keys) * reference_share)
    n_held_out = n_reference + math.ceil((len(sorted_keys) - n_reference) * test_share)
    split_by_key = dict.fromkeys(sorted_keys[:n_held_out], "test") | dict.fromkeys(
        sorted_keys[:n_reference], "reference"
    )
    expected = [
        (instant, yr, "production" if yr == 1 else split_by_key.get(instant, "train"))
        for instant, yr in rows
    ]

    settings = DEFAULTS.updated(
        split={
            "reference_share": float(reference_share),
            "test_share": float(test_share),
        }
    )
    assert Counter(map(tuple, exact_split(df, settings.split).collect())) == Counter(
        expected
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_all_rows_are_production_without_first_year_data(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id AS instant", "1 AS yr")
    assert [row.split for row in exact_split(df, DEFAULTS.split).collect()] == [
        "production"
    ] * n_rows


@pytest.mark.parametrize("placed", ["id DIV 2", "id + 1"])
def test_overlapping_or_incomplete_splits_fail_verification(spark, placed):
    with pytest.raises(VerificationError):
        verify_partition(
            spark.range(4).toDF("instant"),
            spark.range(4).selectExpr(f"{placed} AS instant"),
        )
