"""Tests that guard against redundant scans and recomputation. All data is synthetic."""

import hashlib

from pyspark.sql import functions as F

from ridegauge.frames import create_dataframe
from ridegauge.ml.model import DemandModel
from ridegauge.ml.preprocessor import Preprocessor
from ridegauge.operators import requests
from ridegauge.operators.cleaning import (
    accepted_rows,
    build_cleaning_audit,
    quarantined_rows,
    classify_rows,
)
from ridegauge.schema import CATEGORICAL, NUMERIC
from ridegauge.settings import DEFAULTS, Trees
from ridegauge.sources.tables import SCHEMAS, read_table
from tests.support import FEATURE_RECORD, get_executed_plan, make_rental, make_request

HOURLY_RENTALS = [
    make_rental(number, hr=number % 24, temp=number / 100, cnt=number + 1)
    for number in range(48)
]


def test_ensemble_mean_is_computed_once_per_row(spark):
    df = create_dataframe(spark, HOURLY_RENTALS, SCHEMAS["hourly_rentals"])
    model = DemandModel.fit(
        df, DEFAULTS.features, Trees("forest", max_iter=3, max_depth=1)
    )
    plan = get_executed_plan(model.predict_with_confidence(df).select("spread"))
    (spread_line,) = (line for line in plan.splitlines() if "AS spread" in line)
    assert spread_line.count("aggregate(") == 1


def test_fit_encoding_and_binning_each_scan_input_once(spark, tables):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    df = read_table(
        spark, tables.add("hourly_rentals", HOURLY_RENTALS).dir, "hourly_rentals"
    ).filter(count_reads("instant"))
    encoding = Preprocessor.fit_encoding(df, DEFAULTS.features)
    assert rows_read.value == len(HOURLY_RENTALS)
    preprocessor = Preprocessor(True, 1, encoding.columns, {"num__temp": 1.0}).binned(
        df, 4
    )
    assert (
        rows_read.value == 2 * len(HOURLY_RENTALS)
        and len(preprocessor.edges["num__temp"]) == 3
    )


def test_simple_numbers_are_parsed_without_regex(spark, tables, monkeypatch):
    monkeypatch.setattr(
        requests, "decimal_value", lambda text: f"double(raise_error({text}))"
    )
    tables.add(
        "predict_requests",
        [
            make_request("plain", FEATURE_RECORD),
            make_request("points", FEATURE_RECORD | {"temp": "0.1.2"}),
        ],
    )
    validated_df = requests.with_validation_results(
        read_table(spark, tables.dir, "predict_requests"), DEFAULTS.serving
    )
    assert dict(validated_df.select("request_id", "verdict").collect()) == {
        "plain": "ok",
        "points": "bad_record",
    }


def test_feature_hash_uses_canonical_number_format(spark, tables):
    canonical_forms = {
        0: "0.0",
        1: "1.0",
        0.001: "0.001",
        0.0005: "0.0005",
        0.123456785: "0.12345679",
        1e-12: "0.0",
    }
    tables.add(
        "predict_requests",
        [
            make_request(str(temp), FEATURE_RECORD | {"temp": temp})
            for temp in canonical_forms
        ],
    )
    validated_df = requests.with_validation_results(
        read_table(spark, tables.dir, "predict_requests"), DEFAULTS.serving
    )
    hashes = dict(
        validated_df.selectExpr(
            "request_id", requests.feature_hash("records")
        ).collect()
    )
    for temp, canonical in canonical_forms.items():
        json_fields = ",".join(
            f'"{name}":{canonical if name == "temp" else FEATURE_RECORD[name]}'
            for name in (*NUMERIC, *CATEGORICAL)
        )
        assert (
            hashes[str(temp)]
            == hashlib.sha256(f"[{{{json_fields}}}]".encode()).hexdigest()
        )


def test_cleaning_audit_and_quarantine_do_not_scan_valid_rows(spark, tables):
    tables.add(
        "hourly_rentals",
        [
            *HOURLY_RENTALS,
            HOURLY_RENTALS[0],
            make_rental(None),
            make_rental(50, cnt=0),
            make_rental(51, hum=-0.0),
        ],
    )
    classified = classify_rows(read_table(spark, tables.dir, "hourly_rentals"))
    for flagged_df in (build_cleaning_audit(classified), quarantined_rows(classified)):
        assert "FileScan" not in get_executed_plan(flagged_df)
        assert {row.instant for row in flagged_df.collect()} == {0, None, 50}
    accepted = dict(accepted_rows(classified).select("instant", "hum").collect())
    assert sorted(accepted) == [*range(48), 51] and str(accepted[51]) == "0.0"
