"""Test request validation and feature hashes against a reference built on Python's JSON parser."""

import hashlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from ridegauge.operators.requests import ENDPOINTS, PREDICT_ENDPOINTS
from ridegauge.plans.requests import request_feature_hashes, validate_requests
from ridegauge.schema import CATEGORICAL, FEATURES, NUMERIC, RANGES, WEATHER_COLUMNS
from tests.brute_force import number, parse_json_object
from tests.support import assert_same_rows


def parse_feature_value(name: str, value) -> Decimal | None:
    parsed = number(str(value)) if type(value) in (int, float, str) else None
    if parsed is None or not RANGES[name][0] <= parsed <= RANGES[name][1]:
        return None
    return parsed if name in WEATHER_COLUMNS or parsed == int(parsed) else None


def validate_request(request: dict) -> tuple[str, list[dict] | None, list[str]]:
    if len((request["body"] or "").encode()) > 262_144:
        return "too_large", None, []
    if request["endpoint"] not in ENDPOINTS:
        return "unknown_endpoint", None, []
    body = parse_json_object(request["body"])
    records = [body]
    if request["endpoint"] == "/predict/batch":
        records = body["records"] if body and list(body) == ["records"] else None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return "malformed", None, []
    if not 1 <= len(records) <= 100:
        return "bad_batch_size", records, []
    bad_fields = {name for record in records for name in record if name not in FEATURES}
    bad_fields |= {
        name
        for record in records
        for name in FEATURES
        if parse_feature_value(name, record.get(name)) is None
    }
    return "bad_record" if bad_fields else "ok", records, sorted(bad_fields)


def format_canonical_field(name: str, value) -> str:
    parsed = abs(parse_feature_value(name, value))
    if name not in WEATHER_COLUMNS:
        return f'"{name}":{int(parsed)}'
    digits = f"{parsed.quantize(Decimal('1e-8'), ROUND_HALF_UP):f}".rstrip("0")
    return f'"{name}":{digits}' + "0" * digits.endswith(".")


def test_request_validation_matches_reference(spark, rough):
    expected = []
    for request in rough.distinct("predict_requests", "request_id"):
        verdict, records, bad_fields = validate_request(request)
        n_records = None if records is None else len(records)
        expected.append(
            {
                "request_id": request["request_id"],
                "verdict": verdict,
                "n_records": n_records,
                "bad_fields": bad_fields,
            }
        )
    assert len({row["verdict"] for row in expected}) == 6
    assert_same_rows(validate_requests(spark, rough.dir), expected)


def test_feature_hashes_match_reference(spark, rough):
    hashes = {}
    for request in rough.distinct("predict_requests", "request_id"):
        verdict, records, _ = validate_request(request)
        if verdict == "ok" and request["endpoint"] in PREDICT_ENDPOINTS:
            serialized = (
                ",".join(
                    format_canonical_field(name, r[name])
                    for name in NUMERIC + CATEGORICAL
                )
                for r in records
            )
            canonical_json = "[{" + "},{".join(serialized) + "}]"
            hashes[request["request_id"]] = hashlib.sha256(
                canonical_json.encode()
            ).hexdigest()
    counts = Counter(hashes.values())
    expected = [
        {"request_id": key, "feature_hash": h, "n_same": counts[h]}
        for key, h in hashes.items()
    ]
    assert_same_rows(request_feature_hashes(spark, rough.dir), expected)
