"""Validation of prediction requests against the strict record schema.

Request bodies have a bounded size, so their records are validated within each row, without a shuffle.
The same transformations work for batch and streaming jobs.
"""

from pyspark.sql import DataFrame

from ridegauge.formats.json_text import with_parsed_json
from ridegauge.frames import with_columns, with_columns_evaluated_once, project
from ridegauge.functions.literals import sql_string_list, named_struct, quoted
from ridegauge.functions.numbers import decimal_value, in_range
from ridegauge.functions.text import all_matching_labels, first_matching_label
from ridegauge.schema import (
    CATEGORICAL,
    FEATURES,
    NUMERIC,
    SOURCE_TYPES,
    WEATHER_COLUMNS,
)
from ridegauge.settings import Serving

BATCH_ENDPOINT = "/predict/batch"
PREDICT_ENDPOINTS = ("/predict", BATCH_ENDPOINT)
# The feature that each what-if endpoint varies.
SCENARIO_FIELDS = {"/api/scenario/hourly": "hr", "/api/scenario/weather": "weathersit"}
ENDPOINTS = (*PREDICT_ENDPOINTS, *SCENARIO_FIELDS)


def with_validation_results(requests: DataFrame, limits: Serving) -> DataFrame:
    """Validate each request and add ``verdict``, ``n_records``, ``bad_fields`` and, if it is valid, ``records``."""
    request_errors = {
        "too_large": f"octet_length(body) > {limits.max_body_bytes}",
        "unknown_endpoint": f"endpoint NOT IN ({sql_string_list(ENDPOINTS)})",
    }
    payload_errors = {
        "malformed": "n_records IS NULL",
        "bad_batch_size": f"n_records NOT BETWEEN 1 AND {limits.max_batch}",
        "bad_record": "size(faults) > 0",
    }
    prechecked_df = with_columns_evaluated_once(
        requests, text=f"IF({' OR '.join(request_errors.values())}, NULL, body)"
    )
    validated_df = with_columns(
        _with_field_errors(_with_parsed_records(prechecked_df)),
        verdict=first_matching_label(request_errors | payload_errors, "ok"),
    )
    # Valid values are non-negative, so abs only normalises -0.0 to 0.0.
    cast_exprs = {
        name: f"CAST(abs(record.{name}) AS {SOURCE_TYPES[name]})" for name in FEATURES
    }
    return project(
        validated_df,
        *requests.columns,
        "verdict",
        "n_records",
        bad_fields="IF(verdict = 'bad_record', sort_array(faults), array())",
        records=f"IF(verdict = 'ok', transform(numbers, record -> {named_struct(cast_exprs)}), NULL)",
    )


def explode_valid_records(validated_df: DataFrame, *kept: str) -> DataFrame:
    """Explode valid requests into one row per record: the ``kept`` columns, zero-based ``record_no`` and features."""
    valid_df = validated_df.filter("verdict = 'ok'")
    records = valid_df.selectExpr(
        *kept, "posexplode_outer(records) AS (record_no, record)"
    )
    return records.select(*kept, "record_no", "record.*")


def feature_hash(records: str) -> str:
    """Return SQL for the SHA-256 of valid records serialised as canonical JSON: fixed field order,
    no whitespace, and weather values rounded to eight decimals without trailing zeros.
    """
    field_order = (*NUMERIC, *CATEGORICAL)
    value_exprs = {name: f"string(record.{name})" for name in field_order}
    value_exprs |= {
        name: _format_eight_decimals(f"record.{name}") for name in WEATHER_COLUMNS
    }
    json_fields = ", ',', ".join(
        f"""'"{name}":', {value}""" for name, value in value_exprs.items()
    )
    json_objects = f"transform({records}, record -> concat('{{', {json_fields}, '}}'))"
    return f"sha2(concat('[', array_join({json_objects}, ','), ']'), 256)"


def _format_eight_decimals(value: str) -> str:
    """Return SQL that formats a value in [0, 1]. Formatting is slow, so use a cast where the result is the same."""
    can_cast = (
        f"{value} = 0 OR {value} >= 0.001D AND rint({value} * 1e8D) / 1e8D = {value}"
    )
    formatted = (
        rf"regexp_replace(format_string('%.8f', {value}), r'(\.\d+?)0+\z', '$1')"
    )
    return f"IF({can_cast}, string({value}), {formatted})"


def _with_parsed_records(requests: DataFrame) -> DataFrame:
    """Add ``sent``: each record's field ``names`` and raw values (``texts``), both null if it is not a JSON object.

    Fields are reversed so that the last occurrence of a duplicate key takes precedence. Re-parsing a well-formed
    body as maps is much faster than extracting each field from its variant.
    """
    envelope = (
        "CASE WHEN json_object_keys(text) = array('records') THEN text "
        "WHEN json_object_keys(to_json(doc)) = array('records') THEN to_json(doc) END"
    )
    batch_records = (
        f"from_json({envelope}, 'records array<map<string,string>>').records"
    )
    record_maps = f"IF(endpoint = {quoted(BATCH_ENDPOINT)}, {batch_records}, array(from_json(text, 'map<string,string>')))"
    fields_struct = named_struct(
        {"names": "reverse(map_keys(item))", "texts": "reverse(map_values(item))"}
    )
    parsed_records = (
        f"IF(doc IS NULL, NULL, transform({record_maps}, item -> {fields_struct}))"
    )
    return with_columns_evaluated_once(
        with_parsed_json(requests, "text"), sent=parsed_records
    )


def _with_field_errors(requests: DataFrame) -> DataFrame:
    """Add ``n_records``, the parsed features (``numbers``) and all unknown or invalid field names (``faults``)."""
    raw_values = {
        name: f"get(item.texts, int(array_position(item.names, '{name}')) - 1)"
        for name in FEATURES
    }
    # Values with only digits and dots are safe to cast, so one regex match per record avoids one per field.
    can_cast = r"concat_ws('', item.texts) RLIKE r'\A[.0-9]*+\z'"
    cast_struct = named_struct(
        {
            name: f"try_cast({raw_value} AS double)"
            for name, raw_value in raw_values.items()
        }
    )
    regex_struct = named_struct(
        {name: decimal_value(raw_value) for name, raw_value in raw_values.items()}
    )
    parsed_df = with_columns_evaluated_once(
        requests,
        n_records="IF(forall(sent, item -> item.names IS NOT NULL), size(sent), NULL)",
        numbers=f"transform(sent, item -> IF({can_cast}, {cast_struct}, {regex_struct}))",
        unknown=f"array_except(flatten(sent.names), array({sql_string_list(FEATURES)}))",
    )
    invalid_fields = all_matching_labels(
        {name: f"({_is_valid_feature(name)}) IS NOT TRUE" for name in FEATURES}
    )
    return with_columns_evaluated_once(
        parsed_df,
        faults=f"array_union(unknown, flatten(transform(numbers, record -> {invalid_fields})))",
    )


def _is_valid_feature(name: str) -> str:
    value = f"record.{name}"
    return in_range(name, value) + (
        "" if name in WEATHER_COLUMNS else f" AND {value} % 1 = 0"
    )
