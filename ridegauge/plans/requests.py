"""Validation of prediction requests and detection of duplicate inputs."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import with_columns_evaluated_once, join_summary, aggregate_by
from ridegauge.functions.literals import sql_string_list
from ridegauge.operators.requests import (
    PREDICT_ENDPOINTS,
    with_validation_results,
    feature_hash,
)
from ridegauge.session import checkpoint
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.tables import read_table


def validate_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each request and list the invalid fields in its records.

    ``verdict`` is the first match among: 'too_large', 'unknown_endpoint', 'malformed', 'bad_batch_size',
    'bad_record', 'ok'.
    """
    validated = with_validation_results(
        read_table(spark, data_dir, "predict_requests"), settings.serving
    )
    return validated.select(
        "request_id", "verdict", "n_records", "bad_fields"
    ).distinct()


def request_feature_hashes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hash each valid request's records to detect duplicate inputs without storing them.

    ``n_same`` counts the requests with the same hash, including this one.
    """
    endpoint_filter = f"endpoint IN ({sql_string_list(PREDICT_ENDPOINTS)})"
    requests = read_table(spark, data_dir, "predict_requests").filter(endpoint_filter)
    valid_requests = with_validation_results(requests, settings.serving).filter(
        "verdict = 'ok'"
    )
    hashed = with_columns_evaluated_once(
        valid_requests, feature_hash=feature_hash("records")
    )
    hashes = checkpoint(hashed.select("request_id", "feature_hash").distinct())
    counts = aggregate_by(hashes, ["feature_hash"], n_same="count(*)")
    return join_summary(hashes, counts, ["feature_hash"]).select(
        *hashes.columns, "n_same"
    )
