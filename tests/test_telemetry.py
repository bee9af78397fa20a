"""Test the request event log and the parsing of scraped metric samples."""

import json
import re

import numpy as np
import pandas as pd
import pytest

from ridegauge.plans.scrapes import parse_scrape_samples
from ridegauge.plans.telemetry import request_event_log
from tests.brute_force import number
from tests.support import assert_same_rows, index_by, read_output_lines

LABEL_PATTERN = r'(\w+)=("(?:[^"\\]|\\.)*")'
SAMPLE_PATTERN = re.compile(
    rf"(?P<metric>[A-Za-z_:][\w:]*)(?P<labels>\{{{LABEL_PATTERN}(,{LABEL_PATTERN})*\}})? (?P<value>\S+)"
)


def test_request_events_match_pandas_aggregates(spark, rough, out):
    log = pd.DataFrame(rough.distinct("prediction_log", "request_id", "record_no"))
    log = log.replace([np.inf, -np.inf], np.nan).sort_values("record_no")
    requests = log.groupby("request_id")
    events = pd.DataFrame(
        index_by("request_id", request_event_log(spark, rough.dir, out)).values()
    )
    events = events.set_index("request_id").sort_index()

    expected_metrics = {
        "n_records": (requests.size(), 0),
        "mean_prediction": (requests.prediction.mean(), 5.01e-7),
        "min_prediction": (requests.prediction.min(), 0),
        "max_prediction": (requests.prediction.max(), 0),
        "mean_confidence": (requests.confidence.mean(), 5.01e-7),
        "latency_ms": (requests.latency_ms.sum(min_count=1), 5.01e-4),
    }
    for name, (expected, tolerance) in expected_metrics.items():
        assert events[name].tolist() == pytest.approx(
            expected.tolist(), abs=tolerance, rel=0, nan_ok=True
        )
    first_records = requests.head(1).sort_values("request_id")
    for name in ("endpoint", "model_version", "logged_at"):
        assert events[name].tolist() == first_records[name].tolist()
    assert sorted(
        json.loads(line)["request_id"] for line in read_output_lines(f"{out}/events")
    ) == list(events.index)


def test_scrape_samples_match_reference_parser(spark, rough):
    expected = []
    for scrape in rough.distinct("metric_scrapes", "instance", "scraped_at"):
        for line_no, line in enumerate((scrape.pop("body") or "").split("\n"), start=1):
            sample = SAMPLE_PATTERN.fullmatch(line.strip())
            value = sample and number(sample["value"])
            if sample and (
                value is not None or sample["value"] in ("NaN", "+Inf", "-Inf")
            ):
                labels = [
                    f"{name}={json.loads(text)}"
                    for name, text in re.findall(LABEL_PATTERN, sample["labels"] or "")
                ]
                expected.append(
                    {
                        **scrape,
                        "line_no": line_no,
                        "metric": sample["metric"],
                        "labels": sorted(labels),
                    }
                    | {"value": None if value is None else float(value)}
                )
    assert_same_rows(parse_scrape_samples(spark, rough.dir), expected, tolerance=0)
