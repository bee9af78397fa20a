"""Tests for stopping, resuming and rerunning the retraining flow."""

from pathlib import Path

import pytest
from ridegauge.plans import flow
from ridegauge.sources.files import listing_digest
from tests.support import make_rental

STAGES = ("validate", "preprocess", "train", "evaluate", "register")


@pytest.fixture
def started(monkeypatch) -> list[str]:
    """Record the names of the stages that run, in execution order."""
    stage_names = []

    def make_spy(name: str):
        stage_fn = getattr(flow, f"_{name}")
        return lambda *args: stage_names.append(name) or stage_fn(*args)

    for name in STAGES:
        monkeypatch.setattr(flow, f"_{name}", make_spy(name))
    return stage_names


def fail_once(function, error: Exception):
    pending_errors = [error]

    def wrapper(*args):
        if pending_errors:
            raise pending_errors.pop()
        return function(*args)

    return wrapper


def test_new_input_files_change_the_digest(spark, tables):
    path = (
        f"{tables.add('hourly_rentals', [make_rental(1)]).dir}/hourly_rentals.parquet"
    )
    initial_digest = listing_digest(spark, path)
    assert listing_digest(spark, path) == initial_digest
    tables.add("hourly_rentals", [make_rental(2)])
    assert listing_digest(spark, path) != initial_digest
