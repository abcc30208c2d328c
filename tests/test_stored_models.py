"""Stored model versions and interval coverage, worked by hand."""

import datetime as dt

import pytest

from barcast.operators.evaluation import interval_coverage
from barcast.plans.stored_models import model_registry, score_stored_forecasters
from helpers import  day

VERSIONS = ("entry_id long, job string, symbol string, version int, config string, trained_through timestamp_ntz, "
            "stored_at timestamp_ntz, lo double, hi double, bias double, weights array<double>")


def test_coverage_shares(spark):
    rows = [("A", 1, 1.0, 3.0, y) for y in (1.0, 2.0, 4.0, 0.0, None)]
    got = interval_coverage(spark.createDataFrame(rows, "symbol string, h int, low double, high double, y_true double")).collect()
    assert [tuple(r) for r in got] == [("A", 1, 4, 0.5, 0.25, 0.25, 2.0)]
