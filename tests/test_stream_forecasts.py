"""Forecasts and intervals kept current by streams, over several files and restarts."""

import datetime as dt

import numpy as np
import pytest

from barcast.operators.bars import current_bars
from barcast.streaming.forecasts import FORECASTS_SCHEMA
from barcast.streaming.intervals import stream_intervals_to
from helpers import  day


def land(df, folder: str, number: int) -> None:
    df.coalesce(1).write.parquet(f"{folder}/k={number}")


def test_intervals_stay_within_their_rank_error(spark, scratch):
    draw = np.random.default_rng(6)
    many = draw.permutation(30_000).astype(float)
    rows = [("r", "A", "mc_dropout", k, day(0), 1, float(v)) for k, v in enumerate(many)]
    rows += [("r", "A", "mc_dropout", k, day(0), 2, float(k)) for k in range(1, 21)] + [("r", "B", "mc_dropout", 1, day(0), 1, 7.0)]
    rows += [("r", "A", "other", None, day(0), 1, 1e9), ("r", "A", "mc_dropout", 99, day(0), 2, None)]
    landing, dest = f"{scratch}/landing", f"{scratch}/out"
    land(spark.createDataFrame(rows[:10_000], FORECASTS_SCHEMA), landing, 0)
    stream_intervals_to(spark, landing, dest)
    land(spark.createDataFrame(rows[10_000:30_010] + rows[:300], FORECASTS_SCHEMA), landing, 1)
    land(spark.createDataFrame(rows[30_010:], FORECASTS_SCHEMA), landing, 2)
    stream_intervals_to(spark, landing, dest, max_files_per_trigger=1)
    got = {(r.symbol, r.h): r for r in stream_intervals_to(spark, landing, dest).collect()}
    assert {k: r.n_draws for k, r in got.items()} == {("A", 1): 30_000, ("A", 2): 20, ("B", 1): 1}
    r = got["A", 1]
    assert r.mean == pytest.approx(many.mean())
    assert abs(r.low + 1 - 0.05 * 30_000) <= 0.01 * 30_000 + 1 and abs(r.high + 1 - 0.95 * 30_000) <= 0.01 * 30_000 + 1
    assert (got["A", 2].low, got["A", 2].high) == (1, 19) and (got["B", 1].low, got["B", 1].high) == (7, 7)
