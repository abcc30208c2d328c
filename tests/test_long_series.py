"""Series cut into chunks give what one task would give."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from barcast.operators import windows as W
from barcast.operators.long_series import fill_long, long_windows, number_rows
from helpers import clean_of

START = dt.datetime(2024, 1, 1)


def ticks_of(spark, prices: dict, repeats: int = 0):
    rows = [(100_000 * k + i, s, START + dt.timedelta(seconds=i // 2), None if p is None else float(p), 1)
            for k, (s, values) in enumerate(prices.items()) for i, p in enumerate(values)]
    rows = rows[::-1] + rows[:repeats]
    return spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp_ntz, price double, size long")


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 3 > 0, "HOT").otherwise(F.concat(F.lit("S"), F.col("id") % 7)).alias("symbol"), "id")
    got = {}
    for r in number_rows(df.repartition(8), ["id"]).collect():
        got.setdefault(r.symbol, []).append((r.id, r.i, r.n))
    for rows in got.values():
        assert [(i, n) for _, i, n in sorted(rows)] == [(i, len(rows)) for i in range(len(rows))]


@pytest.mark.parametrize("how", ["forward", "backward", "both"])
def test_fills_cross_empty_chunks(spark, how):
    values = [None, None, 1.0, None, *[None] * 25, 2.0, 3.0, *[None] * 12]
    series = spark.createDataFrame([("A", i, v) for i, v in enumerate(values)] + [("B", i, None) for i in range(15)], "symbol string, i long, v double")
    got = {(r.symbol, r.i): r.v for r in fill_long(series, "v", how, chunk=10).collect()}

    def near(order):
        return next((values[k] for k in order if values[k] is not None), None)
    for i in range(len(values)):
        earlier, later = near(range(i, -1, -1)), near(range(i, len(values)))
        assert got["A", i] == {"forward": earlier, "backward": later, "both": later if earlier is None else earlier}[how]
    assert all(got["B", i] is None for i in range(15))


@pytest.mark.parametrize("build,horizon,warmup", [(W.lookback_windows, 1, 0), (W.multistep_windows, 3, 0), (W.delta_windows, 3, 10)])
def test_windows_over_chunks_equal_those_of_one_task(spark, build, horizon, warmup):
    rng = np.random.default_rng(1)
    clean = clean_of(spark, {"A": (50 + rng.random(90)).tolist(), "B": (9 + rng.random(12)).tolist()})

    def cut(series):
        return build(series, lookback=8, horizon=horizon)
    whole, chunked = cut(clean), long_windows(clean, cut, 8, horizon, warmup, chunk=17)
    assert chunked.columns == whole.columns and whole.count() > 80
    for a, b in zip(whole.orderBy("symbol", "sample").collect(), chunked.orderBy("symbol", "sample").collect(), strict=True):
        assert (a.symbol, a.sample, a.origin) == (b.symbol, b.sample, b.origin)
        assert np.allclose(a.x, b.x, rtol=1e-12) and np.allclose(a[-1], b[-1], rtol=1e-12)
