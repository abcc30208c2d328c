"""Adjusted prices, intraday bars, strategy returns, pooled and ablated models, and the model jobs on landed tables."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from barcast.operators.adjust import adjust_bars
from barcast.operators.strategy import signal_returns
from barcast.operators.ticks import resample_ticks
from barcast.plans import samples
from barcast.plans.direction import ablate_direction
from barcast.plans.pooled import pooled_backtest_of
from helpers import bars_df, bars_rows, clean_of, day


def test_adjusted_prices_take_the_nearest_factor(spark):
    def bars(symbol, closes, adjusted):
        return [(*r[:6], a, *r[7:]) for r, a in zip(bars_rows(symbol, closes), adjusted)]
    rows = bars("A", [100.0, 102.0, 51.0], [50.0, None, 51.0]) + bars("B", [8.0, 9.0], [None, None]) \
        + bars("C", [10.0, None, 0.0, 10.0], [None, 3.0, None, 5.0])
    got = {}
    for r in adjust_bars(bars_df(spark, rows)).orderBy("date").collect():
        got.setdefault(r.symbol, []).append((r.factor, r.open, r.close))
    assert got["A"] == [(0.5, 50.0, 50.0), (0.5, 51.0, 51.0), (1.0, 51.0, 51.0)]
    assert got["B"] == [(1.0, 8.0, 8.0), (1.0, 9.0, 9.0)]
    assert got["C"] == [(0.5, 5.0, 5.0), (0.5, None, 3.0), (0.5, 0.0, 0.0), (0.5, 5.0, 5.0)]


def test_ticks_fall_into_buckets_from_the_first_day(spark):
    def at(day_of_month, hour, minute, second=0):
        return dt.datetime(2024, 1, day_of_month, hour, minute, second)
    # made-up trades: a repeat, two of one moment, a late one, one without a price, one on a bucket's edge
    rows = [(2, "A", at(1, 0, 5), 11.0, 3), (1, "A", at(1, 0, 5), 10.0, None), (2, "A", at(1, 0, 5), 11.0, 3),
            (4, "A", at(1, 1, 4, 59), 9.0, 1), (3, "A", at(1, 1, 5), 7.0, 2), (5, "A", at(1, 0, 1), float("nan"), 50),
            (6, "A", at(2, 0, 0), 5.0, 4), (7, "B", at(3, 2, 0), None, 1)]
    out = resample_ticks(spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp_ntz, price double, size long"))
    assert [tuple(r) for r in out.orderBy("bucket_start").collect()] == [
        ("A", at(1, 0, 0), 10.0, 11.0, 9.0, 9.0, 4, 3), ("A", at(1, 1, 5), 7.0, 7.0, 7.0, 7.0, 2, 1),
        ("A", at(1, 23, 50), 5.0, 5.0, 5.0, 5.0, 4, 1)]


def test_strategy_holds_only_days_called_up(spark):
    adjusted = spark.createDataFrame([("A", day(k), c) for k, c in enumerate([10.0, 11.0, 0.0, 8.8, 9.68])],
                                     "symbol string, date timestamp_ntz, close double")
    calls = [("A", day(0).date(), "m", 0.5), ("A", day(1).date(), "m", 0.7), ("A", day(3).date(), "m", 0.4),
             ("A", day(3).date(), "m", 0.4), ("A", day(4).date(), "m", 0.9), ("A", day(2).date(), "m", 0.9), ("A", day(0).date(), "n", None)]
    rows = signal_returns(spark.createDataFrame(calls, "symbol string, date date, model string, prob_up double"), adjusted).collect()
    assert [(r.symbol, r.model, r.days, r.days_held) for r in rows] == [("A", "m", 3, 2)]
    assert np.allclose(rows[0][4:], [-0.12, -0.032, 0.2])


def test_pooled_forecaster_reads_train_samples_only(spark, scratch):
    wave = [50 + 10 * math.sin(k / 3) for k in range(100)]
    # day(79) is the cutoff; "C" ends before it and "D" starts after it
    series = {"A": wave, "B": [v * 7 for v in wave], "C": wave[:75]}
    late = bars_rows("D", wave[:70], start=85)

    def run(closes, name):
        from barcast.operators.bars import clean_series, current_bars
        rows = [r for s, c in closes.items() for r in bars_rows(s, c)] + late
        cl = clean_series(current_bars(bars_df(spark, rows)))
        return {r.symbol: r for r in pooled_backtest_of(cl, f"{scratch}/{name}", cutoff=str(day(79).date())).collect()}
    got = run(series, "one")
    assert {s: (r.n_train, r.n_test) for s, r in got.items()} == {"A": (16, 16), "B": (16, 16), "D": (0, 6)}
    assert got["D"].own_rmse is None and got["A"].own_rmse > 0
    assert got["A"].pooled_rmse < 0.5 * got["A"].naive_rmse
    assert os.path.isdir(f"{scratch}/one/pooled_model")
    # another symbol's prices leave a symbol's own forecaster alone
    other = run({**series, "B": wave[::-1]}, "two")
    assert other["A"].own_rmse == pytest.approx(got["A"].own_rmse)


def test_pooled_forecaster_is_fitted_without_storing_samples(spark, scratch):
    rng = np.random.default_rng(3)
    cl = clean_of(spark, {s: (50 * (k + 1) + rng.normal(size=110).cumsum()).tolist() for k, s in enumerate("AB")})

    def run(name, learner=None):
        rows = pooled_backtest_of(cl, f"{scratch}/{name}", learner, cutoff=str(day(84).date())).orderBy("symbol").collect()
        return [(r.n_train, r.n_test, r.pooled_rmse, r.own_rmse, r.naive_rmse) for r in rows]
    got = run("sums")
    assert os.path.isdir(f"{scratch}/sums/pooled_model") and not os.path.exists(f"{scratch}/sums/samples")
    # the same forecaster as a regressor that reads every sample as a row
    assert np.allclose(got, run("rows", LinearRegression(regParam=1e-6, solver="normal")), rtol=1e-6)


def test_ablation_finds_the_useful_input(spark, scratch):
    rng = np.random.default_rng(5)
    rows = []
    for symbol in "AB":
        for k in range(150):
            label = int(rng.integers(0, 2))
            noise = rng.normal(size=4)
            rows.append((symbol, day(k), *map(float, noise), (1.0 if label else -1.0) + float(rng.normal()) * 0.1, label))
    features = spark.createDataFrame(rows, "symbol string, date timestamp_ntz, close double, ret1 double, sma5 double, "
                                           "sma10 double, sentiment_score double, label int")
    got = {r.left_out: r for r in ablate_direction(features, scratch).collect()}
    assert set(got) == {"none", "close", "ret1", "sma5", "sma10", "sentiment_score"}
    assert {(r.n_test, r.majority_share) for r in got.values()} == {(60, got["none"].majority_share)}
    assert got["none"].accuracy_loss == 0 and got["sentiment_score"].accuracy_loss > 0.2 > got["close"].accuracy_loss


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")
