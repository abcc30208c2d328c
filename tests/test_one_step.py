"""Networks, stored holdout forecasters and attributions of any learner."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from barcast.operators.bars import current_bars
from barcast.operators.training_logs import loss_curves
from barcast.plans.one_step import compare_configs, train_networks
from barcast.plans.samples import filled_close_series
from helpers import bars_df, bars_rows


def series_of(spark, closes: dict):
    return filled_close_series(current_bars(bars_df(spark, [r for s, c in closes.items() for r in bars_rows(s, c)])))


def logistic_closes(n: int) -> list[float]:
    """Closes whose next value follows from the last one, but not along a line."""
    x = [0.3]
    while len(x) < n:
        x.append(3.7 * x[-1] * (1 - x[-1]))
    return [50 + 50 * v for v in x]


def test_network_learns_what_a_line_cannot(spark, scratch):
    closes = {"CURVE": logistic_closes(3000), "SHORT": [10.0 + k % 7 for k in range(63)], "TINY": [1.0] * 60}
    got = {r.symbol: r for r in train_networks(series_of(spark, closes), scratch).collect()}
    r = got["CURVE"]
    assert set(got) == {"CURVE", "SHORT"} and (r.n_train, r.n_val, r.n_test) == (2117, 235, 588)
    assert r.test_rmse < 0.2 * r.naive_rmse and r.epochs == min(100, r.best_epoch + 10)
    line = compare_configs(series_of(spark, {"CURVE": closes["CURVE"]}), [("line", "{}")], f"{scratch}/line").first()
    assert line.rmse > 3 * r.test_rmse
    curves = loss_curves(spark.read.parquet(f"{scratch}/train_logs")).where("symbol = 'CURVE'").collect()
    assert len(curves) == r.epochs and {c.best_epoch for c in curves} == {r.best_epoch}
    # later prices and other symbols leave the network alone
    changed = {"CURVE": closes["CURVE"][:2500] + [5.0] * 500}
    again = train_networks(series_of(spark, changed), f"{scratch}/again").first()
    assert (again.epochs, again.best_val_loss) == (r.epochs, pytest.approx(r.best_val_loss))


def test_failed_configurations_rank_last(spark, scratch):
    got = compare_configs(series_of(spark, {"A": [10.0 + k % 5 for k in range(120)]}), [("bad", '{"dropout": 2}'), ("good", "{}")], scratch)
    assert [(r.config_id, r.rmse is None) for r in got.orderBy("rank").collect()] == [("good", False), ("bad", True)]
