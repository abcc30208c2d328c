"""Continued training of stored one-step forecasters with the samples that newer bars bring.

A stored model meets only its symbol's new samples: Spark leaves out every bar that no new sample needs and
cogroups the rest with the model. Learners take part by a function ``resume`` beside ``prepare``, ``solve``,
``dump`` and ``load``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMNS = ("symbol string, version int, trained_through timestamp_ntz, n_samples long, lo double, hi double, "
                   "model string")


def bars_of_new_samples(series: DataFrame, trained: DataFrame, lookback: int) -> DataFrame:
    """Bars of samples labelled later than ``trained_through``; all bars of symbols that ``trained`` doesn't name."""
    by_symbol = Window.partitionBy("symbol")
    last_label = F.coalesce(F.lead("date", lookback).over(by_symbol.orderBy("i")), F.max("date").over(by_symbol))
    marked = series.select("symbol", "i", "date", "close", last_label.alias("last_label"))
    return (marked.join(trained.select("symbol", "trained_through"), "symbol", "left")
            .where("trained_through is null or last_label > trained_through").select("symbol", "i", "date", "close"))


def new_versions(series: DataFrame, starts: DataFrame, stored: DataFrame, learner, config: str = "{}",
                 lookback: int = 60) -> DataFrame:
    """New model versions as ``VERSION_COLUMNS``: one per stored model with new samples, up to two per new symbol.

    ``series`` holds filled closes as ``symbol, i, date, close``; ``stored`` the latest version of each symbol;
    ``starts`` the input bounds ``lo, hi`` and the number ``cut`` of first samples that make version 1 of a symbol
    without one. Its later samples make version 2. Stored models keep their bounds. Samples that hold a missing
    close are left out, and a fit that fails adds no version.
    """
    names = [c.split()[0] for c in VERSION_COLUMNS.split(", ")]
    state = starts.select("symbol", "cut", F.col("lo").alias("new_lo"), F.col("hi").alias("new_hi")).join(stored, "symbol", "full_outer")

    def train(state: pd.DataFrame, bars: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(state) and len(bars) > lookback:
            known, bars = state.iloc[0], bars.sort_values("i")
            closes, dates = bars["close"].to_numpy(float), bars["date"].to_numpy()[lookback:]
            X, y = np.lib.stride_tricks.sliding_window_view(closes, lookback)[:-1], closes[lookback:]
            usable = np.isfinite(X).all(axis=1) & np.isfinite(y)
            version, n_samples, model = 0, 0, None
            lo, hi = known["new_lo"], known["new_hi"]
            parts = [np.arange(len(y)) < (known["cut"] if pd.notna(known["cut"]) else 0)]
            parts.append(~parts[0])
            if pd.notna(known["version"]):
                version, n_samples, model = int(known["version"]), int(known["n_samples"]), learner.load(known["model"])
                lo, hi, parts = known["lo"], known["hi"], [dates > np.datetime64(known["trained_through"])]
            width = hi - lo if hi > lo else 1.0
            for part in parts:
                chosen = part & usable
                if not chosen.any():
                    continue
                inputs, labels = (X[chosen] - lo) / width, y[chosen]
                try:
                    model = learner.resume(model, inputs, labels, config) if model else learner.solve(
                        learner.prepare(inputs, labels, "none", "minmax"), config)
                except (ValueError, np.linalg.LinAlgError):
                    break
                version, n_samples = version + 1, n_samples + len(labels)
                rows.append((known["symbol"], version, dates[chosen].max(), n_samples, lo, hi, learner.dump(model)))
        return pd.DataFrame(rows, columns=names)

    bars = bars_of_new_samples(series, stored, lookback)
    return state.groupBy("symbol").cogroup(bars.groupBy("symbol")).applyInPandas(train, VERSION_COLUMNS)
