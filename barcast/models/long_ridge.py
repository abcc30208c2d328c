"""Ridge forecasters of series too long for one task, from moments that add up over chunks.

A least-squares fit needs only the sums of products of inputs and labels. Each chunk computes its own, Spark
adds them up per symbol with partial sums on the way, and the normal equations are solved once per symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.models import ridge
from barcast.models.jobs import spread
from barcast.operators.long_series import CHUNK, with_edges


def packed_chunks(series: DataFrame, lookback: int, chunk: int = CHUNK) -> DataFrame:
    """One row per chunk: the values of a numbered series from ``lookback`` rows ahead of it on, as ``symbol, chunk, start, values``.

    A chunk so holds the full window of every label in it.
    """
    rows = F.array_sort(F.collect_list(F.struct("i", "value")))
    return (with_edges(series.select("symbol", "i", "n", "value"), lookback, 0, chunk).groupBy("symbol", "chunk").agg(rows.alias("rows"))
            .select("symbol", "chunk", F.col("rows.i")[0].alias("start"), F.col("rows.value").alias("values")))


def _samples(row, lookback: int, chunk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows, labels and sample numbers of the labels that lie in a chunk."""
    values = np.asarray(row.values, float)
    if len(values) <= lookback:
        return np.empty((0, lookback)), np.empty(0), np.empty(0, int)
    numbers = row.start + np.arange(len(values) - lookback)
    own = (numbers + lookback) // chunk == row.chunk
    return np.lib.stride_tricks.sliding_window_view(values, lookback)[:-1][own], values[lookback:][own], numbers[own]


def moments(X: np.ndarray, y: np.ndarray, origin: float) -> np.ndarray:
    """Sums of products of one, the inputs and the label, all counted from ``origin`` to keep the digits of close prices."""
    rows = np.column_stack([np.ones(len(X)), X - origin, y - origin])
    return rows.T @ rows


def prepared(total: np.ndarray, origin: float, lo: float, hi: float) -> ridge.Prepared:
    """What the ridge learner solves, from the moments of all samples with inputs and labels scaled from ``lo`` to ``hi``."""
    n, width, p = total[0, 0], hi - lo if hi > lo else 1.0, len(total) - 2
    mean = total[0, 1:] / n
    centred = (total[1:, 1:] - n * np.outer(mean, mean)) / width ** 2
    unit = (mean + origin - lo) / width
    return ridge.Prepared(lo=np.full(p, lo), rng=np.full(p, width), yc=np.array([lo]), ys=np.array([width]), xm=unit[:-1], ym=unit[-1:],
                          G=centred[:-1, :-1], rhs=centred[:-1, -1:], x_mean=mean[:-1] + origin)


def fit_long(chunks: DataFrame, cuts: DataFrame, lookback: int, config: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """One forecaster per symbol: ``symbol, n_train, model``, fitted on all samples before its ``cut``.

    ``cuts`` has ``symbol, cut, origin, lo, hi``: the number of train samples, any typical value, and the bounds
    of the train values.
    """
    size = lookback + 2

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                X, y, numbers = _samples(row, lookback, chunk)
                train = numbers < row.cut
                if train.any():
                    yield pd.DataFrame({"symbol": row.symbol, "place": np.arange(size * size), "part": moments(X[train], y[train], row.origin).ravel()})

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fitted = []
            for row in batch.itertuples(index=False):
                total = np.asarray(row.total, float).reshape(size, size)
                model = ridge.solve(prepared(total, row.origin, row.lo, row.hi), config)
                fitted.append((row.symbol, round(total[0, 0]), ridge.dump(model)))
            yield pd.DataFrame(fitted, columns=["symbol", "n_train", "model"])

    parts = spread(chunks.join(cuts.select("symbol", "cut", "origin"), "symbol"), "symbol", "chunk").mapInPandas(
        sums, "symbol string, place int, part double")
    totals = parts.groupBy("symbol", "place").agg(F.sum("part").alias("part")).groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("place", "part"))).alias("total"))
    return totals.select("symbol", F.col("total.part").alias("total")).join(cuts, "symbol").mapInPandas(solve, "symbol string, n_train long, model string")


def score_long(chunks: DataFrame, cuts: DataFrame, models: DataFrame, lookback: int, chunk: int = CHUNK) -> DataFrame:
    """Errors on the samples from ``cut`` on: ``symbol, n_test, test_rmse, naive_rmse``; the naive forecast repeats the last value."""

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                X, y, numbers = _samples(row, lookback, chunk)
                X, y = X[numbers >= row.cut], y[numbers >= row.cut]
                own = ridge.predict(ridge.load(row.model), X)[:, 0]
                found.append((row.symbol, len(y), float(((y - own) ** 2).sum()), float(((y - X[:, -1]) ** 2).sum())))
            yield pd.DataFrame(found, columns=["symbol", "n", "own", "naive"])

    tested = spread(chunks.join(cuts.select("symbol", "cut"), "symbol").join(models.select("symbol", "model"), "symbol"), "symbol", "chunk")
    sums = tested.mapInPandas(errors, "symbol string, n long, own double, naive double").groupBy("symbol").agg(
        *[F.sum(c).alias(c) for c in ("n", "own", "naive")])
    return sums.select("symbol", F.col("n").alias("n_test"), F.sqrt(F.col("own") / F.col("n")).alias("test_rmse"),
                       F.sqrt(F.col("naive") / F.col("n")).alias("naive_rmse"))
