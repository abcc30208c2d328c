"""One forecaster for all symbols beside one per symbol."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.columns import nan_to_null
from barcast.models import jobs as MJ
from barcast.models import pooled_linear, ridge
from barcast.operators import windows as W
from barcast.operators.features import with_price_features
from barcast.plans.common import clean, out_dir, stored_closes
from barcast.plans.samples import HORIZON, LOOKBACK

CUTOFF = "2023-08-01"


def sample_ranges(cl: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Per symbol: samples [0, n_train) have every label bar by the cutoff day, [test_start, n) every one after it."""
    known = F.count_if(F.col("date") <= F.lit(cutoff).cast("timestamp_ntz"))
    return cl.groupBy("symbol").agg(known.alias("known"), F.count(F.lit(1)).alias("bars")).select(
        "symbol", F.greatest(F.col("known") - LOOKBACK - HORIZON + 1, F.lit(0)).alias("n_train"),
        F.greatest(F.col("known") - LOOKBACK, F.lit(0)).alias("test_start"),
        (F.col("bars") - LOOKBACK - HORIZON + 1).alias("n")).where("n > 0")


def level_free(samples: DataFrame) -> DataFrame:
    """Windows and targets relative to the window's mean close (``unit``), so that all symbols compare."""
    closes = F.transform("x", lambda bar: bar[0])
    returns = F.transform("x", lambda bar: F.when(F.abs(bar[1]) < float("inf"), bar[1]).otherwise(0.0))
    mean = F.aggregate(closes, F.lit(0.0), lambda total, v: total + v) / LOOKBACK
    return samples.withColumn("unit", F.when(mean == 0, 1.0).otherwise(mean)).select(
        "symbol", "sample", "unit", "y_delta",
        F.concat(F.transform(closes, lambda v: v / F.col("unit") - 1), returns).alias("inputs"))


def level_free_arrays(closes: np.ndarray, returns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and ``unit`` of every sample of one series, as ``level_free`` defines them."""
    windows, changes, _ = MJ.window_arrays(closes[:, None], closes, LOOKBACK, HORIZON)
    past, _, _ = MJ.window_arrays(np.where(np.isfinite(returns), returns, 0.0)[:, None], closes, LOOKBACK, HORIZON)
    mean = windows.mean(axis=1)
    unit = np.where(mean == 0, 1.0, mean)[:, None]
    return np.hstack([windows / unit - 1, past]), changes / unit, unit


def _samples_of(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return level_free_arrays(*(np.array(row[c], dtype=float) for c in ("close", "ret1")))


def pooled_errors(feats: DataFrame, ranges: DataFrame, dest: str) -> DataFrame:
    """Test errors per symbol of one linear forecaster (``models.pooled_linear``), stored as text under ``dest``."""
    series = MJ.packed_series(feats, ranges, ["close", "ret1"], ["n_train", "test_start", "n"])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for _, row in batch.iterrows():
                X, Y, _ = _samples_of(row)
                n_train = row["_plan"][0]["n_train"]
                total = total + pooled_linear.product_sums(X[:n_train], Y[:n_train])
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total.tobytes()]})

    sums = series.mapInPandas(add_up, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums)).treeReduce(np.add)
    if not sums[0]:
        raise ValueError("no symbol has train samples")
    model = pooled_linear.solve(sums.reshape(2 * LOOKBACK + HORIZON + 1, -1), HORIZON)
    feats.sparkSession.createDataFrame([(ridge.dump(model),)], "model string").write.mode("overwrite").parquet(f"{dest}/pooled_model")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for _, row in batch.iterrows():
                X, Y, unit = _samples_of(row)
                plan = row["_plan"][0]
                test = slice(plan["test_start"], None)
                if len(X[test]):
                    missed = (Y[test] - ridge.predict(model, X[test])) * unit[test], Y[test] * unit[test]
                    found.append((row["symbol"], plan["n_train"], len(X[test]), *(float(np.sqrt(np.mean(e * e))) for e in missed)))
            yield pd.DataFrame(found, columns=["symbol", "n_train", "n_test", "pooled_rmse", "naive_rmse"])

    return series.mapInPandas(score, "symbol string, n_train long, n_test long, pooled_rmse double, naive_rmse double")


def regressor_errors(cl: DataFrame, ranges: DataFrame, dest: str, pooled: Estimator) -> DataFrame:
    """The same for any regressor of ``pyspark.ml``, which needs every sample as a row; the models are stored under ``dest``."""
    role = F.when(F.col("sample") < F.col("n_train"), "train").when(F.col("sample") >= F.col("test_start"), "test")
    samples = level_free(W.delta_windows(cl, LOOKBACK, HORIZON)).join(ranges, "symbol").withColumn("role", role)
    # every step's fit and the scoring read the windows: write them once
    samples.where("role is not null").drop("n").write.mode("overwrite").partitionBy("role").parquet(f"{dest}/samples")
    samples = cl.sparkSession.read.parquet(f"{dest}/samples").withColumn("features", array_to_vector("inputs"))

    train = samples.where("role = 'train'")
    model = PipelineModel([
        pooled.fit(train.withColumn("label", F.col("y_delta")[h] / F.col("unit")), {pooled.predictionCol: f"step_{h}"})
        for h in range(HORIZON)])
    model.write().overwrite().save(f"{dest}/pooled_model")

    def mean_square(error) -> F.Column:
        return F.avg(sum(error(h) * error(h) for h in range(HORIZON)) / HORIZON)

    return model.transform(samples.where("role = 'test'")).groupBy("symbol").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.sqrt(mean_square(lambda h: F.col("y_delta")[h] - F.col(f"step_{h}") * F.col("unit"))).alias("pooled_rmse"),
        F.sqrt(mean_square(lambda h: F.col("y_delta")[h])).alias("naive_rmse"))


def pooled_backtest_of(cl: DataFrame, dest: str, pooled_learner: Estimator | None = None, learner=ridge,
                       cutoff: str = CUTOFF) -> DataFrame:
    """Price errors after ``cutoff`` of a pooled forecaster, each symbol's own, and no change at all.

    The pooled forecaster is fitted on the train samples of all symbols: a linear one, or ``pooled_learner``,
    a regressor of ``pyspark.ml`` fitted once for each step ahead. ``learner`` fits one symbol. The pooled
    model is stored under ``dest``.
    """
    cl = stored_closes(cl, dest)
    ranges, feats = sample_ranges(cl, cutoff), with_price_features(cl)
    tested = regressor_errors(cl, ranges, dest, pooled_learner) if pooled_learner else pooled_errors(feats, ranges, dest)
    zero = F.lit(0).cast("long")
    plans = ranges.where("n_train > 0 and test_start < n").select(
        "symbol", F.lit(1).alias("fold"), zero.alias("fit_start"), F.col("n_train").alias("fit_end"),
        F.col("test_start").alias("pred_start"), F.col("n").alias("pred_end"))
    own = MJ.series_fit_predict(feats, plans, list(W.DELTA_FEATURES), LOOKBACK, HORIZON,
                                [("own", "{}")], learner=learner, output="fold_errors")
    return tested.join(own.select("symbol", nan_to_null("rmse").alias("own_rmse")), "symbol", "left").select(
        "symbol", "n_train", "n_test", "pooled_rmse", "own_rmse", "naive_rmse")


def pooled_backtest(spark: SparkSession, tables_dir: str, pooled_learner: Estimator | None = None,
                    learner=ridge) -> DataFrame:
    """Does one forecaster trained on all symbols beat one per symbol?"""
    return pooled_backtest_of(clean(spark, tables_dir), out_dir(spark, tables_dir, "pooled_backtest"),
                              pooled_learner, learner)
