"""Supervised samples cut from clean series by row position.

A sample is the window of ``L`` rows ending at position ``t`` plus labels at
``t + 1 .. t + H``. Windows are row frames over (symbol, date), so one shuffle
by symbol feeds every frame. Arrays are built last and only where the output
needs them; baselines use ``lag``/``lead`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.bars import by_symbol
from barcast.operators.features import ret1_col, sma_col

DELTA_FEATURES = ("close", "ret1", "sma5", "sma10")


def _check(lookback: int, horizon: int) -> None:
    if lookback <= 0 or horizon <= 0:
        raise ValueError("lookback and horizon must be positive")


def _sample_filter(lookback: int, horizon: int):
    return (F.col("i") >= lookback - 1) & (F.col("i") <= F.col("n") - 1 - horizon)


def lead_target(clean: DataFrame, horizon: int = 1, feature: str = "close",
                target: str = "close") -> DataFrame:
    """Flat samples: the feature at ``t`` and the target at ``t + H``."""
    if horizon <= 0:
        raise ValueError("horizon must be positive")
    y = F.lead(target, horizon).over(by_symbol())
    return clean.select("symbol", F.col("date").alias("origin"), F.col(feature).alias("x"),
                        y.alias("y"), "i", "n").where(
        F.col("i") <= F.col("n") - 1 - horizon).drop("i", "n")


def lookback_windows(clean: DataFrame, lookback: int = 60, horizon: int = 1,
                     feature: str = "close", target: str = "close",
                     keep_position: bool = False) -> DataFrame:
    """Windows of ``L`` values labelled with the single target ``y[t + H]``."""
    _check(lookback, horizon)
    w = by_symbol()
    out = clean.select(
        "symbol", (F.col("i") - lookback + 1).alias("sample"), F.col("date").alias("origin"),
        F.collect_list(feature).over(w.rowsBetween(1 - lookback, 0)).alias("x"),
        F.lead(target, horizon).over(w).alias("y"), "i", "n",
    ).where(_sample_filter(lookback, horizon))
    return out if keep_position else out.drop("i", "n")


def multistep_windows(clean: DataFrame, lookback: int = 60, horizon: int = 5,
                      feature: str = "close", target: str = "close") -> DataFrame:
    """Windows of ``L`` values labelled with the next ``H`` targets."""
    _check(lookback, horizon)
    w = by_symbol()
    return clean.select(
        "symbol", (F.col("i") - lookback + 1).alias("sample"), F.col("date").alias("origin"),
        F.collect_list(feature).over(w.rowsBetween(1 - lookback, 0)).alias("x"),
        F.collect_list(target).over(w.rowsBetween(1, horizon)).alias("y"), "i", "n",
    ).where(_sample_filter(lookback, horizon)).drop("i", "n")


def delta_windows(clean: DataFrame, lookback: int = 60, horizon: int = 5,
                  keep_position: bool = False) -> DataFrame:
    """Multi-step samples over close, ret1, sma5, sma10 with delta targets.

    ``last_value`` is the close at ``t``; ``y_delta[h-1]`` is the close at
    ``t + h`` minus that anchor.
    """
    _check(lookback, horizon)
    w = by_symbol()
    feats = clean.select("symbol", "date", "i", "n", "close",
                         ret1_col().alias("ret1"), sma_col(5).alias("sma5"),
                         sma_col(10).alias("sma10"))
    out = feats.select(
        "symbol", (F.col("i") - lookback + 1).alias("sample"), F.col("date").alias("origin"),
        F.collect_list(F.array(*DELTA_FEATURES)).over(w.rowsBetween(1 - lookback, 0)).alias("x"),
        F.col("close").alias("last_value"),
        F.collect_list("close").over(w.rowsBetween(1, horizon)).alias("_future"), "i", "n",
    ).where(_sample_filter(lookback, horizon))
    out = out.withColumn("y_delta", F.transform("_future", lambda v: v - F.col("last_value"))) \
             .drop("_future")
    cols = ["symbol", "sample", "origin", "x", "last_value", "y_delta"]
    return out.select(*cols, "i", "n") if keep_position else out.select(*cols)


def latest_window(clean: DataFrame, lookback: int = 60, feature: str = "close") -> DataFrame:
    """The last ``L`` values of each series as one unlabelled window."""
    if lookback <= 0:
        raise ValueError("lookback must be positive")
    tail = clean.where((F.col("n") >= lookback) & (F.col("i") >= F.col("n") - lookback))
    return tail.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        F.array_sort(F.collect_list(F.struct("i", F.col(feature).alias("v")))).alias("_w"),
    ).select("symbol", "last_date", F.col("_w.v").alias("x"))


def chrono_cut(n, test_size: float = 0.2):
    """Train/test cut: round(n * (1 - test_size)) half to even, clamped to [1, n-1]."""
    raw = F.bround(n.cast("double") * F.lit(1.0 - test_size).cast("double"), 0)
    return F.least(F.greatest(raw, F.lit(1)), n - 1).cast("bigint")


def union_warmup(clean: DataFrame, lookback: int = 60, test_size: float = 0.2) -> DataFrame:
    """Last ``L`` training bars followed by all test bars, tagged by role."""
    cut = chrono_cut(F.col("n"), test_size)
    df = clean.where(F.col("n") >= 2).withColumn("_cut", cut)
    df = df.where(F.col("i") >= F.greatest(F.lit(0), F.col("_cut") - lookback))
    return df.select("symbol", "date", "close",
                     F.when(F.col("i") < F.col("_cut"), "warmup").otherwise("test").alias("role"))
