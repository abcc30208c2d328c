"""Row-offset features of clean series: returns, moving averages, labels.

Windows count rows (positions ``i``), not days. All features of one query
share the partitioning and sort by (symbol, date), so they cost one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.bars import by_symbol


def ret1_col() -> Column:
    """close / previous close - 1; 0 on the first bar, NULL after a zero close."""
    w = by_symbol()
    prev = F.lag("close").over(w)
    return F.when(F.col("i") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("close"), prev) - 1)


def sma_col(k: int, warmup: str = "first") -> Column:
    """Mean of the last ``k`` closes.

    ``warmup="first"`` copies the first full mean to the first ``k-1`` rows (a
    look-ahead that the classic workflow relies on); ``warmup="null"`` leaves them
    NULL. A series shorter than ``k`` is NULL throughout.
    """
    w = by_symbol()
    rolling = F.avg("close").over(w.rowsBetween(1 - k, 0))
    if warmup == "null":
        return F.when(F.col("i") >= k - 1, rolling)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_full = F.avg(F.when(F.col("i") < k, F.col("close"))).over(whole)
    return (F.when(F.col("n") < k, F.lit(None).cast("double"))
            .when(F.col("i") >= k - 1, rolling)
            .otherwise(first_full))


def returns(clean: DataFrame) -> DataFrame:
    return clean.select("symbol", "date", "close", ret1_col().alias("ret1"))


def sma(clean: DataFrame, ks=(5, 10)) -> DataFrame:
    return clean.select("symbol", "date", *[sma_col(k).alias(f"sma{k}") for k in ks])


def candles_with_ma(clean: DataFrame, mav=(20, 50)) -> DataFrame:
    """Candlestick table: OHLCV with moving averages and no warm-up fill."""
    return clean.select("symbol", "date", "open", "high", "low", "close", "volume",
                        *[sma_col(k, warmup="null").alias(f"ma{k}") for k in mav])


def with_price_features(clean: DataFrame) -> DataFrame:
    """The four model inputs used by the multi-step jobs: close, ret1, sma5, sma10."""
    return clean.select("symbol", "date", "i", "n", "close",
                        ret1_col().alias("ret1"), sma_col(5).alias("sma5"),
                        sma_col(10).alias("sma10"))


def label_col(target: str = "close") -> Column:
    nxt = F.lead(target).over(by_symbol())
    return F.when(nxt.isNotNull(), (nxt > F.col(target)).cast("int"))


def direction_label(clean: DataFrame, keep_last: bool = False) -> DataFrame:
    """1 if the next close is strictly higher, else 0.

    The last bar has no successor and gives no row; ``keep_last=True`` labels
    it 0 instead (a cast before the drop), for compatibility with older labels.
    """
    labelled = clean.select("symbol", "date", "close", label_col().alias("label"))
    if keep_last:
        return labelled.fillna({"label": 0})
    return labelled.where(F.col("label").isNotNull())


def join_sentiment(clean: DataFrame, daily_scores: DataFrame) -> DataFrame:
    """Attach the symbol's score of the bar's calendar day, 0 when absent.

    ``daily_scores`` holds one row per (symbol, date); market-wide rows (NULL
    symbol) never match an equi-join on symbol.
    """
    scores = daily_scores.where(F.col("symbol").isNotNull()).select(
        "symbol", F.col("date").alias("_day"), "sentiment_score")
    joined = clean.withColumn("_day", F.to_date("date")).join(scores, ["symbol", "_day"], "left")
    return joined.withColumn("sentiment_score", F.coalesce("sentiment_score", F.lit(0.0))).drop("_day")


def direction_features(clean: DataFrame, daily_scores: DataFrame) -> DataFrame:
    """Feature table of the direction classifier; rows with any NULL dropped."""
    feats = clean.select("symbol", "date", "i", "n", "close",
                         ret1_col().alias("ret1"), sma_col(5).alias("sma5"),
                         sma_col(10).alias("sma10"), label_col().alias("label"))
    joined = join_sentiment(feats, daily_scores)
    return joined.select("symbol", "date", "close", "ret1", "sma5", "sma10",
                         "sentiment_score", "label").dropna()
