"""Forecasts over whole intraday series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.models.long_ridge import fit_long, packed_chunks, score_long
from barcast.operators.long_series import CHUNK, fill_long, number_rows
from barcast.operators.windows import chrono_cut
from barcast.plans.common import out_dir
from barcast.plans.samples import LOOKBACK
from barcast.session import read_table


def trade_prices(ticks: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Each symbol's trades in order of time, then identifier: ``symbol, i, n, value``.

    Rows with one ``tick_id`` count once. A price that is missing, not finite or not above 0 takes the nearest
    earlier one, or else the nearest later one; symbols without any price are left out.
    """
    price = F.when((F.col("price") > 0) & (F.col("price") < float("inf")), F.col("price"))
    trades = ticks.select("symbol", "ts", "tick_id", price.alias("value")).dropDuplicates(["tick_id"])
    return fill_long(number_rows(trades, ["ts", "tick_id"]), "value", chunk=chunk).where("value is not null").select("symbol", "i", "n", "value")


def backtest_trades(ticks: DataFrame, dest: str, lookback: int = LOOKBACK, test_size: float = 0.2, chunk: int = CHUNK) -> DataFrame:
    """Fit and score a linear forecaster of the next trade's price per symbol; see ``intraday_backtest``."""
    spark = ticks.sparkSession
    trade_prices(ticks, chunk).write.mode("overwrite").parquet(f"{dest}/prices")
    prices = spark.read.parquet(f"{dest}/prices")
    samples = F.col("n") - lookback
    prices = prices.where(samples >= 2).withColumn("cut", chrono_cut(samples, test_size))
    seen = F.when(F.col("i") < F.col("cut") + lookback, F.col("value"))
    cuts = prices.groupBy("symbol").agg(F.first("cut").alias("cut"), F.min_by("value", "i").alias("origin"), F.min(seen).alias("lo"), F.max(seen).alias("hi"))
    chunks = packed_chunks(prices, lookback, chunk)
    fit_long(chunks, cuts, lookback, chunk=chunk).write.mode("overwrite").parquet(f"{dest}/forecasters")
    models = spark.read.parquet(f"{dest}/forecasters")
    return models.select("symbol", "n_train").join(score_long(chunks, cuts, models, lookback, chunk), "symbol")


def intraday_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the last 60 trades forecast the next trade's price better than repeating the last price.

    Series are processed in chunks, so one that holds a large share of all trades is spread over many tasks.
    The forecasters stay under the job's folder.
    """
    return backtest_trades(read_table(spark, tables_dir, "ticks"), out_dir(spark, tables_dir, "intraday_backtest"))
