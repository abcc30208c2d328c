"""Intraday trades as OHLCV bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resample_ticks(ticks: DataFrame, minutes: int = 65) -> DataFrame:
    """OHLCV buckets of ``minutes`` per symbol, counted on from midnight of its first day of trades.

    Rows with one ``tick_id`` are copies. Trades without a finite price are left out. Among trades of one
    moment the smaller ``tick_id`` came first. Both aggregations combine before they shuffle, so a symbol
    with a large share of all trades stays spread over the tasks.
    """
    priced = ticks.where(F.abs("price") < float("inf"))
    origins = priced.groupBy("symbol").agg(F.to_date(F.min("ts")).alias("_first_day"))
    minute = F.datediff(F.to_date("ts"), "_first_day").cast("long") * 1440 + F.hour("ts") * 60 + F.minute("ts")
    place = F.struct("ts", "tick_id")
    bars = (priced.dropDuplicates(["tick_id"]).join(origins, "symbol")
            .groupBy("symbol", "_first_day", F.floor(minute / minutes).alias("_bucket"))
            .agg(F.min_by("price", place).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", place).alias("close"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("volume"),
                 F.count(F.lit(1)).alias("ticks")))
    start = F.timestamp_add("MINUTE", F.col("_bucket") * minutes, F.col("_first_day").cast("timestamp_ntz"))
    return bars.select("symbol", start.alias("bucket_start"), "open", "high", "low", "close", "volume", "ticks")
