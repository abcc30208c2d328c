"""Shared inputs of the jobs: landed tables, current bars and clean series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.models.jobs import spread
from barcast.operators.bars import clean_series, current_bars
from barcast.session import read_table, store_root


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bars")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars: the latest load per (symbol, date), NaN prices as NULL."""
    return current_bars(bars(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean series: complete OHLCV rows numbered per symbol."""
    return clean_series(current(spark, tables_dir))


def out_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where a job stores its tables for this input dataset."""
    return f"{store_root(spark, tables_dir)}/{job}"


def stored_closes(cl: DataFrame, dest: str) -> DataFrame:
    """Positions and closes of clean series, written once under ``dest`` for jobs that read them several times.

    They come back dealt by symbol over an explicit number of partitions, which serves every window over a
    series. Adaptive execution would merge these narrow rows into few large partitions, each sorted in memory.
    """
    path = f"{dest}/closes"
    cl.select("symbol", "date", "i", "n", "close").write.mode("overwrite").parquet(path)
    return spread(cl.sparkSession.read.parquet(path), "symbol")
