"""Landed bars -> current bars -> clean series.

Bars land in load order with repeats, late corrections and dirty prices.
``current_bars`` keeps the latest load per (symbol, date); ``clean_series``
keeps complete rows and numbers them per symbol. Every window here is
partitioned by symbol; a daily series is bounded by the calendar (about 260
bars a year), so one symbol never outgrows a task however many symbols exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import PRICE_COLS, nan_to_null

KEY = ("symbol", "date")
BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "loaded_at")


def by_symbol(order: str = "date") -> Window:
    return Window.partitionBy("symbol").orderBy(order)


def whole_symbol(order: str = "date") -> Window:
    """The whole series of a symbol, sorted like ``by_symbol`` so sorts are shared."""
    return by_symbol(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def current_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date): the row with the greatest ``loaded_at``.

    Exact repeats collapse; NaN prices become NULL; everything else is kept as
    landed. The input is hash-partitioned by symbol once: that shuffle also
    satisfies every per-symbol window of the clean series built on top, and
    the sort by (symbol, date, loaded_at) serves their date order, so
    selecting current rows costs no extra shuffle or sort. Remaining columns
    break ties, so the result does not depend on row order or partitioning.
    """
    values = ["open", "high", "low", "close", "adj_close"]
    cleaned = bars.select(
        "symbol", "date", *[nan_to_null(c).alias(c) for c in values], "volume", "loaded_at")
    latest_first = Window.partitionBy("symbol", "date").orderBy(
        F.col("loaded_at").desc(), *[F.col(c).desc_nulls_last() for c in values + ["volume"]])
    ranked = cleaned.repartition("symbol").withColumn("_r", F.row_number().over(latest_first))
    return ranked.where(F.col("_r") == 1).select(*BAR_COLUMNS)


def clean_series(current: DataFrame) -> DataFrame:
    """Complete OHLCV rows numbered by date per symbol (``i`` from 0, ``n`` rows).

    A row is dropped when a price is NULL, or when its volume is NULL while the
    symbol has volume on some other bar. Zero prices and high < low stay.
    """
    whole = whole_symbol()
    with_flag = current.withColumn(
        "_has_volume", F.max(F.col("volume").isNotNull()).over(whole))
    complete = with_flag.where(
        F.col("open").isNotNull() & F.col("high").isNotNull()
        & F.col("low").isNotNull() & F.col("close").isNotNull()
        & (F.col("volume").isNotNull() | ~F.col("_has_volume")))
    return complete.select(
        "symbol", "date", *PRICE_COLS, F.col("volume").cast("double").alias("volume"),
        (F.row_number().over(by_symbol()) - 1).cast("bigint").alias("i"),
        F.count(F.lit(1)).over(whole).cast("bigint").alias("n"))


def order_series(current: DataFrame) -> DataFrame:
    """Position ``i`` and series length ``n`` of every current bar."""
    return current.select(
        "symbol", "date",
        (F.row_number().over(by_symbol()) - 1).cast("bigint").alias("i"),
        F.count(F.lit(1)).over(whole_symbol()).cast("bigint").alias("n"))


def scan_range(current: DataFrame, symbols: list[str], start, end) -> DataFrame:
    """Current bars of the listed symbols with ``start <= date < end``.

    Raises ``ValueError`` when nothing matches: an empty scan is an error.
    """
    if not symbols:
        raise ValueError("scan_range needs at least one symbol")
    out = current.where(F.col("symbol").isin(list(symbols))
                        & (F.col("date") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("date") < F.lit(end).cast("timestamp_ntz")))
    if out.isEmpty():
        raise ValueError(f"no bars for {sorted(symbols)} in [{start}, {end})")
    return out


def validate_bars(bars: DataFrame) -> DataFrame:
    """Per-symbol data-quality report of landed bars and their current rows.

    All three aggregation levels (distinct rows, keys, symbols) are keyed by
    symbol first, so one shuffle by symbol serves them all.
    """
    cols = list(BAR_COLUMNS)
    # 1. distinct landed rows with their multiplicity (NaN groups as NaN)
    distinct_rows = bars.repartition("symbol").groupBy(*cols).agg(F.count(F.lit(1)).alias("m"))
    late = F.col("loaded_at") >= F.col("date") + F.expr("INTERVAL 2 DAYS")
    # 2. per key: distinct rows, late distinct rows, the current row
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    per_key = distinct_rows.groupBy("symbol", "date").agg(
        F.sum("m").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.struct("loaded_at", *[nan_to_null(c).alias(c) if c != "volume" else F.col(c)
                                      for c in values])).alias("r"))
    cur = {c: F.col(f"r.{c}") for c in values}
    null_price = F.lit(False)
    for c in PRICE_COLS:
        null_price = null_price | cur[c].isNull()
    return per_key.groupBy("symbol").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeats"),
        F.count_if(F.col("distinct_rows") >= 2).cast("bigint").alias("corrected_keys"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.count(F.lit(1)).cast("bigint").alias("bars"),
        F.count_if(null_price).cast("bigint").alias("null_price"),
        F.count_if(cur["close"] == 0).cast("bigint").alias("zero_close"),
        F.count_if(cur["high"] < cur["low"]).cast("bigint").alias("high_below_low"),
        F.count_if(F.dayofweek("date").isin(1, 7)).cast("bigint").alias("weekend"),
        F.count_if(cur["volume"].isNull()).cast("bigint").alias("null_volume"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
