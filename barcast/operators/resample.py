"""Calendar resampling of clean OHLCV series and rolling box statistics.

Buckets are plain group keys, so each resample is one hash aggregate with
map-side partial aggregation: open and close come from ``min_by``/``max_by``
on the date, which are partial-aggregatable like ``max``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ohlcv(grouped_df: DataFrame, keys: list[str], label: Column, label_name: str) -> DataFrame:
    return grouped_df.groupBy(*keys).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("bigint").alias("bars"),
    ).select("symbol", label.alias(label_name), "open", "high", "low", "close", "volume", "bars")


def resample_fixed(clean: DataFrame, days: int = 5) -> DataFrame:
    """Fixed-width calendar buckets from midnight of each series' first day.

    Labelled by the left edge. Empty buckets give no row.
    """
    origin = F.min(F.to_date("date")).over(Window.partitionBy("symbol"))
    bucketed = clean.withColumn(
        "_bucket", F.floor(F.datediff(F.to_date("date"), origin) / F.lit(days)).cast("int")
    ).withColumn("_origin", origin)
    grouped = bucketed.groupBy("symbol", "_bucket")
    out = grouped.agg(
        F.first("_origin").alias("_origin"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("bigint").alias("bars"))
    return out.select(
        "symbol",
        F.date_add("_origin", F.col("_bucket") * days).cast("timestamp_ntz").alias("bucket_start"),
        "open", "high", "low", "close", "volume", "bars")


def resample_weekly(clean: DataFrame) -> DataFrame:
    """Monday-to-Sunday weeks labelled by the Sunday at midnight."""
    week_end = F.next_day(F.date_sub(F.to_date("date"), 1), "Sun")
    df = clean.withColumn("week_end", week_end.cast("timestamp_ntz"))
    return _ohlcv(df, ["symbol", "week_end"], F.col("week_end"), "week_end")


def resample_monthly(clean: DataFrame) -> DataFrame:
    """Calendar months labelled by their last day at midnight."""
    df = clean.withColumn("month_end", F.last_day(F.to_date("date")).cast("timestamp_ntz"))
    return _ohlcv(df, ["symbol", "month_end"], F.col("month_end"), "month_end")


def rolling_box_stats(clean: DataFrame, value: str = "close", window: int = 5,
                      step: int | None = None) -> DataFrame:
    """Box-plot statistics of full ``window``-row windows starting every ``step`` rows.

    Quartiles interpolate linearly between order statistics; whiskers are the
    extreme values within 1.5 IQR of the box, never inside it.
    """
    step = step or window
    if window < 1 or step < 1:
        raise ValueError("window and step must be positive")
    if step >= window:
        # windows do not overlap: a window is a plain group of positions
        starts = clean.where((F.col("i") % step) < window).withColumn(
            "_start", (F.floor(F.col("i") / step) * step).cast("bigint"))
        members = starts
    else:
        # overlapping windows: each row joins every window that contains it
        offsets = F.sequence(F.lit(0), F.lit(window - 1))
        members = (clean.withColumn("_off", F.explode(offsets))
                   .withColumn("_start", F.col("i") - F.col("_off"))
                   .where((F.col("_start") >= 0) & (F.col("_start") % step == 0)))
    grouped = members.groupBy("symbol", "_start").agg(
        F.count(F.lit(1)).alias("_k"),
        F.max_by("date", "i").alias("window_end"),
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.collect_list(value).alias("_v"))
    full = grouped.where(F.col("_k") == window)
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    iqr = q3 - q1
    lo_fence = q1 - 1.5 * iqr
    hi_fence = q3 + 1.5 * iqr
    lows = F.filter("_v", lambda x: x >= lo_fence)
    highs = F.filter("_v", lambda x: x <= hi_fence)
    return full.select(
        "symbol", "window_end", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
        F.least(F.array_min(lows), q1).alias("whisker_low"),
        F.greatest(F.array_max(highs), q3).alias("whisker_high"))
