"""Prices adjusted for splits and payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.bars import by_symbol, whole_symbol


def adjust_bars(current: DataFrame) -> DataFrame:
    """Every current bar in units of its adjusted close, with the ``factor`` that was applied.

    The factor is ``adj_close / close`` where both are above 0. Other bars take the nearest earlier factor
    of their symbol, leading ones the first later one; a symbol without any keeps its prices.
    """
    known = F.when((F.col("adj_close") > 0) & (F.col("close") > 0), F.col("adj_close") / F.col("close"))
    earlier = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.coalesce(F.last("_known", ignorenulls=True).over(earlier),
                        F.first("_known", ignorenulls=True).over(whole_symbol()), F.lit(1.0))
    scaled = current.withColumn("_known", known).withColumn("factor", factor)
    return scaled.select("symbol", "date", *[(F.col(c) * F.col("factor")).alias(c) for c in ("open", "high", "low")],
                         F.coalesce("adj_close", F.col("close") * F.col("factor")).alias("close"), "volume", "factor")
