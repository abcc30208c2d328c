"""Missing-value strategies for price columns, per symbol in date order.

Backward fills read the series in descending order with a running frame: a
frame from the current row to the end of the partition would be quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import PRICE_COLS, nan_to_null


def _prices(current: DataFrame, cols) -> DataFrame:
    return current.select("symbol", "date", *[nan_to_null(c).alias(c) for c in cols])


def _running(order) -> Window:
    return (Window.partitionBy("symbol").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def drop_missing(current: DataFrame, cols=PRICE_COLS) -> DataFrame:
    """Rows whose chosen columns are all present (NaN counts as missing)."""
    return _prices(current, cols).dropna(subset=list(cols))


def fill_forward(current: DataFrame, cols=PRICE_COLS) -> DataFrame:
    """Carry the last known value forward; leading gaps stay NULL."""
    w = _running("date")
    return _prices(current, cols).select(
        "symbol", "date", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols])


def fill_backward(current: DataFrame, cols=PRICE_COLS) -> DataFrame:
    """Take the next known value; trailing gaps stay NULL."""
    w = _running(F.col("date").desc())
    return _prices(current, cols).select(
        "symbol", "date", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols])


def fill_both(current: DataFrame, cols=PRICE_COLS) -> DataFrame:
    """Forward fill, then backward fill what leads; drop rows still missing.

    A gap with no earlier value takes the nearest later one, which is the
    first known value of the series, so one ascending sort suffices.
    """
    w = _running("date")
    whole = Window.partitionBy("symbol").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    filled = _prices(current, cols).select(
        "symbol", "date",
        *[F.coalesce(F.last(c, ignorenulls=True).over(w),
                     F.first(c, ignorenulls=True).over(whole)).alias(c) for c in cols])
    return filled.dropna(subset=list(cols))


def fill_mean(current: DataFrame, cols=PRICE_COLS) -> DataFrame:
    """NULL becomes the symbol's column mean (a look-ahead by definition)."""
    whole = Window.partitionBy("symbol")
    filled = _prices(current, cols).select(
        "symbol", "date", *[F.coalesce(F.col(c), F.avg(c).over(whole)).alias(c) for c in cols])
    return filled.dropna(subset=list(cols))
