"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

BARS_SCHEMA = ("symbol string, date timestamp_ntz, open double, high double, low double, close double, "
               "adj_close double, volume bigint, loaded_at timestamp_ntz")


def day(i: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=i)


def bars_rows(symbol: str, closes, start: int = 0, volume: int | None = 100, loaded_shift: int = 1):
    """One landed bar per value, on consecutive days, all prices equal to the value."""
    rows = []
    for k, c in enumerate(closes):
        d = day(start + k)
        rows.append((symbol, d, c, c, c, c, c, volume, d + dt.timedelta(days=loaded_shift)))
    return rows


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BARS_SCHEMA)


def clean_of(spark, symbol_closes: dict):
    from barcast.operators.bars import clean_series, current_bars
    rows = []
    for sym, closes in symbol_closes.items():
        rows += bars_rows(sym, closes)
    return clean_series(current_bars(bars_df(spark, rows)))


def col_values(df, col, order="date"):
    return [r[0] for r in df.orderBy(order).select(col).collect()]
