"""Jobs over bars: current table, cleaning, fills, features, resampling, windows.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import bars as B
from barcast.operators import features as FT
from barcast.operators import fill as FL
from barcast.operators import resample as R
from barcast.operators import windows as W
from barcast.operators.adjust import adjust_bars as adjusted
from barcast.operators.strategy import signal_returns
from barcast.operators.ticks import resample_ticks
from barcast.plans.common import bars, clean, current, out_dir
from barcast.session import read_table
from barcast.sources.store import KeyedStore

CURRENT_SCHEMA = ("symbol string, date timestamp_ntz, open double, high double, low double, "
                  "close double, adj_close double, volume bigint, loaded_at timestamp_ntz")


def current_store(spark: SparkSession, path: str) -> KeyedStore:
    """The current bars table: keyed by (symbol, date), latest ``loaded_at`` wins."""
    return KeyedStore(spark, path, keys=["symbol", "date"], order=["loaded_at"], bucket_by="symbol")


def upsert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed bar into the stored current bars table and return it.

    Reruns and late corrections give the same table: the merge keeps the
    latest load per key and is idempotent.
    """
    store = current_store(spark, out_dir(spark, tables_dir, "bars_current"))
    store.merge(B.current_bars(bars(spark, tables_dir)), merge_id=uuid.uuid4().hex)
    return store.read(schema=CURRENT_SCHEMA).select(*B.BAR_COLUMNS)


def order_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.order_series(current(spark, tables_dir))


def prepare_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(spark, tables_dir)


def scan_range(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None,
               start: str = "2020-01-01", end: str = "2023-08-01") -> DataFrame:
    """Current bars of chosen symbols in [start, end); raises when empty.

    Without ``symbols`` the demo selection is QZV plus the three smallest
    other symbol names present.
    """
    landed = bars(spark, tables_dir)
    if symbols is None:
        others = [r[0] for r in landed.select("symbol").where(F.col("symbol") != "QZV")
                  .distinct().orderBy("symbol").limit(3).collect()]
        symbols = ["QZV", *others]
    return B.scan_range(B.current_bars(landed), symbols, start, end).select(*B.BAR_COLUMNS)


def validate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.validate_bars(bars(spark, tables_dir))


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.drop_missing(current(spark, tables_dir))


def fill_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.fill_mean(current(spark, tables_dir))


def fill_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.fill_forward(current(spark, tables_dir))


def fill_backward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.fill_backward(current(spark, tables_dir))


def fill_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.fill_both(current(spark, tables_dir))


def adjust_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars adjusted for splits and payouts."""
    return adjusted(current(spark, tables_dir))


def intraday_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday trades as 65-minute bars."""
    return resample_ticks(read_table(spark, tables_dir, "ticks"), minutes=65)


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each classifier's daily calls would have earned, beside holding the share."""
    return signal_returns(read_table(spark, tables_dir, "signals"), adjust_bars(spark, tables_dir))


def returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.returns(clean(spark, tables_dir))


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.sma(clean(spark, tables_dir))


def candles_with_ma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.candles_with_ma(clean(spark, tables_dir))


def resample_ohlcv_5d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resample_fixed(clean(spark, tables_dir), days=5)


def resample_ohlcv_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resample_weekly(clean(spark, tables_dir))


def resample_ohlcv_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resample_monthly(clean(spark, tables_dir))


def rolling_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rolling_box_stats(clean(spark, tables_dir), window=5, step=5)


def direction_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.direction_label(clean(spark, tables_dir))


def lead_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.lead_target(clean(spark, tables_dir), horizon=1)


def lookback_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.lookback_windows(clean(spark, tables_dir), lookback=60, horizon=1)


def multistep_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.multistep_windows(clean(spark, tables_dir), lookback=60, horizon=5)


def delta_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.delta_windows(clean(spark, tables_dir), lookback=60, horizon=5)


def latest_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.latest_window(clean(spark, tables_dir), lookback=60)


def union_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.union_warmup(clean(spark, tables_dir), lookback=60, test_size=0.2)
