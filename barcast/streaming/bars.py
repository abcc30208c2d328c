"""Streaming jobs that keep typed bars tables current as loads and downloads land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.bars import BAR_COLUMNS, current_bars
from barcast.plans.common import out_dir
from barcast.plans.ingest import TYPED_BARS_SCHEMA
from barcast.plans.series import CURRENT_SCHEMA, current_store
from barcast.sources import raw_bars as RB
from barcast.sources.store import KeyedStore
from barcast.streaming.common import file_stream, run_available, table_source

BARS_SCHEMA = CURRENT_SCHEMA
RAW_SCHEMA = ("file_name string, line_no int, date string, close string, high string, "
              "low string, open string, volume string")


def stream_bars_to(spark: SparkSession, folder: str, dest: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None, once: bool = True):
    """Upsert every landed bars file into the current table under ``dest``.

    No watermark: corrections and backfills a year late are merged like any
    other row; the latest ``loaded_at`` per (symbol, date) wins.
    """
    store = current_store(spark, f"{dest}/current")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(current_bars(batch), merge_id=f"batch-{batch_id}")

    stream = file_stream(spark, folder, BARS_SCHEMA, glob, max_files_per_trigger)
    handle = run_available(stream, upsert, f"{dest}/_checkpoint", once=once)
    return handle if not once else store.read_or_empty(CURRENT_SCHEMA).select(*BAR_COLUMNS)


def stream_bars_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, glob = table_source(spark, tables_dir, "bars")
    return stream_bars_to(spark, folder, out_dir(spark, tables_dir, "stream_bars_current"), glob)


RANKED_SCHEMA = (TYPED_BARS_SCHEMA + ", _end string, _start string, file_name string, line_no int")


def raw_bars_store(spark: SparkSession, path: str) -> KeyedStore:
    """Typed bars keyed by (symbol, date), partitioned by symbol; the preferred file wins."""
    return KeyedStore(spark, path, keys=["symbol", "date"], order=list(RB.RANK_COLS),
                      bucket_by="symbol", partition_by_value=True)


def stream_raw_bars_to(spark: SparkSession, folder: str, dest: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None, once: bool = True):
    """Parse landed download lines, quarantine rejects, upsert typed bars.

    The stored rows keep the ranking columns (file dates, name, line) so a
    file arriving late or out of order still loses to a newer download.
    """
    store = raw_bars_store(spark, f"{dest}/bars")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = RB.parse_lines(batch)
        RB.rejected(parsed).write.mode("overwrite").parquet(f"{dest}/quarantine/batch={batch_id}")
        store.merge(RB.accepted(parsed), merge_id=f"batch-{batch_id}")

    stream = file_stream(spark, folder, RAW_SCHEMA, glob, max_files_per_trigger)
    handle = run_available(stream, upsert, f"{dest}/_checkpoint", once=once)
    if not once:
        return handle
    return store.read_or_empty(RANKED_SCHEMA).select(
        "symbol", "date", "open", "high", "low", "close", "volume")


def stream_raw_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, glob = table_source(spark, tables_dir, "raw_bars")
    return stream_raw_bars_to(spark, folder, out_dir(spark, tables_dir, "stream_raw_bars"), glob)

