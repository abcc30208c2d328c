"""Forecasts of the next close that follow arriving bars.

Each batch merges its bars into the stored current bars and scores the symbols it touched again with their
stored forecasters. Late bars and corrections so revise every forecast and actual they change, and a batch that
is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.bars import current_bars
from barcast.plans.common import out_dir
from barcast.plans.samples import filled_close_series
from barcast.plans.series import CURRENT_SCHEMA, current_store
from barcast.plans.stored_models import latest_forecasters, score_forecasters
from barcast.session import read_table
from barcast.sources.store import KeyedStore
from barcast.streaming.common import file_stream, run_available, table_source

FORECAST_SCHEMA = "symbol string, origin timestamp_ntz, version int, y_true double, y_pred double"


def stream_next_close_to(spark: SparkSession, folder: str, versions: DataFrame, dest: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None, once: bool = True):
    """Keep forecasts under ``dest`` current with the bars landing in ``folder``; returns them, or the running query."""
    bars = current_store(spark, f"{dest}/bars")
    forecasts = KeyedStore(spark, f"{dest}/forecasts", keys=["symbol", "origin"], order=["version"])
    models = latest_forecasters(versions)

    def on_bars(batch: DataFrame, batch_id: int) -> None:
        bars.merge(current_bars(batch), merge_id=f"bars-{batch_id}")
        symbols = batch.select("symbol").distinct()
        scored = score_forecasters(filled_close_series(bars.read_for(symbols, schema=CURRENT_SCHEMA)), models)

        def replace(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
            return incoming if stored is None else stored.join(symbols, "symbol", "left_anti").unionByName(incoming)
        forecasts.merge(scored, merge_id=f"forecasts-{batch_id}", combine=replace)

    stream = file_stream(spark, folder, CURRENT_SCHEMA, glob, max_files_per_trigger)
    handle = run_available(stream, on_bars, f"{dest}/_checkpoint", once=once)
    return forecasts.read_or_empty(FORECAST_SCHEMA) if once else handle


def stream_next_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each symbol's next close as soon as a bar arrives, with its newest stored forecaster."""
    folder, glob = table_source(spark, tables_dir, "bars")
    return stream_next_close_to(spark, folder, read_table(spark, tables_dir, "model_versions"), out_dir(spark, tables_dir, "stream_next_close"), glob)
