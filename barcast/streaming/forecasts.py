"""Streaming forecast metrics over two arriving streams: forecasts and bars.

Both streams upsert keyed stores (distinct forecast values; current bars).
After each batch the metrics of the symbols it touched are recomputed from
the two stores with the batch operators and replace those symbols' rows, so
a forecast that arrives before its actual is scored once the bar lands, and
a late correction revises the metrics. Stores are bucketed by symbol, so a
recompute reads only the touched buckets. Batch handlers of the two queries
share a lock: a recompute never reads a store that the other query is
rewriting.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.columns import nan_to_null
from barcast.operators import evaluation as EV
from barcast.operators.bars import clean_series, current_bars
from barcast.plans.common import out_dir
from barcast.plans.series import CURRENT_SCHEMA, current_store
from barcast.sources.store import KeyedStore
from barcast.streaming.common import file_stream, run_available, table_source

FORECASTS_SCHEMA = ("run_id string, symbol string, model string, draw int, origin timestamp_ntz, "
                    "h int, y_pred double")
POINT_VALUES_SCHEMA = "symbol string, model string, origin timestamp_ntz, h int, y_pred double"
METRIC_STRUCT = "array<struct<model:string,n:bigint,rmse:double,mae:double,mape:double>>"
METRICS_SCHEMA = f"symbol string, metrics {METRIC_STRUCT}, computed_at timestamp_ntz"

_LOCK = threading.Lock()


def _stores(spark: SparkSession, dest: str):
    values = KeyedStore(spark, f"{dest}/forecast_values",
                        keys=["symbol", "model", "origin", "h", "y_pred"], order=[], bucket_by="symbol")
    bars = current_store(spark, f"{dest}/bars")
    metrics = KeyedStore(spark, f"{dest}/metrics", keys=["symbol"], order=["computed_at"])
    return values, bars, metrics


def _recompute(spark: SparkSession, dest: str, symbols: DataFrame, batch_tag: str) -> None:
    values, bars, metrics = _stores(spark, dest)
    if not (values.exists() and bars.exists()):
        return
    fv = values.read_for(symbols, schema=POINT_VALUES_SCHEMA)
    cb = bars.read_for(symbols, schema=CURRENT_SCHEMA)
    points = fv.groupBy("symbol", "model", "origin", "h").agg(F.avg("y_pred").alias("y_pred"))
    scored = EV.attach_actuals(points, clean_series(cb))
    per_model = EV.forecast_metrics(scored)
    rows = per_model.groupBy("symbol").agg(F.array_sort(F.collect_list(
        F.struct("model", "n", "rmse", "mae", "mape"))).alias("metrics"))
    # touched symbols that lost every scored point get an empty metric list
    rows = symbols.join(rows, "symbol", "left").select(
        "symbol", F.coalesce("metrics", F.array().cast(METRIC_STRUCT)).alias("metrics"),
        F.current_timestamp().cast("timestamp_ntz").alias("computed_at"))
    metrics.merge(rows, merge_id=f"metrics-{batch_tag}")


def stream_forecast_metrics_to(spark: SparkSession, forecasts_folder: str, bars_folder: str, dest: str,
                               forecasts_glob: str | None = None, bars_glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    values, bars, _ = _stores(spark, dest)

    def on_forecasts(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("symbol", "model", "origin", "h", nan_to_null("y_pred").alias("y_pred")) \
            .where(F.col("y_pred").isNotNull())
        with _LOCK:
            values.merge(rows, merge_id=f"forecasts-{batch_id}")
            _recompute(spark, dest, rows.select("symbol").distinct(), f"f{batch_id}")

    def on_bars(batch: DataFrame, batch_id: int) -> None:
        with _LOCK:
            bars.merge(current_bars(batch), merge_id=f"bars-{batch_id}")
            _recompute(spark, dest, batch.select("symbol").distinct(), f"b{batch_id}")

    f_stream = file_stream(spark, forecasts_folder, FORECASTS_SCHEMA, forecasts_glob, max_files_per_trigger)
    b_stream = file_stream(spark, bars_folder, CURRENT_SCHEMA, bars_glob, max_files_per_trigger)
    run_available(f_stream, on_forecasts, f"{dest}/_checkpoint_forecasts")
    run_available(b_stream, on_bars, f"{dest}/_checkpoint_bars")
    return read_metrics(spark, dest)


def read_metrics(spark: SparkSession, dest: str) -> DataFrame:
    _, _, metrics = _stores(spark, dest)
    stored = metrics.read(schema=METRICS_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], "symbol string, model string, n bigint, rmse double, "
                                         "mae double, mape double")
    return stored.select("symbol", F.explode("metrics").alias("m")).select(
        "symbol", "m.model", "m.n", "m.rmse", "m.mae", "m.mape")


def stream_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    ff, fg = table_source(spark, tables_dir, "forecasts")
    bf, bg = table_source(spark, tables_dir, "bars")
    return stream_forecast_metrics_to(spark, ff, bf, out_dir(spark, tables_dir, "stream_forecast_metrics"),
                                      fg, bg)
