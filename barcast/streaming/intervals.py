"""90% forecast intervals that follow arriving forecast draws.

Every origin and step keeps a KLL sketch of its draws beside their number and sum. Sketches merge, so draws may
come in any order and over any number of batches, and an origin with millions of draws takes some kilobytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.columns import nan_to_null
from barcast.operators.evaluation import SAMPLED_MODEL
from barcast.plans.common import out_dir
from barcast.sources.store import KeyedStore
from barcast.streaming.common import file_stream, run_available, table_source
from barcast.streaming.forecasts import FORECASTS_SCHEMA

#: Sketch size: ranks are off by about 0.2% of the draws, and by none up to this many draws.
SKETCH_SIZE = 2000
KEYS = ["symbol", "origin", "h"]
#: Draws equal in all of these are one; folders of the landing place may add columns.
ROW = ["run_id", "draw", "y_pred", *KEYS]
SKETCH_SCHEMA = "symbol string, origin timestamp_ntz, h int, n long, total double, sketch binary, last_batch long"


def _add_batch(batch_id: int):
    """Merge a batch's sketches into the stored ones, unless a stored row has this batch already."""
    def combine(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if stored is None:
            return incoming
        old, new = stored.alias("old"), incoming.alias("new")
        both = old.join(new, KEYS, "full_outer")
        keep_old = F.col("new.n").isNull() | (F.coalesce("old.last_batch", F.lit(-1)) >= batch_id)

        def pick(column: str, merged) -> F.Column:
            a, b = F.col(f"old.{column}"), F.col(f"new.{column}")
            return F.when(keep_old, a).when(F.col("old.n").isNull(), b).otherwise(merged(a, b)).alias(column)
        return both.select(*KEYS, pick("n", lambda a, b: a + b), pick("total", lambda a, b: a + b),
                           pick("sketch", F.kll_sketch_merge_double), pick("last_batch", lambda a, b: b))
    return combine


def stream_intervals_to(spark: SparkSession, folder: str, dest: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None, once: bool = True):
    """Keep intervals under ``dest`` current with the draws landing in ``folder``; returns them, or the running query.

    Exact repeats of a row are dropped in the stream's state, across batches and restarts.
    """
    store = KeyedStore(spark, f"{dest}/sketches", keys=KEYS, order=["last_batch"])

    def on_draws(batch: DataFrame, batch_id: int) -> None:
        sketches = batch.groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias("n"), F.sum("y_pred").alias("total"), F.kll_sketch_agg_double("y_pred", SKETCH_SIZE).alias("sketch"),
            F.lit(batch_id).cast("long").alias("last_batch"))
        store.merge(sketches, merge_id=f"batch-{batch_id}", combine=_add_batch(batch_id))

    draws = (file_stream(spark, folder, FORECASTS_SCHEMA, glob, max_files_per_trigger).where(F.col("model") == SAMPLED_MODEL)
             .withColumn("y_pred", nan_to_null("y_pred")).where("y_pred is not null").dropDuplicates(ROW))
    handle = run_available(draws, on_draws, f"{dest}/_checkpoint", once=once)
    if not once:
        return handle
    bounds = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank)) for name, rank in (("low", 0.05), ("high", 0.95))}
    return store.read_or_empty(SKETCH_SCHEMA).select(
        *KEYS, F.col("n").cast("int").alias("n_draws"), (F.col("total") / F.col("n")).alias("mean"), *[c.alias(n) for n, c in bounds.items()])


def stream_prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and 90% interval of the sampled forecasts per origin and step, as draws arrive."""
    folder, glob = table_source(spark, tables_dir, "forecasts")
    return stream_intervals_to(spark, folder, out_dir(spark, tables_dir, "stream_prediction_intervals"), glob)
