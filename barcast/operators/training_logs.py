"""Loss curves, best epoch and early-stopping point rebuilt from training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import nan_to_null


def latest_epochs(logs: DataFrame) -> DataFrame:
    """Per (run_id, epoch) the row with the latest ``logged_at`` (resumed runs relog).

    Partitioned by run first, so the per-run curves reuse this shuffle.
    """
    return logs.repartition("run_id").groupBy("run_id", "epoch").agg(
        F.max(F.struct("logged_at", "symbol", nan_to_null("loss").alias("loss"),
                       nan_to_null("val_loss").alias("val_loss"))).alias("_r")
    ).select("run_id", "epoch", "_r.symbol", "_r.loss", "_r.val_loss")


def loss_curves(logs: DataFrame, patience: int = 10) -> DataFrame:
    """Per run and epoch: losses, running best validation loss, best and stop epochs.

    An epoch improves when its val_loss is present and strictly below the best
    so far (the first present value improves). ``stop_epoch`` is the first
    epoch that closes ``patience`` consecutive epochs without improvement.
    """
    rows = latest_epochs(logs)
    w = Window.partitionBy("run_id").orderBy("epoch")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_best = F.min("val_loss").over(w.rowsBetween(Window.unboundedPreceding, -1))
    staged = rows.select(
        "run_id", "epoch", "symbol", "loss", "val_loss",
        F.min("val_loss").over(running).alias("best_val"),
        F.row_number().over(w).alias("_k"),
        (F.col("val_loss").isNotNull() & (prev_best.isNull() | (F.col("val_loss") < prev_best)))
        .alias("_improved"),
        F.min_by(F.col("epoch"), F.when(F.col("val_loss").isNotNull(),
                                        F.struct(F.col("val_loss"), F.col("epoch")))).over(whole).alias("_be"),
        F.count("val_loss").over(whole).alias("_nv"))
    since = staged.withColumn(
        "_last_k", F.coalesce(F.max(F.when(F.col("_improved"), F.col("_k"))).over(running), F.lit(0)))
    stop = F.min(F.when(F.col("_k") - F.col("_last_k") >= patience, F.col("epoch"))).over(whole)
    return since.select(
        "run_id", F.col("epoch").cast("int").alias("epoch"), "symbol", "loss", "val_loss", "best_val",
        F.when(F.col("_nv") > 0, F.col("_be")).cast("int").alias("best_epoch"),
        F.when(F.col("_nv") > 0, stop).cast("int").alias("stop_epoch"))
