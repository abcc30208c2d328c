"""Jobs over the table of stored model versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.operators.configs import with_config_ids
from barcast.plans.common import current
from barcast.plans.samples import LOOKBACK, filled_close_series
from barcast.session import read_table


def model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version per job and symbol with its parameters.

    A version stored again counts as its latest store. A NULL symbol stands for
    a model that serves all symbols.
    """
    stored = read_table(spark, tables_dir, "model_versions")
    newest = stored.groupBy("job", "symbol").agg(
        F.max(F.struct("version", "stored_at", "entry_id", "config", "trained_through")).alias("m"),
        F.countDistinct("version").alias("versions")).select("job", "symbol", "m.*", "versions")
    return with_config_ids(newest).select("job", "symbol", "version", "config_id", F.col("canonical").alias("config"),
                                          "trained_through", "stored_at", "versions")


def _finite(c: Column) -> Column:
    return F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.coalesce(F.isnan(c), F.lit(True))


def loadable_forecasters(versions: DataFrame) -> DataFrame:
    """One-step forecasters whose scaling range, bias and weights are complete: one row per symbol and version, its latest store."""
    usable = (F.col("trained_through").isNotNull() & _finite(F.col("lo")) & _finite(F.col("hi")) & _finite(F.col("bias"))
              & F.coalesce(F.size("weights") == LOOKBACK, F.lit(False)) & F.forall("weights", _finite))
    return (versions.where((F.col("job") == "update_model") & F.col("symbol").isNotNull()).where(usable).groupBy("symbol", "version")
            .agg(F.max(F.struct("stored_at", "entry_id", "trained_through", "lo", "hi", "bias", "weights")).alias("m"))
            .select("symbol", "version", "m.trained_through", "m.lo", "m.hi", "m.bias", "m.weights"))


def latest_forecasters(versions: DataFrame) -> DataFrame:
    """Per symbol, the loadable forecaster with the highest version."""
    rows = loadable_forecasters(versions)
    return rows.groupBy("symbol").agg(F.max_by(F.struct(*rows.columns[1:]), "version").alias("m")).select("symbol", "m.*")


def forecast(closes: Column, lo: Column, hi: Column, bias: Column, weights: Column) -> Column:
    """The next close by a linear forecaster of closes scaled from ``lo`` to ``hi``."""
    spread = F.when(hi == lo, 1.0).otherwise(hi - lo)
    weighted = F.aggregate(F.zip_with(closes, weights, lambda c, w: w * (c - lo) / spread), F.lit(0.0), lambda s, v: s + v)
    return lo + spread * (bias + weighted)


def score_forecasters(series: DataFrame, models: DataFrame) -> DataFrame:
    """Forecast the close after every bar that the symbol's model in ``models`` didn't train on; the newest bar has no actual yet."""
    order = Window.partitionBy("symbol").orderBy("date")
    window = series.select(
        "symbol", F.col("date").alias("origin"), F.lead("close").over(order).alias("y_true"), F.lead("date").over(order).alias("next_date"),
        F.collect_list("close").over(order.rowsBetween(1 - LOOKBACK, 0)).alias("closes")).where(F.size("closes") == LOOKBACK)
    due = window.join(models, "symbol").where("next_date is null or next_date > trained_through")
    y_pred = forecast(*[F.col(c) for c in ("closes", "lo", "hi", "bias", "weights")])
    return due.select("symbol", "origin", "version", "y_true", y_pred.alias("y_pred"))


def score_stored_forecasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the close after every bar since a stored forecaster's training, the newest bar included."""
    models = latest_forecasters(read_table(spark, tables_dir, "model_versions"))
    return score_forecasters(filled_close_series(current(spark, tables_dir)), models)


def compare_versions(series: DataFrame, versions: DataFrame) -> DataFrame:
    """Error of each forecaster version on its own time, beside the version before it; see ``retraining_gain``."""
    order = Window.partitionBy("symbol").orderBy("version")
    fields = ("lo", "hi", "bias", "weights")
    reigns = loadable_forecasters(versions).withColumns({
        "until": F.lead("trained_through").over(order), "before": F.lag(F.struct(*fields)).over(order)})
    bars = Window.partitionBy("symbol").orderBy("date")
    window = series.select("symbol", "date", "close", F.collect_list("close").over(bars.rowsBetween(-LOOKBACK, -1)).alias("closes"))
    judged = (window.where(F.size("closes") == LOOKBACK).join(reigns, "symbol")
              .where("date > trained_through and (until is null or date <= until)"))

    def rmse(forecasted: Column, name: str) -> Column:
        return F.sqrt(F.avg((F.col("close") - forecasted) ** 2)).alias(name)
    own, previous = ([F.col(prefix + c) for c in fields] for prefix in ("", "before."))
    return judged.groupBy("symbol", "version").agg(
        F.count(F.lit(1)).alias("n"), rmse(forecast(F.col("closes"), *own), "rmse"),
        rmse(F.when(F.col("before").isNotNull(), forecast(F.col("closes"), *previous)), "previous_rmse"),
        rmse(F.element_at("closes", -1), "naive_rmse"))


def retraining_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each retraining of a stored forecaster paid off.

    A version is judged on the bars between its own training and that of the next version. The version it
    replaced and the naive forecast are judged on the same bars.
    """
    return compare_versions(filled_close_series(current(spark, tables_dir)), read_table(spark, tables_dir, "model_versions"))
