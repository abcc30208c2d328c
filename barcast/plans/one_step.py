"""One-step forecasting jobs: a single forecaster, the holdout configurations and neural networks."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.models import network, ridge
from barcast.models.one_step import MODEL_COLUMNS, fit_one_step
from barcast.operators import evaluation as EV
from barcast.plans.common import current, out_dir
from barcast.plans.forecasting import DEFAULT_CONFIG, grid_of
from barcast.plans.samples import filled_close_series
from barcast.sources.store import KeyedStore

VAL_RATIO = 0.1


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def one_step_forecast(spark: SparkSession, tables_dir: str, learner=ridge) -> DataFrame:
    """Fit a one-step forecaster per symbol, score its test samples, forecast the next close.

    The forecasters with their input and label bounds stay under the job's folder.
    """
    series = filled_close_series(current(spark, tables_dir))
    fitted = _written(fit_one_step(series, [DEFAULT_CONFIG], learner), f"{out_dir(spark, tables_dir, 'one_step_forecast')}/forecasters")
    return fitted.select("symbol", "last_date", "n_train", "n_test", F.col("rmse").alias("test_rmse"), F.col("mae").alias("test_mae"), "next_close")


def compare_configs(series: DataFrame, configs: list[tuple[str, str]], dest: str, learner=ridge, force: bool = False) -> DataFrame:
    """Fit, score and rank every configuration on every symbol; see ``holdout_experiments``."""
    spark = series.sparkSession
    store = KeyedStore(spark, f"{dest}/forecasters", keys=["symbol", "config_id"], order=["stored_at"])
    stored = None if force else store.read()
    fitted = _written(fit_one_step(series, configs, learner, stored, val_ratio=VAL_RATIO), f"{dest}/runs/{uuid.uuid4().hex}")
    names = [c.split()[0] for c in MODEL_COLUMNS.split(", ")]
    fresh = fitted.where("not kept").select("symbol", "config_id", *names, F.current_timestamp().cast("timestamp_ntz").alias("stored_at"))
    if not fresh.isEmpty():
        store.merge(fresh, merge_id=uuid.uuid4().hex)
    ranked = EV.leaderboard(fitted.select("symbol", "config_id", "n_test", "rmse", "mae", "mape", "next_close"), by="rmse", name="config_id")
    result = _written(ranked.select("symbol", "config_id", "n_test", "rmse", "mae", "mape", "next_close", "rank"), f"{dest}/results")
    result.select("symbol", "config_id", "rmse", "rank").write.mode("overwrite").parquet(f"{dest}/leaderboard")
    return result


def holdout_experiments(spark: SparkSession, tables_dir: str, learner=ridge, force: bool = False) -> DataFrame:
    """Every holdout configuration on every symbol: fit, score, forecast, store, rank.

    A stored forecaster is kept, with the scaling it was fitted under, unless ``force`` is set; only what is
    missing is fitted. Results and leaderboard are written beside the forecasters.
    """
    series = filled_close_series(current(spark, tables_dir))
    return compare_configs(series, grid_of(spark, tables_dir, "holdout"), out_dir(spark, tables_dir, "holdout_experiments"), learner, force)


def train_networks(series: DataFrame, dest: str, layers: int = 1, units: int = 32, epochs: int = 100) -> DataFrame:
    """Train a network per symbol on filled closes; see ``train_network``."""
    config = json.dumps({"layers": layers, "units": units, "epochs": epochs})
    fitted = _written(fit_one_step(series, [("network", config)], network, val_ratio=VAL_RATIO).where("n_train > 0"), f"{dest}/networks")
    log = fitted.select(F.concat_ws("-", F.lit("network"), "symbol").alias("run_id"), "symbol", F.lit(config).alias("config"),
                        F.lit(None).cast("int").alias("fold"), F.explode("history").alias("e"))
    log.select("run_id", "symbol", "config", "fold", "e.epoch", "e.loss", "e.val_loss",
               F.current_timestamp().cast("timestamp_ntz").alias("logged_at")).write.mode("overwrite").parquet(f"{dest}/train_logs")
    return fitted.select("symbol", "n_train", "n_val", "n_test", F.size("history").alias("epochs"), "best_epoch",
                         F.array_min("history.val_loss").alias("best_val_loss"), F.col("rmse").alias("test_rmse"), "naive_rmse", "next_close")


def train_network(spark: SparkSession, tables_dir: str, layers: int = 1, units: int = 32, epochs: int = 100) -> DataFrame:
    """Train a neural forecaster per symbol in epochs with early stopping and score it against the naive forecast.

    The newest tenth of the train samples validates. Networks with their scalers and the loss history, in the
    form that ``loss_curves`` reads, stay under the job's folder.
    """
    return train_networks(filled_close_series(current(spark, tables_dir)), out_dir(spark, tables_dir, "train_network"), layers, units, epochs)
