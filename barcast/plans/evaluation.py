"""Jobs over stored forecasts, direction signals and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import evaluation as EV
from barcast.operators.configs import config_ids as distinct_configs
from barcast.operators.training_logs import loss_curves as rebuild_loss_curves
from barcast.plans.common import clean, out_dir
from barcast.session import read_table


def _forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecasts")


def scored_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast points with their actual close (left out when unknown)."""
    return EV.scored_points(_forecasts(spark, tables_dir), clean(spark, tables_dir))


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.forecast_metrics(scored_forecasts(spark, tables_dir))


def metrics_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.metrics_by_horizon(scored_forecasts(spark, tables_dir))


def r2_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.r2_score(scored_forecasts(spark, tables_dir))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = EV.forecast_metrics(scored_forecasts(spark, tables_dir))
    return EV.leaderboard(m).select("symbol", "model", "rmse", "rank")


def ensemble_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.point_forecasts(_forecasts(spark, tables_dir), exclude=[EV.SAMPLED_MODEL])


def ensemble_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.ensemble_combine(ensemble_members(spark, tables_dir))


def scored_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.attach_actuals(ensemble_combine(spark, tables_dir), clean(spark, tables_dir))


def ensemble_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.ensemble_metrics(scored_ensemble(spark, tables_dir))


def horizon_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.horizon_profile(scored_ensemble(spark, tables_dir))


def prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.prediction_intervals(EV.distinct_draws(_forecasts(spark, tables_dir)), exact=True)


def prediction_intervals_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.prediction_intervals(EV.distinct_draws(_forecasts(spark, tables_dir)), exact=False)


def interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often 90% intervals held the actual close; also writes each interval beside its actual."""
    dest = f"{out_dir(spark, tables_dir, 'interval_coverage')}/intervals"
    beside = EV.attach_actuals(prediction_intervals(spark, tables_dir), clean(spark, tables_dir), how="left")
    beside.select("symbol", "origin", "h", "mean", "low", "high", "y_true").write.mode("overwrite").parquet(dest)
    return EV.interval_coverage(spark.read.parquet(dest))


def align_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = EV.point_forecasts(_forecasts(spark, tables_dir), keep_empty=True)
    aligned = EV.attach_actuals(points, clean(spark, tables_dir), how="left")
    return aligned.select("symbol", "model", "origin", "h", "target_date", "y_true", "y_pred")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.labelled_signals(read_table(spark, tables_dir, "signals"), clean(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.classification_metrics(_labelled(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.confusion_matrix(_labelled(spark, tables_dir))


def direction_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.direction_forecast(read_table(spark, tables_dir, "signals"), clean(spark, tables_dir))


def loss_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild_loss_curves(read_table(spark, tables_dir, "train_logs"), patience=10)


def config_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_configs(read_table(spark, tables_dir, "model_configs"))
