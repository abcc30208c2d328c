"""Jobs over supervised samples: splits, folds, scalers and the prepared dataset."""

from __future__ import annotations

import hashlib
import json
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.operators import baselines as BL
from barcast.operators import evaluation as EV
from barcast.operators import scaling as SC
from barcast.operators import splits as SP
from barcast.operators import windows as W
from barcast.operators.bars import current_bars
from barcast.operators.fill import fill_both
from barcast.plans.common import clean, out_dir
from barcast.session import table_path
from barcast.sources.store import folder_names, path_exists

LOOKBACK = 60
HORIZON = 5


def one_step_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.lookback_windows(clean(spark, tables_dir), lookback=LOOKBACK, horizon=1)


def multi_step_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.delta_windows(clean(spark, tables_dir), lookback=LOOKBACK, horizon=HORIZON)


def split_chrono(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SP.split_chrono(one_step_samples(spark, tables_dir), test_size=0.2)
    return s.select("symbol", "sample", "origin", "split")


def split_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.split_ratio(clean(spark, tables_dir), test_size=0.2).select("symbol", "date", "split")


def split_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.split_cutoff(clean(spark, tables_dir), cutoff="2023-08-01").select("symbol", "date", "split")


def split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SP.split_random(one_step_samples(spark, tables_dir), test_size=0.2, seed=42)
    return s.select("symbol", "sample", "origin", "split")


def split_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SP.split_chrono(one_step_samples(spark, tables_dir), test_size=0.2)
    return SP.split_validation(s, val_ratio=0.1).select("symbol", "sample", "origin", "split")


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = SP.split_ratio(clean(spark, tables_dir), test_size=0.2)
    return SC.scale_minmax(c).select("symbol", "date", "split", "open", "high", "low", "close")


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = F.col("n") - LOOKBACK
    cl = clean(spark, tables_dir).where(samples >= 2).withColumn("n_train", W.chrono_cut(samples, 0.2).cast("bigint"))
    return SC.fit_standard_series(cl, lookback=LOOKBACK)


def scale_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SP.split_chrono(multi_step_samples(spark, tables_dir), test_size=0.2)
    return SC.fit_by_position(s, W.DELTA_FEATURES)


def scale_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SP.split_chrono(multi_step_samples(spark, tables_dir), test_size=0.2)
    return SC.fit_target_steps(s)


def expanding_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.expanding_folds(SP.sample_counts(multi_step_samples(spark, tables_dir)))


def walk_forward_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.walk_forward_folds(SP.sample_counts(multi_step_samples(spark, tables_dir)))


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = multi_step_samples(spark, tables_dir).select("symbol", "sample", "origin")
    folds = SP.expanding_folds(SP.sample_counts(samples))
    return SP.assign_folds(samples, folds).select("symbol", "fold", "sample", "origin", "role")


def _baseline(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    return BL.baseline_forecasts(clean(spark, tables_dir), model, LOOKBACK, HORIZON, win=5)


def forecast_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _baseline(spark, tables_dir, "naive")


def forecast_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _baseline(spark, tables_dir, "moving_average")


def forecast_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _baseline(spark, tables_dir, "drift")


def baseline_backtest_of(cl: DataFrame, lookback: int = LOOKBACK, horizon: int = HORIZON) -> DataFrame:
    """Baseline errors on the test range of each symbol's last expanding fold."""
    counts = cl.where(F.col("n") >= lookback + horizon).groupBy("symbol").agg(
        F.max(F.col("n") - lookback - horizon + 1).cast("bigint").alias("n"))
    last = SP.last_fold(SP.expanding_folds(counts)).select(
        "symbol", F.col("test_start").alias("first"), F.col("test_end").alias("end"))
    tested = BL.baseline_long(cl, lookback, horizon, win=5, ranges=last)
    return EV.forecast_metrics(tested)


def baseline_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which baseline best forecasts the next five closes, per symbol."""
    return baseline_backtest_of(clean(spark, tables_dir))


# ---------------------------------------------------------------- prepared dataset

PREPARE_PARAMS = {"target": "close", "lookback": LOOKBACK, "horizon": 1, "test_size": 0.2,
                  "na_strategy": "ffill_bfill", "scaler": "minmax"}


def filled_close_series(current_bars: DataFrame) -> DataFrame:
    """Close filled forward then backward, numbered per symbol (i, n).

    Both window passes share one shuffle and one sort by (symbol, date).
    """
    filled = fill_both(current_bars, cols=("close",))
    w = Window.partitionBy("symbol").orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return filled.select("symbol", "date", "close",
                         (F.row_number().over(w) - 1).cast("bigint").alias("i"),
                         F.count(F.lit(1)).over(whole).cast("bigint").alias("n"))


def prepare_samples(series: DataFrame, lookback: int = LOOKBACK, test_size: float = 0.2):
    """Split samples, scaler (lo, hi of every value inside a train window) and counts.

    Sample counts and cuts follow from each series' length (n - L samples
    for one-step windows), so the windows themselves are built once, for
    the sample table only.
    """
    per_symbol = series.groupBy("symbol").agg(F.max("n").alias("_n"))
    ns = F.col("_n") - lookback
    cuts = per_symbol.where(ns >= 2).select(
        "symbol", W.chrono_cut(ns, test_size).alias("cut"), ns.cast("bigint").alias("samples"))
    within = series.join(cuts, "symbol").where(F.col("i") <= F.col("cut") + lookback - 2)
    scaler = within.groupBy("symbol").agg(F.min("close").alias("lo"), F.max("close").alias("hi"))
    samples = W.lookback_windows(series, lookback=lookback, horizon=1)
    scaled = samples.join(cuts.join(scaler, "symbol"), "symbol").select(
        "symbol", "sample", "origin",
        F.when(F.col("sample") < F.col("cut"), "train").otherwise("test").alias("split"),
        F.transform("x", lambda v: SC.minmax_value(v, F.col("lo"), F.col("hi"))).alias("x"), "y")
    return scaled, scaler, cuts


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of every file under ``path`` (no data read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()


def prepare_dataset_to(spark: SparkSession, bars_path: str, dest: str, force: bool = False,
                       params: dict | None = None) -> str:
    """Build (or reuse) the scaled one-step dataset under ``dest``; return its folder.

    Writes ``series`` (the filled closes), from them ``samples`` and ``scaler`` and,
    last, ``manifest`` (raw rows, samples and cut per symbol). A later call with unchanged parameters and input
    reuses the stored tables; the cache key hashes the parameters and the
    input files' names, sizes and times. Each build has a folder of its own,
    and the newest one with a manifest counts, so a forced rebuild that breaks
    off leaves the finished dataset in use.
    """
    params = {**PREPARE_PARAMS, **(params or {})}
    key = hashlib.sha1((json.dumps(params, sort_keys=True) + input_fingerprint(spark, bars_path))
                       .encode()).hexdigest()[:16]
    builds = f"{dest.rstrip('/')}/{key}"
    finished = [b for b in folder_names(spark, builds) if path_exists(spark, f"{builds}/{b}/manifest/_SUCCESS")]
    if finished and not force:
        return f"{builds}/{finished[-1]}"
    base = f"{builds}/build-{time.time_ns():020d}"
    cur = current_bars(spark.read.parquet(bars_path))
    raw_rows = cur.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
    filled_close_series(cur).write.mode("overwrite").parquet(f"{base}/series")
    series = spark.read.parquet(f"{base}/series")
    scaled, scaler, cuts = prepare_samples(series, params["lookback"], params["test_size"])
    scaled.write.mode("overwrite").parquet(f"{base}/samples")
    scaler.write.mode("overwrite").parquet(f"{base}/scaler")
    manifest = raw_rows.join(cuts, "symbol").withColumn(
        "params", F.lit(json.dumps(params, sort_keys=True)))
    manifest.write.mode("overwrite").parquet(f"{base}/manifest")
    return base


def prepared_dataset(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the stored prepared dataset of this input (built when missing)."""
    return prepare_dataset_to(spark, table_path(tables_dir, "bars"),
                              out_dir(spark, tables_dir, "prepared_dataset"))


def prepare_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled one-step training dataset per symbol, stored and reused."""
    base = prepared_dataset(spark, tables_dir)
    return spark.read.parquet(f"{base}/samples").select("symbol", "sample", "origin", "split", "x", "y")


def inverse_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared windows back in price units: z * (hi - lo) + lo."""
    base = prepared_dataset(spark, tables_dir)
    samples = spark.read.parquet(f"{base}/samples")
    scaler = spark.read.parquet(f"{base}/scaler")
    return samples.join(scaler, "symbol").select(
        "symbol", "sample",
        F.transform("x", lambda z: SC.minmax_inverse(z, F.col("lo"), F.col("hi"))).alias("x"))
