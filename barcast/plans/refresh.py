"""The one-step training dataset, kept by symbol: new loads rebuild only the symbols whose closes changed.

Samples are written once per build and never touched again. The manifest, written last, says for each symbol
which build holds its samples, so a refresh that breaks off leaves the earlier dataset in use.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.bars import current_bars
from barcast.plans.common import bars, out_dir
from barcast.plans.samples import filled_close_series, prepare_samples
from barcast.sources.store import folder_names, path_exists, remove_own_path

MANIFEST = "symbol string, status string, digest string, samples bigint, cut bigint, lo double, hi double, build string"
FIRST_LOADS = "2024-07-01"


class SymbolDataset:
    """A stored dataset under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def manifest(self) -> DataFrame:
        """One row per symbol with samples, as of the last finished refresh."""
        finished = [b for b in folder_names(self.spark, self.path) if path_exists(self.spark, f"{self.path}/{b}/manifest/_SUCCESS")]
        if not finished:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(f"{self.path}/{finished[-1]}/manifest")

    def samples(self) -> DataFrame:
        """The samples of every symbol, read from the builds that the manifest names."""
        manifest = self.manifest()
        builds = [r.build for r in manifest.select("build").distinct().collect()]  # one per refresh that still counts
        if not builds:
            raise ValueError(f"no finished dataset under {self.path}")
        stored = None
        for build in builds:
            part = self.spark.read.parquet(f"{self.path}/{build}/samples").withColumn("build", F.lit(build))
            stored = part if stored is None else stored.unionByName(part)
        return stored.join(manifest.select("symbol", "build"), ["symbol", "build"]).drop("build")

    def refresh(self, current: DataFrame) -> DataFrame:
        """Bring the dataset up to date with ``current`` bars; returns the new manifest.

        A symbol's digest covers its dates and filled closes in any order. Symbols with an equal digest keep
        their samples and scaler.
        """
        build = f"build-{time.time_ns():020d}"
        base, before = f"{self.path}/{build}", self.manifest().select("symbol", F.col("digest").alias("old_digest"), F.col("build").alias("old_build"))
        filled_close_series(current).write.parquet(f"{base}/series")
        series = self.spark.read.parquet(f"{base}/series")
        row = F.xxhash64("date", "close")
        digests = series.groupBy("symbol").agg(F.concat_ws("-", F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).alias("digest"))
        status = F.when(F.col("old_digest").isNull(), "new").when(F.col("old_digest") == F.col("digest"), "reused").otherwise("rebuilt")
        digests.join(before, "symbol", "left").withColumn("status", status).write.parquet(f"{base}/states")
        states = self.spark.read.parquet(f"{base}/states")

        samples, _, _ = prepare_samples(series.join(states.where("status <> 'reused'"), "symbol", "left_semi"))
        samples.write.parquet(f"{base}/samples")
        _, scaler, cuts = prepare_samples(series)
        place = F.when(F.col("status") == "reused", F.col("old_build")).otherwise(build).alias("build")
        rows = states.join(cuts, "symbol").join(scaler, "symbol").select("symbol", "status", "digest", "samples", "cut", "lo", "hi", place)
        rows.write.parquet(f"{base}/manifest")
        remove_own_path(self.spark, f"{base}/series")
        remove_own_path(self.spark, f"{base}/states")
        return self.manifest()


def refresh_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the training dataset from the loads before July 2024, then refresh it with all of them.

    Reports per symbol whether its samples are new, reused or rebuilt, with their number, cut and bounds.
    """
    dataset = SymbolDataset(spark, f"{out_dir(spark, tables_dir, 'refresh_dataset')}/run-{time.time_ns():020d}")
    landed = bars(spark, tables_dir)
    dataset.refresh(current_bars(landed.where(F.col("loaded_at") < F.lit(FIRST_LOADS).cast("timestamp_ntz"))))
    return dataset.refresh(current_bars(landed)).select("symbol", "status", "samples", "cut", "lo", "hi")
