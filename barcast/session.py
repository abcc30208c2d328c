"""Session helpers: building a session and locating shared storage.

Stored tables (current bars, quarantines, models, stream checkpoints) live
under the shared folder the cluster names in ``spark.checkpoint.dir``; the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # each Python worker runs one task: keep its BLAS single-threaded so
    # concurrent tasks do not oversubscribe the executor's cores
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(app: str = "barcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library relies on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a scratch folder of its own, since its
    executors share the driver's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir appends a per-application folder
            root = root.rsplit("/", 1)[0]
    if not root and spark.sparkContext.master.startswith("local"):
        root = os.path.join(tempfile.gettempdir(), f"barcast-{spark.sparkContext.applicationId}")
        spark.sparkContext.setCheckpointDir(root)
        return root
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; barcast stores tables there")
    return root.rstrip("/")


STORE_NAMESPACE_CONF = "spark.barcast.storeNamespace"


def store_root(spark: SparkSession, source: str) -> str:
    """Folder for the stored outputs derived from one source dataset.

    Outputs of different inputs never mix: the folder is keyed by a digest of
    the source location, under an optional namespace
    (``spark.barcast.storeNamespace``) that separates environments or runs.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    namespace = spark.conf.get(STORE_NAMESPACE_CONF, "") or "default"
    return f"{checkpoint_root(spark)}/barcast/{namespace}/{digest}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one landed table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
