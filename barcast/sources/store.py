"""A keyed Parquet table that absorbs batches with "latest version wins" merges.

Layout: ``<path>/data`` partitioned by a hash bucket of one key column. A
merge rewrites only the buckets its batch touches:

1. reduce the batch to one row per key (greatest ordering struct);
2. union it with the stored rows of the touched buckets and reduce again;
3. write that result to a folder of its own under ``<path>/_staging``;
4. replace the touched buckets of ``data`` from the staged copy with a
   dynamic partition overwrite.

A merge is idempotent: merging the same rows again, or rows older than the
stored ones, changes nothing. After a crash in step 4 the next merge, whatever
its rows, first replays the staged copy, so no bucket is lost. One merge at a
time may run on a table.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_COL = "_bucket"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, in order; none if it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest (order..., other columns) struct.

    A hash aggregate with partial aggregation; deterministic for any input
    order because the remaining columns break ties.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    if not order and not rest:
        return df.select(*keys).distinct().select(*df.columns)
    reduced = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_r"))
    return reduced.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + rest]) \
                  .select(*df.columns)


class KeyedStore:
    """Current-state table keyed by ``keys``; the row with the greatest ``order`` wins."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str],
                 bucket_by: str | None = None, num_buckets: int = 16,
                 partition_by_value: bool = False):
        """``partition_by_value=True`` partitions by the ``bucket_by`` value itself."""
        self.spark = spark
        self.partition_by_value = partition_by_value
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.bucket_by = bucket_by or self.keys[0]
        self.num_buckets = num_buckets
        self.part_col = self.bucket_by if partition_by_value else BUCKET_COL

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.data_path}/_SUCCESS") or path_exists(
            self.spark, self.data_path)

    def read(self, schema=None) -> DataFrame | None:
        """The stored rows (without the hash bucket); ``schema`` pins partition value types."""
        if not self.exists():
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.data_path)
        return df.drop(BUCKET_COL) if BUCKET_COL in df.columns else df

    def read_or_empty(self, schema: str) -> DataFrame:
        """The stored rows, or none with the same columns if nothing is stored yet."""
        stored = self.read(schema=schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def read_for(self, keys: DataFrame, schema=None) -> DataFrame | None:
        """Stored rows whose ``bucket_by`` value appears in ``keys``.

        The partitions of those values are selected first (a small semi-join
        that dynamic partition pruning turns into a partition filter), so a
        lookup of a few keys reads only their partitions.
        """
        if not self.exists():
            return None
        wanted = keys.select(self.bucket_by).distinct()
        fields = list(T.StructType.fromDDL(schema).fields) if isinstance(schema, str) else (
            list(schema.fields) if schema is not None else None)
        reader = self.spark.read
        if fields is not None and self.part_col == BUCKET_COL:
            reader = reader.schema(T.StructType(fields + [T.StructField(BUCKET_COL, T.IntegerType())]))
        elif fields is not None:
            reader = reader.schema(T.StructType(fields))
        df = reader.parquet(self.data_path)
        parts = wanted.select(self._bucket().alias(self.part_col)).distinct()
        df = df.join(parts, self.part_col, "left_semi").join(wanted, self.bucket_by, "left_semi")
        return df.drop(BUCKET_COL) if BUCKET_COL in df.columns else df

    def _bucket(self) -> F.Column:
        if self.partition_by_value:
            return F.col(self.bucket_by)
        return F.pmod(F.xxhash64(F.col(self.bucket_by)), F.lit(self.num_buckets)).cast("int")

    def merge(self, batch: DataFrame, merge_id: str, combine=None) -> None:
        """Merge ``batch`` into the stored rows of the partitions it touches.

        ``combine(stored, incoming)`` replaces the default rule (greatest
        ``order`` per key); ``stored`` is None when the table is empty and
        the result must have the columns of ``batch``.
        """
        columns = batch.columns
        part = self.part_col
        fields = list(batch.schema.fields)
        if part == BUCKET_COL:
            fields.append(T.StructField(BUCKET_COL, T.IntegerType()))
        stored_schema = T.StructType(fields)
        self._finish_merges(stored_schema)
        # the batch feeds the emptiness check, the touched partitions and the
        # merge: keep it (memory, then disk) instead of recomputing it
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            stored = None
            if self.exists():
                # the semi-join lets dynamic partition pruning skip every partition without new rows
                touched = batch.select(self._bucket().alias(part)).distinct()
                stored = self.spark.read.schema(stored_schema).parquet(self.data_path) \
                    .join(touched, part, "left_semi").select(*columns)
            if combine is not None:
                merged = combine(stored, batch).select(*columns)
            else:
                merged = latest_per_key(batch if stored is None else stored.unionByName(batch), self.keys, self.order)
            if part == BUCKET_COL:
                merged = merged.withColumn(BUCKET_COL, self._bucket())
            if stored is None:
                # nothing stored yet: no old rows can be lost, so write directly
                self._write(merged, self.data_path)
                return
            staged_path = f"{self.path}/_staging/{merge_id}-{uuid.uuid4().hex}"
            self._write(merged, staged_path)
        finally:
            batch.unpersist()
        self._write(self.spark.read.schema(stored_schema).parquet(staged_path), self.data_path)
        remove_own_path(self.spark, staged_path)

    def _write(self, rows: DataFrame, path: str) -> None:
        """Replace the partitions of the table that ``rows`` touch, or write a whole staged copy, in few files each."""
        # only a whole write leaves the _SUCCESS file by which a staged copy counts as complete
        overwrite = "dynamic" if path == self.data_path else "static"
        (rows.hint("rebalance", self.part_col).write.mode("overwrite")
         .option("partitionOverwriteMode", overwrite).partitionBy(self.part_col).parquet(path))

    def _finish_merges(self, stored_schema: T.StructType) -> None:
        """Replay merges that broke off after their staged copy was complete."""
        for name in folder_names(self.spark, f"{self.path}/_staging"):
            staged_path = f"{self.path}/_staging/{name}"
            if path_exists(self.spark, f"{staged_path}/_SUCCESS") and not path_exists(self.spark, f"{staged_path}/_APPLIED"):
                self._write(self.spark.read.schema(stored_schema).parquet(staged_path), self.data_path)
                fs, marker = _fs(self.spark, f"{staged_path}/_APPLIED")
                fs.create(marker).close()
