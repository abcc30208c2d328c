"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.session import checkpoint_root

#: ASCII white space, as a regular-expression class body.
SPACE = r"\x20\x09-\x0D"


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the files.

    Used where several later steps read one costly intermediate: the files survive lost
    executors, and Spark removes them once nothing refers to them any more.
    """
    checkpoint_root(df.sparkSession)
    # new aliases keep the columns apart from those of plans that led here, so both can be joined
    return df.checkpoint().select(*[F.col(f"`{c}`").alias(c) for c in df.columns])


class TableFolder:
    """Intermediate tables of one operator call, as Parquet files in a new folder of the shared checkpoint folder.

    Like checkpoints they cut the lineage and survive lost executors, but they are compressed, are read by
    column, and can go as soon as a later table replaces them.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, f"{checkpoint_root(spark)}/tables-{uuid.uuid4().hex}"
        self.places: dict[str, str] = {}

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under ``name`` and go on from the files. A table kept under that name before is deleted after."""
        place, old = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}", self.places.get(name)
        df.write.parquet(place)
        if old:
            self.drop(name)
        self.places[name] = place
        return self.spark.read.schema(df.schema).parquet(place)

    def drop(self, *names: str) -> None:
        """Delete tables that no later step reads, results not yet computed included."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.places.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def beside_texts(df: DataFrame, rows: int = 20_000) -> DataFrame:
    """A settled lookup table, marked for broadcast if it has at most ``rows`` rows.

    Texts then stay where they are. A larger table joins by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def slices(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into ranges whose sizes sum to ``limit`` at most (or hold one item)."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
