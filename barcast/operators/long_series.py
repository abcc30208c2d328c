"""Series too long for one task: positions, fills and windows over chunks of consecutive rows.

Daily bars fit a task per symbol; trades don't, as one symbol can hold a fifth of a table. Here a series is cut
into chunks by position. What a row needs from other chunks travels as a summary (fills) or as copies of the
rows at the edges (windows), so no task sees more than a chunk and its edges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.session import checkpoint_root

#: Rows of a series that one task holds.
CHUNK = 50_000


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with each row's position ``i`` within its symbol by ``order``, and the symbol's row count ``n``.

    Rows are sorted by range over all partitions; a partition's rows of a symbol count on from those of the
    partitions before it. ``order`` should tell all rows of a symbol apart. The sorted rows are checkpointed,
    since positions must not change when a lost partition is computed again.
    """
    checkpoint_root(df.sparkSession)
    at = F.monotonically_increasing_id()
    rows = (df.repartitionByRange("symbol", *order).sortWithinPartitions("symbol", *order)
            .withColumns({"_part": F.shiftright(at, 33), "_line": at.bitwiseAND(F.lit((1 << 33) - 1))}).checkpoint())
    whole = Window.partitionBy("symbol")
    starts = (rows.groupBy("symbol", "_part").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .withColumns({"_before": F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows"), "n": F.sum("_rows").over(whole)}))
    return (rows.join(starts, ["symbol", "_part"]).withColumn("i", F.col("_before") + F.col("_line") - F.col("_first"))
            .drop("_part", "_line", "_first", "_rows", "_before"))


def fill_long(series: DataFrame, column: str, how: str = "both", chunk: int = CHUNK) -> DataFrame:
    """Fill missing values of ``column`` in a numbered series: ``forward``, ``backward``, or ``both``, forward first.

    Each chunk is summed up by its first and last known value. A scan over these summaries gives every chunk the
    nearest known value before and after it, however many empty chunks lie between.
    """
    if how not in ("forward", "backward", "both"):
        raise ValueError(f"cannot fill {how}")
    series = series.withColumn("_chunk", F.floor(F.col("i") / chunk))
    known = F.when(F.col(column).isNotNull(), F.col("i"))
    chunks = series.groupBy("symbol", "_chunk").agg(F.min_by(column, known).alias("_head"), F.max_by(column, known).alias("_tail"))
    order = Window.partitionBy("symbol").orderBy("_chunk")
    chunks = chunks.select("symbol", "_chunk",
                           F.last("_tail", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
                           F.first("_head", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    inside = Window.partitionBy("symbol", "_chunk")
    earlier = F.coalesce(F.last(column, ignorenulls=True).over(inside.orderBy("i")), F.col("_earlier"))
    later = F.coalesce(F.last(column, ignorenulls=True).over(inside.orderBy(F.desc("i"))), F.col("_later"))
    value = {"forward": earlier, "backward": later, "both": F.coalesce(earlier, later)}[how]
    return series.join(chunks, ["symbol", "_chunk"]).withColumn(column, value).drop("_chunk", "_earlier", "_later")


def with_edges(series: DataFrame, before: int, after: int, chunk: int = CHUNK) -> DataFrame:
    """A numbered series with ``chunk``, where each chunk also holds the ``before`` rows ahead of it and the ``after`` rows behind it."""
    first, last = F.greatest(F.col("i") - after, F.lit(0)), F.least(F.col("i") + before, F.col("n") - 1)
    return series.withColumn("chunk", F.explode(F.sequence(F.floor(first / chunk), F.floor(last / chunk))))


def long_windows(series: DataFrame, build: Callable[[DataFrame], DataFrame], lookback: int, horizon: int,
                 warmup: int = 0, chunk: int = CHUNK) -> DataFrame:
    """The samples that ``build`` cuts from a numbered series, such as ``lookback_windows``, chunk by chunk.

    ``build`` sees each chunk with its edges as a series of its own. ``warmup`` counts the rows before a window
    that its features need, such as those of a moving average.
    """
    pieces = with_edges(series, lookback - 1 + warmup, horizon, chunk).withColumn("symbol", F.struct("symbol", "chunk")).drop("chunk")
    samples = build(pieces)
    own = F.floor((F.col("sample") + lookback - 1) / chunk) == F.col("symbol.chunk")
    return samples.where(own).withColumn("symbol", F.col("symbol.symbol"))
