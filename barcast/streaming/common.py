"""Helpers for file-stream jobs that keep stored tables current.

Sources are folders of landed Parquet files read with Structured Streaming's
file source, which records processed files in the checkpoint, so every file
is read once across stops and restarts. Sinks are ``foreachBatch`` upserts
into keyed stores; a replayed batch re-applies the same idempotent merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.session import table_path
from barcast.sources.store import is_folder


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None,
                  once: bool = True):
    """Process what has landed with ``handler(batch_df, batch_id)``.

    ``once=True`` drains the available files and returns; ``False`` starts a
    continuous query and returns its handle.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def table_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream one landed table from, with a file-name filter if the table is a single file."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return path, None
    return tables_dir.rstrip("/"), f"{name}.parquet"
