"""Files in and out: CSV bar downloads as line cells, result tables as CSV or Parquet.

A download is one small file per symbol and range (a few thousand lines), so
each file is read whole as one row; records and cells are split with built-in
expressions (quoted cells such as ``"$1,200.50"`` stay whole). Cells are bound by the names in each file's own
header, so a file with another column order reads the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A record ends at a line break outside quotes; a quote that never closes counts as a character.
RECORD = r'((?:[^"\n]++|"[^"]*+"|")*+)(?:\n|\z)'
#: A cell after its comma: quoted, with doubled quotes inside, or plain.
CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _cells(record: Column) -> Column:
    """The cells of one record; empty ones are NULL."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), F.lit(1))
    return F.transform(found, lambda c: F.nullif(
        F.when(c.startswith('"'), F.replace(F.regexp_replace(c, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(c), F.lit("")))


def read_csv_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Records of landed CSV downloads: file_name, line_no and the text cells by name.

    ``line_no`` counts records from 1 after the header, as the landed
    ``raw_bars`` table does; the file name is the base name of the file.
    Files may have any number of columns, and quoted cells may hold commas and
    line breaks. ``adj close`` stands in for a missing ``close``.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_extract_all(F.regexp_replace("value", "\r", ""), F.lit(RECORD), F.lit(1)).alias("_records"))
    names = F.transform(_cells(F.element_at("_records", 1)), lambda c: F.lower(F.trim(c)))
    records = files.select("file_name", names.alias("_names"),
                           F.posexplode(F.slice("_records", 2, 1 << 30)).alias("_pos", "_record"))
    cells = records.where(F.length("_record") > 0).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "_names", _cells(F.col("_record")).alias("_cells"))

    def place(name: str) -> Column:
        return F.array_position(F.col("_names"), name).cast("int")

    def cell(name: str, other: str | None = None) -> Column:
        at = F.when(place(name) > 0, place(name)).otherwise(place(other or name))
        return F.when(at > 0, F.try_element_at("_cells", at))

    return cells.select("file_name", "line_no", cell("date").alias("date"), cell("close", "adj close").alias("close"),
                        *[cell(c).alias(c) for c in ("high", "low", "open", "volume")])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result table as CSV files with a header line."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_by_symbol(df: DataFrame, path: str) -> None:
    """Write a table as Parquet partitioned by symbol (one folder per series)."""
    df.hint("rebalance", "symbol").write.mode("overwrite").partitionBy("symbol").parquet(path)
