"""Removal of lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import settle

RATIO = 0.1
#: Fewer pages do not prove that a site repeats a line: two may be copies of one page. Decides only below 20 pages.
MIN_PAGES = 3
#: Most boilerplate lines of all sites together that are sent to every task, so that texts stay where they are.
SENT_LINES = 1_000_000
#: Parts into which a site's pages are dealt when there are more lines than that.
SITE_PARTS = 64


def boilerplate_lines(docs: DataFrame, text_col: str, site_col: str,
                      ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: ``site, lines``.

    A line is boilerplate when more than ``ratio`` of the site's pages, and at least ``min_pages`` of them,
    hold it. A site's list stays short whatever its size: pages hold finitely many lines, so at most
    (mean lines per page / ratio) lines can pass.
    """
    pages = docs.where(F.col(site_col).isNotNull()).select(F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    hashed = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))
    counts = (pages.select("site", F.explode(F.array_distinct(hashed)).alias("line"))
              .where("line is not null")
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_pages))
    return (counts.join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                     ratio: float = RATIO, min_pages: int = MIN_PAGES, dropped_col: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``; with ``dropped_col``, also their number.

    Lines are compared without surrounding spaces and counted once per page. Blank lines stay, as do all
    lines of pages without a site. Null texts stay null. Every row and column is kept, repeated rows too.
    """
    found = settle(boilerplate_lines(docs, text_col, site_col, ratio, min_pages)
                   .select(F.col("site").alias("__site"), F.col("lines").alias("__lines")))
    same_site = F.col(site_col) == F.col("__site")
    if (found.agg(F.sum(F.size("__lines"))).first()[0] or 0) <= SENT_LINES:
        found = F.broadcast(found)
    else:
        found = found.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
        same_site &= F.pmod(F.xxhash64(text_col), F.lit(SITE_PARTS)) == F.col("__part")
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("__lines", F.xxhash64(F.trim(line))))
    joined = docs.join(found, same_site, "left")
    cleaned = F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if dropped_col:
        columns.append(F.when(F.col("__lines").isNull() | F.col(text_col).isNull(), 0)
                       .otherwise(F.size(lines) - F.size(kept)).alias(dropped_col))
    return joined.select(*columns)
