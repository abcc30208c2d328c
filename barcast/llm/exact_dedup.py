"""Exact de-duplication by merging runs of digests up a tree.

Rows are dealt to runs by a hash of their identifier. Each run holds one entry per digest with the
smallest identifier and the number of rows; level by level, ``fan_in`` runs merge into one, so a text
with millions of copies never meets in one task: every level sees at most one entry per run and digest.
Merging is a hash aggregate at each level, which spares the runs a sort. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import SPACE, settle, text_or_empty


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                runs: int = 256, fan_in: int = 16) -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after each run of ASCII white space becomes one space; null counts as
    empty. Of equal texts the smallest identifier stays. Entries merge only if SHA-256, byte length and a
    second 64-bit hash all agree, so a digest collision cannot join different texts. Repeated rows with
    one identifier count as copies of each other and are all marked with it as ``keep_id``. Other columns
    are ignored; an empty table gives an empty result.
    """
    normal = F.regexp_replace(text_or_empty(text_col), f"[{SPACE}]+", " ")
    rows = settle(docs.select(F.col(id_col).alias("id"), normal.alias("normal")).select(
        "id", F.unhex(F.sha2("normal", 256)).alias("digest"),
        F.octet_length("normal").alias("length"), F.xxhash64("normal").alias("check")))
    identity = ["digest", "length", "check"]

    level = rows.select(F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run"), *identity,
                        F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    while True:
        level = (level.groupBy("run", *identity)
                 .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in) if runs > 1 else F.lit(0).cast("long"))

    # texts that occur once need no partner, so only true groups travel to the join
    groups = level.where("group_size > 1").drop("run")
    return (rows.join(groups, identity, "left")
            .select(F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
