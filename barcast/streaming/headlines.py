"""Streaming news sentiment: score items as they arrive, keep daily scores current.

Repeated deliveries are dropped by ``news_id`` in the stream's state store,
so they never reach the scorer, across batches and restarts. Each batch's
new items are scored with the same batch scorer as ``score_text`` and reduced
to partial (sum, count) per (symbol, day of publication); late items simply
add to their publication day. Partials are added to the stored daily table
exactly once: every stored row remembers the last batch applied to it, and a
replayed batch is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import text as TX
from barcast.plans.common import out_dir
from barcast.session import read_table
from barcast.sources.store import KeyedStore
from barcast.streaming.common import file_stream, run_available, table_source

HEADLINES_SCHEMA = ("news_id bigint, published_at timestamp_ntz, feed_ts timestamp_ntz, "
                    "symbol string, source string, text string")
DAILY_STORE_SCHEMA = "symbol string, date date, score_sum double, n_items bigint, last_batch bigint"


def _additive(batch_id: int):
    def combine(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if stored is None:
            return incoming
        s = stored.alias("s")
        i = incoming.alias("i")
        cond = F.col("s.symbol").eqNullSafe(F.col("i.symbol")) & (F.col("s.date") == F.col("i.date"))
        j = s.join(i, cond, "full_outer")
        applied = F.col("s.last_batch").isNotNull() & (F.col("s.last_batch") >= F.lit(batch_id))
        only_stored = F.col("i.date").isNull()
        only_new = F.col("s.date").isNull()

        def pick(c):
            return (F.when(only_stored | applied, F.col(f"s.{c}"))
                    .when(only_new, F.col(f"i.{c}"))
                    .otherwise(F.col(f"s.{c}") + F.col(f"i.{c}")))

        return j.select(
            F.coalesce(F.col("s.symbol"), F.col("i.symbol")).alias("symbol"),
            F.coalesce(F.col("s.date"), F.col("i.date")).alias("date"),
            pick("score_sum").alias("score_sum"), pick("n_items").alias("n_items"),
            F.when(only_stored | applied, F.col("s.last_batch")).otherwise(F.lit(batch_id))
            .cast("bigint").alias("last_batch"))
    return combine


def stream_headline_sentiment_to(spark: SparkSession, folder: str, lexicon: DataFrame, dest: str,
                                 glob: str | None = None, max_files_per_trigger: int | None = None,
                                 once: bool = True):
    store = KeyedStore(spark, f"{dest}/daily", keys=["symbol", "date"], order=["last_batch"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        scored = TX.score_items(batch.select("news_id", "symbol", "published_at", "text"), lexicon)
        partial = scored.where(F.col("has_text")).groupBy(
            "symbol", F.to_date("published_at").alias("date")).agg(
            F.sum("score").alias("score_sum"), F.count(F.lit(1)).cast("bigint").alias("n_items"))
        partial = partial.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
        store.merge(partial, merge_id=f"batch-{batch_id}", combine=_additive(batch_id))

    items = file_stream(spark, folder, HEADLINES_SCHEMA, glob, max_files_per_trigger) \
        .dropDuplicates(["news_id"])
    handle = run_available(items, apply, f"{dest}/_checkpoint", once=once)
    if not once:
        return handle
    daily = store.read_or_empty(DAILY_STORE_SCHEMA)
    return daily.select("symbol", "date", (F.col("score_sum") / F.col("n_items")).alias("sentiment_score"),
                        "n_items")


def stream_headline_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, glob = table_source(spark, tables_dir, "headlines")
    return stream_headline_sentiment_to(spark, folder, read_table(spark, tables_dir, "lexicon"),
                                        out_dir(spark, tables_dir, "stream_headline_sentiment"), glob)
