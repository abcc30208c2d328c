"""Lexicon sentiment scoring of news text and its daily roll-up.

Tokens are exploded next to their item and matched with an equi-join on the
lexicon; the lexicon side is small, so the planner broadcasts it when its
measured size allows and shuffles otherwise. After de-duplication the items
are hash-partitioned by ``news_id``, and the per-item aggregate reuses that
partitioning, so scoring costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Token separator: every character that is not a Unicode letter or digit.
TOKEN_SPLIT_REGEX = r"[^\p{L}\p{N}]+"
SCORE_CHARS = 512


def distinct_items(headlines: DataFrame) -> DataFrame:
    """One row per news_id; repeated deliveries are copies, so any row will do."""
    return headlines.groupBy("news_id").agg(
        F.min(F.struct("feed_ts", "symbol", "published_at", "text")).alias("_r")
    ).select("news_id", "_r.symbol", "_r.published_at", "_r.text")


def score_items(items: DataFrame, lexicon: DataFrame, max_chars: int = SCORE_CHARS) -> DataFrame:
    """Per item: ``matched`` tokens found in the lexicon and their mean polarity.

    Only the first ``max_chars`` code points count. Items without a match (or
    without text) score 0.
    """
    head = F.lower(F.substring(F.coalesce(F.col("text"), F.lit("")), 1, max_chars))
    has_text = F.coalesce(F.length("text") > 0, F.lit(False))
    tokens = items.select("news_id", "symbol", "published_at", has_text.alias("has_text"),
                          F.explode_outer(F.split(head, TOKEN_SPLIT_REGEX)).alias("term"))
    lex = lexicon.select("term", F.col("polarity").cast("double").alias("polarity"))
    matched = tokens.join(lex, "term", "left")
    agg = matched.groupBy("news_id", "symbol", "published_at", "has_text").agg(
        F.count("polarity").cast("int").alias("matched"),
        F.avg("polarity").alias("_avg"))
    return agg.select("news_id", "symbol", "published_at", "has_text",
                      F.coalesce("_avg", F.lit(0.0)).alias("score"), "matched")


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Mean item score per (symbol, calendar day of publication); NULL symbol is the market.

    Items with NULL or empty text are left out.
    """
    kept = scored.where(F.col("has_text"))
    return kept.groupBy("symbol", F.to_date("published_at").alias("date")).agg(
        F.avg("score").alias("sentiment_score"),
        F.count(F.lit(1)).cast("bigint").alias("n_items"))
