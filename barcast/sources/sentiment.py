"""External daily sentiment scores: validation, quarantine and daily reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.columns import nan_to_null

SCORE_RANGE = (-1.0, 1.0)


def checked_scores(sentiment: DataFrame) -> DataFrame:
    """Distinct rows (NaN as NULL) with a reject ``reason`` (NULL when accepted)."""
    # one shuffle by (symbol, date) serves the de-duplication and the daily mean
    rows = sentiment.select("symbol", "date", nan_to_null("sentiment_score").alias("sentiment_score"),
                            "source", "scored_at").repartition("symbol", "date").dropDuplicates()
    s = F.col("sentiment_score")
    reason = (F.when(s.isNull(), F.lit("null_score"))
              .when((s < SCORE_RANGE[0]) | (s > SCORE_RANGE[1]), F.lit("out_of_range")))
    return rows.withColumn("reason", reason)


def daily_scores(checked: DataFrame) -> DataFrame:
    """Mean accepted score per (symbol, date); a NULL symbol is the market-wide key."""
    return checked.where(F.col("reason").isNull()).groupBy("symbol", "date").agg(
        F.avg("sentiment_score").alias("sentiment_score"),
        F.count(F.lit(1)).cast("bigint").alias("n_scores"))


def load_sentiment_scores(sentiment: DataFrame) -> DataFrame:
    return daily_scores(checked_scores(sentiment))
