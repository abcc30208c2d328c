"""Jobs over news and sentiment: item scores, daily scores, sentiment joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import features as FT
from barcast.operators import text as TX
from barcast.plans.common import clean, out_dir
from barcast.session import read_table
from barcast.sources import sentiment as SE

DAILY_SCHEMA = "symbol string, date date, sentiment_score double, n_scores bigint"
NEWS_DAILY_SCHEMA = "symbol string, date date, sentiment_score double, n_items bigint"


def scored_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = TX.distinct_items(read_table(spark, tables_dir, "headlines"))
    return TX.score_items(items, read_table(spark, tables_dir, "lexicon"))


def score_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_items(spark, tables_dir).select("news_id", "symbol", "published_at", "score", "matched")


def write_headline_sentiment(daily: DataFrame, dest: str) -> None:
    """Store daily news sentiment with the schema of the sentiment input."""
    daily.withColumns({"source": F.lit("headlines"), "scored_at": F.current_timestamp().cast("timestamp_ntz")}) \
        .write.mode("overwrite").parquet(dest)


def score_headlines_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily news sentiment per symbol, written to the store and read back."""
    dest = f"{out_dir(spark, tables_dir, 'headline_sentiment')}/daily"
    write_headline_sentiment(TX.daily_sentiment(scored_items(spark, tables_dir)), dest)
    return spark.read.schema(NEWS_DAILY_SCHEMA).parquet(dest)


def write_sentiment_scores(checked: DataFrame, dest: str) -> None:
    """Quarantine rejected rows with their reason, then write the daily table."""
    checked.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{dest}/quarantine")
    SE.daily_scores(checked).write.mode("overwrite").parquet(f"{dest}/daily")


def load_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    dest = out_dir(spark, tables_dir, "sentiment_scores")
    write_sentiment_scores(SE.checked_scores(read_table(spark, tables_dir, "sentiment")), dest)
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{dest}/daily")


def daily_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol daily scores computed on the fly (no store)."""
    return SE.load_sentiment_scores(read_table(spark, tables_dir, "sentiment"))


def join_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = FT.join_sentiment(clean(spark, tables_dir), daily_scores(spark, tables_dir))
    return joined.select("symbol", "date", "close", "sentiment_score")


def direction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.direction_features(clean(spark, tables_dir), daily_scores(spark, tables_dir))
