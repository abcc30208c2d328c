"""Jobs that relate news to prices and to external sentiment scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.operators.adjust import adjust_bars
from barcast.operators.text import SCORE_CHARS, TOKEN_SPLIT_REGEX, distinct_items
from barcast.plans.common import current, out_dir
from barcast.plans.text_jobs import daily_scores, scored_items, write_headline_sentiment
from barcast.session import read_table

STEPS = 5
CUTOFF = "2023-08-01"
#: Hashed words of the learned scorer.
WORDS = 1 << 16

#: Called once per task, gives a function from texts to scores between -1 and 1.
ScorerFactory = Callable[[], Callable[[list[str]], list[float]]]


# ---------------------------------------------------------------- prices after news

def item_returns(items: DataFrame, adjusted: DataFrame, steps: int = STEPS) -> DataFrame:
    """Each toned item with its starting bar and the returns that followed: ``news_id, symbol, tone, start, returns, usual``.

    ``items`` has scores, ``adjusted`` adjusted bars. An item starts at its symbol's last bar on or before the
    day of publication. ``returns`` and ``usual``, the symbol's mean over all bars, hold one value per step.
    """
    bars = adjusted.where("close > 0").select("symbol", F.to_date("date").alias("day"), "date", "close")
    order = Window.partitionBy("symbol").orderBy("date")
    later = [(F.lead("close", h).over(order) / F.col("close") - 1).alias(f"r{h}") for h in range(1, steps + 1)]
    moves = bars.select("symbol", "day", "date", *later)
    usual = moves.groupBy("symbol").agg(F.array(*[F.avg(f"r{h}") for h in range(1, steps + 1)]).alias("usual"))
    moves = moves.select("symbol", "day", F.struct("date", F.array(*[f"r{h}" for h in range(1, steps + 1)]).alias("returns")).alias("bar"))

    toned = items.where("symbol is not null and abs(score) > 1e-9").select(
        "news_id", "symbol", F.to_date("published_at").alias("day"), F.when(F.col("score") > 0, "good").otherwise("bad").alias("tone"))
    # days with news find their bar in the calendar of their symbol, and the items follow by an equi-join
    calendar = moves.unionByName(toned.select("symbol", "day").distinct().join(moves, ["symbol", "day"], "left_anti"), allowMissingColumns=True)
    starts = calendar.select("symbol", "day", F.last("bar", ignorenulls=True).over(Window.partitionBy("symbol").orderBy("day")).alias("bar"))
    return (toned.join(starts.where("bar is not null"), ["symbol", "day"]).join(usual, "symbol")
            .select("news_id", "symbol", "tone", F.col("bar.date").alias("start"), "bar.returns", "usual"))


def impact_by_tone(returns: DataFrame) -> DataFrame:
    steps = returns.select("tone", F.posexplode(F.arrays_zip("returns", "usual")).alias("at", "r")).where("r.returns is not null")
    return steps.groupBy("tone", (F.col("at") + 1).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("r.returns").alias("mean_return"), F.avg((F.col("r.returns") > 0).cast("int")).alias("share_up"),
        F.avg("r.usual").alias("usual_return"))


def news_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether prices go on to rise after good news and fall after bad news, one to five bars later.

    Each item's tone, starting bar and returns stay under the job's folder.
    """
    path = f"{out_dir(spark, tables_dir, 'news_impact')}/items"
    item_returns(scored_items(spark, tables_dir), adjust_bars(current(spark, tables_dir))).write.mode("overwrite").parquet(path)
    return impact_by_tone(spark.read.parquet(path))


# ---------------------------------------------------------------- learned text scores

def with_words(items: DataFrame) -> DataFrame:
    """Items with the lower-case words of the first 512 characters of their text."""
    return items.withColumn("words", F.split(F.lower(F.substring("text", 1, SCORE_CHARS)), TOKEN_SPLIT_REGEX))


def learn_scorer(labelled: DataFrame, penalty: float = 0.01) -> PipelineModel:
    """Word weights that explain ``label`` by the ``words`` of an item, fitted on the executors."""
    return Pipeline(stages=[HashingTF(inputCol="words", outputCol="features", numFeatures=WORDS, binary=True),
                            LinearRegression(regParam=penalty, solver="l-bfgs", maxIter=50, standardization=False)]).fit(labelled)


def plug_in_scores(items: DataFrame, scorer: ScorerFactory) -> DataFrame:
    """``items`` with the ``score`` of a given scorer, which is loaded once per task. Its errors end the job."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = scorer()
        for batch in batches:
            yield batch.assign(score=[float(v) for v in score([t[:SCORE_CHARS] for t in batch["text"]])])
    return items.mapInPandas(run, items.withColumn("score", F.lit(0.0)).schema)


def daily_news_scores(headlines: DataFrame, external: DataFrame, dest: str, cutoff: str = CUTOFF, scorer: ScorerFactory | None = None) -> DataFrame:
    """Learn a text scorer and score all news days; see ``learn_headline_sentiment``."""
    spark = headlines.sparkSession
    items = distinct_items(headlines).where("text <> ''").select("symbol", F.to_date("published_at").alias("date"), "text")
    known = external.select(F.col("symbol").alias("_symbol"), F.col("date").alias("_date"), F.col("sentiment_score").alias("external_score"))
    split = F.when(F.col("external_score").isNull(), "new").when(F.col("date") <= F.lit(cutoff).cast("date"), "train").otherwise("test")
    same_day = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("date") == F.col("_date"))
    items.join(known, same_day, "left").drop("_symbol", "_date").withColumn("split", split).write.mode("overwrite").parquet(f"{dest}/items")
    items = spark.read.parquet(f"{dest}/items")
    train = items.where("split = 'train'")
    if scorer:
        scored = plug_in_scores(items, scorer)
    elif train.isEmpty():
        scored = items.withColumn("score", F.lit(None).cast("double"))
    else:
        model = learn_scorer(with_words(train).withColumnRenamed("external_score", "label"))
        model.write().overwrite().save(f"{dest}/scorer")
        scored = model.transform(with_words(items)).withColumn("score", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("prediction"))))
    daily = scored.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("n_items"), F.first("external_score").alias("external_score"),
                                                 F.first("split").alias("split"), F.avg("score").alias("score"))
    daily.write.mode("overwrite").parquet(f"{dest}/days")
    daily = spark.read.parquet(f"{dest}/days")
    write_headline_sentiment(daily.select("symbol", "date", F.col("score").alias("sentiment_score")), f"{dest}/daily")
    return daily


def learn_headline_sentiment(spark: SparkSession, tables_dir: str, scorer: ScorerFactory | None = None) -> DataFrame:
    """Learn a text scorer from news on days with external sentiment scores, and score every news day with it.

    Only days up to the cutoff teach. The scorer, and the daily scores with the columns of the sentiment table,
    stay under the job's folder. A given ``scorer`` takes the place of the learned one.
    """
    return daily_news_scores(read_table(spark, tables_dir, "headlines"), daily_scores(spark, tables_dir),
                             out_dir(spark, tables_dir, "learn_headline_sentiment"), scorer=scorer)
