"""What each input contributes to a next-day direction call."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.models.jobs import spread
from barcast.models.shapley import exact_shapley
from barcast.operators import features as FT
from barcast.plans.common import clean, out_dir
from barcast.plans.direction import FEATURES, bar_features, fit_classifier, scaled_features
from barcast.plans.text_jobs import daily_scores

HIDDEN = (64, 32)


def network_probability(weights: np.ndarray, sizes: list[int], X: np.ndarray) -> np.ndarray:
    """Probability of the second class from the flat weights of an MLlib network: sigmoid layers, then softmax."""
    out, at = X, 0
    for k, (rows, columns) in enumerate(zip(sizes, sizes[1:])):
        matrix = weights[at:at + rows * columns].reshape(rows, columns)
        at += rows * columns
        z = out @ matrix + weights[at:at + columns]
        at += columns
        out = 1 / (1 + np.exp(-z)) if k < len(sizes) - 2 else z
    return 1 / (1 + np.exp(out[:, 0] - out[:, 1]))


def explain_calls(labelled: DataFrame, latest: DataFrame, dest: str, hidden: tuple[int, ...] = HIDDEN) -> DataFrame:
    """Train a network on ``labelled`` feature rows and explain its call on each row of ``latest``; see ``explain_direction``."""
    spark = labelled.sparkSession
    scaled = scaled_features(labelled, dest, 0.2)
    model = fit_classifier(scaled, FEATURES, hidden=hidden)
    model.write().overwrite().save(f"{dest}/model")
    weights, sizes = model.stages[-1].weights.toArray(), [len(FEATURES), *hidden, 2]

    # raw train rows and bounds: the newest row is scaled in the task like them
    train = spark.read.parquet(f"{dest}/features").where("split = 'train'").groupBy("symbol").agg(
        *[F.collect_list(F.struct(*FEATURES)).alias("rows")])
    data = latest.dropna(subset=FEATURES).select("symbol", "date", F.array(*FEATURES).alias("x")).join(train, "symbol")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                background = np.array([[r[c] for c in FEATURES] for r in row.rows], float)
                lo, width = background.min(axis=0), np.ptp(background, axis=0)
                width[width == 0] = 1.0
                x = np.asarray(row.x, float)

                def predict(rows: np.ndarray) -> np.ndarray:
                    return network_probability(weights, sizes, (rows - lo) / width)
                values, base = exact_shapley(predict, x, background)
                yield pd.DataFrame({"symbol": row.symbol, "feature": FEATURES, "date": row.date, "value": x,
                                    "prob_up": predict(x[None])[0], "base": base, "contribution": values})

    explained = spread(data, "symbol").mapInPandas(
        run, "symbol string, feature string, date timestamp_ntz, value double, prob_up double, base double, contribution double")
    explained.write.mode("overwrite").parquet(f"{dest}/contributions")
    explained = spark.read.parquet(f"{dest}/contributions")
    importance = explained.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))  # one row per feature
    importance.withColumn("rank", rank).write.mode("overwrite").parquet(f"{dest}/ranking")
    return explained


def explain_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain each symbol's newest next-day direction call by what every input contributes to its probability.

    The calls come from a network pooled across symbols. Contributions are exact Shapley values over the
    symbol's train rows and sum to ``prob_up - base``. The ranking of inputs stays under the job's folder.
    """
    cl, scores = clean(spark, tables_dir), daily_scores(spark, tables_dir)
    latest = bar_features(cl, scores).where(F.col("i") == F.col("n") - 1)
    return explain_calls(FT.direction_features(cl, scores), latest, out_dir(spark, tables_dir, "explain_direction"))
