"""Next-day direction: a classifier pooled across symbols, stored and reused.

Features (close, ret1, sma5, sma10, sentiment) are min-max scaled per symbol
with bounds from that symbol's train rows only; one MLlib classifier, a
logistic regression or a network with hidden layers, is fitted on all
symbols' train rows. Both train on the executors with summed gradients, so
the training set never passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.models import pooled_network
from barcast.operators import evaluation as EV
from barcast.operators import features as FT
from barcast.operators import scaling as SC
from barcast.operators import splits as SP
from barcast.plans.common import clean, out_dir
from barcast.plans.text_jobs import daily_scores
from barcast.sources.store import path_exists

FEATURES = ["close", "ret1", "sma5", "sma10", "sentiment_score"]
MIN_BARS = 10


def _numbered(features: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return features.withColumn("i", F.row_number().over(w) - 1).withColumn(
        "n", F.count(F.lit(1)).over(whole))


def _scale(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """Apply per-symbol bounds; a symbol without bounds keeps raw values."""
    joined = df.join(scaler, "symbol", "left")
    for c in FEATURES:
        lo = F.coalesce(F.col(f"{c}_lo"), F.lit(0.0))
        hi = F.coalesce(F.col(f"{c}_hi"), F.lit(1.0))
        joined = joined.withColumn(c, SC.minmax_value(F.col(c), lo, hi))
    return joined.drop(*[f"{c}_{s}" for c in FEATURES for s in ("lo", "hi")])


def scaled_features(features: DataFrame, dest: str, test_size: float) -> DataFrame:
    """Rows with ``split`` and inputs scaled by train bounds; writes ``features`` and ``scaler`` under ``dest``."""
    spark = features.sparkSession
    # the feature table feeds the scaler, every training iteration and the
    # evaluation: write it once and read it back instead of recomputing it
    SP.split_ratio(_numbered(features), test_size=test_size).write.mode("overwrite") \
        .parquet(f"{dest}/features")
    split = spark.read.parquet(f"{dest}/features")
    scaler = SC.fit_minmax(split.where(F.col("split") == "train"), FEATURES)
    scaler.write.mode("overwrite").parquet(f"{dest}/scaler")
    scaler = spark.read.parquet(f"{dest}/scaler")
    return _scale(split, scaler)


def fit_classifier(scaled: DataFrame, inputs: list[str], max_iter: int = 100, hidden: tuple[int, ...] = ()) -> PipelineModel:
    """A logistic regression on the train rows of all symbols, or a network if ``hidden`` names layer sizes."""
    train = scaled.where(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    assembler, columns = VectorAssembler(inputCols=inputs, outputCol="features"), {"featuresCol": "features", "labelCol": "label"}
    if not hidden:
        return Pipeline(stages=[assembler, LogisticRegression(maxIter=max_iter, **columns)]).fit(train)
    # MLlib draws the first weights and holds the trained ones; without iterations it needs just one row for that
    sizes = [len(inputs), *hidden, 2]
    row = scaled.sparkSession.createDataFrame([(0.0,) * (len(inputs) + 1)], ", ".join(f"{c} double" for c in [*inputs, "label"]))
    network = MultilayerPerceptronClassifier(layers=sizes, seed=7, maxIter=0, **columns)
    start = Pipeline(stages=[assembler, network]).fit(row).stages[-1].weights.toArray()
    weights = pooled_network.train(train, inputs, "label", sizes, start, max_iter)
    return Pipeline(stages=[assembler, network.setInitialWeights(Vectors.dense(weights))]).fit(row)


def predict_test(model: PipelineModel, scaled: DataFrame) -> DataFrame:
    test = model.transform(scaled.where(F.col("split") == "test"))
    preds = test.select("symbol", "date", F.col("label").cast("int").alias("label"),
                        vector_to_array("probability")[1].alias("prob_up"))
    return preds.withColumn("pred", (F.col("prob_up") >= 0.5).cast("int"))


def train_direction_classifier(features: DataFrame, dest: str, test_size: float = 0.2,
                               max_iter: int = 100, hidden: tuple[int, ...] = ()) -> DataFrame:
    """Fit, evaluate and store the classifier; return test predictions.

    Writes ``model`` (MLlib pipeline), ``scaler``, ``predictions`` and
    ``confusion_matrix`` under ``dest``.
    """
    spark = features.sparkSession
    scaled = scaled_features(features, dest, test_size)
    model = fit_classifier(scaled, FEATURES, max_iter, hidden)
    model.write().overwrite().save(f"{dest}/model")
    preds = predict_test(model, scaled)
    preds.write.mode("overwrite").parquet(f"{dest}/predictions")
    preds = spark.read.parquet(f"{dest}/predictions")
    EV.confusion_matrix(preds.withColumn("model", F.lit("direction")), keys=("model",)) \
        .write.mode("overwrite").parquet(f"{dest}/confusion_matrix")
    return preds


def direction_location(spark: SparkSession, tables_dir: str) -> str:
    return out_dir(spark, tables_dir, "direction_classifier")


def direction_classifier(spark: SparkSession, tables_dir: str, hidden: tuple[int, ...] = ()) -> DataFrame:
    """Train on each symbol's older 80%, evaluate on its newest 20%, pooled; ``hidden`` layer sizes make it a network."""
    feats = FT.direction_features(clean(spark, tables_dir), daily_scores(spark, tables_dir))
    preds = train_direction_classifier(feats, direction_location(spark, tables_dir), hidden=hidden)
    metrics = EV.classification_metrics(preds, keys=())
    return metrics.select(F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1")


def ablate_direction(features: DataFrame, dest: str, test_size: float = 0.2) -> DataFrame:
    """Test accuracy of the classifier with all inputs and without each one in turn."""
    scaled = scaled_features(features, dest, test_size)
    runs = None
    for left_out in ["none", *FEATURES]:
        model = fit_classifier(scaled, [c for c in FEATURES if c != left_out])
        preds = predict_test(model, scaled).select(F.lit(left_out).alias("left_out"), "label", "pred")
        runs = preds if runs is None else runs.union(preds)
    share_up = F.avg("label")
    shares = runs.groupBy("left_out").agg(F.greatest(share_up, 1 - share_up).alias("majority_share"))
    scores = EV.classification_metrics(runs, keys=("left_out",)).join(shares, "left_out")
    whole = F.max(F.when(F.col("left_out") == "none", F.col("accuracy"))).over(Window.partitionBy(F.lit(0)))
    return scores.select("left_out", F.col("n").alias("n_test"), "majority_share", "accuracy", "f1",
                         (whole - F.col("accuracy")).alias("accuracy_loss"))


def direction_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each input, sentiment above all, adds to next-day direction forecasts."""
    feats = FT.direction_features(clean(spark, tables_dir), daily_scores(spark, tables_dir))
    return ablate_direction(feats, out_dir(spark, tables_dir, "direction_ablation"))


def bar_features(cl: DataFrame, scores: DataFrame) -> DataFrame:
    """The classifier's inputs for every clean bar, the newest one included; a day without a score counts as 0."""
    feats = cl.select("symbol", "date", "i", "n", "close", FT.ret1_col().alias("ret1"),
                      FT.sma_col(5).alias("sma5"), FT.sma_col(10).alias("sma10"))
    return FT.join_sentiment(feats, scores)


def call_next_day(cl: DataFrame, scores: DataFrame, model: PipelineModel, scaler: DataFrame) -> DataFrame:
    """Rise or fall after each symbol's newest clean bar, for symbols with ten bars or more.

    A symbol that the stored ``scaler`` doesn't know, since it was listed after training, is scaled by the
    bounds of its own bars.
    """
    feats = bar_features(cl.where(F.col("n") >= MIN_BARS), scores).fillna({"ret1": 0.0})
    bounds = scaler.unionByName(SC.fit_minmax(feats.join(scaler, "symbol", "left_anti"), FEATURES))
    last = feats.where(F.col("i") == F.col("n") - 1)
    scored = model.transform(_scale(last.withColumn("_close", F.col("close")), bounds))
    up = vector_to_array("probability")[1].alias("prob_up")
    return scored.select("symbol", "date", F.col("_close").alias("close"), up).select(
        "*", EV.trend_call(F.col("prob_up")).alias("trend"), EV.implied_close(F.col("close"), F.col("prob_up")).alias("next_close_est"))


def next_day_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each symbol's newest clean bar with the stored classifier."""
    dest = direction_location(spark, tables_dir)
    if not path_exists(spark, f"{dest}/model/metadata"):
        direction_classifier(spark, tables_dir).count()
    return call_next_day(clean(spark, tables_dir), daily_scores(spark, tables_dir), PipelineModel.load(f"{dest}/model"),
                         spark.read.parquet(f"{dest}/scaler"))
