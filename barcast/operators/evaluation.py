"""Evaluation of long forecast tables: points, error metrics, ensembles, intervals.

A forecast table is long: (symbol, model, origin, h, y_pred[, draw]). Every
metric is a grouped aggregate with map-side partial aggregation, so a hot
symbol or model costs partial sums, never one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import nan_to_null
from barcast.operators.features import label_col

MAPE_EPS = 1e-8
R2_EPS = 1e-8
SAMPLED_MODEL = "mc_dropout"


def error_aggs(true: str = "y_true", pred: str = "y_pred") -> list[Column]:
    """n, rmse, mae and mape (in percent) pooled over the group's points."""
    e = F.col(true) - F.col(pred)
    return [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(100.0) * F.avg(F.abs(e) / (F.abs(F.col(true)) + F.lit(MAPE_EPS)))).alias("mape"),
    ]


def point_forecasts(forecasts: DataFrame, models: list[str] | None = None,
                    exclude: list[str] | None = None, keep_empty: bool = False) -> DataFrame:
    """One forecast per (symbol, model, origin, h): mean of its distinct non-NULL values.

    Exact repeats and sampled draws collapse here. The rows are shuffled once
    by the point key, which serves both the de-duplication of values and
    their mean (repeats are rare, so de-duplicating before the shuffle would
    save little and cost a second shuffle).
    """
    df = forecasts.select("symbol", "model", "origin", "h", nan_to_null("y_pred").alias("y_pred"))
    if models is not None:
        df = df.where(F.col("model").isin(list(models)))
    if exclude:
        df = df.where(~F.col("model").isin(list(exclude)))
    if not keep_empty:
        df = df.where(F.col("y_pred").isNotNull())
    distinct = df.repartition("symbol", "model", "origin", "h").distinct()
    return distinct.groupBy("symbol", "model", "origin", "h").agg(F.avg("y_pred").alias("y_pred"))


def attach_actuals(points: DataFrame, clean: DataFrame, how: str = "inner") -> DataFrame:
    """Add target_date and y_true: the clean bar h positions after the origin bar.

    Two equi-joins against the clean series: (symbol, origin) -> position,
    then (symbol, position + h) -> close. ``how="left"`` keeps points whose
    actual is unknown (NULL target).
    """
    origin_pos = clean.select("symbol", F.col("date").alias("origin"), F.col("i").alias("_i0"))
    target = clean.select("symbol", F.col("i").alias("_ti"), F.col("date").alias("target_date"),
                          F.col("close").alias("y_true"))
    with_pos = points.join(origin_pos, ["symbol", "origin"], how)
    with_pos = with_pos.withColumn("_ti", F.col("_i0") + F.col("h"))
    return with_pos.join(target, ["symbol", "_ti"], how).drop("_i0", "_ti")


def scored_points(forecasts: DataFrame, clean: DataFrame, **kw) -> DataFrame:
    """Forecast points that have an actual: symbol, model, origin, h, y_pred, y_true."""
    return attach_actuals(point_forecasts(forecasts, **kw), clean)


def forecast_metrics(points: DataFrame, keys=("symbol", "model")) -> DataFrame:
    return points.groupBy(*keys).agg(*error_aggs())


def metrics_by_horizon(points: DataFrame, keys=("symbol", "model")) -> DataFrame:
    return points.groupBy(*keys, "h").agg(*error_aggs()[:3])


def r2_aggs(true: str = "y_true", pred: str = "y_pred") -> list[Column]:
    """1 - SSres / (SStot + eps) around the group's pooled mean of y_true."""
    e = F.col(true) - F.col(pred)
    ss_res = F.sum(e * e)
    ss_tot = F.var_pop(true) * F.count(F.lit(1))
    return [(F.lit(1.0) - ss_res / (ss_tot + F.lit(R2_EPS))).alias("r2")]


def r2_score(points: DataFrame, keys=("symbol", "model")) -> DataFrame:
    return points.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"), *r2_aggs())


def ensemble_combine(member_points: DataFrame) -> DataFrame:
    """Unweighted mean and population spread of member forecasts per origin and step."""
    return member_points.groupBy("symbol", "origin", "h").agg(
        F.count(F.lit(1)).cast("int").alias("n_members"),
        F.avg("y_pred").alias("y_mean"),
        F.stddev_pop("y_pred").alias("y_std"))


def ensemble_metrics(scored_ensemble: DataFrame, keys=("symbol",)) -> DataFrame:
    return scored_ensemble.groupBy(*keys).agg(
        *error_aggs(pred="y_mean"), *r2_aggs(pred="y_mean"),
        F.avg("y_std").alias("mean_pred_std"))


def horizon_profile(scored_ensemble: DataFrame) -> DataFrame:
    return scored_ensemble.groupBy("symbol", "h").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("y_true").alias("mean_true"),
        F.avg("y_mean").alias("mean_pred"),
        F.avg("y_std").alias("mean_std"),
    ).withColumn("band_low", F.col("mean_pred") - F.col("mean_std")) \
     .withColumn("band_high", F.col("mean_pred") + F.col("mean_std"))


def distinct_draws(forecasts: DataFrame, model: str = SAMPLED_MODEL) -> DataFrame:
    """Draw rows of the sampled model, exact repeats once, NULL values dropped."""
    rows = forecasts.where(F.col("model") == model).select(
        "run_id", "symbol", "model", "draw", "origin", "h", nan_to_null("y_pred").alias("y_pred"))
    kept = rows.where(F.col("y_pred").isNotNull())
    # one shuffle by the interval key serves the de-duplication and the percentiles
    return kept.repartition("symbol", "origin", "h").dropDuplicates()


def prediction_intervals(draws: DataFrame, q_low: float = 5.0, q_high: float = 95.0,
                         exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Mean and percentile bounds of draws per (symbol, origin, h).

    ``exact=True`` interpolates linearly between order statistics (buffers the
    group's draws, which number T per group); ``exact=False`` uses a
    mergeable quantile sketch with rank error about 1/accuracy of the group.
    """
    pcts = F.array(F.lit(q_low / 100.0), F.lit(q_high / 100.0))
    if exact:
        q = F.percentile("y_pred", pcts)
    else:
        q = F.percentile_approx("y_pred", pcts, accuracy)
    return draws.groupBy("symbol", "origin", "h").agg(
        F.count(F.lit(1)).cast("int").alias("n_draws"),
        F.avg("y_pred").alias("mean"),
        q.alias("_q")).select("symbol", "origin", "h", "n_draws", "mean",
                              F.col("_q")[0].alias("low"), F.col("_q")[1].alias("high"))


def leaderboard(metrics: DataFrame, keys=("symbol",), by: str = "rmse",
                name: str = "model") -> DataFrame:
    """Rank per key by ascending metric (NULLs last), ties by name in byte order."""
    w = Window.partitionBy(*keys).orderBy(F.col(by).asc_nulls_last(), F.col(name))
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))


def labelled_signals(signals: DataFrame, clean: DataFrame) -> DataFrame:
    """Signals with the realised direction of the clean bar on their day and pred."""
    sig = signals.select("symbol", "date", "model", nan_to_null("prob_up").alias("prob_up")) \
        .where(F.col("prob_up").isNotNull()) \
        .groupBy("symbol", "date", "model").agg(F.max("prob_up").alias("prob_up"))
    labels = clean.select("symbol", F.to_date("date").alias("date"), label_col().alias("label")) \
        .where(F.col("label").isNotNull())
    return sig.join(labels, ["symbol", "date"]).withColumn(
        "pred", (F.col("prob_up") >= 0.5).cast("int"))


def classification_metrics(labelled: DataFrame, keys=("model",)) -> DataFrame:
    """accuracy, precision, recall, F1 with 0 for an empty denominator."""
    tp = F.count_if((F.col("pred") == 1) & (F.col("label") == 1))
    fp = F.count_if((F.col("pred") == 1) & (F.col("label") == 0))
    fn = F.count_if((F.col("pred") == 0) & (F.col("label") == 1))
    agg = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("pred") == F.col("label")).alias("_ok"),
        tp.alias("_tp"), fp.alias("_fp"), fn.alias("_fn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    precision = ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    out = agg.select(*keys, "n", ratio(F.col("_ok"), F.col("n")).alias("accuracy"),
                     precision.alias("precision"), recall.alias("recall"))
    f1 = ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def confusion_matrix(labelled: DataFrame, keys=("model",)) -> DataFrame:
    """Always four cells per key: counts by actual and predicted class."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    agg = labelled.groupBy(*keys).agg(*[
        F.count_if((F.col("label") == a) & (F.col("pred") == p)).alias(f"_c{a}{p}") for a, p in cells])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.col(f"_c{a}{p}").cast("bigint").alias("count")) for a, p in cells]))
    return agg.select(*keys, stacked.alias("_c")).select(*keys, "_c.*")


def trend_call(prob: Column) -> Column:
    return F.when(prob >= 0.5, F.lit("rise")).otherwise(F.lit("fall"))


def implied_close(close: Column, prob: Column) -> Column:
    return close * (F.lit(1.0) + (prob - F.lit(0.5)) * F.lit(0.02))


def direction_forecast(signals: DataFrame, clean: DataFrame) -> DataFrame:
    """Latest probability per (symbol, model) as a rise/fall call and implied close."""
    sig = signals.select("symbol", "date", "model", nan_to_null("prob_up").alias("prob_up")) \
        .where(F.col("prob_up").isNotNull())
    latest = sig.groupBy("symbol", "model").agg(
        F.max_by(F.struct("date", "prob_up"), "date").alias("_l")).select(
        "symbol", "model", "_l.date", "_l.prob_up")
    closes = clean.select("symbol", F.to_date("date").alias("date"), "close")
    joined = latest.join(closes, ["symbol", "date"], "left")
    return joined.select("symbol", "model", "date", "prob_up", trend_call(F.col("prob_up")).alias("trend"),
                         "close", implied_close(F.col("close"), F.col("prob_up")).alias("next_close_est"))


def interval_coverage(intervals: DataFrame) -> DataFrame:
    """Per symbol and step, the share of known actuals inside, below and above their interval."""
    def share(condition: str):
        return F.avg(F.expr(condition).cast("double"))
    return intervals.where("y_true is not null and low is not null and high is not null").groupBy("symbol", "h").agg(
        F.count(F.lit(1)).alias("n"), share("y_true between low and high").alias("coverage"),
        share("y_true < low").alias("below"), share("y_true > high").alias("above"),
        F.avg(F.col("high") - F.col("low")).alias("mean_width"))
