"""Hand-worked cases for forecast evaluation, direction scoring, text, configs and logs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from barcast.operators import evaluation as EV
from barcast.operators import features as FT
from barcast.operators import text as TX
from barcast.operators.training_logs import loss_curves
from barcast.sources import sentiment as SE
from helpers import clean_of, day

POINTS = "symbol string, model string, origin timestamp_ntz, h int, y_true double, y_pred double"


def test_error_metrics_and_r2(spark):
    pts = spark.createDataFrame([("A", "m", day(0), 1, 15.0, 11.0), ("A", "m", day(0), 2, 14.0, 11.0)], POINTS)
    m = EV.forecast_metrics(pts).collect()[0]
    assert (m.n, m.rmse, m.mae, m.mape) == (2, pytest.approx(3.5355339), 3.5, pytest.approx(24.047619))
    assert EV.r2_score(pts).collect()[0].r2 == pytest.approx(-49.0, rel=1e-6)


def test_point_forecasts_average_distinct_values(spark):
    rows = [("r", "A", "mc_dropout", d, day(0), 1, v) for d, v in [(1, 1.0), (2, 3.0), (2, 3.0), (3, None)]]
    df = spark.createDataFrame(rows, "run_id string, symbol string, model string, draw int, "
                                     "origin timestamp_ntz, h int, y_pred double")
    assert EV.point_forecasts(df).collect()[0].y_pred == 2.0


def test_actuals_by_position(spark):
    clean = clean_of(spark, {"A": [10.0, 12.0, 11.0]})
    pts = spark.createDataFrame([("A", "m", day(0), 2, 9.0), ("A", "m", day(1), 2, 9.0)],
                                "symbol string, model string, origin timestamp_ntz, h int, y_pred double")
    inner = EV.attach_actuals(pts, clean).collect()
    assert [(r.origin, r.y_true, r.target_date) for r in inner] == [(day(0), 11.0, day(2))]
    assert EV.attach_actuals(pts, clean, how="left").count() == 2


def test_ensemble_combine_and_intervals(spark):
    members = spark.createDataFrame([("A", "a", day(0), 1, 1.0), ("A", "b", day(0), 1, 3.0)],
                                    "symbol string, model string, origin timestamp_ntz, h int, y_pred double")
    e = EV.ensemble_combine(members).collect()[0]
    assert (e.n_members, e.y_mean, e.y_std) == (2, 2.0, 1.0)
    draws = spark.createDataFrame([("A", day(0), 1, v) for v in [1.0, 2.0, 3.0, 10.0]],
                                  "symbol string, origin timestamp_ntz, h int, y_pred double")
    iv = EV.prediction_intervals(draws).collect()[0]
    assert (iv.n_draws, iv.mean, iv.low, iv.high) == (4, 4.0, pytest.approx(1.15), pytest.approx(8.95))
    approx = EV.prediction_intervals(draws, exact=False).collect()[0]
    assert approx.low in (1.0, 2.0) and approx.high in (3.0, 10.0)


def test_classification_and_confusion(spark):
    lab = spark.createDataFrame([("m", 1, 0.5), ("m", 0, 0.6), ("m", 1, 0.2), ("m", 0, 0.1)],
                                "model string, label int, prob_up double") \
        .withColumn("pred", (F.col("prob_up") >= 0.5).cast("int"))
    c = EV.classification_metrics(lab).collect()[0]
    assert (c.n, c.accuracy, c.precision, c.recall, c.f1) == (4, 0.5, 0.5, 0.5, 0.5)
    cells = EV.confusion_matrix(lab).collect()
    assert len(cells) == 4 and all(r["count"] == 1 for r in cells)
    empty = lab.where("label = 0 AND pred = 0")
    assert EV.classification_metrics(empty).collect()[0].precision == 0.0


def test_direction_forecast(spark):
    clean = clean_of(spark, {"A": [190.0, 200.0]})
    sig = spark.createDataFrame([("A", dt.date(2024, 1, 2), "m", 0.75), ("A", dt.date(2024, 1, 1), "m", 0.1)],
                                "symbol string, date date, model string, prob_up double")
    r = EV.direction_forecast(sig, clean).collect()[0]
    assert (r.trend, r.close, r.next_close_est) == ("rise", 200.0, pytest.approx(201.0))


def test_leaderboard_ties_by_name(spark):
    m = spark.createDataFrame([("A", "b", 1.0), ("A", "a", 1.0), ("A", "c", None), ("A", "d", 0.5)],
                              "symbol string, model string, rmse double")
    got = {r.model: r["rank"] for r in EV.leaderboard(m).collect()}
    assert got == {"d": 1, "a": 2, "b": 3, "c": 4}


def test_join_sentiment_averages_first(spark):
    clean = clean_of(spark, {"A": [1.0, 2.0]})
    # made-up scores for the test: two sources on day 1, none on day 2, one out of range
    raw = spark.createDataFrame([("A", dt.date(2024, 1, 1), 0.2, "s1", day(0)),
                                 ("A", dt.date(2024, 1, 1), 0.4, "s2", day(0)),
                                 ("A", dt.date(2024, 1, 1), 37.0, "s3", day(0)),
                                 ("A", dt.date(2024, 1, 1), 0.4, "s2", day(0))],
                                "symbol string, date date, sentiment_score double, source string, scored_at timestamp_ntz")
    daily = SE.load_sentiment_scores(raw)
    out = FT.join_sentiment(clean, daily).orderBy("date").collect()
    assert [r.sentiment_score for r in out] == [pytest.approx(0.3), 0.0]
    rejected = SE.checked_scores(raw).where("reason IS NOT NULL").collect()
    assert [r.reason for r in rejected] == ["out_of_range"]


def test_text_scores(spark):
    lex = spark.createDataFrame([("good", 1.0), ("bad", -1.0), ("flat", 0.0)], "term string, polarity double")
    # made-up headlines for the test
    long_text = "x " * 255 + "good"  # "good" starts at character 511 and is cut to "g"
    items = spark.createDataFrame([
        (1, "A", day(0), "GOOD news, bad-news; good!"),
        (2, "A", day(0), "flat"),
        (3, None, day(0), ""),
        (4, "A", day(0), None),
        (5, "A", day(0), long_text),
        (5, "A", day(0), long_text),
    ], "news_id long, symbol string, published_at timestamp_ntz, text string")
    scored = {r.news_id: (r.score, r.matched) for r in
              TX.score_items(TX.distinct_items(items.withColumn("feed_ts", F.col("published_at"))), lex).collect()}
    assert scored[1] == (pytest.approx(1 / 3), 3)
    assert scored[2] == (0.0, 1) and scored[3] == (0.0, 0) and scored[4] == (0.0, 0)
    assert scored[5] == (0.0, 0)


def test_loss_curves(spark):
    rows = []
    vals = [5.0, 4.0, 3.0] + [3.0] * 12
    for e, v in enumerate(vals, start=1):
        rows.append(("r1", "A", "{}", None, e, float("nan") if e > 13 else 1.0, v, day(e)))
    rows.append(("r1", "A", "{}", None, 2, 1.0, 9.0, day(0)))  # older relog of epoch 2 loses
    rows += [("r2", "A", "{}", None, e, 1.0, None, day(e)) for e in range(1, 4)]
    df = spark.createDataFrame(rows, "run_id string, symbol string, config string, fold int, epoch int, "
                                     "loss double, val_loss double, logged_at timestamp_ntz")
    out = {(r.run_id, r.epoch): r for r in loss_curves(df).collect()}
    assert out[("r1", 2)].val_loss == 4.0 and out[("r1", 15)].loss is None
    assert out[("r1", 1)].best_epoch == 3 and out[("r1", 1)].stop_epoch == 13
    assert out[("r2", 1)].best_epoch is None and out[("r2", 1)].stop_epoch is None
    assert out[("r1", 5)].best_val == 3.0
