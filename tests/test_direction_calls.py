"""Direction calls for new symbols, and what explains a call."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from barcast.plans.direction import FEATURES, call_next_day, predict_test, scaled_features, train_direction_classifier
from barcast.plans.explanations import HIDDEN, explain_calls, network_probability
from helpers import clean_of, day

ROWS = "symbol string, date timestamp_ntz, close double, ret1 double, sma5 double, sma10 double, sentiment_score double, label int"


def labelled_by_sentiment(spark):
    """Labels that follow from the sentiment alone; the 10-bar average never changes."""
    rng, rows = np.random.default_rng(5), []
    for symbol in "AB":
        for k in range(200):
            score = float(rng.uniform(-1, 1))
            rows.append((symbol, day(k), *map(float, rng.normal(size=3)), 1.0, score, int(score > 0)))
    return spark.createDataFrame(rows, ROWS)


def test_contributions_find_the_deciding_input(spark, scratch):
    labelled = labelled_by_sentiment(spark)
    latest = spark.createDataFrame([("A", day(300), 0.1, 0.2, 0.3, 1.0, 0.9), ("B", day(300), 0.1, 0.2, 0.3, 1.0, -0.9), ("B2", day(1), *[1.0] * 5),
                                    ("A", day(301), None, 0.2, 0.3, 1.0, 0.9)], ROWS.rsplit(",", 1)[0])
    got = {}
    for r in explain_calls(labelled, latest, scratch).collect():
        got.setdefault(r.symbol, {})[r.feature] = r
    assert set(got) == {"A", "B"} and all(set(f) == set(FEATURES) for f in got.values())
    for found in got.values():
        r = found["sentiment_score"]
        assert sum(f.contribution for f in found.values()) == pytest.approx(r.prob_up - r.base, abs=1e-9)
        assert found["sma10"].contribution == 0
    assert got["A"]["sentiment_score"].contribution > 0.2 and got["B"]["sentiment_score"].contribution < -0.2
    assert spark.read.parquet(f"{scratch}/ranking").orderBy("rank").first().feature == "sentiment_score"
    # the probabilities are those of the stored network
    model, scaled = PipelineModel.load(f"{scratch}/model"), scaled_features(labelled, f"{scratch}/again", 0.2)
    rows = model.transform(scaled).select(F.array(*FEATURES).alias("x"), vector_to_array("probability")[1].alias("p")).collect()
    own = network_probability(model.stages[-1].weights.toArray(), [5, *HIDDEN, 2], np.array([r.x for r in rows]))
    assert np.allclose(own, [r.p for r in rows])
    assert predict_test(model, scaled).where("pred = label").count() > 70


def test_new_symbols_are_scaled_by_their_own_bars(spark, scratch):
    labelled = labelled_by_sentiment(spark)
    train_direction_classifier(labelled, scratch)
    model, scaler = PipelineModel.load(f"{scratch}/model"), spark.read.parquet(f"{scratch}/scaler")
    scores = spark.createDataFrame([(s, day(29).date(), 0.5) for s in ("NEW", "BIG")], "symbol string, date date, sentiment_score double")
    wave = [10 + float(np.sin(k)) for k in range(30)]
    calls = {r.symbol: r for r in call_next_day(clean_of(spark, {"NEW": wave, "BIG": [1000 * v for v in wave], "FEW": [1.0] * 9}), scores, model, scaler).collect()}
    assert set(calls) == {"NEW", "BIG"}
    # prices a thousand times as high are no reason for another call
    assert calls["NEW"].prob_up == pytest.approx(calls["BIG"].prob_up)
    assert calls["BIG"].close == pytest.approx(1000 * wave[-1])
