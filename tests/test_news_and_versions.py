"""News against prices, learned text scores, forecaster versions and datasets kept by symbol."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators.adjust import adjust_bars
from barcast.operators.bars import current_bars
from barcast.plans.news import daily_news_scores, impact_by_tone, item_returns
from barcast.plans.refresh import SymbolDataset
from barcast.plans.samples import filled_close_series, prepare_samples
from helpers import bars_df, bars_rows, day

VERSIONS = ("entry_id long, job string, symbol string, version int, config string, trained_through timestamp_ntz, stored_at timestamp_ntz, "
            "lo double, hi double, bias double, weights array<double>")
HEADLINES = "news_id long, published_at timestamp_ntz, feed_ts timestamp_ntz, symbol string, source string, text string"


def test_returns_after_news(spark):
    adjusted = adjust_bars(current_bars(bars_df(spark, bars_rows("A", [100.0, 110.0, 99.0]) + bars_rows("B", [0.0, 50.0], start=3))))
    noon = dt.timedelta(hours=12)
    items = [(1, "A", day(0) + noon, 0.5), (2, "A", day(2) + noon, -0.5), (3, "A", day(9), -1.0), (4, None, day(0), 1.0), (5, "A", day(0), 0.0),
             (6, "A", day(0) - noon, 1.0), (7, "B", day(3), 1.0), (8, "C", day(3), 1.0)]
    found = item_returns(spark.createDataFrame(items, "news_id long, symbol string, published_at timestamp_ntz, score double"), adjusted)
    assert {r.news_id: (r.tone, r.start) for r in found.collect()} == {1: ("good", day(0)), 2: ("bad", day(2)), 3: ("bad", day(2))}
    got = {(r.tone, r.h): r for r in impact_by_tone(found).collect()}
    assert set(got) == {("good", 1), ("good", 2)}
    assert got["good", 1].mean_return == pytest.approx(0.1) and got["good", 2].mean_return == pytest.approx(-0.01)
    assert got["good", 1].usual_return == pytest.approx((0.1 - 0.1) / 2) and (got["good", 1].share_up, got["good", 2].share_up) == (1, 0)


def made_up_news(spark, test_scores: float):
    """Invented headlines, one a day; days whose text has the word 'merger' are scored 0.8, others -0.8."""
    draw, items, scores = np.random.default_rng(1), [], []
    words = "plant board shares quarter talks market city report week staff".split()
    for k in range(300):
        at = dt.datetime(2023, 1, 1) + dt.timedelta(days=k)
        good = bool(draw.integers(0, 2))
        text = " ".join([*draw.choice(words, 6), *(["MERGER" if k % 2 else "merger"] if good else [])])
        items.append((k, at, at, None if k % 3 else "A", "s", text))
        if k != 250:
            scores.append((items[-1][3], at.date(), (0.8 if good else -0.8) if at < dt.datetime(2023, 8, 2) else test_scores))
    items += [(900, at, at, "B", "s", None), (901, at, at, "B", "s", ""), items[0]]
    return spark.createDataFrame(items, HEADLINES), spark.createDataFrame(scores, "symbol string, date date, sentiment_score double")


def test_scorer_learns_a_word(spark, scratch):
    headlines, external = made_up_news(spark, 0.1)
    rows = daily_news_scores(headlines, external, scratch).collect()
    texts = {(r.symbol, r.published_at.date()): r.text for r in headlines.collect()}
    assert len(rows) == 300 and {r.split for r in rows} == {"train", "test", "new"}
    assert all((r.score > 0) == ("merger" in texts[r.symbol, r.date].lower()) and abs(r.score) <= 1 for r in rows)
    assert sum(r.split == "new" for r in rows) == 1
    # scores after the cutoff teach nothing
    again = {(r.symbol, r.date): r.score for r in daily_news_scores(*made_up_news(spark, -0.9), f"{scratch}/again").collect()}
    assert all(again[r.symbol, r.date] == pytest.approx(r.score) for r in rows)
    untaught = daily_news_scores(headlines, external.where("date > '2023-08-01'"), f"{scratch}/untaught")
    assert untaught.where("score is not null").count() == 0


def test_another_scorer_can_take_its_place(spark, scratch):
    headlines, external = made_up_news(spark, 0.1)

    def lengths():
        return lambda texts: [len(t) / 1000 for t in texts]

    def broken():
        raise RuntimeError("no such model")
    assert daily_news_scores(headlines, external, scratch, scorer=lengths).where("score > 0").count() == 300
    with pytest.raises(Exception, match="no such model"):
        daily_news_scores(headlines, external, f"{scratch}/broken", scorer=broken)


def test_refresh_rebuilds_only_what_changed(spark, scratch):
    closes = {s: [float(k % 9 + n) for k in range(70)] for n, s in enumerate("ABC")}
    rows = {s: bars_rows(s, c) for s, c in closes.items()}
    dataset = SymbolDataset(spark, scratch)

    def refreshed(*parts):
        return {r.symbol: r.status for r in dataset.refresh(current_bars(bars_df(spark, [r for p in parts for r in p]))).collect()}
    assert refreshed(rows["A"], rows["B"], rows["C"][:61]) == {"A": "new", "B": "new"}
    volume = [(*r[:7], 5, r[8]) for r in rows["A"]]  # other columns and repeated rows rebuild nothing
    longer = bars_rows("B", [*closes["B"], 99.0])
    assert refreshed(volume[::-1], volume[:9], longer, rows["C"]) == {"A": "reused", "B": "rebuilt", "C": "new"}
    assert set(refreshed(rows["A"], longer, rows["C"]).values()) == {"reused"}
    expected, scaler, _ = prepare_samples(filled_close_series(current_bars(bars_df(spark, rows["A"] + longer + rows["C"]))))
    columns = ["symbol", "sample", "origin", "split", "x", "y"]
    assert dataset.samples().select(columns).exceptAll(expected.select(columns)).isEmpty() and dataset.samples().count() == expected.count()
    bounds = {r.symbol: (r.lo, r.hi) for r in dataset.manifest().collect()}
    assert bounds == {r.symbol: (r.lo, r.hi) for r in scaler.where(F.col("symbol").isin(*"ABC")).collect()}
