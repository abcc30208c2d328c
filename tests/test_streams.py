"""Streams over several landed files, with restarts: results equal the batch jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barcast.operators import evaluation as EV
from barcast.operators import text as TX
from barcast.operators.bars import clean_series, current_bars
from barcast.streaming.forecasts import stream_forecast_metrics_to
from barcast.streaming.headlines import HEADLINES_SCHEMA, stream_headline_sentiment_to
from barcast.streaming.forecasts import FORECASTS_SCHEMA
from helpers import bars_df, bars_rows, day


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_headline_stream_counts_each_item_once(spark, scratch):
    lex = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "term string, polarity double")
    t0 = dt.datetime(2024, 1, 1, 9)
    # made-up news items for the test: item 2 is delivered twice, item 4 arrives days late
    items = [
        (1, t0, t0, "A", "s1", "good good"),
        (2, t0, t0, "A", "s1", "bad"),
        (3, t0, t0, None, "s2", "good"),
        (2, t0, t0 + dt.timedelta(hours=3), "A", "s1", "bad"),
        (4, t0, t0 + dt.timedelta(days=3), "A", "s3", "good bad good"),
        (5, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=1), "A", "s1", ""),
    ]
    landing = f"{scratch}/landing"
    dest = f"{scratch}/out"
    for k, part in enumerate([items[:3], items[3:4]]):
        spark.createDataFrame(part, HEADLINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/f={k}")
    stream_headline_sentiment_to(spark, landing, lex, dest, max_files_per_trigger=1)
    spark.createDataFrame(items[4:], HEADLINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/f=2")
    out = stream_headline_sentiment_to(spark, landing, lex, dest, max_files_per_trigger=1)
    all_items = spark.createDataFrame(items, HEADLINES_SCHEMA)
    expected = TX.daily_sentiment(TX.score_items(TX.distinct_items(all_items), lex))
    got = _rows(out, "symbol", "date", "n_items")
    assert got == _rows(expected, "symbol", "date", "n_items")
    scores = {(r.symbol, r.date): r.sentiment_score for r in out.collect()}
    assert scores[("A", dt.date(2024, 1, 1))] == pytest.approx((1.0 - 1.0 + 1 / 3) / 3)
    rerun = stream_headline_sentiment_to(spark, landing, lex, dest)
    assert _rows(rerun, "symbol", "date", "n_items") == got


def test_forecast_stream_scores_late_bars_and_corrections(spark, scratch):
    closes = [10.0, 11.0, 12.0, 13.0, 14.0]
    bars = bars_rows("A", closes)
    corrected = list(bars[2])
    corrected[5] = 20.0
    corrected[8] = bars[2][8] + dt.timedelta(days=100)
    forecasts = [("r", "A", "m", None, day(0), h, 10.0 + h) for h in (1, 2)] + \
                [("r", "A", "m", None, day(1), 1, 11.5)]
    f_landing, b_landing, dest = f"{scratch}/f", f"{scratch}/b", f"{scratch}/out"
    spark.createDataFrame(forecasts, FORECASTS_SCHEMA).coalesce(1).write.parquet(f"{f_landing}/k=0")
    bars_df(spark, bars[:1]).coalesce(1).write.parquet(f"{b_landing}/k=0")
    first = stream_forecast_metrics_to(spark, f_landing, b_landing, dest)
    assert first.count() == 0  # no actual has landed yet
    bars_df(spark, bars[1:]).coalesce(1).write.parquet(f"{b_landing}/k=1")
    bars_df(spark, [tuple(corrected)]).coalesce(1).write.parquet(f"{b_landing}/k=2")
    out = stream_forecast_metrics_to(spark, f_landing, b_landing, dest, max_files_per_trigger=1)
    all_bars = bars_df(spark, bars + [tuple(corrected)])
    pts = EV.scored_points(spark.createDataFrame(forecasts, FORECASTS_SCHEMA), clean_series(current_bars(all_bars)))
    expected = EV.forecast_metrics(pts)
    assert _rows(out, "symbol", "model", "n") == _rows(expected, "symbol", "model", "n")
    got = out.collect()[0]
    assert got.n == 3 and got.mae == pytest.approx(expected.collect()[0].mae)
    assert got.mae == pytest.approx((0.0 + abs(20.0 - 12.0) + abs(20.0 - 11.5)) / 3)


def test_bar_stream_reads_a_table_of_part_files(spark, scratch):
    from barcast.plans.series import upsert_bars
    from barcast.streaming.bars import stream_bars_current
    tables = f"{scratch}/tables"
    bars_df(spark, bars_rows("A", [1.0, 2.0, 3.0])).repartition(3).write.parquet(f"{tables}/bars.parquet")
    assert stream_bars_current(spark, tables).count() == 3
    bars_df(spark, bars_rows("B", [4.0, 5.0])).write.mode("append").parquet(f"{tables}/bars.parquet")
    streamed = _rows(stream_bars_current(spark, tables), "symbol", "date", "close")
    assert len(streamed) == 5 and streamed == _rows(upsert_bars(spark, tables), "symbol", "date", "close")


def test_headline_scores_load_as_sentiment(spark, scratch):
    from barcast.plans.common import out_dir
    from barcast.plans.text_jobs import score_headlines_daily
    from barcast.sources.sentiment import load_sentiment_scores
    t = dt.datetime(2024, 1, 1, 9)
    spark.createDataFrame([(1, t, t, "A", "s", "good")], HEADLINES_SCHEMA).write.parquet(f"{scratch}/t/headlines.parquet")
    spark.createDataFrame([("good", 1.0)], "term string, polarity double").write.parquet(f"{scratch}/t/lexicon.parquet")
    assert score_headlines_daily(spark, f"{scratch}/t").count() == 1
    stored = spark.read.parquet(f"{out_dir(spark, f'{scratch}/t', 'headline_sentiment')}/daily")
    assert [(r.symbol, r.sentiment_score) for r in load_sentiment_scores(stored).collect()] == [("A", 1.0)]
