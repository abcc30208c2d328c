"""Stored tables, streams, ingestion and learners: idempotence, restarts and recovery."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from barcast.operators.bars import current_bars
from barcast.plans.direction import train_direction_classifier
from barcast.plans.series import current_store
from barcast.streaming.bars import stream_bars_to
from helpers import bars_df, bars_rows, day

RAW = ("file_name string, line_no int, date string, close string, high string, low string, "
       "open string, volume string")


def _sorted(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def test_store_merge_is_idempotent(spark, scratch):
    rows = bars_rows("A", [1.0, 2.0, 3.0]) + bars_rows("B", [5.0])
    batch = current_bars(bars_df(spark, rows))
    store = current_store(spark, f"{scratch}/cur")
    store.merge(batch, "m1")
    first = _sorted(store.read(), "symbol", "date")
    store.merge(batch, "m2")
    assert _sorted(store.read(), "symbol", "date") == first
    older = list(rows[0])
    older[5] = 99.0
    older[8] = rows[0][8] - dt.timedelta(days=1)
    store.merge(current_bars(bars_df(spark, [tuple(older)])), "m3")
    assert _sorted(store.read(), "symbol", "date") == first
    newer = list(rows[0])
    newer[5] = 42.0
    newer[8] = rows[0][8] + dt.timedelta(days=30)
    store.merge(current_bars(bars_df(spark, [tuple(newer)])), "m4")
    got = {(r.symbol, r.date): r.close for r in store.read().collect()}
    assert got[("A", day(0))] == 42.0 and len(got) == 4


def test_stream_bars_survives_restarts(spark, scratch):
    rows = bars_rows("A", [1.0, 2.0, 3.0, 4.0]) + bars_rows("B", [7.0, 8.0])
    corrected = list(rows[1])
    corrected[5] = 20.0
    corrected[8] = rows[1][8] + dt.timedelta(days=200)
    loads = [rows[:3], rows[3:] + [rows[0]], [tuple(corrected)]]
    landing = f"{scratch}/landing"
    dest = f"{scratch}/out"
    for k, load in enumerate(loads[:2]):
        bars_df(spark, load).coalesce(1).write.parquet(f"{landing}/load={k}")
    stream_bars_to(spark, landing, dest, max_files_per_trigger=1)
    bars_df(spark, loads[2]).coalesce(1).write.parquet(f"{landing}/load=2")
    # a restarted job picks up only the new file and corrects the stored row
    out = stream_bars_to(spark, landing, dest, max_files_per_trigger=1)
    expected = current_bars(bars_df(spark, [r for load in loads for r in load]))
    assert _sorted(out, "symbol", "date") == _sorted(expected.select(*out.columns), "symbol", "date")
    again = stream_bars_to(spark, landing, dest)
    assert again.count() == 6


def _raw_lines():
    # made-up download lines for the test; the second file overlaps the first
    return [
        ("abc_20240101_20240105.csv", 1, "", "ABC", "ABC", "ABC", "ABC", "ABC"),
        ("abc_20240101_20240105.csv", 2, "2024-01-02", "$1,000.50", "1001", "999", "1000", "10"),
        ("abc_20240101_20240105.csv", 3, "01/03/2024", "n/a", "1", "1", "1", "1"),
        ("abc_20240101_20240105.csv", 4, "2024-02-30", "1", "1", "1", "1", "1"),
        ("ABC_20240102_20240110.csv", 1, "", "ABC", "ABC", "ABC", "ABC", "ABC"),
        ("ABC_20240102_20240110.csv", 2, "2024-01-02 00:00:00", " 1000.6 ", "1001", "999", "1000", "11 USD"),
        ("ABC_20240102_20240110.csv", 3, "2024-01-04", "(5)", "6", "4", "5", "1,200"),
    ]


def test_direction_classifier_separable_signal(spark, scratch):
    rng = np.random.default_rng(3)
    rows = []
    for sym in ["A", "B"]:
        for k in range(200):
            label = int(rng.integers(0, 2))
            sent = (0.8 if label else -0.8) + float(rng.normal()) * 0.05
            rows.append((sym, dt.datetime(2020, 1, 1) + dt.timedelta(days=k), 100.0 + k, 0.01, 100.0, 100.0,
                         sent, label))
    feats = spark.createDataFrame(rows, "symbol string, date timestamp_ntz, close double, ret1 double, "
                                        "sma5 double, sma10 double, sentiment_score double, label int")
    preds = train_direction_classifier(feats, f"{scratch}/dir")
    acc = preds.select(F.avg((F.col("pred") == F.col("label")).cast("double"))).collect()[0][0]
    assert preds.count() == 80 and acc > 0.95


def test_downloads_with_many_columns_and_quoted_line_breaks(spark, scratch):
    from barcast.sources.files import read_csv_downloads
    # a made-up download: prices after many other columns, a note with a line break and doubled quotes
    extra = ",".join(f"x{k}" for k in range(20))
    with open(f"{scratch}/abc_20240101_20240105.csv", "w") as fh:
        fh.write(f"Date,Note,{extra},High,Low,Open,Volume,Adj Close\r\n"
                 f'2024-01-02,"one\n""two"", three",{extra},3,1,2,"1,000",2.5\r\n\r\n2024-01-03,,{extra},4,2,3,7,3.5')
    rows = read_csv_downloads(spark, scratch).orderBy("line_no").collect()
    assert [(r.line_no, r.date, r.close, r.high, r.volume) for r in rows] == [
        (1, "2024-01-02", "2.5", "3", "1,000"), (3, "2024-01-03", "3.5", "4", "7")]


def test_a_merge_that_broke_off_is_replayed(spark, scratch):
    store = current_store(spark, f"{scratch}/cur")
    old = current_bars(bars_df(spark, bars_rows("A", [1.0, 2.0])))
    store.merge(old, "first")
    # the staged copy of a merge that stopped before it reached the table
    changed = current_bars(bars_df(spark, bars_rows("A", [5.0, 6.0], loaded_shift=9)))
    store._write(changed.withColumn("_bucket", store._bucket()), f"{store.path}/_staging/broken")
    store.merge(old, "second")
    assert [r.close for r in store.read().orderBy("date").collect()] == [5.0, 6.0]
    newer = current_bars(bars_df(spark, bars_rows("A", [7.0, 8.0], loaded_shift=20)))
    store.merge(newer, "third")
    store.merge(old, "fourth")
    assert [r.close for r in store.read().orderBy("date").collect()] == [7.0, 8.0]


def test_folds_leave_a_gap_before_the_test_range(spark):
    from barcast.operators.splits import expanding_folds, walk_forward_folds
    counts = spark.createDataFrame([("A", 100)], "symbol string, n long")
    for folds in (expanding_folds, walk_forward_folds):
        plain, apart = (folds(counts, gap=g).orderBy("fold").collect() for g in (0, 4))
        assert [r.test_start - r.train_end for r in plain] == [0, 0, 0]
        assert [(r.train_end, r.test_start, r.test_end) for r in apart] == [(r.train_end - 4, r.test_start, r.test_end) for r in plain]
