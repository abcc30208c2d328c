"""Hand-worked cases for cleaning, fills, features, windows, resampling and splits."""

import math

import pytest
from pyspark.sql import functions as F

from barcast.functions.columns import clean_number, coerce_number, parse_day
from barcast.operators import fill as FL
from barcast.operators import features as FT
from barcast.operators import resample as R
from barcast.operators import splits as SP
from barcast.operators import windows as W
from barcast.operators.bars import clean_series, current_bars, scan_range
from helpers import bars_df, bars_rows, clean_of, col_values, day

S = [10.0, 12.0, 11.0, 15.0, 14.0, 18.0]


def test_clean_number(spark):
    cells = ["$1,200.50", "5%", "(5)", "-3", "1e3", ".", "n/a", "12 EUR", "12 USD", "", None, "-"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(clean_number("c")).collect()]
    assert got == [1200.5, 5.0, 5.0, -3.0, 1000.0, None, None, None, 12.0, None, None, None]


def test_coerce_number(spark):
    cells = [" 1.5 ", "-2e1", "$1", "(5)", "NaN", "inf", "", "1,000", "7"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(coerce_number("c")).collect()]
    assert got == [1.5, -20.0, None, None, None, None, None, None, 7.0]


def test_parse_day(spark):
    cells = ["2020-01-02", " 01/03/2020 ", "2020-01-04 00:00:00", "2019-13-40", "2019-02-30",
             "", None, "2020-01-04 13:00:00", "2020/01/02"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_day("c")).collect()]
    assert [g.day if g else None for g in got] == [2, 3, 4, None, None, None, None, None, None]


def test_current_bars_latest_load_wins(spark):
    rows = bars_rows("A", [1.0, 2.0])
    late = list(rows[0])
    late[5] = 9.0
    late[8] = rows[0][8].replace(year=2025)
    rows += [tuple(late), rows[1], ("A", day(2), float("nan"), 1.0, 1.0, 1.0, None, 5, day(3))]
    cur = current_bars(bars_df(spark, rows))
    assert cur.count() == 3
    assert col_values(cur, "close") == [9.0, 2.0, 1.0]
    assert col_values(cur, "open")[2] is None


def _gappy(spark):
    vals = [None, 2.0, None, 6.0, None]
    rows = [("A", day(k), v, v, v, v, None, 1, day(k + 1)) for k, v in enumerate(vals)]
    return bars_df(spark, rows)


def test_fills(spark):
    df = _gappy(spark)
    assert col_values(FL.fill_forward(df), "close") == [None, 2.0, 2.0, 6.0, 6.0]
    assert col_values(FL.fill_backward(df), "close") == [2.0, 2.0, 6.0, 6.0, None]
    assert col_values(FL.fill_both(df), "close") == [2.0, 2.0, 2.0, 6.0, 6.0]
    assert col_values(FL.fill_mean(df), "close") == [4.0, 2.0, 4.0, 6.0, 4.0]
    assert FL.drop_missing(df).count() == 2


def test_fill_both_drops_all_null_symbol(spark):
    rows = [("B", day(k), None, None, None, None, None, 1, day(k + 1)) for k in range(3)]
    assert FL.fill_both(bars_df(spark, rows)).count() == 0


def test_clean_series_volume_rule(spark):
    rows = bars_rows("V", [1.0, 2.0, 3.0]) + bars_rows("N", [1.0, 2.0], volume=None)
    rows[1] = rows[1][:7] + (None,) + rows[1][8:]
    clean = clean_series(current_bars(bars_df(spark, rows)))
    got = {r["symbol"]: r["n"] for r in clean.select("symbol", "n").distinct().collect()}
    assert got == {"V": 2, "N": 2}


def test_returns_and_sma(spark):
    clean = clean_of(spark, {"A": S, "Z": [0.0, 5.0]})
    ret = FT.returns(clean)
    a = col_values(ret.where("symbol = 'A'"), "ret1")
    assert a[:3] == pytest.approx([0.0, 0.2, -0.0833333333], rel=1e-6)
    assert col_values(ret.where("symbol = 'Z'"), "ret1") == [0.0, None]
    sma3 = clean.where("symbol = 'A'").select("date", FT.sma_col(3).alias("s"))
    assert col_values(sma3, "s") == pytest.approx([11, 11, 11, 12.6666667, 13.3333333, 15.6666667])
    short = clean.where("symbol = 'Z'").select("date", FT.sma_col(3).alias("s"))
    assert col_values(short, "s") == [None, None]


def test_candles_have_no_warmup(spark):
    clean = clean_of(spark, {"A": [float(k) for k in range(25)]})
    ma = col_values(FT.candles_with_ma(clean), "ma20")
    assert ma[:19] == [None] * 19 and ma[19] == pytest.approx(9.5)


def test_direction_label(spark):
    clean = clean_of(spark, {"A": S + [18.0]})
    assert col_values(FT.direction_label(clean), "label") == [1, 0, 1, 0, 1, 0]
    assert col_values(FT.direction_label(clean, keep_last=True), "label")[-1] == 0


def test_windows(spark):
    clean = clean_of(spark, {"A": S, "B": [1.0, 2.0]})
    lb = W.lookback_windows(clean, lookback=3, horizon=2).orderBy("sample").collect()
    assert [(r.x, r.y) for r in lb] == [([10, 12, 11], 14), ([12, 11, 15], 18)]
    ms = W.multistep_windows(clean, lookback=3, horizon=2).orderBy("sample").collect()
    assert [r.y for r in ms] == [[15, 14], [14, 18]]
    dw = W.delta_windows(clean, lookback=3, horizon=2).orderBy("sample").collect()
    assert [(r.last_value, r.y_delta) for r in dw] == [(11, [4, 3]), (15, [-1, 3])]
    assert [len(r.x[0]) for r in dw] == [4, 4]
    lt = W.lead_target(clean, horizon=1).where("symbol = 'A'")
    assert lt.count() == 5
    latest = W.latest_window(clean, lookback=3).collect()
    assert [(r.symbol, r.x) for r in latest] == [("A", [15, 14, 18])]


@pytest.mark.parametrize("n,lookback,horizon", [(10, 3, 2), (5, 3, 3), (4, 4, 1), (1, 1, 1)])
def test_sample_count_law(spark, n, lookback, horizon):
    clean = clean_of(spark, {"A": [float(k) for k in range(n)]})
    got = W.multistep_windows(clean, lookback, horizon).count()
    assert got == max(0, n - lookback - horizon + 1)


def test_union_warmup(spark):
    clean = clean_of(spark, {"A": [float(k) for k in range(10)]})
    roles = W.union_warmup(clean, lookback=3, test_size=0.2)
    assert col_values(roles, "role") == ["warmup"] * 3 + ["test"] * 2


def test_resample_fixed_origin_and_volume(spark):
    rows = bars_rows("A", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0], start=0)
    clean = clean_series(current_bars(bars_df(spark, rows)))
    out = R.resample_fixed(clean, days=5).orderBy("bucket_start").collect()
    assert [r.bucket_start for r in out] == [day(0), day(5)]
    assert [(r.open, r.high, r.low, r.close, r.bars) for r in out] == [(1, 5, 1, 5, 5), (6, 7, 6, 7, 2)]
    assert sum(r.volume for r in out) == 700


def test_resample_weekly_monthly_labels(spark):
    clean = clean_of(spark, {"A": [1.0] * 10})
    weeks = [r.week_end for r in R.resample_weekly(clean).orderBy("week_end").collect()]
    assert all(w.weekday() == 6 for w in weeks)
    months = R.resample_monthly(clean).collect()
    assert months[0].month_end.day == 31 and months[0].bars == 10


def test_box_stats(spark):
    clean = clean_of(spark, {"A": [1.0, 2.0, 3.0, 4.0, 100.0, 1.0]})
    out = R.rolling_box_stats(clean, window=5).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high) == (2, 3, 4, 1, 4)


def test_chrono_cut_and_ratio(spark):
    df = spark.createDataFrame([(5,), (7,), (2,)], "n long")
    got = [r[0] for r in df.select(W.chrono_cut(F.col("n"), 0.5)).collect()]
    assert got == [2, 4, 1]
    clean = clean_of(spark, {"A": [1.0] * 90})
    assert SP.split_ratio(clean, test_size=0.3).where("split = 'train'").count() == 62


def test_split_random_exact_and_seeded(spark):
    clean = clean_of(spark, {"A": [float(k) for k in range(30)]})
    samples = W.lookback_windows(clean, lookback=3, horizon=1)
    a = SP.split_random(samples, 0.2, seed=42)
    assert a.where("split = 'test'").count() == math.ceil(27 * 0.2)
    b = SP.split_random(samples.repartition(5), 0.2, seed=42)
    c = SP.split_random(samples, 0.2, seed=7)
    sa = {r.sample for r in a.where("split = 'test'").collect()}
    assert sa == {r.sample for r in b.where("split = 'test'").collect()}
    assert sa != {r.sample for r in c.where("split = 'test'").collect()}


def test_split_validation(spark):
    clean = clean_of(spark, {"A": [float(k) for k in range(40)]})
    s = SP.split_validation(SP.split_chrono(W.lookback_windows(clean, lookback=3, horizon=1)))
    roles = col_values(s, "split", order="sample")
    assert roles.count("val") == 3 and roles.index("val") < roles.index("test")


@pytest.mark.parametrize("n,ends,tests", [
    (100, [20, 40, 60], [(20, 40), (40, 60), (60, 80)]),
    (207, [41, 82, 123], [(41, 82), (82, 123), (123, 164)]),
])
def test_expanding_folds(spark, n, ends, tests):
    f = SP.expanding_folds(spark.createDataFrame([("A", n)], "symbol string, n long")).orderBy("fold").collect()
    assert [r.train_end for r in f] == ends
    assert [(r.test_start, r.test_end) for r in f] == tests


@pytest.mark.parametrize("n,tests", [
    (100, [(20, 40), (50, 70), (80, 100)]),
    (207, [(41, 82), (103, 144), (165, 206)]),
])
def test_walk_forward_folds(spark, n, tests):
    f = SP.walk_forward_folds(spark.createDataFrame([("A", n)], "symbol string, n long")).orderBy("fold").collect()
    assert [(r.test_start, r.test_end) for r in f] == tests


def test_assign_folds_counts(spark):
    samples = spark.createDataFrame([("A", k) for k in range(100)], "symbol string, sample long")
    folds = SP.expanding_folds(SP.sample_counts(samples))
    a = SP.assign_folds(samples, folds)
    counts = {(r.fold, r.role): r["count"] for r in a.groupBy("fold", "role").count().collect()}
    assert counts[(1, "train")] == 20 and counts[(3, "train")] == 60 and counts[(2, "test")] == 20


def test_scan_range(spark):
    cur = current_bars(bars_df(spark, bars_rows("A", [1.0, 2.0, 3.0])))
    assert scan_range(cur, ["A"], "2024-01-02", "2024-01-03").count() == 1
    with pytest.raises(ValueError):
        scan_range(cur, ["B"], "2024-01-01", "2024-02-01")
