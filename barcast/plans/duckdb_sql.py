"""DuckDB SQL stating what the exact jobs return, used by the tests as oracles.

Each constant is one query over the landed tables registered as views under
their names (bars, forecasts, signals, ...). Building blocks are shared CTEs:
``cur`` (current bars) and ``clean`` (clean series). The SQL is written
independently of the Spark code: windows are flattened by brute force and
interpolated quantiles use ``quantile_cont``.
"""

from __future__ import annotations


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


CUR = f"""cur AS (
  SELECT symbol, date, {_nan('open')} AS open, {_nan('high')} AS high, {_nan('low')} AS low,
         {_nan('close')} AS close, {_nan('adj_close')} AS adj_close, volume, loaded_at
  FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC) = 1
)"""

CLEAN = """clean AS (
  SELECT symbol, date, open, high, low, close, CAST(volume AS DOUBLE) AS volume,
         row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM (SELECT *, bool_or(volume IS NOT NULL) OVER (PARTITION BY symbol) AS hv FROM cur)
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND (volume IS NOT NULL OR NOT hv)
)"""

BASE = f"WITH {CUR},\n{CLEAN}"

CURRENT_BARS_SQL = f"""WITH {CUR}
SELECT symbol, date, open, high, low, close, adj_close, volume, loaded_at FROM cur"""

ORDERED_BARS_SQL = f"""WITH {CUR}
SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i,
       count(*) OVER (PARTITION BY symbol) AS n FROM cur"""

CLEAN_SERIES_SQL = f"{BASE}\nSELECT * FROM clean"

BAR_QUALITY_SQL = f"""WITH {CUR},
d AS (SELECT symbol, date, open, high, low, close, adj_close, volume, loaded_at, count(*) AS m
      FROM bars GROUP BY ALL),
k AS (SELECT symbol, date, sum(m) AS rows, count(*) AS nd,
             count(*) FILTER (WHERE loaded_at >= date + INTERVAL 2 DAY) AS late
      FROM d GROUP BY symbol, date)
SELECT k.symbol, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(nd) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE nd >= 2) AS corrected_keys, CAST(sum(late) AS BIGINT) AS late_rows,
       count(*) AS bars,
       count(*) FILTER (WHERE c.open IS NULL OR c.high IS NULL OR c.low IS NULL OR c.close IS NULL)
         AS null_price,
       count(*) FILTER (WHERE c.close = 0) AS zero_close,
       count(*) FILTER (WHERE c.high < c.low) AS high_below_low,
       count(*) FILTER (WHERE dayofweek(c.date) IN (0, 6)) AS weekend,
       count(*) FILTER (WHERE c.volume IS NULL) AS null_volume,
       min(c.date) AS first_date, max(c.date) AS last_date
FROM k JOIN cur c ON c.symbol = k.symbol AND c.date = k.date
GROUP BY k.symbol"""

COMPLETE_PRICES_SQL = f"""WITH {CUR}
SELECT symbol, date, open, high, low, close FROM cur
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""


def _fill(expr_for) -> str:
    cols = ", ".join(f"{expr_for(c)} AS {c}" for c in ("open", "high", "low", "close"))
    return cols


_W = "PARTITION BY symbol ORDER BY date"
_FWD = f"OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_BWD = f"OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"

FORWARD_FILLED_SQL = f"""WITH {CUR}
SELECT symbol, date, {_fill(lambda c: f'last_value({c} IGNORE NULLS) {_FWD}')} FROM cur"""

BACKWARD_FILLED_SQL = f"""WITH {CUR}
SELECT symbol, date, {_fill(lambda c: f'first_value({c} IGNORE NULLS) {_BWD}')} FROM cur"""

BOTH_FILLED_SQL = f"""WITH {CUR},
f AS (SELECT symbol, date,
  {_fill(lambda c: f'coalesce(last_value({c} IGNORE NULLS) {_FWD}, first_value({c} IGNORE NULLS) {_BWD})')}
  FROM cur)
SELECT * FROM f WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""

MEAN_FILLED_SQL = f"""WITH {CUR},
f AS (SELECT symbol, date,
  {_fill(lambda c: f'coalesce({c}, avg({c}) OVER (PARTITION BY symbol))')} FROM cur)
SELECT * FROM f WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""

_RET1 = (f"CASE WHEN i = 0 THEN 0.0 WHEN lag(close) OVER ({_W}) = 0 THEN NULL "
         f"ELSE close / lag(close) OVER ({_W}) - 1 END")


def _sma(k: int) -> str:
    return (f"CASE WHEN n < {k} THEN NULL "
            f"WHEN i >= {k - 1} THEN avg(close) OVER ({_W} ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) "
            f"ELSE avg(CASE WHEN i < {k} THEN close END) OVER (PARTITION BY symbol) END")


RETURNS_SQL = f"{BASE}\nSELECT symbol, date, close, {_RET1} AS ret1 FROM clean"

SMA_SQL = f"{BASE}\nSELECT symbol, date, {_sma(5)} AS sma5, {_sma(10)} AS sma10 FROM clean"

CANDLES_SQL = f"""{BASE}
SELECT symbol, date, open, high, low, close, volume,
  CASE WHEN i >= 19 THEN avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20,
  CASE WHEN i >= 49 THEN avg(close) OVER ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma50
FROM clean"""

_OHLCV = """arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, date) AS close, sum(volume) AS volume, count(*) AS bars"""

RESAMPLED_5D_SQL = f"""{BASE},
b AS (SELECT *, min(CAST(date AS DATE)) OVER (PARTITION BY symbol) AS o FROM clean)
SELECT symbol, CAST(o + CAST(floor((CAST(date AS DATE) - o) / 5) * 5 AS INTEGER) AS TIMESTAMP) AS bucket_start,
  {_OHLCV}
FROM b GROUP BY symbol, o, floor((CAST(date AS DATE) - o) / 5)"""

RESAMPLED_WEEKLY_SQL = f"""{BASE}
SELECT symbol, CAST(CAST(date AS DATE) + CAST(7 - isodow(date) AS INTEGER) AS TIMESTAMP) AS week_end, {_OHLCV}
FROM clean GROUP BY ALL"""

RESAMPLED_MONTHLY_SQL = f"""{BASE}
SELECT symbol, CAST(last_day(CAST(date AS DATE)) AS TIMESTAMP) AS month_end, {_OHLCV}
FROM clean GROUP BY ALL"""

BOX_STATS_SQL = f"""{BASE},
g AS (SELECT symbol, i // 5 AS w, arg_max(date, i) AS window_end, count(*) AS k,
             quantile_cont(close, 0.25) AS q1, quantile_cont(close, 0.5) AS median,
             quantile_cont(close, 0.75) AS q3
      FROM clean GROUP BY symbol, i // 5)
SELECT g.symbol, g.window_end, q1, median, q3,
  least(min(c.close) FILTER (WHERE c.close >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
  greatest(max(c.close) FILTER (WHERE c.close <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high
FROM g JOIN clean c ON c.symbol = g.symbol AND c.i // 5 = g.w
WHERE g.k = 5
GROUP BY g.symbol, g.window_end, q1, median, q3"""

DIRECTION_LABELS_SQL = f"""{BASE}
SELECT * FROM (SELECT symbol, date, close,
  CASE WHEN lead(close) OVER ({_W}) IS NULL THEN NULL
       WHEN lead(close) OVER ({_W}) > close THEN 1 ELSE 0 END AS label FROM clean)
WHERE label IS NOT NULL"""

FLAT_SAMPLES_SQL = f"""{BASE}
SELECT * FROM (SELECT symbol, date AS origin, close AS x, lead(close, 1) OVER ({_W}) AS y FROM clean)
WHERE y IS NOT NULL"""

LOOKBACK_WINDOWS_SQL = f"""{BASE}
SELECT symbol, i - 59 AS sample, date AS origin,
  list(close) OVER ({_W} ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS x,
  lead(close, 1) OVER ({_W}) AS y
FROM clean QUALIFY i >= 59 AND i <= n - 2"""

MULTISTEP_WINDOWS_SQL = f"""{BASE}
SELECT symbol, i - 59 AS sample, date AS origin,
  list(close) OVER ({_W} ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS x,
  list(close) OVER ({_W} ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS y
FROM clean QUALIFY i >= 59 AND i <= n - 6"""

LATEST_WINDOW_SQL = f"""{BASE}
SELECT symbol, max(date) AS last_date, list(close ORDER BY date) AS x
FROM clean WHERE n >= 60 AND i >= n - 60 GROUP BY symbol"""

_CUT = "least(greatest(round_even(CAST({n} AS DOUBLE) * 0.8, 0), 1), {n} - 1)"

WARMUP_UNION_SQL = f"""{BASE}
SELECT symbol, date, close, CASE WHEN i < {_CUT.format(n='n')} THEN 'warmup' ELSE 'test' END AS role
FROM clean WHERE n >= 2 AND i >= greatest(0, {_CUT.format(n='n')} - 60)"""

# one-step samples (L = 60, H = 1): sample s ends at position s + 59; n - 60 per symbol
_ONE_STEP = """s1 AS (SELECT symbol, i - 59 AS sample, date AS origin, n - 60 AS ns FROM clean
        WHERE i >= 59 AND i <= n - 2)"""

CHRONO_SPLIT_SQL = f"""{BASE},
{_ONE_STEP}
SELECT symbol, sample, origin,
  CASE WHEN sample < {_CUT.format(n='ns')} THEN 'train' ELSE 'test' END AS split
FROM s1 WHERE ns >= 2"""

VALIDATION_SPLIT_SQL = f"""{BASE},
{_ONE_STEP},
c AS (SELECT *, {_CUT.format(n='ns')} AS cut FROM s1 WHERE ns >= 2)
SELECT symbol, sample, origin,
  CASE WHEN sample >= cut THEN 'test'
       WHEN sample >= cut - greatest(1, floor(cut * 0.1)) THEN 'val' ELSE 'train' END AS split
FROM c"""

RATIO_SPLIT_SQL = f"""{BASE}
SELECT symbol, date, CASE WHEN i < floor(n * CAST(0.8 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM clean"""

CUTOFF_SPLIT_SQL = f"""{BASE}
SELECT symbol, date, CASE WHEN date <= TIMESTAMP '2023-08-01' THEN 'train' ELSE 'test' END AS split
FROM clean"""

MINMAX_SCALED_SQL = f"""{BASE},
s AS (SELECT *, CASE WHEN i < floor(n * CAST(0.8 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
      FROM clean),
b AS (SELECT symbol, min(open) AS olo, max(open) AS ohi, min(high) AS hlo, max(high) AS hhi,
             min(low) AS llo, max(low) AS lhi, min(close) AS clo, max(close) AS chi
      FROM s WHERE split = 'train' GROUP BY symbol)
SELECT s.symbol, date, split,
  CASE WHEN ohi = olo THEN open - olo ELSE (open - olo) / (ohi - olo) END AS open,
  CASE WHEN hhi = hlo THEN high - hlo ELSE (high - hlo) / (hhi - hlo) END AS high,
  CASE WHEN lhi = llo THEN low - llo ELSE (low - llo) / (lhi - llo) END AS low,
  CASE WHEN chi = clo THEN close - clo ELSE (close - clo) / (chi - clo) END AS close
FROM s JOIN b USING (symbol)"""

STANDARD_WINDOW_SCALER_SQL = f"""{BASE},
{_ONE_STEP},
cuts AS (SELECT symbol, any_value({_CUT.format(n='ns')}) AS cut FROM s1 WHERE ns >= 2 GROUP BY symbol),
flat AS (SELECT c.symbol, c.close FROM clean c JOIN cuts USING (symbol)
         JOIN range(0, 60) l(lag) ON c.i - l.lag >= 0 AND c.i - l.lag < cuts.cut)
SELECT symbol, avg(close) AS center,
  CASE WHEN stddev_pop(close) = 0 THEN 1.0 ELSE stddev_pop(close) END AS scale,
  CAST(any_value(cuts.cut) AS BIGINT) AS n_train
FROM flat JOIN cuts USING (symbol) GROUP BY symbol"""

_FEATS = f"""feats AS (SELECT symbol, date, i, n, close, {_RET1} AS ret1, {_sma(5)} AS sma5,
  {_sma(10)} AS sma10 FROM clean)"""

# multi-step samples (L = 60, H = 5): n - 64 per symbol
_MULTI = "s5 AS (SELECT symbol, i - 59 AS sample, date AS origin, i, n - 64 AS ns FROM clean WHERE i >= 59 AND i <= n - 6)"

TARGET_STEP_SCALER_SQL = f"""{BASE},
{_MULTI},
tr AS (SELECT * FROM s5 WHERE ns >= 2 AND sample < {_CUT.format(n='ns')}),
d AS (SELECT tr.symbol, h.h, f.close - c.close AS v FROM tr
      JOIN clean c ON c.symbol = tr.symbol AND c.i = tr.i
      JOIN range(1, 6) h(h) ON TRUE
      JOIN clean f ON f.symbol = tr.symbol AND f.i = tr.i + h.h)
SELECT symbol, CAST(h AS INTEGER) AS h, avg(v) AS center,
  CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM d GROUP BY symbol, h"""

POSITION_SCALER_SQL = f"""{BASE},
{_FEATS},
{_MULTI},
tr AS (SELECT * FROM s5 WHERE ns >= 2 AND sample < {_CUT.format(n='ns')}),
cells AS (SELECT tr.symbol, l.lag, f.close, f.ret1, f.sma5, f.sma10 FROM tr
          JOIN range(0, 60) l(lag) ON TRUE
          JOIN feats f ON f.symbol = tr.symbol AND f.i = tr.sample + l.lag)
SELECT symbol, CAST(lag AS INTEGER) AS lag, feature, min(v) AS lo, max(v) AS hi FROM (
  UNPIVOT cells ON close, ret1, sma5, sma10 INTO NAME feature VALUE v)
GROUP BY symbol, lag, feature"""

_FOLD_N = "cnt AS (SELECT symbol, count(*) AS n FROM s5 GROUP BY symbol)"

EXPANDING_FOLDS_SQL = f"""{BASE},
{_MULTI},
{_FOLD_N},
p AS (SELECT symbol, n, greatest(1, round_even(CAST(n AS DOUBLE) * 0.2, 0)) AS m FROM cnt),
q AS (SELECT *, greatest(1, floor((n - m) / 4)) AS step FROM p),
f AS (SELECT symbol, CAST(k.k AS INTEGER) AS fold, k.k * step AS te, least(k.k * step + m, n) AS tx, n
      FROM q JOIN range(1, 4) k(k) ON TRUE)
SELECT symbol, fold, CAST(0 AS BIGINT) AS train_start, CAST(te AS BIGINT) AS train_end,
  CAST(te AS BIGINT) AS test_start, CAST(tx AS BIGINT) AS test_end, CAST(n AS BIGINT) AS n
FROM f WHERE tx > te"""

WALK_FORWARD_FOLDS_SQL = f"""{BASE},
{_MULTI},
{_FOLD_N},
p AS (SELECT symbol, n, floor(CAST(n AS DOUBLE) * 0.8 / 4) AS a, floor(CAST(n AS DOUBLE) * 0.8) AS b,
             floor(CAST(n AS DOUBLE) * 0.2) AS m FROM cnt),
f AS (SELECT symbol, CAST(k.k AS INTEGER) AS fold, floor(a + (k.k - 1) * (b - a) / 2) AS te, m, n
      FROM p JOIN range(1, 4) k(k) ON TRUE),
g AS (SELECT *, least(te + m, n) AS tx FROM f),
h AS (SELECT *, min(CASE WHEN tx <= te THEN fold END) OVER (PARTITION BY symbol) AS first_empty FROM g)
SELECT symbol, fold, CAST(te AS BIGINT) AS train_end, CAST(te AS BIGINT) AS test_start,
  CAST(tx AS BIGINT) AS test_end, CAST(n AS BIGINT) AS n
FROM h WHERE first_empty IS NULL OR fold < first_empty"""

_BASELINES = f"""{_MULTI},
pt AS (SELECT s5.symbol, s5.sample, s5.origin, CAST(h.h AS INTEGER) AS h, f.close AS y_true,
              c.close AS naive,
              (SELECT avg(w.close) FROM clean w WHERE w.symbol = s5.symbol AND w.i BETWEEN s5.i - 4 AND s5.i)
                AS moving_average,
              c.close + h.h * (c.close - o.close) / 59.0 AS drift
       FROM s5 JOIN clean c ON c.symbol = s5.symbol AND c.i = s5.i
       JOIN clean o ON o.symbol = s5.symbol AND o.i = s5.i - 59
       JOIN range(1, 6) h(h) ON TRUE
       JOIN clean f ON f.symbol = s5.symbol AND f.i = s5.i + h.h)"""


def _baseline_sql(model: str) -> str:
    return f"{BASE},\n{_BASELINES}\nSELECT symbol, sample, origin, h, y_true, {model} AS y_pred FROM pt"


NAIVE_FORECASTS_SQL = _baseline_sql("naive")
MOVING_AVERAGE_FORECASTS_SQL = _baseline_sql("moving_average")
DRIFT_FORECASTS_SQL = _baseline_sql("drift")

_ERRORS = """count(*) AS n, sqrt(avg((y_true - y_pred) * (y_true - y_pred))) AS rmse,
  avg(abs(y_true - y_pred)) AS mae, 100 * avg(abs(y_true - y_pred) / (abs(y_true) + 1e-8)) AS mape"""

BASELINE_BACKTEST_SQL = f"""{BASE},
{_BASELINES},
cnt AS (SELECT symbol, count(*) AS n FROM s5 GROUP BY symbol),
p AS (SELECT symbol, n, greatest(1, round_even(CAST(n AS DOUBLE) * 0.2, 0)) AS m FROM cnt),
q AS (SELECT *, greatest(1, floor((n - m) / 4)) AS step FROM p),
f AS (SELECT symbol, k.k AS fold, k.k * step AS te, least(k.k * step + m, n) AS tx
      FROM q JOIN range(1, 4) k(k) ON TRUE),
lf AS (SELECT symbol, arg_max(te, fold) AS te, arg_max(tx, fold) AS tx FROM f WHERE tx > te GROUP BY symbol),
longp AS (UNPIVOT pt ON naive, moving_average, drift INTO NAME model VALUE y_pred)
SELECT l.symbol, model, {_ERRORS}
FROM longp l JOIN lf ON lf.symbol = l.symbol AND l.sample >= lf.te AND l.sample < lf.tx
GROUP BY l.symbol, model"""

_POINTS = f"""pts AS (SELECT symbol, model, origin, h, avg(y_pred) AS y_pred FROM (
    SELECT DISTINCT symbol, model, origin, h, {_nan('y_pred')} AS y_pred FROM forecasts)
  WHERE y_pred IS NOT NULL GROUP BY ALL),
scored AS (SELECT p.*, c1.close AS y_true FROM pts p
  JOIN clean c0 ON c0.symbol = p.symbol AND c0.date = p.origin
  JOIN clean c1 ON c1.symbol = p.symbol AND c1.i = c0.i + p.h)"""

FORECAST_ERRORS_SQL = f"{BASE},\n{_POINTS}\nSELECT symbol, model, {_ERRORS} FROM scored GROUP BY symbol, model"

ERRORS_BY_STEP_SQL = f"""{BASE},
{_POINTS}
SELECT symbol, model, h, count(*) AS n, sqrt(avg((y_true - y_pred) * (y_true - y_pred))) AS rmse,
  avg(abs(y_true - y_pred)) AS mae FROM scored GROUP BY symbol, model, h"""

R2_SQL = f"""{BASE},
{_POINTS},
m AS (SELECT symbol, model, avg(y_true) AS mu FROM scored GROUP BY ALL)
SELECT s.symbol, s.model, count(*) AS n,
  1 - sum((y_true - y_pred) * (y_true - y_pred)) / (sum((y_true - mu) * (y_true - mu)) + 1e-8) AS r2
FROM scored s JOIN m USING (symbol, model) GROUP BY s.symbol, s.model"""

MODEL_RANKS_SQL = f"""{BASE},
{_POINTS},
e AS (SELECT symbol, model, sqrt(avg((y_true - y_pred) * (y_true - y_pred))) AS rmse FROM scored GROUP BY ALL)
SELECT symbol, model, rmse,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY rmse, model) AS INTEGER) AS rank FROM e"""

_ENSEMBLE = f"""mem AS (SELECT symbol, model, origin, h, avg(y_pred) AS y_pred FROM (
    SELECT DISTINCT symbol, model, origin, h, {_nan('y_pred')} AS y_pred FROM forecasts
    WHERE model <> 'mc_dropout') WHERE y_pred IS NOT NULL GROUP BY ALL),
ens AS (SELECT symbol, origin, h, CAST(count(*) AS INTEGER) AS n_members, avg(y_pred) AS y_mean,
        stddev_pop(y_pred) AS y_std FROM mem GROUP BY symbol, origin, h),
es AS (SELECT e.*, c1.close AS y_true FROM ens e
  JOIN clean c0 ON c0.symbol = e.symbol AND c0.date = e.origin
  JOIN clean c1 ON c1.symbol = e.symbol AND c1.i = c0.i + e.h)"""

ENSEMBLE_SQL = f"{BASE},\n{_ENSEMBLE}\nSELECT * FROM ens"

ENSEMBLE_ERRORS_SQL = f"""{BASE},
{_ENSEMBLE},
m AS (SELECT symbol, avg(y_true) AS mu FROM es GROUP BY symbol)
SELECT es.symbol, count(*) AS n, sqrt(avg((y_true - y_mean) * (y_true - y_mean))) AS rmse,
  avg(abs(y_true - y_mean)) AS mae, 100 * avg(abs(y_true - y_mean) / (abs(y_true) + 1e-8)) AS mape,
  1 - sum((y_true - y_mean) * (y_true - y_mean)) / (sum((y_true - mu) * (y_true - mu)) + 1e-8) AS r2,
  avg(y_std) AS mean_pred_std
FROM es JOIN m USING (symbol) GROUP BY es.symbol"""

HORIZON_PROFILE_SQL = f"""{BASE},
{_ENSEMBLE}
SELECT symbol, h, count(*) AS n, avg(y_true) AS mean_true, avg(y_mean) AS mean_pred, avg(y_std) AS mean_std,
  avg(y_mean) - avg(y_std) AS band_low, avg(y_mean) + avg(y_std) AS band_high
FROM es GROUP BY symbol, h"""

DRAW_INTERVALS_SQL = f"""WITH d AS (SELECT DISTINCT run_id, symbol, model, draw, origin, h, {_nan('y_pred')} AS y_pred
  FROM forecasts WHERE model = 'mc_dropout')
SELECT symbol, origin, h, CAST(count(*) AS INTEGER) AS n_draws, avg(y_pred) AS mean,
  quantile_cont(y_pred, 0.05) AS low, quantile_cont(y_pred, 0.95) AS high
FROM d WHERE y_pred IS NOT NULL GROUP BY symbol, origin, h"""

ALIGNED_FORECASTS_SQL = f"""{BASE},
pts AS (SELECT symbol, model, origin, h, avg(y_pred) AS y_pred FROM (
    SELECT DISTINCT symbol, model, origin, h, {_nan('y_pred')} AS y_pred FROM forecasts) GROUP BY ALL)
SELECT p.symbol, p.model, p.origin, p.h, c1.date AS target_date, c1.close AS y_true, p.y_pred
FROM pts p LEFT JOIN clean c0 ON c0.symbol = p.symbol AND c0.date = p.origin
LEFT JOIN clean c1 ON c1.symbol = p.symbol AND c1.i = c0.i + p.h"""

_LABELLED = f"""lab AS (SELECT symbol, CAST(date AS DATE) AS date,
    CASE WHEN lead(close) OVER ({_W}) > close THEN 1 ELSE 0 END AS label,
    lead(close) OVER ({_W}) AS nxt FROM clean),
sig AS (SELECT symbol, date, model, max({_nan('prob_up')}) AS prob_up FROM signals
        WHERE {_nan('prob_up')} IS NOT NULL GROUP BY ALL),
lbl AS (SELECT s.model, l.label, CASE WHEN s.prob_up >= 0.5 THEN 1 ELSE 0 END AS pred
        FROM sig s JOIN lab l ON l.symbol = s.symbol AND l.date = s.date WHERE l.nxt IS NOT NULL)"""

DIRECTION_SCORES_SQL = f"""{BASE},
{_LABELLED},
c AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE pred = label) AS ok,
        count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp, count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp,
        count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn FROM lbl GROUP BY model),
r AS (SELECT model, n, CASE WHEN n = 0 THEN 0.0 ELSE ok / n END AS accuracy,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r"""

DIRECTION_CELLS_SQL = f"""{BASE},
{_LABELLED},
models AS (SELECT DISTINCT model FROM lbl),
cells AS (SELECT model, a.a AS actual, p.p AS predicted FROM models
          JOIN (VALUES (0), (1)) a(a) ON TRUE JOIN (VALUES (0), (1)) p(p) ON TRUE)
SELECT c.model, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
  count(l.label) AS count
FROM cells c LEFT JOIN lbl l ON l.model = c.model AND l.label = c.actual AND l.pred = c.predicted
GROUP BY ALL"""

DIRECTION_CALLS_SQL = f"""{BASE},
s AS (SELECT symbol, model, arg_max(date, date) AS date, arg_max({_nan('prob_up')}, date) AS prob_up
      FROM signals WHERE {_nan('prob_up')} IS NOT NULL GROUP BY symbol, model)
SELECT s.symbol, s.model, s.date, s.prob_up, CASE WHEN prob_up >= 0.5 THEN 'rise' ELSE 'fall' END AS trend,
  c.close, c.close * (1 + (prob_up - 0.5) * 0.02) AS next_close_est
FROM s LEFT JOIN clean c ON c.symbol = s.symbol AND CAST(c.date AS DATE) = s.date"""

LOSS_CURVES_SQL = f"""WITH e AS (
  SELECT run_id, epoch, symbol, {_nan('loss')} AS loss, {_nan('val_loss')} AS val_loss FROM train_logs
  QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1),
r AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_val,
        min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
        row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k FROM e),
s AS (SELECT *, coalesce(max(CASE WHEN val_loss IS NOT NULL AND (prev IS NULL OR val_loss < prev) THEN k END)
        OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_k FROM r),
b AS (SELECT run_id, arg_min(epoch, (val_loss, epoch)) FILTER (WHERE val_loss IS NOT NULL) AS best_epoch,
        min(CASE WHEN k - last_k >= 10 THEN epoch END) AS stop_any, count(val_loss) AS nv FROM s GROUP BY run_id)
SELECT s.run_id, CAST(s.epoch AS INTEGER) AS epoch, s.symbol, s.loss, s.val_loss, s.best_val,
  CAST(b.best_epoch AS INTEGER) AS best_epoch,
  CAST(CASE WHEN b.nv > 0 THEN b.stop_any END AS INTEGER) AS stop_epoch
FROM s JOIN b USING (run_id)"""

DAILY_SENTIMENT_SQL = f"""SELECT symbol, date, avg(s) AS sentiment_score, count(*) AS n_scores FROM (
  SELECT DISTINCT symbol, date, {_nan('sentiment_score')} AS s, source, scored_at FROM sentiment)
WHERE s IS NOT NULL AND s BETWEEN -1 AND 1 GROUP BY symbol, date"""

_DAILY = f"""daily AS ({DAILY_SENTIMENT_SQL})"""

BARS_WITH_SENTIMENT_SQL = f"""{BASE},
{_DAILY}
SELECT c.symbol, c.date, c.close, coalesce(d.sentiment_score, 0.0) AS sentiment_score
FROM clean c LEFT JOIN daily d ON d.symbol = c.symbol AND d.date = CAST(c.date AS DATE)"""

DIRECTION_FEATURES_SQL = f"""{BASE},
{_DAILY},
f AS (SELECT symbol, date, close, {_RET1} AS ret1, {_sma(5)} AS sma5, {_sma(10)} AS sma10,
        CASE WHEN lead(close) OVER ({_W}) IS NULL THEN NULL
             WHEN lead(close) OVER ({_W}) > close THEN 1 ELSE 0 END AS label FROM clean)
SELECT f.symbol, f.date, f.close, ret1, sma5, sma10, coalesce(d.sentiment_score, 0.0) AS sentiment_score,
  CAST(label AS INTEGER) AS label
FROM f LEFT JOIN daily d ON d.symbol = f.symbol AND d.date = CAST(f.date AS DATE)
WHERE ret1 IS NOT NULL AND sma5 IS NOT NULL AND sma10 IS NOT NULL AND label IS NOT NULL"""

_ITEMS = r"""items AS (SELECT news_id, any_value(symbol) AS symbol, any_value(published_at) AS published_at,
                  any_value(text) AS text FROM headlines GROUP BY news_id),
tok AS (SELECT news_id, unnest(regexp_split_to_array(lower(substring(coalesce(text, ''), 1, 512)),
                                                     '[^\p{L}\p{N}]+')) AS term FROM items),
m AS (SELECT news_id, count(l.polarity) AS matched, avg(l.polarity) AS score
      FROM tok JOIN lexicon l USING (term) GROUP BY news_id),
scored AS (SELECT i.news_id, i.symbol, i.published_at, i.text, coalesce(m.score, 0.0) AS score,
                  CAST(coalesce(m.matched, 0) AS INTEGER) AS matched
           FROM items i LEFT JOIN m USING (news_id))"""

ITEM_SCORES_SQL = f"WITH {_ITEMS}\nSELECT news_id, symbol, published_at, score, matched FROM scored"

NEWS_DAILY_SQL = f"""WITH {_ITEMS}
SELECT symbol, CAST(published_at AS DATE) AS date, avg(score) AS sentiment_score, count(*) AS n_items
FROM scored WHERE text IS NOT NULL AND length(text) > 0 GROUP BY ALL"""

_RAW = r"""raw AS (SELECT file_name, line_no, date, open, high, low, close, volume,
    upper(trim(split_part(file_name, '_', 1))) AS symbol FROM raw_bars),
data AS (SELECT * FROM raw WHERE NOT (coalesce(trim(date), '') = '' AND coalesce(
    upper(trim(open)) = symbol AND upper(trim(high)) = symbol AND upper(trim(low)) = symbol
    AND upper(trim(close)) = symbol AND upper(trim(volume)) = symbol, false)))"""


def _clean_num(c: str) -> str:
    v = f"TRY_CAST(regexp_replace({c}, '[^0-9.eE-]', '', 'g') AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _strict_num(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


def _parse_day(c: str) -> str:
    t = f"trim({c})"
    return (f"CAST(CAST(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y') "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} 00:00:00') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END AS DATE) AS TIMESTAMP)")


_VALS = ("open", "high", "low", "close", "volume")

CLEANED_NUMBERS_SQL = (f"WITH {_RAW}\nSELECT file_name, line_no, "
                       + ", ".join(f"{_clean_num(c)} AS {c}" for c in _VALS) + " FROM data")

STRICT_NUMBERS_SQL = (f"WITH {_RAW}\nSELECT file_name, line_no, "
                      + ", ".join(f"{_strict_num(c)} AS {c}" for c in _VALS) + " FROM data")

PARSED_DATES_SQL = (f"SELECT file_name, line_no, d AS date FROM (SELECT file_name, line_no, "
                    f"{_parse_day('date')} AS d FROM raw_bars) WHERE d IS NOT NULL")

TYPED_BARS_SQL = f"""WITH {_RAW},
p AS (SELECT symbol, file_name, line_no, {_parse_day('date')} AS date,
        {', '.join(f'{_clean_num(c)} AS {c}' for c in _VALS)},
        regexp_extract(file_name, '^[^_]*_([0-9]{{8}})_([0-9]{{8}})[.][A-Za-z]+$', 1) AS s,
        regexp_extract(file_name, '^[^_]*_([0-9]{{8}})_([0-9]{{8}})[.][A-Za-z]+$', 2) AS e FROM data)
SELECT symbol, date, open, high, low, close, volume FROM p
WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY e DESC, s DESC, file_name DESC, line_no DESC) = 1"""

_FILLED = f"""f AS (SELECT symbol, date, coalesce(last_value(close IGNORE NULLS) {_FWD},
                   first_value(close IGNORE NULLS) {_BWD}) AS close FROM cur),
fc AS (SELECT symbol, date, close, row_number() OVER ({_W}) - 1 AS i, count(*) OVER (PARTITION BY symbol) AS n
       FROM f WHERE close IS NOT NULL)"""

UNSCALED_PREPARED_WINDOWS_SQL = f"""WITH {CUR},
{_FILLED}
SELECT symbol, i - 59 AS sample, list(close) OVER ({_W} ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS x
FROM fc QUALIFY i >= 59 AND i <= n - 2 AND n - 60 >= 2"""

ASSIGNED_FOLDS_SQL = f"""{BASE},
{_MULTI},
cnt AS (SELECT symbol, count(*) AS n FROM s5 GROUP BY symbol),
p AS (SELECT symbol, n, greatest(1, round_even(CAST(n AS DOUBLE) * 0.2, 0)) AS m FROM cnt),
q AS (SELECT *, greatest(1, floor((n - m) / 4)) AS step FROM p),
f AS (SELECT symbol, CAST(k.k AS INTEGER) AS fold, k.k * step AS te, least(k.k * step + m, n) AS tx
      FROM q JOIN range(1, 4) k(k) ON TRUE)
SELECT s5.symbol, f.fold, s5.sample, s5.origin,
  CASE WHEN s5.sample < f.te THEN 'train' ELSE 'test' END AS role
FROM s5 JOIN f ON f.symbol = s5.symbol AND f.tx > f.te
WHERE s5.sample < f.te OR (s5.sample >= f.te AND s5.sample < f.tx)"""

DELTA_WINDOWS_SQL = f"""{BASE},
{_FEATS}
SELECT symbol, i - 59 AS sample, date AS origin,
  list([close, ret1, sma5, sma10]) OVER ({_W} ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS x,
  close AS last_value,
  list_transform(list(close) OVER ({_W} ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), lambda v: v - close) AS y_delta
FROM feats QUALIFY i >= 59 AND i <= n - 6"""

ADJUSTED = f"""{CUR},
fac AS (SELECT *, CASE WHEN close > 0 AND adj_close > 0 THEN adj_close / close END AS known FROM cur),
adj AS (
  SELECT symbol, date, open * f AS open, high * f AS high, low * f AS low,
         coalesce(adj_close, close * f) AS close, volume, f AS factor
  FROM (SELECT a.*, coalesce(
          (SELECT arg_max(b.known, b.date) FROM fac b WHERE b.symbol = a.symbol AND b.date <= a.date AND b.known IS NOT NULL),
          (SELECT arg_min(b.known, b.date) FROM fac b WHERE b.symbol = a.symbol AND b.date > a.date AND b.known IS NOT NULL), 1.0) AS f
        FROM fac a)
)"""

ADJUSTED_BARS_SQL = f"WITH {ADJUSTED}\nSELECT * FROM adj"

INTRADAY_BARS_SQL = """WITH t AS (SELECT DISTINCT tick_id, symbol, ts, price, size FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)),
b AS (SELECT *, min(CAST(ts AS DATE)) OVER (PARTITION BY symbol) + INTERVAL 0 DAY AS origin FROM t),
k AS (SELECT *, CAST(floor((epoch_us(ts) - epoch_us(origin)) / 3900000000) AS BIGINT) AS bucket FROM b)
SELECT symbol, any_value(origin) + to_minutes(65 * bucket) AS bucket_start,
       (list(price ORDER BY ts, tick_id))[1] AS open, max(price) AS high, min(price) AS low,
       (list(price ORDER BY ts, tick_id))[-1] AS close, CAST(sum(coalesce(size, 0)) AS BIGINT) AS volume, count(*) AS ticks
FROM k GROUP BY symbol, bucket"""

STRATEGY_RETURNS_SQL = f"""WITH {ADJUSTED},
p AS (SELECT symbol, CAST(date AS DATE) AS date, lead(close) OVER (PARTITION BY symbol ORDER BY date) / close AS g
      FROM adj WHERE close > 0),
c AS (SELECT DISTINCT s.symbol, s.model, s.date, s.prob_up, p.g FROM signals s JOIN p ON p.symbol = s.symbol AND p.date = s.date
      WHERE p.g IS NOT NULL AND s.prob_up IS NOT NULL AND NOT isnan(s.prob_up)),
v AS (SELECT *, exp(sum(CASE WHEN prob_up >= 0.5 THEN ln(g) ELSE 0 END) OVER (PARTITION BY symbol, model ORDER BY date)) AS v FROM c),
d AS (SELECT *, 1 - v / greatest(1, max(v) OVER (PARTITION BY symbol, model ORDER BY date)) AS fall FROM v)
SELECT symbol, model, count(*) AS days, count(*) FILTER (WHERE prob_up >= 0.5) AS days_held,
       product(CASE WHEN prob_up >= 0.5 THEN g ELSE 1 END) - 1 AS strategy_return, product(g) - 1 AS hold_return,
       max(fall) AS max_drawdown
FROM d GROUP BY symbol, model"""


ORACLES = {
    "adjust_bars": ADJUSTED_BARS_SQL,
    "intraday_resample": INTRADAY_BARS_SQL,
    "signal_backtest": STRATEGY_RETURNS_SQL,
    "assign_folds": ASSIGNED_FOLDS_SQL,
    "delta_windows": DELTA_WINDOWS_SQL,
    "upsert_bars": CURRENT_BARS_SQL,
    "stream_bars_current": CURRENT_BARS_SQL,
    "order_series": ORDERED_BARS_SQL,
    "prepare_ohlc": CLEAN_SERIES_SQL,
    "validate_bars": BAR_QUALITY_SQL,
    "drop_missing": COMPLETE_PRICES_SQL,
    "fill_forward": FORWARD_FILLED_SQL,
    "fill_backward": BACKWARD_FILLED_SQL,
    "fill_both": BOTH_FILLED_SQL,
    "fill_mean": MEAN_FILLED_SQL,
    "returns": RETURNS_SQL,
    "sma": SMA_SQL,
    "candles_with_ma": CANDLES_SQL,
    "resample_ohlcv_5d": RESAMPLED_5D_SQL,
    "resample_ohlcv_weekly": RESAMPLED_WEEKLY_SQL,
    "resample_ohlcv_monthly": RESAMPLED_MONTHLY_SQL,
    "rolling_box_stats": BOX_STATS_SQL,
    "direction_label": DIRECTION_LABELS_SQL,
    "lead_target": FLAT_SAMPLES_SQL,
    "lookback_windows": LOOKBACK_WINDOWS_SQL,
    "multistep_windows": MULTISTEP_WINDOWS_SQL,
    "latest_window": LATEST_WINDOW_SQL,
    "union_warmup": WARMUP_UNION_SQL,
    "split_chrono": CHRONO_SPLIT_SQL,
    "split_validation": VALIDATION_SPLIT_SQL,
    "split_ratio": RATIO_SPLIT_SQL,
    "split_cutoff": CUTOFF_SPLIT_SQL,
    "scale_minmax": MINMAX_SCALED_SQL,
    "scale_standard": STANDARD_WINDOW_SCALER_SQL,
    "scale_target": TARGET_STEP_SCALER_SQL,
    "scale_by_position": POSITION_SCALER_SQL,
    "expanding_folds": EXPANDING_FOLDS_SQL,
    "walk_forward_folds": WALK_FORWARD_FOLDS_SQL,
    "forecast_naive": NAIVE_FORECASTS_SQL,
    "forecast_moving_average": MOVING_AVERAGE_FORECASTS_SQL,
    "forecast_drift": DRIFT_FORECASTS_SQL,
    "baseline_backtest": BASELINE_BACKTEST_SQL,
    "forecast_metrics": FORECAST_ERRORS_SQL,
    "stream_forecast_metrics": FORECAST_ERRORS_SQL,
    "metrics_by_horizon": ERRORS_BY_STEP_SQL,
    "r2_score": R2_SQL,
    "leaderboard": MODEL_RANKS_SQL,
    "ensemble_combine": ENSEMBLE_SQL,
    "ensemble_metrics": ENSEMBLE_ERRORS_SQL,
    "horizon_profile": HORIZON_PROFILE_SQL,
    "prediction_intervals": DRAW_INTERVALS_SQL,
    "align_forecasts": ALIGNED_FORECASTS_SQL,
    "classification_metrics": DIRECTION_SCORES_SQL,
    "confusion_matrix": DIRECTION_CELLS_SQL,
    "direction_forecast": DIRECTION_CALLS_SQL,
    "loss_curves": LOSS_CURVES_SQL,
    "load_sentiment_scores": DAILY_SENTIMENT_SQL,
    "join_sentiment": BARS_WITH_SENTIMENT_SQL,
    "direction_features": DIRECTION_FEATURES_SQL,
    "score_text": ITEM_SCORES_SQL,
    "score_headlines_daily": NEWS_DAILY_SQL,
    "stream_headline_sentiment": NEWS_DAILY_SQL,
    "stream_raw_bars": TYPED_BARS_SQL,
    "inverse_scale": UNSCALED_PREPARED_WINDOWS_SQL,
}
