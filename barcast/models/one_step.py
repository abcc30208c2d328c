"""One-step forecasters per symbol: fit, score and forecast from one packed series.

Each symbol's filled closes reach a task as one array, and the 60-value windows are views of it there, so no
window crosses to Python. A stored model comes with the scaling bounds it was fitted under and keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.models import ridge
from barcast.models.jobs import spread
from barcast.operators.windows import chrono_cut

#: What a stored forecaster consists of: the bounds of its inputs and of its labels, its training size and its text.
MODEL_COLUMNS = "lo double, hi double, y_lo double, y_hi double, n_train long, model string"
RESULT_COLUMNS = ("symbol string, config_id string, kept boolean, last_date timestamp_ntz, " + MODEL_COLUMNS + ", n_val long, n_test long, "
                  "rmse double, mae double, mape double, naive_rmse double, next_close double, best_epoch int, "
                  "history array<struct<epoch: int, loss: double, val_loss: double>>")
MAPE_EPS = 1e-8


def packed_closes(series: DataFrame, lookback: int, test_size: float) -> DataFrame:
    """One row per symbol with two samples or more: its closes in order, its last date and its train samples."""
    rows = series.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("i", "close"))).alias("rows"), F.max("date").alias("last_date"))
    samples = F.size("rows") - lookback
    return rows.where(samples >= 2).select("symbol", "last_date", F.col("rows.close").alias("closes"), chrono_cut(samples, test_size).alias("cut"))


def _unit(values: np.ndarray, lo: float, hi: float) -> np.ndarray:
    return (values - lo) / (hi - lo if hi > lo else 1.0)


def fit_one_step(series: DataFrame, configs: list[tuple[str, str]], learner=ridge, stored: DataFrame | None = None,
                 lookback: int = 60, test_size: float = 0.2, val_ratio: float | None = None) -> DataFrame:
    """One row per symbol and configuration, as ``RESULT_COLUMNS`` says: its forecaster, test errors and next close.

    ``series`` holds filled closes as ``symbol, i, date, close``. With ``val_ratio`` that share of the newest
    train samples, one at least, is not trained on and goes to the learner for validation. ``stored`` has
    ``symbol, config_id`` and the columns of ``MODEL_COLUMNS``; what it holds is scored (``kept``), and only the
    rest is fitted. A failed fit has a null model and null errors. All errors are in price units.
    """
    data = packed_closes(series, lookback, test_size)
    model_fields = [c.split()[0] for c in MODEL_COLUMNS.split(", ")]
    if stored is not None:
        kept = stored.groupBy("symbol").agg(F.collect_list(F.struct("config_id", *model_fields)).alias("stored"))
        data = data.join(kept, "symbol", "left")

    def run_symbol(row) -> Iterator[dict]:
        closes, cut = np.asarray(row.closes, float), int(row.cut)
        X, y = np.lib.stride_tricks.sliding_window_view(closes, lookback), closes[lookback:]
        n_val = max(1, int(cut * val_ratio)) if val_ratio is not None else 0
        lo, hi = closes[:cut + lookback - 1].min(), closes[:cut + lookback - 1].max()
        base = {"symbol": row.symbol, "model": None, "history": [], "last_date": row.last_date, "n_val": n_val, "n_test": len(y) - cut,
                "naive_rmse": float(np.sqrt(np.mean((y[cut:] - X[cut:-1, -1]) ** 2)))}
        held = {m["config_id"]: m for m in (getattr(row, "stored", None) if getattr(row, "stored", None) is not None else [])}
        prep = None
        for config_id, config in configs:
            out, found = {**base, "config_id": config_id, "kept": config_id in held}, None
            try:
                if out["kept"]:
                    out.update({k: held[config_id][k] for k in model_fields})
                    found = learner.load(out["model"]) if out["model"] else None
                elif cut > n_val:
                    out.update(lo=lo, hi=hi, n_train=cut - n_val)
                    prep = prep or learner.prepare(_unit(X[:cut - n_val], lo, hi), y[:cut - n_val], "none", "minmax")
                    held_out = {"validation": (_unit(X[cut - n_val:cut], lo, hi), y[cut - n_val:cut])} if n_val else {}
                    found = learner.solve(prep, config, **held_out)
                    y_lo, width = y[:cut - n_val].min(), np.ptp(y[:cut - n_val])
                    out.update(model=learner.dump(found), y_lo=y_lo, y_hi=y_lo + width)
                if found is not None:
                    forecasts = learner.predict(found, _unit(X[cut:], out["lo"], out["hi"]))[:, 0]
                    if not np.isfinite(forecasts).all():
                        raise ValueError("forecasts are not finite")
                    error = np.abs(y[cut:] - forecasts[:-1])
                    out.update(rmse=float(np.sqrt(np.mean(error ** 2))), mae=float(error.mean()), next_close=float(forecasts[-1]),
                               mape=float(100 * np.mean(error / (np.abs(y[cut:]) + MAPE_EPS))), best_epoch=getattr(found, "best_epoch", None) or None,
                               history=[dict(zip(("epoch", "loss", "val_loss"), e)) for e in getattr(found, "history", [])])
            except (ValueError, np.linalg.LinAlgError):
                out["model"] = None
            yield out

    names = T.StructType.fromDDL(RESULT_COLUMNS).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame(list(run_symbol(row)), columns=names).astype({"n_train": "Int64", "best_epoch": "Int32"})

    return spread(data, "symbol").mapInPandas(run, RESULT_COLUMNS)
