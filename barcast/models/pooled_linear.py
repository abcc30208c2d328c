"""One linear forecaster for the samples of all series.

Least squares need no more of the samples than the sums of products of their inputs and targets. Tasks form
these series by series, so no sample is stored or leaves its task, and one pass serves every step ahead.
"""

from __future__ import annotations

import numpy as np

from barcast.models.ridge import LinearModel

#: Ridge penalty on standardised inputs, as ``regParam`` of MLlib's ``LinearRegression``.
PENALTY = 1e-6


def product_sums(X: np.ndarray, Y: np.ndarray) -> np.ndarray:
    """Sums of products of the columns 1, X and Y; those of several sample sets add up."""
    columns = np.column_stack([np.ones(len(X)), X, Y])
    return columns.T @ columns


def solve(sums: np.ndarray, n_outputs: int, penalty: float = PENALTY) -> LinearModel:
    """The model of all samples behind ``sums``; inputs that never vary get no weight."""
    n, p = sums[0, 0], len(sums) - 1 - n_outputs
    mean = sums[0, 1:] / n
    spread = sums[1:, 1:] / n - np.outer(mean, mean)
    deviation = np.sqrt(np.maximum(np.diag(spread), 0.0))
    x_dev, y_dev = deviation[:p], deviation[p:]
    used = np.flatnonzero(x_dev > 0)
    alike = spread[np.ix_(used, used)] / np.outer(x_dev[used], x_dev[used])
    W = np.zeros((n_outputs, p))
    for h in np.flatnonzero(y_dev > 0):
        pull = spread[used, p + h] / (x_dev[used] * y_dev[h])
        found = np.linalg.solve(alike + np.eye(len(used)) * (penalty / y_dev[h]), pull)
        W[h, used] = found * y_dev[h] / x_dev[used]
    return LinearModel(b=mean[p:] - W @ mean[:p], W=W, x_mean=mean[:p], y_center=mean[p:], y_scale=y_dev, dropout=0.0)
