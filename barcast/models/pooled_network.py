"""Training of a classifying network on the rows of all symbols: every pass over the rows is a Spark job.

The network is that of MLlib's ``MultilayerPerceptronClassifier``: sigmoid layers, then softmax, weights in its order.
Training lowers its mean cross entropy by L-BFGS on all rows. Rows are kept packed into blocks, so a pass costs
little more than its matrix products, and only sums of gradients reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame

#: Rows of a block; their activations stay in a core's cache.
BLOCK_ROWS = 2048
MEMORY = 10
#: Training ends when the loss has changed by less than this share of the first loss over ``PATIENCE`` steps.
TOLERANCE = 1e-6
PATIENCE = 20
LINE_STEPS = 20


def layers_of(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and biases of every layer, as views of the flat weights."""
    layers, at = [], 0
    for rows, columns in zip(sizes, sizes[1:]):
        end = at + rows * columns
        layers.append((weights[at:end].reshape(rows, columns), weights[end:end + columns]))
        at = end + columns
    return layers


def loss_and_gradient(weights: np.ndarray, sizes: list[int], X: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Summed cross entropy of the rows and its gradient, in the precision of ``weights``."""
    layers, gradient = layers_of(weights, sizes), np.empty_like(weights)
    inputs = [X]
    for matrix, bias in layers[:-1]:
        z = inputs[-1] @ matrix
        z += bias
        np.negative(z, out=z)
        np.exp(z, out=z)
        z += 1
        inputs.append(np.reciprocal(z, out=z))
    scores = inputs[-1] @ layers[-1][0] + layers[-1][1]
    scores -= scores.max(axis=1, keepdims=True)
    delta = np.exp(scores)
    total = delta.sum(axis=1, keepdims=True)
    delta /= total
    rows = np.arange(len(X))
    loss = float((np.log(total[:, 0]) - scores[rows, labels]).sum(dtype=float))
    delta[rows, labels] -= 1
    into = layers_of(gradient, sizes)
    for k in range(len(layers) - 1, -1, -1):
        np.matmul(inputs[k].T, delta, out=into[k][0])
        np.sum(delta, axis=0, out=into[k][1])
        if k:
            delta = delta @ layers[k][0].T
            delta *= inputs[k]
            delta *= 1 - inputs[k]
    return loss, gradient


def packed_rows(rows: DataFrame, inputs: list[str], label: str) -> DataFrame:
    """Blocks of rows as bytes, dealt evenly to tasks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            X, labels = batch[inputs].to_numpy(np.float32), batch[label].to_numpy(float)
            if np.isnan(X).any() or np.isnan(labels).any():
                raise ValueError("training rows must not miss inputs or labels")
            starts = range(0, len(X), BLOCK_ROWS)
            yield pd.DataFrame({"x": [X[at:at + BLOCK_ROWS].tobytes() for at in starts],
                                "y": [labels[at:at + BLOCK_ROWS].astype(np.int8).tobytes() for at in starts]})

    blocks = rows.select(*inputs, label).mapInPandas(run, "x binary, y binary")
    return blocks.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def minimise(objective: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int) -> np.ndarray:
    """L-BFGS with steps that lower the loss enough and flatten its slope (the weak Wolfe conditions)."""
    x, (loss, gradient) = start, objective(start)
    first, losses, pairs = abs(loss), [loss], []
    for _ in range(max_iter):
        direction, factors = -gradient, []
        for s, y in reversed(pairs):
            factors.append(s @ direction / (s @ y))
            direction = direction - factors[-1] * y
        if pairs:
            s, y = pairs[-1]
            direction = direction * (s @ y / (y @ y))
        for (s, y), factor in zip(pairs, reversed(factors)):
            direction = direction + (factor - y @ direction / (s @ y)) * s
        slope = gradient @ direction
        if not slope < 0:
            break
        low, high, step, found = 0.0, np.inf, 1.0 if pairs else 1 / np.linalg.norm(gradient), None
        for _ in range(LINE_STEPS):
            new_loss, new_gradient = objective(x + step * direction)
            if not new_loss <= loss + 1e-4 * step * slope:
                high = step
            else:
                found = step, new_loss, new_gradient
                if new_gradient @ direction >= 0.9 * slope:
                    break
                low = step
            step = (low + high) / 2 if high < np.inf else 2 * step
        if not found:
            break
        step, loss, new_gradient = found
        change, bend = step * direction, new_gradient - gradient
        x, gradient = x + change, new_gradient
        if change @ bend > 0:
            pairs = [*pairs, (change, bend)][-MEMORY:]
        losses = [*losses, loss][-PATIENCE:]
        if max(losses) - loss <= TOLERANCE * first:
            break
    return x


def train(rows: DataFrame, inputs: list[str], label: str, sizes: list[int], start: np.ndarray, max_iter: int) -> np.ndarray:
    """Weights of the network after up to ``max_iter`` steps from ``start`` on all ``rows``."""
    # an RDD, since its jobs start faster than queries and there is one for every step
    blocks = packed_rows(rows, inputs, label).rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        single = weights.astype(np.float32)

        def run(part: Iterator[tuple[bytes, bytes]]) -> Iterator[tuple[float, int, np.ndarray]]:
            loss, n, gradient = 0.0, 0, np.zeros(len(single))
            with np.errstate(over="ignore"):
                for x, y in part:
                    labels = np.frombuffer(y, np.int8)
                    more, slope = loss_and_gradient(single, sizes, np.frombuffer(x, np.float32).reshape(len(labels), -1), labels)
                    loss, n, gradient = loss + more, n + len(labels), gradient + slope
            yield loss, n, gradient

        losses, counts, gradients = zip(*blocks.mapPartitions(run).collect())
        if not sum(counts):
            raise ValueError("training needs rows")
        return sum(losses) / sum(counts), sum(gradients) / sum(counts)

    try:
        return minimise(objective, start, max_iter)
    finally:
        blocks.unpersist()
