"""Training of the network that classifies the rows of all symbols."""

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from barcast.models.pooled_network import loss_and_gradient, minimise
from barcast.plans.direction import fit_classifier

SIZES = [2, 6, 2]


def mean_loss(weights, X, labels):
    return loss_and_gradient(np.asarray(weights, float), SIZES, X, labels)[0] / len(X)


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(0)
    X, labels, weights = rng.normal(size=(30, 2)), rng.integers(0, 2, 30), rng.normal(size=32)
    _, gradient = loss_and_gradient(weights, SIZES, X, labels)
    steps = np.eye(32) * 1e-6
    slopes = [(loss_and_gradient(weights + s, SIZES, X, labels)[0] - loss_and_gradient(weights - s, SIZES, X, labels)[0]) / 2e-6 for s in steps]
    assert np.allclose(gradient, slopes, atol=1e-5)


def test_minimum_of_a_bent_valley():
    def valley(x):
        a, b = x
        return (1 - a) ** 2 + 100 * (b - a * a) ** 2, np.array([-2 * (1 - a) - 400 * a * (b - a * a), 200 * (b - a * a)])
    assert np.allclose(minimise(valley, np.array([-1.2, 1.0]), 100), 1, atol=1e-2)


def test_network_learns_as_well_as_mllib_without_its_passes(spark, monkeypatch):
    rng = np.random.default_rng(1)
    X = rng.uniform(0, 1, (3000, 2))
    labels = ((X[:, 0] > 0.5) != (X[:, 1] > 0.5)).astype(int)
    rows = spark.createDataFrame([(float(a), float(b), int(c), "train") for (a, b), c in zip(X, labels)], "a double, b double, label int, split string")
    whole = MultilayerPerceptronClassifier(layers=SIZES, seed=7, maxIter=100).fit(
        spark.createDataFrame([(Vectors.dense(x), float(c)) for x, c in zip(X.tolist(), labels)], ["features", "label"]))
    seen, fit = [], MultilayerPerceptronClassifier._fit
    monkeypatch.setattr(MultilayerPerceptronClassifier, "_fit", lambda self, data: seen.append(data.count()) or fit(self, data))
    model = fit_classifier(rows, ["a", "b"], hidden=(6,))
    assert seen == [1, 1]
    assert mean_loss(model.stages[-1].weights.toArray(), X, labels) < mean_loss(whole.weights.toArray(), X, labels) + 0.02
