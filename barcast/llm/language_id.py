"""Language identification from character n-grams.

Texts become sparse TF-IDF vectors of hashed character n-grams. A multinomial logistic regression is
trained on them with the follow-the-regularised-leader rule and an elastic-net penalty (McMahan et al.,
2013), then one temperature is fitted on texts kept aside, so that scores are probabilities.

N-gram document counts cover every training text. The regression itself is fitted on at most
``sample_per_language`` texts of each language, taken in an order that depends only on their identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.common import slices

FEATURES = 1 << 15
MAX_N = 3
#: Characters handled at once by a task.
PIECE = 1 << 20
UNDETERMINED = "und"


def ngram_counts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hashed features of its character 1- to 3-grams and their counts."""
    for text in texts:
        total = np.zeros(FEATURES, np.int64)
        for at in range(0, len(text), PIECE):
            # pieces overlap so that no n-gram is lost; those that start in the overlap belong to the next piece
            piece = text[at:at + PIECE + MAX_N - 1].lower()
            chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
            h = np.zeros(len(chars), np.uint32)
            for n in range(1, MAX_N + 1):
                h = (h[:len(chars) - n + 1] ^ chars[n - 1:]) * np.uint32(0x9E3779B1)
                total += np.bincount((h[:PIECE] >> np.uint32(17)).astype(np.int64), minlength=FEATURES)
        found = np.flatnonzero(total)
        yield found, total[found]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for found, _ in ngram_counts([t for t in (x.as_py() for x in batch.column(0)) if has_letter(t)]):
            total[found] += 1
            texts += 1
    if texts:
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, found]), pa.array(np.r_[texts, total[found]])], ["feature", "n"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(lang, *next(ngram_counts([t]))) for lang, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if has_letter(t)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1].astype(np.int32).tobytes() for r in rows], pa.binary()),
             pa.array([r[2].astype(np.int32).tobytes() for r in rows], pa.binary())], ["lang", "features", "counts"])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[found]
        return (x / max(np.linalg.norm(x), 1e-12)) @ self.weights[found]

    def probabilities(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        z = self.scores(found, counts) / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()


def fit_ftrl(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 4,
             alpha: float = 2.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-4) -> np.ndarray:
    """Weights (features x classes) after ``epochs`` seeded passes over sparse ``(features, values)`` vectors."""
    z, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(rows=slice(None)):
        shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[rows])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            found, values = vectors[i]
            w = weights(found)
            scores = values @ w
            p = np.exp(scores - scores.max())
            p /= p.sum()
            p[labels[i]] -= 1
            gradient = values[:, None] * p
            step = (np.sqrt(squares[found] + gradient**2) - np.sqrt(squares[found])) / alpha
            z[found] += gradient - step * w
            squares[found] += gradient**2
    return weights()


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, by golden-section-like refinement of a log grid."""
    def loss(t: float) -> float:
        z = scores / t
        top = z.max(axis=1)
        return float((np.log(np.exp(z - top[:, None]).sum(axis=1)) + top - z[np.arange(len(z)), labels]).mean())
    low, high = -4.0, 4.0
    for _ in range(6):
        grid = np.linspace(low, high, 9)
        at = int(np.argmin([loss(np.exp(g)) for g in grid]))
        low, high = grid[max(0, at - 1)], grid[min(8, at + 1)]
    return float(np.exp((low + high) / 2))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_per_language: int = 800) -> LanguageModel:
    """Fit a model on the labelled rows of ``docs``; rows without a language or a letter teach nothing.

    The driver receives the document count of each hashed n-gram and the vectors of the bounded sample. A fifth of the sample serves
    only to fit the temperature. Without any usable row the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = (labelled.select("text").mapInArrow(_document_counts, "feature long, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    frequency = dict(zip(counts["feature"], counts["n"]))
    texts = frequency.pop(-1, 0)
    df = np.zeros(FEATURES)
    df[np.array(list(frequency), np.int64)] = list(frequency.values())
    idf = np.log((1 + texts) / (1 + df)) + 1

    place = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (labelled.where(F.length("text") > 0).select("id", "lang").withColumn("place", F.row_number().over(place))
              .where(F.col("place") <= sample_per_language).select("id"))
    sample = (labelled.join(chosen.distinct(), "id").select("lang", "text", "id")
              .mapInArrow(lambda batches: _vectors(b.select(["lang", "text"]) for b in batches), "lang string, features binary, counts binary")
              .toPandas().sort_values(["lang", "features", "counts"]))
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)))
    labels = np.searchsorted(languages, sample["lang"].to_numpy(str))
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    pairs = [(np.frombuffer(f, np.int32), np.frombuffer(c, np.int32)) for f, c in zip(sample["features"], sample["counts"])]
    aside = np.arange(len(pairs)) % 5 == 4
    vectors = []
    for found, n in pairs:
        x = (1 + np.log(n)) * idf[found]
        vectors.append((found, x / np.linalg.norm(x)))
    model.weights = fit_ftrl([v for v, a in zip(vectors, aside) if not a], labels[~aside], len(languages))
    if aside.any():
        model.temperature = fit_temperature(np.array([v @ model.weights[f] for (f, v), a in zip(vectors, aside) if a]), labels[aside])
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the most probable language of each whole text and its probability.

    Texts that are null or hold no letter, and all texts if the model knows no language, are ``und`` with
    score 0. Ties go to the first language by name. Every row and column is kept; the two new columns
    replace columns of those names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shared.value)
        for batch in batches:
            langs, scores = [], []
            for low, high in slices([1] * len(batch), 1000):
                for text in batch.column(text_col).slice(low, high - low).to_pylist():
                    if not has_letter(text) or not known.languages:
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    p = known.probabilities(*next(ngram_counts([text])))
                    best = int(np.argmax(p))
                    langs.append(known.languages[best])
                    scores.append(float(p[best]))
            kept = [c for c in batch.schema.names if c not in (lang_col, score_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*kept, lang_col, score_col])

    kept = docs.drop(lang_col, score_col)
    return docs.mapInArrow(run, kept.withColumns({lang_col: F.lit(""), score_col: F.lit(0.0)}).schema)


def held_out(id_col: str) -> Column:
    """Whether a row is kept from training: a quarter of all rows, by a checksum of the identifier."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
