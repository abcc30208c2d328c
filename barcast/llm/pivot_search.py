"""Exact top-k search by inner product with a pivot table.

Every vector is stored with its distances to a set of pivots. By the triangle inequality, the distance of
a query and a candidate is at least the largest difference between their distances to one pivot, and with
both lengths known that bounds their inner product from above. Candidates are evaluated in the order of
their bounds until the next bound falls below the k-th best score, so no possible answer is skipped.

Queries and candidates are packed into blocks of bounded size, and each pair of blocks is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.common import settle

PIVOTS, PIVOT_SAMPLE = 32, 2000
QUERY_BLOCK, BLOCK = 512, 4096
SCALE = 256
#: Range of a score. Longer ones are computed exactly all the same.
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next one is farthest from those chosen so far."""
    chosen = [0] if len(sample) else []
    near = np.full(len(sample), np.inf)
    while chosen and len(chosen) < min(count, len(sample)):
        near = np.minimum(near, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(np.argmax(near)))
    return sample[chosen]


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles, as Python integers where 64 bits don't suffice."""
    largest = max(np.abs(rows).max(initial=0), np.abs(query).max(initial=0), 1.0)
    if largest < 2.0**62 / largest / max(len(query), 1):
        return rows.astype(np.int64) @ query.astype(np.int64)
    factors = [int(q) for q in query]
    return np.array([sum(int(v) * q for v, q in zip(row, factors)) for row in rows] + [None], object)[:-1]


def as_double(score: int) -> float:
    try:
        return float(score)
    except OverflowError:
        return float("inf") if score > 0 else float("-inf")


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, near_queries: np.ndarray, block: np.ndarray,
                  ids: np.ndarray, near_block: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the identifiers and scores of its ``k`` best candidates in a block."""
    apart = np.zeros((len(queries), len(block)))
    for p in range(near_block.shape[1]):
        np.maximum(apart, np.abs(near_queries[:, p, None] - near_block[None, :, p]), out=apart)
    lengths = (block ** 2).sum(axis=1)
    for i, query in enumerate(queries):
        own = (query ** 2).sum()
        slack = 1 + 1e-9 * (own + lengths)  # rounding of the distances
        bounds = (own + lengths - apart[i] ** 2) / 2 + slack
        bounds[np.isnan(bounds)] = np.inf  # distances beyond the range of doubles bound nothing
        bounds[ids == query_ids[i]] = -np.inf
        order = np.argsort(-bounds)
        order = order[bounds[order] > -np.inf]
        best, scores, at, step = order[:0], np.empty(0, np.int64), 0, 64
        while at < len(order) and (len(best) < k or bounds[order[at]] >= scores[-1]):
            part = order[at:at + step]
            best = np.r_[best, part]
            scores = np.r_[scores, inner_products(block[part], query)]
            top = np.array(sorted(range(len(best)), key=lambda j: (-scores[j], ids[best[j]]))[:k]) if scores.dtype == object else np.lexsort((ids[best], -scores))[:k]
            best, scores, at, step = best[top], scores[top], at + step, step * 2
        yield query_ids[i], ids[best], scores


def top_k(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows of ``vectors`` with the highest inner product for each query.

    Components become floor(256 x), so scores are exact integers. ``queries`` holds identifiers of rows of
    ``vectors``; a query is no candidate of its own. Ties go to the smaller identifier. Rows that are null or
    hold a null or non-finite component take no part. A score that 64 bits can't hold is written as the nearest
    one they can, and such scores rank by their double. Shorter vectors count as filled up with zeros. A
    repeated row is a candidate once; of different vectors with one identifier the smallest counts.
    """
    # doubles hold whole numbers of any size, and large ones have no fraction
    whole = F.transform(vector_col, lambda x: F.when(F.abs(x) < 2.0**50, F.floor(x.cast("double") * SCALE).cast("double")).otherwise(x.cast("double") * SCALE))
    usable = F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < float("inf"), F.lit(False)))
    clean = settle(vectors.where(usable & F.col(id_col).isNotNull())
                   .select(F.col(id_col).cast("long").alias("id"), whole.alias("vector")).groupBy("id").agg(F.min("vector").alias("vector")))
    total, width = clean.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = width or 0

    def filled(rows) -> np.ndarray:
        out = np.zeros((len(rows), width))
        for i, row in enumerate(rows):
            out[i, :len(row)] = row
        return out

    sample = clean.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").collect()
    pivots = choose_pivots(filled([r.vector for r in sample]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = filled(batch.column(1).to_pylist())
            near = np.stack([np.sqrt(((data - p) ** 2).sum(axis=1)) for p in pivots], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in data], pa.binary()),
                                              pa.array([v.tobytes() for v in near], pa.binary())], ["id", "vector", "near"])

    def blocks(rows: DataFrame, count: int, size: int, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-count // size))))
        return (rows.groupBy(number.alias(f"{name}_block"))
                .agg(F.collect_list(F.struct("id", "vector", "near")).alias(name)))

    packed = settle(clean.mapInArrow(pack, "id long, vector binary, near binary"))
    asked = settle(packed.join(queries.select(F.col(id_col).cast("long").alias("id")).distinct(), "id"))
    asked_count = asked.count()
    # every query block meets every candidate block once
    work = (blocks(packed, total, BLOCK, "candidates")
            .withColumn("queries_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, (asked_count - 1) // QUERY_BLOCK)).cast("long"))))
            .join(blocks(asked, asked_count, QUERY_BLOCK, "queries"), "queries_block").select("candidates", "queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def arrays(cell: pa.StructArray):
            ids = cell.field("id").to_numpy()
            data, near = (np.frombuffer(b"".join(cell.field(n).to_pylist()), t) for n, t in (("vector", float), ("near", float)))
            return data.reshape(len(ids), width), ids, near.reshape(len(ids), len(pivots))
        for batch in batches:
            for candidates, asked_cell in zip(batch.column(0), batch.column(1)):
                block, ids, near = arrays(candidates.values)
                found = list(best_of_block(*arrays(asked_cell.values), block, ids, near, k))
                scores = [s for f in found for s in f[2].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array([max(LOWEST, min(HIGHEST, s)) for s in scores], pa.int64()),
                     pa.array([as_double(s) for s in scores], pa.float64())], ["query_id", "id", "score", "size"])

    place = Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("size"), "id")
    return (work.mapInArrow(search, "query_id long, id long, score long, size double")
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
