"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

1. Each text becomes its set of five-word shingles and a signature of 128 minima. Texts with the same set
   collapse to one representative, so copies are never compared.
2. Signatures are cut into 32 bands of four. Two sets of similarity 0.75 share a band with probability
   0.999995. Members of a band bucket are candidates.
3. A candidate pair's signatures are compared 32 values at a time. After each batch the pair is dropped
   if the posterior probability that its similarity reaches the threshold is under ``MISS``.
4. Survivors are confirmed on their full shingle sets.

Buckets never emit all their pairs. Members are first compared with one pivot of the bucket, in a few
rounds with different pivots, and linked documents merge into components. Only members of different
components can still matter; they are paired last. A bucket in which many components remain is cut again
by a second band that its members must share as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.common import TableFolder, slices
from barcast.llm.components import connected_components

WORDS = 5
HASHES, BANDS, BATCH = 128, 32, 32
MISS = 1e-7
PIVOT_ROUNDS = 2

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SALTS = np.random.default_rng(1).integers(1, 2**63, size=(2, HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a whole text.

    A-Z are lower-cased and words are runs of characters other than ASCII white space. A shorter text is
    one shingle; one without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    shingles = np.full(len(tokens) - width + 1, width, np.uint64)
    for j in range(width):
        shingles = _mixed(shingles + h[j:j + len(shingles)])
    return np.unique(shingles)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The 128 smallest permuted hashes of a non-empty set, 32 bits each."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        low = np.minimum(low, (shingles[at:at + 2048] * _SALTS[0] + _SALTS[1]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32)


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, -1).T:
        keys = _mixed(keys + column)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, sets, signatures, keys = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            counts.append(len(shingles))
            signature = minhash(shingles) if len(shingles) else None
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(None if signature is None else signature.tobytes())
            keys.append(None if signature is None else band_keys(signature))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "set_hash", "signature", "bands"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = pa.array([shingle_set(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["id", "shingles"])


def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """For each batch end, the fewest equal minima with which a pair may still reach ``threshold``.

    With a uniform prior the similarity after m matches of n follows Beta(m + 1, n - m + 1); its upper tail
    is the chance of at most m successes in n + 1 draws.
    """
    def tail(m: int, n: int) -> float:
        return sum(math.comb(n + 1, i) * threshold**i * (1 - threshold)**(n + 1 - i) for i in range(m + 1))
    return [next(m for m in range(n + 1) if tail(m, n) >= miss or m == n) for n in range(BATCH, HASHES + 1, BATCH)]


def _screen(threshold: float):
    bounds = least_matches(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in (2, 3))
            alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
            for k, least in enumerate(bounds):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def _confirm(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                    same.append(False)
                    continue
                shared = len(np.intersect1d(x, y, assume_unique=True))
                same.append(shared >= threshold * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))
    return run


def confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, threshold: float, tables: TableFolder) -> DataFrame:
    """The pairs ``a, b`` whose sets reach ``threshold``: screened by signatures, then checked in full."""
    kind = pairs.select("a", "b").schema

    def beside(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(table.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return rows.select("a", "b", f"{column}_a", f"{column}_b")

    screened = beside(signatures, pairs, "signature").mapInArrow(_screen(threshold), kind)
    return beside(sets, tables.keep("screened", screened), "shingles").mapInArrow(_confirm(threshold), kind)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.75) -> DataFrame:
    """One row per input row: ``id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest identifier reachable over links of similarity ``threshold`` or more;
    ``kept`` marks the row that has it as its own. Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows of one identifier share its component. Other columns are ignored.
    """
    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = whole.schema["id"].dataType.simpleString()
    tables = TableFolder(docs.sparkSession)
    sketches = tables.keep("sketches", whole.mapInArrow(_sketch, f"id {kind}, n_shingles long, set_hash binary, signature binary, bands array<long>"))
    copies = (sketches.where("set_hash is not null").groupBy("set_hash")
              .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    same = tables.keep("same", sketches.select("id", "n_shingles", "set_hash").join(copies, "set_hash", "left")
                  .select("id", "n_shingles", F.coalesce("first_id", "id").alias("first_id")))

    texts = (sketches.where("set_hash is not null").join(copies, "set_hash", "left")
             .where("first_id is null or first_id = id").select("id", "signature", "bands"))
    keys = texts.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = tables.keep("members", keys.join(shared, "key").select("id", "key").distinct())
    candidates = tables.keep("candidates", members.select("id").distinct())
    signatures = tables.keep("signatures", sketches.select("id", "signature").join(candidates, "id").dropDuplicates(["id"]))
    tables.drop("sketches")
    sets = tables.keep("sets", whole.join(candidates, "id").mapInArrow(_pack, f"id {kind}, shingles binary").dropDuplicates(["id"]))

    labels, links = candidates.withColumn("label", F.col("id")), None
    for turn in range(PIVOT_ROUNDS + 1):
        labelled = tables.keep("labelled", members.join(labels, "id"))
        mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                            F.min(F.struct((F.xxhash64("id", F.lit(turn)) if turn else F.col("id")).alias("place"), "id", "label")).alias("pivot"))
        mixed = mixed.where("low <> high").select("key", F.col("pivot.id").alias("pivot"), F.col("pivot.label").alias("pivot_label"))
        open_members = labelled.join(mixed, "key")
        if turn < PIVOT_ROUNDS:
            # of a document's pivots, the one it meets in most bands is the most similar
            pairs = (open_members.where("label <> pivot_label").groupBy("id", "pivot").agg(F.count(F.lit(1)).alias("bands"))
                     .groupBy("id").agg(F.max_by("pivot", F.struct("bands", "pivot")).alias("pivot"))
                     .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())
        else:
            pairs = cross_pairs(open_members.select("id", "label").distinct(), sets, threshold, tables)
        found = confirmed(pairs, signatures, sets, threshold, tables)
        links = tables.keep("links", found if links is None else links.union(found))
        merged = connected_components(links, tables)
        labels = tables.keep("labels", candidates.join(merged, "id", "left").select("id", F.coalesce("component", "id").alias("label")))

    tables.drop(*[name for name in tables.places if name not in ("same", "labels")])
    return (same.join(labels.where("label <> id").withColumnRenamed("id", "first_id"), "first_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("label", "first_id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def _explode_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(s.as_py(), np.int64) for s in batch.column(2)]
        for low, high in slices([len(s) for s in sets], 100_000):
            sizes = [len(s) for s in sets[low:high]]
            rows = pa.array(np.repeat(np.arange(low, high), sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(sets[low:high]))],
                ["id", "label", "size", "shingle"])


def cross_pairs(remaining: DataFrame, sets: DataFrame, threshold: float, tables: TableFolder) -> DataFrame:
    """Distinct pairs ``a, b`` of documents in different components that may reach ``threshold``.

    Documents that quote one passage share band buckets without being similar. So the rarest shingles
    decide here: if two sets are similar enough, their ``size - ceil(threshold * size) + 1`` rarest
    shingles, in one order for all, have one in common. No similar pair is lost, and a passage that many
    documents quote is never among the rarest unless it makes up most of a text.
    """
    kind = remaining.schema["id"].dataType.simpleString()
    shingles = tables.keep("shingles", remaining.join(sets, "id").select("id", "label", "shingles")
                      .mapInArrow(_explode_sets, f"id {kind}, label {kind}, size long, shingle long"))
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.col("n").asc_nulls_first(), "shingle"))
    rarest = tables.keep("rarest", shingles.join(shared, "shingle", "left").withColumn("place", place)
                    .where(F.col("place") <= F.col("size") - F.ceil(threshold * F.col("size")) + 1)
                    .where("n is not null").select("id", "label", "shingle", "size", (F.col("size") - F.col("place") + 1).alias("left")))
    a, b = (rarest.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "label", "size", "left")]) for side in "ab")
    # from the first shared shingle on, both sets must still hold as many as similar sets share
    enough = F.least("left_a", "left_b") + 1e-6 >= (F.col("size_a") + F.col("size_b")) * (threshold / (1 + threshold))
    return (a.join(b, "shingle").where("label_a < label_b").where(enough)
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())
