"""Removal of byte strings that occur more than once in a corpus, by suffix arrays over their neighbourhoods.

A suffix array of a whole corpus would have to live on one machine. Here each 400-byte string is sent where
an equal one must be too: it names as its *seed* the smallest hash among the 32-byte strings inside it, so
equal strings name equal seeds. Consecutive strings with one seed form a *context* of a few hundred bytes.

* A seed that occurs once proves its strings unique; their text never moves.
* A context that occurs twice is repeated from end to end.
* Different contexts of one seed are brought together, and a suffix array of them shows which of their
  strings repeat. It is built by two-stage sorting: only suffixes smaller than their successors are sorted
  directly; a scan over the character buckets then puts the others in place. Suffixes next to each other
  with a common prefix of the full length are repeats.
* Seeds with very many different contexts (the edges of a passage that a large share of documents quotes)
  are counted by the digest of each string instead, which Spark aggregates before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import settle, slices, text_or_empty

LENGTH = 400
SEED_BYTES = 32
#: Text handled at once by a task, in bytes.
PIECE, BLOCK = 1 << 19, 1 << 18
#: Contexts of one seed above which its strings are counted by digest.
CROWD = 100

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE = np.uint64((1 << 24) - 1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, PIECE + 2 * LENGTH), _powers(_BASE_INVERSE, PIECE + 2 * LENGTH)


def _string_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width``-byte string of ``text``."""
    n = len(text)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _UP[:n], out=total[1:])
    h = (total[width:] - total[:-width]) * _DOWN[:n - width + 1]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], onward[width - 1:n])


def contexts(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed, first start and number of starts of each context; ``starts`` are the places of whole strings."""
    hashes = _string_hashes(text, SEED_BYTES)
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the leftmost
    at = (_window_minima(ranked, length - SEED_BYTES + 1) & _PLACE).astype(np.int64)[starts]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)])
    return hashes[at[first]].view(np.int64), starts[first], np.diff(np.r_[first, len(starts)])


def _find_contexts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(i, t.as_py(), 0) for i, t in enumerate(batch.column(1)) if len(t.as_buffer() or b"") >= length]
            # long texts are read in pieces that overlap by one string less a byte
            parts = [(i, t[at:at + PIECE + length - 1], at) for i, t, _ in texts for at in range(0, len(t) - length + 1, PIECE)]
            for low, high in slices([len(p[1]) for p in parts], PIECE + length):
                part = parts[low:high]
                joined = b"".join(p[1] for p in part)
                ends = np.cumsum([len(p[1]) for p in part])
                begins = np.r_[0, ends[:-1]]
                starts = np.concatenate([np.arange(b, e - length + 1) for b, e in zip(begins, ends)])
                seeds, first, count = contexts(np.frombuffer(joined, np.uint8), starts, length)
                owner = np.searchsorted(ends, first, side="right")
                view = memoryview(joined)
                digests = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist())]
                rows = np.array([p[0] for p in part])[owner]
                place = first - begins[owner] + np.array([p[2] for p in part])[owner]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(seeds), pa.array(np.array(digests, np.uint64).view(np.int64)),
                     pa.array(place), pa.array(count)], ["id", "seed", "context", "start", "starts"])
    return run


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """Suffixes of ``data`` in order of their first ``depth`` bytes, by two-stage sorting."""
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1]) + 1
    following = np.searchsorted(change, np.arange(n), side="right")
    rises = np.zeros(n, bool)  # suffix smaller than its successor
    known = following < len(change)
    rises[known] = text[change[following[known]]] > text[known]
    direct = np.array(sorted(np.flatnonzero(rises).tolist(), key=lambda i: data[i:i + depth]), np.int64)
    by_char = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []
    for char in range(256):
        queue = [*induced[char], direct[by_char[char]:by_char[char + 1]]]
        while queue:
            here = queue.pop(0)
            # what stands before these suffixes and is larger than they are comes next in its own bucket
            before = here[here > 0] - 1
            before = before[~rises[before]]
            same = before[text[before] == char]
            later = before[text[before] != char]
            if len(later):
                later = later[np.argsort(text[later], kind="stable")]
                cuts = np.flatnonzero(np.diff(text[later])) + 1
                for group in np.split(later, cuts):
                    induced[text[group[0]]].append(group)
            order.append(here)
            if len(same):
                queue.insert(max(0, len(queue) - 1), same)
    return np.concatenate(order)


def repeated_places(data: bytes, eligible: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each eligible place equals one at another eligible place."""
    order = suffix_order(data, length)
    order = order[eligible[order]]
    width = 8 if length % 8 == 0 else 1
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.zeros(len(data), np.uint64)
    for j in range(width):
        words |= padded[j:j + len(data)].astype(np.uint64) << np.uint64(8 * j)
    pairs = np.arange(len(order) - 1)
    for at in range(0, length, width):  # adjacent common prefixes, a word at a time
        pairs = pairs[words[order[pairs] + at] == words[order[pairs + 1] + at]]
    found = np.zeros(len(data), bool)
    found[order[pairs]] = found[order[pairs + 1]] = True
    return found


def _compare_contexts(length: int):
    def block(rows: list[dict]) -> pa.RecordBatch:
        data = b"".join(r["data"] for r in rows)
        eligible = np.zeros(len(data), bool)
        begins = np.cumsum([0, *(len(r["data"]) for r in rows)])
        for b, r in zip(begins, rows):
            eligible[b:b + r["starts"]] = True
        found = repeated_places(data, eligible, length)
        out = []
        for b, r in zip(begins, rows):
            edges = np.flatnonzero(np.diff(np.r_[False, found[b:b + r["starts"]], False]))
            out += [(r["id"], r["start"] + int(x), r["start"] + int(y) - 1) for x, y in edges.reshape(-1, 2)]
        ids, low, high = zip(*out) if out else ((), (), ())
        return ids, low, high

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, kind = [], 0, None
        def flush():
            ids, low, high = block(held)
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["id", "low", "high"])
        for batch in batches:
            kind = batch.schema.field("id").type
            for row in batch.to_pylist():
                if size > BLOCK and row["seed"] != held[-1]["seed"]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row["data"])
        if held:
            yield flush()
    return run


def _string_digests(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                view = memoryview(row["data"])
                digests = [xxhash.xxh3_64_intdigest(view[i:i + length]) for i in range(row["starts"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["id"]] * len(digests), batch.schema.field("id").type), pa.array([row["seed"]] * len(digests), pa.int64()),
                     pa.array(np.array(digests, np.uint64).view(np.int64)),
                     pa.array(range(row["start"], row["start"] + len(digests)), pa.int64())], ["id", "seed", "digest", "low"])
    return run


def repeated_strings(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Ranges ``low`` to ``high`` of places in text ``id`` whose string of ``length`` bytes starts elsewhere too.

    ``texts`` has ``id`` (unique, not null) and ``data`` (binary).
    """
    kind = texts.schema["id"].dataType.simpleString()
    found = settle(texts.mapInArrow(_find_contexts(length), f"id {kind}, seed long, context long, start long, starts long"))
    often = found.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    found = settle(found.join(often, "seed"))
    distinct = settle(found.groupBy("seed", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "starts")).alias("one")))
    whole = (found.join(distinct.where("n > 1").select("seed", "context"), ["seed", "context"])
             .select("id", F.col("start").alias("low"), (F.col("start") + F.col("starts") - 1).alias("high")))

    crowds = distinct.groupBy("seed").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    spots = (distinct.join(crowds, "seed").groupBy("one.id")
             .agg(F.collect_list(F.struct("seed", "contexts", "one.start", "one.starts")).alias("spots")))
    # not settled: the texts are dealt by identifier once, for this join and for the caller's
    pieces = texts.join(spots, "id").select("id", "data", F.explode("spots").alias("s")).select(
        "id", "s.*", F.substring("data", F.col("s.start").cast("int") + 1, (F.col("s.starts") + (length - 1)).cast("int")).alias("data"))
    compared = (pieces.where(F.col("contexts") <= CROWD).drop("contexts").repartition("seed").sortWithinPartitions("seed")
                .mapInArrow(_compare_contexts(length), f"id {kind}, low long, high long"))
    strings = settle(pieces.where(F.col("contexts") > CROWD).mapInArrow(_string_digests(length), f"id {kind}, seed long, digest long, low long"))
    again = strings.groupBy("seed", "digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed", "digest")
    counted = strings.join(again, ["seed", "digest"]).select("id", "low", F.col("low").alias("high"))
    return whole.union(compared).union(counted)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for data, ranges in zip(batch.column(1), batch.column(2)):
                data, spans = data.as_py(), []
                for low, high in sorted((r["low"], r["high"] + length) for r in ranges.as_py() or ()):
                    if spans and low <= spans[-1][1]:
                        spans[-1][1] = max(high, spans[-1][1])
                    else:
                        spans.append([low, high])
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(d.as_buffer()) for d in batch.column(1)], pa.int64()),
                                              pa.array(kept, pa.binary()), pa.array(removed, span)], ["id", "n_bytes", "kept", "removed"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Texts without any byte that a repeated string of ``length`` bytes covers: ``id, n_bytes, kept, removed``.

    Every occurrence goes, judged on the texts as given; strings never cross texts, and overlapping ones
    count. ``kept`` holds the remaining bytes of the UTF-8 text (binary, as a cut may split a character),
    ``removed`` the maximal cut ranges. Null texts count as empty. Identifiers must be unique; rows without
    one are left out. Other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("data"))
    kind = texts.schema["id"].dataType.simpleString()
    ranges = repeated_strings(texts, length).groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    return (texts.join(ranges, "id", "left")
            .mapInArrow(_cut(length), f"id {kind}, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
            .withColumnRenamed("id", id_col))
