"""Source mixing, exact search and web archives against brute force and round trips."""

import hashlib
import io
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from barcast.llm import mixing, pivot_search, warc


def share(budget, children):
    """Water-filling by bisection: children are (capacity, weight)."""
    low, high = 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(min(c, mid * w) for c, w in children) < budget else (low, mid)
    return [min(c, high * w) for c, w in children]


def test_budgets_flow_to_siblings_before_ancestors(spark):
    leaves = {("web", "en", "a"): 1000, ("web", "en", "b"): 10, ("web", "de", "a"): 40, ("books", "en", "c"): 30, ("books", "fr", "d"): 5}
    weights = {("web",): 1.0, ("books",): 3.0, ("web", "en", "a"): 2.0}
    rows, i = [], 0
    for (domain, lang, source), n in leaves.items():
        for _ in range(n):
            rows.append((i, "w", domain, lang, source, 1))
            i += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, budget long")
    levels = {c: F.col(c) for c in ("domain", "lang", "source")}
    drawn = mixing.mix_sources(docs, levels, weights=weights, total_tokens=600, max_epochs=4, epoch_col="epoch").cache()
    got = {tuple(r)[:3]: r["count"] for r in drawn.groupBy("domain", "lang", "source").count().collect()}

    expected = {}
    def descend(path, budget):
        names = sorted({k[len(path)] for k in leaves if k[:len(path)] == path})
        caps = [(4 * sum(n for k, n in leaves.items() if k[:len(path) + 1] == (*path, x)), weights.get((*path, x), 1.0)) for x in names]
        for name, part in zip(names, share(budget, caps)):
            if len(path) == 2:
                expected[(*path, name)] = part
            else:
                descend((*path, name), part)
    descend((), 600)
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - v) <= 1 for k, v in expected.items())
    # an epoch never repeats a document, and a later one starts only when the earlier is complete
    assert drawn.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert {tuple(r)[:3]: r.n for r in drawn.where("epoch = 0").groupBy("domain", "lang", "source").agg(F.count("*").alias("n")).collect()} == {
        k: min(leaves[k], got[k]) for k in leaves}


def test_weightless_categories_lose_no_budget(spark):
    """What a category of weight 0 holds goes to its relatives, in the same branch first."""
    rows = [(i, "w", "web" if i < 900 else "books", "en" if i < 600 or i >= 900 else "de") for i in range(1900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string")
    levels = {"domain": F.col("domain"), "lang": F.col("lang")}
    drawn = mixing.mix_sources(docs, levels, weights={("web", "en"): 0.0}, total_tokens=1600, max_epochs=1)
    assert {tuple(r)[:2]: r["count"] for r in drawn.groupBy("domain", "lang").count().collect()} == {("web", "de"): 300, ("books", "en"): 1000}
    drawn = mixing.mix_sources(docs, levels, weights={("web", "en"): 0.0}, total_tokens=1100, max_epochs=1)
    assert {tuple(r)[:2]: r["count"] for r in drawn.groupBy("domain", "lang").count().collect()} == {("web", "de"): 300, ("books", "en"): 800}
    assert mixing.mix_sources(docs, levels, weights={("web",): 0.0, ("books",): 0.0}).count() == 0


def test_large_vectors_take_part(spark):
    vectors = {0: [1.0, 2.0], 1: [3e9, 1.0], 2: [-4e9, 7.0], 3: [600_000.0, 0.5], 4: [1e200, 0.0], 5: [3.0, 3.0], 6: [3e9, 1.5]}
    docs = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    scaled = {i: [int(256 * x) for x in v] for i, v in vectors.items()}
    got = {}
    for r in pivot_search.top_k(docs, docs.select("vec_id"), k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query, q in scaled.items():
        scores = sorted(((-sum(a * b for a, b in zip(q, v)), i) for i, v in scaled.items() if i != query))[:3]
        assert got[query] == [(i, max(-2**63, min(2**63 - 1, -s))) for s, i in scores]


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None, None, 1), (2, "", "en", "a", 1), (3, "x" * 9, "en", None, 1), (3, "x" * 9, "en", None, 1), (4, "a b c", "de", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, weight long")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    drawn = mixing.mix_sources(docs, levels, max_epochs=1)
    assert drawn.columns == docs.columns and sorted(r.doc_id for r in drawn.collect()) == [3, 3, 4]
    assert mixing.mix_sources(docs.limit(0), levels).count() == 0


def test_slices_of_a_large_leaf(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_DOCS", 7)
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 5 + 1).cast("int")).alias("text"))
    tokens = sum(r.doc_id % 5 + 1 for r in mixing.mix_sources(docs, {"all": F.lit("x")}, total_tokens=777).collect())
    assert 777 <= tokens < 782


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_top_k_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(pivot_search, "BLOCK", 90)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 12))
    rows = [(i, [float(x) for x in centres[i % 9] + spread * rng.normal(size=12)], i) for i in range(400)]
    rows += [(400 + i, rows[i * 50][1], 0) for i in range(8)]
    good = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    rows += [(500, None, 1), (550, [None] * 12, 1), (600, [float("nan")] * 12, 1), (650, [float("inf")] + [0.0] * 11, 1), rows[3]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score long")
    expected = set()
    for q in (i for i in good if i % 50 == 0):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = pivot_search.top_k(vectors, vectors.where("vec_id % 50 = 0").select("vec_id"))
    assert {tuple(r) for r in got.collect()} == expected
    few = vectors.where("vec_id in (50, 51, 500)")
    assert pivot_search.top_k(few, few).count() == 2
    assert pivot_search.top_k(vectors.limit(0), vectors).count() == 0


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    rng = random.Random(1)
    html = ["".join(rng.choices("<p>é \r\n\x00", k=rng.choice([0, 20, 99, 300, 5000]))) for _ in range(60)]
    html += [None, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "y" * 100, html[5], "\r\n\r\n" * 50]
    rows = [(i * 11 % 97, f"http://example.org/{i} a\n" if i % 7 else None, h, i) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, archive long").repartition(3)
    index = warc.write_archives(pages, scratch)
    got = {r.page_id: r for r in warc.read_archives(index, scratch).collect()}
    data = {i: (h or "").encode() for i, _, h, _ in rows}
    assert got.keys() == data.keys()
    for i, d in data.items():
        first = min(k for k, v in data.items() if v == d)
        refers = first if len(d) >= 100 and first != i else None
        r = got[i]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(d), hashlib.sha256(d).hexdigest(), refers)
        assert r.record_type == ("response" if refers is None else "revisit") and (r.payload == d if refers is None else r.payload is None)
    # any Zstandard reader sees one stream of records
    name = index.first().archive
    with open(f"{scratch}/{name}", "rb") as file:
        stream = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
    assert stream.startswith(b"WARC/1.1\r\n") and stream.count(b"WARC-Record-ID") == index.where(F.col("archive") == name).count()
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch), scratch).count() == 0
