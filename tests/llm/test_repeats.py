"""Exact copies, repeated passages, near duplicates and boilerplate lines against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barcast.llm import line_dedup, near_dedup, suffix_dedup
from barcast.llm.common import TableFolder
from barcast.llm.components import connected_components
from barcast.llm.exact_dedup import exact_dedup
from barcast.llm.line_dedup import drop_boilerplate
from barcast.llm.near_dedup import near_duplicates
from barcast.llm.suffix_dedup import remove_repeats, suffix_order

DOCS = "doc_id long, text string, source string, count long"


def made_up_texts(seed=3):
    """Invented texts with copies, edits, shared passages, ties and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeäß", k=rng.randint(1, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(rng.randint(1, 260)) for _ in range(40)]
    passage = prose(90)
    for i in range(30):
        base = texts[i % 8].split(" ")
        for _ in range(rng.randint(0, 6)):
            base[rng.randrange(len(base))] = rng.choice(words)
        texts.append(" ".join(base))
        texts.append(prose(rng.randint(1, 60)) + " " + passage + "\n" + prose(rng.randint(1, 60)))
    texts += [None, "", " \t\n", "one", "one", "ONE", "a b c", "a  b\tc", "x" * 1500, "xy" * 700, "é" * 500,
              texts[0], texts[0].upper(), texts[1].replace(" ", "\n\n"), passage, passage[:399], "tail " + passage[-420:]]
    return [(i * 7 % 1009, t, None, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def test_exact_copies(spark, texts):
    groups = {}
    for i, text, *_ in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    docs = spark.createDataFrame(texts, DOCS).repartition(5)
    assert {tuple(r) for r in exact_dedup(docs, runs=9, fan_in=2).collect()} == expected
    assert exact_dedup(docs.limit(0)).count() == 0


def test_exact_copies_of_a_repeated_row(spark):
    docs = spark.createDataFrame([(1, "a", None, 1), (1, "a", None, 1)], DOCS)
    assert [tuple(r)[:4] for r in exact_dedup(docs).collect()] == [(1, 1, 2, True)] * 2


@pytest.mark.parametrize("crowd", [500, 2])
def test_repeated_passages(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    seen = {}
    data = {i: (t or "").encode() for i, t, *_ in texts}
    for i, d in data.items():
        for at in range(len(d) - 399):
            seen.setdefault(d[at:at + 400], []).append((i, at))
    covered = {i: np.zeros(len(d), bool) for i, d in data.items()}
    for places in seen.values():
        for i, at in places if len(places) > 1 else ():
            covered[i][at:at + 400] = True
    assert sum(c.any() for c in covered.values()) > 20
    docs = spark.createDataFrame(texts, DOCS).repartition(5)
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert got.keys() == data.keys()
    for i, d in data.items():
        assert bytes(got[i].kept) == bytes(np.frombuffer(d, np.uint8)[~covered[i]]), i
        assert len(got[i].removed) == int((np.diff(np.r_[0, covered[i].astype(int)]) == 1).sum())
    assert remove_repeats(docs.limit(0)).count() == 0


def test_pieces_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECE", 1000)
    rng = random.Random(5)
    long = "".join(rng.choices("abcdef", k=9000))
    docs = spark.createDataFrame([(1, long, None, 1), (2, "z" + long[3000:3700] + "z", None, 1)], DOCS)
    got = {r.doc_id: [tuple(s) for s in r.removed] for r in remove_repeats(docs).collect()}
    assert got == {1: [(3000, 3700)], 2: [(1, 701)]}


@pytest.mark.parametrize("data", [b"banana", b"a", b"aaaaaaa", b"abababab", b"mississippi" * 5, bytes(range(256)) * 2])
def test_suffix_order(data):
    order = suffix_order(data, 1000).tolist()
    assert order == sorted(range(len(data)), key=lambda i: data[i:])


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts, threshold=75):
    sets = {i: shingles(t) for i, t, *_ in texts}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("pivot_rounds", [2, 0])
def test_near_duplicates(spark, texts, monkeypatch, pivot_rounds):
    monkeypatch.setattr(near_dedup, "PIVOT_ROUNDS", pivot_rounds)
    docs = spark.createDataFrame(texts, DOCS).repartition(5)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_components(texts)
    assert near_duplicates(docs.limit(0)).count() == 0


def screened_out(similarity, bounds):
    """Probability that a pair of this similarity fails at any of the batch ends."""
    alive, lost = np.ones(1), 0.0
    batch = np.array([math.comb(near_dedup.BATCH, m) * similarity**m * (1 - similarity)**(near_dedup.BATCH - m) for m in range(near_dedup.BATCH + 1)])
    for least in bounds:
        alive = np.convolve(alive, batch)
        lost += alive[:least].sum()
        alive[:least] = 0
    return lost


def test_screening_hardly_loses_a_link():
    assert screened_out(0.75, near_dedup.least_matches(0.75)) < 1e-6


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(129, 50), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), TableFolder(spark)).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 50 for i in [50, *range(100, 130)]}}


@pytest.mark.parametrize("sent_lines", [1000, 0])
def test_boilerplate_matches_brute_force(spark, monkeypatch, sent_lines):
    monkeypatch.setattr(line_dedup, "SENT_LINES", sent_lines)
    rng = random.Random(5)
    rows = [(i % 290, rng.choice([None, "", "\n".join(rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(rng.randint(1, 9)))]),
             rng.choice(["hot"] * 5 + ["b", "c", None]), i) for i in range(300)] + [(999, "word " * 200_000 + "\na", "hot", 1)]
    pages, holders = Counter(r[2] for r in rows), Counter()
    for _, text, site, _ in rows:
        holders.update((site, line.strip(" ")) for line in {x.strip(" ") for x in (text or "").split("\n")})

    def cleaned(text, site):
        if text is None or site is None:
            return text
        return "\n".join(x for x in text.split("\n") if not x.strip(" ") or holders[site, x.strip(" ")] <= max(2, 0.1 * pages[site]))

    got = Counter(map(tuple, drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()))
    assert got == Counter((i, cleaned(text, site), site, n) for i, text, site, n in rows)
    assert drop_boilerplate(spark.createDataFrame([], DOCS)).count() == 0


def test_boilerplate(spark):
    rows = [(i, f"Menu \nstory {i}\n\nend {i % 9}", "a", i) for i in range(100)]
    rows += [(200 + i, "Menu\nother", "b", 1) for i in range(5)] + [(300, "Menu", None, 1), (301, None, "a", 1)]
    got = {r.doc_id: (r.text, r.dropped, r["count"]) for r in
           drop_boilerplate(spark.createDataFrame(rows, DOCS), ratio=0.2, dropped_col="dropped").collect()}
    assert got[4] == ("story 4\n\nend 4", 1, 4)          # on every page of the site
    assert got[200] == ("", 2, 1)                         # on every page of a small site
    assert got[300] == ("Menu", 0, 1) and got[301] == (None, 0, 1)
    assert len(got) == len(rows)


@pytest.mark.parametrize("pages, holding, dropped", [(2, 2, 0), (3, 3, 1), (9, 3, 1), (9, 2, 0), (50, 6, 1), (50, 5, 0), (200, 21, 1), (200, 20, 0)])
def test_the_share_of_pages_decides_at_every_size(spark, pages, holding, dropped):
    rows = [(i, f"story {i}" + "\nMenu" * (i < holding), "a", 1) for i in range(pages)]
    got = drop_boilerplate(spark.createDataFrame(rows, DOCS), dropped_col="dropped").collect()
    assert sum(r.dropped for r in got) == dropped * holding
