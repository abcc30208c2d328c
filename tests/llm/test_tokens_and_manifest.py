"""Byte-level BPE, token alignment and the hash tree, against plain versions of each."""

import hashlib
import os
import random
import zlib

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm import byte_bpe, queries, token_alignment
from barcast.llm.common import TableFolder
from barcast.llm.merkle import merkle_proofs
from barcast.session import read_table

ODD = [None, "", " ", "a", "  a  b ", "a\n\n b\t c", "<|endoftext|> <s> </s> <0x41>", "x▁y", "日本語 text", "😀é́ x", "\x00\x01 \x1c \x85b", "it's 'll",
       "ab" * 5000, " " * 3000 + "x", "same words same words", "same words same words", " x　y ", "don't\r\nstop!!  ?"]


def random_texts(n: int) -> list[str]:
    draw = random.Random(4)
    signs = "ab  \n\t'stréß日😀1.,e"
    return ["".join(draw.choice(signs if i % 5 else signs + "▁") for _ in range(draw.randrange(60))) for i in range(n)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_byte_tokens_equal_the_public_codec(spark, folder):
    ranks = byte_bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    codec = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + random_texts(3000)
    # a column that bears the name of the result is replaced
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    tokens = byte_bpe.encode(docs, f"{folder}/byte_bpe_50k.tiktoken")
    for row in byte_bpe.decode(tokens, f"{folder}/byte_bpe_50k.tiktoken").collect():
        assert row.token_ids == codec.encode_ordinary(texts[row.doc_id] or ""), repr(texts[row.doc_id])[:80]
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
    assert byte_bpe.encode(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_merging_takes_the_leftmost_of_equal_pairs():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 300, b"aaa": 301}
    assert byte_bpe.merge(b"aaaaa", ranks) == [300, 301]
    assert byte_bpe.merge(b"aaa", {**ranks, b"aaa": 299}) == [299]


def plain_alignment(text, bpe, pieces):
    """Groups and links from byte ranges of all tokens, every pair of tokens compared."""
    plain = (" " + text).encode()
    signs = token_alignment.byte_of_sign()
    a = bpe.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    a_bytes = [bytes(signs[s] for s in bpe.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(a_bytes) != plain or b"".join(b_bytes) != plain:
        return None

    def ranges(tokens):
        at = 0
        for t in tokens:
            yield at, at + len(t)
            at += len(t)
    ra, rb = list(ranges(a_bytes)), list(ranges(b_bytes))
    cuts = sorted({e for _, e in ra} & {e for _, e in rb})
    groups, low = [], 0
    for high in cuts:
        groups.append(",".join(str(i) for i, (_, e) in zip(a, ra) if low < e <= high) + "|" + ",".join(str(i) for i, (_, e) in zip(b, rb) if low < e <= high))
        low = high
    links = [(i, j) for i, (s, e) in zip(a, ra) for j, (u, v) in zip(b, rb) if s < v and u < e]
    return len(a), len(b), groups, links


def test_alignment_equals_a_comparison_of_all_tokens(spark, folder):
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    texts = [t if t is None or len(t) < 5000 else t[:300] for t in ODD] + random_texts(400)
    # two rows share an identifier, and both count as documents
    docs = spark.createDataFrame([(max(i, 1), t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    expected = [plain_alignment(t, bpe, pieces) if t else None for t in texts]
    held, highest = {}, {}
    for e in expected:
        for pair in set(e[3]) if e else ():
            held[pair] = held.get(pair, 0) + 1
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    wanted = sorted((max(i, 1), *((0,) * 6 if e is None else (e[0], e[1], len(e[2]), len(e[3]), sum(held[p] == highest[p[0]] for p in e[3]), sum(held[p] for p in e[3]))),
                     "" if e is None else ";".join(e[2])) for i, e in enumerate(expected))
    aligned = token_alignment.align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    rated = token_alignment.rate_links(aligned, TableFolder(spark)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert sorted(map(tuple, rated.collect())) == wanted
    assert sum(e is None for e in expected) < len(texts) // 2
    assert token_alignment.rate_links(aligned.limit(0), TableFolder(spark)).count() == 0


def plain_tree(rows, lowered):
    """The expected rows of the hash tree, built in memory."""
    def leaf(r):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))

    def climb(hashes, now):
        """Last node, and per entry its siblings from below and what its present digest folds to."""
        paths, at, folded = [""] * len(hashes), list(range(len(hashes))), list(now)
        while len(hashes) > 1:
            runs = [hashes[i:i + 16] for i in range(0, len(hashes), 16)]
            for k, i in enumerate(at):
                run, place = runs[i // 16], i % 16
                paths[k] += "".join(run[:place] + run[place + 1:])
                folded[k] = sha("".join(run[:place]) + folded[k] + "".join(run[place + 1:]))
                at[k] = i // 16
            hashes = [sha("".join(r)) for r in runs]
        return hashes[0], paths, folded
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots, out = [], []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0], leaf(r)))
        now = [leaf((*r[:4], r[4].translate(LOWER)) if r[4] and lowered(r[0]) else r) for r in own]
        subroot, paths, folded = climb([leaf(r) for r in own], now)
        subroots.append(subroot)
        out.append((own, paths, folded))
    result = []
    for number, (own, paths, folded) in enumerate(out):
        for r, path, fold in zip(own, paths, folded):
            root, above, last = climb(subroots, [fold if i == number else s for i, s in enumerate(subroots)])
            result.append((r[0], leaf(r), subroots[number], root, sha(path + above[number]), last[number], last[number] == root))
    return result


LOWER = {ord(c): ord(c) + 32 for c in queries.CAPITALS}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3}, {"a": 17, None: 1, "ä": 300}, {f"s{i}": i % 4 + 1 for i in range(40)}])
def test_tree_and_proofs_equal_a_plain_version(spark, sizes):
    rows, number = [], 0
    for source, n in sizes.items():
        for i in range(n):
            number += 1
            rows.append((number, source, None if i % 5 else "en", i, [None, "", "Some TEXT É", "lower", "x" * 70_000 + "Y"][i % 5]))
    rows += rows[:2]  # repeated rows have leaves of their own
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string")
    lowered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.translate("text", queries.CAPITALS, queries.CAPITALS.lower())).otherwise(F.col("text"))
    found = merkle_proofs(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"text": lowered})
    expected = plain_tree(rows, lambda i: zlib.crc32(str(i).encode()) % 5 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_tree_of_an_empty_table(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").limit(0)
    assert merkle_proofs(docs, ["doc_id", "text"]).count() == 0
