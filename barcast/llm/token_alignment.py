"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both encode the same text, a byte-level BPE tokenizer (A) and a SentencePiece model (B). For each, a dictionary
maps the byte offset at which a token ends to the token's number. The offsets in both dictionaries cut the two
lists of identifiers into groups that spell the same bytes; within a group, overlapping tokens are linked.

Neither tokenizer joins a word to the next one across a single space, so a text falls into chunks that can be
aligned one by one, and each worker keeps the alignment of common chunks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.common import TableFolder, beside_texts, slices

MARK = "▁"
#: Chunks whose alignment a worker keeps, and the longest of them. Others are aligned each time.
KNOWN_CHUNKS, KNOWN_LENGTH = 300_000, 48
#: Characters of text that are encoded, and whose alignments leave a worker, together.
BATCH_CHARS = 1_000_000
#: Linked pairs up to which the table of their counts is sent to all executors.
SENT_PAIRS = 1_000_000

#: Groups as text, the packed links, and the numbers of tokens A and B; None where the tokens do not spell the text.
Alignment = tuple[str, bytes, int, int] | None


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: visible Latin-1 signs are themselves, the rest follow from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def align_ids(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> tuple[str, bytes]:
    """Groups of two token lists that spell the same bytes, as text ``a1,a2|b1;a3|b2``, and all links ``a << 32 | b``."""
    a_ends, b_ends = list(accumulate(a_sizes)), list(accumulate(b_sizes))
    a_index, b_index = dict(zip(a_ends, count(1))), dict(zip(b_ends, count(1)))
    groups, links, i, j = [], array("q"), 0, 0
    for end in sorted(a_index.keys() & b_index.keys()):
        next_i, next_j = a_index[end], b_index[end]
        groups.append(f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))}")
        # the token that ends first gives way to its successor; both end together only at the end of the group
        while i < next_i and j < next_j:
            links.append(a[i] << 32 | b[j])
            if a_ends[i] < b_ends[j]:
                i += 1
            elif b_ends[j] < a_ends[i]:
                j += 1
            else:
                i, j = i + 1, j + 1
        i, j = next_i, next_j
    return ";".join(groups), links.tobytes()


class Aligner:
    """Both tokenizers with the bytes of their tokens. Special tokens written in a text are plain text."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one thread
        self.bpe = Tokenizer.from_str(bpe_json)
        self.bpe.encode_special_tokens = True
        signs = byte_of_sign()
        self.a_bytes = {i: bytes(signs[s] for s in token) if set(token) <= signs.keys() else token.encode()
                        for token, i in self.bpe.get_vocab().items()}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace(MARK, " ").encode()
                        for i, name in enumerate(names)]
        self.splits = (not any(MARK in name.lstrip(MARK) for name in names)
                       and "ByteLevel" in type(self.bpe.pre_tokenizer).__name__)
        self.known: dict[str, Alignment] = {}

    def _fresh(self, chunks: list[str]) -> Iterator[Alignment]:
        """Alignments of chunks that begin with a space, which model B adds by itself."""
        encoded = self.bpe.encode_batch(chunks, add_special_tokens=False)
        for chunk, a, b in zip(chunks, encoded, self.pieces.encode([c[1:] for c in chunks], num_threads=1)):
            a, plain = a.ids, chunk.encode()
            spelled_a, spelled_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if b"".join(spelled_a) == plain == b"".join(spelled_b):
                yield *align_ids(a, b, list(map(len, spelled_a)), list(map(len, spelled_b))), len(a), len(b)
            else:
                yield None

    def align(self, texts: list[str]) -> list[Alignment]:
        """One alignment per text; None for empty texts and those that the tokens do not spell."""
        split = re.compile(r"(?<=\S)(?= \S)").split if self.splits else lambda text: [text]
        cut = [split(f" {text}") if text else [] for text in texts]
        missing = list({chunk for chunks in cut for chunk in chunks if chunk not in self.known})
        found = dict(zip(missing, self._fresh(missing)))
        out = []
        for chunks in cut:
            parts = [found[c] if c in found else self.known[c] for c in chunks]
            if not parts or None in parts:
                out.append(None)
                continue
            groups, links, n_a, n_b = zip(*parts)
            out.append((";".join(groups), b"".join(links), sum(n_a), sum(n_b)))
        for chunk, alignment in found.items():
            if len(self.known) >= KNOWN_CHUNKS:
                break
            if len(chunk) <= KNOWN_LENGTH:
                self.known[chunk] = alignment
        return out


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row: ``id, n_a, n_b, n_groups, n_links, groups, pairs, times``.

    ``groups`` writes the alignment as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each distinct linked pair of the
    text once, as ``a << 32 | b``, and ``times`` how often it is linked. Null and empty texts, and texts that
    either tokenizer does not give back byte for byte, have no tokens. Other columns are ignored.
    """
    with open(bpe_path, encoding="utf-8") as bpe, open(piece_path, "rb") as pieces:
        shared = docs.sparkSession.sparkContext.broadcast((bpe.read(), pieces.read()))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for low, high in slices(list(map(len, texts)), BATCH_CHARS):
                rows, pairs, times = [], [], []
                for alignment in aligner.align(texts[low:high]):
                    groups, links, n_a, n_b = alignment or ("", b"", 0, 0)
                    pair, n = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                    rows.append((n_a, n_b, groups.count(";") + 1 if groups else 0, len(links) // 8, groups))
                    pairs.append(pair)
                    times.append(n)
                ends = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
                *numbers, groups = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), *(pa.array(n, pa.int64()) for n in numbers), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pairs))),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times).astype(np.int64)))], [id_col, *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n_docs, best``: how many rows link each pair, and whether no other pair of its token A is linked in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs"))
    # a token has at most as many partners as the other vocabulary has tokens
    highest = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n_docs", (F.col("n_docs") == highest).alias("best"))


def rate_links(aligned: DataFrame, tables: TableFolder) -> DataFrame:
    """``aligned`` without ``pairs`` and ``times``, but with ``n_best`` and ``count_sum`` of its links over all rows.

    ``n_best`` counts the links that are the most frequent one of their token A, ties included; ``count_sum``
    adds up how many rows hold each link. ``aligned`` is written to ``tables`` first, so texts are encoded once.
    """
    rows = tables.keep("aligned", aligned.withColumn("__row", F.monotonically_increasing_id()))
    counts = beside_texts(tables.keep("pairs", pair_counts(rows)), SENT_PAIRS)
    links = rows.select("__row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("__row", "link.pairs", "link.times")
    rated = links.join(counts, links["pairs"] == counts["pair"]).groupBy("__row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))

    def or_zero(column: str) -> Column:
        return F.coalesce(column, F.lit(0).cast("long")).alias(column)

    kept = [F.col(f"`{c}`") for c in aligned.columns if c not in ("pairs", "times")]
    return rows.join(rated, "__row", "left").select(*kept, or_zero("n_best"), or_zero("count_sum"))
