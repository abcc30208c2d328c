"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

The split pattern cuts a text into words, and each word is merged on its own. The leaves of the tree hold the
rank of the pair that starts at each live position; every inner node holds the smallest rank below it, the
leftmost one on ties. The root thus names the next merge, which changes three leaves at most, so a word of n
bytes takes O(n log n) steps. A run of a million letters without a space is no special case.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import slices

#: The public split pattern of the vocabulary files: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose identifiers a worker keeps, and the longest of them. Others are merged each time.
KNOWN_WORDS, KNOWN_LENGTH = 500_000, 64
#: Above every rank.
NO_PAIR = 1 << 32
#: Characters of text whose identifiers leave a worker together.
BATCH_CHARS = 4_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: each line holds a token in base 64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.read().splitlines())}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Identifiers of one non-empty word: the pair of lowest rank merges first, the leftmost among equals."""
    n = len(word)
    size = 1 << (n - 1).bit_length()
    none = NO_PAIR * size
    tree = [none] * (2 * size)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def update(start: int, end: int | None) -> None:
        """Set the pair at ``start``, whose second token stops at ``end``; None if no pair starts there."""
        rank = None if end is None else ranks.get(word[start:end])
        k = size + start
        tree[k] = none if rank is None else rank * size + start
        while k > 1:
            low = min(tree[k], tree[k ^ 1])
            k >>= 1
            if tree[k] == low:
                break
            tree[k] = low

    for i in range(n - 1):
        rank = ranks.get(word[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    while size > 1 and tree[1] < none:
        start = tree[1] % size
        gone = after[start]
        end = after[start] = after[gone]
        update(gone, None)
        update(start, after[end] if end < n else None)
        if end < n:
            before[end] = start
        if start:
            update(before[start], end)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[word[start:after[start]]])
        start = after[start]
    return ids


class Codec(dict):
    """Encodes and decodes texts. As a mapping, it gives the packed identifiers of a word and keeps common ones."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        self.ranks, self.words = ranks, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        known = self.ranks.get(data)
        packed = array("i", merge(data, self.ranks) if known is None else [known]).tobytes()
        if len(self) < KNOWN_WORDS and len(word) <= KNOWN_LENGTH:
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.words(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c != name]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], [*kept, name])


def encode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token identifiers of each whole text in ``ids_col`` (array of int).

    Strings that look like special tokens are plain text. Null and empty texts give no tokens. Every row and
    column is kept, repeated rows too; ``ids_col`` replaces a column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value, pattern)
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            for low, high in slices(list(map(len, texts)), BATCH_CHARS):
                found = [codec.encode(t) for t in texts[low:high]]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield _with_column(batch.slice(low, high - low), ids_col, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))))

    return docs.mapInArrow(run, docs.drop(ids_col).withColumn(ids_col, F.array().cast("array<int>")).schema)


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that each list of identifiers spells in ``bytes_col``; null gives no bytes.

    Single tokens may end inside a character, so the result is binary. An unknown identifier raises an error.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            sizes = [len(ids.values) if ids.is_valid else 0 for ids in batch.column(ids_col)]
            for low, high in slices(sizes, BATCH_CHARS):
                part = batch.slice(low, high - low)
                spelled = [codec.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in part.column(ids_col)]
                yield _with_column(part, bytes_col, pa.array(spelled, pa.binary()))

    return tokens.mapInArrow(run, tokens.drop(bytes_col).withColumn(bytes_col, F.lit(b"")).schema)


def ids_digest(tokens: DataFrame, ids_col: str = "token_ids", digest_col: str = "ids_sha256") -> DataFrame:
    """``tokens`` with the SHA-256 of each list of identifiers, as little-endian unsigned 32-bit integers, in place of the list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(ids.values.to_numpy().astype("<u4").tobytes() if ids.is_valid else b"").hexdigest()
                       for ids in batch.column(ids_col)]
            yield _with_column(batch.drop_columns([ids_col]), digest_col, pa.array(digests, pa.string()))

    return tokens.mapInArrow(run, tokens.drop(ids_col, digest_col).withColumn(digest_col, F.lit("")).schema)
