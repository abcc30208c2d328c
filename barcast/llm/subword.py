"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The transducer is compiled from a model file: the normaliser maps spaces to the piece mark, each piece is
an arc with its negated score as weight, and characters outside the vocabulary pass through byte arcs.
Composing it with a text gives a lattice whose cheapest path, with weights added along a path and the
smaller kept where paths meet, is the encoding.

For a model trained by pair merging, not every path is a legal result: the arc automaton then also
remembers the last piece, and two pieces may follow each other only if merging their joint text leaves
exactly those two. One legal path remains, the one that pair merging gives.

No piece crosses from a word to the mark of the next one or to punctuation, so the lattice splits there,
and each worker keeps the paths of the words it has seen.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
#: Words whose paths a worker keeps. Common words come early; later ones are searched each time.
KNOWN_WORDS = 600_000
NORMAL, BYTE, UNIGRAM, BPE = 1, 6, 1, 2


class Transducer:
    """A compiled SentencePiece model. Only identity normalisation is supported; others raise an error."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models with identity normalisation are supported")
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.merging = proto.trainer_spec.model_type == BPE
        self.prefix = MARK if proto.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.weights = [-p.score for p in proto.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        self.byte_weight = max(self.weights) + 10
        self.longest = max(map(len, self.ids))
        #: Length of the longest piece that begins with some three characters.
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 0))
        self.surface = [p.piece.encode() if p.type == NORMAL else b"" for p in proto.pieces]
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        self.words = self._splitter()
        self.paths: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _splitter(self) -> Callable[[str], list[str]]:
        """Cuts a text where no piece can lie across: before the mark of a word, and where a word meets punctuation."""
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            return lambda text: [text]
        is_word = str.isalnum
        joined = {re.escape(a + b) for piece in self.ids for a, b in zip(piece.lstrip(MARK), piece.lstrip(MARK)[1:])
                  if is_word(a) != is_word(b)}
        plain = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+").findall
        finer = re.compile(rf"{MARK}*(?:[^\W_]+|(?:_|[^\w{MARK}])+)|{MARK}+").findall
        # neighbours that some piece joins all the same, such as a raised digit and a full stop
        joins = re.compile("|".join(sorted(joined))).search if joined else lambda text: None
        return lambda text: plain(text) if joins(text) else finer(text)

    def _merged(self, text: str) -> list[str]:
        """Pieces that pair merging leaves: the best-scored neighbours join first, the leftmost among equals."""
        parts = list(text)
        while True:
            best = min(((self.weights[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids),
                       default=None)
            if best is None:
                return parts
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether pair merging can leave these two pieces side by side."""
        legal = self.pairs.get((before, piece))
        if legal is None:
            if len(self.pairs) > KNOWN_WORDS:
                self.pairs.clear()
            legal = self.pairs[before, piece] = self._merged(before + piece) == [before, piece]
        return legal

    def _cheapest(self, word: str) -> list[str]:
        """Pieces on the cheapest path: each position keeps the smaller of the sums that meet there."""
        best: list[tuple[float, int]] = [(0.0, 0)] + [(math.inf, 0)] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                known = self.ids.get(word[start:end])
                if known is not None or end - start == 1:
                    cost = best[start][0] + (self.byte_weight if known is None else self.weights[known])
                    best[end] = min(best[end], (cost, start))
        pieces, end = [], len(word)
        while end:
            pieces.append(word[best[end][1]:end])
            end = best[end][1]
        return pieces[::-1]

    def _only(self, word: str) -> list[str]:
        """Pieces on the one legal path of a merging model.

        As no two legal paths exist, the first complete one is the cheapest, and a position reached once
        without success can be ruled out.
        """
        ids, pairs, reach, size = self.ids, self.pairs, self.reach, len(word)
        pieces, start, before, ruled_out = [], 0, "", set()
        end = reach.get(word[:3], 2)
        while start < size:
            if end > size:
                end = size
            while end > start:
                piece = word[start:end]
                if (piece in ids or end - start == 1) and end not in ruled_out and (
                        not before or pairs.get((before, piece)) or self.follows(before, piece)):
                    break
                end -= 1
            if end > start:
                pieces.append(piece)
                start, before = end, piece
                end += reach.get(word[end:end + 3], 2)
            else:
                ruled_out.add(start)
                end = start - 1
                start -= len(pieces.pop())
                before = pieces[-1] if pieces else ""
        return pieces

    def path(self, word: str) -> bytes:
        """Identifiers on the cheapest legal path through the lattice of one word, as 32-bit integers."""
        pieces = self._only(word) if self.merging else self._cheapest(word)
        try:
            return array("i", [self.ids[p] for p in pieces]).tobytes()
        except KeyError:
            spell = (lambda p: [self.bytes[b] for b in p.encode()]) if self.bytes else lambda p: [self.unknown]
            return array("i", [i for p in pieces for i in ([self.ids[p]] if p in self.ids else spell(p))]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        paths, out = self.paths, []
        for word in self.words(self.prefix + text.replace(" ", MARK)):
            found = paths.get(word)
            if found is None:
                found = self.path(word)
                if len(paths) < KNOWN_WORDS:
                    paths[word] = found
            out.append(found)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _shipped(docs: DataFrame, model_path: str) -> Broadcast:
    with open(model_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast({"model": file.read()})


def _compiled(shared: Broadcast) -> Transducer:
    """The worker's own transducer, kept in its copy of the broadcast value with the paths it has found."""
    if "transducer" not in shared.value:
        shared.value["transducer"] = Transducer(shared.value["model"])
    return shared.value["transducer"]


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the piece identifiers of each whole text in ``ids_col`` (array of int).

    Null and empty texts give no pieces. A piece mark written in a text counts as a space, as the format
    has it. Every row and column is kept; ``ids_col`` replaces a column of that name.
    """
    shared = _shipped(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _compiled(shared)
        for batch in batches:
            # identifiers outgrow the text, so a batch leaves in parts
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = [model.encode(t.as_py() or "") for t in part.column(text_col)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
                kept = [c for c in part.schema.names if c != ids_col]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), ids], [*kept, ids_col])

    kept = docs.drop(ids_col)
    return docs.mapInArrow(run, kept.withColumn(ids_col, F.array().cast("array<int>")).schema)


def decode(tokens: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text that each list of identifiers spells in ``text_col``; null gives an empty text."""
    shared = _shipped(tokens, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _compiled(shared)
        for batch in batches:
            texts = [model.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column(ids_col)]
            kept = [c for c in batch.schema.names if c != text_col]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, text_col])

    kept = tokens.drop(text_col)
    return tokens.mapInArrow(run, kept.withColumn(text_col, F.lit("")).schema)
