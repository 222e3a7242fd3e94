"""Encode and decode texts with a public SentencePiece model as a weighted transducer.

The transducer is a chain of three: the normaliser writes a text with word marks,
the piece automaton reads it and emits piece ids, and characters outside the
vocabulary go through arcs that emit their bytes. An arc between two pieces weighs
nothing if merging would leave the two as they are side by side, and infinitely much
otherwise. The tropical shortest path, the one whose weights add up to the least, is
then the only finite one, and equals the model's own encoding. No piece continues past
the start of a word, so the path of a text is made of those of its words, and worker
processes keep the paths of words they have seen lately.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField
from sentencepiece import sentencepiece_model_pb2

from ledgerwatch.llm.batches import add_columns

MODEL = "piece_bpe_32k.model"
MARK = "▁"
NEVER = float("inf")
#: Words that a worker remembers as used lately, and pairs of pieces. As many older words stay until these are full again.
REMEMBERED = 200_000


class PieceTransducer:
    """Compiled from a byte-pair model file with byte fallback and identity normalisation.

    Other models, and those with user-defined pieces, raise a ``ValueError``.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError(f"{path}: only byte-pair models with byte fallback and identity normalisation can be compiled")
        self.prefix = " " if rules.add_dummy_prefix else ""
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError(f"{path}: user-defined pieces can't be compiled")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.ranks = {p.piece: -p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError(f"{path}: pieces across words can't be compiled")
        self.emitted = {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        # Pieces that merging never makes can't be on a path.
        self.ids = {p: i for p, i in self.ids.items() if len(p) == 1 or self.halves_of(p)[0]}
        # A piece outside the vocabulary never merges, so one of these joins anything.
        self.pieces = {i: p for p, i in self.ids.items()} | dict.fromkeys(self.byte_ids.values(), "\n")
        long: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                long.setdefault(piece[:3], set()).add(len(piece))
        self.long = {start: sorted(sizes, reverse=True) for start, sizes in long.items()}
        characters = set("".join(self.ids))
        # Line ends and tabs are in no piece, so words may be cut there as well.
        apart = "".join(c for c in "\n\r\t" if c not in characters)
        self.word = re.compile(f"[{apart}]| *[^ {apart}]+| +" if apart else " *[^ ]+| +")
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.weights: dict[tuple[str, str], bool] = {}

    def halves_of(self, piece: str) -> tuple[str, str]:
        """The two parts whose merging makes ``piece``; empty ones if merging never gets there."""
        halves = self.halves.get(piece)
        if halves is None:
            parts = list(piece)
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            halves = self.halves[piece] = tuple(parts) if len(parts) == 2 else ("", "")
        return halves

    def free(self, before: str, piece: str) -> bool:
        """Whether the arc from one piece to the next weighs nothing rather than infinitely much.

        Goes back through the merges that made the two, the latest first. The parts that
        touched at any time must not have been due to merge before the next of these.
        """
        left, right, next_merge = before, piece, NEVER
        while self.ranks.get(left + right, NEVER) >= next_merge:
            made_left = self.ranks[left] if len(left) > 1 else -1
            made_right = self.ranks[right] if len(right) > 1 else -1
            if made_left == made_right == -1:
                return True
            if made_left > made_right:
                next_merge, left = made_left, self.halves_of(left)[1]
            else:
                # Of equal merges the left one comes first, and the parts touch left of this one.
                next_merge, right = made_right + 0.5, self.halves_of(right)[0]
        return False

    def path(self, word: str) -> list[str]:
        """The pieces of the shortest path through ``word``, longer pieces tried first.

        Characters outside the vocabulary stand for themselves and touch nothing.
        """
        path, dead, at, below, before = [], set(), 0, NEVER, ""
        ids, weights, long, n = self.ids, self.weights, self.long, len(word)
        while at < n:
            for size in (*long.get(word[at : at + 3], ()), 2, 1):
                end = at + size
                piece = word[at:end]
                if piece not in ids:
                    if size > 1:
                        continue
                elif before:
                    weight = weights.get((before, piece))
                    if weight is None:
                        if len(weights) >= REMEMBERED:
                            weights.clear()
                        weight = weights[before, piece] = self.free(before, piece)
                    if not weight:
                        continue
                if size < below and end <= n and not (dead and (end, piece) in dead):
                    break
            else:
                # Nothing continues the path: this end of it is dead for good.
                piece = path.pop()
                dead.add((at, piece))
                at, below = at - len(piece), len(piece)
                before = path[-1] if path and path[-1] in ids else ""
                continue
            path.append(piece)
            at, below, before = end, NEVER, piece if piece in ids else ""
        return path

    def ids_of(self, word: str) -> bytes:
        """The piece ids of a word with the spaces before it, as 32-bit integers."""
        if (ids := self.older_words.get(word)) is None:
            stem = self.words.get(word[:-1]) if word[-1] in ".,!?" and word[-1] in self.ids else None
            if stem and self.free(self.pieces[int.from_bytes(stem[-4:], "little")], word[-1]):
                # Paths join where the arc between them is free.
                ids = stem + self.ids[word[-1]].to_bytes(4, "little")
            else:
                found: list[int] = []
                for piece in self.path(word.replace(" ", MARK)):
                    found += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
                ids = np.array(found, "<i4").tobytes()
        if len(word) <= 64:
            if len(self.words) >= REMEMBERED:
                self.older_words, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The piece ids of a whole text."""
        if not text:
            return np.zeros(0, np.int32)
        words = self.word.findall(self.prefix + text.replace(MARK, " "))
        return np.frombuffer(b"".join([self.words.get(w) or self.ids_of(w) for w in words]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; ids without text, such as end marks, add nothing."""
        text = b"".join([self.emitted.get(i, b"") for i in ids.tolist()]).decode("utf-8", "replace").replace(MARK, " ")
        return text.removeprefix(self.prefix)


#: One for each model that the process has used, so that tasks of one worker share it.
_transducers: dict[str, PieceTransducer] = {}


def _transducer(model: str | None) -> PieceTransducer:
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    if path not in _transducers:
        _transducers[path] = PieceTransducer(path)
    return _transducers[path]


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``ids`` and ``n_ids``, the whole text's piece ids, to every document.

    Null and empty texts have no ids. ``model`` is the path of a SentencePiece model
    that every executor can read, by default the 32k one in TOKENIZER_DIR.
    """

    def start():
        transducer = _transducer(model)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [transducer.encode(text.as_py() or "") for text in batch.column("text")]
            sizes = np.array([len(ids) for ids in found])
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found))), pa.array(sizes, pa.int64())]

        return compute

    return add_columns(docs, [StructField("ids", ArrayType(IntegerType())), StructField("n_ids", LongType())], start)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the piece ids in ``ids``; null ids give an empty text."""

    def start():
        transducer = _transducer(model)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = batch.column("ids")
            return [pa.array([transducer.decode(r.values.to_numpy(zero_copy_only=False)) if r.is_valid else "" for r in rows], pa.string())]

        return compute

    return add_columns(encoded, [StructField("decoded", StringType())], start)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their piece ids in place of their text."""
    return encode_pieces(docs.select("doc_id", "text")).drop("text")


def piece_report(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode it again, and tell whether the text came back whole.

    The model writes word marks as spaces, so a text's own mark characters count as spaces.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    back = decode_pieces(encode_pieces(docs))
    return back.selectExpr("doc_id", "n_ids", "ids", f"decoded = replace(coalesce(text, ''), '{MARK}', ' ') AS round_trip")
