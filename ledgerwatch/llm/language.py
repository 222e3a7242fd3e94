"""Identify a text's language by piece probabilities, summed over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary. The
probability of a word is the sum, over all ways to cut it into pieces, of the product
of their probabilities; a forward pass over the word's bytes adds them up without
listing them. The probabilities come from a few rounds of expectation maximisation
over the word counts of labelled documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from ledgerwatch.llm.batches import add_columns, keep_rows
from ledgerwatch.llm.words import words_of
from ledgerwatch.session import materialize

VOCABULARY = "piece_bpe_32k.model"
#: Labelled documents per language that the probabilities are fitted to, about, at most.
TRAINING_DOCUMENTS = 4_000
ROUNDS = 3
#: Longest part of a word that is cut as one, in bytes.
WORD_BYTES = 32
#: Strangeness from which a text is in none of the learned languages. Noisy texts in a learned
#: language stay below it; texts in a language that was not learned mostly reach two.
FOREIGN = 1.75
#: Words whose scores a task keeps.
CACHED_WORDS = 400_000
UNDETERMINED = "und"
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

_STEP = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def read_pieces(path: str) -> list[bytes]:
    """The vocabulary's lower-cased pieces and every single byte; a space stands for a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = {model.id_to_piece(i).replace("▁", " ").lower().encode() for i in ordinary}
    return sorted({p for p in pieces if b" " not in p[1:]} | {bytes([b]) for b in range(256)})


@dataclass
class PieceModel:
    """Piece probabilities: one row per piece in the order of ``hashes``, one column per language.

    ``usual`` is the mean log probability of a byte in the documents of each language.
    """

    languages: list[str]
    hashes: np.ndarray
    probabilities: np.ndarray
    usual: np.ndarray | None = None


def piece_hashes(pieces: list[bytes]) -> np.ndarray:
    out = np.zeros(len(pieces), np.uint64)
    for i, piece in enumerate(pieces):
        h = 0
        for b in reversed(piece):
            h = (h * int(_STEP) + int(_CODES[b])) % (1 << 64)
        out[i] = h
    return out


def _arcs(matrix: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(start, end, words, pieces): which words have a piece from ``start`` to ``end``.

    Words are rows of bytes, the longest first.
    """
    for end in range(1, matrix.shape[1] + 1):
        live = int(np.searchsorted(-lengths, -end, "right"))
        h = np.zeros(live, np.uint64)
        for start in range(end - 1, -1, -1):
            h = h * _STEP + _CODES[matrix[:live, start]]
            at = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            has = np.flatnonzero(hashes[at] == h)
            if len(has):
                yield start, end, has, at[has]


def _as_matrix(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, bytes, lengths) of the words, each after a space, the longest first."""
    lengths = np.array([len(w) + 1 for w in words])
    order = np.argsort(-lengths, kind="stable")
    width = int(lengths.max())
    joined = b"".join(b" " + words[i].ljust(width - 1, b"\0") for i in order)
    return order, np.frombuffer(joined, np.uint8).reshape(len(words), width), lengths[order]


def _parts(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """(words, parts): the parts that the words are cut into, and the position of each part's word.

    Words over 32 bytes count as several, so that no probability gets too small.
    """
    parts = [(i, w[k : k + WORD_BYTES]) for i, w in enumerate(words) for k in range(0, len(w), WORD_BYTES)]
    return np.array([i for i, _ in parts]), [p for _, p in parts]


def word_scores(words: list[bytes], model: PieceModel) -> np.ndarray:
    """The log probability of every word (a row) in every language (a column)."""
    owner, parts = _parts(words)
    order, matrix, lengths = _as_matrix(parts)
    forward = np.zeros((matrix.shape[1] + 1, len(parts), len(model.languages)))
    forward[0] = 1
    for start, end, rows, pieces in _arcs(matrix, lengths, model.hashes):
        forward[end, rows] += forward[start, rows] * model.probabilities[pieces]
    scores = np.zeros((len(words), len(model.languages)))
    np.add.at(scores, owner[order], np.log(forward[lengths, np.arange(len(parts))]))
    return scores


def expected_counts(words: list[bytes], times: np.ndarray, hashes: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """How often each piece is used in the words, over all segmentations by their probability."""
    owner, parts = _parts(words)
    order, matrix, lengths = _as_matrix(parts)
    arcs = list(_arcs(matrix, lengths, hashes))
    forward, backward = np.zeros((2, matrix.shape[1] + 1, len(parts)))
    forward[0] = 1
    for start, end, rows, pieces in arcs:
        forward[end, rows] += forward[start, rows] * probabilities[pieces]
    total = forward[lengths, np.arange(len(parts))]
    backward[lengths, np.arange(len(parts))] = times[owner[order]] / total
    counts = np.zeros(len(hashes))
    for start, end, rows, pieces in reversed(arcs):
        onward = backward[end, rows] * probabilities[pieces]
        backward[start, rows] += onward
        counts += np.bincount(pieces, forward[start, rows] * onward, len(hashes))
    return counts


def fit_language_model(docs: DataFrame, vocabulary: str, documents: int = TRAINING_DOCUMENTS, rounds: int = ROUNDS) -> PieceModel:
    """Fit piece probabilities to documents (doc_id, text, lang) with a language.

    Of languages with more than ``documents`` documents about as many are used,
    chosen by a hash of the id. Only counts for each piece and language reach the
    driver. Rows with a null language or text teach nothing.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = docs.groupBy("lang").count()
    # One row per language; the model has a column for each anyway.
    chosen = docs.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("count")) < documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), NOT_LETTERS):
                languages = batch.column(0).slice(words.first_row, len(words.offsets) - 1).to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(languages)), np.diff(words.offsets))
                names, code = np.unique(languages.astype(str), return_inverse=True)
                _, first, times = np.unique(words.hashes * np.uint64(len(names)) + code[row].astype(np.uint64), return_index=True, return_counts=True)
                found = [words.data[words.starts[i] : words.ends[i]].tobytes() for i in first]
                yield pa.RecordBatch.from_arrays([pa.array(names[code[row[first]]].tolist(), pa.string()), pa.array(found, pa.binary()), pa.array(times, pa.int64())], ["lang", "word", "times"])

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, word binary, times long")
    counted = materialize(counted.groupBy("lang", "word").agg(F.sum("times").alias("times")), "language-words")
    languages = sorted(r.lang for r in counted.select("lang").distinct().collect())
    hashes = np.sort(piece_hashes(read_pieces(vocabulary)))
    model = PieceModel(languages, hashes, np.full((len(hashes), len(languages)), 1 / len(hashes)))
    for _ in range(rounds if languages else 0):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            now = shared.value
            sums = np.zeros_like(now.probabilities)
            for batch in batches:
                names, words, times = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_numpy()
                for k in {*names}:
                    own = [i for i, name in enumerate(names) if name == k]
                    column = now.languages.index(k)
                    sums[:, column] += expected_counts([words[i] for i in own], times[own].astype(float), now.hashes, now.probabilities[:, column])
            pieces, columns = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(pieces), pa.array(columns), pa.array(sums[pieces, columns])], ["piece", "language", "times"])

        sums = counted.mapInArrow(expect, "piece long, language long, times double").groupBy("piece", "language").agg(F.sum("times").alias("times")).toPandas()
        counts = np.full_like(model.probabilities, 0.01)
        counts[sums.piece, sums.language] += np.round(sums.times, 6)
        model = PieceModel(languages, hashes, counts / counts.sum(0))
    model.usual = _usual(counted, model)
    return model


def _usual(counted: DataFrame, model: PieceModel) -> np.ndarray:
    """The mean log probability of a byte in the counted words (lang, word, times) of each language."""
    shared = counted.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared.value
        sums = np.zeros((2, len(now.languages)))
        for batch in batches:
            if batch.num_rows:
                words, times = batch.column(1).to_pylist(), batch.column(2).to_numpy()
                column = np.array([now.languages.index(name) for name in batch.column(0).to_pylist()])
                own = word_scores(words, now)[np.arange(len(words)), column]
                np.add.at(sums, (0, column), own * times)
                np.add.at(sums, (1, column), [(len(w) + 1) * n for w, n in zip(words, times)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(now.languages)), pa.int64()), pa.array(sums[0]), pa.array(sums[1])], ["language", "total", "bytes"])

    usual = np.full(len(model.languages), -1.0)
    found = counted.mapInArrow(add, "language long, total double, bytes double").groupBy("language").agg(F.sum("total").alias("total"), F.sum("bytes").alias("bytes"))
    for row in found.where("bytes > 0").collect():
        usual[row.language] = round(row.total / row.bytes, 6)
    return usual


def identify_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``strangeness`` to every document.

    ``score`` is the predicted language's probability among the learned ones. So it is
    near 1 for most long texts, also in other languages. ``strangeness`` tells those:
    it is the mean log probability of the text's bytes, divided by the usual one of the
    predicted language. It is about 1 for ordinary texts, and null without a prediction
    or if the model does not know what is usual.

    Only the text is looked at, without regard to the case of A to Z. Null texts and
    texts without a letter get ``und`` and 0, and so does everything if the model
    knows no language. Of equally likely languages the alphabetically first wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        now = shared.value
        known, scores = np.zeros(0, np.uint64), np.zeros((0, len(now.languages)))

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            nonlocal known, scores
            languages, sure, strange = [], [], []
            for words in words_of(batch.column("text"), NOT_LETTERS):
                n_rows = len(words.offsets) - 1
                hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                own = np.zeros((len(hashes), len(now.languages)))
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                old = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                own[old] = scores[at[old]]
                if not old.all() and now.languages:
                    new = ~old
                    own[new] = word_scores([words.data[words.starts[i] : words.ends[i]].tobytes() for i in first[new]], now)
                    if len(known) < CACHED_WORDS:
                        known, scores = np.concatenate([known, hashes[new]]), np.concatenate([scores, own[new]])
                        order = np.argsort(known)
                        known, scores = known[order], scores[order]
                row = np.repeat(np.arange(n_rows), np.diff(words.offsets))
                total = np.stack([np.bincount(row, own[which, k], n_rows) for k in range(len(now.languages))] or [np.zeros(n_rows)], 1)
                likely = np.exp(total - total.max(1, keepdims=True))
                best = likely.argmax(1)
                share = likely.max(1) / likely.sum(1)
                n_bytes = np.bincount(row, words.ends - words.starts + 1, n_rows)
                usual = now.usual if now.usual is not None and len(now.usual) else np.full(total.shape[1], np.nan)
                odd = total[np.arange(n_rows), best] / np.maximum(n_bytes, 1) / usual[best]
                texts = batch.column("text").slice(words.first_row, n_rows)
                for text, k, p, x in zip(texts, best, share, odd):
                    letters = now.languages and any(map(str.isalpha, text.as_py() or ""))
                    languages.append(now.languages[k] if letters else UNDETERMINED)
                    sure.append(float(p) if letters else 0.0)
                    strange.append(float(x) if letters and x == x else None)
            return [pa.array(languages, pa.string()), pa.array(sure, pa.float64()), pa.array(strange, pa.float64())]

        return compute

    return add_columns(docs, [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("strangeness", DoubleType())], start)


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _fitted(docs: DataFrame, vocabulary: str | None) -> PieceModel:
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return fit_language_model(docs.where(~_held_out()), path)


def language_report(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Predict every document's language, learning from four fifths of the documents.

    ``held_out`` marks the fifth that nothing was learned from. ``vocabulary`` is
    the path of a SentencePiece model, by default the 32k one in TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), _fitted(docs, vocabulary))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def documents_with_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents in a known language, told with a probability of a half or more.

    Texts far less probable than is usual in their language are in one that was not learned.
    """
    model = _fitted(docs, None)
    return keep_rows(docs, lambda plain: identify_language(plain, model), f"lang_pred != '{UNDETERMINED}' and score >= 0.5 and strangeness < {FOREIGN}")
