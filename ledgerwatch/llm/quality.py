"""Filter documents by fixed rules and by boosted trees over their statistics.

The trees learn from quality labels what the fixed rules leave open, such as
shouting, tables of loose words or symbols stuck to words. More symbols, repeated
lines and repeated words can never make a document look better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from ledgerwatch.llm.batches import add_columns, keep_rows
from ledgerwatch.llm.boosted_trees import BoostedTrees, fit
from ledgerwatch.llm.words import mixed, windows_of, words_of

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: Labelled documents that the trees are fitted to, at most.
TRAINING_DOCUMENTS = 20_000
#: A document is rejected when the trees give good quality a lower probability.
LEAST_PROBABILITY = 0.5

#: What the trees see, each with the direction in which quality may change.
FEATURES = {
    "log_words": 0,
    "letters_per_word": 0,
    "symbols_per_word": -1,
    "repeated_lines_share": -1,
    "repeated_words_share": -1,
    "echoed_words_share": -1,
    "distinct_words_share": 0,
    "capitals_share": 0,
    "digits_share": 0,
    "punctuation_share": 0,
    "words_per_line": 0,
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters)] = 1
    return table


_CAPITALS = _flags(bytes(range(65, 91)))
_SMALL = _flags(bytes(range(97, 123)))
_DIGITS = _flags(b"0123456789")
_PUNCTUATION = _flags(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
_SYMBOL = _flags(SYMBOLS)
_CHARACTER_STARTS = _flags(bytes([*range(0x80), *range(0xC0, 0x100)])) - _flags(b" \t\n\x0b\x0c\r")


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(counts, features) of every text, in the order of ``COUNTS`` and ``FEATURES``."""
    counts, features = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros((0, len(FEATURES)))]
    for words, lines in zip(words_of(texts, lower=False), words_of(texts, b"\n", lower=False)):
        n_rows = len(words.offsets) - 1
        n = np.diff(words.offsets)

        def per_row(table: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(table[words.data])])[words.row_bytes])

        line_row = np.repeat(np.arange(n_rows), np.diff(lines.offsets))
        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        own = mixed(lines.hashes + mixed(line_row.astype(np.uint64)))[filled]
        repeated_lines = np.bincount(np.delete(line_row[filled], np.unique(own, return_index=True)[1]), minlength=n_rows)

        row = np.repeat(np.arange(n_rows), n)
        windows, starts = windows_of(words, 3)
        _, which, times = np.unique(mixed(windows + mixed(row[starts].astype(np.uint64))), return_inverse=True, return_counts=True)
        edges = np.zeros(len(row) + 1, np.int64)
        often = starts[times[which] > 1]
        np.add.at(edges, often, 1)
        np.add.at(edges, often + 3, -1)
        repeated_words = np.bincount(row[np.cumsum(edges)[:-1] > 0], minlength=n_rows)

        echoes = np.bincount(row[1:][(words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])], minlength=n_rows)
        distinct = np.bincount(row[np.unique(mixed(words.hashes + mixed(row.astype(np.uint64))), return_index=True)[1]], minlength=n_rows)
        characters, symbols, capitals = per_row(_CHARACTER_STARTS), per_row(_SYMBOL), per_row(_CAPITALS)
        some, some_characters = np.maximum(n, 1), np.maximum(characters, 1)
        counts.append(np.stack([n, characters, symbols, repeated_lines, repeated_words], 1))
        features.append(
            np.stack(
                [
                    np.log1p(n),
                    characters / some,
                    symbols / some,
                    repeated_lines / np.maximum(np.diff(lines.offsets), 1),
                    repeated_words / some,
                    echoes / some,
                    distinct / some,
                    capitals / np.maximum(capitals + per_row(_SMALL), 1),
                    per_row(_DIGITS) / some_characters,
                    per_row(_PUNCTUATION) / some_characters,
                    n / np.maximum(np.diff(lines.offsets), 1),
                ],
                1,
            )
        )
    return np.concatenate(counts), np.concatenate(features)


def fit_quality_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> BoostedTrees:
    """Fit the trees to ``documents`` labelled documents at most, chosen by a hash of their id.

    Labels (doc_id, quality) with a null are left out. Repeated labels each count.
    """
    sample = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id", "quality")).limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.column(1))[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["quality", "features"])

    # One short row of numbers for each sampled document.
    known = sorted((tuple(r.features), r.quality) for r in texts.mapInArrow(describe, "quality int, features array<double>").collect())
    rows = np.array([f for f, _ in known]).reshape(-1, len(FEATURES))
    return fit(rows, np.array([q for _, q in known], float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, model: BoostedTrees, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality`` (a probability) and ``kept`` to every document.

    Words are runs without ASCII white space. A document fails the fixed rules with
    fewer than 50 words, or if over half of its words lie in three-word windows that
    it holds more than once; null, empty and blank texts therefore fail. The others
    are kept when the trees find good quality likely enough. A model that learned
    from one label only keeps them all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [*(StructField(c, LongType()) for c in COUNTS), StructField("base_failed", BooleanType()), StructField("quality", DoubleType()), StructField("kept", BooleanType())]

    def start():
        trees = shared.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            counts, features = statistics(batch.column("text"))
            failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
            quality = trees.probability(features)
            good = quality >= least_probability if len(trees.leaves) else np.ones(len(failed), bool)
            return [*map(pa.array, counts.T.copy()), pa.array(failed), pa.array(quality), pa.array(good & ~failed)]

        return compute

    return add_columns(docs, fields, start)


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its counts and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = fit_quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return judge_quality(docs, model).select("doc_id", *COUNTS, "base_failed", "kept", "quality")


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the quality rules keep, with their own columns."""
    model = fit_quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return keep_rows(docs, lambda plain: judge_quality(plain, model), "kept")
