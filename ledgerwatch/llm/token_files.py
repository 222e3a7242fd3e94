"""Tokenise documents into compact binary files of token ids, and read them back.

A file is a row of independent blocks, each followed by a line end:

    magic (4 bytes), then as unsigned 32-bit numbers: part, documents, ids, lanes,
    checkpoints, words, and the CRC-32 of the ids
    document ids (signed 64 bits), ids in each document (32 bits)
    checkpoints: place in the words (32 bits each), lane states (64 bits each)
    words (32 bits)

All numbers are little-endian. Ids are entropy-coded with one frequency table for all
files, which lies beside them. Documents ascend by id inside a part and from part to part.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ledgerwatch.llm.batches import add_columns
from ledgerwatch.llm.entropy_coding import Coded, FrequencyTable, decode, encode
from ledgerwatch.session import materialize, stage_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: Ids in one block, about; a longer document has a block of its own.
BLOCK_IDS = 1 << 19
MAGIC = b"RANS"
HEAD = "<4s7I"
#: Words that a worker remembers as used lately. As many older ones stay until these are full again.
REMEMBERED = 400_000
#: Characters of texts whose new words are tokenised together, about, and words in one call.
GROUP_CHARACTERS = 1 << 20
CALL_WORDS = 100
#: Words of ASCII letters in different cases and lengths.
PROBES = ["a", "Z", "word", "Word", "WORD", "camelCase", "McDonald", "XMLs", "ll", "abcdefghijklmnopqrstuvwxyz" * 20]
#: Marks at the end of a word that most vocabularies cut off.
ENDS = ",.;:!?"
#: Blocks in one file, at most; long documents aside, a file stays below a gigabyte.
FILE_BLOCKS = 512


class WordIds:
    """Token ids of texts, put together from the ids of their words.

    A word is tokenised when it is new, many new ones in one call, and then remembered.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.word = re.compile(r"[^ \t\n\x0b\x0c\r]+")
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.fold = self._letters_rule()
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        self.loose_ends = all(encode(w + end).ids == encode(w).ids + encode(end).ids for w in (*PROBES, "café", "ß") for end in (",", ".", "...", "?!", ";:"))
        alone = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in ("one", "two")]
        if any(self.tokenizer.encode(f"{gap}one{gap}two", add_special_tokens=False).ids != sum(alone, []) for gap in (" ", "\n\t ")):
            raise ValueError(f"{vocabulary} keeps white space, so words cannot be tokenised alone")

    def _letters_rule(self) -> Callable[[str], str] | None:
        """What words of plain letters become before the model sees them; none if they are cut up."""
        own, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        normal = [own.normalize_str(w) if own else w for w in PROBES]
        pieces = [[piece for piece, _ in cut.pre_tokenize_str(w)] if cut else [w] for w in normal]
        return next((rule for rule in (str, str.lower) if pieces == [[rule(w)] for w in PROBES]), None)

    def _learn(self, needed: Iterable[str]) -> None:
        """See to it that all needed words are among the recent ones."""
        known, older = self.recent, self.older
        words = [w for w in needed if w not in known]
        known.update((w, older[w]) for w in words if w in older)
        words = [w for w in words if w not in known]
        if self.loose_ends:
            cut = [(w, w.rstrip(ENDS)) for w in words]
            cut = [(w, core) for w, core in cut if core and core != w and core[-1].isalpha()]
            if cut:
                self._learn({core for _, core in cut} | {w[len(core) :] for w, core in cut})
                known.update((w, known[core] + known[w[len(core) :]]) for w, core in cut)
                words = [w for w in words if w not in known]
        if self.fold:
            # For whole words of ASCII letters the model alone takes half the time.
            model, fold = self.tokenizer.model, self.fold
            plain = [w for w in words if w.isascii() and w.isalpha()]
            known.update((w, np.array([token.id for token in model.tokenize(fold(w))], "<u4").tobytes()) for w in plain)
            words = [w for w in words if w not in known]
        for first in range(0, len(words), CALL_WORDS):
            some = words[first : first + CALL_WORDS]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            # Tokens are dealt to words by the place where they start.
            ends = np.cumsum([len(w) + 1 for w in some])
            bounds = [0, *(np.searchsorted([start for start, _ in found.offsets], ends) * 4).tolist()]
            ids = np.array(found.ids, "<u4").tobytes()
            known.update((w, ids[a:b]) for w, a, b in zip(some, bounds, bounds[1:]))

    def of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        words = [self.word.findall(text) for text in texts]
        known = self.recent
        self._learn(set().union(*words))
        out = [b"".join([known[w] for w in own]) for own in words]
        if len(known) > REMEMBERED:
            self.recent, self.older = {}, known
        return out


#: One for each vocabulary that the process has used, so that tasks of one worker share it.
_word_ids: dict[str, WordIds] = {}


def _text_groups(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``GROUP_CHARACTERS`` together; a longer text comes alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    yield group


def tokenise(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Add ``ids``, the token ids of the whole text and the end id, as 32-bit numbers in one binary.

    The vocabulary must drop white space, so that words can be tokenised alone; another
    one raises an error. Null and empty texts have the end id only.
    """

    def start():
        if vocabulary not in _word_ids:
            _word_ids[vocabulary] = WordIds(vocabulary)
        ids, end = _word_ids[vocabulary], end_id.to_bytes(4, "little")

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column("text").fill_null("").to_pylist()
            return [pa.array([found + end for group in _text_groups(texts) for found in ids.of(group)], pa.binary())]

        return compute

    return add_columns(docs, [StructField("ids", BinaryType())], start)


def count_ids(tokenised: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; one number per id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "times"])

    rows = tokenised.select("ids").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).toPandas()
    counts = np.zeros(int(rows.id.max()) + 1 if len(rows) else 0, np.int64)
    counts[rows.id.to_numpy(int)] = rows.times
    return counts


def _block(part: int, doc_ids: list[int], texts: list[bytes], table: FrequencyTable) -> bytes:
    ids = b"".join(texts)
    coded = encode(np.frombuffer(ids, "<u4"), table)
    sizes = np.array([len(t) // 4 for t in texts], "<u4")
    head = struct.pack(HEAD, MAGIC, part, len(texts), coded.size, coded.states.shape[1], len(coded.places), len(coded.words), zlib.crc32(ids))
    return b"".join([head, np.array(doc_ids, "<i8").tobytes(), sizes.tobytes(), coded.places.astype("<u4").tobytes(), coded.states.astype("<u8").tobytes(), coded.words.astype("<u4").tobytes()])


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Write documents (doc_id, text) in ascending order of their id to a new folder.

    Documents with a null id come first and are stored under the least 64-bit number.
    """
    ordered = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokenised = tokenise(ordered.withColumn("part", F.spark_partition_id()), vocabulary).drop("text")
    tokenised = materialize(tokenised, "token-ids")
    counts = count_ids(tokenised)
    spark = docs.sparkSession
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(counts) if n], "id int, times long").write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast(counts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, doc_ids, texts, size = FrequencyTable.from_counts(shared.value), None, [], [], 0
        for batch in batches:
            for own_part, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "ids"))):
                if texts and (own_part != part or size + len(ids) > 4 * BLOCK_IDS):
                    yield pa.RecordBatch.from_arrays([pa.array([_block(part, doc_ids, texts, table)])], ["block"])
                    doc_ids, texts, size = [], [], 0
                part, size = own_part, size + len(ids)
                doc_ids.append(doc_id)
                texts.append(ids)
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([_block(part, doc_ids, texts, table)])], ["block"])

    # Spark's text writer passes the bytes of a string on as they are.
    tokenised.mapInArrow(pack, "block binary").select(F.col("block").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document (doc_id, part, ids) in a folder of token files, with its ``place`` in the file.

    A block whose checksum differs raises an error that names the file.
    """
    counts = spark.read.parquet(f"{path}/table").toPandas()
    known = np.zeros(int(counts.id.max()) + 1 if len(counts) else 0, np.int64)
    known[counts.id.to_numpy(int)] = counts.times
    shared = spark.sparkContext.broadcast(known)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable.from_counts(shared.value)
        for batch in batches:
            for name, content in zip(*(batch.column(i) for i in range(2))):
                data, at = memoryview(content.as_buffer()), 0
                while at < len(data):
                    magic, part, n_docs, n_ids, lanes, n_checkpoints, n_words, crc = struct.unpack_from(HEAD, data, at)
                    start, at = at, at + struct.calcsize(HEAD)
                    fields = []
                    for kind, n in (("<i8", n_docs), ("<u4", n_docs), ("<u4", n_checkpoints), ("<u8", n_checkpoints * lanes), ("<u4", n_words)):
                        fields.append(np.frombuffer(data, kind, n, at))
                        at += fields[-1].nbytes
                    doc_ids, sizes, places, states, words = fields
                    ids = decode(Coded(n_ids, words, places, states.reshape(n_checkpoints, lanes)), table).astype("<u4").tobytes()
                    if magic != MAGIC or zlib.crc32(ids) != crc:
                        raise ValueError(f"{name}: damaged block at byte {start}")
                    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64) * 4])
                    texts = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids), pa.array([part] * n_docs, pa.int64()), pa.array([name.as_py()] * n_docs), pa.array(np.arange(start, start + n_docs)), pa.array(texts, pa.binary())],
                        ["doc_id", "part", "file", "place", "ids"],
                    )
                    at += 1

    files = spark.read.format("binaryFile").load(f"{path}/ids").select("path", "content")
    return files.mapInArrow(unpack, "doc_id long, part long, file string, place long, ids binary")


def token_file_report(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document lies.

    ``start`` counts the ids of all documents before it. ``vocabulary`` is a tokenizers
    file, by default the 49k word vocabulary in TOKENIZER_DIR.
    """
    path = stage_path(spark, "token-files")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    write_token_files(docs, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    found = read_token_files(spark, path).select("doc_id", "part", "file", "place", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    found = materialize(found, "token-places")
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row per part of the sorted table.
    before = parts.select("part", F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id", "file", "place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return found.join(before, "part").select("doc_id", (F.col("before") + inside).alias("start"), "n_tokens", "ids_crc32")
