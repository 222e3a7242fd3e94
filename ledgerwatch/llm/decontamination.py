"""Find and remove passages of evaluation benchmarks in training documents.

Benchmark texts are cut into windows of consecutive normalised words. A hash set
of the windows is broadcast, every document's word windows are looked up in it,
and each hit is confirmed against the window's text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerwatch.llm.batches import add_columns, keep_rows
from ledgerwatch.llm.words import NOT_ALPHANUMERIC, windows_of, words_of
from ledgerwatch.session import materialize

WINDOW = 10
#: Windows broadcast at once, about 100 bytes each. Larger benchmarks take more passes.
WINDOWS_PER_PASS = 1_000_000

SPAN = StructType([StructField("first", LongType()), StructField("end", LongType())])
FIELDS = [
    StructField("n_words", LongType()),
    StructField("hit_spans", ArrayType(SPAN)),
    StructField("hit_items", ArrayType(StringType())),
]


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per distinct window: its length, hash and text, and the items that hold it.

    An item with fewer words than ``size`` is one window; one without words, or
    with a null text, has none. Items with a null id count under the id ``null``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            for words in words_of(batch.column(1), NOT_ALPHANUMERIC):
                rows = []
                for row, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                    n = min(size, int(b - a))
                    rows += [(n, words.text(i, n), items[words.first_row + row]) for i in range(a, b - n + 1) if n]
                yield pa.RecordBatch.from_pylist([dict(zip(("n", "window", "item"), r)) for r in rows], pa.schema([("n", pa.int64()), ("window", pa.string()), ("item", pa.string())]))

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text")
    return items.mapInArrow(cut, "n long, window string, item string").groupBy("n", "window").agg(F.collect_set("item").alias("items"))


def _lookup(rows: list) -> dict[int, tuple[np.ndarray, list[str], list[list[str]]]]:
    """Per window length the sorted hashes with their texts and items."""
    by_length = defaultdict(list)
    for row in rows:
        by_length[row.n].append(row)
    found = {}
    for n, same in by_length.items():
        column = pa.array([r.window for r in same])
        hashes = np.concatenate([windows_of(w, n)[0] for w in words_of(column, NOT_ALPHANUMERIC)])
        order = np.argsort(hashes)
        found[n] = (hashes[order], [same[i].window for i in order], [same[i]["items"] for i in order])
    return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to every document.

    ``hit_spans`` are merged ranges of word positions (end exclusive) inside any
    occurrence of a benchmark window, ``hit_items`` the ids of the items that
    these windows belong to, sorted as strings. Documents with a null or empty
    text have no words and no hits. Repeated rows are each scanned. A benchmark
    over ``windows_per_pass`` is broadcast in parts, one pass after the other.
    """
    spark: SparkSession = docs.sparkSession
    windows = materialize(benchmark_windows(benchmark, size), "benchmark-windows")
    passes = max(1, -(-windows.count() // windows_per_pass))
    for k in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        shared = spark.sparkContext.broadcast(_lookup(part.collect()))

        def start(shared=shared, again=k > 0):
            lookup = shared.value

            def compute(batch: pa.RecordBatch) -> list[pa.Array]:
                n_words, spans, items = [], [], []
                for words in words_of(batch.column("text"), NOT_ALPHANUMERIC):
                    n_rows = len(words.offsets) - 1
                    hits: list[list[tuple[int, int]]] = [[] for _ in range(n_rows)]
                    names: list[set[str]] = [set() for _ in range(n_rows)]
                    for n, (known, texts, owners) in lookup.items():
                        hashes, starts = windows_of(words, n)
                        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                        for i in np.flatnonzero(known[at] == hashes):
                            if words.text(starts[i], n) == texts[at[i]]:
                                row = int(np.searchsorted(words.offsets, starts[i], "right")) - 1
                                first = int(starts[i] - words.offsets[row])
                                hits[row].append((first, first + n))
                                names[row].update(owners[at[i]])
                    n_words += np.diff(words.offsets).tolist()
                    spans += hits
                    items += names
                if again:
                    for i, (old, ids) in enumerate(zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())):
                        spans[i] += [(s["first"], s["end"]) for s in old]
                        items[i].update(ids)
                rows = [[{"first": a, "end": b} for a, b in _merged(s)] for s in spans]
                return [
                    pa.array(n_words, pa.int64()),
                    pa.array(rows, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(s) for s in items], pa.list_(pa.string())),
                ]

            return compute

        docs = add_columns(docs, FIELDS, start)
        if passes > 1:
            docs = materialize(docs, "decontaminated")
    return docs


def hit_words() -> F.Column:
    """Words of a scanned document inside benchmark windows."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document how many of its words lie in benchmark passages, and whose they are.

    ``items_sha256`` is the digest of the comma-joined sorted item ids.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def without_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no window of any benchmark item, with their own columns."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return keep_rows(docs, lambda plain: find_benchmark_text(plain, benchmark), "size(hit_spans) = 0")
