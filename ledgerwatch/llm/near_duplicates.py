"""Join documents whose word shingles are nearly equal, by parity sketches.

If two shingle sets have a high Jaccard similarity, few shingles lie in only one
of them. Every shingle flips one bit of a wide sketch, so that bits set by both
texts cancel in the XOR of two sketches, and the sketches' Hamming distance never
exceeds the number of differing shingles. A sketch is cut into one block more than
that number can be within a size band; linked documents then agree in at least one
whole block, and an equi-join on blocks finds them. Sketches of the same kind rule out
most false candidates, first a short one and then one as wide as the set is large, and
the sets themselves decide.

Inside a block's bucket documents are first compared with one centre only, which
ties groups of copies together in linear work. Then documents of one bucket that
are still in different components are compared with each other, the nearest pair of
two components first, so no link between groups is missed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.components import connected_components
from ledgerwatch.llm.words import mixed, shingle_sets, words_of
from ledgerwatch.operators.joins import split_by_keys
from ledgerwatch.session import materialize

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: 64-bit words of the short sketch that filters candidates.
SKETCH_LONGS = 8
#: Small sketches with an empty block are cut in other ways too, until so many blocks are seen.
ENOUGH_BLOCKS = 40

PROFILE = "id long, n_shingles long, digest long, sketch array<long>, wide array<long>"


def size_bands(percent: int) -> list[tuple[int, int, int]]:
    """(smallest size, size after the largest, number of blocks) of every band of set sizes.

    A pair is joined in the band of its smaller set. A set of n shingles differs from any
    linked one that is not smaller in at most n * (100 - percent) / percent shingles.
    """
    bands, low = [], 1
    while low < 1 << 40:
        high = max(low + 1, -(-low * 100 // min(percent, 67)))
        bands.append((low, high, (high - 1) * (100 - percent) // percent + 1))
        low = high
    return bands


def _block_keys(shingles: np.ndarray, band: int, n_blocks: int) -> list[np.ndarray]:
    """A hash of the odd bits of every block that has any.

    Linked texts can agree in an empty block only. Small sketches with an empty
    block are therefore cut again in another way, until enough blocks are seen.
    Large ones agree in over a third of their blocks, which are never all empty.
    """
    keys = []
    for cut in range(-(-ENOUGH_BLOCKS // n_blocks)):
        name = np.uint64((band * 64 + cut) << 32)
        codes = mixed(shingles + name)
        block = ((codes >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
        order = np.argsort(codes)
        codes, block = codes[order], block[order]
        first = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1])
        keys.append(mixed(np.bitwise_xor.reduceat(codes, first) ^ mixed(block[first] + name)))
        if len(first) >= n_blocks:
            break
    return keys


def _parity_sketch(shingles: np.ndarray, longs: int) -> np.ndarray:
    bits = np.bincount((shingles >> np.uint64(11)).astype(np.int64) % (64 * longs), minlength=64 * longs) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _wide_longs(n_shingles: int) -> int:
    """The power of two whose longs have at least one bit a shingle."""
    return 1 << max(0, (n_shingles - 1) // 64).bit_length()


def _longs(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values.view(np.int64)))


def _digest(shingles: np.ndarray) -> np.uint64:
    """A hash of the whole set."""
    return np.bitwise_xor.reduce(mixed(shingles ^ np.uint64(len(shingles)))) if len(shingles) else np.uint64(0)


def profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document (id, text): the size and digest of its shingle set, a short sketch and a wide one."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                counts, digests, sketches, wide = [], [], [], []
                for shingles in shingle_sets(words, size):
                    counts.append(len(shingles))
                    digests.append(_digest(shingles))
                    sketches.append(_parity_sketch(shingles, SKETCH_LONGS))
                    wide.append(_parity_sketch(shingles, _wide_longs(len(shingles))))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, len(counts)),
                        pa.array(counts, pa.int64()),
                        pa.array(np.array(digests, np.uint64).view(np.int64)),
                        _longs(np.concatenate(sketches), [SKETCH_LONGS] * len(counts)),
                        _longs(np.concatenate(wide), [*map(len, wide)]),
                    ],
                    ["id", "n_shingles", "digest", "sketch", "wide"],
                )

    return docs.mapInArrow(profile, PROFILE)


def block_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The keys (key, id) of all sketch blocks of every document (id, text).

    They take more room than the texts' profiles, so they go straight to the join and
    are not stored.
    """
    bands = size_bands(percent)
    starts = [low for low, _, _ in bands]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                keys, n_keys = [np.zeros(0, np.uint64)], []
                for shingles in shingle_sets(words, size):
                    # The own band, and the one before if a linked document can be in it.
                    own = []
                    if n := len(shingles):
                        band = bisect(starts, n) - 1
                        own = _block_keys(shingles, band, bands[band][2])
                        if 100 * (starts[band] - 1) >= percent * n:
                            own += _block_keys(shingles, band - 1, bands[band - 1][2])
                    keys += own
                    n_keys.append(sum(map(len, own)))
                rows = pa.array(np.repeat(np.arange(len(n_keys)), n_keys) + words.first_row)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), batch.column(0).take(rows)], ["key", "id"])

    return docs.where("id is not null").mapInArrow(cut, "key long, id long")


def _sets(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The sorted shingle hashes (digest, shingles) of all texts in pairs of different sets.

    Equal sets are cut from one document only. A set can still occur twice where
    rows with one id are spread over tasks.
    """
    ends = F.explode(F.array(*(F.struct(F.col(f"{s}_digest").alias("digest"), F.col(s).alias("id")) for s in "ab")))
    chosen = pairs.where("a_digest != b_digest").select(ends.alias("end")).groupBy("end.digest").agg(F.min("end.id").alias("id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for words in words_of(batch.column(0)):
                new = {}
                for shingles in shingle_sets(words, size):
                    if (digest := int(_digest(shingles).view(np.int64))) not in seen:
                        seen.add(digest)
                        new[digest] = shingles
                if new:
                    yield pa.RecordBatch.from_arrays([pa.array([*new], pa.int64()), _longs(np.concatenate([*new.values()]), [*map(len, new.values())])], ["digest", "shingles"])

    chosen = materialize(chosen.select("id").distinct(), "chosen")
    texts = split_by_keys(docs, chosen, ["id"])[0].join(chosen, "id", "left_semi").select("text")
    return materialize(texts.mapInArrow(cut, "digest long, shingles array<long>"), "shingles")


def _distance() -> F.Column:
    """The Hamming distance of the short sketches of a and b."""
    return sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))


def _possible(percent: int) -> F.Column:
    """Whether sizes and short sketches of a and b allow a link."""
    total = F.col("a_n") + F.col("b_n")
    return (F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent) & (_distance() * (100 + percent) <= total * (100 - percent))


def _halved(sketch: F.Column) -> F.Column:
    """The sketch of the same set with half the width."""
    half = (F.size(sketch) / 2).cast("int")
    return F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _plausible(pairs: DataFrame, table: DataFrame, percent: int) -> DataFrame:
    """The pairs whose wide sketches allow a link.

    A short sketch of a large set is full and tells little. The wide ones of two
    different sets are compared once, however many documents have the sets, and take
    a small part of the room of the sets.
    """
    texts = pairs.where("a_digest != b_digest").groupBy("a_digest", "b_digest").agg(F.min("a").alias("a"), F.min("b").alias("b"))
    for s in "ab":
        texts = texts.join(table.select(F.col("id").alias(s), F.col("digest").alias(f"{s}_digest"), F.col("n_shingles").alias(f"{s}_n"), F.col("wide").alias(f"{s}_wide")), [s, f"{s}_digest"])
    # Sizes that allow a link differ by 100 / percent at most, and widths by the next power of two.
    for _ in range((-(-100 // percent) - 1).bit_length()):
        a, b = F.col("a_wide"), F.col("b_wide")
        texts = texts.withColumns({"a_wide": F.when(F.size(a) > F.size(b), _halved(a)).otherwise(a), "b_wide": F.when(F.size(b) > F.size(a), _halved(b)).otherwise(b)})
    distance = F.aggregate(F.zip_with("a_wide", "b_wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    near = texts.where(distance * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)).select("a_digest", "b_digest").distinct()
    different = pairs.join(materialize(near, "near-sketches"), ["a_digest", "b_digest"], "left_semi")
    return pairs.where("a_digest = b_digest").unionByName(different)


def _side(df: DataFrame, side: str) -> DataFrame:
    """Profiles as one side of a pair: the id under the side's name, the rest with it as a prefix."""
    names = {"id": side, "n_shingles": f"{side}_n", "digest": f"{side}_digest", "sketch": f"{side}_sketch", "component": f"{side}_part"}
    return df.select(*(F.col(c).alias(names.get(c, c)) for c in df.columns))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, a_digest, b_digest) whose shingle sets are near enough.

    Every two different sets are compared once, however many documents have them.
    """
    texts = pairs.where("a_digest != b_digest").select("a_digest", "b_digest").distinct()
    both = texts.join(sets.toDF("a_digest", "of_a"), "a_digest").join(sets.toDF("b_digest", "of_b"), "b_digest")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    near = both.where(shared * 100 >= (F.size("of_a") + F.size("of_b") - shared) * percent).select("a_digest", "b_digest")
    different = pairs.join(materialize(near, "near-sets"), ["a_digest", "b_digest"], "left_semi")
    return pairs.where("a_digest = b_digest").select("a", "b").unionByName(different.select("a", "b"))


def near_duplicate_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents (id, text) over links of similar shingle sets.

    Shingles are runs of ``size`` words with A to Z lower-cased; a text with fewer
    words has its whole sequence as its only one. Two documents link when they
    share at least ``percent`` per cent of the union of their shingles. Returns
    (id, n_shingles, component) for every row, where ``component`` is the smallest
    id that links lead to. Null, empty and blank texts have no shingles and no
    links. Rows with one id count as one document with the links of all of them;
    rows without an id link with nothing and have a null component.
    """
    docs = docs.select("id", "text")
    table = materialize(profiles(docs, size), "profiles")
    short = table.drop("wide")
    bucket = Window.partitionBy("key")
    shared = (
        block_keys(docs, size, percent)
        .withColumn("centre", F.min("id").over(bucket))
        .withColumn("last", F.max("id").over(bucket))
        .where("centre < last")
        .drop("last")
    )
    shared = materialize(shared, "buckets")
    stars = shared.where("centre < id").groupBy("id").agg(F.min("centre").alias("a")).withColumnRenamed("id", "b")
    first = stars.join(_side(short, "a"), "a").join(_side(short, "b"), "b").where(_possible(percent))
    first = materialize(first.select("a", "b", "a_digest", "b_digest"), "candidates")
    first = materialize(_plausible(first, table, percent), "candidates")
    links = materialize(_confirmed(first, _sets(first, docs, size), percent), "links")
    parts = connected_components(links)

    # Documents of one bucket in different components: every such pair that may link.
    placed = shared.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = (
        placed.withColumn("low", F.min("component").over(bucket))
        .withColumn("high", F.max("component").over(bucket))
        .where("low < high")
        .select("key", "id", "component")
        .join(short, "id")
    )
    split = materialize(split, "open-buckets")
    left, right = _side(split, "a"), _side(split, "b")
    across = left.join(right, "key").where("a_part < b_part").where(_possible(percent))
    apart = _distance() / (F.col("a_n") + F.col("b_n"))
    across = materialize(across.select("a", "b", "a_digest", "b_digest", "a_part", "b_part", apart.alias("apart")).distinct(), "open-pairs")
    across = materialize(_plausible(across, table, percent), "open-pairs")
    sets = _sets(across, docs, size)
    # The nearest pair of two components usually joins them, and spares all their other pairs.
    nearest = across.groupBy("a_part", "b_part").agg(F.min_by(F.struct("a", "b", "a_digest", "b_digest"), "apart").alias("pair"))
    nearest = materialize(nearest.select("pair.*"), "candidates")
    links = materialize(links.unionByName(_confirmed(nearest, sets, percent)), "links")
    parts = connected_components(links)
    for end in ("a", "b"):
        across = across.join(parts.toDF(end, f"{end}_now"), end, "left").withColumn(f"{end}_now", F.coalesce(f"{end}_now", end))
    rest = materialize(across.where("a_now != b_now").select("a", "b", "a_digest", "b_digest"), "candidates")
    parts = connected_components(links.unionByName(_confirmed(rest, sets, percent)))
    return table.select("id", "n_shingles").join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document the size of its set of three-word shingles and its group at 90 per cent."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    found = near_duplicate_components(docs, size=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents without an id or without words are kept.
    """
    found = near_duplicate_components(docs.select(F.col("doc_id").alias("id"), "text"))
    copies = materialize(found.where("component < id").select(F.col("id").alias("doc_id")).distinct(), "copies")
    # Most documents are certainly no copies, and their texts stay where they are.
    likely, others = split_by_keys(docs, copies, ["doc_id"])
    return others.unionByName(likely.join(copies, "doc_id", "left_anti").select(*docs.columns))
