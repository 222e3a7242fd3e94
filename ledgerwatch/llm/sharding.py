"""Spread records evenly over shards through a fixed number of virtual slots.

A record's slot follows from a hash and never changes. Which shard a slot belongs to
is written in a small map with a version. The map is filled, and later edited, from
the bytes that each slot holds, so rebalancing moves few slots and reads no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.sources.saved_tables import NothingSavedError, load_tables, name_for, save_tables

SLOTS = 8192
SHARDS = 24
#: How far over the even share of bytes a shard may be before slots leave it.
TOLERANCE = 0.02
#: Bytes that a stored record takes besides its text.
RECORD_BYTES = 8


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; nulls in the keys are hashed like a value."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """(slot, records, bytes) of records that have a slot and a size."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("records"), F.sum("size").alias("bytes"))


def edit_map(sizes: DataFrame, shards: int = SHARDS, old: DataFrame | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """The next version of the slot map: (version, virtual_slot, shard, records, bytes).

    ``sizes`` has one row per slot that holds records. Slots stay where the ``old`` map
    has them while their shard keeps within ``tolerance`` of an even share; the
    others, and slots without a shard, go to the lightest shard, the largest
    first. Without records the map is empty. Shards beyond ``shards`` are emptied.
    """
    if old is None:
        known = sizes.withColumns({"old": F.lit(-1), "version": F.lit(1)})
    else:
        version = old.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))
        known = sizes.join(old.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left").crossJoin(version)
    # The whole map is one short array, of a fixed number of slots: two folds over it deal the slots out.
    packed = known.groupBy("version").agg(
        F.sort_array(F.collect_list(F.struct("bytes", "records", "virtual_slot", F.coalesce("old", F.lit(-1)).alias("old"))), asc=False).alias("all"),
        (F.sum("bytes") * (1 + tolerance) / shards).alias("most"),
    )
    folded = packed.selectExpr(
        "version",
        f"""aggregate(all,
            named_struct('loads', array_repeat(0L, {shards}), 'kept', filter(transform(all, s -> 0), x -> false), 'open', filter(all, s -> false)),
            (state, s) -> if(s.old between 0 and {shards - 1} and get(state.loads, s.old) + s.bytes <= most,
                named_struct('loads', transform(state.loads, (x, i) -> if(i = s.old, x + s.bytes, x)), 'kept', state.kept, 'open', state.open),
                named_struct('loads', state.loads, 'kept', state.kept, 'open', concat(state.open, array(s))))) AS first""",
        "all",
    )
    dealt = folded.selectExpr(
        "version",
        "array_except(all, first.open) AS stay",
        """aggregate(first.open,
            named_struct('loads', first.loads, 'to', first.kept),
            (state, s) -> named_struct(
                'loads', transform(state.loads, (x, i) -> if(i = array_position(state.loads, array_min(state.loads)) - 1, x + s.bytes, x)),
                'to', concat(state.to, array(cast(array_position(state.loads, array_min(state.loads)) - 1 AS int))))).to AS to""",
        "first.open AS open",
    )
    rows = dealt.selectExpr("version", "inline(concat(transform(stay, s -> struct(s, s.old AS shard)), transform(open, (s, i) -> struct(s, get(to, i) AS shard))))")
    return rows.selectExpr("version", "s.virtual_slot", "shard", "s.records", "s.bytes")


def assign_shards(records: DataFrame, slot_map: DataFrame, order: str) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard from 0 on.

    ``records`` have a virtual slot. Places follow the virtual slots of a shard and,
    inside one, the column ``order``; records with equal values come in any order.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("start"))
    # One row for each of the fixed number of slots.
    placed = records.join(F.broadcast(starts), "virtual_slot")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(order))
    return placed.withColumn("slot", F.col("start") + within - 1).drop("start")


def next_map(sizes: DataFrame, shards: int, name: str) -> DataFrame:
    """Edit the slot map last saved under ``name`` for the sizes of today, and save it as the next version.

    Without a saved map this is version 1.
    """
    spark = sizes.sparkSession
    try:
        old = load_tables(spark, name, ["map"])["map"]
    except NothingSavedError:
        old = None
    save_tables(spark, name, {"map": edit_map(sizes, shards, old)})
    return load_tables(spark, name, ["map"])["map"]


def document_shards(spark: SparkSession, tables: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document, with near equal bytes in each.

    The slot map is kept under a name of its own for each folder of tables, so a later
    run moves only the slots that it must.

    A document's size is its text's length in UTF-8 (null: 0) plus 8 bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of("doc_id").alias("virtual_slot"),
    )
    slot_map = next_map(slot_sizes(docs), shards, name_for(tables, "slot-map"))
    return assign_shards(docs, slot_map, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
