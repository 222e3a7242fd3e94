"""Many-to-one lookups that stay balanced when a few keys hold most rows.

A single account or location can carry a third of all transactions. A plain
shuffle join would send all of them to one task. ``skew_safe_lookup`` splits the
lookup by weight: keys heavy enough to skew a task are broadcast (at most
``max_hot_keys`` of them, since each holds at least ``total / max_hot_keys``
rows), and the rest go through an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import materialize

MAX_HOT_KEYS = 10_000
#: Lookups with more keys than this are joined by hash without sorting the facts, which may not fit in memory.
MAX_SORTED_KEYS = 500_000
#: 64-bit words of the filter that spares rows without a chosen key the shuffle.
FILTER_LONGS = 1 << 18


def skew_safe_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    weight_col: str,
    max_hot_keys: int = MAX_HOT_KEYS,
    total: int | None = None,
) -> DataFrame:
    """Left-join ``lookup`` (one row per key, with a row-count column) onto ``facts``.

    Rows whose key is null or absent from the lookup get nulls, as in a left
    join. Each fact row appears exactly once. ``total`` (the sum of the weight
    column) saves a pass when the caller already has it.
    """
    # The lookup feeds the total and both branches: aggregate it once.
    lookup = materialize(lookup, "lookup")
    if total is None:
        total = lookup.agg(F.sum(weight_col)).first()[0] or 0
    # A task holds one row per key of its share of the lookup, however many facts a key has.
    large = lookup.count() > MAX_SORTED_KEYS
    threshold = max(total / max_hot_keys, 1.0)
    hot = lookup.where(F.col(weight_col) >= F.lit(threshold))
    cold = lookup.where(F.col(weight_col) < F.lit(threshold))
    facts_hot = facts.join(F.broadcast(hot), keys, "inner")
    facts_cold = facts.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(cold.hint("shuffle_hash") if large else cold, keys, "left")
    return facts_hot.unionByName(facts_cold)


def split_by_keys(facts: DataFrame, chosen: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into rows whose keys may be in ``chosen`` and rows whose keys are not.

    A bit for every chosen key, in a broadcast filter of fixed size, tells them apart
    without a shuffle. All rows with equal keys land on one side, null keys too. An exact
    join or aggregate of the first side then moves few rows, whatever the filter lets through.
    """
    word, bit = F.expr(f"pmod(shiftright(__code, 6), {FILTER_LONGS})"), F.expr("cast(pmod(__code, 64) as int)")
    ones = F.expr("bit_or(shiftleft(1L, __bit))")
    codes = chosen.select(F.xxhash64(*keys).alias("__code")).select(word.alias("__word"), bit.alias("__bit"))
    bits = materialize(codes.groupBy("__word").agg(ones.alias("__bits")), "filter")
    marked = facts.withColumn("__code", F.xxhash64(*keys)).withColumns({"__word": word, "__bit": bit}).join(F.broadcast(bits), "__word", "left")
    likely = F.expr("coalesce(getbit(__bits, __bit), 0) = 1")
    return marked.where(likely).select(*facts.columns), marked.where(~likely).select(*facts.columns)
