"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, which does not survive a very large table. ``exact_quantiles``
instead narrows a bracket around each wanted rank with the mergeable
``percentile_approx`` sketch, counts how many values fall below the bracket, and
only ranks the few values inside it exactly. The result equals the interpolated
quantile (position ``q * (n - 1)`` between sorted values) of the whole column.

Quantiles of many small independent data sets (one per uploaded file, say) use
``grouped_exact_quantiles``, where each group's buffer is bounded by the group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Brackets holding at most this many values are ranked exactly.
MAX_EXACT_VALUES = 2_000_000
# Relative rank error of the sketch used to narrow brackets.
SKETCH_ACCURACY = 10_000


@dataclass
class _Bracket:
    column: str
    n: int
    ranks: set[int] = field(default_factory=set)
    lo: float | None = None  # values >= lo are inside (None: unbounded)
    hi: float | None = None  # values <= hi are inside (None: unbounded)
    below: int = 0  # values strictly below lo
    inside: int = 0


def _inside(col: str, lo: float | None, hi: float | None):
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def _positions(n: int, q: float) -> tuple[float, int, int]:
    pos = q * (n - 1)
    return pos, int(math.floor(pos)), int(math.ceil(pos))


def _narrow(df: DataFrame, brackets: list[_Bracket], accuracy: int) -> None:
    """Shrink each wide bracket to the span the sketch guarantees for its ranks.

    A bracket that cannot shrink (its values are heavily tied) is left to the
    exact step, where equal values collapse into one counted row.
    """
    width = {id(b): 4.0 / accuracy for b in brackets}
    stuck: set[int] = set()
    while True:
        wide = [b for b in brackets if b.inside > MAX_EXACT_VALUES and id(b) not in stuck]
        if not wide:
            return
        aggs = []
        for i, b in enumerate(wide):
            r_min, r_max = min(b.ranks) - b.below, max(b.ranks) - b.below
            q_lo = max(0.0, r_min / max(b.inside - 1, 1) - width[id(b)])
            q_hi = min(1.0, r_max / max(b.inside - 1, 1) + width[id(b)])
            v = F.when(_inside(b.column, b.lo, b.hi), F.col(b.column))
            aggs.append(F.percentile_approx(v, [q_lo, q_hi], accuracy).alias(f"s{i}"))
        sketch = df.agg(*aggs).first()
        counts = []
        for i, b in enumerate(wide):
            new_lo, new_hi = sketch[f"s{i}"]
            c = F.col(b.column)
            cond_in = _inside(b.column, b.lo, b.hi)
            counts.append(F.count_if(cond_in & (c < F.lit(new_lo))).alias(f"b{i}"))
            counts.append(F.count_if(cond_in & (c >= F.lit(new_lo)) & (c <= F.lit(new_hi))).alias(f"i{i}"))
        row = df.agg(*counts).first()
        for i, b in enumerate(wide):
            new_lo, new_hi = sketch[f"s{i}"]
            below = b.below + row[f"b{i}"]
            inside = row[f"i{i}"]
            valid = below <= min(b.ranks) and below + inside > max(b.ranks)
            if valid and inside < b.inside:
                b.lo, b.hi, b.below, b.inside = new_lo, new_hi, below, inside
            elif valid or width[id(b)] >= 0.5:
                stuck.add(id(b))
            else:
                width[id(b)] *= 2


def _select_ranks(df: DataFrame, brackets: list[_Bracket]) -> dict[tuple[int, int], float]:
    """Exact values at the wanted ranks (0-based, whole column) of each bracket."""
    if not brackets:
        return {}
    items = F.array(
        *[
            F.when(_inside(b.column, b.lo, b.hi), F.struct(F.lit(i).alias("k"), F.col(b.column).cast("double").alias("v")))
            for i, b in enumerate(brackets)
        ]
    )
    values = df.select(F.explode(items).alias("e")).where(F.col("e").isNotNull()).select("e.k", "e.v")
    counted = values.groupBy("k", "v").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("cum", F.sum("cnt").over(w))
    cond = F.lit(False)
    for i, b in enumerate(brackets):
        for r in b.ranks:
            local = r - b.below + 1  # 1-based rank inside the bracket
            cond = cond | ((F.col("k") == i) & (F.col("cum") >= local) & (F.col("cum") - F.col("cnt") < local))
    found = ranked.where(cond).collect()
    out: dict[tuple[int, int], float] = {}
    for row in found:
        b = brackets[row["k"]]
        first = row["cum"] - row["cnt"] + 1 + b.below - 1
        last = row["cum"] + b.below - 1
        for r in b.ranks:
            if first <= r <= last:
                out[(row["k"], r)] = row["v"]
    return out


def interpolate(lo: float, hi: float, frac: float) -> float:
    """Linear interpolation between neighbouring order statistics."""
    if frac == 0.0 or lo == hi:
        return lo
    return lo + (hi - lo) * frac


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    quantiles: list[float],
    accuracy: int = SKETCH_ACCURACY,
    known_counts: dict[str, int] | None = None,
) -> dict[str, list[float | None]]:
    """Interpolated quantiles of each column's non-null values.

    Returns, per column, one value per requested quantile; None when the column
    has no values. Only counts and a handful of order statistics reach the
    driver. ``known_counts`` (non-null values per column) saves a pass when the
    caller already has them.
    """
    if known_counts is not None and all(c in known_counts for c in columns):
        counts = known_counts
    else:
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first()
    wanted: list[tuple[str, int, float, _Bracket]] = []
    for c in columns:
        n = counts[c]
        if n == 0:
            continue
        for qi, q in enumerate(quantiles):
            _, k_lo, k_hi = _positions(n, q)
            wanted.append((c, qi, q, _Bracket(column=c, n=n, ranks={k_lo, k_hi}, inside=n)))
    _narrow(df, [w[3] for w in wanted], accuracy)
    # Brackets that ended up identical are ranked once.
    merged: dict[tuple, _Bracket] = {}
    for _, _, _, b in wanted:
        key = (b.column, b.lo, b.hi, b.below)
        m = merged.setdefault(key, _Bracket(column=b.column, n=b.n, lo=b.lo, hi=b.hi, below=b.below, inside=b.inside))
        m.ranks |= b.ranks
    unique = list(merged.values())
    picked = _select_ranks(df, unique)
    index = {key: i for i, key in enumerate(merged)}
    result: dict[str, list[float | None]] = {c: [None] * len(quantiles) for c in columns}
    for c, qi, q, b in wanted:
        i = index[(b.column, b.lo, b.hi, b.below)]
        pos, k_lo, k_hi = _positions(b.n, q)
        result[c][qi] = interpolate(picked[(i, k_lo)], picked[(i, k_hi)], pos - k_lo)
    return result


def approx_quantiles(
    df: DataFrame, columns: list[str], quantiles: list[float], accuracy: int = SKETCH_ACCURACY
) -> dict[str, list[float | None]]:
    """Sketch quantiles whose rank error is at most ``n / accuracy``."""
    row = df.agg(*[F.percentile_approx(F.col(c), quantiles, accuracy).alias(c) for c in columns]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(quantiles)) for c in columns}


def grouped_exact_quantiles(
    df: DataFrame, keys: list[str], columns: list[str], quantiles: list[float]
) -> DataFrame:
    """Exact interpolated quantiles per group, one column ``{col}_q{i}`` each.

    Meant for many bounded groups (each uploaded file is one); each group's
    values sit in its own buffer.
    """
    aggs = []
    for c in columns:
        arr = F.percentile(F.col(c), F.array(*[F.lit(q) for q in quantiles]))
        aggs.append(arr.alias(f"__{c}"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for c in columns:
        for i in range(len(quantiles)):
            cols.append(F.col(f"__{c}")[i].alias(f"{c}_q{i}"))
    return out.select(*cols)
