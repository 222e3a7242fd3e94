"""Seven-day transaction count and spend per account.

For a row at time ``t`` the window holds the account's rows dated in
``(t - 7 days, t]``; among rows with the same date, only those no later in file
order count. A row exactly seven days older is outside.

The obvious ``RANGE`` window partitions by account alone: a busy account lands
in one task, and Spark's sliding frame re-aggregates the whole frame for every
row. Instead every row becomes two events: it *enters* the window at its own
time and *exits* seven days later. A row's value is the number (and amount) of
entries minus exits up to it. Events are partitioned by account **and day**,
so no task holds more than one account-day of events. Running totals inside a
day come from a running window; totals of earlier days come from a small
per-account-day table. Amounts are summed as decimals so that subtracting two
long running totals loses nothing. A decimal holds amounts below 1e28 only, so
each amount is summed in two parts: whole multiples of 1e18, and the rest.
Amounts of 1e55 and more have no spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
AMOUNT_DECIMAL = "decimal(38,10)"
LARGE_DECIMAL = "decimal(38,0)"
LARGE_UNIT = 1e18
AMOUNT_PARTS = {"__amt": AMOUNT_DECIMAL, "__big": LARGE_DECIMAL}


def _micros(ts_col: str):
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts_col})")


def _amount_parts(amount_col: str) -> list:
    """An amount as two decimals: what is left of whole multiples of ``LARGE_UNIT``, and their number."""
    units = F.when(F.abs(amount_col) >= LARGE_UNIT, F.rint(F.col(amount_col) / LARGE_UNIT)).otherwise(0.0)
    parts = F.col(amount_col) - units * LARGE_UNIT, units
    return [part.try_cast(t).alias(c) for part, (c, t) in zip(parts, AMOUNT_PARTS.items())]


def add_velocity(
    df: DataFrame,
    scope: list[str] = (),
    window_days: int = 7,
    bucket_micros: int = MICROS_PER_DAY,
    order_col: str = "ingest_seq",
    ts_col: str = "transactiondate",
    amount_col: str = "transactionamount",
) -> DataFrame:
    """Attach ``rolling_tx_count_7d`` and ``rolling_spend_7d`` to every row.

    ``order_col`` must identify a row within its account (after duplicate
    removal file order does). Entry events carry the whole row, so the rows
    are shuffled once, by account and day, and never joined back.
    """
    scope = list(scope)
    keys = [*scope, "accountid"]
    part = [*keys, "__bucket"]
    enter_time = _micros(ts_col)
    exit_time = enter_time + F.lit(window_days * MICROS_PER_DAY)

    def bucket(time):
        return F.floor(time / F.lit(bucket_micros))

    # Totals of all earlier buckets of the same account: a small table.
    moves = df.select(*keys, bucket(enter_time).alias("__in"), bucket(exit_time).alias("__out"), *_amount_parts(amount_col))
    moves = moves.groupBy(*keys, "__in", "__out").agg(F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(c) for c in AMOUNT_PARTS])
    sums = {"__n": "bigint", **AMOUNT_PARTS}
    entered = F.struct(F.col("__in").alias("__bucket"), F.lit(True).alias("__enter"), *sums)
    left = F.struct(F.col("__out").alias("__bucket"), F.lit(False).alias("__enter"), *[(-F.col(c)).alias(c) for c in sums])
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rangeBetween(Window.unboundedPreceding, -1)
    # An account's totals move to one task before they are doubled.
    offsets = (
        moves.repartition(*keys)
        .select(*keys, F.explode(F.array(entered, left)).alias("__move"))
        .select(*keys, "__move.*")
        .select(*part, "__enter", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast(t).alias(f"__o{c}") for c, t in sums.items()])
        .where("__enter")
        .drop("__enter")
        .distinct()
    )

    # Exits carry no row. Amounts are split after the shuffle, where they no longer have to be moved.
    event = [*keys, F.col(order_col).alias("__seq"), F.col(amount_col).alias("__amount")]
    enters = df.select(*event, enter_time.alias("__t"), F.struct(*[c for c in df.columns if c not in keys]).alias("__row"))
    exits = df.select(*event, exit_time.alias("__t"))
    events = enters.unionByName(exits, allowMissingColumns=True).withColumn("__bucket", bucket(F.col("__t"))).repartition(*part)

    # Inside a bucket: exits at a time come before entries at that time, and
    # entries at one time follow file order.
    running = (
        Window.partitionBy(*part)
        .orderBy("__t", "__enter", "__seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    signed = events.select("*", F.col("__row").isNotNull().alias("__enter"), F.lit(1).alias("__n"), *_amount_parts("__amount"))
    within = signed.select(
        *part,
        "__row",
        "__enter",
        *[F.sum(F.when(F.col("__enter"), F.col(c)).otherwise(-F.col(c))).over(running).alias(f"__r{c}") for c in sums],
    ).where("__enter")

    joined = within.join(offsets, part, "inner")
    count, rest, large = (F.col(f"__o{c}") + F.col(f"__r{c}") for c in sums)
    return joined.select(
        *[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in df.columns],
        count.cast("bigint").alias("rolling_tx_count_7d"),
        (rest.cast("double") + large.cast("double") * LARGE_UNIT).alias("rolling_spend_7d"),
    )
