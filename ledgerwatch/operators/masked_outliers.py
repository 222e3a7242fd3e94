"""Unusual amounts that larger ones in the same account hide from the z-score rule.

One huge amount widens its account's deviation so far that the next largest no longer
stands out. So the rule is applied again without the amounts that it has found, until it
finds nothing more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.accounts import account_stats, zscore
from ledgerwatch.operators.joins import skew_safe_lookup
from ledgerwatch.schema import DEFAULT_ZSCORE_THRESHOLD
from ledgerwatch.session import materialize

ROW_COLUMNS = ["ingest_seq", "transactionid", "accountid", "transactiondate", "transactionamount"]
STATS_COLUMNS = ["acct_mean", "acct_std", "amount_zscore"]


def masked_outliers(cleaned: DataFrame, threshold: float = DEFAULT_ZSCORE_THRESHOLD) -> DataFrame:
    """Every amount that the z-score rule finds in some round, with that round's statistics.

    ``cleaned`` has the account statistics of cleaning, which are those of round 1. All
    amounts found in a round leave together before the next. The number of rounds has no
    limit, but only accounts with a find in one round take part in the next.
    """
    rows, found = cleaned.select(*ROW_COLUMNS, *STATS_COLUMNS), []
    outside = F.coalesce(F.abs("amount_zscore") > threshold, F.lit(False))
    while True:
        new = materialize(rows.where(outside).withColumn("round", F.lit(len(found) + 1)), "masked-found")
        found.append(new)
        if new.isEmpty():
            break
        rest = rows.where(~outside).select(*ROW_COLUMNS)
        stats = account_stats(rest).join(new.select("accountid").distinct(), "accountid", "left_semi")
        rest = skew_safe_lookup(rest, stats, ["accountid"], "n").where("n is not null")
        score = zscore(F.col("transactionamount"), F.col("acct_mean"), F.col("acct_std"))
        rows = materialize(rest.withColumn("amount_zscore", score).select(*ROW_COLUMNS, *STATS_COLUMNS), "masked-rest")
    return reduce(DataFrame.unionByName, found).select(*ROW_COLUMNS, "round", *STATS_COLUMNS)
