"""A fitted detector that is saved, loaded and applied to transactions it has not seen.

The model holds everything that detection learns from past transactions: fill medians,
account means and deviations, location shares, scaling, the forest and its score offset.
It also keeps the past transactions' ids, dates and amounts, which new ones are compared
with. Applying it never changes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.accounts import account_stats, zscore
from ledgerwatch.operators.cleaning import clean
from ledgerwatch.operators.features import ScalerStats, amount_to_mean_ratio, is_debit, location_share, scaled_columns
from ledgerwatch.operators.forest import ForestModel, score
from ledgerwatch.operators.joins import skew_safe_lookup
from ledgerwatch.operators.risk import add_risk
from ledgerwatch.operators.velocity import add_velocity
from ledgerwatch.schema import FILLED_COLUMNS, VELOCITY_WINDOW_DAYS
from ledgerwatch.session import materialize
from ledgerwatch.sources.saved_tables import load_tables, save_tables

PARTS = ["settings", "medians", "accounts", "locations", "scaler", "nodes", "history"]
HISTORY_COLUMNS = ["transactionid", "accountid", "transactiondate", "transactionamount", "ingest_seq"]


@dataclass
class DetectorModel:
    """What detection learned from past transactions, and a narrow copy of them.

    ``accounts`` has accountid, n, acct_mean and acct_std; ``locations`` has location, n
    and location_freq; ``history`` has one row per past transaction.
    """

    medians: dict[str, float]
    accounts: DataFrame
    locations: DataFrame
    scaler: ScalerStats
    forest: ForestModel
    offset: float
    threshold: float
    history: DataFrame

    @classmethod
    def of(cls, cleaned: DataFrame, medians: dict, scaler: ScalerStats, forest: ForestModel, offset: float, threshold: float) -> DetectorModel:
        """The model of a finished detection over the ``cleaned`` past transactions."""
        locations = location_share(cleaned).withColumnRenamed("share", "location_freq")
        return cls(medians, account_stats(cleaned), locations, scaler, forest, offset, threshold, cleaned.select(*HISTORY_COLUMNS))

    def save(self, spark: SparkSession, name: str) -> None:
        """Save the model under ``name``, in place of an earlier one."""
        f, s = self.forest, self.scaler
        settings = [(self.offset, self.threshold, f.trees, f.seed, f.psi, f.max_depth, s.rows)]
        scaler = list(zip(range(len(s.features)), s.features, s.mean, s.std, s.constant))
        tables = {
            "settings": spark.createDataFrame(settings, "offset double, threshold double, trees int, seed long, psi int, max_depth int, rows long"),
            "medians": spark.createDataFrame(list(self.medians.items()), "feature string, median double"),
            "scaler": spark.createDataFrame(scaler, "place int, feature string, mean double, std double, constant boolean"),
            "nodes": spark.createDataFrame(f.nodes),
            "accounts": self.accounts,
            "locations": self.locations,
            "history": self.history,
        }
        save_tables(spark, name, tables)

    @classmethod
    def load(cls, spark: SparkSession, name: str) -> DetectorModel:
        """The model saved under ``name``; ``NothingSavedError`` if there is none."""
        parts = load_tables(spark, name, PARTS)
        own = parts["settings"].first()
        rows = parts["scaler"].orderBy("place").collect()
        features = [r.feature for r in rows]
        return cls(
            medians={r.feature: r["median"] for r in parts["medians"].collect()},
            accounts=parts["accounts"],
            locations=parts["locations"],
            scaler=ScalerStats(features, [r.mean for r in rows], [r.std for r in rows], [r.constant for r in rows], own.rows),
            forest=ForestModel(own.trees, own.seed, own.psi, own.max_depth, features, parts["nodes"].toPandas()),
            offset=own.offset,
            threshold=own.threshold,
            history=parts["history"],
        )

    def unseen(self, raw: DataFrame) -> DataFrame:
        """Clean raw lines with the saved medians; transactions whose id history has are duplicates.

        Null ids count as one id.
        """
        cleaned, _ = clean(raw, {c: self.medians[c] for c in FILLED_COLUMNS})
        known = self.history.select(F.col("transactionid").alias("known_id")).distinct()
        return cleaned.join(known, F.col("transactionid").eqNullSafe(F.col("known_id")), "left_anti")

    def _with_velocity(self, rows: DataFrame) -> DataFrame:
        """Seven-day count and spend over past and new transactions together."""
        # Only past transactions within reach of the earliest new one can count.
        earliest = rows.agg(F.min("transactiondate")).first()[0]
        if earliest is None:
            return rows.withColumns({"rolling_tx_count_7d": F.lit(0).cast("bigint"), "rolling_spend_7d": F.lit(0.0)})
        past = self.history.where(F.col("transactiondate") > F.lit(str(earliest)).cast("timestamp_ntz") - F.expr(f"INTERVAL {VELOCITY_WINDOW_DAYS} DAYS"))
        past = past.join(rows.select("accountid").distinct(), "accountid", "left_semi")
        both = rows.withColumn("is_new", F.lit(True)).unionByName(past.withColumn("is_new", F.lit(False)), allowMissingColumns=True)
        return add_velocity(both).where("is_new").drop("is_new")

    def score(self, raw: DataFrame) -> DataFrame:
        """Features, scores, flags and risk level of the new transactions in raw feed lines.

        An account that history lacks has a z-score of 0 and a ratio of 1; a location
        that it lacks has a frequency of 0.
        """
        rows = materialize(self.unseen(raw), "new-transactions")
        rows = skew_safe_lookup(rows, self.accounts, ["accountid"], "n").drop("n")
        rows = rows.withColumn("amount_zscore", zscore(F.col("transactionamount"), F.col("acct_mean"), F.col("acct_std")))
        rows = rows.withColumns({"amount_to_mean_ratio": amount_to_mean_ratio(), "is_debit": is_debit()})
        rows = skew_safe_lookup(rows, self.locations, ["location"], "n").drop("n")
        rows = self._with_velocity(materialize(rows.fillna(0.0, ["location_freq"]), "new-features"))
        return add_risk(score(rows, self.forest, scaled_columns(self.scaler)), self.offset, self.threshold)
