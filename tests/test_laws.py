"""Laws the jobs promise: isolation of uploads, monotone sweeps, skew-safe lookups."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerwatch.operators.joins import skew_safe_lookup
from ledgerwatch.plans import detection_jobs as dj
from ledgerwatch.plans import feature_jobs as fj
from ledgerwatch.plans import report_jobs as rj
from ledgerwatch.plans.upload_jobs import score_uploads
from ledgerwatch.sources.feed import read_uploads


def test_uploads_do_not_affect_each_other(spark, sf001):
    uploads = read_uploads(spark, sf001)
    ids = sorted(r[0] for r in uploads.select("upload_id").collect())
    keep = ids[: len(ids) // 2 + 1]
    cols = ["upload_id", "ingest_seq", "if_score", "risk_level", "zscore_flag"]
    full = {(r[0], r[1]): tuple(r[2:]) for r in score_uploads(uploads).select(*cols).collect() if r[0] in keep}
    part = {(r[0], r[1]): tuple(r[2:]) for r in score_uploads(uploads.where(F.col("upload_id").isin(keep))).select(*cols).collect()}
    assert full.keys() == part.keys() and len(full) > 0
    for k in full:
        assert math.isclose(full[k][0], part[k][0], rel_tol=1e-12, abs_tol=1e-12) and full[k][1:] == part[k][1:]


def test_sweeps_are_monotone(spark, sf001):
    c = sorted((r["contamination"], r["flagged"]) for r in dj.contamination_sweep_job(spark, sf001).collect())
    assert all(a[1] <= b[1] for a, b in zip(c, c[1:]))
    assert all(a[1] == b[1] for a, b in zip(c, c[1:]) if a[0] == b[0])
    z = sorted((r["zscore_threshold"], r["flagged"]) for r in fj.zscore_threshold_sweep_job(spark, sf001).collect())
    assert all(a[1] >= b[1] for a, b in zip(z, z[1:]))


def test_result_laws(spark, sf001):
    scored = dj.scored_of(spark, sf001)
    results = scored.results()
    n = results.count()
    flagged = results.where("if_flag = 1").count()
    distinct = scored.rows.select("raw_score").distinct().count()
    if distinct == n:
        assert flagged == math.ceil(0.05 * (n - 1))
    k = rj.kpi_summary_job(spark, sf001).first()
    assert k["high"] + k["medium"] + k["normal"] == k["total"] == n
    hist = rj.amount_histogram_by_risk_job(spark, sf001)
    assert hist.agg(F.sum("n")).first()[0] == n and hist.count() == 120
    assert rj.amount_histogram_job(spark, sf001).count() == 98
    assert rj.feature_correlation_job(spark, sf001).count() == 45
    wider = scored.results(contamination=0.10).where("if_flag = 1").select("transactionid")
    narrow = results.where("if_flag = 1").select("transactionid")
    assert narrow.exceptAll(wider).count() == 0
    density = rj.zscore_density_job(spark, sf001).toPandas()
    for _, g in density.groupby("combined_flag"):
        g = g.sort_values("point")
        area = float(((g["density"].iloc[1:].values + g["density"].iloc[:-1].values) / 2 * (g["x"].diff().iloc[1:].values)).sum())
        assert abs(area - 1.0) < 0.02


def test_skew_safe_lookup_matches_plain_join(spark):
    facts = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(
            (F.col("id") % 50).cast("string")
        ).alias("k"),
        F.col("id"),
    )
    lookup = facts.where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m"))
    for hot_keys in (1, 5, 10_000):
        got = sorted(tuple(r) for r in skew_safe_lookup(facts, lookup, ["k"], "n", max_hot_keys=hot_keys).select("id", "m").collect())
        want = sorted(tuple(r) for r in facts.join(lookup, "k", "left").select("id", "m").collect())
        assert got == want
