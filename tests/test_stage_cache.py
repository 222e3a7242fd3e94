"""Stages are shared while their input stays as it is, and built anew when it changes."""

from __future__ import annotations

import os

from ledgerwatch.plans import stage_cache


def test_a_changed_input_gets_a_new_stage(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t.parquet")
    # The second form is read through Spark's file systems, as tables on other machines are.
    for path in (table, "file://" + table):
        built = []

        def stage():
            return stage_cache.cached(spark, "test", [path], (), lambda: built.append(spark.read.parquet(path).count()) or built[-1])

        spark.range(3).write.mode("append").parquet(path)
        first = stage()
        assert stage() == first and len(built) == 1
        spark.range(4).write.mode("append").parquet(path)
        assert stage() == first + 4 and len(built) == 2


def test_both_ways_see_the_same_files(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t.parquet")
    assert stage_cache.shared_identity(spark, table) == (table, ())
    spark.range(10).repartition(3).write.parquet(table)
    before = stage_cache.shared_identity(spark, table)
    assert {size for name, size, _ in before[1] if name.endswith(".parquet")} == {os.path.getsize(os.path.join(table, f)) for f in os.listdir(table) if f.endswith(".parquet")}
    spark.range(10).write.mode("append").parquet(table)
    assert stage_cache.shared_identity(spark, table) != before
