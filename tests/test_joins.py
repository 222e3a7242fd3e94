import pytest

from ledgerwatch.operators import cleaning, joins
from ledgerwatch.operators.cleaning import dedup_first
from ledgerwatch.operators.joins import split_by_keys


def test_rows_with_a_chosen_key_are_all_on_one_side(spark):
    facts = spark.createDataFrame([(i % 50 or None, f"t{i}") for i in range(500)], "id long, text string")
    likely, others = split_by_keys(facts, spark.createDataFrame([(None,), (7,), (7,), (99,)], "id long"), ["id"])
    assert likely.columns == others.columns == ["id", "text"]
    assert sorted(r.text for r in likely.unionByName(others).collect()) == sorted(f"t{i}" for i in range(500))
    assert {7, None} <= {r.id for r in likely.collect()} and not {7, None} & {r.id for r in others.collect()}
    assert others.count() > 400


def test_a_large_lookup_is_joined_without_sorting_the_facts(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SORTED_KEYS", 20)
    facts = spark.createDataFrame([(i % 40 or None, i) for i in range(400)], "k long, row long")
    lookup = spark.createDataFrame([(k, 10 if k else 1, f"m{k}") for k in range(30)], "k long, n long, m string")
    found = joins.skew_safe_lookup(facts, lookup, ["k"], "n", max_hot_keys=20)
    assert sorted((r.row, r.m) for r in found.collect()) == [(i, f"m{i % 40}" if 0 < i % 40 < 30 else None) for i in range(400)]
    plan = found._jdf.queryExecution().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_rows_whose_id_comes_again_are_shuffled(spark):
    rows = [(f"t{i}", i, f"text {i}") for i in range(300)] + [("t7", 400, "later"), ("t7", 7, "text 7"), (None, 500, "first"), (None, 501, "second")]
    lines = spark.createDataFrame(rows, "transactionid string, ingest_seq long, location string")
    aggregated = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cleaning, "dedup_first", lambda df: aggregated.append(df.count()) or dedup_first(df))
        found = cleaning.dedup_stored(lines)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*rows[:300], (None, 500, "first")], key=str)
    assert 5 <= aggregated[0] < 20
