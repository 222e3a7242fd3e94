import numpy as np

from ledgerwatch.llm.neighbours import build_index, nearest_vectors_report, search_index, usable_vectors

SCHEMA = "vec_id long, vector array<float>, label string"


def brute_force(rows, query, k):
    """The k nearest (distance, id) of a query (id, vector) among rows (id, vector)."""
    own = np.array(query[1], float)
    found = {(float(np.sqrt(((np.array(v, np.float32).astype(float) - own.astype(np.float32)) ** 2).sum())), i) for i, v in rows if i != query[0]}
    return sorted(found)[:k]


def answers(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_small_shards_with_many_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    grid = [(i, [float(i % 7), float(i // 7 % 5), 1.0]) for i in range(70)]
    copies = [(1000 + i, [9.0, 9.0, 9.0]) for i in range(200)]
    spread = [(2000 + i, [float(x) for x in rng.normal(size=3).astype(np.float32)]) for i in range(100)]
    odd = [(3000, None), (3001, [0.0, 0.0, 0.0]), (3002, [1.0, None, 2.0]), (3003, [float("nan"), 1.0, 1.0]), (3004, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (3005, [])]
    shorter = [(4000, [1.0, 2.0]), (4001, [1.0, 3.0])]
    good = grid + copies + spread
    rows = [(i, v, "x") for i, v in good + odd + shorter + grid[:3]]
    vectors = usable_vectors(spark.createDataFrame(rows, SCHEMA)).cache()
    found = answers(search_index(build_index(vectors, shard_vectors=120), vectors, 10))
    assert set(found) == {i for i, _ in good + shorter}
    assert found[4000] == [(1.0, 4001)]
    for query in good:
        # With so few vectors the searches reach all of them.
        expected = brute_force(good, query, 10)
        assert [i for _, i in found[query[0]]] == [i for _, i in expected]
        assert np.allclose([d for d, _ in found[query[0]]], [d for d, _ in expected], rtol=1e-12)


def test_empty_table(spark):
    vectors = usable_vectors(spark.createDataFrame([], SCHEMA))
    assert search_index(build_index(vectors), vectors, 5).count() == 0


def test_recall_on_stored_vectors(spark, tables_root):
    tables = f"{tables_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    found = answers(nearest_vectors_report(spark, tables))
    queries = [row for row in rows if row[0] % 100 == 0]
    assert len(found) == len(queries)
    hits = sum(len({i for _, i in found[q[0]]} & {i for _, i in brute_force(rows, q, 10)}) for q in queries)
    assert hits >= 0.95 * 10 * len(queries)
