import re

from ledgerwatch.llm.decontamination import find_benchmark_text, hit_words, without_benchmark_documents

ITEM = "one two three four five six seven eight nine ten eleven twelve"


def brute_force(text, items, size=10):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")) for t in (text, *items.values())]
    own, hit, names = words[0], set(), set()
    for name, item in zip(items, words[1:]):
        n = min(size, len(item))
        for k in range(len(item) - n + 1 if n else 0):
            for i in range(len(own) - n + 1):
                if own[i : i + n] == item[k : k + n]:
                    hit |= {*range(i, i + n)}
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


def test_equals_brute_force(spark):
    items = {1: ITEM, 2: "alpha Beta", 3: None, 4: "...", 10: ITEM + " thirteen", 5: "é à"}
    texts = [None, "", ITEM.upper().replace(" ", ", "), "x " + ITEM[:-7] + " y", "beta alpha-beta alpha beta", "é à, É à", ITEM + " and " + ITEM, "one two three " * 5, "z" * 50_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = {i: brute_force(t, items) for i, t in enumerate(texts)}
    for windows_per_pass in (1_000_000, 2):
        found = find_benchmark_text(docs, benchmark, windows_per_pass=windows_per_pass).select("doc_id", "n_words", hit_words().alias("hit"), "hit_items")
        assert {r.doc_id: (r.n_words, r.hit, r.hit_items) for r in found.collect()} == expected


def test_only_clean_documents_stay_and_an_empty_benchmark_removes_none(spark, tmp_path):
    docs = spark.createDataFrame([(1, "intro " + ITEM, 1), (2, "clean", 2), (2, "clean", 2), (None, None, None)], "doc_id long, text string, hit_items int")
    for name, rows, left in (("full", [(1, ITEM)], 3), ("none", [], 4)):
        spark.createDataFrame(rows, "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        kept = without_benchmark_documents(spark, docs, f"{tmp_path}/{name}")
        assert kept.columns == docs.columns and kept.count() == left
