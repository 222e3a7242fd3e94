import re

from ledgerwatch.llm.components import connected_components
from ledgerwatch.llm import near_duplicates
from ledgerwatch.llm.near_duplicates import near_duplicate_components, without_near_duplicates

BASE = " ".join(f"w{i}" for i in range(120))


def brute_force(rows, size, percent):
    """Components over all pairs of (id, text)."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        n = min(size, len(words))
        sets[key] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    part = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {k: low if p == high else p for k, p in part.items()}
    return {k: (len(sets[k]), part[k]) for k in sets}


def test_equals_brute_force_on_edits_short_and_odd_texts(spark):
    words = BASE.split()
    rows = [(i, " ".join(words[: i * 3] + [f"new{i}"] * (i % 4) + words[i * 3 :])) for i in range(1, 30)]
    rows += [(100, None), (101, ""), (102, " \t"), (103, "a b"), (104, "A  b"), (105, "a"), (106, "É b c"), (107, "é b c"), (108, BASE.upper()), (109, BASE[:200])]
    rows += [(200 + i, " ".join(f"v{j}" for j in range(i, i + 12))) for i in range(8)]
    docs = spark.createDataFrame(rows, "id long, text string")
    for size, percent in ((3, 90), (5, 80), (1, 85)):
        found = {r.id: (r.n_shingles, r.component) for r in near_duplicate_components(docs, size, percent).collect()}
        assert found == brute_force(rows, size, percent)


def test_long_texts_link_right_up_to_the_threshold(spark):
    # With single words as shingles, n new words of 2,700 leave (2700 - n) of 2700 + n shared.
    words = [f"w{i}" for i in range(2700)]
    rows = []
    for i, n in enumerate([298, 299, 300, 301, 302, 303] * 4):
        own = [f"t{i}x{w}" if (j * 7919) % 2700 >= n else f"t{i}y{w}" for j, w in enumerate(words)]
        rows += [(2 * i, " ".join(f"t{i}x{w}" for w in words)), (2 * i + 1, " ".join(own))]
    found = {r.id: r.component for r in near_duplicate_components(spark.createDataFrame(rows, "id long, text string"), 1, 80).collect()}
    assert found == {i: i - i % 2 if (298, 299, 300, 301, 302, 303)[i // 2 % 6] <= 300 else i for i, _ in rows}


def test_texts_of_one_template_below_the_threshold_stay_apart(spark):
    words = [f"w{i}" for i in range(1200)]
    rows = [(i, " ".join(words[:900] + [f"own{i}x{j}" for j in range(300)])) for i in range(40)] + [(100, " ".join(words[:900] + [f"own7x{j}" for j in range(290)]))]
    docs = spark.createDataFrame(rows, "id long, text string")
    assert {r.id: (r.n_shingles, r.component) for r in near_duplicate_components(docs, 3, 90).collect()} == brute_force(rows, 3, 90)


def test_sets_of_large_texts_that_share_a_passage_are_not_compared(spark, monkeypatch):
    # Half of every text is the same, so that whole blocks agree and short sketches are full.
    shared = [f"w{i}" for i in range(2000)]
    rows = [(i, " ".join(shared + [f"own{i // 2}x{j}" for j in range(2000 + 300 * (i % 2))])) for i in range(12)]
    compared = []
    confirmed = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    docs = spark.createDataFrame(rows, "id long, text string")
    assert {r.id: (r.n_shingles, r.component) for r in near_duplicate_components(docs, 3, 80).collect()} == brute_force(rows, 3, 80)
    assert sum(compared) == 6


def test_one_document_of_a_group_stays_with_its_own_columns(spark):
    rows = [(5, BASE, "x"), (3, BASE + " end", "y"), (9, BASE, None), (None, BASE, "z"), (4, None, "n"), (7, "other text", "o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.component) for r in kept.collect()} == {(3, "y"), (None, "z"), (4, "n"), (7, "o")}


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "id long, text string")).count() == 0


def test_components_of_chains_cycles_and_repeats(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(1, 3), (3, 2), (2, 1), (1, 3), (7, 7), (None, 4), (9, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 20 for i in range(20, 41)} | {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}
