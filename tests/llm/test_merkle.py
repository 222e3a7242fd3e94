import hashlib

import pytest

from ledgerwatch.llm.merkle import audited_copies, folded, inclusion_proofs
from pyspark.sql import functions as F


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """(root, siblings of each node from the leaf up) of a tree over a list of digests."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            start = own - own % 8
            proofs[i] += [n for j, n in enumerate(nodes[start : start + 8], start) if j != own]
            at[i] = own // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def manifest(rows):
    """{doc_id: (leaf, subroot, root, proof digest)} of rows (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append((row[0], leaf_of(*row)))
    trees = {lang: climb([leaf for _, leaf in own]) for lang, own in groups.items()}
    root, above = climb([subroot for subroot, _ in trees.values()])
    return {
        doc: (leaf, trees[lang][0], root, sha("".join(trees[lang][1][i] + above[g])))
        for g, (lang, own) in enumerate(groups.items())
        for i, (doc, leaf) in enumerate(own)
    }


def test_equals_a_plain_tree_over_groups_of_many_sizes(spark):
    sizes = {"en": 4200, "": 1, None: 9, "de": 513, "é": 64, "zz": 8, "A": 65, "b": 512}
    rows, doc = [], 0
    for i in range(max(sizes.values())):
        for lang, n in sizes.items():
            if i < n:
                doc += 1
                rows.append((doc * 7 % 10007 - 3000, None if doc % 5 == 0 else "web", lang, None if doc % 7 == 0 else doc, None if doc % 11 == 0 else f"Text é {doc}" * (doc % 3)))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").repartition(7)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = audited_copies(docs.withColumn("received_text", changed)).collect()
    expected, texts = manifest(rows), {r[0]: r[4] for r in rows}
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected
    assert len(found) == len(rows)
    for r in found:
        assert r.verified == (r.folded_root == r.root) == (r.doc_id % 3 != 0 or not texts[r.doc_id])


def test_repeated_rows_null_keys_and_clashing_names(spark):
    rows = [(None, "x", "r1", 1), (None, "x", "r1", 1), (2, None, None, 2), (2, None, "r", 3), (1, "x", "é", 4)]
    records = spark.createDataFrame(rows, "key long, tree string, root string, place int").withColumn("leaf", F.sha2(F.concat_ws("|", "key", "root", "place"), 256))
    proofs = inclusion_proofs(records, "tree", "key", "leaf")
    assert proofs.columns == ["key", "tree", "place", "leaf", "subroot", "root", "path"]
    assert sorted(r.place for r in proofs.collect()) == [1, 1, 2, 3, 4]
    assert proofs.where(folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0


@pytest.mark.parametrize("n", [0, 1])
def test_empty_table_and_single_record(spark, n):
    docs = spark.createDataFrame([(5, None, None, None, None, None)][:n], "doc_id long, source string, lang string, n_chars int, text string, received_text string")
    found = audited_copies(docs).collect()
    assert len(found) == n
    for r in found:
        assert r.leaf == r.subroot == r.root == r.folded_root == leaf_of(5, None, None, None, None)
        assert r.proof_sha256 == sha("") and r.verified
