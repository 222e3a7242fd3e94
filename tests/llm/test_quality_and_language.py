import os

import numpy as np
from pyspark.sql import functions as F

from ledgerwatch.llm.boosted_trees import fit
from ledgerwatch.llm.language import VOCABULARY, PieceModel, documents_with_language, expected_counts, identify_language, language_report, piece_hashes, read_pieces, word_scores
from ledgerwatch.llm.quality import FEATURES, fit_quality_model, good_documents, judge_quality, quality_report


def test_counts_of_small_texts(spark):
    rows = [(1, None), (2, ""), (3, "a b c a b c"), (4, "é #x\n\n é #x\né #x\né #x "), (5, "x\ny\nx\ny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit(np.zeros((0, len(FEATURES))), np.zeros(0), [0] * len(FEATURES))
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge_quality(docs, model).collect()}
    assert found == {1: (0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0), 3: (6, 6, 0, 0, 6), 4: (8, 12, 4, 1, 8), 5: (4, 4, 0, 2, 0)}


def test_constrained_feature_never_raises_the_probability():
    rng = np.random.default_rng(3)
    rows = rng.random((2000, 2))
    labels = ((rows[:, 0] > 0.3) ^ (rng.random(2000) < 0.1)).astype(float)
    model = fit(rows, labels, [-1, 0])
    grid = np.linspace(0, 1, 50)
    for other in (0.1, 0.9):
        assert (np.diff(model.probability(np.stack([grid, np.full(50, other)], 1))) <= 1e-12).all()
    free = fit(rows, labels, [1, 0]).probability(rows) > 0.5
    assert (free == (rows[:, 0] > 0.3)).mean() > 0.97


def test_rules_keep_good_documents_and_reject_bad_ones(spark, tables_root):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables_root}/sf0.01/labels.parquet").collect()}
    rows = [r for r in quality_report(spark, f"{tables_root}/sf0.01").collect() if r.doc_id in labels and not r.base_failed]
    assert np.mean([r.kept == bool(labels[r.doc_id]) for r in rows]) > 0.98


def test_quality_without_labels_keeps_what_the_fixed_rules_keep(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, True), (1, text, True), (None, text, None), (2, "short", False)], "doc_id long, text string, kept boolean")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert fit_quality_model(docs, spark.read.parquet(f"{tmp_path}/labels.parquet")).leaves.shape[0] == 0
    kept = good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(docs.where("text like 'w%'").collect(), key=str)


def test_word_score_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"aa"]
    p = dict(zip(pieces, [0.1, 0.2, 0.3, 0.15, 0.05, 0.2]))
    hashes = piece_hashes(pieces)
    order = np.argsort(hashes)
    model = PieceModel(["x"], hashes[order], np.array(list(p.values()))[order][:, None])

    def total(word):
        return 1.0 if not word else sum(p.get(word[:n], 0) * total(word[n:]) for n in range(1, len(word) + 1))

    words = [b"a", b"ab", b"aaab", b"b"]
    assert np.allclose(word_scores(words, model)[:, 0], np.log([total(b" " + w) for w in words]))


def test_held_out_documents_get_their_language(spark, tables_root):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet").collect()}
    rows = [r for r in language_report(spark, f"{tables_root}/sf0.01").collect() if r.held_out]
    assert len(rows) > 100 and np.mean([r.lang_pred == known[r.doc_id] for r in rows]) > 0.98


def test_texts_without_letters_are_undetermined(spark):
    hashes = np.sort(piece_hashes([bytes([b]) for b in range(256)]))
    model = PieceModel(["aa", "bb"], hashes, np.full((256, 2), 1 / 256))
    rows = [(1, None, 5), (2, "", 5), (3, "12 €!", 5), (4, "x" * 100_000, 5)]
    found = identify_language(spark.createDataFrame(rows, "doc_id long, text string, score long"), model).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 3 + [("aa", 0.5)]


def test_documents_in_a_language_that_was_not_learned_are_left_out(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet").where("size(split(text, ' ')) >= 50")
    docs = docs.withColumn("own", F.col("lang")).withColumn("lang", F.expr("nullif(lang, 'fr')"))
    kept = {r.own: r["count"] for r in documents_with_language(spark, docs, "").groupBy("own").count().collect()}
    assert kept == {r.own: r["count"] for r in docs.where("own != 'fr'").groupBy("own").count().collect()}


def test_long_pieces_and_all_parts_of_long_words_count():
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    hashes = piece_hashes(pieces)
    order = np.argsort(hashes)
    word = b"associated" + b"x" * 90
    counts = expected_counts([b"associated", word], np.array([2.0, 1.0]), hashes[order], np.full(len(hashes), 1 / len(hashes)))
    used = dict(zip([pieces[i] for i in order], counts))
    assert used[b" associated"] > 2.9
    # The long word is cut into four parts, each after a space of its own.
    assert np.isclose(sum(len(p) * n for p, n in used.items()), 2 * 11 + 104)
