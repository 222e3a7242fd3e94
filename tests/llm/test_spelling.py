import collections
import random
import re

from ledgerwatch.llm.spelling import near_words, spelling_variants


def one_edit(word, letters):
    """All words that one inserted, deleted or replaced letter turns ``word`` into."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


def expected_variants(texts):
    """{word: (form, root, n, n_near, form_n)} by trying every edit of every word."""
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    times = collections.Counter(re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in runs)
    times = {w: n for w, n in times.items() if len(w) >= 6 and n >= 5}
    letters = {c for w in times for c in w}
    near = {w: one_edit(w, letters) & times.keys() for w in times}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-times[o], o), default=None)
        forms[w] = best if best and times[best] >= 5 * times[w] else None
    out = {}
    for w in times:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, times[w], len(near[w]), times.get(forms[w]))
    return out


def found_variants(docs):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}


def test_equals_every_edit_tried(spark):
    rng = random.Random(5)
    texts = [None, "", " 12 ", "résumés Résumés" * 3, "ÀÉÎõü÷ " * 7, "x" * 5000]
    # Chains of variants, each a fifth as frequent as the next, and ties between forms.
    for n, words in ((1, "planets planetz plbnets"), (5, "planet"), (25, "planett"), (125, "plannett"), (1, "abcdef abcdeg abcdeh"), (1, "Abcdef")):
        texts += [words.replace(" ", "-")] * (5 * n)
    texts += [" ".join("".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(40)) for _ in range(200)]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    assert found_variants(docs) == expected_variants(texts)


def test_groups_cut_into_parts_find_the_same_pairs(spark):
    words = sorted({"common" + "".join(random.Random(i).choices("abcd", k=i % 4)) for i in range(300)})
    counts = spark.createDataFrame([(w, i + 5) for i, w in enumerate(words)], "word string, n long")
    expected = {(a, b, words.index(b) + 5) for a in words for b in one_edit(a, "abcdmno") & set(words)}
    for index_words in (7, 4000):
        found = [tuple(r) for r in near_words(counts, index_words).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_no_words(spark):
    assert found_variants(spark.createDataFrame([(None,), ("a b",)], "text string")) == {}
    assert found_variants(spark.createDataFrame([], "text string")) == {}
