"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
A rare word that is near a much more frequent one is taken for a variant of it. Near words
share their first or their last half, so the vocabulary is dealt into groups by the first
letters, and again by the last ones. Each group has a bidirectional FM-index, in which
one half is matched exactly and the other one with one edit.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.fm_index import LEFT, RIGHT, WordIndex, one_edit_apart
from ledgerwatch.operators.joins import skew_safe_lookup
from ledgerwatch.session import materialize

#: Everything that ends a word: all but the letters A to Z and those from U+00C0 to U+00FF.
NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_TIMES = 5
#: How many times as frequent as a variant its form is, at least.
LEAST_RATIO = 5
#: Words in one index, about.
INDEX_WORDS = 16_000


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """(word, n) of all words in the texts with enough letters and occurrences; only A to Z is lower-cased."""
    runs = docs.select(F.explode(F.split("text", NOT_LETTERS)).alias("run")).where(F.length("run") >= least_letters)
    # Counting first leaves few runs to lower-case.
    runs = runs.groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def near_words(counts: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """(word, near, near_n) of every two words (word, n) that are one edit apart, in both directions.

    Words must have ``LEAST_LETTERS`` letters or more, so that each half has enough of
    them to deal the words by. Groups above ``index_words`` are cut into parts, and
    every part is searched for the words of every part.
    """
    letters = LEAST_LETTERS // 2
    groups = max(1, -(-counts.count() // index_words))
    ends = F.explode(F.array(F.struct(F.lit(RIGHT).alias("side"), F.left("word", F.lit(letters)).alias("end")), F.struct(F.lit(LEFT).alias("side"), F.right("word", F.lit(letters)).alias("end"))))
    dealt = counts.select("word", "n", ends.alias("dealt")).select("word", "n", "dealt.*")
    sizes = dealt.groupBy("side", "end").agg(F.count("*").alias("words"))
    dealt = skew_safe_lookup(dealt, sizes, ["side", "end"], "words").withColumn("parts", F.ceil(F.col("words") / index_words).cast("int"))
    group = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("end"), F.lit(groups))).otherwise(F.xxhash64("end"))
    own, every = F.pmod(F.xxhash64("word", F.lit(1)), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    placed = F.flatten(
        F.transform(
            every,
            lambda part: F.array(
                F.struct(own.alias("index_part"), part.alias("query_part"), F.lit(True).alias("indexed")),
                F.struct(part.alias("index_part"), own.alias("query_part"), F.lit(False).alias("indexed")),
            ),
        )
    )
    rows = dealt.select("side", group.alias("group"), "word", "n", F.inline(placed))

    def search(table: pa.Table) -> pa.Table:
        indexed = table.filter(table["indexed"])
        asked = table.filter(pa.compute.invert(table["indexed"]))["word"].to_pylist()
        if not indexed.num_rows or not asked:
            return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
        # Python and the index both sort words by code points.
        names, times = zip(*sorted(zip(indexed["word"].to_pylist(), indexed["n"].to_pylist())))
        word, near = one_edit_apart(WordIndex(list(names)), asked, table["side"][0].as_py())
        return pa.table({"word": pa.array(asked).take(pa.array(word)), "near": pa.array(names).take(pa.array(near)), "near_n": pa.array(times).take(pa.array(near))})

    found = rows.groupBy("side", "group", "index_part", "query_part").applyInArrow(search, "word string, near string, near_n long")
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that forms lead to.

    Every step doubles the length of the ways. Forms are ever more frequent, so there
    are no circles and few steps.
    """
    ways = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ways.join(ways.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = materialize(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ways = further.select("word", "root")
        if further.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts in ``docs`` that has enough letters and occurrences, with its form.

    ``form`` is the most frequent near word (of equal ones the first by code points) if it
    occurs at least five times as often as the word, else null. ``root`` is where forms
    lead to in the end, or the word itself. ``n`` and ``form_n`` count occurrences, and
    ``n_near`` the near words. Null texts have no words.
    """
    counts = materialize(word_counts(docs), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    nearest = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.less") >= LEAST_RATIO * F.col("n")
    found = counts.join(nearest, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = materialize(found, "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
