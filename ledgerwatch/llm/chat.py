"""Write conversations as training text with a loss mask, and read them back.

A turn's content is a list of typed parts. Each part is visited in order: texts are
escaped, and images, audio and documents leave a numbered placeholder in the text, a
reference to the attachment, and the number of tokens that it will take. The result is
a list of segments that are either learned (the assistant's texts) or only read.

    <|role|>text<|end|>

Inside roles and texts, ``\\b`` stands for a backslash and ``\\c`` for ``<|``, and inside
roles ``\\d`` for ``|>``, so that no text can open or close a turn or place an attachment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import materialize

END = "<|end|>"
#: Tokens for each unit of an attachment: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
PARTS = "array<struct<kind: string, text: string, ref: string, units: long>>"


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``restored`` undoes it exactly."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("\\c"))


def escaped_name(name: Column) -> Column:
    """A role or kind, which a mark encloses, also without the end of a mark."""
    return F.replace(escaped(name), F.lit("|>"), F.lit("\\d"))


def restored(text: Column) -> Column:
    marks = F.replace(F.replace(text, F.lit("\\c"), F.lit("<|")), F.lit("\\d"), F.lit("|>"))
    return F.replace(marks, F.lit("\\b"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """The content of a plain text turn; a null text is an empty one."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("units"))).cast(PARTS)


def _tokens(part: Column) -> Column:
    each = F.coalesce(*(F.when(part["kind"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()), F.lit(0))
    return (F.coalesce(part["units"], F.lit(1)) * each).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from turns (conv_id, turn, role, parts).

    Returns conv_id, ``segments`` (text, loss) and ``attachments`` (kind, ref, tokens) in
    order of appearance. The placeholder ``<|image 2|>`` is the conversation's
    third attachment. Turns are ordered by ``turn``, equal ones by role and content;
    repeated turns stay. Null roles and texts are empty, null parts none, and a
    part of an unknown kind counts as an attachment without tokens. Only what an
    assistant says is learned, not the marks around it.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    listed = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).alias("said"))
    whole = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def is_text(part: Column) -> Column:
        return F.coalesce(part["kind"] == "text", F.lit(False))

    attached = F.filter(F.flatten(F.col("turns.parts")), lambda p: ~is_text(p))
    # How many attachments come before each turn, for the numbers in placeholders.
    before = F.aggregate(
        "turns",
        F.array(F.lit(0)),
        lambda n, t: F.concat(n, F.array(F.element_at(n, -1) + F.size(F.filter(t["parts"], lambda p: ~is_text(p))))),
    )

    def segments(turn: Column, i: Column) -> Column:
        learned = turn["role"] == "assistant"

        def visit(part: Column, k: Column) -> Column:
            number = F.get("before", i) + F.size(F.filter(F.slice(turn["parts"], F.lit(1), k), lambda p: ~is_text(p)))
            mark = F.concat(F.lit("<|"), F.coalesce(escaped_name(part["kind"]), F.lit("")), F.lit(" "), number.cast("string"), F.lit("|>"))
            text = F.when(is_text(part), escaped(F.coalesce(part["text"], F.lit("")))).otherwise(mark)
            return F.struct(text.alias("text"), (learned & is_text(part)).alias("loss"))

        opening = F.struct(F.concat(F.lit("<|"), escaped_name(turn["role"]), F.lit("|>")).alias("text"), F.lit(False).alias("loss"))
        closing = F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))
        return F.concat(F.array(opening), F.transform(turn["parts"], visit), F.array(closing))

    attachments = F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    return whole.withColumn("before", before).select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), attachments.alias("attachments"))


def formatted_text() -> Column:
    """A formatted conversation as one string."""
    return F.array_join("segments.text", "")


def read_turns() -> Column:
    """(role, text) of every turn of a formatted conversation; placeholders stay in the text."""
    turns = F.split(formatted_text(), r"<\|end\|>")
    # The text after the last end mark is empty.
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            restored(F.substring_index(F.substring(t, 3, 2**31 - 1), "|>", 1)).alias("role"),
            restored(F.regexp_replace(t, r"(?s)\A<\|.*?\|>", "")).alias("text"),
        ),
    )


def conversation_report(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: their turns, and all that is learned from them.

    The digests are those of role, line end, text, line end of every turn, and of
    the learned texts one after the other.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: restored(s["text"])), "")
    read = formatted.select("conv_id", read_turns().alias("turns"), learned.alias("learned"), F.length(formatted_text()).alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def format_and_read_back(turns: DataFrame) -> DataFrame:
    """Format text turns (conv_id, turn, role, text), store the result and report on what was stored."""
    typed = turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    return conversation_report(materialize(format_conversations(typed), "conversations"))
