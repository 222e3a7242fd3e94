import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from ledgerwatch.llm.chat import PARTS, escaped, format_and_read_back, format_conversations, formatted_text, read_turns, restored
from ledgerwatch.llm.sharding import assign_shards, document_shards, edit_map, next_map, slot_of, slot_sizes


def records(spark, n, size="id % 50 + 1"):
    return spark.range(n).select(F.col("id").alias("doc_id"), F.expr(size).cast("long").alias("size"), slot_of("id", slots=256).alias("virtual_slot"))


def test_shards_are_even_and_places_have_no_gaps(spark):
    docs = records(spark, 5000)
    rows = assign_shards(docs, edit_map(slot_sizes(docs), 7), "doc_id").toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() < 1.02 * sizes.min()
    assert rows.groupby("shard")["slot"].apply(lambda s: sorted(s) == list(range(len(s)))).all()


def test_a_new_shard_takes_slots_and_the_others_keep_theirs(spark):
    sizes = slot_sizes(records(spark, 5000))
    first = edit_map(sizes, 4)
    second = edit_map(sizes, 5, first)
    both = first.alias("a").join(second.alias("b"), "virtual_slot")
    assert both.where("a.shard != b.shard and b.shard != 4").count() == 0
    assert {r.version for r in second.select("version").distinct().collect()} == {2}
    loads = [r.n for r in second.groupBy("shard").agg(F.sum("bytes").alias("n")).collect()]
    assert len(loads) == 5 and max(loads) < 1.05 * sum(loads) / 5
    fewer = edit_map(sizes, 3, second)
    assert {r.shard for r in fewer.select("shard").distinct().collect()} == {0, 1, 2}


def test_no_records_make_an_empty_map(spark):
    docs = records(spark, 0)
    assert assign_shards(docs, edit_map(slot_sizes(docs), 3), "doc_id").count() == 0


def test_control_strings_in_texts_are_restored(spark):
    # Made-up texts that look like template marks and escapes.
    texts = ["<|end|>", "\\c", "\\\\b<|", "<\\|", "\\", "", "</s>[INST] ok [/INST]", "a<|assistant|>b\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"), restored(escaped(F.col("t"))).alias("r")).collect()
    assert all(r.r == r.t and "<|" not in r.e for r in rows)


def test_parts_become_numbered_placeholders(spark):
    turns = [
        (1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 10)]),
        (1, 1, "assistant", [("text", "fine", None, None), ("document", None, "c.pdf", None), ("odd<|", None, None, None), (None, None, None, None)]),
        (1, 2, None, None),
    ]
    row = format_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {PARTS}")).select("*", formatted_text().alias("all"), read_turns().alias("read")).first()
    assert row["all"] == "<|user|>see <|image 0|><|audio 1|><|end|><|assistant|>fine<|document 2|><|odd\\c 3|><| 4|><|end|><||><|end|>"
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 250), ("document", "c.pdf", 800), ("odd<|", None, 0), (None, None, 0)]
    assert [s.text for s in row.segments if s.loss] == ["fine"]
    assert [t.role for t in row.read] == ["user", "assistant", ""]


def test_turns_in_any_order_with_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None)]
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in format_and_read_back(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {1: (3, 2), 2: (1, 0)}
    assert format_and_read_back(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_digests_equal_those_of_the_turns_as_given(spark):
    # Made-up roles and texts that look like template marks.
    said = [("a|>b", "hello"), ("a", "b|>hello"), ("user|", "> x"), ("<|end|>", "|>"), ("assistant", "\\d|> <|end|>"), ("\\d", ""), ("assistant", "é\n")]
    rows = [(c, t, role, text) for c in (1, 2) for t, (role, text) in enumerate(said[: len(said) if c == 1 else 1])]
    found = {r.conv_id: r for r in format_and_read_back(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2):
        own = [r[2:] for r in rows if r[0] == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[conv].turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert found[conv].loss_sha256 == sha256(learned.encode()).hexdigest() and found[conv].loss_chars == len(learned)


def test_a_later_run_edits_the_saved_map(spark):
    sizes = slot_sizes(records(spark, 20_000))
    first, again, grown = (next_map(sizes, shards, "test/slot-map").collect() for shards in (4, 4, 5))
    places = [{r.virtual_slot: r.shard for r in rows} for rows in (first, again, grown)]
    assert [{r.version for r in rows} for rows in (first, again, grown)] == [{1}, {2}, {3}]
    assert places[0] == places[1]
    moved = [s for s in places[0] if places[2][s] != places[0][s]]
    assert {places[2][s] for s in moved} == {4} and len(moved) < 0.3 * len(places[0])


def test_shards_of_documents_by_hand(spark, tmp_path):
    texts = ["", None, "é€", "same", "same", "x" * 500] + [f"text {i}" * (i % 9) for i in range(300)]
    spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, shard string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_shards(spark, str(tmp_path), 3).collect()
    places, total = {}, {}
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        places.setdefault(r.shard, []).append(r.slot)
        total[r.shard] = total.get(r.shard, 0) + r["size"]
    assert len(found) == len(texts) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len(total) == 3 and max(total.values()) - min(total.values()) <= 0.1 * sum(total.values())
