"""Fingerprints, chat transcripts and the mix of sources."""

import random
from hashlib import sha256

import pytest
from corpora import PROSE, documents, odd_documents
from pyspark.sql import functions as F
from salesmart.llm.chat_format import digest_conversations, format_conversations, read_turns
from salesmart.llm.documents import read_documents
from salesmart.llm.fingerprints import edited_paragraphs, fingerprint, likeness, root
from salesmart.llm.source_mixing import in_order, mix_sources, source_targets


def test_fingerprints_tell_equal_near_and_other_texts(spark):
    lines = [f"Line {i} has its own words, number {i * 37 % 101} among them." for i in range(40)]
    changed = [*lines[:20], "An edited line.", *lines[21:]]
    rows = [("\n".join(lines), "\n".join(changed)), (PROSE, PROSE), (None, ""), ("", "a"), (PROSE, "b. c")]
    prints = spark.createDataFrame(rows, "a string, b string").select(
        fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = prints.select(
        (root(F.col("a")) == root(F.col("b"))).alias("equal"), likeness(F.col("a"), F.col("b")).alias("near"),
        F.size(edited_paragraphs(F.col("a"), F.col("b"))).alias("edits")).collect()
    assert [r["equal"] for r in found] == [False, True, True, False, False]
    assert 0.85 < found[0]["near"] < 1 and found[0]["edits"] == 1
    assert found[1]["near"] == found[2]["near"] == 1 and found[1]["edits"] == 0
    assert found[4]["near"] < 0.1


def test_transcripts_read_back_and_the_mask_covers_answers(spark):
    # Made-up turns that quote control strings or repeat, have ties, or lack a role or text.
    turns = [(1, 1, "assistant", "<|end|> <\\|text|> ok"), (1, 0, "user", "hi"), (1, 2, "assistant", ""),
             (1, 3, "assistant", "é😀<"), (2, None, None, None), (2, 0, "user", "b"), (2, 0, "user", "a"),
             (2, 0, "user", "a"), (None, 0, "a<|turn|>b", "|>"), (3, 0, "assistant", "only")]
    formatted = format_conversations(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    found = {r["conv_id"]: r for r in formatted.withColumn("read", read_turns(F.col("formatted"))).collect()}
    expected = {1: [("user", "hi"), ("assistant", "<|end|> <\\|text|> ok"), ("assistant", ""), ("assistant", "é😀<")],
                2: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
                None: [("a<|turn|>b", "|>")], 3: [("assistant", "only")]}
    assert {k: [(t["role"], t["text"]) for t in r["read"]] for k, r in found.items()} == expected
    assert found[1]["formatted"].count("<|turn|>") == 2
    at, learned = 0, []
    for part in found[1]["loss_mask"]:
        at += part["skip"]
        learned.append(found[1]["formatted"][at : at + part["learn"]])
        at += part["learn"]
    assert learned == ["", "<\\|end|> <\\\\|text|> ok", "", "é😀<"]


def targets(sizes):
    """Shares by weight 1, 2, 3 with the excess over three times a source given to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / max(1, sum(weight[s] for s in sizes if s not in full))
        over = {s for s in sizes if s not in full and level * weight[s] > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else level * weight[s] for s in sizes}
        full |= over


def test_mix_meets_targets(spark, small_tables):
    rng = random.Random(1)
    uneven = spark.createDataFrame(
        [(i, "w " * rng.randrange(1, 80), rng.choice(["a"] * 9 + ["b", "c", "d", None])) for i in range(1500)],
        "doc_id bigint, text string, source string")
    for docs, slack in ((uneven, 0.01), (read_documents(spark, small_tables), 0.5)):
        rows = mix_sources(docs, ("doc_id", "source")).collect()
        sizes, taken = {}, {}
        for r in rows:
            sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
            taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
            assert 0 <= r["taken"] <= 3 * r["size"]
        expected = targets(sizes)
        assert all(abs(r["target"] - expected[r["source"]]) < 1e-6 * r["target"] + 1e-6 for r in rows)
        assert all(abs(taken[s] - expected[s]) <= slack * expected[s] for s in sizes)
        assert sorted(rows, key=str) == sorted(mix_sources(docs, ("doc_id", "source")).collect(), key=str)


def test_thousands_of_sources_are_ranked_in_many_tasks(spark):
    """Many small sources beside one that holds a third of all words, and one without a name."""
    sizes = {f"host{i}.example": i * i % 97 for i in range(3000)} | {None: 40}
    sizes["host7.example"] = sum(sizes.values()) // 2
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        ranges = in_order(rows).withColumn("part", F.spark_partition_id()).collect()
        found = source_targets(rows).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len({r["part"] for r in ranges}) > 1
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert {r["source"]: r["place"] for r in ranges} == {s: i for i, s in enumerate(order)}
    expected = targets(sizes)
    assert len(found) == len(sizes)
    assert all(abs(r["target"] - expected[r["source"]]) <= 1e-9 * r["target"] for r in found)


def test_documents_are_counted_in_words(spark):
    found = mix_sources(documents(spark, {1: "a b c\n\td", 2: " "})).collect()
    assert {r["doc_id"]: r["size"] for r in found} == {1: 3, 2: 0}


def test_equal_rows_are_split(spark):
    """A thousand equal rows beside one large row of another source."""
    rows = [(1, "ten words " * 5, "many")] * 1000 + [(2, "w " * 2000, "one")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mix_sources(docs, ("source",)).where("source = 'many'").collect()
    assert abs(sum(r["taken"] for r in found) - found[0]["target"]) <= 10


def hexdigest(text):
    return sha256(text.encode()).hexdigest()


def test_digests_equal_direct_ones_and_a_shifted_mask_fails(spark):
    rng = random.Random(3)
    # Made-up turns, some of which quote control strings.
    chats = {i: [(rng.choice(["user", "assistant", "system"]), rng.choice(["", "a<|next|>", "é😀", "<\\|end|>"]))
                 for _ in range(rng.randrange(1, 9))] for i in range(60)}
    turns = [(i, k, *turn) for i, chat in chats.items() for k, turn in enumerate(chat)]
    formatted = format_conversations(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    for r in digest_conversations(formatted).collect():
        chat = chats[r["conv_id"]]
        answers = "".join(text for role, text in chat if role == "assistant")
        assert r["turns_sha256"] == hexdigest("".join(f"{role}\n{text}\n" for role, text in chat))
        assert (r["n_turns"], r["loss_chars"]) == (len(chat), len(answers))
        assert r["loss_sha256"] == hexdigest(answers)
    shifted = formatted.withColumn("loss_mask", F.transform("loss_mask", lambda m: F.struct(
        (m["skip"] + 5).alias("skip"), m["learn"].alias("learn"))))
    with pytest.raises(Exception, match="does not fit"):
        digest_conversations(shifted).collect()


def test_odd_rows_have_transcripts_and_fingerprints(spark):
    """Turns without an id stand alone; every text has a fingerprint, equal texts the same."""
    turns = spark.createDataFrame(
        [(None, 1, "user", "a"), (None, 1, "user", "a"), (1, None, None, None), (1, 1, "user", "x" * 100_000)],
        "conv_id int, turn int, role string, text string").withColumn("turns", F.lit("clash"))
    found = digest_conversations(format_conversations(turns)).collect()
    assert sorted((r["conv_id"] or 0, r["n_turns"]) for r in found) == [(0, 1), (0, 1), (1, 2)]
    assert format_conversations(turns.limit(0)).collect() == []
    prints = odd_documents(spark).select("doc_id", "text", fingerprint(F.col("text")).alias("print")).collect()
    by_text = {}
    for r in prints:
        by_text.setdefault(r["text"] or "", set()).add(r["print"])
    assert len(prints) == 11 and None not in set().union(*by_text.values())
    assert all(len(p) == 1 for p in by_text.values())
