"""Near duplicates and repeated passages against direct comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from corpora import PROSE, documents
from pyspark.sql import functions as F
from salesmart.llm import ngram_join
from salesmart.llm.components import connected_components
from salesmart.llm.documents import read_documents
from salesmart.llm.ngram_join import near_duplicates, one_of_each_group
from salesmart.llm.substring_dedup import first_copies, remove_repeated_passages


def groups_by_comparison(texts, n, percent):
    """Smallest reachable id of every document, by comparing all pairs of word n-gram sets."""
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def edited(text, rng, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_direct_comparison(spark, n, percent):
    rng = random.Random(n)
    vocabulary = [f"word{i}" for i in range(60)]
    texts = {}
    for i in range(40):
        base = " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 4, 30, 120, 200])))
        for copy in range(rng.choice([1, 1, 2, 6])):
            texts[i * 10 + copy] = edited(base, rng, rng.randrange(4)) if copy else base
    # One large group of near copies, many of them only linked through others.
    base = " ".join(rng.choices(vocabulary, k=160))
    texts |= {1000 + i: edited(base, rng, rng.randrange(6)) for i in range(80)}
    found = {r["doc_id"]: r["component_id"]
             for r in near_duplicates(documents(spark, texts), n, percent).collect()}
    assert found == groups_by_comparison(texts, n, percent)


def test_a_common_ngram_does_not_pair_all_texts(spark, monkeypatch):
    """Ten thousand different texts share one n-gram, and the order of n-grams cannot help."""
    monkeypatch.setattr(ngram_join, "LONG_LIST", 20)
    rng = random.Random(12)
    texts = {i: f"all share this {rng.getrandbits(60)} {rng.getrandbits(60)}" for i in range(10_000)}
    texts |= {20_000 + i: texts[i] + " " + texts[i].replace("share", "x") for i in range(3)}
    texts |= {30_000 + i: texts[20_000 + i] + " end" for i in range(3)}
    docs = documents(spark, texts)
    lists = ngram_join.prefix_lists(docs, 3, 80, np.zeros(1, np.uint32))
    shared = lists.groupBy("gram").count().agg(F.max("count")).first()[0]
    alone = lists.select("key", F.col("key").alias("group")).distinct()
    assert shared > 1_000
    assert ngram_join.pairs_across_groups(lists, alone, 80).count() < 100
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, 3, 80).collect()}
    assert found == {i: i - 10_000 if i >= 30_000 else i for i in texts}


@pytest.mark.parametrize("long_list", [0, 3])
def test_long_lists_lose_no_link(spark, monkeypatch, long_list):
    monkeypatch.setattr(ngram_join, "LONG_LIST", long_list)
    rng = random.Random(long_list)
    texts = {}
    for i in range(25):
        base = " ".join(rng.choices([f"w{k}" for k in range(12)], k=rng.choice([3, 5, 20, 90])))
        texts |= {10 * i + c: edited(base, rng, rng.randrange(3)) for c in range(rng.choice([1, 3, 8]))}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts), 3, 60).collect()}
    assert found == groups_by_comparison(texts, 3, 60)


def test_groups_on_the_small_tables(spark, small_tables):
    docs = read_documents(spark, small_tables)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert found == groups_by_comparison(texts, 5, 80)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, {3: PROSE, 5: PROSE.upper(), 7: "Something else entirely.", 8: None})
    assert sorted(r["doc_id"] for r in one_of_each_group(docs).collect()) == [3, 7, 8]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 150), (150, 100)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {(r["u"], r["root"]) for r in found} == {(i, 1) for i in range(2, 61)} | {
        (150, 100), (200, 100)}


def test_repeated_passage_is_removed_once(spark):
    other = "An unrelated opening line about weather. "
    line = "All rights reserved by the editors of this page.\n"
    docs = documents(spark, {1: line + PROSE, 2: line + other + PROSE + " And a new ending.", 3: line})
    found = {r["doc_id"]: (r["text"], r["removed_words"]) for r in remove_repeated_passages(docs).collect()}
    assert found[1] == (line + PROSE, 0)
    assert found[3] == (line, 0)
    text, removed = found[2]
    assert text.startswith(line + other) and text.endswith("And a new ending.")
    assert removed == len(PROSE.split())


def test_passages_cut_inside_clauses_are_removed(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    marked = [w + "," * (i % 17 == 16) for i, w in enumerate(words)]
    texts, passages = {0: " ".join(marked), 1: " ".join(words)}, {}
    for i in range(2, 60):
        start, length = rng.randrange(300), rng.choice([30, 35, 51, 60])
        passages[i] = length
        texts[i] = f"before{i} " + " ".join(marked[start : start + length]) + f" after{i}"
    texts[60] = "line without marks " + " ".join(words[100:151])
    texts[61] = "too short " + " ".join(marked[200:229])
    found = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    for i, length in passages.items():
        assert (found[i]["text"], found[i]["removed_words"]) == (f"before{i} after{i}", length)
    assert (found[60]["text"], found[60]["removed_words"]) == ("line without marks ", 51)
    assert all(found[i]["text"] == texts[i] for i in (0, 1, 61))


def without_earlier_passages(texts, size=30):
    """Texts without the words of any ``size`` of them in a row that occurred before."""
    seen, left = set(), {}
    for i in sorted(texts):
        words = texts[i].split()
        gone = set()
        for k in range(len(words) - size + 1):
            run = tuple(words[k : k + size])
            if run in seen:
                gone.update(range(k, k + size))
            seen.add(run)
        left[i] = [w for k, w in enumerate(words) if k not in gone]
    return left


def test_passages_equal_direct_comparison(spark):
    """Random texts that share passages of many lengths, some of them twice in one text."""
    rng = random.Random(9)
    texts, shared = {}, [[f"p{rng.randrange(10**6)}" for _ in range(rng.randrange(20, 200))] for _ in range(12)]
    for i in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(40))]
            parts += rng.choice(shared)
        texts[i] = " ".join(parts)
    texts[200] = "again and again " * 400
    found = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    expected = without_earlier_passages(texts)
    assert {i: found[i]["text"].split() for i in texts} == expected
    assert all(r["removed_words"] == len(texts[i].split()) - len(expected[i]) for i, r in found.items())


def test_a_block_with_many_copies_is_split(spark):
    """One passage in 4,000 documents: many tasks share the work of handing it out."""
    passage = " ".join(f"p{i}" for i in range(60))
    docs = documents(spark, {i: f"Own words {i}. {passage}" for i in range(4000)}).repartition(8)
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        copies = first_copies(docs)
        rows = copies.collect()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    assert "SortMergeJoin(skew=true) [of" in copies._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"] for r in rows} == set(range(1, 4000))
