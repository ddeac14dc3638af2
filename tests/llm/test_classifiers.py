"""Held-out accuracy of the classifiers, and counts of the quality rules against direct ones."""

import os
import re
import zlib

import numpy as np
from corpora import SCHEMA
from pyspark.sql import functions as F
from salesmart.llm.documents import read_documents, read_labels
from salesmart.llm.quality_classifier import document_quality
from salesmart.llm.quality_rules import apply_rules, repeated_words
from salesmart.llm.toxicity import document_toxicity


def held_out_rank(scored, labels, column, folds, fold):
    """Share of (positive, negative) pairs of held-out documents that the score puts in order."""
    truth = {r["doc_id"]: r[column] for r in labels.collect()}
    rows = [r for r in scored.collect() if r["held_out"]]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % folds == fold for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    known = [(truth[r["doc_id"]], r["score"]) for r in rows if r["doc_id"] in truth]
    high = np.array([s for label, s in known if label == 1])
    low = np.array([s for label, s in known if label == 0])
    return ((high[:, None] > low).mean() + (high[:, None] == low).mean() / 2)


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    assert held_out_rank(document_toxicity(spark, tables), read_labels(spark, tables), "toxic", 5, 0) > 0.95


def test_quality_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assert held_out_rank(document_quality(spark, tables), read_labels(spark, tables), "quality", 3, 1) > 0.98


def test_rules_count_directly_and_agree_with_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in read_documents(spark, tables).collect()}
    found = {r["doc_id"]: r for r in apply_rules(read_documents(spark, tables)).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = {}
        for w in windows:
            times[w] = times.get(w, 0) + 1
        again = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len(again)
        assert r["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    labels = {r["doc_id"]: r["quality"] for r in read_labels(spark, tables).collect()}
    judged = [(labels[i], r["kept"]) for i, r in found.items() if i in labels and not r["base_failed"]]
    assert np.mean([kept for good, kept in judged if good]) > 0.98
    assert np.mean([kept for good, kept in judged if not good]) < 0.2


def test_overlapping_windows():
    assert repeated_words([b"a"] * 4) == 4
    assert repeated_words([b"a"] * 3) == 0


def test_every_language_has_its_own_reference(spark):
    rng = np.random.default_rng(3)
    rows = []
    for lang in range(230):
        for i in range(3):
            text = " ".join(f"{chr(97 + w)}{lang}" for w in rng.integers(0, 20, 80))
            rows.append((3 * lang + i, text, f"l{lang}", "made up", len(text)))
    found = apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and all(r["kept"] for r in found)


def test_long_words_of_other_scripts_count_as_common(spark):
    rng = np.random.default_rng(4)
    letters = list("абвгдежзиклмнопрстуф")
    usual, foreign = (["".join(rng.choice(letters, 8)) for _ in range(20)] for _ in range(2))
    texts = [" ".join(rng.choice(usual if i else foreign, 80)) for i in range(30)]
    rows = [(i, text, "ru", "made up", len(text)) for i, text in enumerate(texts)]
    found = {r["doc_id"]: r["kept"] for r in apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i > 0 for i in range(30)}


def test_no_text_is_judged_by_itself(spark):
    """Junk alone in its language is rejected; columns may have the names of the references."""
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]
    rows = [(i, " ".join(rng.choice(words, 100)), "en", "made up", 0) for i in range(40)]
    junk = " ".join("".join(rng.choice(list("#@^~|=+"), 5)) for _ in range(100))
    rows += [(100, junk, "xx", "made up", 0), (101, junk, None, "made up", 0), (102, rows[0][1], None, "made up", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("_of_lang", "_reference", "of_lang", "reference", "kept_columns", "all_words"):
        docs = docs.withColumn(name, F.lit("clash"))
    found = {r["doc_id"]: r["kept"] for r in apply_rules(docs, ("doc_id", "reference")).collect()}
    assert found == {i: i not in (100, 101) for i in found} and len(found) == 43
