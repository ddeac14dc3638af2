"""Fill-in-the-middle examples: exact cuts, every form, and the way back."""

import re
from hashlib import sha256

import numpy as np
from corpora import PROSE, documents, odd_documents
from pyspark.sql import functions as F
from salesmart.llm.infilling import (
    code_points_before,
    express_lanes,
    infill_documents,
    restored_text,
    unit_widths,
)


def test_lanes_reach_every_rank():
    rng = np.random.default_rng(3)
    for count in (0, 1, 15, 16, 17, 300, 5000):
        widths = rng.integers(1, 9, count)
        lanes = express_lanes(widths)
        sums = np.concatenate([[0], np.cumsum(widths)])
        ranks = range(count + 1) if count < 1000 else rng.integers(0, count + 1, 300).tolist()
        assert all(code_points_before(lanes, r) == sums[r] for r in ranks)


def expected(doc_id, text):
    """The example as its definition states it, by slicing."""
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return "plain", text
    start, end = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    before, after = f"<P>{text[:start]}", f"<S>{text[end:]}"
    spm = d % 100 < 20
    return ("spm", "psm")[not spm], (after + before if spm else before + after) + "<M>" + text[start:end]


def test_examples_equal_slices_and_read_back(spark):
    texts = {i: PROSE[: i % 97] + "é😀\x00<漢" * (i % 5) for i in range(400)}
    texts |= {500: "has <S> inside", 501: None, 502: "", 503: "<", 504: "<P" * 30, 505: "P>" * 30}
    found = infill_documents(documents(spark, texts)).withColumn(
        "restored", restored_text(F.col("text"), F.col("form"))).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        assert (r["form"], r["text"]) == expected(r["doc_id"], text)
        assert r["restored"] == text and r["n"] == len(text)
        assert (r["middle_chars"] is None) == (r["form"] == "plain")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_cuts_at_words(spark):
    word = r"\S+"
    found = infill_documents(documents(spark, {i: PROSE for i in range(60)}), unit=word).collect()
    starts = {0, len(PROSE), *(m.start() for m in re.finditer(word, PROSE))}
    cuts = [r for r in found if r["form"] != "plain"]
    assert cuts and all({r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]} <= starts for r in cuts)
    assert unit_widths("  a b", re.compile(word)).tolist() == [2, 2, 1]


def test_rows_without_id_or_text(spark):
    rows = infill_documents(odd_documents(spark)).collect()
    assert {r["doc_id"]: r["form"] for r in rows if r["doc_id"] in (2, 3)} == {2: "plain", 3: "plain"}
