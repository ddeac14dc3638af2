"""Stages of the corpus pipeline: what each keeps of the documents it is given."""

import os

import corpus_pipeline
from corpora import PROSE, SCHEMA, documents
from tokenizers import Tokenizer

STAGES = dict(corpus_pipeline.STAGES)


def test_near_copies_leave_one_document(spark):
    docs = documents(spark, {1: PROSE, 2: PROSE + " End.", 3: "Something else entirely."})
    kept = STAGES["near_duplicates"](spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_repeated_passages_leave_the_text(spark):
    docs = documents(spark, {1: PROSE, 2: "A new beginning. " + PROSE, 3: PROSE})
    kept = {r["doc_id"]: r for r in STAGES["repeated_passages"](spark, docs, "").collect()}
    assert kept.keys() == {1, 2} and kept[1]["text"] == PROSE
    assert kept[2]["text"] == "A new beginning. " and kept[2]["n_chars"] == len(kept[2]["text"])


def test_mix_repeats_small_sources(spark):
    rows = [(i, "two words", "en", "small" if i < 10 else "large", 9) for i in range(200)]
    kept = STAGES["source_mix"](spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sum(r["source"] == "small" for r in kept) == 30 and abs(len(kept) - 200) <= 1


def test_encoded_documents_read_back(spark):
    row = STAGES["encoding"](spark, documents(spark, {1: PROSE}), "").first()
    ids = [int.from_bytes(row["ids"][i : i + 4], "little") for i in range(0, len(row["ids"]), 4)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert len(ids) == row["n_tokens"] and ids == tokenizer.encode(PROSE, add_special_tokens=False).ids
