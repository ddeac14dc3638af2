"""Every operator gives each row a defined result, whatever the table holds."""

import os

import pytest

from corpora import PROSE, SCHEMA, odd_documents
from salesmart.llm import (
    bpe_codec,
    infilling,
    ngram_join,
    quality_classifier,
    quality_rules,
    simhash,
    source_mixing,
    substring_dedup,
    token_counts,
    toxicity,
)

LABELS = "doc_id bigint, quality int, toxic int"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (5, 0, 1), (6, 1, 0), (7, 0, 1), (99, None, None)], LABELS)


OPERATORS = {
    "mix": lambda spark, docs: source_mixing.mix_sources(docs),
    "near_duplicates": lambda spark, docs: ngram_join.near_duplicates(docs),
    "token_counts": lambda spark, docs: token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")),
    "toxicity": lambda spark, docs: toxicity.score_documents(
        docs, toxicity.fit_on_documents(docs, labels(spark))),
    "substring_dedup": lambda spark, docs: substring_dedup.remove_repeated_passages(docs),
    "codec": lambda spark, docs: bpe_codec.encode_documents(docs, tokenizer("word_bpe_49k.json")),
    "quality_rules": lambda spark, docs: quality_rules.apply_rules(docs),
    "infilling": lambda spark, docs: infilling.infill_documents(docs),
    "simhash": lambda spark, docs: simhash.simhash_groups(docs),
    "quality": lambda spark, docs: quality_classifier.score_quality(docs, labels(spark)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, name):
    docs = odd_documents(spark)
    rows = OPERATORS[name](spark, docs).collect()
    ids = sorted((r["doc_id"] for r in rows), key=lambda i: (i is None, i))
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 8, 9, None]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_defined_results(spark):
    docs = odd_documents(spark)
    sizes = {r["doc_id"]: r for r in source_mixing.mix_sources(docs).collect()}
    assert sizes[2]["size"] == sizes[3]["size"] == sizes[4]["size"] == 0
    groups = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(docs).collect()}
    assert groups[6] == groups[None] == 1
    assert groups[2] == 2 and groups[3] == 3 and groups[8] == 8
    cleaned = {r["doc_id"]: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert cleaned[2]["text"] is None and cleaned[None]["text"] == PROSE
    assert substring_dedup.repeated_runs(docs).where("doc_id IS NULL").count() == 0
    verdicts = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    assert verdicts[2]["base_failed"] and not verdicts[2]["kept"] and verdicts[8]["n_words"] == 1
