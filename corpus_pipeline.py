"""Prepares a corpus for training: from raw documents to token ids, stage by stage.

Each stage reads what the one before kept, and its result is written before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.bpe_codec import encode_documents
from salesmart.llm.documents import DOCUMENT_COLUMNS, read_documents, read_labels, stored
from salesmart.llm.ngram_join import one_of_each_group
from salesmart.llm.source_mixing import mixed_documents
from salesmart.llm.substring_dedup import documents_without_repeats
from salesmart.llm.toxicity import clean_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not reject."""
    return clean_documents(docs, read_labels(spark, location))


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates: five-word n-grams, 80 percent alike."""
    return one_of_each_group(docs, n=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages that occurred before."""
    return documents_without_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Each document as often as the target weights of the sources ask for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as token ids, little-endian unsigned 32-bit integers."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, tokenizer_file, ("doc_id", "source")).select(
        "doc_id", "source", "n_tokens", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Applies all stages to the documents of ``location``."""
    docs = read_documents(spark, location).select(*DOCUMENT_COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), f"corpus-{name}")
    return docs
