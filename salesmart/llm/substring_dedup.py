"""Removes passages that occur again, wherever in a sentence they start or end.

A passage is ``PASSAGE_WORDS`` words or more that occurred before, in a document with a smaller id or
earlier in the same one. Each stretch of so many words is known by its anchor, the run of a few words
inside it with the smallest hash: neighbouring stretches mostly share one, and equal stretches have
equal anchors. Anchors that occur again are joined with their first occurrence.

Only there the texts themselves are compared (repeats inside one text are found on the spot). The document with the first occurrence hands out the
blocks of text around it, and a copy is followed word by word in both directions, as far as both agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import (
    DOCUMENT_COLUMNS,
    batches_of,
    join_on_ids,
    map_texts,
    read_documents,
    stored,
)

# Fewest words of a repeated passage that is removed.
PASSAGE_WORDS = 30

# Words of an anchor. Fewer make fewer anchors, but more of them occur again by chance.
ANCHOR_WORDS = 10

# Words of a block of text that is handed out for comparison.
BLOCK_WORDS = 32

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)

# What a byte adds to the hash of its word: nothing for white space, and the same for either case.
_VALUE = np.array([0 if bytes([b]).isspace() else bytes([b]).lower()[0] + 1 for b in range(256)], np.uint64)
_IS_MARK = np.isin(np.arange(256), list(b".,;:!?"))


def split_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text and the bytes they start at; words end at white space or marks."""
    data = np.frombuffer(text.encode(), np.uint8)
    values, mark = _VALUE[data], _IS_MARK[data]
    first = values > 0
    first[1:] &= (values[:-1] == 0) | (mark[:-1] & ~mark[1:])
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _MIX))
    hashes = np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0])
    return (hashes ^ (hashes >> _HALF)) * _MIX, starts


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each word."""
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        hashes ^= words[i : i + len(hashes)]
        hashes *= _MIX
        hashes ^= hashes >> _HALF
    return hashes


def first_passages(words: np.ndarray) -> np.ndarray:
    """Whether the passage that starts at each word did not occur earlier in the same text."""
    hashes = hash_runs(words, PASSAGE_WORDS)
    new = np.zeros(len(hashes), bool)
    new[np.unique(hashes, return_index=True)[1]] = True
    return new


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors of a text and the words they start at.

    Passages that occurred earlier in the text need none, as they go anyway.
    """
    words, _ = split_words(text)
    new = first_passages(words)
    hashes = hash_runs(words, ANCHOR_WORDS)
    if not len(new):
        return hashes[:0], np.empty(0, np.int64)
    inside = np.lib.stride_tricks.sliding_window_view(hashes, PASSAGE_WORDS - ANCHOR_WORDS + 1)
    places = np.unique((inside.argmin(axis=1) + np.arange(len(inside)))[new])
    return hashes[places], places


def blocks(text: str) -> list[dict]:
    """The text in blocks of ``BLOCK_WORDS`` words."""
    _, starts = split_words(text)
    data, bounds = text.encode(), [*starts[::BLOCK_WORDS].tolist(), None]
    return [{"block": i, "words": min(BLOCK_WORDS, len(starts) - i * BLOCK_WORDS), "part": data[a:b].decode()}
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def copied_words(own: np.ndarray, copies: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the passages of ``own`` words that equal the blocks compared with.

    ``copies`` holds blocks with their document ``of`` and the ``shift`` from their words to the own.
    """
    copies = sorted(copies, key=lambda c: (c["of"], c["shift"], c["block"]))
    other, _ = split_words("\n".join(c["part"] for c in copies))
    sizes = np.array([c["words"] for c in copies])
    ends = np.cumsum(sizes)
    shifts = np.array([c["shift"] for c in copies])
    start = np.array([c["block"] for c in copies]) * BLOCK_WORDS + shifts - (ends - sizes)
    place = np.arange(len(other)) + np.repeat(start, sizes)
    group = np.cumsum([a["of"] != b["of"] or a["shift"] != b["shift"]
                       for a, b in zip(copies, copies[:1] + copies)])
    same = (place >= 0) & (place < len(own))
    same[same] = own[place[same]] == other[same]
    place, group = place[same], np.repeat(group, sizes)[same]
    breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(group) != 0)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(place)]])
    long = last - first >= PASSAGE_WORDS
    return place[first[long]], place[last[long] - 1] + 1


def cut(text: str, copies: list[dict] | None) -> tuple[str, int]:
    """``text`` without its repeated passages, and the number of words removed."""
    words, starts = split_words(text)
    again = np.flatnonzero(~first_passages(words))
    ranges = [(again, again + PASSAGE_WORDS)] + ([copied_words(words, copies)] if copies else [])
    first, last = (np.concatenate(r) for r in zip(*ranges, strict=True))
    if not len(first):
        return text, 0
    data, order = text.encode(), np.argsort(first, kind="stable")
    bounds = [0, *starts[1:].tolist(), len(data)]
    kept, removed, reached = [], 0, 0
    for start, end in zip(first[order].tolist(), last[order].tolist(), strict=True):
        start = max(start, reached)
        if start < end:
            kept.append(data[bounds[reached] : bounds[start]])
            removed += end - start
            reached = end
    return b"".join([*kept, data[bounds[reached] :]]).decode(), removed


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Stretches whose anchors occurred before: ``doc_id``, ``of``, ``shift``, ``first`` and ``last``.

    ``of`` is the document with the first occurrence, ``shift`` leads from its words to those of
    ``doc_id``, and ``first`` and ``last`` are the words of ``of`` at which anchors start. Rows without
    an id take no part.
    """
    narrow = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("string"))

    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(rows):
            found = [anchors(t or "") for t in batch.column(1).to_pylist()]
            owner = np.repeat(np.arange(len(found)), [len(h) for h, _ in found])
            hashes = np.concatenate([h for h, _ in found]).view(np.int64)
            words = np.concatenate([w for _, w in found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(hashes), pa.array(words)],
                ["doc_id", "anchor", "word"])

    places = stored(
        narrow.mapInArrow(find, f"doc_id {dict(narrow.dtypes)['doc_id']}, anchor bigint, word int"), "anchors")
    place = F.struct("doc_id", "word")
    # Stored, so that the join reads both sides afresh and Spark can split an anchor with many copies.
    shared = stored(
        places.groupBy("anchor").agg(F.min(place).alias("from"), F.max(place).alias("to"))
        .where("from != to").select("anchor", "from"), "shared-anchors")
    return places.join(shared, "anchor").where(place != F.col("from")).groupBy(
        "doc_id", F.col("from.doc_id").alias("of"), (F.col("word") - F.col("from.word")).alias("shift")
    ).agg(F.min("from.word").alias("first"), F.max("from.word").alias("last"))


def first_copies(docs: DataFrame) -> DataFrame:
    """Per document with repeated stretches, the blocks of text to compare it with (``copies``)."""
    found = stored(repeated_runs(docs), "repeated-stretches")
    first_block = F.floor(F.greatest(F.col("first") - PASSAGE_WORDS, F.lit(0)) / BLOCK_WORDS).cast("int")
    last_block = F.floor((F.col("last") + ANCHOR_WORDS + PASSAGE_WORDS) / BLOCK_WORDS).cast("int")
    wanted = found.select("doc_id", "of", "shift", F.explode(F.sequence(first_block, last_block)).alias("block"))
    sources = stored(found.select(F.col("of").alias("doc_id")).distinct(), "first-copies")
    texts = join_on_ids(docs.select("doc_id", F.col("text").cast("string")), sources, "left_semi")
    # Repeated rows go before texts are split into blocks. Both sides of the join are then shuffled for
    # it alone, and Spark can split a block that very many documents have copied.
    parts = map_texts(
        texts.dropDuplicates(["doc_id"]), "blocks array<struct<block:int,words:int,part:string>>",
        lambda: lambda batch: [(blocks(t or ""),) for t in batch],
    ).select(F.col("doc_id").alias("of"), F.inline("blocks"))
    return wanted.join(parts, ["of", "block"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("of", "shift", "block", "words", "part")).alias("copies"))


def remove_repeated_passages(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``text`` without repeated passages, and the number of ``removed_words``.

    The first copy of a passage, by document id and position, stays, and so do other characters. Null
    texts stay null. Rows that share an id must be copies and are treated as one document; rows
    with a null id stay whole. An empty table gives an empty result.
    """
    found = stored(first_copies(docs).withColumnRenamed("doc_id", "_of"), "copied-blocks")
    rows = docs.select(*keep, F.col("doc_id").alias("_id"), F.col("text").cast("string").alias("_text"))
    joined = rows.join(found, F.col("_id") == F.col("_of"), "left").select(*keep, "_text", "copies")
    schema = ", ".join(f"`{c}` {t}" for c, t in joined.dtypes[: len(keep)])
    names = [*keep, "text", "removed_words"]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            texts, copies = (c.to_pylist() for c in batch.columns[-2:])
            done = [cut(t, c) if t else (t, 0) for t, c in zip(texts, copies, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array([t for t, _ in done], pa.string()),
                 pa.array([n for _, n in done], pa.int64())], names=names)

    return joined.mapInArrow(clean, f"{schema}, text string, removed_words bigint")


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """Columns of documents with cleaned texts; documents that were nothing but repeats are left out."""
    others = tuple(c for c in DOCUMENT_COLUMNS if c not in ("text", "n_chars"))
    cleaned = remove_repeated_passages(docs, others)
    return cleaned.where((F.col("removed_words") == 0) | F.col("text").rlike(r"\S")).select(
        "doc_id", "text", "lang", "source", F.char_length("text").cast("bigint").alias("n_chars"))


def document_substring_dedup(spark: SparkSession, location: str) -> DataFrame:
    """All documents without passages that occurred before."""
    return remove_repeated_passages(read_documents(spark, location))
