"""Groups spelling variants of words: finds words one character apart and names the usual form.

Words that differ in one inserted, deleted or replaced character share at least one half exactly. So
each word is searched for twice: one half must match as it is, and the search then goes on across the
other half and allows one difference there. Searches run in an FM-index, which holds the suffixes of
all words, separated by a delimiter, in sorted order: the words that continue a match are an interval
of ranks, and reading one more character narrows it. An index reads from right to left; a second one
over the reversed words reads the other way.

Words are spread over tasks by their first and by their last characters, since a shared half brings
close words together there. Beginnings and endings with many words are split into blocks of bounded
size, and their words are searched for in every block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.documents import batches_of, sent_if_short, stored

# A run of Latin letters is a word. Its alphabet bounds the size of an index.
LETTERS = r"[A-Za-zÀ-ÿ]"

# Fewest characters of a word, and characters by which words are brought together: the shorter half.
MIN_CHARS = 7
END_CHARS = MIN_CHARS // 2

# Stands between words and sorts before all letters.
DELIMITER = "\n"

# Distinct words that a task counts before it hands them on.
HELD_WORDS = 200_000

# Words of one index, on average; a beginning or ending with more is split.
INDEXED_WORDS = 8_000

# How many times as frequent as a variant its usual form must be.
FORM_RATIO = 10


def count_words(docs: DataFrame, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, A-Z in lower case.

    Words with fewer than ``MIN_CHARS`` characters or ``min_count`` occurrences are left out. Null texts
    have no words.
    """
    word = re.compile(f"{LETTERS}{{{MIN_CHARS},}}")

    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches_of(rows):
            for text in batch.column(0).to_pylist():
                counts.update(word.findall((text or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class SuffixRanks:
    """FM-index of distinct words between delimiters.

    ``ranks[i, c]`` is the rank among all suffixes of the first one that begins with character ``c``
    and continues like the suffix of rank ``i`` or a later one. An interval of ranks is thus narrowed
    to the suffixes with ``c`` in front by looking up both of its ends.
    """

    def __init__(self, words: list[str], letters: set[str]) -> None:
        self.alphabet = np.array(sorted(map(ord, {DELIMITER, *letters})), np.uint32)
        text = DELIMITER.join(["", *words, ""])
        codes = np.searchsorted(self.alphabet, np.frombuffer(text.encode("utf-32-le"), np.uint32))
        order = self._sorted_suffixes(codes)
        before = codes[order - 1]
        self.ranks = np.zeros((len(codes) + 1, len(self.alphabet)), np.int32)
        for c in range(len(self.alphabet)):
            self.ranks[1:, c] = np.cumsum(before == c, dtype=np.int32)
        self.ranks += np.searchsorted(np.sort(codes), np.arange(len(self.alphabet))).astype(np.int32)
        self.delimiters = len(words) + 1
        self._word_of = np.searchsorted(np.flatnonzero(codes == 0), order[: self.delimiters])

    @staticmethod
    def _sorted_suffixes(codes: np.ndarray) -> np.ndarray:
        """Starts of the suffixes in order; each round sorts by twice as many characters."""
        rank, length = codes.astype(np.int64), 1
        while True:
            key = rank * (len(codes) + 1) + np.roll(rank, -length)
            order = np.argsort(key, kind="stable")
            new = np.diff(key[order], prepend=-1) != 0
            if new.all():
                return order
            rank[order] = np.cumsum(new) - 1
            length *= 2

    def encode(self, words: list[str]) -> np.ndarray:
        """One row per word of equal length: its characters from last to first, then the delimiter."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        rows = np.searchsorted(self.alphabet, text).reshape(len(words), -1)[:, ::-1]
        return np.pad(rows, ((0, 0), (0, 1)))

    def word_at(self, rank: np.ndarray) -> np.ndarray:
        """Numbers of the words that follow the delimiters with these ranks."""
        return self._word_of[rank]


def one_difference(index: SuffixRanks, reads: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``reads`` and numbers of indexed words that differ by one character from them.

    The first ``exact`` characters read must match. A character inserted or deleted inside a run of
    equal ones counts at the end of the run, so every word is found once.
    """
    ranks, length = index.ranks, reads.shape[1] - 1
    row, low = np.arange(len(reads)), np.zeros(len(reads), np.int32)
    high = np.full(len(reads), index.delimiters, np.int32)
    found = (row[:0], low[:0], high[:0])  # matches with one difference so far
    for place in range(length + 1):
        later = []
        if place >= exact:
            lows, highs = ranks[low], ranks[high]
            other = lows < highs
            other[:, 0] = False
            other[np.arange(len(row)), reads[row, place]] = False
            at, char = np.nonzero(other)
            changed = (row[at], lows[at, char], highs[at, char])
            found = tuple(map(np.concatenate, zip(found, changed, strict=True)))
            if place < length:
                skips = reads[row, place] != reads[row, place + 1]
                later = [changed, (row[skips], low[skips], high[skips])]
        char = reads[found[0], place]
        found = (found[0], ranks[found[1], char], ranks[found[2], char])
        alive = found[1] < found[2]
        found = tuple(np.concatenate(c) for c in zip([f[alive] for f in found], *later, strict=True))
        char = reads[row, place]
        low, high = ranks[low, char], ranks[high, char]
        alive = low < high
        row, low, high = row[alive], low[alive], high[alive]
    return found[0], index.word_at(found[1])


def search_block(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a searched word and an indexed one that is one character away from it."""
    backwards = block["side"].iloc[0] == 0
    words = (block["word"].str[::-1] if backwards else block["word"]).to_numpy(object)
    held = np.flatnonzero(block["indexed"].to_numpy())
    pairs = []
    if len(held):
        index = SuffixRanks(words[held].tolist(), set("".join(words)))
        lengths = block["word"].str.len().to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            exact = length // 2 if backwards else length - length // 2
            reads = index.encode(words[rows].tolist())
            found, near = one_difference(index, reads, exact)
            pairs.append((rows[found], held[near]))
    rows, near = (np.concatenate(c) for c in zip(*pairs, strict=True)) if pairs else (held, held)
    return pd.DataFrame({"word": block["word"].to_numpy()[rows], "near": block["word"].to_numpy()[near],
                         "near_n": block["n"].to_numpy()[near]})


def close_words(words: DataFrame) -> DataFrame:
    """Pairs of stored distinct ``words``: ``word`` and ``near``, one character apart, with ``near_n``.

    Most pairs come twice, once for each word, and some again from the other end.
    """
    ends = F.array(*[
        F.struct(F.lit(side).alias("side"), end.alias("end"))
        for side, end in enumerate((F.left("word", F.lit(END_CHARS)), F.right("word", F.lit(END_CHARS))))])
    placed = words.select("word", "n", F.inline(ends))
    blocks = sent_if_short(stored(placed.groupBy("side", "end").agg(
        F.ceil(F.count("*") / INDEXED_WORDS).cast("int").alias("blocks")), "word-ends"))
    tasks = words.count() // INDEXED_WORDS + 1
    searched = (
        placed.join(blocks, ["side", "end"])
        .withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("side", F.pmod(F.xxhash64("end", "block"), F.lit(tasks)).alias("task"), "word", "n",
                (F.col("own") == F.col("block")).alias("indexed"))
    )
    return searched.groupBy("side", "task").applyInPandas(
        search_block, "word string, near string, near_n bigint")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the word reached by following ``form`` to its end.

    Every round doubles the steps taken. A form is ten times as frequent as its variant, so chains
    are short.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(onward, "root", "left"), "word-roots")
        if further.where("next IS NOT NULL").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of all texts with their usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``n_near`` counts the other words one character away. ``form`` is the most frequent of them (ties:
    the first in code-point order) if it occurs at least ten times as often, else null; ``root`` follows
    forms to the last one. Words are runs of at least seven Latin letters that occur twice or more, A-Z
    in lower case. Null texts have no words; a table without words gives an empty result.
    """
    words = stored(count_words(docs), "words")
    found = close_words(words).groupBy("word").agg(
        F.count_distinct("near").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= FORM_RATIO * F.col("n")
    described = stored(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n"),
    ), "close-words")
    roots = last_forms(described.where("form IS NOT NULL"))
    return described.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
