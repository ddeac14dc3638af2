"""Quality rules for documents: base counts, and distance of a text from its language.

Each text becomes two histograms: kinds of characters and the commonest words of its language. Both
are compared with the language's reference, counted over all other documents, by Jensen-Shannon
distance (0 for equal distributions, 1 for disjoint ones). Short texts have ragged histograms, so texts
under the minimum length are rejected by the base rule and get no distance.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.documents import batches_of, map_texts, read_documents
from salesmart.workspace import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Commonest words of a language that get a bin of their own.
COMMON_WORDS = 40

# Bytes from which on a word is counted by its hash, so that lines without spaces stay small.
LONG_WORD = 48

# Fewest words that the other documents of a language must hold for it to judge a text.
REFERENCE_WORDS = 50

# A language is large if it holds one in LARGE_LANGUAGE of all words, and LARGE_WORDS at least. A text
# whose own language cannot judge it is compared with the nearest large one; there can be no more than
# LARGE_LANGUAGE of them.
LARGE_LANGUAGE = 10_000
LARGE_WORDS = 2_000

# References, about a kilobyte each, that may be sent to every task.
MAX_SENT_REFERENCES = 10_000

# Largest distances of an acceptable text of n words from a reference of m: first number + second *
# sqrt(1/n + 1/m), because histograms of few items stray from their source by about that much.
CHARACTER_LIMIT = (0.20, 0.9)
WORD_LIMIT = (0.17, 1.9)

# Distinct words that a task counts before it hands its counts on.
HELD_WORDS = 400_000

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

# Kinds of characters; the rest of a text is its last kind.
KINDS = tuple(re.compile(p) for p in (r"[a-z]", r"[A-Z]", r"[0-9]", r"[.,;:'\"()-]", r"[!?]",
                                      r"[#*$%&|<>/\\_=+@~^{}\[\]]"))

_KIND_OF_ASCII = np.full(128, len(KINDS), np.int64)
for _code in range(128):
    for _kind, _pattern in enumerate(KINDS):
        if _pattern.match(chr(_code)):
            _KIND_OF_ASCII[_code] = _kind
            break
    if chr(_code) in WHITE_SPACE:
        _KIND_OF_ASCII[_code] = len(KINDS) + 2
N_KINDS = len(KINDS) + 2


def character_histogram(data: bytes) -> np.ndarray:
    """Counts of the kinds of characters of UTF-8 text; letters beyond ASCII are a kind."""
    codes = np.frombuffer(data, np.uint8)
    ascii_counts = np.bincount(_KIND_OF_ASCII[codes[codes < 128]], minlength=N_KINDS + 1)[:N_KINDS]
    ascii_counts[N_KINDS - 1] = np.count_nonzero(codes >= 192)
    return ascii_counts


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, each word counted once."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(
        pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True
    )
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def base_counts(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def plain_words(words: list[bytes]) -> list[bytes]:
    """Words in lower case without marks around them; long ones as a hash."""
    plain = [w.strip(b".,;:!?'\"()").lower() for w in words]
    return [w if len(w) < LONG_WORD else xxhash.xxh3_128_hexdigest(w).encode() for w in plain]


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> float:
    """Distance between two histograms: root of the divergence in bits."""
    if not p.sum() or not q.sum():
        return 1.0
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return float(np.sqrt(max(0.0, bits.sum() / 2)))


def within(distance: float, limit: tuple[float, float], n_words: int, n_there: float) -> bool:
    return bool(distance <= limit[0] + limit[1] * np.sqrt(1 / n_words + 1 / n_there))


# A language's reference: character histogram, bins of its commonest words, and their counts
# followed by that of all other words.
Reference = tuple[np.ndarray, dict[bytes, int], np.ndarray]


def count_items(docs: DataFrame) -> DataFrame:
    """Occurrences of words and kinds of characters by language: ``lang``, ``item``, ``n``.

    Items are words, ``#k`` for kind k of characters, and the empty string for all words together.
    Tasks count their own texts first, so a language that holds most rows moves one row per word
    and task.
    """
    narrow = docs.select(docs["lang"].cast("string").alias("lang"),
                         docs["text"].cast("string").alias("text"))

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str | None, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, items in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(items), pa.string()),
                     pa.array(list(items), pa.binary()), pa.array(items.values(), pa.int64())],
                    names=["lang", "item", "n"])
            counts.clear()

        for batch in batches_of(rows):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = (text or "").encode()
                words = plain_words(data.split())
                items = counts.setdefault(lang, Counter())
                items.update(filter(None, words))
                items[b""] += len(words)
                for kind, n in enumerate(character_histogram(data).tolist()):
                    items[b"# %d" % kind] += n
            if sum(map(len, counts.values())) > HELD_WORDS:
                yield from flush()
        yield from flush()

    counted = narrow.mapInArrow(count, "lang string, item binary, n bigint")
    return counted.groupBy("lang", "item").agg(F.sum("n").alias("n"))


def language_references(docs: DataFrame) -> DataFrame:
    """One row per language, counted over all documents: ``of_lang``, ``all_words``, ``reference``.

    A reference is a JSON object with the counts of the commonest words and of the other items.
    """
    items = cut_lineage(count_items(docs.where(F.col("lang").isNotNull())))
    special = (F.length("item") == 0) | F.substring("item", 1, 2).eqNullSafe(F.lit(b"# "))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "item")
    common = (
        items.where(~special).withColumn("place", F.row_number().over(by_count))
        .where(F.col("place") <= COMMON_WORDS).drop("place")
    )
    counts = F.map_from_entries(F.collect_list(F.struct(F.col("item").cast("string"), "n")))
    return cut_lineage(
        common.unionByName(items.where(special)).groupBy(F.col("lang").alias("of_lang"))
        .agg(F.max(F.when(F.length("item") == 0, F.col("n"))).alias("all_words"),
             F.to_json(counts).alias("reference"))
    )


def read_reference(reference: str) -> Reference:
    counts = {item.encode(): n for item, n in json.loads(reference).items()}
    all_words = counts.pop(b"")
    kinds = np.array([counts.pop(b"# %d" % k) for k in range(N_KINDS)], float)
    words = sorted(counts)
    known = [counts[w] for w in words]
    return kinds, {w: i for i, w in enumerate(words)}, np.array([*known, all_words - sum(known)], float)


def distances(
    words: list[bytes], kinds: np.ndarray, reference: Reference, counted: bool
) -> tuple[float, float, float] | None:
    """Distances of a text's characters and common words from a reference, and its number of words.

    If the text was ``counted`` in the reference, its own part is taken out first. None if too few words
    are left there.
    """
    kinds_there, bins, words_there = reference
    other = len(bins)
    histogram = np.bincount([bins.get(w, other) for w in words], minlength=other + 1)
    if counted:
        kinds_there, words_there = kinds_there - kinds, words_there - histogram
    if words_there.sum() < REFERENCE_WORDS:
        return None
    return jensen_shannon(kinds, kinds_there), jensen_shannon(histogram, words_there), words_there.sum()


def apply_rules(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with base counts, ``base_failed``, both distances and the verdict ``kept``.

    A document fails the base rule with fewer than ``MIN_WORDS`` words or more than half of its
    words repeated. The others are kept if both distances from their language are within limits
    that widen for short texts. No text is judged by itself: its own words do not count in the
    reference. Where the rest of a language is too small, and for documents without a language, the
    nearest large language takes its place; where there is none, the base rule decides alone. Null texts
    count as empty and fail. Repeated rows each get their verdict; an empty table gives an empty
    result.
    """
    references = language_references(docs)
    large = references.where((F.col("all_words") >= LARGE_WORDS) & (
        F.col("all_words") * LARGE_LANGUAGE >= references.agg(F.sum("all_words")).scalar()))
    large_references = sorted(row["reference"] for row in large.select("reference").collect())
    if references.count() <= MAX_SENT_REFERENCES:
        references = F.broadcast(references)
    narrow = docs.select(F.struct(*keep).alias("kept_columns"), "text", docs["lang"].cast("string").alias("lang"))
    joined = narrow.join(references, F.col("lang") == F.col("of_lang"), "left")

    def make():
        known = lru_cache(1024)(read_reference)
        others = {r: read_reference(r) for r in large_references}

        def judge(rows: list[tuple[str | None, str | None]]) -> list[tuple]:
            found = []
            for reference, text in rows:
                text = text or ""
                data = text.encode()
                words = data.split()
                counts = base_counts(text, words)
                failed = len(words) < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * len(words)
                near = None
                if len(words) >= MIN_WORDS:
                    kinds, plain = character_histogram(data), plain_words(words)
                    near = distances(plain, kinds, known(reference), counted=True) if reference else None
                    near = near or min(
                        filter(None, (distances(plain, kinds, other, counted=False)
                                      for r, other in others.items() if r != reference)),
                        key=lambda d: d[0] + d[1], default=None)
                kept = not failed and (near is None or (
                    within(near[0], CHARACTER_LIMIT, len(words), near[2])
                    and within(near[1], WORD_LIMIT, len(words), near[2])
                ))
                found.append((*counts, failed, kept, *(near or (None, None))[:2]))
            return found

        return judge

    added = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
             "n_repeat_words bigint, base_failed boolean, kept boolean, "
             "character_distance double, word_distance double")
    return map_texts(joined, added, make, ("kept_columns",), also="reference").select(
        "kept_columns.*", *[c.split()[0] for c in added.split(", ")])


def document_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Base counts and verdict of every document."""
    return apply_rules(read_documents(spark, location))
