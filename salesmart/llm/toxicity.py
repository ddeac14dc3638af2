"""Toxicity of texts by compression distance to two zstandard dictionaries.

One dictionary is trained on toxic text, the other on ordinary text. Zstandard's own trainer prefers
long repeated stretches and leaves out short frequent words, so the content of a dictionary is picked
by word statistics: for toxic text the words that mark it, for ordinary text its commonest words.
Each word of a text is a window that is compressed with both. A word that costs much under the
ordinary dictionary and little under the toxic one speaks for toxicity; how much each pair of costs
says is calibrated on texts that the dictionaries have not seen. Nothing but the text is used.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import DOCUMENT_COLUMNS, map_texts, read_documents, read_labels

# Labelled texts of each class that the model is fitted on at most.
SAMPLE_PER_CLASS = 2_000

# Distinct words of a sampled text that are learned from at most.
SAMPLE_WORDS = 20_000

# Parts of the sample that take turns in calibrating dictionaries of the other parts.
PARTS = 5

DICTIONARY_BYTES = 16_384

# Stands before and after each window and in both dictionaries. It lifts short words over the size
# below which zstandard stores a block as it is.
FRAME = b"|=frame of a window=|"

# Costs are counted in bytes over the cheapest window, up to this many.
MAX_COST = 15

# Likelihood-ratio statistic from which a word marks a class.
MARKING = 10.0

# Distinct words whose costs a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000

_LETTERS = re.compile(r"[^\W\d_]+")


def distinct_words(text: str) -> set[str]:
    return set(_LETTERS.findall(text.lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the evidence of each pair of costs, and the weights of the score."""

    ordinary: bytes
    toxic: bytes
    evidence: tuple[tuple[float, ...], ...]
    weights: tuple[float, ...]


def marking_words(inside: Counter, n_inside: int, outside: Counter, n_outside: int) -> Counter:
    """Words more frequent in documents of a class than in the other's, by how surely they are."""
    found = Counter()
    share = n_inside / (n_inside + n_outside)
    for word, a in inside.items():
        b = outside.get(word, 0)
        expected = (a + b) * share
        if a > expected:
            g = a * math.log(a / expected) + (b * math.log(b / (a + b - expected)) if b else 0)
            if 2 * g > MARKING:
                found[word] = g
    return found


def train_dictionary(words: Counter) -> bytes:
    """Dictionary content: the heaviest words, heaviest last, where references to them are short."""
    ranked = sorted(words, key=lambda w: (-words[w], w))[:DICTIONARY_BYTES]
    return (" " + " ".join(reversed(ranked)) + " ").encode()[-DICTIONARY_BYTES:]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            content + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            19, source_size=64, dict_size=DICTIONARY_BYTES, window_log=16, min_match=3,
            write_content_size=0, write_checksum=0, write_dict_id=0,
        ),
    )


class WordCosts(dict):
    """Index of the pair of costs (ordinary, toxic) of a word."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        self._compressors = (_compressor(ordinary), _compressor(toxic))
        self._least = [len(c.compress(FRAME + b" " + FRAME)) for c in self._compressors]

    def __missing__(self, word: str) -> int:
        window = FRAME + b" " + word.encode() + b" " + FRAME
        costs = [
            min(MAX_COST, max(0, len(c.compress(window)) - least))
            for c, least in zip(self._compressors, self._least, strict=True)
        ]
        pair = costs[0] * (MAX_COST + 1) + costs[1]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = pair
        return pair


def cost_pairs(costs: WordCosts, words: Iterable[str]) -> np.ndarray:
    """How many words have each pair of costs."""
    pairs = np.fromiter(map(costs.__getitem__, words), np.int64)
    return np.bincount(pairs, minlength=(MAX_COST + 1) ** 2)


def features(pairs: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Strongest evidence, total strong evidence, its density, and the length of the text."""
    n = pairs.sum()
    held = evidence[pairs > 0]
    strong = float((pairs * np.maximum(0, evidence - 1.0)).sum())
    return np.array([
        1.0, held.max() if len(held) else 0.0, math.log1p(strong),
        10.0 * strong / (n + 20.0), math.log1p(n),
    ])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the first column is constant."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - penalty @ w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, gradient)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(sample: list[tuple[int, set[str]]], toxic_share: float) -> ToxicityModel | None:
    """Fits the model on (label, distinct words) pairs; None unless both classes occur.

    Each part of the sample is compressed with dictionaries of the other parts to calibrate the
    evidence; the final dictionaries come from the whole sample. ``toxic_share`` is the share of toxic texts among all labelled ones
    and corrects for a sample that holds more of them.
    """
    labels = np.array([label for label, _ in sample])
    if len(set(labels.tolist())) < 2:
        return None

    def dictionaries(rows: list[tuple[int, set[str]]]) -> tuple[bytes, bytes]:
        counts, sizes = (Counter(), Counter()), [0, 0]
        for label, words in rows:
            counts[label].update(words)
            sizes[label] += 1
        toxic = marking_words(counts[1], max(1, sizes[1]), counts[0], max(1, sizes[0]))
        return train_dictionary(counts[0]), train_dictionary(toxic)

    pairs = np.zeros((len(sample), (MAX_COST + 1) ** 2))
    order = np.argsort(labels, kind="stable")
    for part in range(PARTS):
        unseen = set(order[part::PARTS].tolist())
        costs = WordCosts(*dictionaries([r for i, r in enumerate(sample) if i not in unseen]))
        for i in unseen:
            pairs[i] = cost_pairs(costs, sample[i][1])

    totals = [pairs[labels == k].sum(axis=0) for k in (0, 1)]
    prior = (totals[0] + totals[1]) / (totals[0] + totals[1]).sum()
    rates = [(t + 20 * prior + 1e-3) / (t.sum() + 20) for t in totals]
    evidence = np.log(rates[1] / rates[0])
    x = np.array([features(p, evidence) for p in pairs])
    weights = fit_logistic(x, labels)
    share = labels.mean()
    weights[0] += math.log(toxic_share / (1 - toxic_share)) - math.log(share / (1 - share))
    ordinary, toxic = dictionaries(sample)
    return ToxicityModel(
        ordinary, toxic, tuple(map(tuple, evidence.reshape(MAX_COST + 1, -1).tolist())),
        tuple(weights.tolist()),
    )


@functools.lru_cache(maxsize=1)
def _worker_costs(ordinary: bytes, toxic: bytes) -> WordCosts:
    """The remembered costs of this Python worker, kept from task to task."""
    return WordCosts(ordinary, toxic)


def score_texts(model: ToxicityModel | None, texts: list[str | None]) -> list[float]:
    if model is None:
        return [0.0] * len(texts)
    costs = _worker_costs(model.ordinary, model.toxic)
    evidence, weights = np.array(model.evidence).ravel(), np.array(model.weights)
    scores = []
    for text in texts:
        z = features(cost_pairs(costs, distinct_words(text or "")), evidence) @ weights
        scores.append(float(1 / (1 + math.exp(-min(30.0, max(-30.0, z))))))
    return scores


def sampled_words(text: str) -> list[str]:
    """Distinct words of a text in order; of very many, those with the smallest checksums."""
    words = distinct_words(text)
    if len(words) > SAMPLE_WORDS:
        words = sorted(words, key=lambda w: (crc32(w.encode()), w))[:SAMPLE_WORDS]
    return sorted(words)


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None,
    per_class: int = SAMPLE_PER_CLASS,
) -> ToxicityModel | None:
    """Fits the model on at most ``per_class`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic``; ``usable`` picks the rows of ``labels`` to learn from.
    The sample is the lowest hashes of ``doc_id``, so reruns agree. Its size is bounded, so it is
    joined to the documents without a shuffle of texts. One row per id comes back, with at most
    ``SAMPLE_WORDS`` distinct words.
    """
    known = labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull())
    known = known.where(F.col("toxic").isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    share = known.agg(F.avg("toxic")).first()[0]
    if share is None or share in (0.0, 1.0):
        return None
    drawn = [
        known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for k in (0, 1)
    ]
    sample = drawn[0].unionByName(drawn[1])
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def make():
        return lambda texts: [(" ".join(sampled_words(t or "")),) for t in texts]

    rows = map_texts(texts, "words string", make, ("doc_id", "toxic")).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.max("words").alias("words")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["words"]))
    pool: dict[str, str] = {}  # one object per word, however many texts have it
    sample = []
    while rows:
        row = rows.pop()
        words = row["words"].split()
        sample.append((row["toxic"], set(map(pool.setdefault, words, words))))
    return fit(sample, share)


def score_documents(
    docs: DataFrame, model: ToxicityModel | None, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``keep`` columns of ``docs`` and ``score``, the probability that the text is toxic.

    Whole texts are scored. Null and empty texts get the score of a text without words; without a
    model every score is 0. Repeated rows each get their score.
    """

    def make():
        return lambda texts: [(s,) for s in score_texts(model, texts)]

    return map_texts(docs, "score double", make, keep)


def fold(folds: int) -> Column:
    """Remainder that splits documents into learning and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, location)
    model = fit_on_documents(docs, read_labels(spark, location), fold(5) != 0)
    return score_documents(docs, model).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def clean_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Columns of ``docs`` without the documents whose toxicity reaches ``threshold``."""
    scored = score_documents(docs, fit_on_documents(docs, labels), (*DOCUMENT_COLUMNS, ))
    return scored.where(F.col("score") < threshold).select(*DOCUMENT_COLUMNS)
