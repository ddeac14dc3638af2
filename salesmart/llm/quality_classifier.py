"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each class is a normal distribution over transformed statistics of a text. Means and covariances
come from sums over all labelled documents; covariances are shrunk towards their pooled diagonal, so
that few labels are enough. A text's score compares its log-densities, computed as Mahalanobis
distances with Cholesky factors that are prepared once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import map_texts, read_documents, read_labels
from salesmart.llm.quality_rules import base_counts, character_histogram
from salesmart.workspace import cut_lineage

# Weight of the pooled diagonal in each class covariance, in labelled documents.
SHRINKAGE_ROWS = 20.0

# Scores are tempered, because statistics of a text are less independent than the model assumes.
TEMPERATURE = 3.0


def _logit(part: float, whole: float) -> float:
    return math.log((part + 0.5) / (max(0.0, whole - part) + 0.5))


def statistics(text: str) -> list[float]:
    """Transformed statistics of a text: logarithms of sizes and log-odds of shares."""
    data = text.encode()
    words = data.split()
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = base_counts(text, words)
    lower, upper, digits, points, marks, _, letters, _ = character_histogram(data).tolist()
    n_chars = max(1, word_chars)
    distinct = len(set(words))
    packed = len(zlib.compress(data, 1))
    return [
        math.log1p(n_words),
        math.log(n_chars / max(1, n_words)),
        100 * n_symbols / n_chars / (1 + 10 * n_symbols / n_chars),
        _logit(upper, lower + upper + letters),
        _logit(digits, n_chars),
        _logit(points, n_chars),
        _logit(marks, n_chars),
        _logit(n_repeat_words, n_words),
        math.log((distinct + 1) / (n_words + 1)),
        math.log((packed + 20) / (len(data) + 20)),
        math.log1p(n_dup_lines),
    ]


N_STATISTICS = len(statistics(""))


@dataclass(frozen=True)
class QualityModel:
    """Per class: mean, inverse Cholesky factor of the covariance, and the constant of its density."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    constants: tuple[float, float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = [
            c - 0.5 * np.square((x - m) @ f.T).sum(axis=1)
            for m, f, c in zip(self.means, self.factors, self.constants, strict=True)
        ]
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / TEMPERATURE, -40, 40)))


def fit(moments: dict[int, tuple[float, np.ndarray, np.ndarray]]) -> QualityModel | None:
    """Fits from (rows, sums, sums of products) of each class; None unless both classes occur."""
    if set(moments) != {0, 1}:
        return None
    means = {k: s / n for k, (n, s, _) in moments.items()}
    scatters = {k: p - n * np.outer(means[k], means[k]) for k, (n, _, p) in moments.items()}
    total = sum(n for n, _, _ in moments.values())
    pooled = np.diag(np.diag(scatters[0] + scatters[1]) / total + 1e-3)
    factors, constants = [], []
    for k in (0, 1):
        n = moments[k][0]
        covariance = (scatters[k] + SHRINKAGE_ROWS * pooled) / (n + SHRINKAGE_ROWS)
        cholesky = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(cholesky))
        constants.append(math.log(n / total) - float(np.log(np.diag(cholesky)).sum()))
    return QualityModel((means[0], means[1]), tuple(factors), tuple(constants))


def class_moments(described: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Sums over all rows of ``label`` and ``x``; tasks add up first, only the sums come back."""
    x = [F.col("x")[i] for i in range(N_STATISTICS)]
    products = [F.sum(x[i] * x[j]) for i in range(N_STATISTICS) for j in range(i + 1)]
    sums = described.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("s"), F.array(*products).alias("p")
    )
    found = {}
    for row in sums.collect():  # one row per class
        full = np.zeros((N_STATISTICS, N_STATISTICS))
        full[np.tril_indices(N_STATISTICS)] = row["p"]
        found[row["label"]] = (
            float(row["n"]), np.array(row["s"]), full + np.tril(full, -1).T
        )
    return found


def score_quality(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None
) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document's quality is 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are ignored); ``usable`` picks
    its rows to learn from. Statistics of every whole text are computed once and stored; only they
    are joined with labels. Null texts count as empty. Repeated rows each get their score. Unless
    both classes are labelled, every score is 0.5.
    """

    def make():
        return lambda texts: [(statistics(t or ""),) for t in texts]

    described = cut_lineage(map_texts(docs, "x array<double>", make))
    known = labels.select("doc_id", F.col("quality").alias("label")).where(F.col("label").isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    model = fit(class_moments(described.join(known, "doc_id")))
    if model is None:
        return described.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x = rows.column(1).flatten().to_numpy().reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(model.score(x))], names=["doc_id", "score"]
            )

    id_type = described.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(score, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labelled ones."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    scored = score_quality(read_documents(spark, location), read_labels(spark, location), fold != 1)
    return scored.select(
        "doc_id",
        (fold == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
