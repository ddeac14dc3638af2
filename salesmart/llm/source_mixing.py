"""Mixes sources to target weights by thresholds on a hash, without sorting documents.

Every document has a fixed hash. Words are summed by source and hash bucket; the bucket in which a
source's budget runs out is split into finer buckets, level by level, until it cannot be split any
further. The last levels tell equal rows apart. Documents whose hash lies below the threshold are taken, and a few more close most of what
is left. A source whose target exceeds its size is taken whole as often as it fits first.
Larger targets only raise thresholds, so a larger mix contains the smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.documents import DOCUMENT_COLUMNS, read_documents, sent_if_short
from salesmart.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"

# How often a document may be taken at most.
MAX_REPEATS = 3

# Each level splits a hash bucket into this many, given in bits.
BITS_PER_LEVEL = 10
LEVELS = 6

# Bits of the hash that come from the number of the row, so that equal rows can be split.
ROW_BITS = 20

# Documents above the threshold that a source may take to come nearer to its target.
CLOSING_DOCUMENTS = 4


def in_order(totals: DataFrame) -> DataFrame:
    """Adds ``place``, from 0 on, of each source in code-point order, null last.

    Each task numbers one range of sources and counts on from the ranges before it, so there may be
    as many sources as hosts of a web crawl.
    """
    by_source = F.asc_nulls_last("source")
    ranges = cut_lineage(totals.repartitionByRange(by_source).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(by_source)) - 1
    return ranges.withColumn("inside", inside).join(F.broadcast(offsets), "range").withColumn(
        "place", F.col("offset") + F.col("inside")).drop("range", "offset", "inside")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words. One row per source.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and share the total
    size. No target exceeds ``MAX_REPEATS`` times its source; the excess is shared by the others by
    weight. That raises the words per weight, which may fill more sources, until no more are filled.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = cut_lineage(in_order(totals).select(
        "source", "source_size", (F.col("place") % 3 + 1).alias("weight"),
        (MAX_REPEATS * F.col("source_size")).alias("most")))
    per_weight, open_weight = 0.0, None
    while True:
        full = F.col("most") < F.lit(per_weight) * F.col("weight")
        words, weight = weighed.agg(
            F.sum(F.col("source_size") - F.when(full, F.col("most")).otherwise(0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not weight or (open_weight is not None and weight >= open_weight):
            break
        per_weight, open_weight = words / weight, weight
    return weighed.select("source", "source_size", F.least(
        F.lit(per_weight) * F.col("weight"), F.col("most").cast("double")).alias("target"))


def bucket(level: int) -> Column:
    """Hash bucket of a row at ``level``; each is a part of one at the level before."""
    return F.shiftright("hash", BITS_PER_LEVEL * (LEVELS - level))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source ``of``: ``threshold`` on ``hash`` and words of the ``budget`` ``left`` below it.

    ``budgets`` has one row per source with a ``budget`` under the size of that source.
    """
    found = cut_lineage(budgets.select(
        F.col("source").alias("of"), F.lit(0).cast("bigint").alias("at"), F.col("budget").alias("left")
    ))
    for level in range(1, LEVELS + 1):
        summed = (
            sizes.join(sent_if_short(found), F.col("source").eqNullSafe(F.col("of")) & (bucket(level - 1) == F.col("at")))
            .groupBy("of", "left", bucket(level).alias("bucket"))
            .agg(F.sum("size").alias("n"))
            .withColumn("end", F.sum("n").over(Window.partitionBy("of").orderBy("bucket")))
        )
        rest = F.col("left") - F.col("end") + F.col("n")
        found = cut_lineage(
            summed.where(F.col("end") > F.col("left"))
            .groupBy("of")
            .agg(F.min(F.struct("bucket", rest.alias("rest"))).alias("b"))
            .select("of", F.col("b.bucket").alias("at"), F.col("b.rest").alias("left"))
        )
    return found.withColumnRenamed("at", "threshold")


def closing_documents(sizes: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``closing``: rows above the threshold whose sizes come nearest to what is left.

    Each step is one aggregation over all documents and adds the best document of every source, as
    long as that brings the source nearer to its target.
    """
    limits = limits.withColumn("closing", F.expr("CAST(array() AS ARRAY<BIGINT>)"))
    gap = F.abs(F.col("size") - F.col("left"))
    for _ in range(CLOSING_DOCUMENTS):
        best = (
            sizes.join(sent_if_short(limits), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("hash") >= F.col("threshold")) & (gap < F.abs("left")))
            .where(~F.array_contains("closing", F.col("row")))
            .groupBy(F.col("of").alias("best_of"))
            .agg(F.min(F.struct(gap.alias("gap"), "hash", "row", "size")).alias("best"))
        )
        limits = cut_lineage(
            limits.join(best, F.col("of").eqNullSafe(F.col("best_of")), "left").select(
                "of", "threshold",
                (F.col("left") - F.coalesce("best.size", F.lit(0))).alias("left"),
                F.when(F.col("best").isNull(), F.col("closing"))
                .otherwise(F.array_append("closing", F.col("best.row"))).alias("closing"),
            )
        )
    return limits


def mix_sources(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``size``, ``source_size``, ``target``, ``times`` and ``taken`` words.

    ``times`` says how often the mix takes a document (0 to 3). Rows without a text have no words;
    rows without a source form a source of their own. Equal rows count separately. An empty table
    gives an empty result. Reruns agree, because hashes depend on ``doc_id`` and size first; only rows
    equal in both are told apart by their place in the table.
    """
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = docs.select(F.struct(*keep).alias("kept"), "doc_id", "source", size.alias("size"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    of_document = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 64 - BITS_PER_LEVEL * LEVELS + ROW_BITS)
    of_row = F.shiftrightunsigned(F.xxhash64("row"), 64 - ROW_BITS)
    rows = cut_lineage(rows.select(
        "kept", "source", "size", "row",
        F.shiftleft(of_document, ROW_BITS).bitwiseOR(of_row).alias("hash"),
    ))
    sizes = rows.select("source", "size", "hash", "row")
    targets = source_targets(sizes)
    whole = F.floor(F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0)))
    targets = cut_lineage(
        targets.withColumn("whole", whole)
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    limits = hash_thresholds(sizes, targets.where("budget > 0"))

    limits = closing_documents(sizes, limits)
    plan = cut_lineage(
        targets.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "whole", "threshold", "closing"
        )
    )
    below = F.coalesce(F.col("d.hash") < F.col("p.threshold"), F.lit(False))
    closes = F.coalesce(F.array_contains("p.closing", F.col("d.row")), F.lit(False))
    return (
        rows.alias("d")
        .join(sent_if_short(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("d.kept.*", "d.size", "p.source_size", "p.target",
                (F.col("p.whole") + (below | closes).cast("int")).cast("int").alias("times"))
        .withColumn("taken", F.col("times") * F.col("size"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Columns of documents, each row as often as the mix takes it."""
    taken = mix_sources(docs, DOCUMENT_COLUMNS).where(F.col("times") > 0)
    copies = F.explode(F.sequence(F.lit(1), F.col("times")))
    return taken.select(*DOCUMENT_COLUMNS, copies.alias("_copy")).select(*DOCUMENT_COLUMNS)


def document_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix of the whole corpus takes."""
    return mix_sources(read_documents(spark, location)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
