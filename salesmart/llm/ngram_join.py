"""Near-duplicate documents: an exact Jaccard similarity join on word n-grams.

Each text is a set of hashed word n-grams. Two sets of the required similarity share an n-gram among
their first few in any order common to all documents, so only these prefixes are joined. Ordering
rare n-grams first keeps the lists of documents that share one short. Length, positional and suffix
filters drop pairs that cannot reach the threshold; the texts of the rest are compared once.

Large groups of copies do not make all pairs. Texts with equal sets are one member of the join. Each
list is first compared with one pivot, the member for which the shared n-gram comes earliest and
which thus has least of its own. Members that end up in one component need no further comparison;
pairs of a list across components are then compared, so no component misses a link. In long lists, such
pairs must share a second n-gram of slightly longer prefixes, as all similar pairs do: an n-gram that
many different texts share does not pair them up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.documents import (
    DOCUMENT_COLUMNS,
    batches_of,
    join_on_ids,
    read_documents,
    sent_if_short,
    stored,
)

# Counters of n-gram frequency; more only make the order of n-grams closer to rare-first.
COUNTERS = 1 << 20
BLOCKS = 64
# Tasks whose counters are added up in one group.
MERGE_GROUPS = 256

# Members of a list from which on pairs must share a second n-gram.
LONG_LIST = 500

# Bins of the profile behind the suffix filter.
PROFILE_BINS = 32

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text, A-Z in lower case.

    Words are separated by ASCII white space. With fewer than ``n`` words the whole sequence is the
    only n-gram; without words there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(h))
    grams = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        grams = (grams ^ (grams >> np.uint64(29))) * _MIX[0] + h[k : k + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * _MIX[1]
    return np.unique(grams ^ (grams >> np.uint64(29)))


def describe_sets(docs: DataFrame, n: int) -> tuple[DataFrame, np.ndarray]:
    """Per document its set's ``key``, size ``n_shingles`` and ``profile``; and n-gram counters.

    One pass over the texts yields both; a task adds its counters as compressed blocks at its end.
    Two sets count as equal if key and size agree.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.uint32)
        names = ["doc_id", "key", "n_shingles", "profile", "block", "part"]
        task = None
        for batch in batches_of(rows):
            sets = [shingles(t, n) for t in batch.column(1).to_pylist()]
            held = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            counters += np.bincount((held % np.uint64(COUNTERS)).astype(np.int64),
                                    minlength=COUNTERS).astype(np.uint32)
            keys = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            task = task or (keys[0] if keys else 0)
            profiles = [
                np.bincount((s >> np.uint64(40)).astype(np.int64) % PROFILE_BINS,
                            minlength=PROFILE_BINS).tolist() for s in sets
            ]
            none = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(keys, np.uint64).astype(np.int64)),
                 pa.array([len(s) for s in sets], pa.int32()),
                 pa.array(profiles, pa.list_(pa.int32())), *none], names=names)
        if task is not None:
            blocks = [zlib.compress(b.tobytes(), 1) for b in np.split(counters, BLOCKS)]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(BLOCKS, id_type), pa.array([task % MERGE_GROUPS] * BLOCKS, pa.int64()),
                 pa.nulls(BLOCKS, pa.int32()), pa.nulls(BLOCKS, pa.list_(pa.int32())),
                 pa.array(range(BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], names=names)

    narrow = docs.select("doc_id", F.col("text").cast("string"))
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[dict(narrow.dtypes)["doc_id"]]
    found = stored(narrow.mapInArrow(
        run, f"doc_id {dict(narrow.dtypes)['doc_id']}, key bigint, n_shingles int, "
             "profile array<int>, block int, part binary"), "shingle-sets")

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(p), np.uint32).astype(np.uint64) for p in rows["part"])
        packed = zlib.compress(np.minimum(total, 0xFFFFFFFF).astype(np.uint32).tobytes(), 1)
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "part": [packed]})

    parts = found.where("block IS NOT NULL").select("key", "block", "part")
    merged = parts.groupBy("key", "block").applyInPandas(add, "block int, part binary")
    blocks = merged.groupBy("block").applyInPandas(add, "block int, part binary").collect()
    counters = np.zeros((BLOCKS, COUNTERS // BLOCKS), np.uint32)
    for row in blocks:  # BLOCKS rows of fixed size
        counters[row["block"]] = np.frombuffer(zlib.decompress(row["part"]), np.uint32)
    return found.where("block IS NULL").drop("block", "part"), counters.ravel()


def prefix_lists(docs: DataFrame, n: int, percent: int, counters: np.ndarray) -> DataFrame:
    """Members of lists of sets that share a prefix n-gram: ``gram``, ``key``, ``size``, ``place``, ``extra``.

    Prefixes are one n-gram longer than needed; the last one is marked as ``extra``. Lists of a single
    set are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counters)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches_of(rows):
            grams, keys, sizes, places, extra = [], [], [], [], []
            for text in batch.column(0).to_pylist():
                s = shingles(text, n)
                if not len(s):
                    continue
                count = len(s) - (percent * len(s) + 99) // 100 + 1
                order = np.lexsort((s, frequency[s % np.uint64(len(frequency))]))[: count + 1]
                grams.append(s[order])
                keys.append(np.full(len(order), xxhash.xxh3_64_intdigest(s.tobytes()), np.uint64))
                sizes.append(np.full(len(order), len(s), np.int32))
                places.append(np.arange(len(order), dtype=np.int32))
                extra.append(places[-1] == count)
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams).view(np.int64)),
                     pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places)),
                     pa.array(np.concatenate(extra))],
                    names=["gram", "key", "size", "place", "extra"])

    entries = stored(docs.select(F.col("text").cast("string")).mapInArrow(
        run, "gram bigint, key bigint, size int, place int, extra boolean"), "prefixes")
    several = (
        entries.groupBy("gram").agg(F.min("key").alias("a"), F.max("key").alias("b"))
        .where("a < b").select("gram")
    )
    return stored(entries.join(several, "gram").distinct(), "prefix-lists")


def can_reach(percent: int, a: str, b: str) -> Column:
    """Length and positional filters for members ``a`` and ``b`` of a list.

    A similar pair passes at the first n-gram both have: from there on, the rest of either set must
    suffice for the overlap that the threshold asks for.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    rest = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return (
        (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
        & ((100 + percent) * rest >= percent * (size_a + size_b))
    )


def similar_pairs(
    docs: DataFrame, members: DataFrame, pairs: DataFrame, n: int, percent: int
) -> DataFrame:
    """Pairs of ``members`` ids (``a``, ``b``) from ``pairs`` of keys that reach the threshold.

    The suffix filter compares how both sets spread over bins: their difference is at least the sum
    of the bins' differences. What is left is decided on the texts, once per pair.
    """
    apart = F.aggregate(
        F.zip_with("a.profile", "b.profile", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, d: s + d
    )
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    left = stored(
        pairs.join(members.alias("a"), F.col("key_a") == F.col("a.key"))
        .join(members.alias("b"), F.col("key_b") == F.col("b.key"))
        .where((100 + percent) * (sizes - apart) >= 2 * percent * sizes)
        .select(F.col("a.member").alias("a"), F.col("b.member").alias("b")),
        "candidate-pairs",
    )
    ids = stored(left.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    texts = stored(
        join_on_ids(docs.select("doc_id", F.col("text").cast("string")), ids, "inner")
        .dropDuplicates(["doc_id"]), "candidate-texts",
    )

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(rows):
            similar = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                s, t = shingles(x, n), shingles(y, n)
                both = len(np.intersect1d(s, t, assume_unique=True))
                similar.append(100 * both >= percent * (len(s) + len(t) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    id_type = dict(left.dtypes)["a"]
    return stored(
        left.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, f"a {id_type}, b {id_type}"), "links",
    )


def pairs_across_groups(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of keys that share a list but belong to different ``groups`` and may be similar."""
    grouped = lists.where("NOT extra").join(groups, "key")
    open_lists = grouped.groupBy("gram").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")
    ).where("low < high").select("gram", (F.col("n") > LONG_LIST).alias("long"))
    rest = stored(grouped.join(open_lists, "gram"), "open-lists")
    seconds = lists.select("key", F.col("gram").alias("second"))
    twice = rest.where("long").join(seconds, "key").where("gram != second")
    short = rest.where("NOT long").withColumn("second", F.lit(0).cast("bigint"))
    marked = short.unionByName(twice)
    across = marked.alias("x").join(marked.alias("y"), ["gram", "second"]).where(
        (F.col("x.group") < F.col("y.group")) & can_reach(percent, "x", "y"))
    return ordered_pairs(across)


def ordered_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.key", "y.key").alias("key_a"),
                         F.greatest("x.key", "y.key").alias("key_b")).distinct()


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when their sets of word ``n``-grams have a Jaccard similarity of ``percent``, at
    least 51, or more. ``component_id`` is the smallest ``doc_id`` reachable by links, the document included.
    Empty and null texts have no n-grams and link with nothing. Documents with a null id do not
    appear as a component's name and have a null one if they are alone. Rows with a repeated id must
    be copies; each keeps its row. An empty table gives an empty result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must lie between 51 and 100")
    described, counters = describe_sets(docs, n)
    classes = (
        described.where("n_shingles > 0").groupBy("key", "n_shingles")
        .agg(F.min("doc_id").alias("member"), F.first("profile").alias("profile"))
    )
    members = stored(classes, "equal-sets")
    lists = prefix_lists(docs, n, percent, counters)

    needed = lists.where("NOT extra")
    pivots = needed.groupBy("gram").agg(F.min(F.struct("place", "key", "size")).alias("pivot"))
    to_pivot = stored(ordered_pairs(
        needed.alias("x").join(pivots.select("gram", "pivot.*").alias("y"), "gram")
        .where((F.col("x.key") != F.col("y.key")) & can_reach(percent, "x", "y"))), "pairs-with-pivots")
    links = similar_pairs(docs, members, to_pivot, n, percent)
    groups = connected_components(links)

    named = members.join(groups, F.col("member") == F.col("u"), "left").select(
        "key", F.coalesce("root", "member").alias("group"))
    across = stored(pairs_across_groups(lists, named, percent), "pairs-across-groups")
    pair = ["key_a", "key_b"]
    compared = to_pivot.join(sent_if_short(across), pair, "left_semi")
    more = similar_pairs(docs, members, across.join(compared, pair, "left_anti"), n, percent)
    groups = connected_components(
        links.unionByName(more)).withColumnRenamed("u", "member")

    named = members.join(groups, "member", "left").select(
        "key", "n_shingles", F.coalesce("root", "member").alias("group"))
    return described.join(named, ["key", "n_shingles"], "left").select(
        "doc_id", F.col("n_shingles").cast("bigint").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near duplicates: the one with the smallest id of each group stays.

    Rows that share an id stay or go together; rows with a null id stay.
    """
    extra = stored(near_duplicates(docs, n, percent).where("doc_id != component_id").select("doc_id")
                   .distinct(), "near-copies")
    return join_on_ids(docs, extra, "left_anti").select(*DOCUMENT_COLUMNS)


def document_ngram_join(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose sets of three-word n-grams are at least 90 percent alike."""
    return near_duplicates(read_documents(spark, location), n=3, percent=90)
