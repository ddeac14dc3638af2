"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in a few bits.

Fingerprints meet at anchors, the words of a covering code. If two fingerprints differ in at most three
bits, one half of them differs in at most one. Every 32-bit half lies within one bit of an anchor: a
word of the perfect Hamming code on 31 bits, with any value in the bit left over. So each fingerprint
is at home at the anchor nearest to each of its halves, and visits all anchors within two bits, 17 at
most. A pair that is close enough has one member at home where the other one visits, so comparing
residents with visitors of each anchor misses nothing.

Equal fingerprints are compared once, whatever the number of their documents.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.documents import map_texts, read_documents, sent_if_short, stored

# Seed of the hash of an n-gram.
SEED = 42

# N-grams whose bits are counted at once.
HASHES_AT_ONCE = 1 << 15

# Bits that fingerprints may differ in at most for one half to differ in at most one.
MOST_BITS = 3

# Bits of the Hamming code; positions run from 1 to this number.
CODE_BITS = 31
FREE_BIT = 1 << CODE_BITS

# Residents of an anchor from which on they are told apart by the other half as well.
CROWDED = 1_000


def fingerprint(text: str | None, n: int) -> int:
    """SimHash of the word n-grams of a text, repeats included, A-Z in lower case.

    With fewer than ``n`` words the whole sequence is the only n-gram; without words the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    grams = map(joined.__getitem__, map(slice, starts, (e - 1 for e in ends[min(n, len(words)) - 1 :])))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _flips(syndrome: int) -> list[int]:
    """Changes that lead from a half with this syndrome to all anchors within two bits, nearest first."""
    def bit(position: int) -> int:
        return 1 << (position - 1) if position else 0

    nearest = bit(syndrome)
    pairs = [bit(i) | bit(i ^ syndrome) for i in range(1, CODE_BITS + 1) if i < i ^ syndrome]
    return [nearest, nearest | FREE_BIT, *(pairs if syndrome else [])]


FLIPS = [_flips(s) for s in range(CODE_BITS + 1)]


def changes_to_anchors(half: Column) -> Column:
    """Array of the changes that turn ``half`` into the anchors within two bits, the nearest one first."""
    syndrome = F.lit(0)
    for check in range(CODE_BITS.bit_length()):
        mask = sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> check & 1)
        odd = F.bit_count(half.bitwiseAND(F.lit(mask))) % 2
        syndrome = syndrome + F.shiftleft(odd.cast("int"), check)
    table = F.lit([[int(f) for f in flips] for flips in FLIPS]).cast("array<array<bigint>>")
    return F.element_at(table, syndrome + 1)


def at_anchors(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and anchor it visits: ``side``, ``anchor``, ``other``, ``home``.

    ``other`` is the half that the anchor says nothing about.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    halves = F.array(*[
        F.struct(F.lit(side).alias("side"), half.alias("half"), other.alias("other"))
        for side, half, other in ((0, low, high), (1, high, low))])
    sides = prints.select("fingerprint", F.inline(halves))
    return sides.select(
        "fingerprint", "side", "half", "other", F.posexplode(changes_to_anchors(F.col("half")))
    ).select("fingerprint", "side", "other", F.col("half").bitwiseXOR(F.col("col")).alias("anchor"),
             (F.col("pos") == 0).alias("home"))


def close_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints that differ in at most ``bits`` bits.

    At a crowded anchor, residents and visitors only meet if they also agree in one of ``bits`` + 1
    parts of the other half, which any close pair does.
    """
    visits = at_anchors(prints)
    place = ["side", "anchor"]
    crowded = stored(
        visits.where("home").groupBy(place).count().where(F.col("count") > CROWDED).select(place),
        "crowded-anchors")
    width = 32 // (bits + 1)
    parts = F.array(*[
        F.struct(F.lit(i).alias("part"),
                 F.shiftrightunsigned("other", i * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for i in range(bits + 1)])
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("bigint").alias("value")))
    marked = visits.join(sent_if_short(crowded).withColumn("is_crowded", F.lit(True)), place, "left")
    met = marked.select("fingerprint", "home", *place,
                        F.inline(F.when(F.col("is_crowded"), parts).otherwise(whole)))
    place = [*place, "part", "value"]
    residents = met.where("home").select(*place, F.col("fingerprint").alias("a"))
    visitors = met.select(*place, F.col("fingerprint").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes the visitors for as few as the fingerprints and would send all of them to every task.
    return residents.join(visitors.hint("merge"), place).where((F.col("a") != F.col("b")) & (apart <= bits)).select("a", "b")


def simhash_groups(docs: DataFrame, n: int = 5, bits: int = 2) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents link when the fingerprints of their word ``n``-grams differ in at most ``bits`` bits, three
    at most. ``component_id`` is the smallest ``doc_id`` reachable by links, the document included.
    Null and empty texts have the fingerprint zero and link like any others. Rows with a null id
    link too, but name no component; it is null if no row of it has an id. Repeated rows keep their
    rows, and an empty table gives an empty result.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must lie between 0 and {MOST_BITS}")

    def make() -> Callable[[list], list[tuple]]:
        return lambda texts: [(fingerprint(t, n),) for t in texts]

    described = stored(map_texts(docs, "fingerprint bigint", make), "fingerprints")
    prints = stored(described.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                    "distinct-fingerprints")
    groups = connected_components(close_fingerprints(prints, bits))
    rooted = stored(
        prints.join(groups.withColumnRenamed("u", "fingerprint"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-groups")
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(names, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return described.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word n-grams differ in two bits or fewer."""
    return simhash_groups(read_documents(spark, location), n=3, bits=2)
