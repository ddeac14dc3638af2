"""Groups of close fingerprints against comparing all pairs."""

import random
import re

import pytest
import xxhash
from corpora import PROSE, documents
from pyspark.sql import functions as F
from salesmart.llm import simhash
from salesmart.llm.simhash import close_fingerprints, fingerprint, simhash_groups


def test_fingerprint_follows_its_definition():
    rng = random.Random(2)
    for count in (1, 2, 3, 4, 50, 40_000):
        words = [rng.choice(["Ab", "é", "c", "漢字", "Δx"]) + str(rng.randrange(9)) for _ in range(count)]
        lower = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        size = min(3, count)
        grams = [" ".join(lower[i : i + size]).encode() for i in range(count - size + 1)]
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint("\n".join(words), 3) % 2**64 == bits
    assert fingerprint(None, 3) == fingerprint(" \t", 3) == 0


def signed(value):
    return value - 2**64 if value >= 2**63 else value


@pytest.mark.parametrize(("bits", "crowded"), [(0, 1000), (1, 0), (2, 1000), (2, 3), (3, 1000), (3, 0)])
def test_close_pairs_equal_comparison(spark, monkeypatch, bits, crowded):
    """Also where many fingerprints share one half, which crowds their anchor."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(bits)
    values = {0, 2**64 - 1, 2**31, 2**63}
    for _ in range(25):
        center = rng.getrandbits(64)
        for _ in range(12):
            flips = rng.sample(range(64), rng.randrange(5))
            values.add(center ^ sum(1 << f for f in flips))
    same_half = rng.getrandbits(32)
    values |= {same_half << 32 | rng.getrandbits(32) & 0xFF00FF for _ in range(150)}
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint bigint")
    found = {frozenset((r["a"], r["b"])) for r in close_fingerprints(prints, bits).collect()}
    ordered = sorted(values)
    assert found == {
        frozenset((signed(a), signed(b))) for i, a in enumerate(ordered) for b in ordered[i + 1 :]
        if (a ^ b).bit_count() <= bits}


def test_groups_of_documents(spark):
    texts = {4: PROSE, 7: PROSE.upper(), 9: None, 11: "", 12: "one", 13: "other words entirely, far from these"}
    docs = documents(spark, texts).unionByName(spark.createDataFrame(
        [(None, PROSE, "en", "a", 1), (None, "alone here", "en", "a", 1)], documents(spark, {}).schema))
    found = [(r["doc_id"], r["component_id"]) for r in simhash_groups(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(4, 4), (7, 4), (9, 9), (11, 9), (12, 12), (13, 13), (None, 4), (None, None)], key=str)


def test_more_bits_than_anchors_cover(spark):
    with pytest.raises(ValueError):
        simhash_groups(documents(spark, {1: "a"}), bits=4)


def test_visitors_of_stored_fingerprints_are_not_sent_to_every_task(spark, workdir):
    """Each fingerprint visits many anchors, which Spark's size estimate leaves out."""
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{workdir}/prints")
    pairs = close_fingerprints(spark.read.parquet(f"{workdir}/prints"), 2)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[side", plan), plan
