"""Connected components of a graph of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.workspace import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Adds ``m``, the smallest of ``u`` and all its partners, to each link."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(smallest, "u").withColumn("m", F.least("m", "u"))


def connected_components(links: DataFrame) -> DataFrame:
    """Members ``u`` of linked groups with the smallest member ``root`` of their group.

    ``links`` has two columns of ids, in any order and with repeats. Roots themselves and ids without
    links have no row. Every round hooks the partners of an id to the smallest of them: first the
    larger partners, then the smaller ones. The number of rounds grows with the logarithm of the
    longest chain, and the number of links never grows.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v")
    pairs, before = cut_lineage(pairs.distinct()), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hooked = _to_smallest(larger.distinct())
        pairs = hooked.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"),
                                                                 F.col("m").alias("v"))
        )).alias("p")).select("p.*").where("u > v")
        pairs = cut_lineage(pairs.distinct())
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == before:
            return pairs.withColumnRenamed("v", "root")
        before = state
