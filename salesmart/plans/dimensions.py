"""Dimension tables kept by upserting delivered files, one row per key.

Each upsert writes a complete new version of the dimension next to the previous ones and never
changes a finished version, so readers always see a whole version and a failed upsert leaves the
previous one current. Rows delivered for a key replace the stored row of that key; keys absent
from the delivery keep their row. Replaying a delivery gives a version with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest completed version under ``path``, or None for an empty dimension."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def read_dimension(spark: SparkSession, path: str) -> DataFrame | None:
    version = latest_version(spark, path)
    if version is None:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key; among differing rows of a key the largest one wins, deterministically.

    Partial aggregation combines copies before the shuffle, so a key delivered very many times
    costs one record per task.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.distinct()
    return df.groupBy(key).agg(F.max(F.struct(*others)).alias("_row")).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in others]
    )


def upsert_dimension(spark: SparkSession, path: str, delivery: DataFrame, key: str) -> DataFrame:
    """Upsert ``delivery`` into the dimension at ``path`` keyed by ``key``; returns the new version.

    Values are kept as delivered: no trimming or case change.
    """
    incoming = one_row_per_key(delivery, key)
    current = read_dimension(spark, path)
    merged = incoming if current is None else incoming.unionByName(
        current.select(*delivery.columns).join(incoming.select(key), key, "left_anti")
    )
    version = (latest_version(spark, path) or 0) + 1
    target = f"{path.rstrip('/')}/version={version}"
    merged.select(*delivery.columns).write.mode("overwrite").parquet(target)
    return spark.read.schema(delivery.schema).parquet(target)
