"""Row-level helpers that stay balanced when one row stands for very many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies produced from one input row by one task.
COPIES_PER_TASK = 1 << 16


def replicate_rows(df: DataFrame, times: Column, chunk: int = COPIES_PER_TASK) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (none when ``times`` is 0 or NULL).

    Copies are produced in chunks of at most ``chunk`` rows, and the chunks are spread over tasks
    before they are expanded, so a row that stands for a third of a table does not land in one
    task.
    """
    cols = df.columns
    with_times = df.withColumn("_times", times.cast("bigint")).where(F.col("_times") > 0)
    chunks = with_times.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                       F.floor((F.col("_times") - 1) / F.lit(chunk))))
    )
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in cols])
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_times") - F.col("_chunk") * F.lit(chunk))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).select(
        *cols
    )
