"""Where jobs keep intermediate and demonstration output.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; nothing is written to a
machine-local folder there. Only a local-mode session without that setting gets a fresh local
folder, which is also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF} to a folder every executor can reach before running this job"
        )
    root = tempfile.mkdtemp(prefix="salesmart-")
    sc.setCheckpointDir(root)
    spark.conf.set(_CONF, root)
    return root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    The stored copy survives lost executors and fixes the result of nondeterministic steps.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
