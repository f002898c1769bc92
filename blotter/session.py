"""Session-level helpers: the shared scratch folder and size-checked broadcasts.

Jobs that must materialise data (a written table, a stream checkpoint, a CSV
round trip) write below the cluster's shared checkpoint folder, read from
the session's ``spark.checkpoint.dir`` setting; on a cluster a job fails clearly when it
is missing.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's).

    A session on one machine that names none gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="blotter-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write intermediate "
            "tables need a folder shared by all executors"
        )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/blotter/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint()`` at the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/blotter/rdd")


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    The size check is a bounded count (it stops after ``max_rows + 1`` rows).
    Beyond the bound the DataFrame is returned unchanged and Spark plans a
    shuffle join, with adaptive execution free to switch strategy at runtime.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
