"""Session-level helpers: where jobs write, and size-checked broadcasts.

Jobs that persist tables write below the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
can reach.  Each job run takes a fresh sub-folder, so runs never overwrite one
another and nothing is removed behind a reader's back.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and streaming checkpoints.

    The folder is read from ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh private folder (as in tests);
    a cluster session without it is an error, since a machine-local folder
    is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs"
        )
    root = tempfile.mkdtemp(prefix="emporium-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``."""
    return f"{work_root(spark)}/emporium-runs/{job}-{uuid.uuid4().hex[:12]}"


def sized_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only when ``df`` provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unchanged, so the planner falls back to a shuffle join and adaptive
    execution can still switch to a broadcast from measured sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
