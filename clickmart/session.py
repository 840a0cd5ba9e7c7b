"""Where jobs keep intermediate and working tables.

Lineage is cut with reliable checkpoints or with tables written to the
shared folder that the session names in ``spark.checkpoint.dir`` (or that
``SparkContext.setCheckpointDir`` was given). There is no fallback to a
machine-local folder: executors could not share it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/clickmart-{purpose}-{uuid.uuid4().hex[:12]}"
