"""Session settings and shared storage locations.

Jobs that persist intermediate tables or streaming state write them under the
folder named by ``spark.checkpoint.dir``, which a cluster points at shared
storage.  The setting is read from the session; only when it is unset in a
local-mode session (a test run, for instance) is a private folder created.  On a
cluster an unset setting is an error rather than a machine-local fallback.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if none is configured."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        # The setting is fixed once the session runs, so a folder chosen here
        # is recorded as the context's checkpoint folder and found there next time.
        chosen = sc.getCheckpointDir()
        if chosen:
            return chosen
        master = sc.master or ""
        if not master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder on shared storage before running this job")
        # Local runs only: every task shares this machine's disk.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="afterhours-checkpoint-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to one run."""
    return shared_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def tune_for_scale(spark: SparkSession) -> None:
    """Turn on adaptive execution and skew handling, unless the session already decided.

    Adaptive execution re-plans joins from measured shuffle sizes (a shuffle join
    whose side turns out small becomes a broadcast join), splits skewed
    partitions and merges small ones.  Shuffles start with several partitions per
    core of the cluster, so that even the largest input gives partitions that fit
    in executor memory; adaptive execution then merges them down to the advisory
    size where the data is smaller.  Settings already present in the session are
    left alone.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(max(200, 4 * cores)),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
