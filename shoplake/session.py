"""Session settings and the shared working folder of the jobs.

Jobs that write tables (silver and gold partitions, the serving table, landed
JSON Lines, stream progress) put them under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``, so that every executor sees them and a lost
executor never takes the only copy with it. A folder is chosen here only when
the session has none and runs in local mode, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Parts of a shuffle over a cleaned table, before small ones are merged.
LEAST_SHARES = 200
_LOCAL_FALLBACK: dict[int, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC wall clock, adaptive execution, Arrow batches of bounded size.

    Tasks that write by day keep a file open for each of up to 64 days, instead of
    sorting all their rows by day first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "64")
    return spark


def small_shares(spark: SparkSession) -> SparkSession:
    """Deal shuffled rows into at least ``LEAST_SHARES`` parts, which adaptive execution merges up to its target size.

    A task's memory then follows that size, and not the size of the table.
    """
    shares = max(LEAST_SHARES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(shares))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a folder is created
    once per process and registered as the checkpoint folder. On a cluster
    the setting is required, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "shoplake keeps its working tables there"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="shoplake-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/shoplake/{job}-{uuid.uuid4().hex[:12]}"
