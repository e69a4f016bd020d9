"""Session construction and the shared working folder.

Jobs that write (log appends, gold tables, stream checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, so a lost executor's work can be redone
from files every node can read.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "subledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are written for.

    Time zone is UTC (months are UTC calendar months), adaptive execution is
    on so shuffle partition counts and join strategies are re-planned at run
    time from real sizes, and skewed join partitions are split.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (per invoice, per customer-month) can outgrow executor memory: keep it in RocksDB.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """Return a fresh folder for one run of a writing job.

    The folder lies under the cluster's shared checkpoint folder.  Only a
    local-mode session without one gets a private temporary folder (a single
    machine is then the whole cluster); any other session must name one.
    """
    base = _configured_checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="subledger-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    if base.startswith("file:"):
        base = base[len("file:"):]
    run = os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return run
