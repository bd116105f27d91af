"""Session helpers: a configured SparkSession and per-job working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A SparkSession with adaptive execution on and the UI off.

    On a cluster leave ``master`` unset and let spark-submit decide; the
    shuffle partition count should then be sized to the data (about
    128-256 MB per partition after the largest shuffle).
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Daily loads write many small day folders; keep them spread over tasks.
               .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16KB")
               # A sales record may repeat a key; its last value counts.
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh
    temporary folder is made and registered as the checkpoint folder; on a
    cluster a missing setting is an error, since a machine-local folder is
    not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder for job outputs")
    folder = tempfile.mkdtemp(prefix="ledgerline-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"
