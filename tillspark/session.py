"""Session set-up and the shared work folder.

Reports are defined over UTC days and months, so every job pins the session
time zone to UTC. Jobs that write tables (exports, batch postings, stream
sinks) write under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_BYTES = 4 << 20

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillspark", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render and read timestamps in UTC, the time zone all reports use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python a few megabytes at a time. By row count alone, a batch grows with the length of its texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because the folder does not exist yet or holds no file."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered, as a test session needs. On a cluster the setting
    is required: a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="tillspark-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
