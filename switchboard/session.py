"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for: adaptive execution (runtime
# coalescing, skew splitting, broadcast only when the measured side is small),
# zone-less wall-clock times, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "switchboard",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Python workers of this machine find the package wherever the session was started.
    builder = builder.config("spark.executorEnv.PYTHONPATH", str(Path(__file__).resolve().parents[1]))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir``.  Only when the setting is
    absent in a local session (a local run or a test) is a private folder
    created and set; on a cluster the setting is required, since a
    machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    folder = current or configured
    if not folder:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder the whole cluster can reach")
        folder = tempfile.mkdtemp(prefix="switchboard-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not current:
        sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job's output.

    Every call gets a new folder, so a job never overwrites a table that a
    plan is still reading.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/switchboard/{name}/{uuid.uuid4().hex}"
