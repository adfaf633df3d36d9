"""Session settings the order jobs rely on, and where jobs keep their files.

Order times carry no zone and arrival times are UTC, so every job pins the
session time zone to UTC.  Jobs that write (curated zone, serving table,
stream checkpoints) put their files under the shared folder the cluster names
in ``spark.checkpoint.dir``; that folder must be on storage every executor
sees.  Only a local-mode session without that setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "orderlake", **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs expect.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


MIN_PARTITION_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def use_order_settings(spark: SparkSession) -> SparkSession:
    """Pin the settings order results depend on in an existing session.

    Order times are read and labelled in UTC, and timestamps are written as
    Parquet microseconds.  Where the session keeps Spark's default 1 MB floor
    for adaptively merged shuffle partitions, it is lowered to 64 KB: a
    write of a few MB spread over thousands of hour partitions then still
    runs on all cores instead of one task opening every file in turn.
    Shuffles of real size are sized by the advisory partition size as before.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if spark.conf.get(MIN_PARTITION_CONF, "1MB").strip().lower() in ("1mb", "1m", "1048576", "1048576b"):
        spark.conf.set(MIN_PARTITION_CONF, "64KB")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job files, from ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session without it
    gets a new private folder, recorded in the session so later jobs reuse it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; job output and "
                "stream checkpoints must survive the loss of any executor"
            )
        root = tempfile.mkdtemp(prefix="orderlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
