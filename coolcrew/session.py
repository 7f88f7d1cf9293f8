"""Session-level helpers: where jobs write, and a default local session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write snapshots and cut lineage there.  A local session without the
    setting gets a private folder; on a cluster the setting is required, since
    executors don't see the driver's own folders.
    """
    folder = spark.sparkContext.getConf().get(OUTPUT_ROOT_CONF) or spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not folder:
        folder = spark.conf.get("coolcrew.local.output", None)
    if not folder:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError(f"set {OUTPUT_ROOT_CONF} to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="coolcrew-")
        spark.conf.set("coolcrew.local.output", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as stored in the shared folder, without the plan that made it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_folder(spark), "coolcrew-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small extracts (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("coolcrew")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "Asia/Manila")
        .getOrCreate()
    )
