"""Session settings the library relies on.

All dates and date keys are UTC dates, so every job pins the session time zone
to UTC before it builds a plan.  Shared output locations come from the
cluster's ``spark.checkpoint.dir``; a local default is set only when the
setting is absent (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every job expects: UTC dates, adaptive execution with skew handling.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and adaptive execution and make sure a checkpoint folder is known."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def build_session(master: str | None = "local[*]", app: str = "gaugeflow", **conf: str) -> SparkSession:
    """A session with the library's settings; ``master=None`` keeps the one spark-submit gives."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **SESSION_DEFAULTS}
    if master and master.startswith("local"):  # a cluster's own setting fits its size
        settings["spark.sql.shuffle.partitions"] = "8"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it once.

    The folder named by ``spark.checkpoint.dir`` is used; only a local session
    (tests, laptops) without one gets a local folder, since the machines of a
    cluster would not see each other's.  Spark adds its own subfolder when the folder is registered, so
    registration happens only once per session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="gaugeflow-ckpt-"))
    return sc.getCheckpointDir()


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Within the block, a session setting has this value."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield spark
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def co_partitioned_joins(spark: SparkSession):
    """Within the block, let a join reuse a hash partitioning on a subset of its keys.

    Used when one side is a table bucketed on the leading key columns and the
    other side was partitioned the same way: the join then moves no rows.
    Outside such joins Spark's default (all keys) guards against skew.
    """
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        yield spark


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's outputs under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
