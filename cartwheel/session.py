"""Session settings and the shared scratch location.

Jobs that stage intermediate tables put them under the folder that the
cluster names in ``spark.checkpoint.dir``; on a cluster that folder is on
shared storage, so a staged table survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwheel", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC; pin the session time zone so dates and hours are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local folder only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged tables")
        root = tempfile.mkdtemp(prefix="cartwheel-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's staged or written tables."""
    return f"{checkpoint_root(spark)}/cartwheel/{label}-{uuid.uuid4().hex[:12]}"
