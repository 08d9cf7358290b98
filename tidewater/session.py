"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job relies on: UTC so epoch seconds and window bounds are
# stable, and adaptive execution so joins against small summary tables turn
# into broadcasts only once their measured size is known.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Spark merges small shuffle partitions up to this size.  Its default of 64 MB, compressed, makes tasks that
# sort or group sensor readings hold several million rows.
TASK_INPUT = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "12m")


def bound_tasks(spark: SparkSession) -> None:
    """Let a task take a bounded share of a shuffle, unless the session has a size of its own."""
    setting, size = TASK_INPUT
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, size)


def build_session(master: str | None = None, app_name: str = "tidewater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without one gets a private temporary folder, so that
    tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder "
                "for checkpoints and stream state")
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work root for one run of ``job``."""
    return os.path.join(work_root(spark), "tidewater", job, uuid.uuid4().hex)
