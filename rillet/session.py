"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that write files (key-routed sinks, stream checkpoints, landed tables)
put them under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``).  Only when the session has none, as in a local
test run, is a fresh private folder created and registered as that setting.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rillet") -> SparkSession:
    """A local-mode session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every feed time is a UTC instant and every rendered time is UTC text, so
    the jobs set the zone before they build their plans.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local-mode session gets a private folder,
    created once and registered as its checkpoint folder; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage for this cluster")
        base = tempfile.mkdtemp(prefix="rillet-")
        sc.setCheckpointDir(base)
        current = sc.getCheckpointDir()
    return current.removeprefix("file:")


def cores(spark: SparkSession) -> int:
    """Task slots of the cluster (``defaultParallelism``), with a fallback from the settings."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        fallback = spark.conf.get("spark.sql.shuffle.partitions", "200")
        return int(spark.conf.get("spark.default.parallelism", fallback))


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "rillet-work", f"{job}-{uuid.uuid4().hex[:12]}")
    return path
