"""Shared storage for files and tables that a job writes on its way.

Everything goes into a new folder under the session's checkpoint folder
(``spark.checkpoint.dir``), which driver and executors share.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rillet.session import checkpoint_root


def new_folder(spark: SparkSession, job: str) -> str:
    """URI of a folder for one run of ``job``; nothing is created yet."""
    checkpoint_root(spark)
    root = spark.sparkContext.getCheckpointDir()
    if root.startswith("file:/") and not root.startswith("file://"):
        root = "file://" + root.removeprefix("file:")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to shared storage and read back: computed once, and safe when executors are lost."""
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, created where it is missing (for use inside tasks)."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return system, path
