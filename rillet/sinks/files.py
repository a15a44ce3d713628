"""Text output: plain line files and key-routed folders.

Key-routed output writes one folder per key (``key=<value>/``, Spark's
escaping for unsafe characters; null keys share one default folder).  The
rows are rebalanced on the key before writing: adaptive execution splits a
hot key's rows over several writer tasks and merges small keys, so neither a
hot key nor many small keys makes a straggler or a flood of tiny files.  A
stamped run adds a ``run_ms`` folder level holding one stamp for the whole
run, so a key never spreads over several stamps.

Reads go back through an explicit string schema so that keys such as
``007`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-string-column frame as UTF-8 text, one LF-terminated line per row."""
    df.write.mode(mode).option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back as ``line`` rows (split at LF only)."""
    return spark.read.schema(StructType([StructField("line", StringType(), True)])).option("lineSep", "\n").text(path)


def write_key_routed(df: DataFrame, path: str, run_ms: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``line`` values into one folder per ``key`` (and per run stamp when given)."""
    parts = ["key"]
    out = df.select("key", "line")
    if run_ms is not None:
        out = out.withColumn("run_ms", F.lit(int(run_ms)).cast("bigint"))
        parts.append("run_ms")
    out = out.hint("rebalance", "key")
    out.write.mode(mode).partitionBy(*parts).option("lineSep", "\n").text(path)


def read_key_routed(spark: SparkSession, path: str, stamped: bool = False) -> DataFrame:
    """Read key-routed folders back as (``key``[, ``run_ms``], ``line``) with string keys."""
    fields = [StructField("line", StringType(), True), StructField("key", StringType(), True)]
    if stamped:
        fields.append(StructField("run_ms", LongType(), True))
    return spark.read.schema(StructType(fields)).option("lineSep", "\n").text(path)
