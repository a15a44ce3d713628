"""Explicit schemas and readers for the landed feed tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
always pass the declared schema, never infer it, so a batch read and a
stream read of the same folder agree column for column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rillet.session import use_utc


#: Landed files are read whatever their modification time.
ANY_AGE = "36500d"


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Record layout of a message-queue feed: partition, offset within it, broker
# append time, and the message text.
QUEUE_RECORD = _schema(
    ("kpart", IntegerType(), False),
    ("koffset", LongType(), False),
    ("ingest_ts", TimestampType(), False),
    ("line", StringType(), True),
)

SCHEMAS: dict[str, StructType] = {
    "timed_msgs": QUEUE_RECORD,
    "word_msgs": _schema(
        ("kpart", IntegerType(), False),
        ("koffset", LongType(), False),
        ("ingest_ts", TimestampType(), False),
        ("msg_key", StringType(), True),
        ("line", StringType(), True),
    ),
    "left_msgs": QUEUE_RECORD,
    "keyed_msgs": QUEUE_RECORD,
    "right_lines": _schema(
        ("file_name", StringType(), False),
        ("line_no", LongType(), False),
        ("ingest_ts", TimestampType(), False),
        ("line", StringType(), True),
    ),
    "control_msgs": _schema(
        ("version", LongType(), False),
        ("ingest_ts", TimestampType(), False),
        ("line", StringType(), True),
    ),
    "staff": _schema(
        ("staff_id", LongType(), False),
        ("name", StringType(), True),
        ("addr", StringType(), True),
        ("age", IntegerType(), True),
        ("height", DoubleType(), True),
        ("salary", DoubleType(), True),
    ),
    "month_lookup": _schema(
        ("ord", LongType(), False),
        ("name", StringType(), True),
        ("months", IntegerType(), True),
    ),
    "month_file": _schema(
        ("line_no", LongType(), False),
        ("line", StringType(), True),
    ),
    "text_pairs": _schema(
        ("pair_id", LongType(), False),
        ("left_text", StringType(), True),
        ("right_text", StringType(), True),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of a folder of Parquet files holding one table's records.

    ``path`` is a folder that new files land in; the file source remembers
    in its checkpoint which files it has read, so a restart reads each file
    once.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
