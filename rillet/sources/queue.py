"""Queue feeds: records named by (partition, offset), possibly replayed.

A consumer replay lands some records twice as exact copies of the whole
row, so every job that counts records first keeps one row per record.  In
batch that is a hash aggregate over the selected columns: copies are equal
rows, so they meet in one task and are merged map-side first, and the
spread is even however skewed the message contents are (the record name is
unique).  Grouping on whole rows keeps the aggregate hash-based; keeping
"any row per name" would need a sort-based aggregate over text buffers.
In a stream the same step keeps the names of all records as its state.

``kafka_records`` is the production source: it maps Kafka's record columns to
the same layout.  It needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_NAME = ("kpart", "koffset")


def records_once(df: DataFrame, name_cols: tuple[str, ...] = RECORD_NAME) -> DataFrame:
    """One row per record: copies of a record (same ``name_cols``) are whole-row duplicates.

    ``df`` must hold the record's columns (any subset that includes
    ``name_cols``); equal rows collapse to one.
    """
    missing = [c for c in name_cols if c not in df.columns]
    if missing:
        raise ValueError(f"record name columns missing: {missing}")
    return df.distinct()


def text_records_once(df: DataFrame, name_cols: tuple[str, ...] = RECORD_NAME) -> DataFrame:
    """Records once, as (name columns, ingest_ts, line)."""
    return records_once(df.select(*name_cols, "ingest_ts", "line"), name_cols)


def stream_records_once(
    df: DataFrame, delay: str = "1 hour", name_cols: tuple[str, ...] = RECORD_NAME
) -> DataFrame:
    """Streaming form of :func:`records_once`.

    Every record counts once, however late it or its copy arrives, so the
    state holds the names of all records.  ``delay`` is the watermark on
    ``ingest_ts`` for windows and sessions that follow.  It is set after the
    duplicates are dropped, as that step would drop late rows with them.
    """
    return df.dropDuplicates(list(name_cols)).withWatermark("ingest_ts", delay)


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of queue records (kpart, koffset, ingest_ts, line)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("partition").alias("kpart"),
        F.col("offset").alias("koffset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("line"),
    )
