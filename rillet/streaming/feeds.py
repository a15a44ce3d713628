"""Streaming ingestion of queue feeds: records once, and a stream queried as a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rillet.plans import utc_wall_clock
from rillet.session import work_dir
from rillet.sources.queue import stream_records_once
from rillet.streaming.runs import run_available, run_once_each, stream_source, table_glob

DEDUP_DELAY = "1 hour"


def ingest_records_once(spark: SparkSession, source: str | DataFrame, name: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Write each queue record once to a Parquet table with a folder for each micro-batch."""

    def run(records: DataFrame, batch_id: int) -> None:
        records.select("kpart", "koffset", "ingest_ts", "line").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_once_each(stream_source(spark, source, name, max_files_per_trigger), run, checkpoint)


def queue_records_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-time topic read as a checkpointed stream, each record once; returns the landed table."""
    base = work_dir(spark, "records-once")
    out = os.path.join(base, "records")
    ingest_records_once(spark, table_glob(data_dir, "timed_msgs"), "timed_msgs", out, os.path.join(base, "checkpoint"))
    return spark.read.schema("kpart int, koffset long, ingest_ts timestamp, line string, batch_id long").parquet(out).drop("batch_id")


def stream_as_table(spark: SparkSession, source: str | DataFrame, name: str, view: str, out: str, checkpoint: str,
                    delay: str = DEDUP_DELAY) -> None:
    """Register a record stream as a named view, select every row with SQL, emit as inserts only."""
    stream_records_once(stream_source(spark, source, name), delay).createOrReplaceTempView(view)
    rows = spark.sql(f"SELECT kpart, koffset, line FROM {view}")
    run_available(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def stream_as_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed topic queried as a table and emitted in append mode; returns the emitted rows."""
    base = work_dir(spark, "stream-table")
    out = os.path.join(base, "rows")
    stream_as_table(spark, table_glob(data_dir, "keyed_msgs"), "keyed_msgs", "keyed_stream", out,
                    os.path.join(base, "checkpoint"))
    return spark.read.schema("kpart int, koffset long, line string").parquet(out)


QUEUE_RECORDS_ONCE_SQL = utc_wall_clock("SELECT DISTINCT kpart, koffset, ingest_ts, line FROM timed_msgs", ['ingest_ts'])
STREAM_AS_TABLE_APPEND_SQL = "SELECT DISTINCT kpart, koffset, line FROM keyed_msgs"
