"""Event-time window summaries as streams.

``summary_stream`` is Spark's native form: a 10-second watermark on event
time, 3-second windows, append output (a window is emitted once, in the
micro-batch after the watermark passes its end).

``event_windows_stream`` keeps the stricter per-row rule of the batch job
across micro-batches: each row meets the watermark made of every row that
arrived before it.  Its windows are a table of partial results that add up.
A window shows its on-time rows as soon as they are in; rows that come too
late for it are counted apart, so the summary can be read as published on time
or restated with all rows, and none is lost.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timetext import ms_text, ms_to_ts
from rillet.operators import timedlines
from rillet.operators.eventtime import with_lateness
from rillet.plans import timed as timed_plans
from rillet.session import work_dir
from rillet.sinks.tables import MergedTable
from rillet.streaming.runs import landed_state_partitions, run_available, run_once_each, stream_source, table_glob

def event_time_stream(spark: SparkSession, source: str | DataFrame, delay: str = "10 seconds",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed topic rows as a stream with ``event_ts`` and a declared watermark delay on it.

    Later windowed aggregates on this frame close their windows ``delay``
    behind the highest event time seen.
    """
    records = stream_source(spark, source, "timed_msgs", max_files_per_trigger)
    rows = timedlines.lenient(records).select("kpart", "koffset", "key", ms_to_ts(F.col("ms")).alias("event_ts"))
    return rows.withWatermark("event_ts", delay)


def summary_stream(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, delay: str = "10 seconds",
                   window: str = "3 seconds", max_files_per_trigger: int | None = None) -> None:
    """Per key and event-time window: count, earliest, latest and bounds, emitted once the window closes."""
    records = stream_source(spark, source, "timed_msgs", max_files_per_trigger)
    events = timedlines.lenient(records).withColumn("event_ts", ms_to_ts(F.col("ms")))
    events = events.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["kpart", "koffset"])
    agg = events.groupBy("key", F.window("event_ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("ms").alias("_first"), F.max("ms").alias("_last")
    )
    rows = agg.select(
        "key", "cnt", ms_text(F.col("_first")).alias("earliest"), ms_text(F.col("_last")).alias("latest"),
        F.date_format("w.start", "yyyy-MM-dd HH:mm:ss.SSS").alias("window_start"),
        F.date_format("w.end", "yyyy-MM-dd HH:mm:ss.SSS").alias("window_end"),
    )
    run_available(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint,
                  landed_state_partitions(spark, source, "timed_msgs"))


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(
        "key string, cnt long, earliest string, latest string, window_start string, window_end string"
    ).parquet(out)


WINDOWS = "key string, window_start long, window_end long, cnt long, late_rows long, first long, last long, first_on_time long, last_on_time long"


def _windows(spark: SparkSession, out: str) -> MergedTable:
    keys = ["key", "window_start", "window_end"]
    sums = [F.sum(c).alias(c) for c in ("cnt", "late_rows")]
    ends = [least(c).alias(c) for least, c in ((F.min, "first"), (F.max, "last"), (F.min, "first_on_time"), (F.max, "last_on_time"))]
    return MergedTable(spark, out, WINDOWS, keys, lambda df: df.groupBy(*keys).agg(*sums, *ends))


def event_windows_stream(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, delay_ms: int = 10_000,
                         window_ms: int = 3_000, max_files_per_trigger: int | None = None) -> None:
    """Rate every row's lateness against all earlier arrivals, and add it to its window."""
    table = _windows(spark, out)

    def run(records: DataFrame, batch_id: int) -> None:
        highest = table.versions.facts(batch_id).get("highest")
        parsed = timedlines.lenient(records).select("kpart", "koffset", "ingest_ts", "key", "ms")
        if highest is not None:
            # A row standing for all earlier batches, ordered before every row of this batch.
            parsed = spark.createDataFrame([(-1, -1, None, None, highest)], parsed.schema).unionByName(parsed)
        rows = with_lateness(parsed, "ms", delay_ms, window_ms).where(F.col("kpart") >= 0)
        on_time = F.when(~F.col("is_late"), F.col("ms"))
        parts = rows.select("key", "window_start", "window_end", F.lit(1).cast("long").alias("cnt"), F.col("is_late").cast("long").alias("late_rows"),
                            F.col("ms").alias("first"), F.col("ms").alias("last"), on_time.alias("first_on_time"), on_time.alias("last_on_time"))
        table.add(parts, batch_id, {"highest": parsed.agg(F.max("ms")).first()[0]})

    run_once_each(stream_source(spark, source, "timed_msgs", max_files_per_trigger), run, checkpoint)


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """Windows as their on-time rows made them."""
    rows = _windows(spark, out).read().where("cnt > late_rows")
    return rows.select("key", (F.col("cnt") - F.col("late_rows")).alias("cnt"), *_texts(earliest="first_on_time", latest="last_on_time"))


def read_restated(spark: SparkSession, out: str) -> DataFrame:
    """Windows with all rows, and how many of these were late."""
    return _windows(spark, out).read().select("key", "cnt", "late_rows", *_texts(earliest="first", latest="last"))


def _texts(**times: str) -> list[Column]:
    times |= {"window_start": "window_start", "window_end": "window_end"}
    return [ms_text(F.col(column)).alias(name) for name, column in times.items()]


def _run_windows(spark: SparkSession, data_dir: str) -> str:
    base = work_dir(spark, "event-windows")
    event_windows_stream(spark, table_glob(data_dir, "timed_msgs"), os.path.join(base, "windows"), os.path.join(base, "checkpoint"))
    return os.path.join(base, "windows")


def event_time_summary_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lenient 3-second summary with the topic read as a checkpointed stream."""
    return read_published(spark, _run_windows(spark, data_dir))


def restated_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same windows restated with the rows that came too late for them."""
    return read_restated(spark, _run_windows(spark, data_dir))


EVENT_TIME_SUMMARY_LENIENT_SQL = timed_plans.EVENT_TIME_SUMMARY_LENIENT_SQL
RESTATED_WINDOW_SUMMARY_SQL = timed_plans.RESTATED_WINDOW_SUMMARY_SQL
