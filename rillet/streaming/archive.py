"""A lasting archive of queue topics, filed by topic and arrival day."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans import utc_wall_clock
from rillet.session import work_dir
from rillet.streaming.runs import run_once_each, stream_source, table_glob

TOPICS = ("timed_msgs", "word_msgs", "left_msgs", "keyed_msgs")
RECORD = "kpart int, koffset long, ingest_ts timestamp, msg_key string, line string"
FILED = ["topic", "arrival_day", "batch_id"]


def archive_topics(spark: SparkSession, sources: str | dict[str, str | DataFrame], out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Archive each record of every topic once and unchanged, however late it comes.

    ``sources`` names the source of each topic, or is the folder that the
    topics' tables land in.  Records are filed under
    ``topic=<name>/arrival_day=<date>``, with a folder for each micro-batch
    below, which a repeated micro-batch replaces.
    """
    if isinstance(sources, str):
        sources = {topic: table_glob(sources, topic) for topic in TOPICS}

    def records(topic: str) -> DataFrame:
        rows = stream_source(spark, sources[topic], topic, max_files_per_trigger)
        tag = F.col("msg_key") if "msg_key" in rows.columns else F.lit(None).cast("string")
        return rows.select(F.lit(topic).alias("topic"), "kpart", "koffset", "ingest_ts", tag.alias("msg_key"), "line",
                           F.concat_ws("/", F.lit(topic), "kpart").alias("part"))

    def run(rows: DataFrame, batch_id: int) -> None:
        filed = rows.drop("part").withColumns({"arrival_day": F.to_date("ingest_ts"), "batch_id": F.lit(batch_id)})
        # a day's records stay together, but a large day is written by several tasks
        writer = filed.hint("rebalance", "topic", "arrival_day").write.partitionBy(*FILED)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out)

    run_once_each(reduce(DataFrame.union, map(records, sources)), run, checkpoint, part="part")


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema(f"{RECORD}, topic string, arrival_day date, batch_id long").parquet(out)
    return rows.select("topic", "arrival_day", "kpart", "koffset", "ingest_ts", "msg_key", "line")


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four topics archived as one stream; returns the archive read back."""
    base = work_dir(spark, "topic-archive")
    archive_topics(spark, data_dir, os.path.join(base, "archive"), os.path.join(base, "checkpoint"))
    return read_archive(spark, os.path.join(base, "archive"))


TOPIC_ARCHIVE_SQL = utc_wall_clock(
    " UNION ALL ".join(
        f"SELECT DISTINCT '{topic}' AS topic, CAST(ingest_ts AS DATE) AS arrival_day, kpart, koffset, ingest_ts, "
        f"{'msg_key' if topic == 'word_msgs' else 'NULL::VARCHAR'} AS msg_key, line FROM {topic}"
        for topic in TOPICS
    ),
    ["ingest_ts"],
)
