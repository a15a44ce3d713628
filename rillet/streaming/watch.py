"""Watching the word topic for a list of phrases."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.phrases import filed_phrases, phrase_filter, possible_phrases
from rillet.session import work_dir
from rillet.sinks.tables import MergedTable
from rillet.sources.tables import read_table
from rillet.streaming.runs import run_once_each, stream_source, table_glob


def _merged(rows: DataFrame) -> DataFrame:
    facts = [F.sum("records").alias("records"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    return rows.groupBy("phrase").agg(*facts)


def _sightings(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, f"{out}/sightings", "phrase string, records long, first_ts timestamp, last_ts timestamp", ["phrase"], _merged)


def phrase_stream(spark: SparkSession, source: str | DataFrame, phrases: DataFrame, text: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Count the records that contain each phrase, and note when the first and last of them arrived.

    The list of phrases is stored with every start; one that is new then is watched from there on.
    """
    table, watched = _sightings(spark, out), work_dir(spark, "phrases")
    filed_phrases(phrases, text).write.parquet(watched)
    filed = spark.read.parquet(watched)
    runs = sorted(row.run for row in filed.select("run").distinct().collect())  # powers of two, so a handful
    known = phrase_filter(filed)

    def run(records: DataFrame, batch_id: int) -> None:
        found = possible_phrases(records, ["ingest_ts"], "line", known, runs)
        seen = found.select("phrase", F.lit(1).cast("long").alias("records"), F.col("ingest_ts").alias("first_ts"), F.col("ingest_ts").alias("last_ts"))
        # Counted before they are compared with the list, so that tasks send each phrase once, not once a record.
        # A semi join would be moved below the counting.
        table.add(_merged(seen).join(filed.select("phrase"), "phrase"), batch_id)

    run_once_each(stream_source(spark, source, "word_msgs", max_files_per_trigger), run, checkpoint)


def read_sightings(spark: SparkSession, out: str, phrases: DataFrame, text: str) -> DataFrame:
    """One row for each phrase, also for those not seen so far."""
    rows = filed_phrases(phrases, text).select("phrase").join(_sightings(spark, out).read(), "phrase", "left")
    return rows.withColumn("records", F.coalesce("records", F.lit(0)))


def phrase_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages of the word topic contain each left text of the text pairs, and when the first and last came."""
    base = work_dir(spark, "phrase-watch")
    out, phrases = os.path.join(base, "phrases"), read_table(spark, data_dir, "text_pairs")
    phrase_stream(spark, table_glob(data_dir, "word_msgs"), phrases, "left_text", out, os.path.join(base, "checkpoint"))
    return read_sightings(spark, out, phrases, "left_text")


PHRASE_WATCH_SQL = """
WITH p AS (SELECT DISTINCT trim(regexp_replace(left_text, ' +', ' ', 'g'), ' ') AS phrase FROM text_pairs),
r AS (SELECT DISTINCT kpart, koffset, ingest_ts, ' ' || trim(regexp_replace(line, ' +', ' ', 'g'), ' ') || ' ' AS line FROM word_msgs)
SELECT phrase, COUNT(line) AS records, timezone('UTC', MIN(ingest_ts)) AS first_ts, timezone('UTC', MAX(ingest_ts)) AS last_ts
FROM p LEFT JOIN r ON contains(r.line, ' ' || phrase || ' ') WHERE phrase <> '' GROUP BY phrase
"""
