"""Streaming word counts: running totals upserted into a hash, and windowed counts.

Each record counts once, however late it or a copy of it arrives.  Offsets,
what was read and the words' totals are kept beside the checkpoint, so a stopped
job resumes without recounting.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.scan import scan_partitions
from rillet.operators.words import tokens
from rillet.session import work_dir
from rillet.sinks.kv import FileHash
from rillet.sinks.tables import MergedTable
from rillet.streaming.runs import run_once_each, stream_source, table_glob

HASH_NAME = "word_counts"


def _word_totals(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, out, "word string, total long", ["word"], lambda df: df.groupBy("word").agg(F.sum("total").alias("total")))


def _totals_stream(spark: SparkSession, source: str | DataFrame, totals: MergedTable, publish: Callable[[DataFrame, int], None],
                   checkpoint: str, max_files_per_trigger: int | None) -> None:
    """Add each micro-batch to the words' ``totals``, and ``publish`` its words with their ``old`` and new ``total``."""

    def run(records: DataFrame, batch_id: int) -> None:
        more = tokens(records, keep=()).groupBy("word").agg(F.count("*").alias("total")).persist()
        before = totals.read(batch_id).withColumnRenamed("total", "before")
        old = F.coalesce("before", F.lit(0))
        publish(more.join(before, "word", "left").select("word", old.alias("old"), (old + F.col("total")).alias("total")), batch_id)
        totals.add(more, batch_id)
        more.unpersist()

    run_once_each(stream_source(spark, source, "word_msgs", max_files_per_trigger), run, checkpoint)


def running_counts_to_hash(spark: SparkSession, source: str | DataFrame, store: FileHash | str | None, checkpoint: str,
                           writer: Callable[[DataFrame, int], None] | None = None, max_files_per_trigger: int | None = None) -> None:
    """Running count per token; each micro-batch upserts changed totals as text.

    ``writer`` overrides the sink (for example a Redis hash writer); by
    default the totals go to ``store``, a hash or the folder to keep one in.
    """
    if isinstance(store, str):
        store = FileHash(store, HASH_NAME)
    sink = writer or store.writer("word", "total")
    _totals_stream(spark, source, _word_totals(spark, f"{checkpoint}/totals"), sink, checkpoint, max_files_per_trigger)


def read_hash_totals(spark: SparkSession, store: FileHash) -> DataFrame:
    """The hash content as (word, total text)."""
    return store.read(spark).select(F.col("field").alias("word"), F.col("value").alias("total"))


def queue_word_count_to_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the word topic, keep running counts, upsert totals into one hash; returns the hash."""
    base = work_dir(spark, "word-hash")
    store = FileHash(os.path.join(base, "store"), HASH_NAME)
    running_counts_to_hash(spark, table_glob(data_dir, "word_msgs"), store, os.path.join(base, "checkpoint"))
    return read_hash_totals(spark, store)


SPAN = 60  # window lengths that are counted together


def _window_steps(spark: SparkSession, out: str) -> MergedTable:
    """Counts for each word and step of a window's slide; they add up."""
    return MergedTable(spark, out, "step timestamp, word string, n long", ["step", "word"],
                       lambda df: df.groupBy("step", "word").agg(F.sum("n").alias("n")))


def windowed_counts_stream(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, size: str,
                           slide: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Counts per arrival-time window and token, kept in a table that later rows correct.

    The table holds counts per step of the ``slide``, from which any window
    follows, so a token is stored once however many windows hold it.  A record
    that comes late, by whatever time, changes the windows it belongs to.
    """
    table = _window_steps(spark, out)

    def run(records: DataFrame, batch_id: int) -> None:
        step = F.window("ingest_ts", slide or size)["start"].alias("step")
        table.add(tokens(records, keep=("ingest_ts",)).select(step, "word", F.lit(1).cast("long").alias("n")), batch_id, {"size": size, "slide": slide or size})

    run_once_each(stream_source(spark, source, "word_msgs", max_files_per_trigger), run, checkpoint)


def read_windowed_counts(spark: SparkSession, out: str) -> DataFrame:
    """All windows as of the latest micro-batch, those still open included.

    Steps are dealt out by word and span of time, and become windows only
    there, so the many windows of a step are never shuffled.  A step whose
    windows begin in two spans goes to both.
    """
    table = _window_steps(spark, out)
    facts = table.versions.facts()
    size, slide = facts.get("size", "1 second"), facts.get("slide", "1 second")
    width = F.expr(f"INTERVAL {size}")
    span_us = F.unix_micros(F.timestamp_micros(F.lit(0)) + width) * SPAN

    def span(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / span_us)

    parts = table.parts()
    steps = parts.withColumn("span", F.explode(F.sequence(span(F.col("step") - width), span(F.col("step")))))
    dealt = steps.repartition(4 * scan_partitions(parts), "word", "span")  # windows take several times the room of steps
    starts = F.expr(f"sequence(step, step - INTERVAL {size} + INTERVAL 1 MICROSECOND, -INTERVAL {slide})")
    windows = dealt.withColumn("window_start", F.explode(starts)).where(span(F.col("window_start")) == F.col("span"))
    counts = windows.groupBy("word", "span", "window_start").agg(F.sum("n").alias("count"))
    return counts.select("window_start", (F.col("window_start") + width).alias("window_end"), "word", "count")


def tumbling_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Tokens of the word topic per window of arrival time, read as a stream."""
    base = work_dir(spark, "word-windows")
    out = os.path.join(base, "counts")
    windowed_counts_stream(spark, table_glob(data_dir, "word_msgs"), out, os.path.join(base, "checkpoint"), size, slide)
    return read_windowed_counts(spark, out)


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for windows of five seconds that start every second."""
    return tumbling_word_count(spark, data_dir, slide="1 second")


def _histogram(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, f"{out}/histogram", "total long, words long", ["total"],
                       lambda df: df.groupBy("total").agg(F.sum("words").alias("words")).where("words <> 0"))


def count_histogram_stream(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """How many words have occurred once, twice and so on, corrected with every micro-batch.

    A word whose total changes is taken from its old total and added to its
    new one.  Readers of the histogram never touch the table of words.
    """
    histogram = _histogram(spark, out)

    def publish(changed: DataFrame, batch_id: int) -> None:
        moves = changed.selectExpr("inline(array(named_struct('total', total, 'words', 1L), named_struct('total', old, 'words', -1L)))")
        histogram.add(moves.where("total > 0"), batch_id)

    _totals_stream(spark, source, _word_totals(spark, f"{checkpoint}/totals"), publish, checkpoint, max_files_per_trigger)


def read_count_histogram(spark: SparkSession, out: str) -> DataFrame:
    """For each total that a word has, how many words have it."""
    return _histogram(spark, out).read()


def live_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the word topic by how often they have occurred, read as a stream."""
    base = work_dir(spark, "count-histogram")
    out = os.path.join(base, "counts")
    count_histogram_stream(spark, table_glob(data_dir, "word_msgs"), out, os.path.join(base, "checkpoint"))
    return read_count_histogram(spark, out)


QUEUE_WORD_COUNT_TO_HASH_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM (SELECT DISTINCT kpart, koffset, line FROM word_msgs) WHERE line IS NOT NULL)
SELECT w AS word, CAST(COUNT(*) AS VARCHAR) AS total FROM (SELECT unnest(f) AS w FROM t) GROUP BY w
"""
LIVE_COUNT_HISTOGRAM_SQL = f"SELECT CAST(total AS BIGINT) AS total, COUNT(*) AS words FROM ({QUEUE_WORD_COUNT_TO_HASH_SQL}) GROUP BY 1"
