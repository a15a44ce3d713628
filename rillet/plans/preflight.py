"""A check of all feeds before the strict jobs run.

A strict job fails at the first line that it cannot read.  This one finds all
such lines beforehand, by the strict jobs' own rules.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import long_or_null
from rillet.functions.text import field, split_fields
from rillet.plans.control import readable_control, readable_events
from rillet.session import work_dir
from rillet.sources.queue import RECORD_NAME
from rillet.sources.tables import read_table


def _unreadable_time(rows: DataFrame) -> DataFrame:
    number = long_or_null(field(split_fields(F.col("line"), ","), 2))
    # lines without a comma are skipped by the jobs, not read
    return rows.withColumn("bad", F.coalesce(F.col("line").contains(","), F.lit(False)) & number.isNull())


def _short(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bad", F.col("line").isNull() | (F.size(split_fields(F.col("line"), " ")) < 2))


FEEDS = {
    "timed_msgs": (RECORD_NAME, _unreadable_time),
    "left_msgs": (RECORD_NAME, _short),
    "right_lines": (("file_name", "line_no"), _short),
    "keyed_msgs": (RECORD_NAME, lambda rows: readable_events(rows).withColumn("bad", F.col("number").isNull())),
    "control_msgs": (("version",), lambda rows: readable_control(rows).withColumn("bad", F.col("ctl_key").isNull())),
}


def _position(names: tuple[str, ...]) -> Column:
    """The record's name as text, such as ``3:1041`` for an offset of a queue partition."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in names])


def checked_records(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The feed's rows with their ``position`` and whether a strict job would fail on them; copies are not dropped."""
    names, check = FEEDS[feed]
    rows = check(read_table(spark, data_dir, feed))
    return rows.select(F.lit(feed).alias("feed"), _position(names).alias("position"), "ingest_ts", "line", "bad")


def feed_preflight(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per feed and day: records, and how many of them would make a strict job fail.

    Every such record goes to the table ``bad_records`` in ``out_dir``, once, with its feed, position, time and line.
    """
    out = out_dir or work_dir(spark, "preflight")
    rows = None
    for feed in FEEDS:
        checked = checked_records(spark, data_dir, feed)
        rows = checked if rows is None else rows.unionByName(checked)
    rows.where("bad").drop("bad").distinct().write.parquet(os.path.join(out, "bad_records"))
    # only names and verdicts are shuffled to count each record once, not lines
    once = rows.select("feed", "position", F.to_date("ingest_ts").alias("day"), "bad").distinct()
    return once.groupBy("feed", "day").agg(F.count("*").alias("records"), F.count_if("bad").alias("bad_records"))


_FIELDS = "string_split(regexp_replace(line, '{0}+$', ''), '{0}')"
_NO_NUMBER = "NOT COALESCE(regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL, false)"
FEED_PREFLIGHT_SQL = f"""
WITH r AS (
  SELECT DISTINCT 'timed_msgs' AS feed, kpart || ':' || koffset AS at, ingest_ts,
         COALESCE(contains(line, ','), false) AND {_NO_NUMBER.format(_FIELDS.format(",") + "[2]")} AS bad FROM timed_msgs
  UNION ALL SELECT DISTINCT 'left_msgs', kpart || ':' || koffset, ingest_ts, line IS NULL OR len({_FIELDS.format(" ")}) < 2 FROM left_msgs
  UNION ALL SELECT DISTINCT 'right_lines', file_name || ':' || line_no, ingest_ts, line IS NULL OR len({_FIELDS.format(" ")}) < 2 FROM right_lines
  UNION ALL SELECT DISTINCT 'keyed_msgs', kpart || ':' || koffset, ingest_ts, {_NO_NUMBER.format(_FIELDS.format(" ") + "[2]")} FROM keyed_msgs
  UNION ALL SELECT DISTINCT 'control_msgs', CAST(version AS VARCHAR), ingest_ts,
         len(string_split(line, ' ')) IS DISTINCT FROM 2 OR {_NO_NUMBER.format("string_split(line, ' ')[1]")} OR {_NO_NUMBER.format("string_split(line, ' ')[2]")} FROM control_msgs)
SELECT feed, CAST(ingest_ts AS DATE) AS day, COUNT(*) AS records, COUNT(*) FILTER (WHERE bad) AS bad_records FROM r GROUP BY 1, 2
"""
