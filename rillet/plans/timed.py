"""Jobs over the event-time topic: ``key,epoch_ms`` lines in queue records.

Every job whose result depends on how often a record appears first keeps
one row per record name (kpart, koffset), since a consumer replay lands
some records twice; distinct counts skip that step, and the feed audit
counts the copies.  Lines are then filtered, split at
commas (trailing empty fields dropped) and parsed strictly (a bad number
fails the job), leniently (a bad or missing number becomes a fixed default
time) or as validation (bad rows set aside with a reason).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.parsing import long_or_null
from rillet.functions.text import field, split_fields
from rillet.functions.timetext import ms_to_ts, ts_to_ms
from rillet.operators import timedlines
from rillet.operators.eventtime import window_start_ms, window_summary, with_lateness
from rillet.operators.scan import sessionize
from rillet.plans import utc_wall_clock
from rillet.session import work_dir
from rillet.sinks.files import read_lines, write_lines
from rillet.sinks.topic import read_topic_files, write_topic_files
from rillet.sources.queue import text_records_once
from rillet.sources.tables import read_table

DELAY_MS = 10_000
WINDOW_MS = 3_000


def timed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-time topic, one row per record."""
    return text_records_once(read_table(spark, data_dir, "timed_msgs"))


def parsed_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records with ``key`` and ``ms`` (default time for a bad or missing number)."""
    return timedlines.lenient(timed_records(spark, data_dir))


def parsed_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records with ``key`` and ``ms``; any bad or missing number fails the job."""
    return timedlines.strict(timed_records(spark, data_dir))


def parsed_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only records whose second field is a valid 64-bit number."""
    return timedlines.valid(timed_records(spark, data_dir))


# DuckDB forms of the shared steps, used by the SQL statements below.
_SPLIT = (
    "CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"
)
_VALID = "(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)"
TIMED_ONCE_SQL = "SELECT DISTINCT kpart, koffset, ingest_ts, line FROM timed_msgs"
TIMED_LENIENT_SQL = f"""
SELECT kpart, koffset, ingest_ts, line, f[1] AS key,
       CASE WHEN {_VALID} THEN CAST(f[2] AS BIGINT) ELSE 1566644148900 END AS ms
FROM (SELECT *, {_SPLIT} AS f FROM ({TIMED_ONCE_SQL})
      WHERE line IS NOT NULL AND line <> '' AND contains(line, ','))
"""
TIMED_VALID_SQL = f"""
SELECT kpart, koffset, ingest_ts, line, f[1] AS key, CAST(f[2] AS BIGINT) AS ms
FROM (SELECT *, {_SPLIT} AS f FROM ({TIMED_ONCE_SQL}) WHERE line IS NOT NULL)
WHERE {_VALID}
"""


def _late_sql(base: str) -> str:
    return f"""
SELECT *, watermark_ AS watermark, (ms - (ms % 3000 + 3000) % 3000) AS window_start,
       (ms - (ms % 3000 + 3000) % 3000) + 3000 - 1 <= watermark_ AS is_late
FROM (SELECT *, GREATEST(0, COALESCE(MAX(ms) OVER (ORDER BY ingest_ts, kpart, koffset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS max_before,
             GREATEST(0, COALESCE(MAX(ms) OVER (ORDER BY ingest_ts, kpart, koffset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS watermark_
      FROM ({base}))
"""


_TEXT = "strftime(epoch_ms({0}), '%Y-%m-%d %H:%M:%S.%g')"


# -- record-level jobs -------------------------------------------------------

def queue_records_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each queue record once, values unchanged (null lines included)."""
    return timed_records(spark, data_dir)


QUEUE_RECORDS_ONCE_SQL = utc_wall_clock(TIMED_ONCE_SQL, ['ingest_ts'])


def timed_lines_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a non-empty line containing a comma, unchanged."""
    return timedlines.keep_delimited(timed_records(spark, data_dir))


TIMED_LINES_FILTER_SQL = utc_wall_clock(f"SELECT * FROM ({TIMED_ONCE_SQL}) WHERE line IS NOT NULL AND line <> '' AND contains(line, ',')", ['ingest_ts'])


def parse_timed_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kpart, koffset, key, ms) with the default time for a bad or missing number."""
    return parsed_lenient(spark, data_dir).select("kpart", "koffset", "key", "ms")


PARSE_TIMED_LINES_LENIENT_SQL = f"SELECT kpart, koffset, key, ms FROM ({TIMED_LENIENT_SQL})"


def parse_timed_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kpart, koffset, key, ms); fails on the first bad or missing number."""
    return parsed_strict(spark, data_dir).select("kpart", "koffset", "key", "ms")


def classify_timed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the first reason it is invalid, or a null reason and its parsed row."""
    rows = timed_records(spark, data_dir)
    fields = split_fields(F.col("line"), ",")
    number = long_or_null(field(fields, 2))
    line = F.col("line")
    reason = (
        F.when(line.isNull(), "null_line")
        .when(line == "", "empty_line")
        .when(~line.contains(","), "no_comma")
        .when(F.size(fields) < 2, "missing_number")
        .when(number.isNull(), "bad_number")
    )
    shaped = rows.withColumn("reason", reason)
    key = F.when(F.col("reason").isin("null_line", "empty_line", "no_comma"), F.lit(None)).otherwise(field(fields, 1))
    return shaped.select(
        "kpart", "koffset", "reason", key.cast("string").alias("key"),
        F.when(F.col("reason").isNull(), number).alias("ms"), "line",
    )


def timed_lines_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rows to a clean table and invalid lines with a reason to a quarantine table.

    Both tables come from one pass: the rows are written once, split by
    destination into ``table=clean`` and ``table=quarantine`` folders.
    Returns both tables read back as one frame.
    """
    out = out_dir or work_dir(spark, "timed-quarantine")
    checked = classify_timed_lines(spark, data_dir)
    dest = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("table", dest).write.partitionBy("table").parquet(out)
    clean = spark.read.schema(checked.schema).parquet(os.path.join(out, "table=clean"))
    bad = spark.read.schema(checked.schema).parquet(os.path.join(out, "table=quarantine"))
    return clean.unionByName(bad)


TIMED_LINES_QUARANTINE_SQL = f"""
SELECT kpart, koffset, reason,
       CASE WHEN reason IN ('null_line', 'empty_line', 'no_comma') THEN NULL ELSE f[1] END AS key,
       CASE WHEN reason IS NULL THEN CAST(f[2] AS BIGINT) END AS ms, line
FROM (SELECT *, CASE WHEN line IS NULL THEN 'null_line' WHEN line = '' THEN 'empty_line'
                     WHEN NOT contains(line, ',') THEN 'no_comma' WHEN len(f) < 2 THEN 'missing_number'
                     WHEN NOT {_VALID} THEN 'bad_number' END AS reason
      FROM (SELECT *, {_SPLIT} AS f FROM ({TIMED_ONCE_SQL})))
"""


def publish_clean_timed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Republish valid records as keyless ``key,ms`` messages; returns the published values."""
    out = out_dir or os.path.join(work_dir(spark, "timed-topic"), "topic")
    valid = parsed_valid(spark, data_dir)
    messages = valid.select(F.concat(F.col("key"), F.lit(","), F.col("ms").cast("string")).alias("value"))
    write_topic_files(messages, out)
    return read_topic_files(spark, out)


PUBLISH_CLEAN_TIMED_LINES_SQL = f"SELECT key || ',' || CAST(ms AS VARCHAR) AS value FROM ({TIMED_VALID_SQL})"


def key_counts_to_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count valid records per key, write ``key<TAB>count`` lines, read them back."""
    out = out_dir or os.path.join(work_dir(spark, "key-counts"), "text")
    counts = parsed_valid(spark, data_dir).groupBy("key").count()
    write_lines(counts.select(F.concat_ws("\t", "key", F.col("count").cast("string")).alias("line")), out)
    return read_lines(spark, out)


KEY_COUNTS_TO_TEXT_SQL = f"SELECT key || chr(9) || CAST(COUNT(*) AS VARCHAR) AS line FROM ({TIMED_VALID_SQL}) GROUP BY key"


def feed_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue partition: records, replayed copies, offset range, missing offsets, time range."""
    raw = read_table(spark, data_dir, "timed_msgs")
    per_record = raw.groupBy("kpart", "koffset").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ingest_ts").alias("_first"), F.max("ingest_ts").alias("_last")
    )
    per_part = per_record.groupBy("kpart").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_n").alias("_rows"),
        F.min("koffset").alias("min_offset"),
        F.max("koffset").alias("max_offset"),
        F.min("_first").alias("first_ingest"),
        F.max("_last").alias("last_ingest"),
    )
    return per_part.select(
        "kpart", "records", (F.col("_rows") - F.col("records")).alias("copies"), "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "first_ingest", "last_ingest",
    )


FEED_PARTITION_AUDIT_SQL = utc_wall_clock(
    """
SELECT kpart, COUNT(DISTINCT koffset) AS records, COUNT(*) - COUNT(DISTINCT koffset) AS copies,
       MIN(koffset) AS min_offset, MAX(koffset) AS max_offset,
       MAX(koffset) - MIN(koffset) + 1 - COUNT(DISTINCT koffset) AS missing,
       MIN(ingest_ts) AS first_ingest, MAX(ingest_ts) AS last_ingest
FROM timed_msgs GROUP BY kpart
""",
    ['first_ingest', 'last_ingest'],
)


# -- event time and lateness -------------------------------------------------

def assign_event_time(spark: SparkSession, data_dir: str, delay: str = "10 seconds") -> DataFrame:
    """Parsed rows with an event-time timestamp and a declared watermark delay."""
    rows = parsed_lenient(spark, data_dir)
    return rows.select("kpart", "koffset", "key", ms_to_ts(F.col("ms")).alias("event_ts")).withWatermark(
        "event_ts", delay
    )


ASSIGN_EVENT_TIME_SQL = f"SELECT kpart, koffset, key, epoch_ms(ms) AS event_ts FROM ({TIMED_LENIENT_SQL})"


def lenient_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_lenient(spark, data_dir).select("kpart", "koffset", "ingest_ts", "key", "ms")
    return with_lateness(rows, "ms", DELAY_MS, WINDOW_MS)


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: highest earlier time, the watermark it met, and whether its window had closed."""
    return lenient_with_lateness(spark, data_dir).select(
        "kpart", "koffset", "key", "ms", "max_before", "watermark", "is_late"
    )


LATENESS_AUDIT_SQL = f"SELECT kpart, koffset, key, ms, max_before, watermark, is_late FROM ({_late_sql(TIMED_LENIENT_SQL)})"


def drop_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose window was still open when they arrived, with an event timestamp."""
    rows = lenient_with_lateness(spark, data_dir).where(~F.col("is_late"))
    return rows.select("kpart", "koffset", "key", ms_to_ts(F.col("ms")).alias("event_ts"))


DROP_LATE_ROWS_SQL = (
    f"SELECT kpart, koffset, key, epoch_ms(ms) AS event_ts FROM ({_late_sql(TIMED_LENIENT_SQL)}) WHERE NOT is_late"
)


def event_time_summary_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 3-second window: count, earliest, latest and bounds of the rows that were on time."""
    rows = lenient_with_lateness(spark, data_dir).where(~F.col("is_late"))
    return window_summary(rows)


_SUMMARY_SQL = """
SELECT key, COUNT(*) AS cnt, {e} AS earliest, {l} AS latest, {s} AS window_start, {w} AS window_end
FROM ({base}) WHERE NOT is_late GROUP BY key, window_start
"""
EVENT_TIME_SUMMARY_LENIENT_SQL = _SUMMARY_SQL.format(
    e=_TEXT.format("MIN(ms)"), l=_TEXT.format("MAX(ms)"), s=_TEXT.format("window_start"),
    w=_TEXT.format("window_start + 3000"), base=_late_sql(TIMED_LENIENT_SQL),
)


RESTATED_WINDOW_SUMMARY_SQL = f"""
SELECT key, COUNT(*) AS cnt, COUNT(*) FILTER (WHERE is_late) AS late_rows, {_TEXT.format("MIN(ms)")} AS earliest, {_TEXT.format("MAX(ms)")} AS latest,
       {_TEXT.format("window_start")} AS window_start, {_TEXT.format("window_start + 3000")} AS window_end
FROM ({_late_sql(TIMED_LENIENT_SQL)}) GROUP BY key, window_start
"""


def event_time_summary_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window summary over strictly parsed rows: a malformed number fails the job."""
    rows = parsed_strict(spark, data_dir).select("kpart", "koffset", "ingest_ts", "key", "ms")
    return window_summary(with_lateness(rows, "ms", DELAY_MS, WINDOW_MS).where(~F.col("is_late")))


def late_rows_side_output(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the window summary and, to a side table, every late row; returns the side table."""
    out = out_dir or work_dir(spark, "late-rows")
    rows = lenient_with_lateness(spark, data_dir)
    window_summary(rows.where(~F.col("is_late"))).write.parquet(os.path.join(out, "summary"))
    late = rows.where(F.col("is_late")).select("kpart", "koffset", "key", "ms", "watermark", "window_start")
    late.write.parquet(os.path.join(out, "late"))
    return spark.read.schema(late.schema).parquet(os.path.join(out, "late"))


LATE_ROWS_SIDE_OUTPUT_SQL = (
    f"SELECT kpart, koffset, key, ms, watermark, window_start FROM ({_late_sql(TIMED_LENIENT_SQL)}) WHERE is_late"
)


def arrival_delay() -> Column:
    """Milliseconds from event time to arrival; a difference beyond 64 bits becomes the nearest 64-bit number."""
    limit = F.when(F.col("ms") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    return F.coalesce(F.try_subtract(ts_to_ms(F.col("ingest_ts")), F.col("ms")), limit)


def key_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: rows, late rows, and the least and greatest arrival delay behind event time."""
    rows = parsed_valid(spark, data_dir).select("kpart", "koffset", "ingest_ts", "key", "ms")
    rows = with_lateness(rows, "ms", DELAY_MS, WINDOW_MS)
    delay = arrival_delay()
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_rows"),
        F.min(delay).alias("min_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
    )


KEY_DELAY_PROFILE_SQL = f"""
SELECT key, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_late) AS late_rows,
       MIN(epoch_ms(ingest_ts) - ms) AS min_delay_ms, MAX(epoch_ms(ingest_ts) - ms) AS max_delay_ms
FROM ({_late_sql(TIMED_VALID_SQL)}) GROUP BY key
"""


def event_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per hour of arrival: record count and approximate 50th, 95th and 99th percentile delay."""
    rows = parsed_valid(spark, data_dir)
    delay = arrival_delay()
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy(F.date_trunc("hour", F.col("ingest_ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("window_start", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                      F.col("_q")[2].alias("p99_ms"))


def approx_distinct_keys_per_minute(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per minute of event time (copies cannot change a distinct count)."""
    raw = read_table(spark, data_dir, "timed_msgs").where(F.col("line").isNotNull())
    fields = split_fields(F.col("line"), ",")
    rows = raw.select(field(fields, 1).alias("key"), long_or_null(field(fields, 2)).alias("ms")).where(
        F.col("ms").isNotNull()
    )
    minute = ms_to_ts(window_start_ms(F.col("ms"), 60_000))
    return rows.groupBy(minute.alias("window_start")).agg(F.approx_count_distinct("key", rsd).alias("est_keys"))


# -- monitoring --------------------------------------------------------------

def late_share_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: parsed rows, rows dropped as late, and the late share.

    Shows when the global watermark ran ahead of the feed (a burst of
    future-dated events makes later on-time rows late).
    """
    rows = lenient_with_lateness(spark, data_dir)
    agg = rows.groupBy(F.date_trunc("hour", "ingest_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_late"), 1)).alias("late_rows")
    )
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


LATE_SHARE_PER_HOUR_SQL = utc_wall_clock(
    f"""
SELECT date_trunc('hour', ingest_ts) AS window_start, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_late) AS late_rows,
       COUNT(*) FILTER (WHERE is_late) / COUNT(*) AS late_share
FROM ({_late_sql(TIMED_LENIENT_SQL)}) GROUP BY 1
""",
    ['window_start'],
)


def key_skew_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` keys by share of valid records, with count, share and rank.

    The feed is skewed by design (one key can carry a large share); this
    report shows how much, which sizes the salting and partition counts.
    """
    counts = parsed_valid(spark, data_dir).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    shares = counts.withColumn("share", F.col("records") / counts.select(F.sum("records")).scalar())
    order = [F.col("records").desc(), F.col("key").asc()]
    # Top-k per task, then a merge of k rows per task: no task sees every key.
    best = shares.select("key", "records", "share").orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


KEY_SKEW_REPORT_SQL = f"""
SELECT key, records, records / SUM(records) OVER () AS share, CAST(rank AS INTEGER) AS rank FROM (
  SELECT key, COUNT(*) AS records, row_number() OVER (ORDER BY COUNT(*) DESC, key) AS rank
  FROM ({TIMED_VALID_SQL}) GROUP BY key)
QUALIFY rank <= 20
"""


def key_skew_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: valid records, the hottest key, its records and its share of the hour.

    Ties go to the smaller key.  The ranking keeps one key per hour inside
    each task before the shuffle (window group limit).
    """
    rows = parsed_valid(spark, data_dir).withColumn("window_start", F.date_trunc("hour", "ingest_ts"))
    per_key = rows.groupBy("window_start", "key").agg(F.count(F.lit(1)).alias("key_records"))
    w = Window.partitionBy("window_start").orderBy(F.col("key_records").desc(), F.col("key").asc())
    hottest = per_key.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    totals = rows.groupBy("window_start").agg(F.count(F.lit(1)).alias("records"))
    out = totals.join(hottest, "window_start")
    return out.select("window_start", "records", F.col("key").alias("top_key"), "key_records",
                      (F.col("key_records") / F.col("records")).alias("share"))


KEY_SKEW_PER_HOUR_SQL = utc_wall_clock(
    f"""
WITH v AS (SELECT date_trunc('hour', ingest_ts) AS window_start, key FROM ({TIMED_VALID_SQL})),
k AS (SELECT window_start, key, COUNT(*) AS key_records,
             row_number() OVER (PARTITION BY window_start ORDER BY COUNT(*) DESC, key) AS r
      FROM v GROUP BY window_start, key),
t AS (SELECT window_start, COUNT(*) AS records FROM v GROUP BY window_start)
SELECT t.window_start, t.records, k.key AS top_key, k.key_records, k.key_records / t.records AS share
FROM t JOIN k ON t.window_start = k.window_start AND k.r = 1
""",
    ['window_start'],
)


def late_key_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` keys by rows dropped as late (lenient parse, global watermark), with their late share.

    Ties go to the smaller key.  Points at sources whose clocks or uplinks
    lag the rest of the feed.
    """
    rows = lenient_with_lateness(spark, data_dir)
    per_key = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_late"), 1)).alias("late_rows")
    ).withColumn("late_share", F.col("late_rows") / F.col("rows"))
    order = [F.col("late_rows").desc(), F.col("key").asc_nulls_first()]
    best = per_key.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


LATE_KEY_REPORT_SQL = f"""
SELECT key, rows, late_rows, late_rows / rows AS late_share, CAST(rank AS INTEGER) AS rank FROM (
  SELECT key, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_late) AS late_rows,
         row_number() OVER (ORDER BY COUNT(*) FILTER (WHERE is_late) DESC, key NULLS FIRST) AS rank
  FROM ({_late_sql(TIMED_LENIENT_SQL)}) GROUP BY key)
WHERE rank <= 20
"""


def feed_gap_report(spark: SparkSession, data_dir: str, min_gap_seconds: int = 300) -> DataFrame:
    """Per queue partition, every stretch of arrival time longer than ``min_gap_seconds`` with no record.

    A gap is a session boundary of the partition's records with that gap, so
    the skew-safe session scan finds them without putting a whole queue
    partition on one task; only the (few) session spans are ordered per
    partition.
    """
    records = timed_records(spark, data_dir).select("kpart", "koffset", "ingest_ts")
    spans = sessionize(records, "kpart", "ingest_ts", min_gap_seconds, tie_cols=["koffset"]).groupBy(
        "kpart", "session_start"
    ).agg(F.max("ingest_ts").alias("_last"))
    w = Window.partitionBy("kpart").orderBy("session_start")
    gaps = spans.withColumn("gap_start", F.lag("_last").over(w)).where(F.col("gap_start").isNotNull())
    seconds = (F.unix_micros("session_start") - F.unix_micros("gap_start")) / 1_000_000
    return gaps.select("kpart", "gap_start", F.col("session_start").alias("gap_end"), seconds.alias("gap_seconds"))


FEED_GAP_REPORT_SQL = utc_wall_clock(
    f"""
SELECT kpart, prev AS gap_start, ingest_ts AS gap_end, (epoch_us(ingest_ts) - epoch_us(prev)) / 1000000 AS gap_seconds
FROM (SELECT kpart, ingest_ts, lag(ingest_ts) OVER (PARTITION BY kpart ORDER BY ingest_ts, koffset) AS prev
      FROM ({TIMED_ONCE_SQL}))
WHERE prev IS NOT NULL AND epoch_us(ingest_ts) - epoch_us(prev) > 300000000
""",
    ["gap_start", "gap_end"],
)
