"""Jobs joining the two key-value line streams in 30-second gap sessions.

Left rows are queue records (``left_msgs``, named by kpart and koffset);
right rows are socket lines landed per minute (``right_lines``, named by
file and line number).  Each side is read once per record name.  Time is the
arrival time, ``ingest_ts`` (processing time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import field, split_fields
from rillet.operators import sessions as ops
from rillet.plans import utc_wall_clock
from rillet.sources.queue import records_once
from rillet.sources.tables import read_table

LEFT_IDS = ["kpart", "koffset"]
RIGHT_IDS = ["file_name", "line_no"]


def left_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_once(read_table(spark, data_dir, "left_msgs"), tuple(LEFT_IDS))


def right_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_once(read_table(spark, data_dir, "right_lines"), tuple(RIGHT_IDS))


def parse_key_value(df: DataFrame) -> DataFrame:
    """Add ``key`` and ``value`` (fields 1 and 2); a null or one-field line fails the job."""
    fields = split_fields(F.col("line"), " ")
    bad = F.col("line").isNull() | (F.size(fields) < 2)
    message = F.concat(F.lit("key-value line needs two fields: "), F.coalesce(F.col("line"), F.lit("null")))
    key = F.when(~bad, field(fields, 1)).otherwise(F.raise_error(message).cast("string"))
    value = F.when(~bad, field(fields, 2)).otherwise(F.raise_error(message).cast("string"))
    # The filter checks every line, also where a job only counts rows.
    return df.withColumn("key", key).withColumn("value", value).where(F.col("key").isNotNull())


def first_word_key(df: DataFrame) -> DataFrame:
    """Add ``key``: the text before the line's first space; ``value`` is field 2 when present."""
    fields = split_fields(F.col("line"), " ")
    return df.withColumn("key", F.substring_index(F.col("line"), " ", 1)).withColumn("value", field(fields, 2))


def both_sides(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    parse = parse_key_value if strict else first_word_key
    left = parse(left_records(spark, data_dir))
    right = parse(right_records(spark, data_dir))
    return ops.tagged_union(left, right, LEFT_IDS, RIGHT_IDS)


def sessions(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    return ops.with_sessions(both_sides(spark, data_dir, strict))


# DuckDB form of the session assignment, shared by the statements below.
_SPLIT = (
    "CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END"
)
SESSION_ROWS_SQL = f"""
WITH u AS (
  SELECT 'L' AS side, CAST(kpart AS VARCHAR) || ':' || CAST(koffset AS VARCHAR) AS src, kpart, koffset,
         NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no, ingest_ts, line
  FROM (SELECT DISTINCT kpart, koffset, ingest_ts, line FROM left_msgs)
  UNION ALL
  SELECT 'R', file_name || ':' || CAST(line_no AS VARCHAR), NULL, NULL, file_name, line_no, ingest_ts, line
  FROM (SELECT DISTINCT file_name, line_no, ingest_ts, line FROM right_lines)
), p AS (SELECT *, f[1] AS key, f[2] AS value FROM (SELECT *, {_SPLIT} AS f FROM u)),
g AS (SELECT *, CASE WHEN lag(ingest_ts) OVER w IS NULL
                      OR epoch_us(ingest_ts) - epoch_us(lag(ingest_ts) OVER w) > 30000000 THEN 1 ELSE 0 END AS st
      FROM p WINDOW w AS (PARTITION BY key ORDER BY ingest_ts, side, src)),
s AS (SELECT *, SUM(st) OVER (PARTITION BY key ORDER BY ingest_ts, side, src ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT *, MIN(ingest_ts) OVER (PARTITION BY key, sid) AS session_start FROM s
"""


def parse_key_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left records as (kpart, koffset, key, value); a short or null line fails the job."""
    return parse_key_value(left_records(spark, data_dir)).select("kpart", "koffset", "key", "value")


PARSE_KEY_VALUE_LINES_SQL = f"""
SELECT kpart, koffset, f[1] AS key, f[2] AS value
FROM (SELECT *, {_SPLIT} AS f FROM (SELECT DISTINCT kpart, koffset, line FROM left_msgs))
"""


def nothing_of(parsed: DataFrame) -> DataFrame:
    """No row of ``parsed``, after every line was read and checked (a parsed line always has a value)."""
    return parsed.where(F.col("value").isNull())


def merged_stream_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both streams merged through their own handlers: left emits its key, right emits nothing.

    The right handler still reads and checks every line, copies included.
    """
    left = parse_key_value(left_records(spark, data_dir)).select("kpart", "koffset", "key")
    right = nothing_of(parse_key_value(read_table(spark, data_dir, "right_lines")))
    silent = right.select(F.lit(None).cast("int").alias("kpart"), F.lit(None).cast("bigint").alias("koffset"), "key")
    return left.unionByName(silent)


MERGED_STREAM_KEYS_SQL = f"SELECT kpart, koffset, key FROM ({PARSE_KEY_VALUE_LINES_SQL})"


def session_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every left-right pair of the same key and 30-second session."""
    pairs = ops.session_pairs(sessions(spark, data_dir), LEFT_IDS, RIGHT_IDS)
    return pairs.select(
        "key", "session_start", "left_kpart", "left_koffset", "right_file_name", "right_line_no", "left_value",
        "right_value", "pair",
    )


SESSION_JOIN_PAIRS_SQL = utc_wall_clock(
    f"""
WITH s AS ({SESSION_ROWS_SQL})
SELECT l.key, l.session_start, l.kpart AS left_kpart, l.koffset AS left_koffset, r.file_name AS right_file_name,
       r.line_no AS right_line_no, l.value AS left_value, r.value AS right_value, l.value || ' <=> ' || r.value AS pair
FROM s l JOIN s r ON l.key = r.key AND l.session_start = r.session_start AND l.side = 'L' AND r.side = 'R'
""",
    ['session_start'],
)


def session_cogroup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and session: both sides' values (either may be empty) and a text report."""
    groups = ops.cogroup_report(ops.session_groups(sessions(spark, data_dir)))
    return groups.select("key", "session_start", "session_end", "left_values", "right_values", "report")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and session: time span, rows per side and the number of pairs it joins."""
    return ops.session_counts(sessions(spark, data_dir, strict=False))


_LOOSE_SESSIONS_SQL = SESSION_ROWS_SQL.replace("f[1] AS key", "split_part(line, ' ', 1) AS key")
SESSION_SUMMARY_SQL = utc_wall_clock(
    f"""
SELECT key, session_start, MAX(ingest_ts) + INTERVAL 30 SECOND AS session_end,
       COUNT(*) FILTER (WHERE side = 'L') AS left_rows, COUNT(*) FILTER (WHERE side = 'R') AS right_rows,
       COUNT(*) FILTER (WHERE side = 'L') * COUNT(*) FILTER (WHERE side = 'R') AS pairs
FROM ({_LOOSE_SESSIONS_SQL}) GROUP BY key, session_start
""",
    ['session_start', 'session_end'],
)


def one_sided_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose rows all come from one side, so the join emits nothing for them."""
    counts = ops.session_counts(sessions(spark, data_dir, strict=False))
    one = counts.where((F.col("left_rows") == 0) | (F.col("right_rows") == 0))
    return one.select(
        "key", "session_start", F.when(F.col("right_rows") == 0, "L").otherwise("R").alias("side"),
        (F.col("left_rows") + F.col("right_rows")).alias("rows"),
    )


ONE_SIDED_SESSIONS_SQL = f"""
SELECT key, session_start, CASE WHEN right_rows = 0 THEN 'L' ELSE 'R' END AS side, left_rows + right_rows AS rows
FROM ({SESSION_SUMMARY_SQL}) WHERE left_rows = 0 OR right_rows = 0
"""


def session_per_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every arrival, the session's accumulated left and right values."""
    return ops.per_arrival(sessions(spark, data_dir))


SESSION_COGROUP_REPORT_SQL = utc_wall_clock(
    f"""
WITH g AS (
  SELECT key, session_start, MAX(ingest_ts) + INTERVAL 30 SECOND AS session_end,
         COALESCE(list(value ORDER BY ingest_ts, value) FILTER (WHERE side = 'L'), []) AS left_values,
         COALESCE(list(value ORDER BY ingest_ts, value) FILTER (WHERE side = 'R'), []) AS right_values
  FROM ({SESSION_ROWS_SQL}) GROUP BY key, session_start)
SELECT *, 'Data in stream1: ' || chr(10) || array_to_string(list_transform(left_values, lambda v: key || '<=>' || v || chr(10)), '')
          || 'Data in stream2: ' || chr(10) || array_to_string(list_transform(right_values, lambda v: key || '<=>' || v || chr(10)), '')
          AS report
FROM g
""",
    ['session_start', 'session_end'],
)

SESSION_PER_ARRIVAL_SQL = utc_wall_clock(
    f"""
SELECT side, src, key, ingest_ts AS arrival_ts,
       COALESCE(list(value) FILTER (WHERE side = 'L') OVER w, []) AS left_values,
       COALESCE(list(value) FILTER (WHERE side = 'R') OVER w, []) AS right_values
FROM ({SESSION_ROWS_SQL})
WINDOW w AS (PARTITION BY key, session_start ORDER BY ingest_ts, side, src ROWS UNBOUNDED PRECEDING)
""",
    ['arrival_ts'],
)


def session_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: sessions, largest session in rows and in seconds, and pairs joined in all.

    Sizes the state a live session join holds and shows keys that never pause.
    """
    counts = ops.session_counts(sessions(spark, data_dir, strict=False))
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000 - ops.GAP_SECONDS
    return counts.groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max(F.col("left_rows") + F.col("right_rows")).alias("max_rows"),
        F.max(seconds).alias("max_seconds"),
        F.sum("pairs").alias("pairs"),
    )


SESSION_SIZE_PROFILE_SQL = f"""
SELECT key, COUNT(*) AS sessions, MAX(left_rows + right_rows) AS max_rows,
       MAX((epoch_us(session_end) - epoch_us(session_start)) / 1000000 - 30) AS max_seconds,
       SUM(pairs) AS pairs
FROM ({SESSION_SUMMARY_SQL}) GROUP BY key
"""


def session_gap_sensitivity(spark: SparkSession, data_dir: str, gaps: tuple[int, ...] = (10, 30, 60)) -> DataFrame:
    """Per key and candidate gap: sessions formed and left-right pairs joined.

    Shows how the session count and the join's output react to the gap
    before a gap is chosen.  Each gap is its own skew-safe session scan.
    """
    rows = both_sides(spark, data_dir, strict=False)
    per_gap = []
    for gap in gaps:
        counts = ops.session_counts(ops.with_sessions(rows, gap), gap)
        per_gap.append(counts.groupBy("key").agg(
            F.count(F.lit(1)).alias("sessions"), F.sum("pairs").alias("pairs")
        ).withColumn("gap_seconds", F.lit(int(gap))))
    out = per_gap[0]
    for more in per_gap[1:]:
        out = out.unionByName(more)
    return out.select("key", "gap_seconds", "sessions", "pairs")


def _gap_sql(gap: int) -> str:
    rows = _LOOSE_SESSIONS_SQL.replace("> 30000000", f"> {gap * 1_000_000}")
    return f"""
SELECT key, {gap} AS gap_seconds, COUNT(*) AS sessions, CAST(SUM(l * r) AS BIGINT) AS pairs FROM (
  SELECT key, session_start, COUNT(*) FILTER (WHERE side = 'L') AS l, COUNT(*) FILTER (WHERE side = 'R') AS r
  FROM ({rows}) GROUP BY key, session_start)
GROUP BY key
"""


SESSION_GAP_SENSITIVITY_SQL = " UNION ALL ".join(_gap_sql(g) for g in (10, 30, 60))


def concurrent_sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the most sessions open at one moment and when that many were first open.

    Sizes a service for its peak.  A session is open from its first row to one
    gap after its last; hours that it only reaches into count too.  Null lines
    belong to no session.
    """
    found = ops.with_sessions(both_sides(spark, data_dir, strict=False).where(F.col("key").isNotNull()))
    return ops.peak_per_hour(ops.session_counts(found))


CONCURRENT_SESSIONS_PER_HOUR_SQL = utc_wall_clock(
    f"""
WITH s AS (SELECT session_start AS a, MAX(ingest_ts) + INTERVAL 30 SECOND AS b FROM ({_LOOSE_SESSIONS_SQL}) WHERE key IS NOT NULL GROUP BY key, session_start),
m AS (SELECT a AS t FROM s UNION SELECT unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) FROM s),
n AS (SELECT t, COUNT(*) AS open FROM m JOIN s ON s.a <= m.t AND m.t < s.b GROUP BY t)
SELECT date_trunc('hour', t) AS window_start, MAX(open) AS peak_open, arg_min(t, (-open, t)) AS peak_at FROM n GROUP BY 1
""",
    ['window_start', 'peak_at'],
)
