"""Keyed events enriched from a changing control stream, and control snapshots.

Control lines are ``ctl_key ctl_value`` (two 64-bit integers separated by a
single space), numbered by ``version`` in arrival order.  Event lines are
``name number``; each event takes the control value for its number as of
its own arrival.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import long_or_fail, long_or_null
from rillet.functions.text import field, split_fields
from rillet.operators.asof import as_of_join
from rillet.plans import utc_wall_clock
from rillet.sources.queue import text_records_once
from rillet.sources.tables import read_table

CONTROL_LINE = r"^[+-]?[0-9]+ [+-]?[0-9]+\z"
DEFAULT_AS_OF = datetime(2026, 3, 5, 12, 0, 0, tzinfo=timezone.utc)


def parse_control(df: DataFrame) -> DataFrame:
    """Add ``ctl_key`` and ``ctl_value``; a line that is not two integers fails the job."""
    ok = F.coalesce(F.col("line").rlike(CONTROL_LINE), F.lit(False))
    checked = F.when(ok, F.col("line")).otherwise(
        F.raise_error(F.concat(F.lit("malformed control line: "), F.coalesce(F.col("line"), F.lit("null"))))
    )
    parts = F.split(checked, " ")
    rows = df.withColumn("ctl_key", long_or_fail(parts[0], "control key")).withColumn(
        "ctl_value", long_or_fail(parts[1], "control value")
    )
    # The filter checks every line, whichever columns a job keeps.
    return rows.where(F.col("ctl_key").isNotNull() & F.col("ctl_value").isNotNull())


def readable_control(df: DataFrame) -> DataFrame:
    """Add ``ctl_key`` and ``ctl_value``, both null where the line is not two 64-bit integers with a space between."""
    parts = F.when(F.col("line").rlike(CONTROL_LINE), F.split("line", " "))
    both = long_or_null(parts[0]).isNotNull() & long_or_null(parts[1]).isNotNull()
    return df.withColumns({name: F.when(both, long_or_null(parts[k])) for k, name in enumerate(("ctl_key", "ctl_value"))})


def control_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_control(read_table(spark, data_dir, "control_msgs"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The highest-version row per control key."""
    latest = F.max_by(F.struct("ctl_value", "version", "ingest_ts"), "version")
    return rows.groupBy("ctl_key").agg(latest.alias("_l")).select(
        "ctl_key", "_l.ctl_value", "_l.version", F.col("_l.ingest_ts").alias("updated_ts")
    )


def control_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current control map: latest value per key, its version and update time."""
    return latest_per_key(control_rows(spark, data_dir))


_CONTROL_SQL = """
SELECT version, ingest_ts, CAST(split_part(line, ' ', 1) AS BIGINT) AS ctl_key,
       CAST(split_part(line, ' ', 2) AS BIGINT) AS ctl_value FROM control_msgs
"""
CONTROL_LATEST_SNAPSHOT_SQL = utc_wall_clock(
    f"""
SELECT ctl_key, arg_max(ctl_value, version) AS ctl_value, MAX(version) AS version, arg_max(ingest_ts, version) AS updated_ts
FROM ({_CONTROL_SQL}) GROUP BY ctl_key
""",
    ['updated_ts'],
)


def control_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The control map as it stood at ``as_of``: keys first set later are absent.

    The time applies inside the aggregate, so a malformed line after it still fails the job.
    """
    version = F.when(F.col("ingest_ts") <= F.lit(as_of), F.col("version"))
    latest = F.max_by(F.struct("ctl_value", "version"), version)
    rows = control_rows(spark, data_dir).groupBy("ctl_key").agg(latest.alias("_l"), F.max(version).alias("_v"))
    return rows.where(F.col("_v").isNotNull()).select("ctl_key", "_l.ctl_value", "_l.version")


CONTROL_SNAPSHOT_AS_OF_SQL = f"""
SELECT ctl_key, arg_max(ctl_value, version) AS ctl_value, MAX(version) AS version
FROM ({_CONTROL_SQL}) WHERE ingest_ts <= TIMESTAMPTZ '2026-03-05 12:00:00+00' GROUP BY ctl_key
"""


def parse_events(df: DataFrame) -> DataFrame:
    """Add ``name`` and ``number``; a null line, a missing number or a non-integer fails the job."""
    fields = split_fields(F.col("line"), " ")
    number = long_or_fail(field(fields, 2), "event number")
    # The name carries the same check, so a job keeping only names still fails on a bad line.
    name = F.when(number.isNotNull(), field(fields, 1))
    return df.withColumn("name", name).withColumn("number", number)


def readable_events(df: DataFrame) -> DataFrame:
    """Add ``name`` and ``number``, both null where the line has no 64-bit integer as its second field."""
    fields = split_fields(F.col("line"), " ")
    number = long_or_null(field(fields, 2))
    return df.withColumns({"name": F.when(number.isNotNull(), field(fields, 1)), "number": number})


def control_stream_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed event with the control value its number mapped to when the event arrived."""
    events = parse_events(text_records_once(read_table(spark, data_dir, "keyed_msgs")))
    control = control_rows(spark, data_dir).select("ctl_key", "ctl_value", "version", "ingest_ts")
    joined = as_of_join(events, "number", "ingest_ts", control, "ctl_key", "ingest_ts", "version", ["ctl_value"])
    return joined.select("kpart", "koffset", "name", "number", "ctl_value")


CONTROL_STREAM_ENRICHMENT_SQL = f"""
WITH e AS (
  SELECT kpart, koffset, ingest_ts, split_part(line, ' ', 1) AS name, CAST(split_part(line, ' ', 2) AS BIGINT) AS number
  FROM (SELECT DISTINCT kpart, koffset, ingest_ts, line FROM keyed_msgs)
), c AS ({_CONTROL_SQL})
SELECT e.kpart, e.koffset, e.name, e.number,
       (SELECT arg_max(c.ctl_value, c.version) FROM c WHERE c.ctl_key = e.number AND c.ingest_ts <= e.ingest_ts) AS ctl_value
FROM e
"""


def control_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per control version: when it arrived, how many events used it, and the delay to the first one.

    An event uses the version of its number in effect at its arrival (the
    same as-of rule as the enrichment); as a report, it skips event lines
    without a valid number instead of failing.  Versions no event used have
    zero events and a null delay.
    """
    records = text_records_once(read_table(spark, data_dir, "keyed_msgs"))
    number = long_or_null(field(split_fields(F.col("line"), " "), 2))
    events = records.select("ingest_ts", number.alias("number")).where(F.col("number").isNotNull())
    control = control_rows(spark, data_dir).select("ctl_key", "ctl_value", "version", "ingest_ts")
    used = as_of_join(events.select("number", "ingest_ts"), "number", "ingest_ts",
                      control.withColumnRenamed("version", "used_version"), "ctl_key", "ingest_ts", "used_version",
                      ["used_version"])
    per_version = used.where(F.col("used_version").isNotNull()).groupBy("used_version").agg(
        F.count(F.lit(1)).alias("events"), F.min("ingest_ts").alias("_first")
    )
    joined = control.join(per_version, control["version"] == per_version["used_version"], "left")
    delay = (F.unix_millis("_first") - F.unix_millis("ingest_ts"))
    return joined.select(
        "ctl_key", "version", F.col("ingest_ts").alias("updated_ts"),
        F.coalesce(F.col("events"), F.lit(0)).alias("events"), delay.alias("first_use_delay_ms"),
    )


CONTROL_UPDATE_LAG_SQL = utc_wall_clock(
    f"""
WITH e AS (
  SELECT ingest_ts, TRY_CAST(f[2] AS BIGINT) AS number
  FROM (SELECT ingest_ts, string_split(regexp_replace(line, ' +$', ''), ' ') AS f
        FROM (SELECT DISTINCT kpart, koffset, ingest_ts, line FROM keyed_msgs) WHERE line IS NOT NULL)
  WHERE regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
), c AS ({_CONTROL_SQL}),
u AS (SELECT e.ingest_ts,
             (SELECT MAX(c.version) FROM c WHERE c.ctl_key = e.number AND c.ingest_ts <= e.ingest_ts) AS v
      FROM e),
g AS (SELECT v, COUNT(*) AS events, MIN(ingest_ts) AS first_ts FROM u WHERE v IS NOT NULL GROUP BY v)
SELECT c.ctl_key, c.version, c.ingest_ts AS updated_ts, COALESCE(g.events, 0) AS events,
       epoch_ms(g.first_ts) - epoch_ms(c.ingest_ts) AS first_use_delay_ms
FROM c LEFT JOIN g ON c.version = g.v
""",
    ['updated_ts'],
)


def control_churn_per_hour(spark: SparkSession, data_dir: str, young: str = "60 seconds") -> DataFrame:
    """Per hour of arrival: control updates, events, and how many events met a value younger than ``young``.

    Shows how soon events use what the control stream changes, to choose how
    fresh a cached control map must be.  Lines that cannot be read count as
    updates or events, but set or meet no value.
    """
    hour = F.date_trunc("hour", "ingest_ts").alias("window_start")
    updates = read_table(spark, data_dir, "control_msgs")
    control = readable_control(updates).where(F.col("ctl_key").isNotNull()).withColumn("updated_ts", F.col("ingest_ts"))
    events = readable_events(text_records_once(read_table(spark, data_dir, "keyed_msgs"))).select("number", "ingest_ts")
    met = as_of_join(events, "number", "ingest_ts", control, "ctl_key", "ingest_ts", "version", ["updated_ts"])
    is_young = F.coalesce(F.col("updated_ts") > F.col("ingest_ts") - F.expr(f"INTERVAL {young}"), F.lit(False))
    rows = updates.select(hour, F.lit(1).alias("u"), F.lit(0).alias("e"), F.lit(0).alias("y")).union(
        met.select(hour, F.lit(0), F.lit(1), is_young.cast("int")))
    sums = rows.groupBy("window_start").agg(F.sum("u").alias("updates"), F.sum("e").alias("events"), F.sum("y").alias("young_events"))
    return sums.withColumn("young_share", F.when(F.col("events") > 0, F.col("young_events") / F.col("events")))


_READABLE_SQL = """
WITH e AS (
  SELECT ingest_ts, f[1] AS name, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS number
  FROM (SELECT ingest_ts, string_split(regexp_replace(line, ' +$', ''), ' ') AS f
        FROM (SELECT DISTINCT kpart, koffset, ingest_ts, line FROM keyed_msgs))
), c AS (
  SELECT version, ingest_ts, TRY_CAST(split_part(line, ' ', 1) AS BIGINT) AS k, TRY_CAST(split_part(line, ' ', 2) AS BIGINT) AS v FROM control_msgs
  WHERE regexp_full_match(line, '[+-]?[0-9]+ [+-]?[0-9]+') AND k IS NOT NULL AND v IS NOT NULL
), m AS (
  SELECT *, (SELECT arg_max({'ts': c.ingest_ts, 'value': c.v}, c.version) FROM c WHERE c.k = e.number AND c.ingest_ts <= e.ingest_ts) AS met FROM e
)"""
CONTROL_CHURN_PER_HOUR_SQL = utc_wall_clock(
    _READABLE_SQL + """, r AS (
  SELECT date_trunc('hour', ingest_ts) AS h, 1 AS u, 0 AS e, 0 AS y FROM control_msgs
  UNION ALL SELECT date_trunc('hour', ingest_ts), 0, 1, CASE WHEN met.ts > ingest_ts - INTERVAL 60 SECOND THEN 1 ELSE 0 END FROM m)
SELECT h AS window_start, SUM(u) AS updates, SUM(e) AS events, SUM(y) AS young_events,
       CASE WHEN SUM(e) > 0 THEN SUM(y) / SUM(e) END AS young_share
FROM r GROUP BY h
""",
    ['window_start'],
)
ACCOUNT_TOTALS_SQL = utc_wall_clock(
    _READABLE_SQL + """
SELECT name, date_trunc('hour', ingest_ts) AS window_start, COUNT(*) AS events, COUNT(*) FILTER (WHERE met IS NULL) AS misses, SUM(met.value) AS value_sum
FROM m WHERE number IS NOT NULL GROUP BY 1, 2
""",
    ['window_start'],
)
