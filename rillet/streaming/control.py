"""Keyed events and the control stream that gives them their values, as streams.

Every version of a control value goes into a history table, in whatever order
versions arrive, and an event takes the one in effect when it arrived
(:mod:`rillet.operators.asof`).

``account_totals_stream`` reads both streams in one job.  A control version may
come after events that should have met it; the job then looks up those events
again and corrects the totals by the difference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.asof import as_of_join
from rillet.plans import control as control_plans
from rillet.plans.control import parse_control, parse_events, readable_control, readable_events
from rillet.session import work_dir
from rillet.sinks.tables import MergedTable
from rillet.streaming.runs import run_once_each, stream_source, table_glob

RESULT_SCHEMA = "kpart int, koffset long, name string, number long, ctl_value long"


def control_history(spark: SparkSession, root: str) -> MergedTable:
    """Every version of every control value."""
    schema = "ctl_key long, ctl_value long, version long, ingest_ts timestamp"
    return MergedTable(spark, root, schema, ["ctl_key", "version"], lambda df: df.distinct())


def control_history_stream(spark: SparkSession, source: str | DataFrame, history: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Add each version to the history table, late ones too; a malformed line fails the job."""
    table = control_history(spark, history)
    rows = stream_source(spark, source, "control_msgs", max_files_per_trigger).withColumn("kpart", F.lit(0))

    def run(versions: DataFrame, batch_id: int) -> None:
        table.add(parse_control(versions).select("ctl_key", "ctl_value", "version", "ingest_ts"), batch_id)

    run_once_each(rows, run, checkpoint, offset="version")


def enrichment_stream(spark: SparkSession, source: str | DataFrame, history: str, out: str, checkpoint: str) -> None:
    """Enrich each event micro-batch from the control history, into a folder of its own."""
    table = control_history(spark, history)

    def run(records: DataFrame, batch_id: int) -> None:
        joined = as_of_join(parse_events(records), "number", "ingest_ts", table.read(), "ctl_key", "ingest_ts", "version", ["ctl_value"])
        joined.select("kpart", "koffset", "name", "number", "ctl_value").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_once_each(stream_source(spark, source, "keyed_msgs"), run, checkpoint)


def control_stream_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics read as streams: control history first, then the enriched events."""
    base = work_dir(spark, "control-stream")
    history, out = os.path.join(base, "history"), os.path.join(base, "out")
    control_history_stream(spark, table_glob(data_dir, "control_msgs"), history, os.path.join(base, "cp-control"))
    enrichment_stream(spark, table_glob(data_dir, "keyed_msgs"), history, out, os.path.join(base, "cp-events"))
    return spark.read.schema(RESULT_SCHEMA + ", batch_id long").parquet(out).drop("batch_id")


CONTROL_STREAM_ENRICHMENT_SQL = control_plans.CONTROL_STREAM_ENRICHMENT_SQL


def _totals(spark: SparkSession, root: str) -> MergedTable:
    sums = [F.sum(c).alias(c) for c in ("events", "misses")]
    return MergedTable(spark, root, "name string, window_start timestamp, events long, misses long, value_sum decimal(38,0)", ["name", "window_start"],
                       lambda df: df.groupBy("name", "window_start").agg(*sums, F.sum("value_sum").cast("decimal(38,0)").alias("value_sum")))


def _arrivals(spark: SparkSession, root: str) -> MergedTable:
    """Events as far as a later control version may need them, in order of arrival."""
    keys = ["ingest_ts", "number", "name"]
    return MergedTable(spark, root, "ingest_ts timestamp, number long, name string, n long", keys, lambda df: df.groupBy(*keys).agg(F.sum("n").alias("n")))


def _changes(rows: DataFrame) -> DataFrame:
    """What ``n`` events add to the totals when they meet ``ctl_value``, and counted with the value ``was`` before unless they are ``new``."""
    count, new = F.col("n").cast("decimal(20,0)"), F.col("new").cast("long")
    value, was = (F.coalesce(c, F.lit(0)).cast("decimal(20,0)") for c in ("ctl_value", "was"))
    misses = F.col("ctl_value").isNull().cast("long") - (1 - new) * F.col("was").isNull().cast("long")
    return rows.select("name", F.date_trunc("hour", "ingest_ts").alias("window_start"), (F.col("n") * new).alias("events"),
                       (F.col("n") * misses).alias("misses"), (count * value - count * was).cast("decimal(38,0)").alias("value_sum"))


def account_totals_stream(spark: SparkSession, events: str | DataFrame, control: str | DataFrame, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Total per account and hour the control values that its events met, from both streams in one job.

    Records and versions count once, in whatever order they come.  Lines that
    cannot be read go to ``<out>/unreadable``.
    """
    totals, history, arrivals = _totals(spark, f"{out}/totals"), control_history(spark, f"{out}/history"), _arrivals(spark, f"{out}/arrivals")
    accounts = stream_source(spark, events, "keyed_msgs", max_files_per_trigger)
    updates = stream_source(spark, control, "control_msgs", max_files_per_trigger)
    both = accounts.select(F.concat(F.lit("events "), "kpart").alias("feed"), F.col("koffset").alias("version"), "ingest_ts", "line").union(
        updates.select(F.lit("control").alias("feed"), "version", "ingest_ts", "line"))

    def met(rows: DataFrame, versions: DataFrame) -> DataFrame:
        return as_of_join(rows, "number", "ingest_ts", versions, "ctl_key", "ingest_ts", "version", ["ctl_value"])

    def run(records: DataFrame, batch_id: int) -> None:
        lines = readable_control(records.where("feed = 'control'")), readable_events(records.where("feed <> 'control'"))
        bad = lines[0].where("ctl_key is null").select(*records.columns).union(lines[1].where("number is null").select(*records.columns))
        bad.write.mode("overwrite").parquet(f"{out}/unreadable/batch_id={batch_id}")
        new_versions = lines[0].where("ctl_key is not null").select("ctl_key", "ctl_value", "version", "ingest_ts")
        new_events = lines[1].where("number is not null").groupBy("ingest_ts", "number", "name").agg(F.count("*").alias("n"))
        known = history.read(batch_id)
        first = met(new_events, known.union(new_versions)).withColumns({"was": F.lit(None).cast("long"), "new": F.lit(True)})
        changes = _changes(first)

        earliest = new_versions.agg(F.min("ingest_ts")).first()[0]
        if earliest is not None:
            # usually no event is that young; arrivals are sorted, so older ones are not read
            touched = arrivals.read(batch_id).where(F.col("ingest_ts") >= F.lit(earliest))
            touched = touched.join(new_versions.select(F.col("ctl_key").alias("number")).distinct(), "number", "left_semi")
            before = met(touched, known).withColumnRenamed("ctl_value", "was")
            again = met(before, known.union(new_versions)).where("not (was <=> ctl_value)")
            changes = changes.union(_changes(again.withColumn("new", F.lit(False))))
        totals.add(changes, batch_id)
        history.add(new_versions, batch_id)
        arrivals.add(new_events.select("ingest_ts", "number", "name", "n"), batch_id)

    run_once_each(both, run, checkpoint, part="feed", offset="version")


def read_account_totals(spark: SparkSession, out: str) -> DataFrame:
    """Totals as of the latest micro-batch; ``value_sum`` is null where all events missed."""
    value = F.when(F.col("events") > F.col("misses"), F.col("value_sum")).alias("value_sum")
    return _totals(spark, f"{out}/totals").read().select("name", "window_start", "events", "misses", value)


def live_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and hour of arrival: events, those without a control value, and the sum of the values they met."""
    base = work_dir(spark, "account-totals")
    sources = [table_glob(data_dir, name) for name in ("keyed_msgs", "control_msgs")]
    account_totals_stream(spark, *sources, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    return read_account_totals(spark, os.path.join(base, "out"))


LIVE_ACCOUNT_TOTALS_SQL = control_plans.ACCOUNT_TOTALS_SQL
