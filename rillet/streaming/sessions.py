"""The two-stream session join as a live stream.

Both line streams are deduplicated by record name, parsed, tagged with their side and unioned; Spark's session
window (30 s gap, so rows exactly one gap apart stay together) collects
each side's values, and in append mode a session is emitted once, after
the watermark passes its end.  A closed session's left values, then its
right values, are expanded to rows, so no row ever holds all its pairs.  State and offsets are in the checkpoint, so a restart repeats
no pair.

``session_rows_stream`` loses no row, however late.  It keeps every row with
its session in a merged table.  A new row, also one from long ago, extends or
joins the sessions that it touches, and only their rows are written again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import sessions as ops
from rillet.plans.sessions import LEFT_IDS, RIGHT_IDS, nothing_of, parse_key_value
from rillet.session import work_dir
from rillet.sinks.tables import MergedTable
from rillet.sources.queue import stream_records_once
from rillet.streaming.runs import run_available, run_once_each, stream_source, table_glob

DEDUP_DELAY = "1 hour"


def session_join_stream(spark: SparkSession, left_source: str | DataFrame, right_source: str | DataFrame, out: str, checkpoint: str,
                        gap: str = "30 seconds", delay: str = DEDUP_DELAY,
                        max_files_per_trigger: int | None = None) -> None:
    left = stream_records_once(stream_source(spark, left_source, "left_msgs", max_files_per_trigger), delay)
    right = stream_records_once(
        stream_source(spark, right_source, "right_lines", max_files_per_trigger), delay, ("file_name", "line_no")
    )
    no_int, no_long, no_text = F.lit(None).cast("int"), F.lit(None).cast("bigint"), F.lit(None).cast("string")
    sides = parse_key_value(left).select(
        F.lit("L").alias("side"), "key", "value", "ingest_ts", "kpart", "koffset",
        no_text.alias("file_name"), no_long.alias("line_no"),
    ).unionByName(parse_key_value(right).select(
        F.lit("R").alias("side"), "key", "value", "ingest_ts", no_int.alias("kpart"), no_long.alias("koffset"),
        "file_name", "line_no",
    ))
    left_item = F.struct("value", "kpart", "koffset")
    right_item = F.struct("value", "file_name", "line_no")
    agg = sides.groupBy("key", F.session_window("ingest_ts", gap).alias("s")).agg(
        F.collect_list(F.when(F.col("side") == "L", left_item)).alias("_l"),
        F.collect_list(F.when(F.col("side") == "R", right_item)).alias("_r"),
    )
    lefts = agg.select("key", F.col("s.start").alias("session_start"), "_r", F.explode("_l").alias("l"))
    rows = lefts.select("key", "session_start", "l", F.explode("_r").alias("r")).select(
        "key", "session_start", F.col("l.kpart").alias("left_kpart"), F.col("l.koffset").alias("left_koffset"),
        F.col("r.file_name").alias("right_file_name"), F.col("r.line_no").alias("right_line_no"),
        F.col("l.value").alias("left_value"), F.col("r.value").alias("right_value"),
        F.concat(F.col("l.value"), F.lit(" <=> "), F.col("r.value")).alias("pair"),
    )
    run_available(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


PAIR_SCHEMA = (
    "key string, session_start timestamp, left_kpart int, left_koffset long, right_file_name string, "
    "right_line_no long, left_value string, right_value string, pair string"
)


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    """Emitted pairs with both records' names."""
    return spark.read.schema(PAIR_SCHEMA).parquet(out)


def stream_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session join over both tables read as streams; returns the pairs of the sessions that closed."""
    base = work_dir(spark, "session-stream")
    out = os.path.join(base, "pairs")
    session_join_stream(spark, table_glob(data_dir, "left_msgs"), table_glob(data_dir, "right_lines"), out,
                        os.path.join(base, "checkpoint"))
    return read_pairs(spark, out).select("key", "session_start", "left_value", "right_value", "pair")


ROW_SCHEMA = (
    "side string, src string, kpart int, koffset long, file_name string, line_no long, key string, value string, "
    "ingest_ts timestamp, session_start timestamp, batch_id long"
)


def _session_rows(spark: SparkSession, out: str) -> MergedTable:
    """Each row with the session that the latest micro-batch put it in."""
    name = ["ingest_ts", "side", "src"]  # time comes first, so that reads of a stretch of time skip the rest
    kept = [f.split()[0] for f in ROW_SCHEMA.split(", ") if f.split()[0] not in name]

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*name).agg(F.max_by(F.struct(*kept), "batch_id").alias("_row")).select(*name, "_row.*")

    return MergedTable(spark, out, ROW_SCHEMA, name, latest)


def session_rows_stream(spark: SparkSession, left_source: str | DataFrame, right_source: str | DataFrame, out: str, checkpoint: str,
                        gap_seconds: int = ops.GAP_SECONDS, max_files_per_trigger: int | None = None) -> None:
    """Put every row of both streams into its gap session, and correct sessions that late rows extend or join."""
    table = _session_rows(spark, out)
    left = parse_key_value(stream_source(spark, left_source, "left_msgs", max_files_per_trigger))
    right = parse_key_value(stream_source(spark, right_source, "right_lines", max_files_per_trigger))
    both = ops.tagged_union(left, right, LEFT_IDS, RIGHT_IDS).withColumns({
        "part": F.concat_ws("/", "side", F.coalesce(F.col("kpart").cast("string"), "file_name")), "at": F.coalesce("koffset", "line_no")})
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")

    def touched(new: DataFrame, stored: DataFrame) -> DataFrame:
        """Sessions with a stored row within the gap of a new one."""
        slot = F.floor(F.unix_seconds("ingest_ts") / (gap_seconds + 1))
        near = new.select("key", F.col("ingest_ts").alias("new_ts"), F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot")).distinct()
        close = F.col("ingest_ts").between(F.col("new_ts") - gap, F.col("new_ts") + gap)
        return stored.withColumn("slot", slot).join(near, ["key", "slot"]).where(close).select("key", "session_start").distinct()

    def run(records: DataFrame, batch_id: int) -> None:
        new = records.drop("part", "at")
        first, last = new.agg(F.min("ingest_ts") - gap, F.max("ingest_ts") + gap).first()
        if first is None:
            return
        stored = table.read(batch_id)
        changed = touched(new, stored.where(F.col("ingest_ts").between(F.lit(first), F.lit(last)))).persist()
        since = changed.agg(F.min("session_start")).first()[0]
        if since is not None:
            rows = stored.where(F.col("ingest_ts") >= F.lit(since)).join(changed, ["key", "session_start"], "left_semi")
            new = new.unionByName(rows.select(*new.columns))
        table.add(ops.with_sessions(new, gap_seconds).withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
        changed.unpersist()

    run_once_each(both, run, checkpoint, part="part", offset="at")


def read_session_pairs(spark: SparkSession, out: str) -> DataFrame:
    """Every left row with every right row of its session, as of the latest micro-batch."""
    return ops.session_pairs(_session_rows(spark, out).read(), LEFT_IDS, RIGHT_IDS)


def restated_session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every left-right pair of the same key and 30-second session, late rows included, with both tables read as streams."""
    base = work_dir(spark, "session-rows")
    out = os.path.join(base, "rows")
    session_rows_stream(spark, table_glob(data_dir, "left_msgs"), table_glob(data_dir, "right_lines"), out, os.path.join(base, "checkpoint"))
    return read_session_pairs(spark, out)


def merged_keys_stream(spark: SparkSession, left_source: str | DataFrame, right_source: str | DataFrame, out: str, checkpoint: str,
                       delay: str = DEDUP_DELAY) -> None:
    """Both line streams connected, each through its own handler: left emits its key, right nothing.

    The right handler still reads and checks every line.
    """
    left = stream_records_once(stream_source(spark, left_source, "left_msgs"), delay)
    right = stream_records_once(stream_source(spark, right_source, "right_lines"), delay, ("file_name", "line_no"))
    emitted = parse_key_value(left).select("kpart", "koffset", "key")
    silent = nothing_of(parse_key_value(right)).select(
        F.lit(None).cast("int").alias("kpart"), F.lit(None).cast("bigint").alias("koffset"), "key"
    )
    run_available(emitted.unionByName(silent).writeStream.format("parquet").option("path", out)
                  .outputMode("append"), checkpoint)
