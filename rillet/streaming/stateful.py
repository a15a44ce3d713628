"""Custom stateful stream operators with ``applyInPandasWithState``.

Both keep per-key state across micro-batches and emit output for every
input row in arrival order:

- ``per_arrival_stream``: a 30-second gap session per key over both line
  streams; every arrival re-emits the session's values so far (earlier
  contents repeat).  The state is the session's last time and its two value
  lists, as large as the open session; an event-time timeout one gap after
  the last row drops it once the watermark passes, so closed sessions cost
  nothing.
- ``changelog_stream``: the running word-count table's changes, record by
  record: a retract row with the old total (unless the word is new) and an
  add row with the new total.  The state is one total per word.

Within a micro-batch each key's rows are sorted by arrival before they are
applied.  A key's rows in one micro-batch are processed in one task, so the
micro-batch size (files or offsets per trigger) bounds a hot key's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.operators.words import tokens
from rillet.plans.sessions import parse_key_value
from rillet.sources.queue import stream_records_once
from rillet.streaming.runs import run_available, stream_source

DEDUP_DELAY = "1 hour"

PER_ARRIVAL_SCHEMA = (
    "side string, src string, key string, arrival_ts timestamp, left_values array<string>, right_values array<string>"
)
SESSION_STATE = "last_us long, left_values array<string>, right_values array<string>"


def _per_arrival(gap_us: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.sort_values(["_t_us", "side", "src"], kind="stable")
        last, left, right = None, [], []
        if state.exists:
            last, left, right = state.get[0], list(state.get[1]), list(state.get[2])
        out = []
        for side, src, ts, t_us, value in zip(rows["side"], rows["src"], rows["ingest_ts"], rows["_t_us"], rows["value"]):
            if last is None or t_us - last > gap_us:
                left, right = [], []
            (left if side == "L" else right).append(value)
            last = int(t_us)
            out.append((side, src, key[0], ts, list(left), list(right)))
        state.update((last, left, right))
        state.setTimeoutTimestamp(last // 1000 + gap_us // 1000 + 1)
        yield pd.DataFrame(out, columns=["side", "src", "key", "arrival_ts", "left_values", "right_values"])

    return run


def per_arrival_stream(spark: SparkSession, left_source: str | DataFrame, right_source: str | DataFrame, out: str, checkpoint: str,
                       gap_seconds: int = 30, delay: str = DEDUP_DELAY,
                       max_files_per_trigger: int | None = None) -> None:
    """Re-emit each key's session contents at every arrival on either stream."""
    left = stream_records_once(stream_source(spark, left_source, "left_msgs", max_files_per_trigger), delay)
    right = stream_records_once(
        stream_source(spark, right_source, "right_lines", max_files_per_trigger), delay, ("file_name", "line_no")
    )
    sides = parse_key_value(left).select(
        F.lit("L").alias("side"), F.concat_ws(":", F.col("kpart").cast("string"), F.col("koffset").cast("string")).alias("src"),
        "key", "value", "ingest_ts",
    ).unionByName(parse_key_value(right).select(
        F.lit("R").alias("side"), F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("src"),
        "key", "value", "ingest_ts",
    )).withColumn("_t_us", F.unix_micros("ingest_ts"))
    emitted = sides.groupBy("key").applyInPandasWithState(
        _per_arrival(gap_seconds * 1_000_000), PER_ARRIVAL_SCHEMA, SESSION_STATE, "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    run_available(emitted.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


CHANGELOG_SCHEMA = "kpart int, koffset long, word string, is_add boolean, total long"


def _changelog():
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        per_record = rows.groupby(["ingest_ts", "kpart", "koffset"], sort=True).size().reset_index(name="c")
        total = state.get[0] if state.exists else 0
        out = []
        for kpart, koffset, c in zip(per_record["kpart"], per_record["koffset"], per_record["c"]):
            if total > 0:
                out.append((kpart, koffset, key[0], False, total))
            total += int(c)
            out.append((kpart, koffset, key[0], True, total))
        state.update((total,))
        yield pd.DataFrame(out, columns=["kpart", "koffset", "word", "is_add", "total"])

    return run


def changelog_stream(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, delay: str = DEDUP_DELAY,
                     max_files_per_trigger: int | None = None) -> None:
    """Retract/add changes of the running word counts, record by record, as a stream."""
    records = stream_records_once(stream_source(spark, source, "word_msgs", max_files_per_trigger), delay)
    toks = tokens(records, keep=("kpart", "koffset", "ingest_ts"))
    changes = toks.groupBy("word").applyInPandasWithState(
        _changelog(), CHANGELOG_SCHEMA, "total long", "append", GroupStateTimeout.NoTimeout
    )
    run_available(changes.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def read_output(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(out)
