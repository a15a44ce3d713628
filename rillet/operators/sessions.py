"""Two-stream gap sessions: pairs, co-groups and per-arrival accumulations.

Both inputs are tagged with their side and unioned; sessions are formed per
key over the union (rows from either side bridge a gap), using the
range-partitioned scan in :func:`rillet.operators.scan.sessionize`, so a key
that never pauses is spread over many tasks.  Pairs are then an equi-join of
the two sides on (key, session start): a shuffle join that adaptive
execution splits when one session is hot, never a cross product of the
whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.scan import running_sum_by, sessionize

GAP_SECONDS = 30


def tagged_union(left: DataFrame, right: DataFrame, left_ids: Sequence[str], right_ids: Sequence[str]) -> DataFrame:
    """Union of both sides with ``side`` ('L'/'R'), ``src`` (record name as text) and each side's ids."""
    def shape(df: DataFrame, side: str, own: Sequence[str], other: Sequence[str], other_df: DataFrame) -> DataFrame:
        src = F.concat_ws(":", *[F.col(c).cast("string") for c in own])
        nulls = [F.lit(None).cast(other_df.schema[c].dataType).alias(c) for c in other]
        return df.select(F.lit(side).alias("side"), src.alias("src"), *own, *nulls, "key", "value", "ingest_ts")

    cols_l = shape(left, "L", left_ids, right_ids, right)
    cols_r = shape(right, "R", right_ids, left_ids, left)
    return cols_l.unionByName(cols_r)


def with_sessions(rows: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Add ``session_start`` per key over both sides."""
    # The scan runs in pandas, where a long column with nulls turns into floats; as text, ids stay exact.
    longs = [name for name, kind in rows.dtypes if kind == "bigint"]
    texts = rows.withColumns({c: F.col(c).cast("string") for c in longs})
    found = sessionize(texts, "key", "ingest_ts", gap_seconds, tie_cols=["side", "src"])
    return found.withColumns({c: F.col(c).cast("bigint") for c in longs})


def session_pairs(sessions: DataFrame, left_ids: Sequence[str], right_ids: Sequence[str]) -> DataFrame:
    """Every (left row, right row) of the same key and session."""
    left = sessions.where(F.col("side") == "L").select(
        "key", "session_start", *[F.col(c).alias(f"left_{c}") for c in left_ids], F.col("value").alias("left_value")
    )
    right = sessions.where(F.col("side") == "R").select(
        "key", "session_start", *[F.col(c).alias(f"right_{c}") for c in right_ids], F.col("value").alias("right_value")
    )
    pairs = left.join(right, ["key", "session_start"], "inner")
    return pairs.withColumn("pair", F.concat(F.col("left_value"), F.lit(" <=> "), F.col("right_value")))


def _ordered_values(side: str):
    picked = F.collect_list(F.when(F.col("side") == side, F.struct(F.col("ingest_ts"), F.col("value"))))
    return F.transform(F.array_sort(picked), lambda s: s["value"])


def session_groups(sessions: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """One row per key and session with each side's values ordered by time, then value."""
    agg = sessions.groupBy("key", "session_start").agg(
        F.max("ingest_ts").alias("_last"),
        _ordered_values("L").alias("left_values"),
        _ordered_values("R").alias("right_values"),
    )
    return agg.withColumn("session_end", F.col("_last") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")).drop("_last")


def cogroup_report(groups: DataFrame) -> DataFrame:
    """Add the text report: a heading per side, then ``key<=>value`` lines."""
    def lines(values: str):
        return F.array_join(F.transform(F.col(values), lambda v: F.concat(F.col("key"), F.lit("<=>"), v, F.lit("\n"))), "")

    report = F.concat(F.lit("Data in stream1: \n"), lines("left_values"), F.lit("Data in stream2: \n"), lines("right_values"))
    return groups.withColumn("report", report)


def session_counts(sessions: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Per key and session: first time, last time plus the gap, rows per side, and pairs."""
    agg = sessions.groupBy("key", "session_start").agg(
        F.max("ingest_ts").alias("_last"),
        F.count(F.when(F.col("side") == "L", 1)).alias("left_rows"),
        F.count(F.when(F.col("side") == "R", 1)).alias("right_rows"),
    )
    return agg.select(
        "key", "session_start",
        (F.col("_last") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")).alias("session_end"),
        "left_rows", "right_rows", (F.col("left_rows") * F.col("right_rows")).alias("pairs"),
    )


def per_arrival(sessions: DataFrame) -> DataFrame:
    """At each arrival, the session's values so far per side (earlier contents repeat)."""
    w = (
        Window.partitionBy("key", "session_start")
        .orderBy("ingest_ts", "side", "src")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    left = F.collect_list(F.when(F.col("side") == "L", F.col("value"))).over(w)
    right = F.collect_list(F.when(F.col("side") == "R", F.col("value"))).over(w)
    return sessions.select(
        "side", "src", "key", F.col("ingest_ts").alias("arrival_ts"), left.alias("left_values"),
        right.alias("right_values"),
    )


HOUR_US = 3_600_000_000


def peak_per_hour(spans: DataFrame) -> DataFrame:
    """Per hour with an open span: the most spans open at one moment, and the first such moment.

    ``spans`` are open from ``session_start`` up to, not including,
    ``session_end``.  Starts and ends are summed per instant and added up in
    order of time by a range-partitioned scan, so neither a busy hour nor the
    whole history lies in one task.
    """
    times = spans.select(F.unix_micros("session_start").alias("a"), F.unix_micros("session_end").alias("b"))
    first_hour = F.col("a") - F.pmod("a", F.lit(HOUR_US))
    hours = times.select(F.explode(F.sequence(first_hour, F.col("b") - 1, F.lit(HOUR_US))).alias("at")).distinct()
    steps = times.selectExpr("inline(array(named_struct('at', a, 'step', 1), named_struct('at', b, 'step', -1)))")
    steps = steps.unionByName(hours.withColumn("step", F.lit(0)))  # what is open when an hour begins
    moments = steps.groupBy("at").agg(F.sum("step").alias("step")).withColumn("feed", F.lit(0))
    counted = running_sum_by(moments, "feed", ["at"], "step", "open")
    peaks = counted.groupBy((F.col("at") - F.pmod("at", F.lit(HOUR_US))).alias("hour")).agg(F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.where("peak.open > 0").select(
        F.timestamp_micros("hour").alias("window_start"), F.col("peak.open").alias("peak_open"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))
