"""Ordered running state over a whole table, without a hot task.

A running value in a global or per-key order (the highest event time seen
so far, a per-word running count, per-key sessions) is a prefix scan.  A
window without a partition key runs on a single task, and a per-key window
puts a hot key on one task.  These scans instead:

1. range-partition the rows on the full ordering key, which Spark samples so
   that partitions are balanced even when one key or one instant holds a
   large share of the rows, and sort within each partition;
2. compute the running value inside each partition (a vectorised pandas pass
   over Arrow batches, since the rows are already in order there);
3. fold per-partition summaries, one row per partition, into a carry for
   each partition, and broadcast those carries back.  The carry table is
   bounded by the partition count, not by the data.

The range-sorted rows are checkpointed to the shared checkpoint folder
before any branch reads them.  The summary and the row pass then read the
same stored partitions, so partition numbers agree between them no matter
how the plan is split into stages, and the lineage behind the scan is cut:
a lost executor costs a re-read of the checkpoint, not a re-run of the
sampling and shuffle.  The partition count is always explicit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rillet.session import checkpoint_root, cores

PID = "_pid"
_LONG_MIN = np.iinfo(np.int64).min


# Bytes of input per scan partition aimed for when the count is not given.  Input
# is compressed and lines become tokens, so a task sorts many times as much.
TARGET_PARTITION_BYTES = 4 * 1024 * 1024
MAX_SCAN_PARTITIONS = 50_000
# Spark gives inputs of unknown size, such as most streams, an estimate near the largest long.
UNKNOWN_BYTES = 1 << 54


def _estimated_bytes(df: DataFrame) -> int | None:
    """Bytes of the tables that ``df`` reads.

    They are added up, since Spark estimates most joins as the product of
    their sides, which for the result of another scan is far too much.
    """
    try:
        tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        size = sum(int(str(tables.apply(i).stats().sizeInBytes())) for i in range(tables.size()))
    except Exception:
        return None
    return size if size < UNKNOWN_BYTES else None


def scan_partitions(df: DataFrame, num_partitions: int | None = None) -> int:
    """Partition count for a range scan: given, or enough for the estimated input size.

    Never fewer than the smaller of the cluster's cores and
    ``spark.sql.shuffle.partitions``, so small inputs still use every core
    without a flood of tiny tasks.  The carry tables hold one row per
    partition, so the count also bounds what is broadcast.
    """
    if num_partitions:
        return int(num_partitions)
    spark = df.sparkSession
    base = min(int(spark.conf.get("spark.sql.shuffle.partitions")), cores(spark))
    size = _estimated_bytes(df)
    if size is None:
        return base
    return int(min(MAX_SCAN_PARTITIONS, max(base, -(-size // TARGET_PARTITION_BYTES))))


def range_sorted(df: DataFrame, order_cols: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order_cols``, tagged with their partition."""
    n = scan_partitions(df, num_partitions)
    cols = list(order_cols)
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).withColumn(PID, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _with_field(schema: StructType, name: str, dtype=LongType()) -> StructType:
    return StructType([*schema.fields, StructField(name, dtype, True)])


# ---------------------------------------------------------------------------
# Running maximum of earlier rows, in one global order.


def _local_max_before(value_col: str, out_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = _LONG_MIN
        for pdf in batches:
            if pdf.empty:
                continue
            vals = pdf[value_col].to_numpy(dtype="int64", na_value=_LONG_MIN)
            running = np.maximum.accumulate(np.concatenate(([carry], vals)))
            before = running[:-1]
            carry = running[-1]
            pdf[out_col] = pd.array(np.where(before == _LONG_MIN, 0, before), dtype="Int64")
            pdf.loc[before == _LONG_MIN, out_col] = pd.NA
            yield pdf

    return run


def running_max_before(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str = "max_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows strictly earlier in ``order_cols``.

    ``order_cols`` must order the rows totally (a unique key); the first row
    gets null.  Nulls in ``value_col`` are ignored.
    """
    ranged = range_sorted(df, order_cols, num_partitions)
    part_max = ranged.groupBy(PID).agg(F.max(value_col).alias("_pmax"))
    earlier = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select(PID, F.max("_pmax").over(earlier).alias("_carry"))
    local = ranged.mapInPandas(_local_max_before(value_col, out_col), _with_field(ranged.schema, out_col))
    return (
        local.join(F.broadcast(carry), PID, "left")
        .withColumn(out_col, F.greatest(F.col(out_col), F.col("_carry")))
        .drop(PID, "_carry")
    )


# ---------------------------------------------------------------------------
# Running sum per segment key, in an order within each segment.


def _local_running_sum(seg_col: str, value_col: str, out_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key = None
        last_sum = 0
        have_last = False
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[seg_col]
            vals = pdf[value_col].fillna(0).astype("int64")
            sums = vals.groupby(keys, sort=False, dropna=False).cumsum().astype("int64")
            if have_last:
                same = (keys == last_key) if last_key is not None else keys.isna()
                sums = sums.where(~same.fillna(False).to_numpy(dtype=bool), sums + last_sum)
            last_key = keys.iloc[-1]
            last_key = None if pd.isna(last_key) else last_key
            last_sum = int(sums.iloc[-1])
            have_last = True
            pdf[out_col] = sums.to_numpy(dtype="int64")
            yield pdf

    return run


def running_sum_by(
    df: DataFrame,
    seg_col: str,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the inclusive running sum of ``value_col`` per ``seg_col`` in ``order_cols``.

    (``seg_col``, ``order_cols``) must order rows totally.  A hot segment
    spreads over several partitions; each partition's first segment takes a
    carry from the partitions before it.
    """
    ranged = range_sorted(df, [seg_col, *order_cols], num_partitions)
    sums = ranged.groupBy(PID, seg_col).agg(F.sum(value_col).alias("_s"))
    earlier = Window.partitionBy(seg_col).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(PID, seg_col, F.sum("_s").over(earlier).alias("_carry")).where(
        F.col("_carry").isNotNull()
    )
    local = ranged.mapInPandas(
        _local_running_sum(seg_col, value_col, out_col), _with_field(ranged.schema, out_col)
    )
    carry = carry.select(F.col(PID).alias("_c_pid"), F.col(seg_col).alias("_c_seg"), "_carry")
    # Null-safe on the segment, so a null segment spanning partitions keeps its carry.
    cond = (local[PID] == carry["_c_pid"]) & local[seg_col].eqNullSafe(carry["_c_seg"])
    return (
        local.join(F.broadcast(carry), cond, "left")
        .withColumn(out_col, F.col(out_col) + F.coalesce(F.col("_carry"), F.lit(0)))
        .drop(PID, "_carry", "_c_pid", "_c_seg")
    )


# ---------------------------------------------------------------------------
# Gap sessions per key.


def _session_summary(key_col: str, t_col: str, gap: int):
    """One row per partition: first and last row, and the session start in effect at the last row.

    Computed as if the partition's first row started a session; ``_from_first``
    tells whether the last row's session is the one begun at the first row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = first_key = first_t = last_key = last_t = None
        start = None
        from_first = True
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key_col].to_numpy(dtype=object)
            ts = pdf[t_col].to_numpy(dtype="int64")
            if pid is None:
                pid = int(pdf[PID].iloc[0])
                first_key, first_t = keys[0], int(ts[0])
                start = first_t
                prev_k, prev_t = keys[0], int(ts[0])
            else:
                prev_k, prev_t = last_key, last_t
            before_k = np.empty(len(keys), dtype=object)
            before_k[0], before_k[1:] = prev_k, keys[:-1]
            before_t = np.empty(len(ts), dtype="int64")
            before_t[0], before_t[1:] = prev_t, ts[:-1]
            is_start = (keys != before_k) | ((ts - before_t) > gap)
            hits = np.flatnonzero(is_start)
            if len(hits):
                start = int(ts[hits[-1]])
                from_first = False
            last_key, last_t = keys[-1], int(ts[-1])
        if pid is not None:
            yield pd.DataFrame({
                PID: [pid], "_first_key": [first_key], "_first_t": [first_t], "_last_key": [last_key],
                "_last_t": [last_t], "_last_start": [start], "_from_first": [from_first],
            })

    return run


def _session_rows(key_col: str, t_col: str, gap: int):
    """Session start per row; the first row compares with the previous partition's last row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev_key = prev_t = None
        carry = pd.NA
        started = False
        for pdf in batches:
            if pdf.empty:
                continue
            if not started:
                started = True
                if not pd.isna(pdf["_prev_t"].iloc[0]):
                    prev_key, prev_t = pdf["_prev_key"].iloc[0], int(pdf["_prev_t"].iloc[0])
                if not pd.isna(pdf["_carry_start"].iloc[0]):
                    carry = int(pdf["_carry_start"].iloc[0])
            keys = pdf[key_col].to_numpy(dtype=object)
            ts = pdf[t_col].to_numpy(dtype="int64")
            before_k = np.empty(len(keys), dtype=object)
            before_k[0], before_k[1:] = prev_key, keys[:-1]
            before_t = np.empty(len(ts), dtype="int64")
            before_t[0], before_t[1:] = (prev_t if prev_t is not None else 0), ts[:-1]
            is_start = (keys != before_k) | ((ts - before_t) > gap)
            if prev_t is None:
                is_start[0] = True
            starts = pd.Series(pd.array(np.where(is_start, ts, 0), dtype="Int64"))
            starts[~is_start] = pd.NA
            starts = starts.ffill()
            if not pd.isna(carry):
                starts = starts.fillna(carry)
            carry = starts.iloc[-1]
            prev_key, prev_t = keys[-1], int(ts[-1])
            out = pdf.drop(columns=["_prev_key", "_prev_t", "_carry_start"])
            out["_session_t"] = starts.to_numpy()
            yield out

    return run


def sessionize(
    df: DataFrame,
    key_col: str,
    ts_col: str,
    gap_seconds: float,
    tie_cols: Sequence[str] = (),
    out_col: str = "session_start",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the start time of the row's gap session within its key.

    Rows of one key sorted by time form one session while each gap to the
    previous row is at most ``gap_seconds``; a longer gap starts a new
    session, so rows further apart than the gap still share a session when
    rows between them bridge it.  ``tie_cols`` make the order total.
    """
    gap = int(round(gap_seconds * 1_000_000))
    t_col = "_t_us"
    timed = df.withColumn(t_col, F.unix_micros(F.col(ts_col)))
    order = [key_col, t_col, *tie_cols]
    ranged = range_sorted(timed, order, num_partitions)

    summary_schema = StructType([
        StructField(PID, ranged.schema[PID].dataType, False),
        StructField("_first_key", ranged.schema[key_col].dataType, True),
        StructField("_first_t", LongType(), True),
        StructField("_last_key", ranged.schema[key_col].dataType, True),
        StructField("_last_t", LongType(), True),
        StructField("_last_start", LongType(), True),
        StructField("_from_first", BooleanType(), True),
    ])
    summary = ranged.select(PID, key_col, t_col).mapInPandas(_session_summary(key_col, t_col, gap), summary_schema)
    by_pid = Window.orderBy(PID)
    earlier = by_pid.rowsBetween(Window.unboundedPreceding, -1)
    linked = summary.select(
        "*",
        F.lag("_last_key").over(by_pid).alias("_prev_key"),
        F.lag("_last_t").over(by_pid).alias("_prev_t"),
    )
    first_is_start = (
        F.col("_prev_t").isNull()
        | (F.col("_first_key") != F.col("_prev_key"))
        | ((F.col("_first_t") - F.col("_prev_t")) > gap)
    )
    linked = linked.withColumn(
        "_end_start", F.when(F.col("_from_first") & ~first_is_start, F.lit(None)).otherwise(F.col("_last_start"))
    )
    carry = linked.select(
        PID, "_prev_key", "_prev_t", F.last("_end_start", ignorenulls=True).over(earlier).alias("_carry_start")
    )
    rows_in = ranged.join(F.broadcast(carry), PID, "left")
    out_schema = StructType(
        [f for f in rows_in.schema.fields if f.name not in ("_prev_key", "_prev_t", "_carry_start")]
        + [StructField("_session_t", LongType(), True)]
    )
    local = rows_in.mapInPandas(_session_rows(key_col, t_col, gap), out_schema)
    return local.withColumn(out_col, F.timestamp_micros(F.col("_session_t"))).drop(PID, t_col, "_session_t")
