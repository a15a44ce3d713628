"""Token streams and word counts.

Lines are split with :func:`rillet.functions.space_tokens`, the splitting rule
shared by every job.  Counts aggregate map-side before the shuffle, so a
hot word costs one partial count per task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import space_tokens
from rillet.operators.scan import running_sum_by


def tokens(df: DataFrame, keep: Sequence[str] = ("kpart", "koffset", "ingest_ts"), line_col: str = "line",
           drop_empty: bool = False) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (1-based) and ``word``."""
    exploded = df.select(*keep, F.posexplode(space_tokens(F.col(line_col))).alias("_p", "word"))
    out = exploded.select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "word")
    return out.where(F.col("word") != "") if drop_empty else out


def word_counts(toks: DataFrame, count_col: str = "count") -> DataFrame:
    """Occurrences per distinct word."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias(count_col))


def windowed_counts(toks: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Occurrences per time window and word, with ``window_start`` and ``window_end``."""
    w = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    agg = toks.groupBy(w.alias("_w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "word", "count")


def sliding_counts(toks: DataFrame, time_col: str, size_seconds: int, slide_seconds: int) -> DataFrame:
    """Sliding-window counts, pre-aggregated per slide step before windows are expanded.

    Each token falls into ``size/slide`` windows.  Counting per (step, word)
    first means the expansion multiplies distinct (step, word) pairs rather
    than raw tokens.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    step_us = slide_seconds * 1_000_000
    t = F.unix_micros(F.col(time_col))
    per_step = toks.groupBy((t - F.pmod(t, F.lit(step_us))).alias("_step"), "word").agg(
        F.count(F.lit(1)).alias("_n")
    )
    k = size_seconds // slide_seconds
    shifted = per_step.select(
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_i"), "_step", "word", "_n"
    ).select((F.col("_step") - F.col("_i") * step_us).alias("_start"), "word", "_n")
    agg = shifted.groupBy("_start", "word").agg(F.sum("_n").alias("count"))
    return agg.select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + size_seconds * 1_000_000).alias("window_end"),
        "word",
        "count",
    )


def running_totals(toks: DataFrame, order: Sequence[str], out: str = "running_total") -> DataFrame:
    """Running count of each exact word in ``order`` (a total order within each word)."""
    return running_sum_by(toks.withColumn("_one", F.lit(1).cast("bigint")), "word", list(order), "_one", out).drop(
        "_one"
    )


def count_changelog(toks: DataFrame, record: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Retract/add rows for the running word-count table, one record at a time.

    Per record and word with c occurrences: the new total is the running sum
    of c in record order; a retract row with the old total precedes the add
    row unless the word is new.
    """
    per_record = toks.groupBy(*record, *[c for c in order if c not in record], "word").agg(
        F.count(F.lit(1)).alias("_c")
    )
    totals = running_sum_by(per_record, "word", list(order), "_c", "_new")
    old = F.col("_new") - F.col("_c")
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), old.alias("total")),
        F.struct(F.lit(True).alias("is_add"), F.col("_new").alias("total")),
    )
    exploded = totals.select(*record, "word", F.explode(changes).alias("_ch"))
    return exploded.select(*record, "word", "_ch.is_add", "_ch.total").where(
        F.col("is_add") | (F.col("total") > 0)
    )


def top_per_window(counts: DataFrame, window_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Ranks 1..k per window by count descending, ties by word ascending.

    Spark applies the rank limit inside each task before the shuffle
    (window group limit), so only k candidates per task and window move.
    """
    w = Window.partitionBy(window_col).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k)


def heavy_hitters(toks: DataFrame, share: float) -> DataFrame:
    """Words whose count is at least ``share`` of all tokens, with their counts.

    Counts are exact: the per-word table is the map-side-combined word count,
    and the total is a scalar subquery over it (the same exchange is reused).
    """
    counts = word_counts(toks, "est_count")
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(share))


def hour_of(col: Column) -> Column:
    return F.date_trunc("hour", col)
