"""Whole-table and keyed reductions over typed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import running_sum_by


def global_sum(df: DataFrame, col: str, out: str = "total") -> DataFrame:
    """One row: the sum of ``col`` as a 64-bit integer (null when no value)."""
    return df.agg(F.sum(F.col(col).cast("bigint")).alias(out))


def column_sums(df: DataFrame, sums: dict[str, tuple[str, str]]) -> DataFrame:
    """One row of sums, ``{out_name: (column, result_type)}``, in one pass."""
    return df.agg(*[F.sum(F.col(c).cast(t)).alias(o) for o, (c, t) in sums.items()])


def ordered_concat(df: DataFrame, text_col: str, order_col: str, out: str = "text",
                   num_ranges: int | None = None) -> DataFrame:
    """One row: ``text_col`` concatenated without separator in ascending ``order_col``.

    The order is explicit because concatenation does not commute; the row
    order in storage plays no part.  Rows are range-partitioned on the
    order column and each range is sorted and concatenated in its own task;
    only the per-range strings, one per range, meet in the final step.
    """
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(order_col, text_col).repartitionByRange(n, order_col)
    pieces = ranged.groupBy(F.spark_partition_id().alias("_range")).agg(
        F.min(order_col).alias("_first"),
        F.expr(f"listagg(`{text_col}`, '') WITHIN GROUP (ORDER BY `{order_col}`)").alias("_piece"),
    )
    joined = F.expr("listagg(_piece, '') WITHIN GROUP (ORDER BY _first)")
    return pieces.agg(F.coalesce(joined, F.lit("")).alias(out))


def keyed_sum(df: DataFrame, key: str | Column, measure: str, out: str = "salary_sum", key_name: str | None = None,
              count_rows: str | None = None) -> DataFrame:
    """Sum ``measure`` per key; the key is a column name or any column expression."""
    key_col = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else "key")
    aggs = []
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias(count_rows))
    aggs.append(F.sum(measure).alias(out))
    return df.groupBy(key_col.alias(name)).agg(*aggs)


def composite_key_reduce(df: DataFrame, keys: Sequence[str], measure: str, sep: str = "-") -> DataFrame:
    """Reduce by several key columns, joining each key's strings once per record.

    A group of n records carries each key string repeated n times, joined by
    ``sep`` (one record leaves it unchanged; null stays null), plus the sum of
    ``measure``.  The grouping always uses the original keys.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(measure).alias(f"{measure}_sum"))
    joined = [
        F.when(F.col(k).isNotNull(), F.array_join(F.array_repeat(F.col(k), F.col("rows").cast("int")), sep)).alias(
            f"{k}_joined"
        )
        for k in keys
    ]
    return grouped.select(*keys, "rows", *joined, f"{measure}_sum")


def distinct_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct combination of ``cols`` once; nulls compare equal."""
    return df.select(*cols).distinct()


def sorted_distinct_positions(df: DataFrame, group_col: str, value_col: str, pos_col: str = "pos") -> DataFrame:
    """Distinct (group, value) pairs numbered 1.. within each group in ascending value order.

    Values sort by code point (nulls first).  The numbering is a running
    count over the range-partitioned pairs, so a group holding most of the
    distinct values is spread over many tasks instead of one window.
    """
    pairs = distinct_pairs(df, [group_col, value_col]).withColumn("_one", F.lit(1).cast("bigint"))
    numbered = running_sum_by(pairs, group_col, [value_col], "_one", pos_col)
    return numbered.select(group_col, value_col, F.col(pos_col).cast("int").alias(pos_col))
