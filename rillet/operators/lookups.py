"""Lookup enrichment: reduce a lookup to one row per folded key, then join it.

A plain join against a lookup with repeated names would multiply rows, so
each lookup is first reduced to one value per lower-cased name with an
explicit order, and only then joined.  Spark broadcasts the reduced lookup
when its size is below ``spark.sql.autoBroadcastJoinThreshold``; a larger one
takes a shuffle join, which adaptive execution splits if a name is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.parsing import int32_or_null, trim_control
from rillet.functions.text import field, split_fields


def fold_name(col: Column) -> Column:
    """Case-insensitive name key: full Unicode lower-case, nothing trimmed."""
    return F.lower(col)


def first_match_lookup(lookup: DataFrame, name_col: str, value_col: str, order_col: str) -> DataFrame:
    """One row per folded name: the value and order of its first entry in ``order_col`` order."""
    usable = lookup.where(F.col(name_col).isNotNull() & F.col(value_col).isNotNull())
    first = F.min_by(F.struct(F.col(value_col), F.col(order_col)), F.col(order_col))
    return (
        usable.groupBy(fold_name(F.col(name_col)).alias("name_key"))
        .agg(first.alias("_first"))
        .select("name_key", F.col("_first")[value_col].alias(value_col), F.col("_first")[order_col].alias(order_col))
    )


def parse_side_file(lines: DataFrame, line_col: str = "line", order_col: str = "line_no",
                    name: str = "name", value: str = "months") -> DataFrame:
    """Parse ``name:value`` lines; keep only well-formed ones.

    A line counts when it splits at ':' (trailing empty fields dropped) into
    exactly two fields; both are trimmed of characters at or below U+0020;
    the name must be non-empty and the value a 32-bit integer.
    """
    fields = split_fields(F.col(line_col), ":")
    parsed = lines.select(
        F.col(order_col),
        F.size(fields).alias("_n"),
        trim_control(field(fields, 1)).alias(name),
        trim_control(field(fields, 2)).alias("_value_text"),
    )
    return parsed.where((F.col("_n") == 2) & (F.col(name) != "")).select(
        order_col, name, int32_or_null(F.col("_value_text")).alias(value)
    ).where(F.col(value).isNotNull())


def settle_side_file(parsed: DataFrame, name: str = "name", value: str = "months", order_col: str = "line_no") -> DataFrame:
    """One value per folded name: the first value above zero in file order, else the last value."""
    positive = F.min_by(F.when(F.col(value) > 0, F.col(value)), F.when(F.col(value) > 0, F.col(order_col)))
    last = F.max_by(F.col(value), F.col(order_col))
    return parsed.groupBy(fold_name(F.col(name)).alias("name_key")).agg(
        F.coalesce(positive, last).alias(value)
    )


def multiply_by_lookup(facts: DataFrame, name_col: str, measure: str, lookup: DataFrame, factor: str,
                       miss_value: Column | None = None) -> DataFrame:
    """Left-join ``lookup`` (``name_key``, ``factor``) on the folded name and multiply.

    Each fact row gives exactly one output row.  ``miss_value`` is the result
    for a row without a match (default: ``measure`` times zero).
    """
    small = lookup.select("name_key", F.col(factor).alias("_factor"))
    joined = facts.join(small, fold_name(facts[name_col]) == small["name_key"], "left")
    product = F.col(measure) * F.col("_factor")
    if miss_value is None:
        miss_value = F.col(measure) * F.lit(0)
    return joined.withColumn(measure, F.when(F.col("name_key").isNull(), miss_value).otherwise(product)).drop(
        "name_key", "_factor"
    )
