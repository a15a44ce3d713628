"""Number parsing for text fields, in strict, lenient and nullable forms.

A field is a number only when it is an optional sign followed by ASCII
digits, with nothing around them (no spaces, CR, decimals or hex), and the
value fits the target type.  Spark's own casts would accept surrounding
whitespace, so the pattern guards every cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"

# Event time substituted by the lenient parser for a bad or missing number:
# 2019-08-24 10:55:48.900 UTC in epoch milliseconds.
LENIENT_DEFAULT_MS = 1566644148900


def is_int_text(col: Column) -> Column:
    """True when ``col`` is an optional sign and digits, nothing else."""
    return F.coalesce(col.rlike(INT_PATTERN), F.lit(False))


def long_or_null(col: Column) -> Column:
    """The field as a signed 64-bit integer, or null when malformed or out of range."""
    return F.when(is_int_text(col), col.try_cast("bigint"))


def int32_or_null(col: Column) -> Column:
    """The field as a signed 32-bit integer, or null when malformed or out of range."""
    return F.when(is_int_text(col), col.try_cast("int"))


def long_or_default(col: Column, default: int = LENIENT_DEFAULT_MS) -> Column:
    """Lenient parse: a bad, missing or overflowing number becomes ``default``."""
    return F.coalesce(long_or_null(col), F.lit(default).cast("bigint"))


def long_or_fail(col: Column, what: str = "number") -> Column:
    """Strict parse: a bad, missing or overflowing number fails the job.

    The check lives inside the value itself, so it runs whenever the column
    is computed and cannot be pruned away apart from it.
    """
    parsed = long_or_null(col)
    message = F.concat(F.lit(f"malformed {what}: "), F.coalesce(F.concat(F.lit("'"), col, F.lit("'")), F.lit("null")))
    return F.when(parsed.isNotNull(), parsed).otherwise(F.raise_error(message).cast("bigint"))


def trim_control(col: Column) -> Column:
    """Drop leading and trailing characters at or below U+0020 (spaces, tabs, controls)."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
