"""Parsing ``key,epoch_ms`` lines: filter, split, and strict, lenient or validating parses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.parsing import long_or_default, long_or_fail, long_or_null
from rillet.functions.text import field, split_fields


def keep_delimited(df: DataFrame) -> DataFrame:
    """Drop null and empty lines and lines without a comma."""
    line = F.col("line")
    return df.where(line.isNotNull() & (line != "") & line.contains(","))


def with_fields(df: DataFrame) -> DataFrame:
    """Add ``key`` (field 1, as written) and the raw text of field 2."""
    fields = split_fields(F.col("line"), ",")
    return df.withColumn("key", field(fields, 1)).withColumn("_ms_text", field(fields, 2))


def lenient(df: DataFrame) -> DataFrame:
    """Kept lines with ``key`` and ``ms``; a bad or missing number becomes the default time."""
    rows = with_fields(keep_delimited(df))
    return rows.withColumn("ms", long_or_default(F.col("_ms_text"))).drop("_ms_text")


def strict(df: DataFrame) -> DataFrame:
    """Kept lines with ``key`` and ``ms``; any bad or missing number fails the job."""
    rows = with_fields(keep_delimited(df))
    rows = rows.withColumn("ms", long_or_fail(F.col("_ms_text"), "epoch-ms field")).drop("_ms_text")
    return rows.where(F.col("ms").isNotNull())  # checks every line, also where a job only counts rows


def valid(df: DataFrame) -> DataFrame:
    """Only lines whose second field is a valid 64-bit number."""
    rows = with_fields(df.where(F.col("line").isNotNull()))
    return rows.withColumn("ms", long_or_null(F.col("_ms_text"))).where(F.col("ms").isNotNull()).drop("_ms_text")
