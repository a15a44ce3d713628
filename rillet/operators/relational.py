"""Relational steps over named tables: register, scan, project, rename, filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


def register(df: DataFrame, name: str) -> str:
    """Register ``df`` as a temporary view called ``name``; returns the name."""
    df.createOrReplaceTempView(name)
    return name


def scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table back by name."""
    return spark.table(name)


def as_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Read a frame into a declared schema: columns matched by name, cast to the declared types.

    Nullability is not enforced here (scanned files report every column as
    nullable); values pass through unchanged.
    """
    relaxed = StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])
    return df.to(relaxed)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column, in stored order, to ``names``."""
    return df.toDF(*names)


def project_with_alias(df: DataFrame, cols: Sequence[str], renames: dict[str, str]) -> DataFrame:
    """Keep ``cols``, renaming those in ``renames`` (old -> new)."""
    return df.select(*[df[c].alias(renames.get(c, c)) for c in cols])


def filter_chain(df: DataFrame, *predicates: Column) -> DataFrame:
    """Apply predicates one after another; Catalyst merges them into one filter."""
    for p in predicates:
        df = df.where(p)
    return df
