"""Jobs parameterised by a value given at submission time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_amount(df: DataFrame, col: str, amount: float) -> DataFrame:
    """``col + amount``; null stays null.  The amount is a literal, so it is folded into the plan."""
    return df.withColumn(col, F.col(col) + F.lit(float(amount)))


def scale_field(df: DataFrame, col: str, factor: float) -> DataFrame:
    """``col * factor`` with every other column unchanged; null stays null."""
    return df.withColumn(col, F.col(col) * F.lit(factor))
