"""The name spelled most like another, without comparing every pair.

A name within d edits of another holds at least one of d + 1 pieces of it
unchanged, at most d places away.  Known names are filed under their pieces,
and a name is compared only with those that share one.  A name has the same
number of pieces however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pieces(length: Column, most: int) -> list[tuple[int, Column, Column]]:
    """Number, first place (from 0) and size of the pieces of a name of that length."""
    cuts = [F.floor(length * k / (most + 1)).cast("int") for k in range(most + 2)]
    return [(k, cuts[k], cuts[k + 1] - cuts[k]) for k in range(most + 1)]


def nearest_names(names: DataFrame, name: str, known: DataFrame, known_name: str, most: int = 2) -> DataFrame:
    """For each distinct name with a known name within ``most`` edits: the nearest as ``suggestion``, and ``edits``.

    An edit inserts, drops or replaces one code point.  Of equally near names
    the first in code-point order is taken.  Null names match nothing.
    """
    size = F.length("suggestion")
    filed = known.select(F.col(known_name).alias("suggestion")).where("suggestion is not null").distinct()
    filed = filed.select("suggestion", size.alias("size"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("piece"), F.substring("suggestion", first + 1, count).alias("part")) for k, first, count in _pieces(size, most)])))

    tried = []
    for more in range(-most, most + 1):
        length = F.length(name) + more
        for k, first, count in _pieces(length, most):
            for shift in range(-most, most + 1):
                fits = (length >= 0) & (first + shift >= 0) & (first + shift + count <= F.length(name))
                tried.append(F.when(fits, F.struct(length.alias("size"), F.lit(k).alias("piece"), F.substring(name, first + shift + 1, count).alias("part"))))
    looked_up = names.select(name).distinct().select(name, F.explode(F.array_distinct(F.array_compact(F.array(*tried)))).alias("at")).select(name, "at.*")

    pairs = looked_up.join(filed, ["size", "piece", "part"]).select(name, "suggestion").distinct()
    rated = pairs.withColumn("edits", F.levenshtein(name, "suggestion", most)).where("edits >= 0")
    return rated.groupBy(name).agg(F.min(F.struct("edits", "suggestion")).alias("best")).select(name, "best.suggestion", "best.edits")
