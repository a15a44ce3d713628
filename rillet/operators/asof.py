"""As-of lookup in a versioned table, such as the history of a control stream.

Each event takes the row with its key, an arrival time at or before the
event's, and the highest version.  Events and versions are laid out together
in time order, and the highest version so far is carried forward.  Time is cut
into slices, so the events of a hot key are spread over as many tasks as it
has slices; what a slice starts with follows from one summary row of each
earlier slice.  Events are shuffled once, nothing is counted beforehand, and
the answer does not depend on arrival times that rise with the version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def as_of_join(events: DataFrame, event_key: str, event_ts: str, versions: DataFrame, key: str, ts: str,
               order: str, values: Sequence[str], slice_length: int = 3600) -> DataFrame:
    """Add ``values`` of the version of its key in effect at its time to each event; null where there is none.

    Every event gives one row.  Events or versions without a key or a time match nothing.
    Times may also be whole numbers, such as offsets; ``slice_length`` is in seconds, or in their unit.
    """
    known = versions.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.struct(order, *[v for v in values if v != order]).alias("_version"))
    rows = events.select(F.struct("*").alias("_event"), F.col(event_key).alias("_key"), F.col(event_ts).alias("_ts"))
    rows = rows.unionByName(known, allowMissingColumns=True)
    timed = isinstance(rows.schema["_ts"].dataType, TimestampType)
    rows = rows.withColumn("_slice", F.expr(f"floor({'unix_seconds(_ts)' if timed else '_ts'} / {slice_length})"))

    # equal times count as earlier, whichever row comes first
    so_far = Window.partitionBy("_key", "_slice").orderBy("_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("_within", F.max("_version").over(so_far)).where("_event is not null")

    slices = rows.groupBy("_key", "_slice").agg(F.max("_version").alias("_version")).where("_key is not null and _slice is not null")
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select("_key", "_slice", F.max("_version").over(earlier).alias("_before")).where("_before is not null")
    found = within.join(before, ["_key", "_slice"], "left").withColumn("_found", F.greatest("_within", "_before"))
    return found.select("_event.*", *[F.col(f"_found.{v}").alias(v) for v in values])
