"""Which records of a queue feed have been read, as intervals of offsets.

A queue numbers the records of each partition without gaps, so what has been
read of a partition is a few intervals, however many records it had.  A record
that comes late closes a gap; a copy falls into an interval and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.asof import as_of_join
from rillet.sinks.tables import Versions

BLOCK = 1 << 16


def intervals(offsets: DataFrame, part: str, offset: str) -> DataFrame:
    """Runs of consecutive ``offset`` values of each ``part``, as ``part``, ``first`` and ``last``; none is longer than a block.

    No offset may stand there twice.
    """
    rows = offsets.select(F.col(part).alias("part"), F.col(offset).alias("at")).withColumn("block", F.floor(F.col("at") / BLOCK))
    place = F.row_number().over(Window.partitionBy("part", "block").orderBy("at"))
    runs = rows.withColumn("run", F.col("at") - place).groupBy("part", "block", "run")
    return runs.agg(F.min("at").alias("first"), F.max("at").alias("last")).select("part", "first", "last")


def joined(pieces: DataFrame) -> DataFrame:
    """Intervals that touch or overlap made one."""
    earlier = Window.partitionBy("part").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("first") > F.max("last").over(earlier) + 1, F.lit(True)).cast("int")
    so_far = Window.partitionBy("part").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = pieces.withColumn("new", starts).withColumn("run", F.sum("new").over(so_far))
    return marked.groupBy("part", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


class SeenOffsets:
    """Drops records that an earlier micro-batch has had, under any number of restarts."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._versions = spark, Versions(spark, root)

    def _stored(self, before: int | None, kind: str) -> DataFrame | None:
        live = self._versions.live(before)
        return self._spark.read.schema(f"part {kind}, first long, last long").parquet(live[0]["path"]) if live else None

    def fresh(self, batch: DataFrame, batch_id: int, part: str = "kpart", offset: str = "koffset") -> DataFrame:
        """The batch's records that are new, each once; copies of a record are equal rows.

        The result is persisted; the caller releases it.
        """
        seen = self._stored(batch_id, batch.schema[part].dataType.simpleString())
        if seen is not None:
            rated = as_of_join(batch, part, offset, seen, "part", "first", "first", ["last"], slice_length=BLOCK)
            batch = rated.where(F.col("last").isNull() | (F.col("last") < F.col(offset))).drop("last")
        fresh = batch.distinct().persist()
        now = intervals(fresh, part, offset)
        now = joined(now if seen is None else now.unionByName(seen)).coalesce(1)
        self._versions.publish(batch_id, [{"path": self._versions.write(now, batch_id)}])
        return fresh

    def read(self, kind: str = "int") -> DataFrame | None:
        """All intervals so far; none before the first micro-batch."""
        return self._stored(None, kind)
