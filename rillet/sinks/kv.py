"""Key-value hash sinks for micro-batch upserts of absolute values.

A running count writes each changed key's absolute total, never an
increment, so replaying a micro-batch leaves the hash unchanged.

``FileHash`` keeps one hash as a merged table under a folder: the latest write
of a field wins, and old writes are merged away, so a read opens few files
however many micro-batches there were.  ``redis_hash_writer`` sends the same
upserts to a Redis hash with pipelined ``HSET`` from each partition; it
needs the ``redis`` client on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sinks.tables import MergedTable


class FileHash:
    """One hash (field -> value text) stored as Parquet under ``root``."""

    def __init__(self, root: str, name: str):
        self.path = os.path.join(root, name)
        self._held: MergedTable | None = None

    def _table(self, spark: SparkSession) -> MergedTable:
        def latest(writes: DataFrame) -> DataFrame:
            last = writes.groupBy("field").agg(F.max(F.struct("batch_id", "value")).alias("w"))
            return last.select("field", "w.value", "w.batch_id")

        if self._held is None:
            self._held = MergedTable(spark, self.path, "field string, value string, batch_id long", ["field"], latest)
        return self._held

    def upsert(self, batch: DataFrame, batch_id: int, field: str, value: str) -> None:
        rows = batch.select(F.col(field).cast("string").alias("field"), F.col(value).cast("string").alias("value"))
        self._table(batch.sparkSession).add(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    def writer(self, field: str, value: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function upserting ``field`` -> ``value``."""
        return lambda batch, batch_id: self.upsert(batch, batch_id, field, value)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current content: (field, value)."""
        return self._table(spark).read().drop("batch_id")


def redis_hash_writer(host: str, port: int, hash_name: str, field: str, value: str,
                      chunk: int = 1000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function upserting into a Redis hash from every partition."""

    def write_partition(rows) -> None:
        import redis

        client = redis.Redis(host=host, port=port)
        pipe = client.pipeline(transaction=False)
        pending = 0
        for row in rows:
            pipe.hset(hash_name, row[field], str(row[value]))
            pending += 1
            if pending >= chunk:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(field, value).foreachPartition(write_partition)

    return write
