"""Running streaming queries: to the end of the available input, or until they are stopped."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rillet.operators.scan import scan_partitions
from rillet.session import cores
from rillet.sources.seen import SeenOffsets
from rillet.sources.tables import SCHEMAS, stream_table, table_path


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming one landed table's files, usable as a stream source path."""
    return os.path.join(data_dir, "{" + os.path.basename(table_path(data_dir, name)) + "}")


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap, spilling to local disk).

    Only when the session names no other provider; a query keeps the
    provider it started with across restarts.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current in (None, "", IN_MEMORY_PROVIDER):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def stream_source(spark: SparkSession, source: str | DataFrame, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``name``'s records from a landing folder or glob, or an existing stream.

    ``source`` may be a streaming DataFrame already in the record layout,
    such as :func:`rillet.sources.queue.kafka_records` for a Kafka topic.
    """
    use_rocksdb_state(spark)
    if isinstance(source, DataFrame):
        return source
    return stream_table(spark, source, name, max_files_per_trigger)


SHUFFLE_KEY = "spark.sql.shuffle.partitions"
LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


STATE_PARTITIONS_KEY = "spark.rillet.stream.statePartitions"
INTERVAL_KEY = "spark.rillet.stream.interval"


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream: the session's ``spark.rillet.stream.statePartitions``, else one per core."""
    configured = spark.conf.get(STATE_PARTITIONS_KEY, None)
    return int(configured) if configured else cores(spark)


def landed_state_partitions(spark: SparkSession, source: str | DataFrame, name: str) -> int:
    """State partitions for a new stream whose first micro-batch takes in all that has landed in ``source``."""
    least = default_state_partitions(spark)
    if isinstance(source, DataFrame):
        return least
    try:
        return max(least, scan_partitions(spark.read.schema(SCHEMAS[name]).parquet(source)))
    except AnalysisException:  # nothing has landed yet
        return least


def run_available(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None,
                  interval: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    With an ``interval`` such as ``"10 seconds"`` (default: the session's
    ``spark.rillet.stream.interval``) the query instead keeps running, one
    micro-batch per interval, and the call returns when the query is stopped.

    A stream's stateful operators keep the partition count they first
    started with (it is stored in the checkpoint).  That count is
    ``state_partitions`` (default: :func:`default_state_partitions`), set only
    while the query starts, so the session's own setting for batch jobs is
    left as it was.  As many tasks list a micro-batch's files; by default
    each file has a task, whose report to the driver is larger than the listing.
    """
    spark = writer._spark
    parts = int(state_partitions or default_state_partitions(spark))
    interval = interval or spark.conf.get(INTERVAL_KEY, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    previous, listing = spark.conf.get(SHUFFLE_KEY), spark.conf.get(LISTING_KEY)
    spark.conf.set(SHUFFLE_KEY, str(parts))
    spark.conf.set(LISTING_KEY, str(parts))
    try:
        try:
            query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        finally:
            spark.conf.set(SHUFFLE_KEY, previous)
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_KEY, listing)


def run_once_each(stream: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str, part: str = "kpart", offset: str = "koffset") -> None:
    """Call ``run(records, batch_id)`` for every micro-batch, with each record of the stream in one of them.

    Copies are dropped however late they or their originals come.  What was
    read is kept in ``checkpoint`` as intervals of offsets.  A batch may run
    again after a failure, with the same records and id, and must then replace what it did.
    """
    seen = SeenOffsets(stream.sparkSession, f"{checkpoint}/seen")

    def each(batch: DataFrame, batch_id: int) -> None:
        records = seen.fresh(batch, batch_id, part, offset)
        run(records, batch_id)
        records.unpersist()

    run_available(stream.writeStream.foreachBatch(each), checkpoint)
