"""Message-topic output: keyless UTF-8 string messages.

``write_topic_files`` lands messages in Kafka's record layout (binary key
and value) as Parquet under a folder, for environments without a broker;
``kafka_write`` sends the same frame to a Kafka topic and needs the Kafka
connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """(key binary null, value binary): one keyless UTF-8 message per row."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col(value_col), "UTF-8").alias("value"))


def write_topic_files(df: DataFrame, path: str, value_col: str = "value", mode: str = "errorifexists") -> None:
    as_messages(df, value_col).write.mode(mode).parquet(path)


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Messages read back as ``value`` strings."""
    return spark.read.parquet(path).select(F.decode(F.col("value"), "UTF-8").alias("value"))


def kafka_write(df: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "value") -> None:
    (as_messages(df, value_col).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
