"""From raw documents to training shards: quality, duplicates, benchmark leaks, source mix, shards.

``run(spark, data_dir)`` takes the table ``documents`` through all stages.
Each stage reads what the one before it wrote to shared storage, so a lost
executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.llm.decontaminate import without_leaks
from rillet.llm.jaccard import one_of_each_group
from rillet.llm.mixing import mixed
from rillet.llm.quality import keep_good
from rillet.llm.sharding import with_shards
from rillet.llm.storage import settled


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weak quality rules together find good."""
    return keep_good(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without items of the table ``benchmark``."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixed(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their place in 40 shards of near equal bytes."""
    return with_shards(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", unique_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
