"""Mixing of text sources to target weights, in plain DataFrame operations.

The words of the mix are dealt out in equal blocks: by highest quotients
(divisors 1, 3, 5, ...) first to the sources, then to the shards of each
source.  A shard fills its quota from its texts in seeded order, going round
as often as the quota asks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.storage import settled

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, limit: int = 3, weights: int = 3) -> DataFrame:
    """``target`` words of each ``source`` beside its ``source_size``.

    Sources in code point order, null last, weigh 1, 2, ... ``weights`` and
    again from 1.  They share the sum of all sizes by weight; none gets over
    ``limit`` times its size, and what is cut goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("weight", (F.row_number().over(order) - 1) % weights + 1)
    # with the k smallest ratios of limit to weight cut, the others share the rest at some level; the highest level is the right one
    room = F.col("source_size") * limit
    low = Window.orderBy(room / F.col("weight"), "source")
    everything = Window.partitionBy()
    cut = F.sum(room).over(low.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - room
    rest = F.sum("weight").over(low.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - cut) / rest)
    target = F.least(room.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def apportion(units: DataFrame, part: list[str], unit: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each part shared among its units in proportion to ``votes``, by highest quotients.

    A quota that no seat count can undercut is set at once; the few seats
    left (at most one for each unit) are ranked by their quotients.
    """
    whole = Window.partitionBy(*part)
    count, votes = F.count("*").over(whole), F.sum("votes").over(whole)
    share = F.when(votes > 0, F.col("votes") / votes).otherwise(0.0)
    sure = F.greatest(F.lit(0), F.floor(share * (F.col("seats") - count / 2) + 0.5)).cast("long")
    base = units.withColumns({"sure": sure, "extra": F.ceil(share * count).cast("int") + 1})
    base = base.withColumn("left", F.col("seats") - F.sum("sure").over(whole))
    offers = base.where("votes > 0").select(*part, unit, "votes", "sure", "left", F.explode(F.sequence(F.lit(0), "extra")).alias("k"))
    best = Window.partitionBy(*part).orderBy((F.col("votes") / (2 * (F.col("sure") + F.col("k")) + 1)).desc(), unit, "k")
    won = offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.col("left")).groupBy(*part, unit).agg(F.count("*").alias("won"))
    same = [F.col(f"u.{c}").eqNullSafe(F.col(f"w.{c}")) for c in (*part, unit)]
    return base.alias("u").join(won.alias("w"), same, "left").select(*[f"u.{c}" for c in units.columns], (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def mix(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text", keep: list[str] | None = None, seed: int = 17, block: int = 16, shard_words: int = 500_000, limit: int = 3) -> DataFrame:
    """The columns ``keep`` of every row as the struct ``row``, with ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` counts the words of the text (null: 0), ``taken`` those that the
    mix takes, at most ``limit`` times the size.  A source misses its target
    by up to half a ``block`` for each of its shards of about ``shard_words``.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))  # with the text, rows of equal ids have a fixed order
    row = F.struct(*[F.col(f"`{c}`") for c in keep or [id_column]])
    rows = docs.select(row.alias("row"), F.col(source).alias("source"), key.alias("key"), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    light = settled(rows.select("source", "key", "size"), "mixing-sizes") if keep else None
    rows = rows if keep else settled(rows, "mixing-sizes")
    light = light if keep else rows.select("source", "key", "size")

    targets = settled(source_targets(light.groupBy("source").agg(F.sum("size").alias("source_size")), limit), "mixing-targets")
    seats = targets.withColumns({"votes": F.col("target"), "seats": F.round(F.sum("target").over(Window.partitionBy()) / block).cast("long"), "all": F.lit(0)})
    sources = apportion(seats, ["all"], "source").select("source", "source_size", "target", F.col("quota").alias("seats"), F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).alias("shards"))

    def sharded(part: DataFrame) -> DataFrame:
        joined = part.alias("r").join(F.broadcast(sources).alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        return joined.select("r.*", "source_size", "target", "seats", F.expr("pmod(xxhash64(key), shards)").alias("shard"))

    sources = settled(sources, "mixing-sources")
    shards = sharded(light).groupBy("source", "shard").agg(F.sum("size").alias("votes"), F.first("seats").alias("seats"))
    quotas = settled(apportion(shards, ["source"], "shard").select("source", "shard", F.col("votes").alias("words"), F.least(F.col("quota") * block, F.col("votes") * limit).alias("take")), "mixing-quotas")

    before = Window.partitionBy("source", "shard").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sharded(rows).withColumn("start", F.sum("size").over(before) - F.col("size"))
    same = F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.shard") == F.col("q.shard"))
    rounds = F.expr("take div greatest(words, 1)")
    part = F.greatest(F.lit(0), F.least("size", F.expr("take % greatest(words, 1)") - F.col("start")))
    return placed.alias("p").join(quotas.alias("q"), same).select("row", "size", "source_size", "target", (F.col("size") * rounds + part).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every row of ``documents`` the mix of its sources takes."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet")).select("row.doc_id", "size", "source_size", "target", "taken")


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, to the nearest whole text; columns stay."""
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return mix(docs, keep=docs.columns).where("2 * taken >= size and size > 0").select("row", F.explode(F.sequence(F.lit(1), copies))).select("row.*")
