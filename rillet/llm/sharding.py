"""Shards of near equal bytes that keep equal texts together.

Groups of equal texts are packed by best fit, largest first: each goes to the
shard with the least room that still holds it.  Only groups that matter for
the balance are packed one by one; the many small ones are packed in bundles,
so the packing handles a bounded number of items whatever the input.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.storage import settled

BUNDLES = 250  # for each shard
PIECES = 25  # that a shard of one single text has


class Room:
    """Shards by the room they have left, in order, for best-fit search."""

    def __init__(self, shards: int, capacity: int):
        self._order = [(capacity, k) for k in range(shards)]

    def place(self, size: int) -> int:
        """The fullest shard with room for ``size``, or else the emptiest one."""
        at = min(bisect.bisect_left(self._order, (size, -1)), len(self._order) - 1)
        room, shard = self._order.pop(at)
        bisect.insort(self._order, (room - size, shard))
        return shard


def pack(items: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each item, from (item, bytes) pairs."""
    room = Room(shards, -(-sum(size for _, size in items) // shards))
    return {item: room.place(size) for item, size in sorted(items, key=lambda x: (-x[1], x[0]))}


def shard(docs: DataFrame, shards: int = 40, keep: list[str] | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row as the struct ``row``, with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length (null: 0) plus 16.  Equal texts share a
    shard, null and empty ones too, unless they alone exceed a shard's size:
    such a group is dealt over several shards.  ``slot`` counts the rows of a
    shard from 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in keep or [id_column]])
    rows = docs.select(
        row.alias("row"),
        F.col(id_column).alias("id"),
        (F.octet_length(value) + 16).cast("long").alias("size"),
        F.crc32(F.encode(value, "UTF-8")).alias("text_crc32"),
        F.xxhash64(value).alias("text_key"),
    )
    light = settled(rows.drop("row"), "sharding-sizes")
    groups = settled(light.groupBy("text_key", "text_crc32").agg(F.sum("size").alias("bytes")), "sharding-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    # at most shards * BUNDLES groups are that large
    large = groups.where(F.col("bytes") * shards * BUNDLES > total).select("text_key", "text_crc32", F.ceil(F.col("bytes") * shards * PIECES / max(total, 1)).alias("pieces"))
    large = settled(large, "sharding-large")

    def units(part: DataFrame) -> DataFrame:
        """Add ``unit`` (a large group or a bundle of small ones) and ``piece`` of it."""
        joined = part.join(F.broadcast(large), ["text_key", "text_crc32"], "left")
        bundle = F.expr(f"pmod(text_key, {shards * BUNDLES})")
        return joined.withColumns({"unit": F.when(F.col("pieces").isNull(), bundle).otherwise(F.xxhash64("text_key", "text_crc32")), "piece": F.coalesce(F.expr("pmod(xxhash64(id), pieces)"), F.lit(0))})

    parts = units(light).groupBy("unit", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("unit", "piece").collect()
    placed = _place(parts, total, shards)
    schema = "unit bigint, piece bigint, shard int, first_slot bigint"
    places = docs.sparkSession.createDataFrame(placed, schema)
    within = Window.partitionBy("unit", "piece").orderBy("id", "text_crc32")
    out = units(rows).withColumn("number", F.row_number().over(within)).join(F.broadcast(places), ["unit", "piece"])
    return out.select("row", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("number") - 1).alias("slot"))


def _place(parts: list, total: int, shards: int) -> list[tuple[int, int, int, int]]:
    """Shard and first slot of each piece; only the pieces of groups larger than a shard may part."""
    whole: dict[int, int] = {}
    for p in parts:
        whole[p["unit"]] = whole.get(p["unit"], 0) + p["bytes"]
    items, item_of = {}, []
    for number, p in enumerate(parts):
        item = (p["unit"], p["piece"] if whole[p["unit"]] * shards > total else None)
        items.setdefault(item, [number, 0])[1] += p["bytes"]
        item_of.append(item)
    chosen = pack([(number, size) for number, size in items.values()], shards)
    used, out = [0] * shards, []
    for p, item in zip(parts, item_of, strict=True):
        to = chosen[items[item][0]]
        out.append((p["unit"], p["piece"], to, used[to]))
        used[to] += p["rows"]
    return out


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, in 40 shards of near equal bytes."""
    out = shard(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def with_shards(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``; where it has such columns already, with as many ``_`` behind as it takes."""
    taken = {c.lower() for c in docs.columns}
    names = [next(n for k in range(len(taken) + 1) if (n := name + "_" * k) not in taken) for name in ("shard", "slot")]
    return shard(docs, keep=docs.columns).select("row.*", F.col("shard").alias(names[0]), F.col("slot").alias(names[1]))
