"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Texts with equal shingle sets count as one class.  A class is looked up by
the prefix of its set, shingles of rare hash buckets first: two sets can only
reach the threshold if their prefixes meet.  Classes with the same prefix and
the same size form one group, and groups, not texts, are paired.

Pairs are found in two passes, so that a large family of copies never becomes all of
its pairs.  First each group is compared with its next neighbour and with one
hub in every list of groups that share a shingle, which joins most families.  Then
the groups are expanded to their members, and only members that are still in
different components are paired.  Pairs that a short sketch of their sets shows to
differ too much are dropped; all others are verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.components import components
from rillet.llm.keyfilter import could_match
from rillet.llm.storage import settled
from rillet.llm.textarrays import Slab, mix, slabs, words_of

BUCKET_BITS = 18
CHUNK = 1 << 10


def shingle_sets(slab: Slab, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle of each text, ordered by row; a text of fewer words is one shingle."""
    words = words_of(slab, fold_case=True)
    at, value = words.grams(size)
    row = words.row[at]
    count = np.diff(words.first)
    for few in range(1, min(size, int(count.max(initial=0)) + 1)):
        short = np.flatnonzero(count == few)
        whole = np.full(len(short), few, np.uint64)
        for k in range(few):
            whole = mix(whole * np.uint64(31) + words.hashes[words.first[short] + k])
        row, value = np.concatenate([row, short]), np.concatenate([value, whole])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def set_ids(row: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit identity of each row's set."""
    bounds = np.searchsorted(row, np.arange(rows + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value), dtype=np.uint64)])
    return np.diff(bounds), mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def parities(row: np.ndarray, value: np.ndarray, n: np.ndarray) -> list[bytes]:
    """Sketch of each row's set: whether each hash bucket holds an odd number of its shingles.

    A row has at least as many buckets as shingles, a power of two from 64 on.
    Two sets differ in at least as many shingles as their sketches in bits.
    """
    bits = 1 << np.ceil(np.log2(np.maximum(n, 64))).astype(np.int64)
    first = np.cumsum(bits) - bits
    place = (mix(value) & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(first[row] + place, minlength=int(bits.sum())).astype(np.uint8) & 1, bitorder="little").tobytes()
    return [odd[a : a + b] for a, b in zip((first // 8).tolist(), (bits // 8).tolist(), strict=True)]


def least_difference(a: bytes, b: bytes) -> int:
    """Number of shingles that two sets differ in at least, by their sketches."""
    x, y = sorted((a, b), key=len)
    large, bits = int.from_bytes(y, "little"), 8 * len(y)
    while bits > 8 * len(x):  # the buckets of the shorter sketch are unions of those of the longer one
        bits //= 2
        large = (large >> bits) ^ (large & ((1 << bits) - 1))
    return (int.from_bytes(x, "little") ^ large).bit_count()


def _describe(docs: DataFrame, keep: list[str], text: str, size: int) -> DataFrame:
    """Each text's ``row``, ``n`` and ``set_id``; besides, how many shingles fall into each hash bucket, in chunks for each task."""
    rows = docs.select(F.col(text).alias("text"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.xxhash64(text).alias("text_key"))
    kind = rows.schema["row"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, shape = np.zeros(1 << BUCKET_BITS, np.int64), None
        names = ["row", "text_key", "n", "set_id", "chunk", "counts"]
        for batch in batches:
            shape = batch.column(1).type
            for slab in slabs(batch.column(0)):
                row, value = shingle_sets(slab, size)
                seen += np.bincount((value >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(seen))
                n, ids = set_ids(row, value, slab.rows)
                none = pa.nulls(slab.rows, pa.int32())
                here = [batch.column(c).slice(slab.first_row, slab.rows) for c in (1, 2)]
                yield pa.RecordBatch.from_arrays([*here, pa.array(n), pa.array(ids), none, pa.nulls(slab.rows, pa.binary())], names)
        if shape is not None:
            chunks = len(seen) // CHUNK
            counts = pa.array([seen[k * CHUNK : (k + 1) * CHUNK].astype(np.int64).tobytes() for k in range(chunks)], pa.binary())
            nothing = pa.nulls(chunks, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(chunks, shape), nothing, nothing, nothing, pa.array(np.arange(chunks, dtype=np.int32)), counts], names)

    return rows.mapInArrow(run, f"row {kind.simpleString()}, text_key bigint, n bigint, set_id bigint, chunk int, counts binary")


def _bucket_sizes(described: DataFrame) -> np.ndarray:
    """Shingles in each hash bucket over all texts (2 ** 18 numbers, whatever the input)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["chunk", "counts"])

    out = np.zeros(1 << BUCKET_BITS, np.int64)
    parts = described.where("chunk is not null").select("chunk", "counts").repartition("chunk").mapInArrow(add, "chunk int, counts binary")
    for chunk, counts in parts.toLocalIterator():
        out[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(counts, np.int64)
    return out


def _prefixes(docs: DataFrame, text: str, size: int, percent: int, bucket_sizes: np.ndarray) -> DataFrame:
    """``set_id``, ``n``, ``sketch`` and the ``prefix`` of each text's set: the shingles of which one at least is in any set similar enough."""
    sizes = docs.sparkSession.sparkContext.broadcast(bucket_sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column(0)):
                row, value = shingle_sets(slab, size)
                n, ids = set_ids(row, value, slab.rows)
                common = sizes.value[(value >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
                order = np.lexsort((value, common, row))
                place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
                length = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
                prefix = value[order][place < length[row]].view(np.int64)
                bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                full = pa.array(n > 0)
                out = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n), pa.array(parities(row, value, n), pa.binary()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(prefix))], ["set_id", "n", "sketch", "prefix"])
                yield out.filter(full)

    return docs.select(text).mapInArrow(run, "set_id bigint, n bigint, sketch binary, prefix array<bigint>").dropDuplicates(["set_id"]).withColumn("group_id", F.xxhash64("prefix", "n"))


def _promising(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) without those whose sketches differ more than similar sets can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, x, y = batch.columns
            apart = np.fromiter(map(least_difference, x.to_pylist(), y.to_pylist()), np.int64, batch.num_rows)
            close = (100 + percent) * apart <= (100 - percent) * n.to_numpy()
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(close))

    left, right = (prefixes.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    both = pairs.join(left, "a").join(right, "b")
    return both.select("a", "b", F.expr("n_a + n_b"), "sketch_a", "sketch_b").mapInArrow(run, "a bigint, b bigint")


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) of sets whose intersection has at least ``percent`` of the union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                keys, sizes = [], []
                for side in (2, 3):
                    found, count = [], np.zeros(part.num_rows, np.int64)
                    for slab in slabs(part.column(side)):
                        row, value = shingle_sets(slab, size)
                        count[slab.first_row : slab.first_row + slab.rows] = np.bincount(row, minlength=slab.rows)
                        found.append(np.stack([(row + slab.first_row).astype(np.uint64), value], axis=1))
                    keys.append(np.concatenate(found))
                    sizes.append(count)
                both = np.concatenate(keys)
                both = both[np.lexsort((both[:, 1], both[:, 0]))]
                shared = np.bincount(both[1:][(both[1:] == both[:-1]).all(axis=1)][:, 0].astype(np.int64), minlength=part.num_rows)
                close = 100 * shared >= percent * (sizes[0] + sizes[1] - shared)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(close))

    left, right = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def _neighbours(prefixes: DataFrame) -> DataFrame:
    """Groups (equal prefix and size) at each shingle of their prefixes that another group has too.

    Groups of several members are also listed at their first shingle, where their members meet each other.
    ``next`` is the next larger group there, ``hub`` the one with the fewest
    rarer shingles: of copies with small changes, most likely their original.
    """
    groups = prefixes.groupBy("group_id").agg(F.min("set_id").alias("set_id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"), (F.count("*") > 1).alias("several"))
    at = Window.partitionBy("shingle").orderBy("n", "group_id")
    entries = groups.select("group_id", "set_id", "n", "several", F.posexplode("prefix").alias("place", "shingle"))
    beside = {"next": F.lead("set_id").over(at), "next_n": F.lead("n").over(at), "before": F.lag("n").over(at)}
    shared = entries.withColumns(beside).where("next is not null or before is not null or several and place = 0").drop("before", "several")
    plainest = Window.partitionBy("shingle").orderBy("place", "n", "group_id")
    return shared.withColumns({"hub": F.first("set_id").over(plainest), "hub_n": F.first("n").over(plainest)})


def _texts(docs: DataFrame, described: DataFrame, pairs: DataFrame, text: str) -> DataFrame:
    """One text for each set in ``pairs``; other texts are not shuffled."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keys = settled(described.where("chunk is null").groupBy("set_id").agg(F.min("text_key").alias("text_key")).join(wanted, "set_id"), "jaccard-keys")
    listed = could_match(keys, F.col("text_key"))
    rows = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).where(listed(F.col("text_key"))).join(keys, "text_key")
    return rows.groupBy("text_key", "set_id").agg(F.first("text").alias("text")).drop("text_key")


def _remaining(lists: DataFrame, members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that could be similar and lie in different components so far."""
    sets = members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "group_id", F.coalesce("root", "set_id").alias("root"))
    entries = settled(lists.select("shingle", "group_id", "n", "place").join(sets, "group_id").drop("group_id"), "jaccard-entries")
    mixed = entries.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    entries = entries.join(mixed, "shingle")
    x, y = (entries.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "n", "place", "root")]) for side in "xy")
    # a pair shows at the first shingle that both prefixes have: what follows there bounds the intersection
    bound = f"{100 + percent} * least(n_x - place_x, n_y - place_y) >= {percent} * (n_x + n_y)"
    found = x.join(y, "shingle").where("root_x < root_y").where(bound)
    return found.select(F.least("set_id_x", "set_id_y").alias("a"), F.greatest("set_id_x", "set_id_y").alias("b")).distinct()


def near_duplicates(docs: DataFrame, keep: list[str], text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The columns ``keep`` of every row as the struct ``row``, ``n`` (distinct shingles) and ``group_id``.

    Two texts are linked when their sets of ``size``-word shingles (ASCII
    case folded) share at least ``percent`` of their union; rows that a chain
    of links joins have one ``group_id``.  Null texts and texts without words
    have ``n`` 0 and a null ``group_id``.  Sets are told apart by 64-bit
    hashes; candidate pairs are verified.
    """
    described = settled(_describe(docs, keep, text, size), "jaccard-sets")
    prefixes = settled(_prefixes(docs, text, size, percent, _bucket_sizes(described)), "jaccard-prefixes")
    members = prefixes.select("set_id", "group_id")
    lists = settled(_neighbours(prefixes), "jaccard-lists")

    leads = members.groupBy("group_id").agg(F.min("set_id").alias("lead"), F.count("*").alias("size")).where("size > 1")
    inside = members.join(leads, "group_id").where("set_id <> lead").select(F.col("lead").alias("a"), F.col("set_id").alias("b"))
    tried = inside
    for other in ("next", "hub"):
        fits = f"{other} <> set_id and 100 * least(n, {other}_n) >= {percent} * greatest(n, {other}_n)"
        tried = tried.union(lists.where(fits).select(F.least("set_id", other).alias("a"), F.greatest("set_id", other).alias("b")))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = settled(_promising(pairs, prefixes, percent), "jaccard-pairs")
        texts = settled(_texts(docs, described, pairs, text), "jaccard-texts")
        return settled(_similar(pairs, texts, size, percent), "jaccard-links")

    tried = settled(tried.distinct(), "jaccard-tried")
    labels = components(linked(tried))
    more = linked(_remaining(lists, members, labels, percent).join(tried, ["a", "b"], "left_anti"))
    labels = components(labels.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    rows = described.where("chunk is null").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    return rows.select("row", "n", F.when(F.col("n") > 0, F.coalesce("root", "set_id")).alias("group_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with the smallest ``doc_id`` that links of at least 85 % of four-word shingles reach."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = settled(near_duplicates(docs, ["doc_id"], size=4, percent=85), "similar-documents")
    first = rows.where("n > 0").groupBy("group_id").agg(F.min("row.doc_id").alias("component_id"))
    out = rows.join(first, "group_id", "left")
    return out.select("row.doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("row.doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each group of near-duplicate texts (five-word shingles, 80 %); texts without words all stay.

    The longest text of a group stays, of equally long ones that with the smallest id.
    Groups are formed of ids and hashes; ``docs`` is then read again without
    the rows to leave out, so that no whole row is stored on the way and only
    rows that may have to go are shuffled.
    """
    slim = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), F.length(text).alias("length"), F.col(text).alias("text"))
    rows = near_duplicates(slim, ["id", "key", "length"]).where("group_id is not null").select("group_id", "row.*")
    order = F.struct(-F.col("length"), F.col("id").isNull(), "id", "key")
    best = rows.groupBy("group_id").agg(F.min(order).alias("best"), F.count("*").alias("size")).where("size > 1")
    members = rows.join(best, "group_id").select("id", "key", order.eqNullSafe(F.col("best")).alias("stays"))
    counted = members.groupBy("id", "key", "stays").agg(F.count("*").alias("copies"))
    spare = settled(counted.where("not stays or copies > 1").drop("copies"), "jaccard-spare")
    repeated = settled(spare.where("stays"), "jaccard-repeated")  # several rows with one id and text

    def among(keys: DataFrame) -> Column:
        return docs[id_column].eqNullSafe(keys["id"]) & (F.xxhash64(docs[text]) == keys["key"])

    listed = could_match(spare, F.xxhash64("id", "key"))(F.xxhash64(docs[id_column], F.xxhash64(docs[text])))
    in_question = docs.where(listed)
    one_each = in_question.join(repeated, among(repeated), "left_semi").dropDuplicates([id_column, text])
    return docs.where(~listed).union(in_question.join(spare, among(spare), "left_anti")).union(one_each)
