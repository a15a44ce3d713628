"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Close fingerprints are found with vantage-point trees.  A node parts its
fingerprints by their distance from a vantage point; by the triangle
inequality only those near the boundary can have a close partner on the other
side, so only they visit it.  The upper part of a tree, fitted on a small
sample, deals all fingerprints to shards; each shard goes on with a tree of its
own and compares what is left in a leaf bit by bit.

In 64 dimensions most distances from a vantage point are alike, so nearly all
would be near every boundary.  But of two fingerprints that differ in three
bits at most, one half differs in one bit at most: there is a tree for each
half, with boundaries one bit wide, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import components, contract
from rillet.llm.encoding import ragged
from rillet.llm.storage import settled
from rillet.llm.textarrays import LOWER, SPACE, Slab, slabs, words_of

WHOLE = np.uint64(2**64 - 1)
HALVES = (np.uint64(2**32 - 1), WHOLE ^ np.uint64(2**32 - 1))
SHARD, DEPTH, SAMPLED = 8192, 16, 64  # fingerprints of a shard, levels of the upper tree at most, sample for each shard
LEAF, TILE, HELD = 256, 1 << 14, 1 << 20


def fingerprints(slab: Slab, size: int) -> np.ndarray:
    """Fingerprint of each text: a bit is set if it is in over half of the hashes of all ``size``-word shingles."""
    words = words_of(slab, fold_case=True)
    count = np.diff(words.first)
    ends = np.cumsum(words.ends - words.starts + 1)  # of the words with one space after each
    joined = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    letters = np.ones(len(joined), bool)
    letters[ends - 1] = False
    joined[letters] = LOWER[slab.data[~SPACE[slab.data]]]
    text = joined.tobytes()
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    first = ragged(words.first[:-1], shingles)
    last = np.minimum(first + size - 1, np.repeat(words.first[1:] - 1, shingles))
    spans = zip((ends[first] - (words.ends - words.starts)[first] - 1).tolist(), (ends[last] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(text[a:b], 42) for a, b in spans), np.uint64, len(first))
    out = np.zeros(slab.rows, np.uint64)
    full = shingles > 0
    if full.any():
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[full], axis=0, dtype=np.int64)
        out[full] = np.packbits(2 * ones > shingles[full, None], axis=1).view(">u8").ravel()
    return out


def distance(x: np.ndarray, y: np.ndarray, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((x ^ y) & mask).astype(np.int64)


def vantage_point(values: np.ndarray, mask: np.uint64, reach: int) -> tuple[np.uint64, int]:
    """A vantage point and radius that part ``values`` evenly with few near the boundary."""
    best = (len(values) + 1, np.uint64(0), 0)
    for point in values[:: max(1, len(values) // 8)][:8]:
        counts = np.bincount(distance(values, point, mask), minlength=65)
        inner = np.cumsum(counts)
        middle = int(np.searchsorted(inner, len(values) / 2))
        for radius in {max(0, middle - 1), middle}:
            near = inner[radius] - (inner[radius - reach] if radius >= reach else 0)
            best = min(best, (int(max(inner[radius], len(values) - inner[radius] + near)), point, radius))
    return best[1], best[2]


@dataclass
class UpperTree:
    """A complete tree over one part of the bits; node k has the children 2k + 1 (inner) and 2k + 2."""

    mask: np.uint64
    reach: int
    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, mask: np.uint64, reach: int, depth: int) -> UpperTree:
        tree = cls(mask, reach, np.zeros(2**depth - 1, np.uint64), np.zeros(2**depth - 1, np.int64))
        parts = {0: sample}
        for node in range(2**depth - 1):
            values = parts.pop(node)
            if len(values):
                tree.points[node], tree.radii[node] = vantage_point(values, mask, reach)
            inner = distance(values, tree.points[node], mask) <= tree.radii[node]
            parts[2 * node + 1], parts[2 * node + 2] = values[inner], values[~inner]
        return tree

    def deal(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in ``values``, shard, and whether it is at home there, of each copy.

        Every value is at home in one shard and a guest wherever values at home could be close that did not come to it.
        """
        which, node, home = np.arange(len(values)), np.zeros(len(values), np.int64), np.ones(len(values), bool)
        for _ in range(len(self.points).bit_length()):
            far, radius = distance(values[which], self.points[node], self.mask), self.radii[node]
            inner, near = far <= radius, (far > radius - self.reach) & (far <= radius + self.reach)
            # a guest near the boundary goes both ways; of those at home, only inner ones cross it
            cross = np.flatnonzero(near & (inner | ~home))
            other = np.where(inner[cross], 2, 1) + 2 * node[cross]
            node = np.concatenate([2 * node + np.where(inner, 1, 2), other])
            which, home = np.concatenate([which, which[cross]]), np.concatenate([home, np.zeros(len(cross), bool)])
        return which, node - len(self.points), home


def close_pairs(home: np.ndarray, guests: np.ndarray, mask: np.uint64, reach: int, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that differ in up to ``limit`` bits, one at least at ``home``, of those that differ in up to ``reach`` bits of ``mask``."""
    waiting = [(home, guests, mask, reach)]
    while waiting:
        home, guests, mask, reach = waiting.pop()
        inner = np.zeros(len(home), bool)
        if len(home) > LEAF:
            point, radius = vantage_point(home, mask, reach)
            far, guest_far = distance(home, point, mask), distance(guests, point, mask)
            inner = far <= radius
        if inner.any() and not inner.all():
            crossing = home[inner & (far > radius - reach)]
            waiting.append((home[inner], guests[guest_far <= radius + reach], mask, reach))
            waiting.append((home[~inner], np.concatenate([guests[guest_far > radius - reach], crossing]), mask, reach))
        elif len(home) > LEAF and mask != WHOLE:  # equal in this part of the bits
            waiting.append((home, guests, WHOLE, limit))
        else:
            others = np.concatenate([home, guests])
            for first in range(0, len(home), LEAF):
                block = home[first : first + LEAF]
                for start in range(first, len(others), TILE):
                    tile = others[start : start + TILE]
                    a, b = np.nonzero(np.bitwise_count(block[:, None] ^ tile) <= limit)
                    apart = block[a] != tile[b]
                    yield block[a[apart]], tile[b[apart]]


def _shard_links(home: np.ndarray, guests: np.ndarray, mask: np.uint64, reach: int, limit: int) -> pd.DataFrame:
    """Links that join what close pairs join, at most one for each fingerprint and about a million pairs."""
    held, size, done = [], 0, []

    def shrink() -> None:
        pairs = pd.DataFrame({side: np.concatenate([p[k] for p in held]).view(np.int64) for k, side in enumerate("ab")})
        done.extend(contract(iter([pairs])))
        held.clear()

    for pair in close_pairs(home, guests, mask, reach, limit):
        held.append(pair)
        size += len(pair[0])
        if size >= HELD:
            shrink()
            size = 0
    if size:
        shrink()
    return pd.concat(done) if done else pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})


def close_fingerprints(distinct: DataFrame, limit: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect every two of the distinct ``fingerprint`` values which differ in up to ``limit`` bits.

    Pairs that other links connect already are not listed.  The upper trees are fitted on about one in 128 fingerprints.
    """
    count, reach = distinct.count(), limit // len(HALVES)
    depth = min(DEPTH, max(0, (count // SHARD).bit_length()))
    share = min(2**depth * SAMPLED / max(count, 1), SAMPLED / SHARD)
    chosen = distinct.where(F.expr(f"pmod(xxhash64(fingerprint), {1 << 30}) < {int(share * (1 << 30)) if depth else 0}"))
    sample = np.sort(chosen.select("fingerprint").toPandas()["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    trees = [UpperTree.fit(sample, mask, reach, depth) for mask in HALVES]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for k, tree in enumerate(trees):
                which, shard, home = tree.deal(values)
                columns = [np.full(len(which), k, np.int32), shard, values[which].view(np.int64), home]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tree", "shard", "fingerprint", "home"])

    def search(table: pa.Table) -> pa.Table:
        values, home = table["fingerprint"].to_numpy().view(np.uint64), table["home"].to_numpy()
        mask = HALVES[table["tree"][0].as_py()]
        return pa.Table.from_pandas(_shard_links(values[home], values[~home], mask, reach, limit), preserve_index=False)

    dealt = distinct.select("fingerprint").mapInArrow(deal, "tree int, shard bigint, fingerprint bigint, home boolean")
    return dealt.groupBy("tree", "shard").applyInArrow(search, "a bigint, b bigint")


def near_copies(docs: DataFrame, keep: list[str], text: str = "text", size: int = 5, limit: int = 3) -> DataFrame:
    """The columns ``keep`` of every row as the struct ``row``, with its ``fingerprint`` and ``group_id``.

    The fingerprint has 64 bits, each the majority of the XXH64 hashes (seed
    42) of the ``size``-word shingles, repeats included, ASCII case folded and
    words joined by single spaces.  A text of fewer words is one shingle; null
    texts and those without words have fingerprint 0 and are linked like any
    other.  Texts are linked when their fingerprints differ in up to ``limit``
    bits; a chain of links shares one ``group_id``, the least fingerprint in it.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(slab.first_row, slab.rows), pa.array(fingerprints(slab, size).view(np.int64))], ["row", "fingerprint"])

    rows = settled(rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, fingerprint bigint"), "simhash")
    distinct = settled(rows.select("fingerprint").distinct(), "simhash-distinct")
    labels = components(close_fingerprints(distinct, limit)).withColumnRenamed("node", "fingerprint")
    return rows.join(labels, "fingerprint", "left").select("row", "fingerprint", F.coalesce("root", "fingerprint").alias("group_id"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (three-word shingles) of every row of ``documents``, and the smallest ``doc_id`` that links reach."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = settled(near_copies(docs, ["doc_id"], size=3), "simhash-groups")
    first = rows.groupBy("group_id").agg(F.min("row.doc_id").alias("component_id"))
    return rows.join(first, "group_id").select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
