"""Texts that hold benchmark items, also slightly changed ones.

The search starts from seeds: two short runs of an item's letters that stand in
a text with at most one other letter between them, on either side.  Changes
spread over every word leave such seeds as well as a replaced passage does.
Items are cut into tiles of up to 32 letters.  Where the tile of a seed is
similar to the text around it, all tiles of the item are compared with the text;
their distances together never exceed that of the item, so this drops nothing
that is similar enough.  The edit distance of what remains is computed exactly.

Items of fewer than five words are looked up as they stand, word for word.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.storage import new_folder, open_folder, settled
from rillet.llm.textarrays import BASE, LOWER, SPACE, Slab, slabs, words_of

KEY_BITS = 21
HALVES = (4, 3)  # letters in each run of a seed: fewer where more would miss too many items
TILE = 32
CLASSES = 32  # letters with equal low bits count as equal until the last step
NEAR = 8  # starts so close together are tried as one
STRIDE = 1 << 16
FEWEST_WORDS = 5


def plain(slab: Slab) -> Slab:
    """ASCII letters in lower case, and a single space for each run of white space."""
    space = SPACE[slab.data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    marks = np.concatenate([[0], np.cumsum(keep)])
    return Slab(slab.first_row, np.where(space, np.uint8(32), LOWER[slab.data])[keep], marks[slab.bounds])


def edit_distance(item: bytes, text: bytes) -> int:
    """Fewest edits between ``item`` and any part of ``text``, by bit-parallel dynamic programming."""
    masks: dict[int, int] = {}
    for k, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << max(0, len(item) - 1)
    up, down, best = full, 0, len(item)
    score = best
    for match in map(masks.get, text, repeat(0)):
        across = (((match & up) + up) ^ up) | match
        vertical = match | down
        more, less = down | (full & ~(across | up)), up & across
        if more & top:
            score += 1
        elif less & top:
            score -= 1
            if score < best:
                best = score
        more <<= 1
        up, down = (less << 1 | ~(vertical | more)) & full, more & vertical
    return best


@dataclass
class Items:
    """Benchmark items with the lookup tables for their search."""

    ids: list
    texts: list[bytes]
    most: np.ndarray  # edits allowed in each item
    half: int
    keys: np.ndarray  # sorted hashes of seeds
    places: np.ndarray  # of the seeds, in all texts in a row
    buckets: np.ndarray  # by the first bits of a hash, where its seeds start
    filled: np.ndarray
    item: np.ndarray  # by place
    tile: np.ndarray  # by place
    first_tile: np.ndarray  # of each item
    tile_start: np.ndarray  # in its item
    tile_most: np.ndarray
    masks: np.ndarray  # by tile and class of letters, where the tile has them
    bounds: np.ndarray


def seed_keys(data: np.ndarray, half: int, gap: int) -> np.ndarray:
    """Hash of the two runs of ``half`` letters, ``gap`` letters apart, that start at each place."""
    count = len(data) - 2 * half - gap + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    runs = np.zeros(len(data) - half + 1, np.uint32)
    for k in range(half):
        runs = runs << np.uint32(8) | data[k : k + len(runs)]
    return (runs[:count].astype(np.uint64) << np.uint64(32) | runs[half + gap :]) * np.uint64(BASE)


def prepare(ids: list, texts: list[str | None], share: float, recall: float) -> Items | None:
    """Search tables for the items of at least five words; None if there is none."""
    slab = plain(next(slabs(pa.array(texts, pa.string()), 1 << 62)))
    words = words_of(slab)
    keep = np.flatnonzero(np.diff(words.first) >= FEWEST_WORDS)
    if not len(keep):
        return None
    texts = [slab.data[words.starts[words.first[k]] : words.ends[words.first[k + 1] - 1]].tobytes() for k in keep]

    # copies at the largest distance tell how short the seeds have to be
    rng = np.random.default_rng(11)
    trial = rng.integers(0, len(texts), 300)
    changed = []
    for k in trial:
        letters = list(texts[k])
        for place in sorted(rng.permutation(len(letters))[: int(share * len(letters))], reverse=True):
            letters[place : place + 1] = [[], [letters[place], 101], [97 + int(rng.integers(26))]][int(rng.integers(3))]
        changed.append(bytes(letters))
    copies = Slab(0, np.frombuffer(b"".join(changed), np.uint8), np.cumsum([0, *map(len, changed)]))
    for half in HALVES:
        items = _tables([ids[k] for k in keep], texts, share, half)
        if sum(k in found for k, found in zip(trial, search(copies, items), strict=True)) >= recall * len(trial):
            break
    return items


def _tables(ids: list, texts: list[bytes], share: float, half: int) -> Items:
    data, lengths = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    item = np.repeat(np.arange(len(texts)), lengths)
    inside = np.arange(len(data)) - bounds[item]

    tiles = -(-lengths // TILE)
    first_tile = np.concatenate([[0], np.cumsum(tiles)])
    tile = first_tile[item] + inside * tiles[item] // lengths[item]
    begin = np.searchsorted(tile, np.arange(first_tile[-1] + 1))
    size = np.diff(begin)
    masks = np.zeros((len(size), CLASSES), np.uint32)
    np.bitwise_or.at(masks, (tile, data % CLASSES), np.uint32(1) << (np.arange(len(data)) - begin[tile]).astype(np.uint32))
    masks |= (0xFFFFFFFF << size & 0xFFFFFFFF).astype(np.uint32)[:, None]  # what a short tile lacks fits any letter

    keys, places = [], []
    for gap in (0, 1):
        key = seed_keys(data, half, gap)
        whole = np.flatnonzero(item[: len(key)] == item[len(data) - len(key) :])
        keys.append(key[whole])
        places.append(whole)
    key, place = np.concatenate(keys), np.concatenate(places)
    order = np.argsort(key)
    buckets = np.searchsorted(key[order] >> np.uint64(64 - KEY_BITS), np.arange((1 << KEY_BITS) + 1, dtype=np.uint64))
    most = (share * lengths).astype(np.int64)
    tile_most = np.ceil(1.5 * share * size).astype(np.int64)
    return Items(ids, texts, most, half, key[order], place[order].astype(np.int32), buckets.astype(np.int32), np.diff(buckets) > 0, item.astype(np.int32), tile.astype(np.int32), first_tile, inside[begin[:-1]], tile_most, masks.ravel(), bounds)


def tile_distances(masks: np.ndarray, tile: np.ndarray, text: np.ndarray, starts: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """Fewest edits between each tile and any part of the text that begins up to ``slack`` letters from its start."""
    out = np.zeros(len(tile), np.int64)
    for k in range(0, len(tile), 1 << 12):
        part = slice(k, k + (1 << 12))
        base, around = tile[part] * CLASSES, int(slack[part].max())
        at = starts[part] - around
        up, down = np.full(len(base), 0xFFFFFFFF, np.uint32), np.zeros(len(base), np.uint32)
        score = np.full(len(base), TILE, np.uint32)
        best = score.copy()
        for _ in range(TILE + 2 * around):
            match = masks.take(base + text.take(at, mode="clip"), mode="clip")
            at += 1
            across = match & up
            across += up
            across ^= up
            across |= match
            match |= down
            more = across | up
            np.invert(more, out=more)
            more |= down
            across &= up
            score += more >> 31
            score -= across >> 31
            np.minimum(best, score, out=best)
            more <<= 1
            across <<= 1
            np.bitwise_and(more, match, out=down)
            match |= more
            np.invert(match, out=up)
            up |= across
        out[part] = best
    return out


def _seeds(data: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Where seeds of the items stand in ``data``, and their places in the items."""
    found, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin in range(0, len(data), STRIDE):
        for gap in (0, 1):
            key = seed_keys(data[begin : begin + STRIDE + 2 * items.half + gap - 1], items.half, gap)
            bucket = (key >> np.uint64(64 - KEY_BITS)).astype(np.int64)
            at = np.flatnonzero(items.filled.take(bucket))
            low, high = items.buckets[bucket[at]], items.buckets[bucket[at] + 1]
            count = high - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(at, count)
            same = items.keys[entry] == key[at]
            found.append(at[same] + begin)
            places.append(items.places[entry[same]])
    return np.concatenate(found), np.concatenate(places)


def _distinct(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.sort(major << 32 | minor)
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    return both >> 32, both & 0xFFFFFFFF


def search(slab: Slab, items: Items) -> list[dict[int, int]]:
    """For each text the items that it holds, with their edit distance."""
    slab = plain(slab)
    out: list[dict[int, int]] = [{} for _ in range(slab.rows)]
    lengths = np.diff(items.bounds)
    margin = 2 * int(lengths.max()) + 2 * TILE
    text = np.concatenate([np.zeros(margin, np.uint8), slab.data % CLASSES, np.zeros(margin, np.uint8)])

    at, place = _seeds(slab.data, items)
    tile = items.tile[place + items.half]
    start = at + margin - (place - items.bounds[items.item[place]])  # of the item, if nothing before the seed has changed
    start, tile = _distinct((start + items.tile_start[tile]) // NEAR, tile)
    start = start * NEAR + NEAR // 2
    close = tile_distances(items.masks, tile, text, start, np.full(len(tile), NEAR)) <= items.tile_most[tile]
    start, tile = start[close], tile[close]

    item = np.searchsorted(items.first_tile, tile, side="right") - 1
    item, start = _distinct(item, (start - items.tile_start[tile]) // NEAR)
    start = start * NEAR + NEAR // 2
    order = np.argsort(items.most[item], kind="stable")
    item, start = item[order], start[order]
    for k in range(0, len(item), 1 << 12):
        here, begin = item[k : k + (1 << 12)], start[k : k + (1 << 12)]
        count = np.diff(items.first_tile)[here]
        first = np.cumsum(count) - count
        tile = np.repeat(items.first_tile[here] - first, count) + np.arange(count.sum())
        apart = tile_distances(items.masks, tile, text, np.repeat(begin, count) + items.tile_start[tile], np.repeat(items.most[here] + NEAR, count))
        for c in np.flatnonzero(np.add.reduceat(apart, first) <= items.most[here]):
            _compare(slab, items, int(here[c]), int(begin[c]) - margin, out)
    return out


def _compare(slab: Slab, items: Items, item: int, start: int, out: list[dict[int, int]]) -> None:
    """Note the item's exact distance in each text that it could lie in when it starts near ``start``."""
    text, most = items.texts[item], int(items.most[item])
    low, high = start - most - 2 * NEAR, start + len(text) + most + 2 * NEAR
    for row in range(max(0, int(np.searchsorted(slab.bounds, low, side="right")) - 1), int(np.searchsorted(slab.bounds, high))):
        if row < slab.rows and out[row].get(item, 1) > 0:
            distance = edit_distance(text, slab.data[max(low, slab.bounds[row]) : min(high, slab.bounds[row + 1])].tobytes())
            if distance <= most:
                out[row][item] = min(distance, out[row].get(item, distance))


Short = dict[int, tuple[np.ndarray, dict[bytes, list]]]


def short_items(ids: list, texts: list[str | None]) -> Short:
    """Items of fewer than five words by their number of words: hashes, and the ids of each text."""
    slab = plain(next(slabs(pa.array(texts, pa.string()), 1 << 62)))
    words = words_of(slab)
    out: Short = {}
    for n in range(1, FEWEST_WORDS):
        at, key = words.grams(n)
        whole = np.diff(words.first)[words.row[at]] == n
        known: dict[bytes, list] = {}
        for k in at[whole]:
            known.setdefault(slab.data[words.starts[k] : words.ends[k + n - 1]].tobytes(), []).append(ids[words.row[k]])
        if known:
            out[n] = (np.unique(key[whole]), known)
    return out


def search_short(slab: Slab, items: Short) -> list[set]:
    """For each text the ids of the short items that stand in it as whole words."""
    out: list[set] = [set() for _ in range(slab.rows)]
    slab = plain(slab)
    words = words_of(slab)
    for n, (keys, known) in items.items():
        at, key = words.grams(n)
        hit = np.isin(key, keys)
        at, key = at[hit], key[hit]
        order = np.lexsort((key, words.row[at]))
        at, key = at[order], key[order]
        new = np.append(True, (key[1:] != key[:-1]) | (words.row[at[1:]] != words.row[at[:-1]]))[: len(at)]
        for k in at[new]:
            out[words.row[k]].update(known.get(slab.data[words.starts[k] : words.ends[k + n - 1]].tobytes(), ()))
    return out


def _write_tables(benchmark: DataFrame, folder: str, share: float, recall: float, block: int) -> list[str]:
    """Write the search tables of each block of items to ``folder``; their file names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def written() -> Iterator[pa.RecordBatch]:
            ids, texts = ([v for b in held for v in b.column(c).to_pylist()] for c in (0, 1))
            held.clear()
            items = (prepare(ids, texts, share, recall), short_items(ids, texts)) if ids else (None, {})
            if any(items):
                system, base = open_folder(folder)
                name = uuid.uuid4().hex
                with system.open_output_stream(f"{base}/{name}", compression=None) as file:
                    pickle.dump(items, file, protocol=5)
                yield pa.RecordBatch.from_pydict({"name": [name]})

        for batch in batches:
            while batch.num_rows:
                room = block - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if room <= held[-1].num_rows:
                    yield from written()
        yield from written()

    items = benchmark.select(F.col("item_id").cast("long"), "text")
    parts = items.repartition(items.count() // block + 1)
    return sorted(row[0] for row in settled(parts.mapInArrow(run, "name string"), "benchmark-blocks").collect())


def with_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", share: float = 0.2, recall: float = 0.95, block: int = 20_000, short: bool = True) -> DataFrame:
    """The columns ``keep`` of every row as the struct ``row``, and the benchmark items in its text as ``leaks``.

    An item counts as found where a part of the text differs from it by edits
    of at most ``share`` of its bytes, apart from ASCII case and the amount of
    white space.  Items of fewer than five words are found only unchanged, as
    whole words, and not at all without ``short``.  The tables of up to ``block``
    items lie in shared storage as one file, and a task holds one of these at a time.
    """
    rows = docs.select(F.col(text).alias("text"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))
    folder = new_folder(docs.sparkSession, "benchmark-tables")
    names = _write_tables(benchmark, folder, share, recall, block)
    leak = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded, items, brief = None, None, {}
        for batch in batches:
            leaks: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for name in names:
                if name != loaded:
                    items = None  # frees the last tables before the next are read
                    system, base = open_folder(folder)
                    with system.open_input_file(f"{base}/{name}") as file:
                        loaded, (items, brief) = name, pickle.load(file)
                for slab in slabs(batch.column(0)):
                    for row, here in enumerate(search(slab, items) if items else [], slab.first_row):
                        leaks[row] += [{"item_id": items.ids[k], "distance": d} for k, d in sorted(here.items())]
                    for row, here in enumerate(search_short(slab, brief) if brief and short else [], slab.first_row):
                        leaks[row] += [{"item_id": k, "distance": 0} for k in sorted(here, key=lambda k: (k is None, k))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(leaks, leak)], ["row", "leaks"])

    kind = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.LongType())]))
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("leaks", kind)]))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of ``documents`` that holds an item of ``benchmark``, with the item and its edit distance."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return with_leaks(docs, items, ["doc_id"]).select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged.

    Items of fewer than five words drop no row, since ordinary texts use the same few words by chance.
    """
    return with_leaks(docs, benchmark, docs.columns, short=False).where(F.size("leaks") == 0).select("row.*")
