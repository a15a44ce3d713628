"""Which texts contain which phrases, word for word, for any number of phrases.

A filter of a few bits for each phrase is sent to all tasks.  It knows every
phrase, and also its opening: its first 1, 2, 4, 8 ... words, as many as it has.
Each text is searched for openings, and where one stands, for phrases that go
on from there.  Only runs of words that pass the filter leave their task; as the
filter lets a few others through, they are then compared with the phrases.
Long phrases have more bits, since a long text has very many long runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROOM, MOST_BITS = 4, 1 << 27  # bits of the filter for each that is set
LONG, FEW, MANY = 16, 2, 12
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 1 << 64)
OPENING, WHOLE = np.uint64(0x632BE59BD9B4E019), np.uint64(0xD6E8FEB86659FD93)


def spaced_words(text: Column) -> Column:
    """The words between spaces; anything else, such as tabs, stays inside them."""
    return F.filter(F.split(text, " "), lambda word: word != "")


def filed_phrases(texts: DataFrame, text: str) -> DataFrame:
    """Each distinct phrase once, as its words joined by single spaces, with the length of its opening."""
    words = texts.select(F.array_join(spaced_words(F.col(text)), " ").alias("phrase")).where("phrase <> ''").distinct()
    binary = F.bin(F.size(F.split("phrase", " ")))
    return words.select("phrase", F.pow(F.lit(2), F.length(binary) - 1).cast("int").alias("run"))


class _Words:
    """The words of a block of texts, which are joined by single spaces and not empty."""

    def __init__(self, texts: pa.Array):
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        self.data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds -= bounds[0]
        spaces = np.flatnonzero(self.data == 32)
        self.start = np.sort(np.concatenate([bounds[:-1], spaces + 1]))
        self.end = np.sort(np.concatenate([bounds[1:], spaces]))
        self.first = np.searchsorted(self.start, bounds)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.left = self.first[self.row + 1] - np.arange(len(self.row))  # words from here to the end of the text
        with np.errstate(over="ignore"):
            power, self._back = (np.cumprod(np.full(len(self.data) + 1, step, np.uint64)) for step in (BASE, BACK))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.data + np.uint64(1)) * power[:-1], dtype=np.uint64)])

    def places(self, at: np.ndarray, length: np.ndarray | int, kind: np.uint64, count: int) -> np.ndarray:
        """``count`` bits, before they are cut to the filter's size, for the ``length`` words from each word ``at``."""
        start, end = self.start[at], self.end[at + length - 1]
        value = (self._sums[end] - self._sums[start]) * self._back[start] ^ kind
        value = (value ^ value >> np.uint64(32)) * np.uint64(BASE)
        value = (value ^ value >> np.uint64(29)) * np.uint64(BACK)
        step = value & np.uint64(0xFFFFFFFF) | np.uint64(1)
        return (value >> np.uint64(32)) + np.arange(count, dtype=np.uint64)[:, None] * step

    def runs(self, at: np.ndarray, length: int) -> Iterator[pa.Table]:
        """Row and text of the ``length`` words from each word ``at``."""
        start, size = self.start[at], self.end[at + length - 1] - self.start[at]
        parts = 1 + int(size.sum()) // (16 * BLOCK)
        for start, size, row in zip(*(np.array_split(x, parts) for x in (start, size, self.row[at])), strict=True):
            bounds = np.concatenate([[0], np.cumsum(size)])
            data = self.data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], size)]
            texts = pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
            yield _distinct(pa.table({"row": row, "phrase": texts}))


def _distinct(found: pa.Table) -> pa.Table:
    return found.group_by(["row", "phrase"]).aggregate([])


def _blocks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about a block of bytes, or of one longer text, with their first row."""
    bounds, first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1], 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(bounds, int(bounds[first]) + BLOCK, side="right")) - 1)
        yield first, texts.slice(first, after - first)
        first = after


def _bits(run: int) -> int:
    return FEW if run < LONG else MANY


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """Bytes in which the bits of all phrases and their openings are set, 16 MB at most."""
    count = sum(2 * _bits(row.run) * row["count"] for row in phrases.groupBy("run").count().collect())
    bits = min(MOST_BITS, 1 << max(15, (ROOM * count).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _blocks(batch.column(0)):
                words = _Words(texts)
                openings = batch.column(1).slice(first, len(texts)).to_numpy()
                for opening in np.unique(openings):
                    rows = np.flatnonzero(openings == opening)
                    at, length = words.first[rows], np.diff(words.first)[rows]
                    both = np.concatenate([words.places(at, opening, OPENING, _bits(opening)), words.places(at, length, WHOLE, _bits(opening))])
                    yield pa.RecordBatch.from_arrays([pa.array((both.ravel() % np.uint64(bits)).astype(np.int64))], ["place"])

    places = phrases.select("phrase", "run").mapInArrow(run, "place long")
    parts = places.select(F.floor(F.col("place") / 32768).alias("part"), (F.col("place") % 32768).alias("bit")).repartition("part")
    out = np.zeros((bits // 32768, 4096), np.uint8)
    for part, found in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        out[part] = np.frombuffer(found, np.uint8)
    return out.ravel()


def possible_phrases(texts: DataFrame, ids: Sequence[str], text: str, known: np.ndarray, runs: Sequence[int]) -> DataFrame:
    """Each row's ``ids`` with every ``phrase`` that its text contains, once, and with a few runs of words that are none.

    ``known`` comes from :func:`phrase_filter`, ``runs`` are the lengths of openings.
    """
    sent = texts.sparkSession.sparkContext.broadcast(known)
    rows = texts.select(F.array_join(spaced_words(F.col(text)), " ").alias("text"), *ids).where("text <> ''")
    names = [f"id_{k}" for k in range(len(ids))]
    rows = rows.toDF("text", *names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value

        def passing(words: _Words, at: np.ndarray, length: int, kind: np.uint64) -> np.ndarray:
            place = words.places(at, length, kind, _bits(length)) % np.uint64(8 * len(known))
            return at[(known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)]

        for batch in batches:
            for first, texts in _blocks(batch.column(0)):
                words, found = _Words(texts), []
                for opening in runs:
                    at = np.flatnonzero(words.left >= opening)
                    at = passing(words, at, opening, OPENING)
                    for length in range(opening, 2 * opening):
                        at = at[words.left[at] >= length]
                        if not len(at):
                            break
                        found += words.runs(passing(words, at, length, WHOLE), length)
                if found:
                    each = _distinct(pa.concat_tables(found)).combine_chunks()
                    row = pa.array(each["row"].to_numpy() + first)
                    for part in each["phrase"].chunks:
                        yield pa.RecordBatch.from_arrays([*(batch.column(1 + k).take(row) for k in range(len(ids))), part], [*names, "phrase"])

    kinds = [f"{name} {rows.schema[name].dataType.simpleString()}" for name in names]
    return rows.mapInArrow(run, ", ".join([*kinds, "phrase string"])).toDF(*ids, "phrase")


def containing(texts: DataFrame, ids: Sequence[str], text: str, phrases: DataFrame, runs: Sequence[int]) -> DataFrame:
    """Each row's ``ids`` with every phrase that its text contains, once.

    ``phrases`` come from :func:`filed_phrases`, ``runs`` are the lengths of their openings.
    """
    found = possible_phrases(texts, ids, text, phrase_filter(phrases), runs)
    return found.join(phrases.select("phrase"), "phrase", "left_semi").select(*ids, "phrase")
