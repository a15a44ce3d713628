"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both tokenizers cut the same bytes, so a text falls apart wherever tokens of
both end.  Such shared cuts are found by halving: near the middle of an
interval one is looked up by bisection, and both halves go on alike until no
interval has a shared cut inside.  All intervals of a slab of texts take each
step together.

How often two ids are linked counts over the whole corpus.  Each slab keeps a
table of its distinct id pairs, and only these tables, not single links, are
summed, looked up and sent back to the texts of their slab.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.encoding import TextEncoder, bpe_encoder, piece_encoder, ragged
from rillet.llm.storage import settled
from rillet.llm.textarrays import Slab, slabs

ID_BITS = 32


def shared_cuts(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divide texts at the ends that both tokenizers share.

    ``a`` and ``b`` are the byte ends of all tokens; tokens ``first[k]`` to
    ``last[k]`` of ``a`` are those of text k, whose last end is shared.
    Returns the tokens of ``a`` with a shared end, in order, and for each
    token of ``a`` the one of ``b`` that covers its last byte.
    """
    cover = np.empty(len(a), np.int64)
    cover[last] = np.searchsorted(b, a[last])
    cuts, low, high, reach = [last], first, last, np.ones(len(first), np.int64)
    while True:
        inside = low < high
        low, high, reach = low[inside], high[inside], reach[inside]
        if not len(low):
            return np.sort(np.concatenate(cuts)), cover
        middle = (low + high) // 2
        left, right = np.maximum(low, middle - reach + 1), np.minimum(high, middle + reach)
        tried = ragged(left, right - left)
        cover[tried] = at = np.searchsorted(b, a[tried])
        hit = np.flatnonzero(b[at] == a[tried])
        found, chosen = np.unique(np.repeat(np.arange(len(low)), right - left)[hit], return_index=True)
        cut = tried[hit[chosen]]
        cuts.append(cut)
        # without a shared end so far, look further from the middle; once all ends were tried, the interval is one group
        open_ = (left > low) | (right < high)
        open_[found] = False
        low, high = np.concatenate([low[found], cut + 1, low[open_]]), np.concatenate([cut, high[found], high[open_]])
        reach = np.concatenate([np.ones(2 * len(found), np.int64), 2 * reach[open_]])


class Vocabulary:
    """An encoder with the bytes and the decimal name of each id as arrays."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder
        self.sizes = np.array([len(t) for t in encoder.tokens])
        self._first, self._bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(encoder.tokens), np.uint8)
        width = len(str(len(encoder.tokens)))
        self.names = np.array([str(k) for k in range(len(encoder.tokens))], f"S{width}").view(np.uint8).reshape(-1, width)

    def encode(self, slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, where those of each text start, and which texts their bytes spell exactly."""
        ids, first = self.encoder.ids(slab)
        spelled = self._bytes[ragged(self._first[ids], self.sizes[ids])]
        length = np.diff(np.concatenate([[0], np.cumsum(self.sizes[ids])])[first])
        right = length == np.diff(slab.bounds)
        wrong = np.flatnonzero(spelled[np.repeat(right, length)] != slab.data[np.repeat(right, np.diff(slab.bounds))])
        ends = np.cumsum(np.where(right, length, 0))
        right[np.searchsorted(ends, wrong, side="right")] = False
        return ids, first, right


@dataclass
class Aligned:
    """Tokens of the texts of a slab that both vocabularies spell; ``*_first`` tells where those of each text start."""

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_cuts: np.ndarray  # last tokens of each group
    b_cuts: np.ndarray
    cover: np.ndarray

    def groups(self) -> np.ndarray:
        """Number of groups of each text."""
        return np.diff(np.searchsorted(self.a_cuts, self.a_first))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of both sides that overlap, one pair for each byte at which either ends, and where those of each text start."""
        shared = np.zeros(len(self.b), bool)
        shared[self.b_cuts] = True
        other = np.flatnonzero(~shared)
        left = np.concatenate([np.arange(len(self.a)), np.searchsorted(self.cover, other, side="right")])
        order = np.argsort(left, kind="stable")
        left, right = left[order], np.concatenate([self.cover, other])[order]
        return left, right, np.searchsorted(left, self.a_first)


def align_slab(slab: Slab, one: Vocabulary, other: Vocabulary) -> Aligned:
    (a, a_first, a_right), (b, b_first, b_right) = one.encode(slab), other.encode(slab)
    right = a_right & b_right
    a, b = a[np.repeat(right, np.diff(a_first))], b[np.repeat(right, np.diff(b_first))]
    a_first, b_first = (np.concatenate([[0], np.cumsum(np.where(right, np.diff(f), 0))]) for f in (a_first, b_first))
    full = np.diff(a_first) > 0
    cuts, cover = shared_cuts(np.cumsum(one.sizes[a]), np.cumsum(other.sizes[b]), a_first[:-1][full], a_first[1:][full] - 1)
    return Aligned(a, b, a_first, b_first, cuts, cover[cuts], cover)


def spell_groups(found: Aligned, one: Vocabulary, other: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Groups of all texts as ``a1,a2|b1;a3|b2,b3``, end to end, and where each text's start."""
    width = max(one.names.shape[1], other.names.shape[1]) + 1
    letters = np.zeros((len(found.a) + len(found.b), width), np.uint8)
    # the tokens of a group stand together: first those of one side, then those of the other
    a_size, b_size = (np.diff(c, prepend=-1) for c in (found.a_cuts, found.b_cuts))
    a_at = np.arange(len(found.a)) + np.repeat(np.cumsum(b_size) - b_size, a_size)
    b_at = np.arange(len(found.b)) + np.repeat(np.cumsum(a_size), b_size)
    for at, ids, names, cuts, mark in ((a_at, found.a, one.names, found.a_cuts, "|"), (b_at, found.b, other.names, found.b_cuts, ";")):
        letters[at, : names.shape[1]] = names[ids]
        letters[at, -1] = ord(",")
        letters[at[cuts], -1] = ord(mark)
    first = found.a_first + found.b_first
    letters[first[1:][np.diff(first) > 0] - 1, -1] = 0
    used = letters != 0
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
    return letters[used], ends[first]


def _lists(kind: pa.DataType, values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def align(docs: DataFrame, keep: list[str], byte_bpe: str, piece_bpe: str, text: str = "text") -> DataFrame:
    """Align the tokens of every whole text, with a space in front, under two vocabulary files.

    Gives for each row the columns ``keep`` as the struct ``row``, ``n_a``,
    ``n_b``, ``n_groups`` and ``groups``.  Null and empty texts have no tokens,
    and neither have texts that one of the vocabularies does not spell exactly.
    Special tokens in a text are plain text.

    Other rows, with a null ``row``, hold the distinct id ``pairs`` that are
    linked in one ``slab`` and how many ``times``; ``links`` of a text are places in that list.
    """
    front = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text)))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), front.alias("text"))
    names = ["row", "slab", "n_a", "n_b", "n_groups", "groups", "links", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = Vocabulary(bpe_encoder(byte_bpe, special=False)), Vocabulary(piece_encoder(piece_bpe))
        number = TaskContext.get().partitionId() << ID_BITS
        for batch in batches:
            for slab in slabs(batch.column(1)):
                found = align_slab(slab, one, other)
                left, right, first = found.links()
                pairs, places, times = np.unique(found.a[left].astype(np.int64) << ID_BITS | found.b[right], return_inverse=True, return_counts=True)
                here = batch.column(0).slice(slab.first_row, slab.rows)
                counts = [pa.array(n) for n in (np.full(slab.rows, number), np.diff(found.a_first), np.diff(found.b_first), found.groups())]
                links = _lists(pa.binary(), places.astype("<u4"), first * 4)
                none = pa.nulls(slab.rows, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([here, *counts, _lists(pa.string(), *spell_groups(found, one, other)), links, none, none], names)
                lists = [pa.array([x], pa.list_(pa.int64())) for x in (pairs, times)]
                nothing = [pa.nulls(1, pa.int64())] * 3
                yield pa.RecordBatch.from_arrays([pa.nulls(1, here.type), pa.array([number]), *nothing, pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()), *lists], names)
                number += 1

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, slab bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary, pairs array<bigint>, times array<bigint>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to the texts of a stored :func:`align` result, which may have more columns.

    The count of an id pair is how many links of the corpus hold it.
    ``n_best`` counts the links whose pair has the highest count of all pairs
    with its second id, ties included; ``count_sum`` adds up all their counts.
    """
    listed = aligned.where("pairs is not null").select("slab", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair"))
    entries = listed.select("slab", "place", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times"))
    counts = entries.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.expr(f"pair & {2**ID_BITS - 1}"))
    counts = settled(counts, "alignment-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = entries.join(judged, "pair").select(F.col("slab").alias("of"), "place", "count", "best")

    texts = aligned.where("pairs is null").drop("pairs", "times")
    kept, added = texts.drop("slab", "links").schema, ["n_links", "n_best", "count_sum"]
    names = kept.names

    def run(here: pa.Table, found: pa.Table) -> pa.Table:
        place = found["place"].to_numpy()
        count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], best[place] = found["count"].to_numpy(), found["best"].to_numpy()
        sums = [(len(k), int(best[k].sum()), int(count[k].sum())) for k in (np.frombuffer(x, "<u4") for x in here["links"].to_pylist())]
        columns = [pa.array(c, pa.int64()) for c in zip(*sums, strict=True)] if sums else [pa.array([], pa.int64())] * 3
        return pa.table([*(here[c] for c in names), *columns], [*names, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{c} bigint" for c in added)])
    return texts.groupBy("slab").cogroup(answers.groupBy("of")).applyInArrow(run, schema)


def aligned_documents(spark: SparkSession, data_dir: str, byte_bpe: str | None = None, piece_bpe: str | None = None) -> DataFrame:
    """Alignment figures of every row of ``documents`` under two vocabularies, by default those in the folder that ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    byte_bpe = byte_bpe or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_bpe = piece_bpe or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    stored = settled(align(docs, ["doc_id"], byte_bpe, piece_bpe).withColumn("groups_sha256", digest).drop("groups"), "alignment")
    return with_link_counts(stored).select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
