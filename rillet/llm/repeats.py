"""Removal of long passages that occur more than once in a corpus.

Every byte goes that lies in a 400-byte string which also starts elsewhere, in
the same text or another.  The suffixes of all texts are dealt into buckets by
content: among the 200-byte windows that a 400-byte string begins with, the one
with the smallest hash names its bucket, so equal strings meet.  Neighbouring
suffixes mostly share their bucket and travel as one stretch of text.

Stretches that occur twice as a whole need no sorting, nor do buckets with one
stretch.  What is left is sorted block by block (``rillet.llm.suffixes``).
Buckets of very many different stretches are dealt on by the hash of each
400-byte string instead, so that no task holds one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.storage import settled
from rillet.llm.suffixes import repeated
from rillet.llm.textarrays import Hashes, Slab, slabs

LENGTH = 400
NAMING = 200  # bytes of the windows that name buckets
BLOCK_BYTES = 1 << 22
KEYS = ["text_key", "text_check"]
STRETCH = "text_key bigint, text_check bigint, start int, starts int, bucket bigint, content bigint"


def stretches(slab: Slab) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one bucket: text, first start, number of starts, bucket, and hash of all text they cover."""
    hashes = Hashes(slab.data)
    names = hashes.windows(NAMING)
    if len(slab.data) < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    low = (names >> np.uint64(32) << np.uint64(32)) | np.arange(len(names), dtype=np.uint64)
    reach, span = 1, LENGTH - NAMING + 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: len(low) - (span - reach)], low[span - reach :]) if span > reach else low
    starts = np.arange(len(low))
    row = np.repeat(np.arange(slab.rows), np.diff(slab.bounds))[: len(low)]
    inside = starts + LENGTH <= slab.bounds[row + 1]
    starts, row, name_at = starts[inside], row[inside], (low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (name_at[1:] != name_at[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin, row = starts[first], row[first]
    return row, begin - slab.bounds[row], count, names[name_at[first]].view(np.int64), hashes.of(begin, begin + count - 1 + LENGTH).view(np.int64)


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slab in slabs(batch.column(2)):
            row, start, count, bucket, content = stretches(slab)
            keys = [batch.column(k).take(pa.array(row + slab.first_row)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(bucket, pa.int64()), pa.array(content, pa.int64())], ["text_key", "text_check", "start", "starts", "bucket", "content"])


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of the wanted stretches; of those in crowded buckets, each string's hash instead."""
    for batch in batches:
        out = []
        for key, check, text, wanted in zip(batch["text_key"], batch["text_check"], batch["text"], batch["wanted"], strict=True):
            data = text.encode()
            for w in wanted:
                start, starts = w["start"], w["starts"]
                piece = data[start : start + starts - 1 + LENGTH]
                if w["crowded"]:
                    for k, h in enumerate(Hashes(np.frombuffer(piece, np.uint8)).windows(LENGTH).view(np.int64)):
                        out.append((key, check, start + k, 1, h, None))
                else:
                    out.append((key, check, start, starts, w["bucket"], piece))
            if len(out) > 5000:
                yield pd.DataFrame(out, columns=["text_key", "text_check", "start", "starts", "bucket", "piece"])
                out = []
        yield pd.DataFrame(out, columns=["text_key", "text_check", "start", "starts", "bucket", "piece"])


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that occur twice, from stretches in the order of their buckets."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        while held.nbytes > BLOCK_BYTES:
            bucket = held["bucket"].to_numpy()
            ends = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
            if not len(ends):
                break
            size = np.cumsum(held["starts"].to_numpy() + LENGTH)
            cut = int(ends[max(0, np.searchsorted(size[ends - 1], BLOCK_BYTES, side="right") - 1)])
            yield from _repeats_of(held.slice(0, cut))
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield from _repeats_of(held)


def _repeats_of(block: pa.Table) -> Iterator[pa.RecordBatch]:
    pieces = block["piece"].combine_chunks().cast(pa.large_binary())
    pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
    bounds = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    text = np.frombuffer(pieces.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    count = block["starts"].to_numpy().astype(np.int64)
    of = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    found = repeated(text, (bounds[:-1] - bounds[0])[of] + step, _numbered(block["bucket"].to_numpy())[of], LENGTH)
    edge = np.flatnonzero(found & np.concatenate([[True], ~found[:-1] | (of[1:] != of[:-1])]))
    last = np.flatnonzero(found & np.concatenate([~found[1:] | (of[1:] != of[:-1]), [True]]))
    begin = block["start"].to_numpy()[of[edge]] + step[edge]
    end = block["start"].to_numpy()[of[last]] + step[last] + LENGTH
    keys = [block[k].combine_chunks().take(pa.array(of[edge])) for k in KEYS]
    keys = [k.combine_chunks() if isinstance(k, pa.ChunkedArray) else k for k in keys]
    yield pa.RecordBatch.from_arrays([*keys, pa.array(begin, pa.int32()), pa.array(end, pa.int32())], [*KEYS, "begin", "end"])


def _numbered(ordered: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data, kept, at, removed, runs = text.encode(), [], 0, 0, 0
            end = -1
            for s in sorted((s["begin"], s["end"]) for s in spans) if spans is not None else ():
                if s[0] > end:
                    kept.append(data[at : s[0]])
                    runs += 1
                removed += max(0, s[1] - max(end, s[0]))
                end = at = max(end, s[1])
            kept = b"".join([*kept, data[at:]])
            out.append((len(data), removed, runs, kept))
        yield pd.concat([batch[KEYS].reset_index(drop=True), pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)


def without_repeats(docs: DataFrame, text: str = "text", crowd: int = 4096) -> DataFrame:
    """``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each distinct text, by ``text_key`` and ``text_check``.

    Null texts count as empty.  Buckets with over ``crowd`` different
    stretches are dealt on by string.
    """
    rows = docs.select(*text_keys(text), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = settled(rows.where(F.octet_length("text") >= LENGTH).mapInArrow(_find_stretches, STRETCH), "repeats-stretches")
    contents = found.groupBy("bucket", "content").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in (*KEYS, "start", "starts")])
    contents = settled(contents, "repeats-contents")

    span = [F.col("start").alias("begin"), (F.col("start") + F.col("starts") - 1 + LENGTH).alias("end")]
    twice = contents.where("copies > 1").select("bucket", "content")
    whole = found.join(twice, ["bucket", "content"]).select(*KEYS, *span)

    buckets = contents.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    wanted = contents.join(buckets, "bucket").select(*KEYS, F.struct("start", "starts", "bucket", (F.col("size") > crowd).alias("crowded")).alias("w"))
    distinct = rows.groupBy(*KEYS).agg(F.first("text").alias("text"))
    pieces = distinct.join(wanted.groupBy(*KEYS).agg(F.collect_list("w").alias("wanted")), KEYS)
    pieces = settled(pieces.mapInPandas(_cut_out, "text_key bigint, text_check bigint, start int, starts int, bucket bigint, piece binary"), "repeats-pieces")
    sorted_pieces = pieces.where("piece is not null").repartition("bucket").sortWithinPartitions("bucket")
    partly = sorted_pieces.mapInArrow(_sort_blocks, "text_key bigint, text_check bigint, begin int, end int")
    strings = pieces.where("piece is null")
    again = strings.groupBy("bucket").count().where("count > 1").select("bucket")
    crowded = strings.join(again, "bucket").select(*KEYS, *span)

    spans = whole.union(partly).union(crowded).distinct().groupBy(*KEYS).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return distinct.join(spans, KEYS, "left").mapInPandas(_remove, "text_key bigint, text_check bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def text_keys(text: str = "text") -> list:
    """Two hashes that name a text; null and empty texts are one."""
    value = F.coalesce(F.col(text), F.lit(""))
    return [F.xxhash64(value).alias("text_key"), F.xxhash64(F.lit(1), value).alias("text_check")]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned = without_repeats(docs).select(*KEYS, "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return docs.select("doc_id", *text_keys()).join(cleaned, KEYS).drop(*KEYS)
