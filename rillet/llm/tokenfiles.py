"""Token files: ids packed into the fewest bits that the vocabulary needs.

A file holds a header, blocks of 4096 ids (each id takes the same number of
bits, so a block unpacks in one vectorised step), and a footer with the offset
of every block and the first id of every document.  Any range of ids is read
from its own blocks alone.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.encoding import bpe_encoder
from rillet.llm.storage import new_folder, open_folder, settled
from rillet.llm.textarrays import slabs

BLOCK = 4096
MAGIC = b"PACKEDID"
HEADER = struct.Struct("<8sII")  # magic, bits of an id, ids of a block
FOOTER = struct.Struct("<QQQ8s")  # ids, documents, blocks, magic


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids end to end, ``bits`` each, highest bit first."""
    whole = ids.astype(">u4").view(np.uint8)
    if bits % 8 == 0:
        return whole.reshape(-1, 4)[:, 4 - bits // 8 :].tobytes()
    wide = np.unpackbits(whole).reshape(-1, 32)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    if bits % 8 == 0:
        whole = np.zeros((count, 4), np.uint8)
        whole[:, 4 - bits // 8 :] = np.frombuffer(data, np.uint8, count * bits // 8).reshape(count, -1)
        return whole.view(">u4").ravel().astype(np.uint32)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(wide).view(">u4").astype(np.uint32)


class TokenWriter:
    """Writes documents one after another to a binary stream."""

    def __init__(self, out, vocabulary: int):
        self._out, self.bits = out, max(1, (vocabulary - 1).bit_length())
        out.write(HEADER.pack(MAGIC, self.bits, BLOCK))
        self._at, self._offsets, self._waiting, self._starts, self._names = HEADER.size, [], np.zeros(0, np.uint32), [], []
        self.ids = 0

    def add(self, name: int | None, ids: np.ndarray) -> None:
        self._names.append(name)
        self._starts.append(self.ids)
        self.ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids.astype(np.uint32)])
        while len(self._waiting) >= BLOCK:
            self._write(self._waiting[:BLOCK])
            self._waiting = self._waiting[BLOCK:]

    def _write(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self._offsets.append(self._at)
        self._out.write(data)
        self._at += len(data)

    def close(self) -> None:
        if len(self._waiting):
            self._write(self._waiting)
        known = np.array([n is not None for n in self._names], np.uint8)
        names = np.array([n or 0 for n in self._names], np.int64)
        for part in (np.array(self._offsets, np.uint64), np.array(self._starts, np.uint64), names, known):
            self._out.write(part.tobytes())
        self._out.write(FOOTER.pack(self.ids, len(names), len(self._offsets), MAGIC))


class TokenReader:
    """Random access to the ids of a token file, given as a seekable binary stream."""

    def __init__(self, file):
        self._file = file
        file.seek(0)
        magic, self.bits, self.block = HEADER.unpack(file.read(HEADER.size))
        end = file.seek(0, io.SEEK_END)
        file.seek(end - FOOTER.size)
        self.ids, documents, blocks, tail = FOOTER.unpack(file.read(FOOTER.size))
        if (magic, tail) != (MAGIC, MAGIC):
            raise ValueError("not a token file, or one that was cut off")
        file.seek(end - FOOTER.size - 8 * blocks - 17 * documents)
        self.offsets = np.frombuffer(file.read(8 * blocks), np.uint64)
        self.starts = np.append(np.frombuffer(file.read(8 * documents), np.uint64), np.uint64(self.ids)).astype(np.int64)
        names, known = np.frombuffer(file.read(8 * documents), np.int64), np.frombuffer(file.read(documents), np.uint8)
        self.names = [int(n) if k else None for n, k in zip(names, known, strict=True)]

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (excluded), from their own blocks."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block
        count = min(self.ids, (last + 1) * self.block) - first * self.block
        self._file.seek(int(self.offsets[first]))
        # full blocks end on whole bytes, so neighbouring ones unpack together
        ids = unpack(self._file.read(-(-count * self.bits // 8)), count, self.bits)
        return ids[start - first * self.block : end - first * self.block]

    def documents(self, group: int = 1 << 18) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Name, first id and ids of every document, reading about ``group`` ids at a time."""
        k = 0
        while k < len(self.names):
            stop = max(k + 1, int(np.searchsorted(self.starts, self.starts[k] + group, side="right")) - 1)
            ids = self.read(int(self.starts[k]), int(self.starts[stop]))
            for d in range(k, stop):
                yield self.names[d], int(self.starts[d]), ids[self.starts[d] - self.starts[k] : self.starts[d + 1] - self.starts[k]]
            k = stop


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, id_column: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every whole text (null: empty) in ascending id order, with ``end_id`` after each.

    Rows with equal ids are all written, ordered by a hash of their texts; an
    empty table gives no file.

    Returns a row for each file: its place in the order, ``path``, the number
    of its ``ids`` and the ids ``before`` it.  A task that is run again writes
    a new file; the rows name those that count.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(text).alias("key"))
    ordered = rows.repartitionByRange("id", "key").sortWithinPartitions("id", "key").select("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, writer, out = bpe_encoder(tokenizer), None, None
        path = f"{folder}/ids-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.tok"
        for batch in batches:
            if writer is None and batch.num_rows:
                system, base = open_folder(folder)
                out = system.open_output_stream(f"{base}/{path.rpartition('/')[2]}", compression=None)
                writer = TokenWriter(out, len(model.tokens))
            names = batch.column(0).to_pylist()
            for slab in slabs(batch.column(1)):
                ids, bounds = model.ids(slab)
                for k in range(slab.rows):
                    writer.add(names[slab.first_row + k], np.append(ids[bounds[k] : bounds[k + 1]], np.uint32(end_id)))
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [TaskContext.get().partitionId()], "path": [path], "ids": [writer.ids]})

    files = settled(ordered.mapInArrow(run, "file bigint, path string, ids bigint"), "token-files")
    return files.withColumn("before", F.sum("ids").over(Window.orderBy("file")) - F.col("ids"))


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Place, length and checksum of each document's ids, as the files have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                folder, _, name = row["path"].rpartition("/")
                system, base = open_folder(folder)
                with system.open_input_file(f"{base}/{name}") as file:
                    found = [(n, row["before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for n, start, ids in TokenReader(file).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], [id_column, "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, files.count())).mapInArrow(run, f"`{id_column}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to token files and tell what each document has there.

    ``tokenizer`` is the path of a vocabulary file; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, tokenizer, new_folder(spark, "tokens")))
