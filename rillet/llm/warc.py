"""Web archives: capture, normalisation to seekable members, and reading back.

``capture`` writes whole archives as one gzip stream each, as many crawlers
do.  ``normalise`` inflates such a stream once and rewrites every record as a
gzip member of its own, with a sidecar index of offsets, so that any record
can be read alone.  On the way, records whose payload another record has too
become revisits of that record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.storage import new_folder, open_folder, settled

ARCHIVE_BYTES = 1 << 26  # of records, before compression
SHARED_BYTES = 1000  # payloads from this size on are stored once
DATE = "2026-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record; fields without a value are left out, line breaks in values escaped."""
    lines = [f"{k}: {v}".replace("\r", "%0D").replace("\n", "%0A") for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def inflate(file: BinaryIO, piece: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file, whether it has one member or many."""
    stream = zlib.decompressobj(31)
    while data := file.read(piece):
        while data:
            yield stream.decompress(data)
            data = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(31)
    if stream.flush():
        raise ValueError("the archive ends within a record")


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record of an inflated archive."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        at = held.find(b"\r\n\r\n")
        while at < 0:
            if not fill(len(held) + 1):
                if held.strip():
                    raise ValueError("the archive ends within a record")
                return
            at = held.find(b"\r\n\r\n")
        lines = held[:at].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        end = at + 4 + int(fields["Content-Length"])
        if not fill(end + 4):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[at + 4 : end])
        del held[: end + 4]


def capture(pages: DataFrame, folder: str) -> DataFrame:
    """Write a response record for each page to archives of one gzip stream; tell where each went.

    A null ``html`` is an empty payload; null ids and urls leave out their fields.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, zipped, size, found = None, None, 0, []

        def finish() -> pa.RecordBatch:
            zipped.close()
            out.close()
            return pa.RecordBatch.from_pylist(found, schema=shape)

        shape = pa.schema([("archive", pa.string()), ("place", pa.int64()), ("page_id", pa.int64()), ("bytes", pa.int64()), ("digest", pa.string())])
        for batch in batches:
            for page_id, url, html in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if out is None:
                    system, base = open_folder(folder)
                    name, size, found = f"{uuid.uuid4().hex}.warc.gz", 0, []
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                    zipped = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0)
                payload = (html or "").encode()
                digest = hashlib.sha1(payload).hexdigest()
                fields = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}:{name[:32]}:{len(found)}>",
                    "WARC-Date": DATE,
                    "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "Content-Type": "application/http; msgtype=response",
                }
                data = record(fields, f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload)
                zipped.write(data)
                found.append({"archive": name, "place": len(found), "page_id": page_id, "bytes": len(payload), "digest": digest})
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    yield finish()
                    out = None
        if out is not None:
            yield finish()

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return settled(rows.mapInArrow(run, "archive string, place bigint, page_id bigint, bytes bigint, digest string"), "archive-records")


def revisits(captured: DataFrame) -> DataFrame:
    """The records that repeat a payload of another record, and the id of that record: the one with the largest page id."""
    shared = captured.where(F.col("bytes") >= SHARED_BYTES)
    last = shared.groupBy("digest").agg(F.count("*").alias("copies"), F.max(F.struct("page_id", "archive", "place")).alias("last")).where("copies > 1")
    again = shared.join(last, "digest").where("archive <> last.archive or place <> last.place")
    page = F.coalesce(F.col("last.page_id").cast("string"), F.lit(""))
    return again.select("archive", "place", F.concat(F.lit("<urn:x-page:"), page, F.lit(":"), F.substring("last.archive", 1, 32), F.lit(":"), F.col("last.place"), F.lit(">")).alias("refers_to"))


def normalise(captured: DataFrame, source: str, folder: str) -> DataFrame:
    """Rewrite the archives of ``source`` record by record, each with a sidecar index; returns their names."""
    repeats = revisits(captured).groupBy("archive").agg(F.collect_list(F.struct("place", "refers_to")).alias("repeats"))
    archives = captured.select("archive").distinct().join(repeats, "archive", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                refers = {r["place"]: r["refers_to"] for r in row["repeats"] or ()}
                name = f"{row['archive'][:32]}-{uuid.uuid4().hex[:8]}.warc.gz"
                (old, old_base), (new, new_base) = open_folder(source), open_folder(folder)
                index, at = [], 0
                with old.open_input_stream(f"{old_base}/{row['archive']}", compression=None) as file, new.open_output_stream(f"{new_base}/{name}", compression=None) as out:
                    for place, (fields, block) in enumerate(records(inflate(file))):
                        if place in refers:
                            fields |= {"WARC-Type": "revisit", "WARC-Refers-To": refers[place], "WARC-Profile": SAME_PAYLOAD}
                            block = block[: block.index(b"\r\n\r\n") + 4]
                        fields.pop("Content-Length")
                        member = gzip.compress(record(fields, block), compresslevel=4, mtime=0)
                        out.write(member)
                        index.append([fields["WARC-Record-ID"], at, len(member)])
                        at += len(member)
                with new.open_output_stream(f"{new_base}/{name}.index", compression=None) as out:
                    out.write("".join(json.dumps(x) + "\n" for x in index).encode())
                yield pa.RecordBatch.from_pydict({"archive": [name]})

    return settled(_spread(archives).mapInArrow(run, "archive string"), "archives")


def _spread(archives: DataFrame) -> DataFrame:
    """An archive for each task."""
    archives = settled(archives, "archive-names")
    return archives.repartition(max(1, archives.count()))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Page, payload size and digest, type and reference of every record, each read alone by its index entry."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def page_of(record_id: str | None) -> int | None:
        page = record_id.split(":")[2] if record_id else ""
        return int(page) if page else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, base = open_folder(folder)
                with system.open_input_stream(f"{base}/{name}.index", compression=None) as file:
                    index = [json.loads(line) for line in file.read().splitlines()]
                found = []
                with system.open_input_file(f"{base}/{name}") as file:
                    for _, offset, length in index:
                        file.seek(offset)
                        fields, block = next(records(iter([gzip.decompress(file.read(length))])))
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                        found.append((page_of(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page_of(fields.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    return archives.repartition(max(1, archives.count())).mapInArrow(run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of ``pages``, normalise the archives and read all records back."""
    source, folder = new_folder(spark, "capture"), new_folder(spark, "archives")
    captured = capture(spark.read.parquet(f"{data_dir}/pages.parquet"), source)
    return read_archives(normalise(captured, source, folder), folder)
