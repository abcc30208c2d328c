"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. Each archive ends with a seek table of all
frame sizes (a skippable frame, so that ordinary tools read the archive as one stream), and an index maps
each record to its archive, frame and place in the frame. Reading one record costs one frame.

Executors write archives straight to a shared folder. Each attempt of a task uses names of its own, and
the index lists only archives of attempts that succeeded.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import settle, text_or_empty

FRAME_BYTES, ARCHIVE_BYTES = 1 << 20, 1 << 28
#: Record bytes that one task reads back.
TASK_BYTES = 1 << 26
#: Payloads shorter than this are always stored in full.
SHORTEST_REVISIT = 100
#: Magic numbers and layout of the seekable format.
SKIPPABLE, SEEKABLE, ENTRY, FOOTER = 0x184D2A5E, 0x8F92EAB1, "<II", "<IBI"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id {kind}, archive string, frame int, offset long, length long"


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which holds the HTTP head only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers, HTTP headers and payload of one record."""
    def split(block: bytes) -> tuple[dict[str, str], bytes]:
        head, _, rest = block.partition(b"\r\n\r\n")
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest
    fields, rest = split(data)
    http, payload = split(rest[:int(fields["Content-Length"])])
    return fields, http, payload


class BundleWriter:
    """Writes records into one archive; ``add`` gives each one's frame and offset."""

    def __init__(self, stream):
        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=3)
        self.sizes: list[tuple[int, int]] = []
        self.held, self.size, self.total = [], 0, 0

    def add(self, data: bytes) -> tuple[int, int]:
        if self.held and self.size + len(data) > FRAME_BYTES:
            self.flush()
        place = len(self.sizes), self.size
        self.held.append(data)
        self.size += len(data)
        return place

    def flush(self) -> None:
        if self.held:
            frame = self.compressor.compress(b"".join(self.held))
            self.stream.write(frame)
            self.sizes.append((len(frame), self.size))
            self.held, self.size, self.total = [], 0, self.total + len(frame)

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack(ENTRY, *s) for s in self.sizes) + struct.pack(FOOTER, len(self.sizes), 0, SEEKABLE)
        self.stream.write(struct.pack(ENTRY, SKIPPABLE, len(table)) + table)
        self.stream.close()


class BundleReader:
    """Random access to the frames of one archive by its seek table."""

    def __init__(self, file):
        self.file, self.at, self.frame = file, None, b""
        size, entry, footer = file.size(), struct.calcsize(ENTRY), struct.calcsize(FOOTER)
        count, _, magic = struct.unpack(FOOTER, file.read_at(footer, size - footer))
        if magic != SEEKABLE:
            raise ValueError("archive has no seek table")
        table = file.read_at(count * entry, size - footer - count * entry)
        self.places, start = [], 0
        for packed, plain in struct.iter_unpack(ENTRY, table):
            self.places.append((start, packed, plain))
            start += packed

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self.at:
            start, packed, plain = self.places[frame]
            self.frame = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=plain)
            self.at = frame
        return self.frame[offset:offset + length]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row into archives under ``folder``; returns the index.

    The payload is the UTF-8 text (null: empty). Of equal payloads of 100 bytes or more, the row with the
    smallest identifier is stored in full and the others refer to it. A row that repeats that identifier is
    stored in full again. The folder must be one that all executors reach.
    """
    payload = text_or_empty(html_col)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.octet_length("html") >= SHORTEST_REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pyarrow.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(base)
        writer = name = None
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if writer is None or writer.total > ARCHIVE_BYTES:
                    if writer:
                        writer.close()
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(filesystem.open_output_stream(f"{base}/{name}", compression=None))
                data = record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date)
                index.append((name, *writer.add(data), len(data)))
            columns = list(zip(*index)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64())))],
                ["page_id", "archive", "frame", "offset", "length"])
        if writer:
            writer.close()

    return settle(rows.mapInArrow(run, INDEX.format(kind=rows.schema["page_id"].dataType.simpleString()))).withColumnRenamed("page_id", id_col)


def read_archives(index: DataFrame, folder: str, id_col: str = "page_id") -> DataFrame:
    """Read the records that ``index`` lists: identifier, ``record_type``, ``url``, sizes, digests and payload.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For stored payloads they are taken
    from the bytes read; a revisit has no payload and gives what its headers say.
    """
    kind = index.schema[id_col].dataType.simpleString()
    # the index is small, the records are not: deal them by their own size
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-(index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES))
    ordered = index.repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pyarrow.fs.FileSystem.from_uri(folder)
        opened = lru_cache(8)(lambda name: BundleReader(filesystem.open_input_file(f"{base}/{name}")))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, out = batch.slice(at, 500), []
                for row in part.to_pylist():
                    fields, http, payload = parse(opened(row["archive"]).read(row["frame"], row["offset"], row["length"]))
                    revisit = fields["WARC-Type"] == "revisit"
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                    out.append((fields["WARC-Type"], fields["WARC-Target-URI"], int(http["Content-Length"]) if revisit else len(payload),
                                digest, fields["WARC-Refers-To"][len("<urn:page:"):-1] if revisit else None, None if revisit else payload))
                types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), *(pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, types))],
                    [id_col, "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload"])

    return ordered.mapInArrow(run, f"`{id_col}` {kind}, record_type string, url string, payload_bytes long, "
                                   "payload_digest string, refers_to string, payload binary").withColumn("refers_to", F.col("refers_to").cast(kind))
