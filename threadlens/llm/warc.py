"""Web archives in seekable Zstandard bundles.

``write_archives`` stores pages as WARC records. Records are grouped into frames
that decompress on their own. After the frames a bundle holds an index, which maps
each record to its frame and its offset there, and the seek table of Zstandard's
seekable format, so a reader can fetch one record by decompressing one frame. Both
are skippable frames: plain Zstandard tools read a bundle as one WARC file.

Of pages with equal payloads one keeps the payload, and the others become revisit
records that refer to it. Only digests are compared, counted before they are moved.

Bundles are written by Spark's text writer, one row and file each, whose line
separator is the last field of the seek table. They are thus committed like any
other output and may lie in any store that Spark writes to.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.sources.tables import read_table
from threadlens.workspace import run_folder

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
SEPARATOR = struct.pack("<I", SEEKABLE).decode("latin-1")
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 16 << 20

#: ``date`` of a record whose page has no capture time.
NO_DATE = "1970-01-01T00:00:00Z"

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_references(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: for a page whose payload
    also belongs to a page of greater id, the greatest such id; else null. Repeated
    rows of the greatest id all keep their payload. A null page is an empty payload."""
    keyed = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    kept = keyed.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return keyed.join(kept, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if c.isprintable() and c != " " else "%20" for c in url or "") or f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {page_urn(page_id)}"]
    head += [f"WARC-Date: {NO_DATE}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {page_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Frames of records, then the index of the records and the seek table."""

    def __init__(self):
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[tuple[int | None, int, int, int]] = []
        self.open = bytearray()
        self.bytes = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append((page_id, len(self.frames), len(self.open), len(record)))
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            self.frames.append(self.compressor.compress(bytes(self.open)))
            self.sizes.append((len(self.frames[-1]), len(self.open)))
            self.bytes += len(self.frames[-1])
            self.open = bytearray()

    def content(self) -> bytes:
        """The bundle without its last field, ``SEEKABLE``."""
        self.end_frame()
        index = self.compressor.compress(json.dumps(self.index).encode())
        index = struct.pack("<II", SKIPPABLE, len(index)) + index
        entries = b"".join(struct.pack("<II", *s) for s in [*self.sizes, (len(index), 0)])
        table = struct.pack("<II", SEEK_TABLE, len(entries) + 9) + entries + struct.pack("<IB", len(self.sizes) + 1, 0)
        return b"".join(self.frames) + index + table


def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = lambda b: pa.RecordBatch.from_arrays([pa.array([b.content()], pa.binary())], ["bundle"])
    bundle = Bundle()
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
            page_id, url, payload, refers_to = (v.as_py() for v in row)
            bundle.add(page_id, warc_record(page_id, url, payload, refers_to))
            if bundle.bytes >= BUNDLE_BYTES:
                yield pack(bundle)
                bundle = Bundle()
    if bundle.index:
        yield pack(bundle)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write every page as a record to bundles in a new ``folder``."""
    written = with_references(pages).mapInArrow(bundles, "bundle binary").select(F.col("bundle").cast("string"))
    written.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR).text(folder)


def seek_table(bundle: memoryview) -> list[tuple[int, int]]:
    """Begin and end of every frame, the last being the index."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    sizes = [s for s, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9])]
    ends = list(accumulate(sizes))
    return [(e - s, e) for s, e in zip(sizes, ends, strict=True)]


def read_index(bundle: memoryview, frames: list[tuple[int, int]]) -> list[tuple[int | None, int, int, int]]:
    """Page id, frame, offset in the frame and length of every record."""
    begin, end = frames[-1]
    return json.loads(zstandard.decompress(bytes(bundle[begin + 8 : end])))


def read_record(bundle: bytes, page_id: int) -> bytes:
    """The record of one page, found through the index and one frame."""
    view = memoryview(bundle)
    frames = seek_table(view)
    _, frame, offset, length = next(r for r in read_index(view, frames) if r[0] == page_id)
    begin, end = frames[frame]
    return zstandard.decompress(bytes(view[begin:end]))[offset : offset + length]


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """One row of ``RECORDS``; the payload of a response must have its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b": ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers = fields.get("WARC-Refers-To")
    return page_of(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page_of(refers) if refers else None


def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for content in batch.column("content"):
            bundle = memoryview(content.as_buffer())
            if not len(bundle):
                continue
            frames = seek_table(bundle)
            records, at, frame = [], -1, b""
            for _, k, offset, length in read_index(bundle, frames):
                if k != at:
                    at, frame = k, zstandard.decompress(bytes(bundle[slice(*frames[k])]))
                records.append(parse_record(frame[offset : offset + length]))
            columns = zip(*records, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row of ``RECORDS`` for every record of the bundles in ``folder``."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parsed, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in a new folder and list the records the archives hold."""
    folder = f"{run_folder(spark, 'archives')}/warc"
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder)
