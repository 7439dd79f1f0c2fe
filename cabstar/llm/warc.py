"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends with
a seek table in a skippable frame: each frame's compressed and full size, and for
each record the id, its frame and its place inside the frame.  A reader can fetch
one record with two small reads, and any Zstandard tool can unpack the whole file.

Of records with equal payloads the one with the smallest id is stored in full as a
``response``; the others are ``revisit`` records that point to it.  Payloads under
``least_revisit_bytes`` are always stored.  A null html counts as an empty payload,
null urls as empty ones.  page_id must be unique and not null.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.shared_files import one_task_each, open_for_reading, write_new

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
LEVEL = 3
#: Zstandard readers skip frames that begin with this number.
SKIPPABLE = 0x184D2A5E
TABLE_END = b"WARCSEEK"
FRAME = np.dtype([("start", "<u8"), ("packed", "<u4"), ("full", "<u4")])
RECORD = np.dtype([("page_id", "<i8"), ("frame", "<u4"), ("start", "<u4"), ("length", "<u4")])


def plan_records(pages: DataFrame, least_revisit_bytes: int = 100) -> DataFrame:
    """``pages`` with payload, digest and, for repeats, the id they refer to."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = (pages.where(F.octet_length("html") >= least_revisit_bytes)
               .select("page_id", F.sha2(payload, 256).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeats = (digests.join(first.where("n > 1"), "digest").where("page_id <> refers_to")
               .select("page_id", "refers_to"))
    return (pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
            .join(repeats, "page_id", "left"))


def _record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {' '.join(url.split())}",
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
            f"Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


class _Bundle:
    """One archive file while its frames are made."""

    def __init__(self) -> None:
        self.parts: list[bytes] = []
        self.frames: list[tuple[int, int, int]] = []
        self.records: list[tuple[int, int, int, int]] = []
        self.size, self._open = 0, bytearray()

    def add(self, page_id: int, record: bytes) -> None:
        self.records.append((page_id, len(self.frames), len(self._open), len(record)))
        self._open += record
        if len(self._open) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=LEVEL).compress(bytes(self._open))
        self.frames.append((self.size, len(packed), len(self._open)))
        self.parts.append(packed)
        self.size, self._open = self.size + len(packed), bytearray()

    def finish(self) -> list[bytes]:
        if self._open:
            self._close_frame()
        table = np.array(self.frames, FRAME).tobytes() + np.array(self.records, RECORD).tobytes()
        table += struct.pack("<II8s", len(self.frames), len(self.records), TABLE_END)
        return [*self.parts, struct.pack("<II", SKIPPABLE, len(table)), table]


def write_archives(records: DataFrame, folder: str, at: dt.datetime | None = None) -> list[str]:
    """Write planned records to bundles in ``folder``; returns the files' names.

    All records carry one date: ``at``, with its time zone, or the time of this call."""
    date = (at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = _Bundle()
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, payload, refers_to = (value.as_py() for value in row)
                bundle.add(page_id, _record(page_id, url, payload, refers_to, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield _named(write_new(folder, ".warc.zst", bundle.finish()))
                    bundle = _Bundle()
        if bundle.records:
            yield _named(write_new(folder, ".warc.zst", bundle.finish()))

    planned = records.select("page_id", "url", "payload", "refers_to")
    return [row.path for row in planned.mapInArrow(write, "path string").collect()]


def _named(path: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": [path]})


def seek_table(archive: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    """The frames and records of an open archive, from its end alone."""
    end = archive.size()
    frames, records, mark = struct.unpack("<II8s", archive.read_at(16, end - 16))
    if mark != TABLE_END:
        raise ValueError("the archive has no seek table")
    length = frames * FRAME.itemsize + records * RECORD.itemsize
    table = archive.read_at(length, end - 16 - length)
    return (np.frombuffer(table, FRAME, frames),
            np.frombuffer(table, RECORD, records, frames * FRAME.itemsize))


def read_frame(archive: pa.NativeFile, frame: np.void) -> bytes:
    packed = archive.read_at(int(frame["packed"]), int(frame["start"]))
    return zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(frame["full"]))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload; a stored payload must agree with its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
    return fields, payload


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every record of the archives, in parallel by file, frame after frame."""
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, payload binary")

    def page(urn: str) -> int:
        return int(urn.removeprefix("<urn:page:").removesuffix(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with open_for_reading(path) as archive:
                frames, records = seek_table(archive)
                ends = np.searchsorted(records["frame"], np.arange(len(frames) + 1))
                for i, frame in enumerate(frames):
                    data, rows = read_frame(archive, frame), []
                    for r in records[ends[i]:ends[i + 1]]:
                        fields, payload = parse_record(data[r["start"]:r["start"] + r["length"]])
                        target = fields.get("WARC-Refers-To")
                        rows.append((int(r["page_id"]), fields["WARC-Target-URI"],
                                     int(fields["Payload-Length"]),
                                     fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                     fields["WARC-Type"], target and page(target), payload))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(
                            zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.string(),
                                         pa.string(), pa.int64(), pa.binary()))],
                        names=[f.split()[0] for f in schema.split(", ")])

    return one_task_each(spark, [(p,) for p in paths], "path string").mapInArrow(read, schema)


def read_record(path: str, page_id: int) -> tuple[dict[str, str], bytes]:
    """One record, reading only the seek table and the frame that holds it."""
    with open_for_reading(path) as archive:
        frames, records = seek_table(archive)
        r = records[records["page_id"] == page_id][0]
        data = read_frame(archive, frames[r["frame"]])
        return parse_record(data[r["start"]:r["start"] + r["length"]])
