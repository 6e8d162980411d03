"""Web archives as seekable Zstandard bundles."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Records are compressed together until a frame holds this many bytes.
FRAME_BYTES = 1 << 20

#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED = 1000

#: Magic numbers of the seekable Zstandard format: its skippable frame and its footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

INDEX = "page_id bigint, archive string, frame int, offset bigint, length bigint"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else "file://" + path)


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response holding it."""
    block = _HTTP + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {size}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.insert(3, f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record in uncompressed bytes."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        yield head, data[body + len(_HTTP):end]
        at = end + 4


def _page(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name != "<urn:page:>" else None


class ArchiveWriter:
    """Writes records into independent frames and ends with a seek table."""

    def __init__(self, file):
        self.file, self.frames, self.held, self.size = file, [], [], 0
        self.tool = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int]:
        """Store a record; returns its frame and its offset there."""
        if self.size and self.size + len(data) > FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), self.size
        self.held.append(data)
        self.size += len(data)
        return place

    def _end_frame(self) -> None:
        packed = self.tool.compress(b"".join(self.held))
        self.file.write(packed)
        self.frames.append((len(packed), self.size))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class ArchiveReader:
    """Reads single frames of an archive through its seek table."""

    def __init__(self, path: str):
        system, name = _open(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = struct.iter_unpack("<II", self.file.read_at(8 * frames, size - 9 - 8 * frames))
        self.frames, at = [], 0
        for packed, full in table:
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, full = self.frames[k]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)

    def read(self, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
        """One record, by its place in the index."""
        return next(parse_records(self.frame(frame)[offset:offset + length]))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as WARC archives into a shared ``folder`` and return the index.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null counts as empty).
    Of pages with equal payloads of LEAST_SHARED bytes or more, the one with
    the largest ``page_id`` is stored and the others revisit it; smaller
    payloads are all stored.  Rows that share that largest id are all stored,
    and so are payloads whose rows have no ``page_id``.

    Each task writes one archive under a temporary name and renames it when it
    is complete, so a task that runs again replaces its own file.  The index
    (``page_id``, ``archive``, ``frame``, ``offset`` and ``length`` within the
    frame) has one row per record.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         html.alias("html"), F.octet_length(html).cast("long").alias("size"), F.sha1(html).alias("digest"))
    shared = materialize(pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    shared = shared.withColumnRenamed("digest", "_digest")
    roles = pages.join(shared, pages.digest == shared["_digest"], "left").select(
        "page_id", "url", "size", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"),
        "html")
    roles = roles.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        name = f"part-{task.partitionId():06d}.warc.zst"
        rough = f"{base}/{name}.{uuid.uuid4().hex}"
        places, writer = [], None
        with system.open_output_stream(rough) as file:
            writer = ArchiveWriter(file)
            for batch in batches:
                for row in batch.to_pylist():
                    data = record(row["page_id"], row["url"], (row["html"] or "").encode("utf-8", "surrogatepass"),
                                  row["size"], row["digest"], row["refers_to"])
                    places.append((row["page_id"], *writer.add(data), len(data)))
            writer.close()
        system.move(rough, f"{base}/{name}")
        ids, frames, offsets, lengths = zip(*places) if places else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([f"{folder}/{name}"] * len(ids), pa.string()), pa.array(frames, pa.int32()),
             pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
            names=["page_id", "archive", "frame", "offset", "length"])

    return materialize(roles.mapInArrow(write, INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record of the archives that an index names.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type`` and ``refers_to``.  Sizes and digests of stored payloads
    are taken from the payloads themselves, those of revisits from their
    headers.  Frames are read one by one.
    """
    frames = index.select("archive", "frame").distinct()
    returns = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for path, frame in zip(batch["archive"].to_pylist(), batch["frame"].to_pylist()):
                if archive is None or archive[0] != path:
                    archive = path, ArchiveReader(path)
                rows = []
                for head, payload in parse_records(archive[1].frame(frame)):
                    stored = head["WARC-Type"] == "response"
                    rows.append({
                        "page_id": _page(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
                        "payload_bytes": len(payload) if stored else int(head["WARC-Payload-Length"]),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if stored else head["WARC-Payload-Digest"][5:],
                        "refers_to": _page(head.get("WARC-Refers-To"))})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return frames.repartition("archive", "frame").sortWithinPartitions("archive", "frame").mapInArrow(read, returns)
