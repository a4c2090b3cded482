"""Web pages in WARC archives that can be read from the middle: seekable Zstandard bundles.

Records are compressed in frames of about a megabyte, each of which can be read alone.  A bundle ends with a table of
its frames' sizes, which other Zstandard readers skip, and the archive's index maps every record to its bundle, its frame
and its place inside the frame.  So one record costs one frame, and a whole archive reads like any other.

An archive is a folder with ``bundles/part-*.warc.zst`` and the Parquet table ``index``.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.llm.joins import join_by_hot_key

FRAME_BYTES = 1 << 20
_SKIPPED, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # marks of a frame that readers skip and of a seek table's end
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"
_INDEX = pa.schema([("record_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64())])
_RECORDS = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()),
                      ("payload_digest", pa.string()), ("payload", pa.binary())])
_RECORD_COLUMNS = "record_id long, record_type string, url string, refers_to long, payload_digest string, payload binary"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


# --- records ---------------------------------------------------------------------------------------------

def warc_record(record_id: int | None, url: str | None, refers_to: int | None, payload: bytes, written_at: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record which has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    named = lambda n: f"<{_ID}{'' if n is None else n}>"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": named(record_id), "WARC-Date": written_at}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        head |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": named(refers_to)}
    head |= {"WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes, at: int) -> tuple[dict, int]:
    """The WARC record at a place in ``data``, and the place after it."""
    end = data.index(b"\r\n\r\n", at) + 4
    head = dict(line.split(": ", 1) for line in data[at:end - 4].decode().split("\r\n")[1:])
    after = end + int(head["Content-Length"])
    number = lambda name: int(head[name][len(_ID) + 1:-1]) if head.get(name, f"<{_ID}>") != f"<{_ID}>" else None
    revisit = head["WARC-Type"] == "revisit"
    payload = None if revisit else data[data.index(b"\r\n\r\n", end) + 4:after]
    return {"record_id": number("WARC-Record-ID"), "record_type": head["WARC-Type"], "url": head.get("WARC-Target-URI"),
            "refers_to": number("WARC-Refers-To"), "payload_digest": head["WARC-Payload-Digest"][7:], "payload": payload}, after + 4


# --- bundles ---------------------------------------------------------------------------------------------

class _Bundle:
    """Writes frames of whole records, then the seek table."""

    def __init__(self, out, frame_bytes: int):
        self.out, self.frame_bytes, self.sizes, self.open = out, frame_bytes, [], bytearray()
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame and place of the record."""
        if self.open and len(self.open) + len(record) > self.frame_bytes:
            self.end_frame()
        self.open += record
        return len(self.sizes), len(self.open) - len(record)

    def end_frame(self) -> None:
        packed = self.compressor.compress(bytes(self.open))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.open)))
        self.open.clear()

    def close(self) -> None:
        if self.open:
            self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPED, len(table)) + table)


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of a bundle, read from its end."""
    size = file.size()
    count, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
    if mark != _SEEKABLE:
        raise ValueError("the file has no seek table")
    at, frames = 0, []
    for packed, _ in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)):
        frames.append((at, packed))
        at += packed
    return frames


def _frame(file: pa.NativeFile, frames: list[tuple[int, int]], k: int) -> bytes:
    offset, size = frames[k]
    return zstandard.ZstdDecompressor().decompress(file.read_at(size, offset))


def _writer(folder: str, written_at: str, frame_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        task = TaskContext.get()
        files, root = _file_system(folder)
        name = f"part-{task.partitionId():06d}.warc.zst"
        unfinished = f"{root}/bundles/{name}.{task.taskAttemptId()}.unfinished"
        with files.open_output_stream(unfinished) as out:
            bundle = _Bundle(out, frame_bytes)
            batch = first
            while batch is not None:
                places = []
                for record_id, url, refers_to, payload in zip(*(batch.column(c) for c in ("record_id", "url", "refers_to", "payload"))):
                    record = warc_record(record_id.as_py(), url.as_py(), refers_to.as_py(), payload.as_py(), written_at)
                    places.append((record_id.as_py(), name, *bundle.add(record), len(record)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*places), _INDEX)], schema=_INDEX)
                batch = next((b for b in batches if b.num_rows), None)
            bundle.close()
        files.move(unfinished, f"{root}/bundles/{name}")
    return run


def mark_revisits(records: DataFrame, least: int = 100) -> DataFrame:
    """``records`` (record_id, url, payload) with refers_to: the smallest record_id that has an equal payload.

    It is null for that record itself, and for payloads of fewer than ``least`` bytes.
    """
    keyed = records.withColumn("_digest", F.when(F.octet_length("payload") >= least, F.sha2("payload", 256)))
    digests = keyed.where("_digest is not null").select("record_id", "_digest")
    firsts = digests.groupBy("_digest").agg(F.min("record_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = join_by_hot_key(digests, firsts, "_digest", "record_id").where("record_id > refers_to").distinct()
    return keyed.join(revisits, ["record_id", "_digest"], "left").drop("_digest")


def write_archive(pages: DataFrame, folder: str, written_at: datetime | None = None, least: int = 100, frame_bytes: int = FRAME_BYTES) -> None:
    """Write a WARC record for each page into the new folder ``folder``, which all executors must reach.

    ``pages`` needs page_id (long), url and html; other columns are ignored.  A null html counts as empty; a null url is
    left out, and characters that a url can't hold are percent-encoded.  Payloads of ``least`` bytes or more are stored once, under
    the smallest page_id; the other pages that have them revisit it.  Repeated rows get a record each.  An empty table gives
    an empty index.

    Each task writes one bundle, sorted by page_id, and names it when it is complete; so a task that runs again writes
    the same bundle.  It holds one frame at a time; a record larger than a frame has one of its own.
    """
    files, root = _file_system(folder)
    files.create_dir(f"{root}/bundles")
    records = pages.select(F.col("page_id").cast("long").alias("record_id"), F.col("url").cast("string").alias("url"),
                           F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    when = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    ready = mark_revisits(records, least).sortWithinPartitions("record_id", "payload", "url")
    ready.mapInArrow(_writer(folder, when, frame_bytes), "record_id long, bundle string, frame int, start long, length long").write.parquet(f"{folder}/index")


# --- reading ---------------------------------------------------------------------------------------------

def _batch(records: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(records, _RECORDS)


def _bundle_reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                with files.open_input_file(f"{root}/bundles/{name}") as file:
                    frames = seek_table(file)
                    for k in range(len(frames)):
                        data, at, records = _frame(file, frames, k), 0, []
                        while at < len(data):
                            record, at = read_record(data, at)
                            records.append(record)
                        yield _batch(records)
    return run


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive: record_id, record_type, url, refers_to, payload_digest (hex) and payload (null for revisits)."""
    bundles = spark.read.parquet(f"{folder}/index").select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInArrow(_bundle_reader(folder), _RECORD_COLUMNS)


def _record_reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        file, opened, data = None, (None, None), b""
        for batch in batches:
            records = []
            for place in batch.to_pylist():
                if place["bundle"] != opened[0]:
                    file = files.open_input_file(f"{root}/bundles/{place['bundle']}")
                    frames = seek_table(file)
                if (place["bundle"], place["frame"]) != opened:
                    opened = place["bundle"], place["frame"]
                    data = _frame(file, frames, place["frame"])
                records.append(read_record(data, place["start"])[0])
            yield _batch(records)
    return run


def fetch_records(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The records whose ids are in ``wanted`` (record_id), as :func:`read_archive` returns them, reading only their frames."""
    places = spark.read.parquet(f"{folder}/index").join(wanted.select("record_id").distinct(), "record_id", "left_semi")
    return (places.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "start")
            .mapInArrow(_record_reader(folder), _RECORD_COLUMNS))
