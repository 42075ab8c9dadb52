"""WARC archives as seekable Zstandard files, written and read through Spark's own file sources.

A file holds independent frames of records, then a skippable frame that maps record
identifiers to places (frame, offset in the frame), then the seek table with the sizes of
all frames. A reader finds any record from the end of the file and decompresses one frame.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm.common import written
from scrutin.session import new_run_folder

SKIPPABLE, SEEK_TABLE = 0x184D2A50, 0x184D2A5E
SEEK_END = b"\xb1\xea\x92\x8f"  # the seek table's closing magic number
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(row: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    payload, first = row["payload"], row["refers_to"]
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first else http + payload
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<urn:record:{quote(row['id'] or '')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Refers-To": f"<urn:record:{quote(first)}>" if first else None,
        "WARC-Profile": PROFILE if first else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode("ascii") + b"\r\n" + block + b"\r\n\r\n"


def bundle(frames: list[bytes], index: dict[str, list[int]]) -> bytes:
    """Compressed frames, the record index and the seek table, up to its closing magic number."""
    places = zstandard.compress(json.dumps(index).encode())
    places = struct.pack("<II", SKIPPABLE, len(places)) + places
    sizes = [(len(f), zstandard.frame_content_size(f)) for f in frames] + [(len(places), 0)]
    table = b"".join(struct.pack("<II", *s) for s in sizes)
    return b"".join([*frames, places, struct.pack("<II", SEEK_TABLE, len(table) + 9), table, struct.pack("<IB", len(sizes), 0)])


def write_archives(pages: DataFrame, folder: str, key: str, url: str, html: str, least: int = 100, date: str = "2000-01-01T00:00:00Z", frame: int = 1 << 18, size: int = 1 << 24) -> None:
    """Write one WARC record per row of ``pages`` below ``folder``; null payloads are empty.

    Of records with equal payloads of at least ``least`` bytes, those with the smallest
    ``key`` hold it and the others refer to them. Rows that repeat the smallest key with
    the same payload are responses too; a null key is never the smallest. ``frame`` and
    ``size`` are the bytes of records a frame and of compressed frames a file should reach.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copies = rows.where(F.length("payload") >= least).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    rows = rows.join(written(copies.where("n > 1").drop("n"), "repeated-payloads"), "digest", "left")
    later = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    rows = rows.select(F.col("key").cast("string").alias("id"), "url", "payload", "digest", later.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, frames, index, part = zstandard.ZstdCompressor(level=3), [], {}, bytearray()

        def close_frame() -> None:
            if part:
                frames.append(packer.compress(bytes(part)))
                part.clear()

        def close_file() -> pa.RecordBatch:
            close_frame()
            row = pa.RecordBatch.from_arrays([pa.array([bundle(frames, index)], pa.binary())], names=["bundle"])
            frames.clear()
            index.clear()
            return row

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in batch.slice(at, 256).to_pylist():
                    index.setdefault(row["id"] or "", []).append([len(frames), len(part)])
                    part += record(row, date)
                    if len(part) >= frame:
                        close_frame()
                        if sum(map(len, frames)) >= size:
                            yield close_file()
        if index:
            yield close_file()

    # the text sink writes a string's bytes as they are and ends each row with the
    # separator, which here is the magic number that closes a seek table
    files = rows.mapInArrow(run, "bundle binary").select(F.col("bundle").cast("string"))
    sink = files.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
    sink.option("lineSep", SEEK_END.decode("latin-1")).text(folder)


def open_bundle(data: bytes) -> tuple[list[tuple[int, int]], dict[str, list[list[int]]]]:
    """The (start, end) of each frame of records, and the index of record identifiers, from a file's end."""
    count, _, magic = struct.unpack("<IB4s", data[-9:])
    if magic != SEEK_END:
        raise ValueError("not a seekable archive")
    sizes = struct.unpack(f"<{2 * count}I", data[-9 - 8 * count : -9])[::2]
    ends = [sum(sizes[: i + 1]) for i in range(count)]
    spans = list(zip([0, *ends], ends))
    return spans[:-1], json.loads(zstandard.decompress(data[spans[-1][0] + 8 : spans[-1][1]]))


def parse(data: bytes, at: int) -> dict:
    """The record that starts at a place of an uncompressed frame."""
    split = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:split].decode("ascii").split("\r\n")[1:])
    block = data[split + 4 : split + 4 + int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    return {"fields": fields, "payload_bytes": int(http.rsplit(b": ", 1)[1]), "payload": payload}


def read_archives(spark: SparkSession, folder: str, only: list[str] | None = None) -> DataFrame:
    """(id, record_type, refers_to, payload_bytes, payload_digest, payload) of the records below ``folder``.

    A revisit's size and digest are those of the payload it refers to, and its payload is
    null. ``only`` names record identifiers; then no other frame is decompressed. A stored
    payload that does not match its digest raises an error.
    """
    from urllib.parse import unquote

    schema = "id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    types = pa.schema([("id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    name = lambda value: unquote(value[12:-1]) or None if value else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                data = data.as_py()
                spans, index = open_bundle(data)
                wanted: dict[int, list[int]] = {}
                for key in index if only is None else set(only) & set(index):
                    for frame, offset in index[key]:
                        wanted.setdefault(frame, []).append(offset)
                for frame, offsets in sorted(wanted.items()):
                    records = zstandard.decompress(data[slice(*spans[frame])])
                    rows = []
                    for found in (parse(records, at) for at in offsets):
                        fields, digest = found["fields"], found["fields"]["WARC-Payload-Digest"].removeprefix("sha256:")
                        stored = fields["WARC-Type"] == "response"
                        if stored and hashlib.sha256(found["payload"]).hexdigest() != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                        rows.append({"id": name(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "refers_to": name(fields.get("WARC-Refers-To"))}
                                    | {"payload_bytes": found["payload_bytes"], "payload_digest": digest, "payload": found["payload"] if stored else None})
                    yield pa.RecordBatch.from_pylist(rows, schema=types)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content").mapInArrow(run, schema)


def archive_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write ``pages`` to new archives in the shared work folder and read all records back."""
    folder = new_run_folder(pages.sparkSession, "warc")
    write_archives(pages, folder, key, url, html)
    return read_archives(pages.sparkSession, folder)
