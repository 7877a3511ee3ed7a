"""Web pages as WARC archives in seekable Zstandard files.

Records are grouped into frames that decompress on their own. A seek table in a skippable frame at
the end of each file (the public seekable format) gives every frame's size, and an index table maps each
record to its file, frame and offset within the frame. So any Zstandard tool reads a whole archive, and
one record costs reading one frame. Pages with equal payloads are stored once: the one with the
smallest id as a response, the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.shared_files import file_system, task_file

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame int, offset long, length long"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": name(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", revisit_bytes: int = 0
) -> DataFrame:
    """Write every page to archives in ``folder`` and return the written index table: ``page_id``, ``file``,
    ``frame``, ``offset`` and ``length`` of each record.

    Payloads of at least ``revisit_bytes`` that are equal share one response. A NULL html is an empty
    payload. Rows with equal ids and payloads are all responses; rows without an id never serve as the
    response of others and are stored whole."""
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"sha1": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")})
    firsts = rows.where(F.col("size") >= revisit_bytes).groupBy("sha1", "size").agg(F.min("page_id").alias("first"))
    rows = rows.join(firsts, ["sha1", "size"], "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
    rows = rows.select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "sha1", "size", "refers_to"
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: list[tuple] = []
        with task_file(folder, ".warc.zst") as (name, out):
            frame, sizes, compressor = bytearray(), [], zstandard.ZstdCompressor(level=3)

            def close() -> None:
                packed = compressor.compress(bytes(frame))
                out.write(packed)
                sizes.append((len(packed), len(frame)))
                frame.clear()

            for batch in batches:
                for r in range(batch.num_rows):
                    page_id, url, payload, sha1, size, refers_to = (c[r].as_py() for c in batch.columns)
                    record = _record(page_id, url, payload or b"", base64.b32encode(sha1).decode(), size, refers_to, date)
                    index.append((page_id, name, len(sizes), len(frame), len(record)))
                    frame += record
                    if len(frame) >= FRAME_BYTES:
                        close()
            if frame:
                close()
            table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
        columns = list(zip(*index, strict=True)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["page_id", "file", "frame", "offset", "length"]
        )

    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index.parquet")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index.parquet")


def frames_of(source) -> list[tuple[int, int]]:
    """Where each frame of an open archive starts, and its compressed size, from the seek table."""
    size = source.size()
    n, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    sizes = struct.iter_unpack("<II", source.read_at(8 * n, size - 9 - 8 * n))
    frames, at = [], 0
    for packed, _ in sizes:
        frames.append((at, packed))
        at += packed
    return frames


def read_frame(source, at: int, packed: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(source.read_at(packed, at))


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The fields and block of the record at ``at``, and where the next one starts."""
    head, body = data.index(b"\r\n\r\n", at), 0
    lines = data[at:head].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    body = head + 4
    end = body + int(fields["Content-Length"])
    return fields, data[body:end], end + 4


def read_archives(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """All records of the files that ``index`` names: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload`` (NULL for revisits; the size and digest are those
    of the full payload)."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())

    def records(data: bytes) -> Iterator[tuple]:
        at = 0
        while at < len(data):
            fields, block, at = parse_record(data, at)
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(http.rpartition(b"Content-Length: ")[2])
            page = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
            whole = fields["WARC-Type"] == "response"
            yield (
                *(page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To")),
                *(len(payload) if whole else size, digest_of(payload) if whole else fields["WARC-Payload-Digest"][5:]),
                payload if whole else None,
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_file(f"{path}/{name}") as source:
                    for frame in frames_of(source):
                        rows = list(zip(*records(read_frame(source, *frame)), strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(rows, kinds, strict=True)], [f.split(" ")[0] for f in schema.split(", ")]
                        )

    files = index.select("file").distinct()
    # The names alone are so small that they would all be read by one task.
    return files.repartition(max(files.count(), 1)).mapInArrow(read, schema)
