"""Token ids of a corpus in binary files made for training readers.

Documents are encoded in ascending id order over range partitions, one file for each. A file holds
blocks of a fixed number of ids. A block is transposed into byte planes (all lowest bytes, then all
second bytes, ...), which puts the almost constant high bytes next to each other, and each plane is
compressed with zstandard. Behind the blocks stand the block index, the documents with their
numbers of ids, and a fixed-size trailer that says where these start, so a reader can open any
block on its own.

Layout: ``KFTOKEN1``; planes; index (int64 rows of offset, ids, and the sizes of 4 planes);
documents (int64 rows of id, 1 if the id is present, ids); trailer of 4 int64 (index offset, blocks,
documents offset, documents). Numbers are little-endian; documents are zstandard-compressed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.shared_files import file_system, task_file
from keyfold.llm.text_units import library_encoder, runs_of_rows

MAGIC = b"KFTOKEN1"
BLOCK_IDS = 1 << 18
PLANES = 4


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block, lowest byte first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(p.tobytes()) for p in planes]


def unpack_block(planes: list[bytes], n: int) -> np.ndarray:
    """The ids of a block from its compressed planes."""
    out = np.empty((n, PLANES), np.uint8)
    for k, plane in enumerate(planes):
        out[:, k] = np.frombuffer(zstandard.ZstdDecompressor().decompress(plane, n), np.uint8)
    return out.reshape(-1).view("<u4")


class _Writer:
    def __init__(self, out):
        self._out, self._at = out, 0
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self._index: list[tuple[int, ...]] = []
        self._documents: list[tuple[int, int, int]] = []
        self.n_ids = 0
        self._put(MAGIC)

    def _put(self, data: bytes) -> None:
        self._out.write(data)
        self._at += len(data)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._documents.append((doc_id or 0, int(doc_id is not None), len(ids)))
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        self.n_ids += len(ids)
        if self._n_waiting >= 4 * BLOCK_IDS:
            self._write_blocks(whole_only=True)

    def _write_blocks(self, whole_only: bool) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.zeros(0, np.uint32)
        end = len(ids) - len(ids) % BLOCK_IDS if whole_only else len(ids)
        for start in range(0, end, BLOCK_IDS):
            block = ids[start : min(start + BLOCK_IDS, end)]
            planes = pack_block(block)
            self._index.append((self._at, len(block), *map(len, planes)))
            for plane in planes:
                self._put(plane)
        self._waiting, self._n_waiting = [ids[end:].copy()], len(ids) - end

    def close(self) -> None:
        self._write_blocks(whole_only=False)
        index_at = self._at
        self._put(np.array(self._index, "<i8").tobytes())
        documents_at = self._at
        self._put(zstandard.ZstdCompressor(level=1).compress(np.array(self._documents, "<i8").tobytes()))
        self._put(np.array([index_at, len(self._index), documents_at, len(self._documents)], "<i8").tobytes())


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> list[tuple[str, int]]:
    """Encode every text, append ``end_id`` to each, and write files to ``folder`` in ascending
    order of ``id_column``. Returns each file's name and number of ids, in that order.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library, used without special
    tokens. A NULL text counts as empty. NULL ids come first; equal ids stay separate documents,
    ordered by text. Other columns are ignored. An empty table gives no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder, end = library_encoder(tokenizer_file), np.array([end_id], np.uint32)
        with task_file(folder, ".tokens") as (name, out):
            writer = _Writer(out)
            for batch in chain([first], batches):
                for rows in runs_of_rows(batch, "text"):
                    for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1)), strict=True):
                        writer.add(doc_id, np.append(ids, end))
            writer.close()
        yield pa.RecordBatch.from_pydict({"file": [name], "n_ids": pa.array([writer.n_ids], pa.int64())})

    ordered = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    files = ordered.mapInArrow(write, "file string, n_ids long").collect()  # one row for each file
    return sorted((f.file, f.n_ids) for f in files)


def read_token_files(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """The documents of token files, given with their numbers of ids in corpus order.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary,
    little-endian unsigned 32-bit integers). Blocks are read one at a time.
    """
    schema = "doc_id long, start long, ids binary"
    if not files:
        return spark.createDataFrame([], schema)
    starts, total = [], 0
    for name, n in files:
        starts.append((name, total))
        total += n

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['file']}") as source:
                    yield from _documents(source, row["start"])

    listed = spark.createDataFrame(starts, "file string, start long").repartition(len(starts))
    return listed.mapInArrow(read, schema)


def _documents(source, start: int) -> Iterator[pa.RecordBatch]:
    size = source.size()
    index_at, n_blocks, documents_at, _ = np.frombuffer(source.read_at(32, size - 32), "<i8").tolist()
    index = np.frombuffer(source.read_at(documents_at - index_at, index_at), "<i8").reshape(n_blocks, 2 + PLANES)
    documents = np.frombuffer(
        zstandard.ZstdDecompressor().decompress(source.read_at(size - 32 - documents_at, documents_at)), "<i8"
    ).reshape(-1, 3)
    blocks, held, n_held = iter(index.tolist()), [], 0
    ids, starts, values, n_bytes = [], [], [], 0
    for doc_id, present, n in documents.tolist():
        while n_held < n:
            at, n_ids, *sizes = next(blocks)
            planes = []
            for length in sizes:
                planes.append(source.read_at(length, at))
                at += length
            held.append(unpack_block(planes, n_ids))
            n_held += n_ids
        whole = held[0] if len(held) == 1 else np.concatenate(held)
        held, n_held = [whole[n:]], n_held - n
        ids.append(doc_id if present else None)
        starts.append(start)
        values.append(whole[:n].tobytes())
        start, n_bytes = start + n, n_bytes + 4 * n
        if n_bytes > 8 << 20:
            yield _batch(ids, starts, values)
            ids, starts, values, n_bytes = [], [], [], 0
    if ids:
        yield _batch(ids, starts, values)


def _batch(ids: list, starts: list, values: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(values, pa.binary())], ["doc_id", "start", "ids"]
    )
