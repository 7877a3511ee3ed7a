"""Byte-level BPE of a corpus that encodes every distinct word once.

1. Texts are split into words, in runs of a few MB. A run keeps the sequence of its word numbers, and
   sends its distinct words, in hash buckets, to where the same words of all other runs arrive.
2. There each distinct word is encoded once, and its ids go back to the runs that hold it.
3. Each run puts the ids of its texts together by position.

What crosses the network is a compressed list of distinct words for each run, not a row for each word.
Decoding looks every id up in the table of token bytes, whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text_units import coded_units, runs_of_rows, spread, text_bytes

# How these vocabularies split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PARTS = "run long, bucket int, ids array<long>, counts binary, data binary, buckets binary"
REMEMBERED = 500_000  # words whose ids a task remembers


@lru_cache(maxsize=2)
def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(rank_file: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})


def _pack(values: np.ndarray) -> bytes:
    """An array of 32-bit numbers, compressed byte by byte."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<u4")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary())
    names = [f.split(" ")[0] for f in PARTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def encode_texts(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every whole text, as the tiktoken
    library encodes it without special tokens.

    A NULL text counts as empty, and NULL or repeated ids are kept. Every machine must be able to read
    ``rank_file``."""
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in runs_of_rows(batch, "text"):
                words, codes, firsts = coded_units(*text_bytes(rows.column(1)))
                words = words.to_pylist()
                # Frequent words have small numbers, which compress well. A bucket keeps its words in order of
                # their numbers, so its answer needs none: the run only has to know each word's bucket.
                frequent = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
                number = np.empty(len(words), np.uint32)
                number[frequent] = np.arange(len(words))
                words = [words[i] for i in frequent.tolist()]
                bucket = np.fromiter((crc32(w) % buckets for w in words), np.int32, len(words))
                order = np.argsort(bucket, kind="stable")
                yield _rows([(run, -1, rows.column(0).to_pylist(), _pack(np.diff(firsts)), _pack(number[codes]), _pack(bucket))])
                bounds = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
                parts = []
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    if a < b:
                        own = [words[i] for i in order[a:b].tolist()]
                        text = zstandard.ZstdCompressor(level=1).compress(b"".join(own))
                        parts.append((run, k, None, _pack(np.fromiter(map(len, own), np.uint32, len(own))), text, None))
                if parts:
                    yield _rows(parts)
                run += 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _encoding(rank_file), {}
        for batch in batches:
            for r in range(batch.num_rows):
                run, bucket, _, counts, data, _ = (c[r].as_py() for c in batch.columns)
                if bucket < 0:
                    yield batch.slice(r, 1)
                    continue
                if len(known) > REMEMBERED:
                    known = {}
                text, at, found = zstandard.ZstdDecompressor().decompress(data), 0, []
                for length in _unpack(counts).tolist():
                    word = text[at : at + length]
                    at += length
                    if (ids := known.get(word)) is None:
                        ids = known[word] = np.array(encoding.encode_ordinary(word.decode()), np.uint32).tobytes()
                    found.append(ids)
                lengths = np.fromiter(map(len, found), np.uint32, len(found)) // 4
                yield _rows([(run, bucket, None, _pack(lengths), _pack(np.frombuffer(b"".join(found), np.uint32)), None)])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for r in range(batch.num_rows):
                run, bucket, ids, counts, data, buckets = (c[r].as_py() for c in batch.columns)
                if bucket < 0:
                    if held:
                        yield from _put_together(held)
                    order = np.argsort(_unpack(buckets), kind="stable")
                    place = np.empty(len(order), np.uint32)
                    place[order] = np.arange(len(order))  # of each word among the answers of all buckets
                    held = {"documents": ids, "words": _unpack(counts), "numbers": place[_unpack(data)], "lengths": [], "ids": []}
                else:
                    held["lengths"].append(_unpack(counts))
                    held["ids"].append(_unpack(data))
        if held:
            yield from _put_together(held)

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    parts = rows.mapInArrow(split, PARTS)
    # A run's own row goes anywhere; its words go to their bucket.
    target = F.when(F.col("bucket") < 0, F.xxhash64("run")).otherwise(F.col("bucket").cast("long"))
    encoded = parts.repartition(buckets, target).mapInArrow(encode, PARTS)
    return encoded.repartition(buckets, "run").sortWithinPartitions("run", "bucket").mapInArrow(join, "doc_id long, ids binary")


def _put_together(run: dict) -> Iterator[pa.RecordBatch]:
    """The ids of each text of a run."""
    lengths = np.concatenate(run["lengths"]).astype(np.int64) if run["lengths"] else np.zeros(0, np.int64)
    flat = np.concatenate(run["ids"]) if run["ids"] else np.zeros(0, np.uint32)
    firsts = np.concatenate(([0], np.cumsum(run["words"], dtype=np.int64)))
    start, n = 0, len(run["documents"])
    while start < n:
        stop = int(np.searchsorted(firsts, firsts[start] + 500_000, side="right")) - 1
        stop = min(max(stop, start + 1), n)
        ids, places = spread(flat, lengths, run["numbers"][firsts[start] : firsts[stop]])
        bounds = (places[firsts[start : stop + 1] - firsts[start]] * 4).tolist()
        data = ids.astype("<u4").tobytes()
        values = pa.array([data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(run["documents"][start:stop], pa.int64()), values], ["doc_id", "ids"])
        start = stop


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes behind the ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(rank_file)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        lengths, flat = np.fromiter(map(len, tokens), np.int64, len(tokens)), np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for rows in runs_of_rows(batch, "ids", 2 << 20):
                ids, offsets = text_bytes(rows.column(1))
                data, places = spread(flat, lengths, np.ascontiguousarray(ids).view("<u4"))
                bounds, data = places[offsets // 4].tolist(), data.tobytes()
                texts = pa.array([data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
