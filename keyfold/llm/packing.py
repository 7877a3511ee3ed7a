"""Pack documents into as few training sequences of a fixed number of tokens as possible.

This is bin packing over piece lengths. As lengths are whole numbers up to the capacity, the whole
instance is a table of at most ``capacity`` counts, however many documents there are. On that table

1. dominance (after Martello and Toth) fixes small sets of pieces for good: a piece together with
   the largest one that still fits is settled when no other way to fill its sequence can be better;
2. best fit, longest pieces first, packs what is left.

Both steps handle all pieces of a length at once and yield a few patterns with repeat counts. Spark
numbers the pieces of each length and joins every number to its slot in the patterns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.text_units import library_encoder, runs_of_rows
from keyfold.session import written

# Texts encoded at once. Encoding takes many times their size, in every Python worker.
ENCODED_BYTES = 4 << 20


@dataclass(frozen=True)
class Pattern:
    """``copies`` sequences that each hold ``times`` pieces of ``length``, for each of ``items``."""

    items: tuple[tuple[int, int], ...]
    copies: int


def fix_dominant(left: list[int], capacity: int) -> list[Pattern]:
    """Take sets that dominate every alternative out of ``left`` (count by length)."""
    fixed: list[Pattern] = []
    shrunk = True
    while shrunk:
        shrunk = False
        for length in range(capacity, 0, -1):
            while left[length]:
                partner, copies = _dominant_partner(left, length, capacity - length)
                if not copies:
                    break
                left[length] -= copies
                if partner:
                    left[partner] -= copies
                items = ((length, 2),) if partner == length else ((length, 1), (partner, 1)) if partner else ((length, 1),)
                fixed.append(Pattern(items, copies))
                shrunk = True
    return fixed


def _dominant_partner(left: list[int], length: int, room: int) -> tuple[int, int]:
    """The length that best fills ``room`` next to a piece of ``length`` (0: nothing fits), and for
    how many pieces that is certainly optimal."""
    left[length] -= 1
    sizes = [x for x in range(1, room + 1) if left[x]]
    smallest = [x for x in sizes[:3] for _ in range(min(left[x], 3))][:3]
    repeats = {x for x in sizes if left[x] > 1}
    left[length] += 1
    if not sizes:
        return 0, left[length]
    best = sizes[-1]
    copies = left[length] // 2 if best == length else min(left[length], left[best])
    if best == room or len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return best, copies
    if len(smallest) == 3 and sum(smallest) <= room:
        return best, 0  # three more pieces may fit: not settled
    low, high = 0, len(sizes) - 1
    while low <= high:  # the fullest pair that fits must not exceed the single partner
        pair = sizes[low] + sizes[high]
        if pair > room or low == high and sizes[low] not in repeats:
            high -= 1
        elif pair > best:
            return best, 0
        else:
            low += 1
    return best, copies


def best_fit(left: list[int], capacity: int) -> list[Pattern]:
    """Pack all of ``left`` (count by length), longest first, each into the fullest open sequence."""
    groups: list[list[Pattern]] = [[] for _ in range(capacity + 1)]  # by free room
    for length in range(capacity, 0, -1):
        count = left[length]
        while count:
            room = next((r for r in range(length, capacity + 1) if groups[r]), None)
            group = groups[room].pop() if room is not None else Pattern((), count)
            room = capacity if room is None else room
            times = min(room // length, count)
            filled = min(group.copies, count // times)
            count -= filled * times
            groups[room - times * length].append(Pattern((*group.items, (length, times)), filled))
            if group.items and filled < group.copies:
                groups[room].append(Pattern(group.items, group.copies - filled))
        left[length] = 0
    return [p for same in groups for p in same]


def plan_packing(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold ``counts[length]`` pieces of every length."""
    left = [0] * (capacity + 1)
    for length, n in counts.items():
        left[length] = n
    return fix_dominant(left, capacity) + best_fit(left, capacity)


def _slots(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of length, first piece number, pieces, pieces in each sequence, first sequence, offset."""
    rows, sequence, numbered = [], 0, {}
    for pattern in patterns:
        offset = 0
        for length, times in pattern.items:
            first = numbered.get(length, 0)
            rows.append((length, first, times * pattern.copies, times, sequence, offset))
            numbered[length] = first + times * pattern.copies
            offset += length * times
        sequence += pattern.copies
    return rows


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences hold at most ``capacity``, without
    gaps. ``pieces`` needs a ``length`` from 1 to ``capacity`` and should be a written table, as it is
    read twice. Its other columns stay as they are; names starting with ``_`` are reserved.

    The driver gets one row for each length. Pieces of one length, however many, are numbered in
    salted groups. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    short = pieces.where(F.col("length") < capacity)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = short.withColumn("_salt", F.pmod(F.xxhash64(*short.columns), F.lit(salts)))
    sizes = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), "_n")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    if not counts:
        return full
    slots = spark.createDataFrame(
        _slots(plan_packing(counts, capacity)),
        "length long, _first long, _pieces long, _times long, _sequence long, _offset long",
    )
    numbered = salted.withColumn(
        "_row", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*short.columns)) - 1
    ).join(sizes.drop("_n"), ["length", "_salt"])
    numbered = numbered.withColumn("_number", F.col("_before") + F.col("_row"))
    inside = (
        (numbered["length"] == slots["length"])
        & (F.col("_number") >= F.col("_first"))
        & (F.col("_number") < F.col("_first") + F.col("_pieces"))
    )
    place = F.col("_number") - F.col("_first")
    # The slots depend on the capacity alone: a few rows for each length.
    packed = numbered.join(F.broadcast(slots), inside).select(
        *[numbered[c] for c in short.columns],
        (F.col("_sequence") + F.floor(place / F.col("_times"))).alias("sequence_id"),
        (F.col("_offset") + place % F.col("_times") * numbered["length"]).alias("offset"),
    )
    return full.unionByName(packed)


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Every document as token pieces of at most ``capacity``: ``doc_id``, ``piece`` (from 0), ``start``,
    ``length``, ``ids_crc32`` and, if asked for, ``ids`` (binary, little-endian unsigned 32-bit).

    A document is its text's ids by a byte-level BPE file of the tokenizers library, without special
    tokens, and ``end_id``. Only longer documents are cut; all pieces but the first are full. A NULL
    text counts as empty; NULL and repeated ids are kept as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer_file), np.array([end_id], np.uint32)
        for batch in batches:
            for rows in runs_of_rows(batch, "text", ENCODED_BYTES):
                out: list[tuple] = []
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1)), strict=True):
                    data, start = np.append(ids, end).tobytes(), 0
                    stop = len(data) // 4 % capacity or capacity
                    for piece in range(-(-len(data) // 4 // capacity)):
                        part = data[4 * start : 4 * stop]
                        out.append((doc_id, piece, start, stop - start, zlib.crc32(part), *[part] * with_ids))
                        start, stop = stop, stop + capacity
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names
                )

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int, **columns) -> DataFrame:
    """Cut and pack ``documents``; see ``token_pieces`` and ``pack_pieces``. Texts are encoded once: the
    pieces are written to the shared folder before they are counted and placed."""
    return pack_pieces(written(token_pieces(documents, tokenizer_file, end_id, capacity, **columns), "packing"), capacity)
