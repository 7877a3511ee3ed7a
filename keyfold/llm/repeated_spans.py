"""Remove passages that occur more than once in a corpus.

A byte goes if it is covered by a string of ``length`` bytes that also starts anywhere else, or, if asked for, by a run
of so many words that does. Words tell a repeated paragraph of short words, or one with other line breaks; bytes also work
for scripts without spaces. This is what
a suffix array tells, and it is found in a similar way: positions carry a rank for their next bytes, Spark brings
equal ranks together, positions whose rank is unique can repeat nothing and drop out, and the others are
ranked again over a longer prefix, until the prefix reaches ``length``. A rank is a 64-bit fingerprint of the
prefix, taken at three lengths, and not a pair of earlier ranks as in prefix doubling.

Ranking every byte of a corpus would move many times its size. So the first prefixes are ranked at
sampled positions, chosen by content: the position with the smallest hash among ``window`` neighbours, which
is the same wherever a passage occurs. Each stands for the neighbours that chose it. Those whose rank
repeats are divided into blocks of ``block`` positions, ranked over what all strings of a block share. A block
repeats as a whole, or not at all, or, at the edges of a passage, is ranked position by position.

Equal texts are one text with a number of copies. Distinct texts are stored in buckets by their key, so
each round reads them in place and only ranks are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.shingles import mix, word_bounds, word_hashes
from keyfold.session import run_folder, written

KEY = ["key_1", "key_2"]

_BYTES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def _words(data: np.ndarray) -> np.ndarray:
    return word_hashes(data, np.array([0, len(data)]))[0]


@dataclass(frozen=True)
class Units:
    """What positions count: ``values`` gives a number for each unit of a text, which has ``least_bytes`` or more."""

    values: Callable[[np.ndarray], np.ndarray]
    window: int
    gram: int
    block: int
    least_bytes: int


BYTES = Units(lambda data: _BYTES[data], window=256, gram=16, block=32, least_bytes=1)
WORDS = Units(_words, window=32, gram=4, block=8, least_bytes=2)  # a word and the space before the next one


class Fingerprints:
    """Hashes of any parts of a text, from sums over its prefixes. ``values`` are those of its units."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        cls = Fingerprints
        if len(cls._powers) <= len(values):
            size = 2 * len(values) + 1
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * cls._powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * Fingerprints._inverses[starts])


def sampled(prints: Fingerprints, n: int, length: int, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen positions of a text of ``n`` units, and the first and last string start that chose each."""
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    places = np.arange(n - length + units.window, dtype=np.int64)
    least = (prints.of(places, places + units.gram) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width = 1
    while width < units.window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    return chosen[first], first, np.append(first[1:], len(chosen)) - 1


def _by_text(
    texts: DataFrame, units: Units, schema: str, ranked: Callable[..., tuple[np.ndarray, ...]], work: DataFrame | None = None
) -> DataFrame:
    """Apply ``ranked`` to the fingerprints and number of units of each text and, if given, to the columns of its rows in
    ``work``. It returns the columns of ``schema``, which all are 64-bit."""
    names = [f.split(" ")[0] for f in schema.split(", ")]
    with_rows = work is not None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys_1, keys_2 = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            held, n_rows = [], 0
            for r in range(batch.num_rows):
                values = units.values(np.frombuffer(batch.column(2)[r].as_buffer(), np.uint8))
                rows = [np.asarray(f) for f in batch.column(3)[r].values.flatten()] if with_rows else []
                columns = ranked(Fingerprints(values), len(values), *rows)
                keys = [np.full(len(columns[0]), k[r]) for k in (keys_1, keys_2)]
                held.append((*keys, *(c.view(np.int64) for c in columns)))
                n_rows += len(columns[0])
                if n_rows > 200_000:
                    yield whole(held)
                    held, n_rows = [], 0
            if held:
                yield whole(held)

    def whole(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], [*KEY, *names])

    rows = texts.select(*KEY, "data")
    if with_rows:
        columns = [c for c in work.columns if c not in KEY]
        rows = rows.join(work.groupBy(*KEY).agg(F.collect_list(F.struct(*columns)).alias("work")), KEY)
    return rows.mapInArrow(apply, f"key_1 long, key_2 long, {schema}")


def _repeated_starts(texts: DataFrame, length: int, units: Units) -> DataFrame:
    """Ranges of positions (``first`` to ``last``) at which a string of ``length`` units starts that also starts elsewhere."""
    window, block = units.window, units.block

    def first_ranks(prints: Fingerprints, n: int) -> tuple[np.ndarray, ...]:
        at, first, last = sampled(prints, n, length, units)
        return at, first, last, prints.of(at, at + length - window + 1)

    def block_ranks(prints: Fingerprints, n: int, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        low, high = (at - last) // block, (at - first) // block
        counts = high - low + 1
        owner = np.repeat(np.arange(len(at)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner]
        at = at[owner]
        begin = np.maximum(first[owner], at - number * block - block + 1)
        end = np.minimum(last[owner], at - number * block)
        shared = prints.of(at - number * block, at - (number + 1) * block + 1 + length)
        whole = prints.of(begin, end + length)
        return begin, end, mix(shared + number.astype(np.uint64)), mix(whole + ((at - end) * window + end - begin).astype(np.uint64))

    def position_ranks(prints: Fingerprints, n: int, first: np.ndarray, last: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, ...]:
        counts = last - first + 1
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
        return at, np.repeat(alone, counts), prints.of(at, at + length)

    long_enough = texts.where(F.octet_length("data") >= units.least_bytes * length - units.least_bytes + 1)
    samples = written(_by_text(long_enough, units, "at long, first long, last long, rank long", first_ranks), "ranks")
    samples = samples.join(_repeated(samples, "rank"), "rank").select(*KEY, "at", "first", "last")

    blocks = written(_by_text(long_enough, units, "first long, last long, shared long, whole long", block_ranks, samples), "ranks")
    wholes = blocks.groupBy("shared", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*KEY, "first", "last")).alias("one")
    )
    wholes = written(wholes, "ranks")
    repeated = blocks.join(wholes.where("n > 1").select("shared", "whole"), ["shared", "whole"]).select(*KEY, "first", "last")

    mixed = wholes.groupBy("shared").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("shared")
    edges = wholes.join(mixed, "shared").select("one.*", (F.col("n") == 1).cast("long").alias("alone"))
    positions = written(_by_text(long_enough, units, "at long, alone long, rank long", position_ranks, edges), "ranks")
    single = positions.where("alone = 1").join(_repeated(positions, "rank"), "rank")
    return repeated.union(single.select(*KEY, "at", "at"))


def _repeated(rows: DataFrame, rank: str) -> DataFrame:
    return rows.groupBy(rank).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(rank)


def _keys(data: Column) -> list[Column]:
    return [F.xxhash64(data).alias("key_1"), F.xxhash64(F.lit(1), data).alias("key_2")]


def repeated_spans(documents: DataFrame, length: int = 400, text_column: str = "text", words: int | None = None) -> DataFrame:
    """What to remove from each distinct text: ``key_1``, ``key_2`` (see ``remove_repeats``), ``n_bytes``,
    ``spans`` (array of start and end bytes, in order and apart), ``kept`` (binary, the other bytes) and
    ``kept_text`` (these as text, without characters that a cut has split).

    Texts are UTF-8 bytes and matches never cross documents; overlapping matches count. A NULL text counts
    as empty. Texts shorter than ``length`` keep everything.

    With ``words``, runs of so many words that also start anywhere else go as well, with the white space within them.
    Words are separated by ASCII white space, and A-Z count as a-z."""
    for asked, units in ((length, BYTES), (words, WORDS)):
        if asked is not None and asked < units.window + units.gram:
            raise ValueError(f"length must be at least {BYTES.window + BYTES.gram}, and words {WORDS.window + WORDS.gram}")
    spark = documents.sparkSession
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"distinct_texts_{uuid.uuid4().hex}"
    distinct = documents.select(*_keys(data), data.alias("data")).groupBy(*KEY)
    distinct = distinct.agg(F.first("data").alias("data"), F.count(F.lit(1)).alias("copies")).repartition(buckets, *KEY)
    distinct.write.bucketBy(buckets, *KEY).option("path", run_folder(spark, "distinct-texts")).saveAsTable(table)
    texts = spark.table(table)
    starts = _repeated_starts(texts, length, BYTES).withColumn("in_words", F.lit(0).cast("long"))
    if words is not None:
        starts = starts.union(_repeated_starts(texts, words, WORDS).withColumn("in_words", F.lit(1).cast("long")))
    starts = starts.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("first", "last", "in_words"))).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for r in range(batch.num_rows):
                text = batch.column(2)[r].as_py()
                own: list[list[int]] = []
                if batch.column(3)[r].as_py() > 1 and (len(text) >= length or words is not None and len(text.split()) >= words):
                    own = [[0, len(text)]]
                elif batch.column(4)[r].is_valid:
                    first, last, in_words = (np.asarray(f) for f in batch.column(4)[r].values.flatten())
                    ends = last + length
                    if in_words.any():
                        word = in_words == 1
                        word_starts, word_ends = word_bounds(np.frombuffer(text, np.uint8))
                        ends = np.where(word, word_ends[np.where(word, last + (words or 0) - 1, 0)], ends)
                        first = np.where(word, word_starts[np.where(word, first, 0)], first)
                        order = np.argsort(first, kind="stable")
                        first, ends = first[order], ends[order]
                    ends = np.maximum.accumulate(ends)
                    new = np.flatnonzero(np.concatenate(([True], first[1:] > ends[:-1])))
                    own = np.column_stack([first[new], ends[np.append(new[1:], len(first)) - 1]]).tolist()
                edges = [0, *(e for span in own for e in span), len(text)]
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in own])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            texts_kept = pa.array([k.decode(errors="ignore") for k in kept], pa.string())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary()), texts_kept],
                [*KEY, "n_bytes", "spans", "kept", "kept_text"],
            )

    rows = texts.join(starts, KEY, "left").select(*KEY, "data", "copies", "starts")
    return rows.mapInArrow(cut, "key_1 long, key_2 long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary, kept_text string")


def with_spans(documents: DataFrame, spans: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` joined with columns of ``repeated_spans`` by the keys of their texts."""
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    row = documents.select(F.struct(*documents.columns).alias("document"), *_keys(data))
    return row.join(spans, KEY).drop(*KEY)


def remove_repeats(documents: DataFrame, length: int = 400, text_column: str = "text", words: int | None = None) -> DataFrame:
    """``documents`` with repeated passages cut from their texts (see ``repeated_spans``). A character that a cut splits goes as well,
    and a text that is NULL becomes empty."""
    kept = repeated_spans(documents, length, text_column, words).select(*KEY, "kept_text")
    return with_spans(documents, kept, text_column).select(
        *[F.col("kept_text" if c == text_column else f"document.`{c}`").alias(c) for c in documents.columns]
    )
