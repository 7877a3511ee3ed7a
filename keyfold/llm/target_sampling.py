"""Draw the documents that resemble a target collection, by importance resampling.

An untrained pre-tokeniser splits texts, with A-Z lowered, into words and their offsets. The first offset of
one word and the last of another one cut a run of words out of the text; every run up to a given length is
a feature, and its CRC-32 says which of a fixed number of buckets counts it. A bucket that holds a larger
share of the target's features than of the corpus' has a positive gain, and the gains of a document's
features add up to its weight. Drawing without replacement in proportion to the weights' exponentials means
to add Gumbel noise and keep the highest sums. The noise comes from a hash of the id, so a run can be repeated.

Every text is split once. What later steps read is the buckets of its features, and what reaches the driver
is one count for each bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text_units import runs_of_rows
from keyfold.session import written

# Digits, lower-case letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PIECE = 1 << 20  # characters of a long text that are split at once
RUN_BYTES = 4 << 20
REMEMBERED = 500_000  # features whose bucket a task remembers


@lru_cache(maxsize=1)
def _splitter():
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


class FeatureBuckets(dict):
    """The bucket of each feature seen lately."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = crc32(feature.encode()) % self.buckets
        return bucket

    def of(self, text: str, longest: int) -> tuple[int, np.ndarray]:
        """The number of words of ``text``, and the bucket of every run of 1 to ``longest`` words."""
        text = text.encode().lower().decode()  # bytes lower A-Z only
        n_words, found, start, end, known = 0, [], 0, 0, 0
        while end < len(text):
            gap = _GAP.search(text, end + PIECE)
            end = gap.start() if gap else len(text)
            piece = text[start:end]
            offsets = [span for _, span in _splitter().pre_tokenize_str(piece)]
            n_words += len(offsets) - known
            for length in range(1, longest + 1):
                # Runs that end among the first ``known`` words were counted with the piece before.
                firsts = offsets[max(known - length + 1, 0) :]
                lasts = offsets[max(known, length - 1) :]
                runs = [piece[a:b] for (a, _), (_, b) in zip(firsts, lasts, strict=False)]
                found += map(self.__getitem__, runs if length == 1 else [_GAP.sub(" ", run) for run in runs])
            known = min(longest - 1, len(offsets))
            start = start + offsets[-known][0] if known else end
        return n_words, np.array(found, np.uint32)


def _features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``id``, ``n_words`` and ``features`` (a 32-bit bucket for each) of rows of ``id`` and ``text``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(buckets)
        for batch in batches:
            for rows in runs_of_rows(batch, "text", RUN_BYTES):
                found = [known.of(text.as_py() or "", longest) for text in rows.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array([n for n, _ in found], pa.int64()),
                        pa.array([features.tobytes() for _, features in found], pa.binary()),
                    ],
                    ["id", "n_words", "features"],
                )

    return texts.mapInArrow(split, "id long, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket. Each task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for one in batch.column(0):
                total += np.bincount(np.frombuffer(one.as_buffer(), np.uint32), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = features.select("features").mapInArrow(count, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much larger each bucket's share is in the target, every count plus 1."""
    buckets, of_corpus, of_target = len(corpus), float(corpus.sum()), float(target.sum())
    gains = [
        floor(1000 * log((t + 1) * (of_corpus + buckets) / ((s + 1) * (of_target + buckets))))
        for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist(), strict=True)
    ]
    return np.array(gains, np.int64)


def _noise(seed: int, key: Column) -> Column:
    """Thousandths of Gumbel noise, from a hash of ``seed`` and ``key``."""
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((hashed.cast("double") + 0.5) / 4294967296.0)))


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, which are sorted, with their place from 1. Only one number for each partition is broadcast."""
    places = written(rows.withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftrightunsigned("_at", 33)
    sizes = places.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n"))
    earlier, own = sizes.alias("earlier"), sizes.alias("own")
    before = own.join(F.broadcast(earlier), F.col("earlier._part") < F.col("own._part"), "left")
    before = before.groupBy("own._part").agg(F.coalesce(F.sum("earlier.n"), F.lit(0)).alias("_before"))
    numbered = places.withColumn("_part", part).join(F.broadcast(before), "_part")
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.withColumn(name, number).drop("_at", "_part", "_before")


def resample_documents(
    documents: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those with the highest scores and of
    equal ones those with the smaller ids. ``rank`` counts them from 1 and is NULL for all others. ``target`` has a
    column of the same name for its texts. A NULL or empty text has no features and weight 0. Rows without an id
    count in the corpus but have no score and are not drawn; rows with equal ids are drawn one by one. Without a
    target text the weights still favour features that are rare in the corpus."""
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    features = written(_features(rows, longest, buckets), "features")
    wanted = _features(target.select(F.lit(0).cast("long").alias("id"), F.col(text_column).alias("text")), longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(one.as_buffer(), np.uint32) for one in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array(map(len, own), pa.int64()),
                    pa.array([int(gains[one].sum()) for one in own], pa.int64()),
                ],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    weighed = features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    weighed = weighed.withColumn("score", F.col("weight") + _noise(seed, F.col("doc_id")))
    weighed = weighed.withColumn("fit", (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    placed = _numbered(weighed.orderBy(F.desc("fit"), F.desc("score"), "doc_id"), "place")
    drawn = percent * features.where((F.col("n_words") >= least_words) & F.col("id").isNotNull()).count() // 100
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
