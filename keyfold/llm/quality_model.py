"""Score documents for quality with a kernel model learned from labelled ones.

Each text becomes a few statistics of its characters and words. Random Fourier features turn them into
a vector whose inner products approximate a Gaussian kernel, so kernel ridge regression becomes a
linear problem: every partition sums its part of the normal equations, Spark adds these up, and the
driver solves a system as large as the number of features. Isotonic regression then maps raw scores to
shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.shingles import word_hashes
from keyfold.llm.text_units import runs_of_rows, text_bytes
from keyfold.session import written

STATISTICS = (
    *("log_bytes", "log_words", "word_bytes", "distinct_words", "repeated_next_word", "upper_case", "digits"),
    *("sentence_marks", "exclamations", "other_marks", "lines_per_word", "beyond_ascii"),
)
FEATURES = 128
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
RUN_BYTES = 2 << 20  # of text that is measured at once
BINS = 2000  # raw scores are counted in bins from -0.5 to 1.5 for calibration

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!", b"#*$%&|<>@=+_~^/\\{}[]", b"\n", bytes(range(128, 256))]


def statistics_of(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares are of bytes or words. Empty texts have zeros."""
    data, offsets = text_bytes(texts)
    words, firsts = word_hashes(data, offsets)
    n_bytes, n_words = np.diff(offsets), np.diff(firsts)
    shares = []
    for members in _CLASSES:
        table = np.zeros(256, bool)
        table[list(members)] = True
        shares.append(np.diff(np.searchsorted(np.flatnonzero(table[data]), offsets)))
    again = np.concatenate(([0, 0], np.cumsum(words[1:] == words[:-1]))) if len(words) else np.zeros(1, np.int64)
    distinct = [len(np.unique(words[a:b])) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]
    per_byte, per_word = 1 / np.maximum(n_bytes, 1), 1 / np.maximum(n_words, 1)
    upper, digits, sentence, exclamations, other, lines, high = shares
    columns = [
        *(np.log1p(n_bytes), np.log1p(n_words), n_bytes * per_word, np.array(distinct) * per_word),
        *(np.diff(again[firsts]) * per_word, upper * per_byte, digits * per_byte, sentence * per_word),
        *(exclamations * per_word, other * per_word, lines * per_word, high * per_byte),
    ]
    return np.column_stack(columns) if len(texts) else np.zeros((0, len(STATISTICS)))


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``weights`` is None if nothing could be learned, and every score is then 0.5."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    shares: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        random = np.random.default_rng(7)
        frequencies = random.normal(0, 1 / KERNEL_WIDTH, (len(STATISTICS), FEATURES))
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((statistics - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(standard @ frequencies + shifts) * np.sqrt(2 / FEATURES), np.ones(len(statistics))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(statistics), 0.5)
        return np.clip(np.interp(self.raw(statistics), self.steps, self.shares), 0, 1)


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``statistics`` of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs_of_rows(batch, "text", RUN_BYTES):
                values = pa.array(statistics_of(rows.column(1)).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column(0), values], ["id", "statistics"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(measure, "id long, statistics array<double>")


def fit_quality_model(labelled: DataFrame) -> QualityModel:
    """Learn from rows of ``statistics`` and ``label`` (0 or 1). Every row counts; the driver gets sums
    whose size depends on the number of features and bins alone."""
    spread = labelled.select(F.posexplode("statistics").alias("at", "value")).groupBy("at")
    spread = sorted(spread.agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("scale")).collect())
    if not spread:
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    start = QualityModel(np.array([r["mean"] for r in spread]), np.array([r["scale"] or 1.0 for r in spread]))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z, y = start.features(_matrix(batch.column(0))), batch.column(1).to_numpy(zero_copy_only=False)
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = labelled.select("statistics", F.col("label").cast("double")).mapInArrow(equations, "cell int, value double")
    summed = np.zeros(((FEATURES + 1) * (FEATURES + 2)))
    for cell in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        summed[cell["cell"]] = cell["value"]
    summed = summed.reshape(FEATURES + 1, FEATURES + 2)
    ridge = RIDGE * max(summed[-1, -2], 1) * np.eye(FEATURES + 1) / FEATURES
    ridge[-1, -1] = 0
    linear = QualityModel(start.mean, start.scale, np.linalg.solve(summed[:, :-1] + ridge, summed[:, -1]))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.clip((linear.raw(_matrix(batch.column(0))) + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], ["bin", "label"])

    bins = labelled.select("statistics", F.col("label").cast("double")).mapInArrow(binned, "bin int, label double")
    bins = sorted(bins.groupBy("bin").agg(F.sum("label"), F.count("label")).collect())
    steps, shares = isotonic([((b + 0.5) / BINS * 2 - 0.5, good, n) for b, good, n in bins])
    return QualityModel(linear.mean, linear.scale, linear.weights, steps, shares)


def isotonic(bins: list[tuple[float, float, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing shares closest to the bins' own, by pooling neighbours that fall. ``bins`` are
    rows of score, sum and count in order of score; returns scores and their shares."""
    pools: list[list] = []
    for score, good, n in bins:
        pools.append([good, n, [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            good, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + good, pools[-1][1] + n, pools[-1][2] + scores]
    ends = [(s, good / n) for good, n, scores in pools for s in dict.fromkeys((scores[0], scores[-1]))]
    return np.array([s for s, _ in ends]), np.array([share for _, share in ends])


def _matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(STATISTICS))


def learn_from_labels(
    texts: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality"
) -> QualityModel:
    """A model of the labels that are not held out; ``texts`` has ``id`` and ``statistics``. NULL labels are
    skipped, and an id with several labels counts once, as 1 if any is."""
    known = labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("id"))
    known = known.agg(F.max(label_column).alias("label"))
    return fit_quality_model(written(texts.where(~_held_out()).join(known, "id").select("statistics", "label"), "labelled"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher for better documents) and ``predicted`` (1 from 0.5).

    A third of all ids is held out: their labels are never used. ``labels`` has ids and 0 or 1. A NULL text
    counts as empty. Rows without an id are scored but never learned from. Without any label all scores
    are 0.5."""
    texts = written(text_statistics(documents, id_column, text_column), "text-statistics")
    model = learn_from_labels(texts, labels, id_column, label_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(_matrix(batch.column(2))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores], ["doc_id", "held_out", "score"])

    scored = texts.select("id", _held_out().alias("held_out"), "statistics")
    scored = scored.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> DataFrame:
    """The rows of ``documents`` that score 0.5 or more, by a model learned as in ``score_documents``."""
    texts = written(text_statistics(documents, id_column, text_column), "text-statistics")
    model, at = learn_from_labels(texts, labels, id_column, label_column), documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs_of_rows(batch, text_column, RUN_BYTES):
                yield rows.filter(pa.array(model.score(statistics_of(rows.column(at))) >= 0.5))

    return documents.mapInArrow(keep, documents.schema)
