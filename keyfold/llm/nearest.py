"""Nearest neighbours by cosine, with collision-counting hashing.

Every vector is projected on a few dozen random lines, and for each line the projections are kept sorted. A
query opens a window around its own projection on every line. A vector inside the window collides with
the query on that line. Windows widen step by step (virtual rehashing: no table is built anew) until
enough vectors collide on most lines; all of these are verified by their exact cosine, however many.

Vectors and queries are dealt into blocks of bounded size, and each block of queries meets each block of
vectors once. The best of all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
# A vector is verified once it collides on this share of the lines.
COLLISIONS = 0.75
# Windows widen until at least this share of a block's vectors is verified.
VERIFIED = 0.12
NARROWEST, WIDEN = 0.4, 1.25  # half a window, for vectors of length 1
SPACE = 1000.0
VECTORS, QUERIES = 20_000, 2_000  # in a block


def _usable(vector: Column) -> Column:
    """Not NULL, not zero, and free of components that are NULL or not finite."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~wrong & F.exists(vector, lambda x: x != 0)


class CollisionIndex:
    """The sorted projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors**2).sum(1))
        self.lines = np.random.default_rng(11).normal(size=(vectors.shape[1], LINES))
        places = (self.vectors / self.norms[:, None]) @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.ravel()
        # Lines stand far apart in one sorted array: projections of unit vectors never reach SPACE / 2.
        self.places = (np.sort(places, axis=0) + SPACE * np.arange(LINES)).T.ravel()

    def candidates(self, place: np.ndarray, own: int) -> np.ndarray:
        """Vectors that collide often enough with a query at ``place`` on the lines; ``own`` are more wanted."""
        n, width = len(self.ids), NARROWEST
        place = place + SPACE * np.arange(LINES)
        counts = np.zeros(n, np.int64)
        low = high = np.searchsorted(self.places, place)
        wanted = min(n, max(int(VERIFIED * n), 100) + own)
        while True:
            wider = np.searchsorted(self.places, place - width), np.searchsorted(self.places, place + width, "right")
            edges = zip(np.concatenate([wider[0], high]).tolist(), np.concatenate([low, wider[1]]).tolist(), strict=True)
            counts += np.bincount(np.concatenate([self.order[a:b] for a, b in edges]), minlength=n)
            low, high = wider
            found = np.flatnonzero(counts >= COLLISIONS * LINES)
            if len(found) >= wanted or width > SPACE / 4:
                return found
            width *= WIDEN

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The ``k`` nearest vectors found, ties by id; rows with the query's own id take no part."""
        norm = np.sqrt((query**2).sum())
        found = self.candidates(query / norm @ self.lines, k + 1)
        found = found[self.ids[found] != query_id]
        scores = self.vectors[found] @ query / (self.norms[found] * norm)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return list(zip(self.ids[found][best].tolist(), scores[best].tolist(), strict=True))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query,
    nearest first, ties by smaller id.

    ``vectors`` and ``queries`` have the same two columns. Rows whose id or vector is NULL, zero or not finite
    take no part; only vectors of equal length are compared. Rows with equal ids count as rows of their own
    among the vectors, and as one query."""

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("size", F.size("vector"))

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["id"])
    blocks, query_blocks = -(-vectors.count() // VECTORS), -(-queries.count() // QUERIES)

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(max(n, 1))))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(others, 1) - 1).cast("long"))))

    block = ["size", "block", "query_block"]

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if held.num_rows and asked.num_rows:
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1)
            index = CollisionIndex(held["id"].to_numpy(), matrix(held))
            for query_id, query in zip(asked["id"].to_pylist(), matrix(asked), strict=True):
                out += [(query_id, *one) for one in index.nearest(query_id, query, k)]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"])

    held = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*block)
    asked = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*block)
    found = held.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
