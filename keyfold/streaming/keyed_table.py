"""A keyed table that streaming jobs upsert into, one row per key at all times.

Micro-batch ``b`` writes the rows of its own keys as version ``b + 1``, so its cost follows the batch and
not the table. Every few versions the whole table is written as well, and readers combine the latest
whole table with the changes after it. A batch replayed after a failure writes the same version again:
a restart neither loses nor doubles anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.sources.versions import version_path, versions


class KeyedTable:
    """One row per ``key``, stored as Parquet versions under ``root``; see the module notes."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], whole_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.whole_every = whole_every

    def versions(self) -> list[int]:
        """All complete versions."""
        return sorted({*versions(self.spark, self.root), *versions(self.spark, f"{self.root}/whole")})

    def read(self, schema: str | None = None, before_batch: int | None = None) -> DataFrame | None:
        """The latest state, or the one that micro-batch ``before_batch`` found, also when that batch runs again. With no
        version yet, an empty table of ``schema`` (or None)."""
        known = lambda root: [v for v in versions(self.spark, root) if before_batch is None or v <= before_batch]
        whole = known(f"{self.root}/whole")[-1:]
        changes = [v for v in known(self.root) if not whole or v > whole[0]]
        paths = [(v, version_path(f"{self.root}/whole", v)) for v in whole]
        paths += [(v, version_path(self.root, v)) for v in changes]
        if not paths:
            return self.spark.createDataFrame([], schema) if schema else None
        parts = [self.spark.read.parquet(path).withColumn("_version", F.lit(v)) for v, path in paths]
        rows, columns = parts[0], parts[0].columns[:-1]
        if len(parts) == 1:
            return rows.select(*columns)
        for part in parts[1:]:
            rows = rows.unionByName(part)
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*columns), "_version").alias("_row"))
        return latest.select("_row.*")

    def upsert(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Replace the rows of the keys in ``updates`` and add new keys, as version ``batch_id + 1``. Returns the rows written."""
        version = batch_id + 1
        updates.write.mode("overwrite").parquet(version_path(self.root, version))
        if version % self.whole_every == 0 and version not in versions(self.spark, f"{self.root}/whole"):
            self.replace(self.read(), batch_id)
        return self.spark.read.schema(updates.schema).parquet(version_path(self.root, version))

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the whole table, as version ``batch_id + 1``."""
        rows.write.mode("overwrite").parquet(version_path(f"{self.root}/whole", batch_id + 1))
