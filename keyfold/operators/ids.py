"""Dense integer ids for the distinct values of a column, without collecting them.

Like ``zipWithIndex`` but in DataFrame operations: number rows within each partition, count
rows per partition (one small row per partition), turn the counts into offsets, and add. Only
the per-partition counts, bounded by the partition count, are ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.session import shared_folder


def dense_ids(df: DataFrame, column: str, name: str = "idx") -> DataFrame:
    """The distinct non-NULL values of ``column`` with ids ``0 .. n-1`` (int when n fits)."""
    shared_folder(df.sparkSession)
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    tagged = values.select(
        column, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    idx = F.col("_off") + (F.col("_mid") - F.col("_first"))
    return out.select(column, idx.cast("int").alias(name))
