"""Top-k reports and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only ``k`` rows ever meet in one task; the rank is numbered
    over those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    max_rank: int,
    rank_name: str = "rnk",
) -> DataFrame:
    """Rows whose ``rank()`` within their group is at most ``max_rank`` (ties share a rank).

    The filter on the rank lets Spark run a partial per-group limit before the shuffle, so a
    large group sends only its best rows (plus ties) from each task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.rank().over(w).cast("int")).where(F.col(rank_name) <= max_rank)
