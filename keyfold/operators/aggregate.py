"""Keyed aggregations.

All of these are single ``groupBy`` aggregations, so Spark combines map-side (partial
aggregate) before the shuffle: a hot key costs one partial row per task, not one row per input
record. Results are deterministic: ties are broken by value, never by arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cs: Sequence[str | Column] | str | Column) -> list[Column]:
    if isinstance(cs, (str, Column)):
        cs = [cs]
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def count_by(df: DataFrame, keys: Sequence[str | Column] | str, name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, predicate: Column, label: str, name: str = "n") -> DataFrame:
    """One labelled total of the rows matching ``predicate``. Grouping by the label keeps the
    aggregate keyed, so no match gives no row at all rather than a row with 0."""
    return df.where(predicate).groupBy(F.lit(label).alias("label")).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str | Column] | str, measures: Mapping[str, str | Column]) -> DataFrame:
    """Several 64-bit sums per key in one pass."""
    aggs = [F.sum(F.col(c) if isinstance(c, str) else c).alias(out) for out, c in measures.items()]
    return df.groupBy(*_cols(keys)).agg(*aggs)


def mean_by(
    df: DataFrame,
    keys: Sequence[str | Column] | str,
    value: str | Column,
    name: str = "mean",
    scale: int | None = None,
) -> DataFrame:
    """Arithmetic mean per key; NULL values are skipped. With ``scale`` the mean is rounded half
    away from zero (exact when ``value`` is a decimal)."""
    v = F.col(value) if isinstance(value, str) else value
    m = F.avg(v)
    if scale is not None:
        m = F.round(m, scale)
    return df.groupBy(*_cols(keys)).agg(m.alias(name))


def arg_min_by(
    df: DataFrame,
    keys: Sequence[str | Column] | str,
    value: str,
    payload: str,
    value_name: str | None = None,
    payload_name: str | None = None,
) -> DataFrame:
    """Minimum of ``value`` per key with the ``payload`` of a row holding it; among tied minima
    the smallest payload wins. Rows with a NULL value are ignored."""
    key_cols = _cols(keys)
    best = F.min(F.struct(F.col(value).alias("v"), F.col(payload).alias("p"))).alias("_best")
    out = df.where(F.col(value).isNotNull()).groupBy(*key_cols).agg(best)
    key_names = [c for c in out.columns if c != "_best"]
    return out.select(
        *key_names,
        F.col("_best.p").alias(payload_name or payload),
        F.col("_best.v").alias(value_name or value),
    )


def one_per_key(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One whole record per key: the one whose ``attrs`` tuple is greatest, comparing field by
    field as byte strings with NULL lowest. Deterministic even with duplicate records."""
    best = F.max(F.struct(*[F.col(a) for a in attrs])).alias("_rec")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_rec.{a}").alias(a) for a in attrs])


def ordered_items(collected: Column, item_field: str = "item") -> Column:
    """Sort a collected array of structs by all fields and keep ``item_field``."""
    return F.transform(F.sort_array(collected), lambda s: s[item_field])


def collect_by(
    df: DataFrame,
    key: str,
    item: str,
    order_by: Sequence[str] = (),
    name: str = "items",
    keep_null_items: bool = True,
) -> DataFrame:
    """All ``item`` values per key, duplicates kept, ordered by ``order_by`` then by value.

    Only the item and its ordering columns are collected. One key's list is one value, so a
    single key's list must fit in a task's memory.
    """
    entry = F.struct(*[F.col(c) for c in order_by], F.col(item).alias("item"))
    if not keep_null_items:
        entry = F.when(F.col(item).isNotNull(), entry)
    return df.groupBy(key).agg(ordered_items(F.collect_list(entry)).alias(name))
