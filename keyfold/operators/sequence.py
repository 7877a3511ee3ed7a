"""Operators over each key's rows in order, that survive a hot key.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends all rows of a key to one task; one bot
user or one of two servers can hold a large share of all rows. These operators instead window
over ``(key, time bucket)`` and stitch bucket boundaries through a per-bucket summary (one row
per key and bucket, so its size is bounded by the time span, not by the data volume). The
summary is small and the row side keeps its ``(key, bucket)`` partitioning through the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.timeutil import MICROS_PER_HOUR, utc_micros

DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR


def _drop_copies_in_buckets(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Drop exact copies inside the ``(key, _b)`` partitioning: sorted by ``order`` and then by
    every other column, a copy sits right after its original. The window that follows reuses
    this partitioning and ordering, so dedup adds no shuffle and no sort."""
    others = [c for c in rows.columns if c not in (key, "_b", *order)]
    whole = F.struct(*[F.col(c) for c in rows.columns if c not in (key, "_b")])
    w = Window.partitionBy(key, "_b").orderBy(*order, *others)
    copy = F.coalesce(F.lag(whole).over(w).eqNullSafe(whole), F.lit(False))
    return rows.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")


def consecutive_pairs(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    distinct_rows: bool = False,
) -> DataFrame:
    """Each row with the ``value`` of the next row of the same key, in order of ``(ts, value)``.

    Returns ``key, from_value, to_value`` for every row that has a successor; a key's last row
    has none. Equal ``(ts, value)`` rows are interchangeable, so the pairs are deterministic.
    With ``distinct_rows`` exact copies of whole input rows count once; the per-bucket first
    row does not depend on copies, so that summary reads the rows as they are.
    """
    def bucketed(d: DataFrame) -> DataFrame:
        b = F.floor(utc_micros(ts) / bucket_micros).alias("_b")
        return d.select(F.col(key), F.col(ts).alias("_ts"), F.col(value).alias("_v"), b)

    if distinct_rows:
        whole = df.withColumn("_b", F.floor(utc_micros(ts) / bucket_micros))
        whole = _drop_copies_in_buckets(whole, key, [ts, value])
        rows = whole.select(F.col(key), F.col(ts).alias("_ts"), F.col(value).alias("_v"), "_b")
    else:
        rows = bucketed(df)
    w = Window.partitionBy(key, "_b").orderBy("_ts", "_v")
    rows = rows.withColumn("_next", F.lead("_v").over(w))

    firsts = bucketed(df).groupBy(key, "_b").agg(F.min(F.struct("_ts", "_v")).alias("_first"))
    wb = Window.partitionBy(key).orderBy("_b")
    bridge = firsts.select(key, "_b", F.lead(F.col("_first._v")).over(wb).alias("_bridge"))

    inner = rows.where(F.col("_next").isNotNull()).select(key, F.col("_v").alias("from_value"), F.col("_next").alias("to_value"))
    last = rows.where(F.col("_next").isNull()).join(bridge, [key, "_b"]).where(F.col("_bridge").isNotNull())
    across = last.select(key, F.col("_v").alias("from_value"), F.col("_bridge").alias("to_value"))
    return inner.unionByName(across)


def gap_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_micros: int,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    distinct_rows: bool = False,
) -> DataFrame:
    """Label each row with the start of its session.

    A row starts a session when it is the key's first or comes more than ``gap_micros`` after
    the previous row's ``ts``. Returns the input columns plus ``session_start``. With
    ``distinct_rows`` exact copies of whole input rows count once; an exact copy has the same
    ``ts`` and changes no gap, so the per-bucket summary reads the rows as they are.
    """
    w = Window.partitionBy(key, "_b").orderBy(ts)

    def bucketed(d: DataFrame) -> DataFrame:
        return d.withColumn("_b", F.floor(utc_micros(ts) / bucket_micros))

    def with_starts(d: DataFrame) -> DataFrame:
        d = d.withColumn("_m", utc_micros(ts)).withColumn("_prev", F.lag("_m").over(w))
        inner_start = F.when(F.col("_prev").isNotNull() & ((F.col("_m") - F.col("_prev")) > gap_micros), F.col("_m"))
        return d.withColumn("_inner", inner_start)

    if distinct_rows:
        rows = with_starts(_drop_copies_in_buckets(bucketed(df), key, [ts]))
    else:
        rows = with_starts(bucketed(df))
    rows = rows.withColumn(
        "_start_in", F.max("_inner").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    buckets = with_starts(bucketed(df.select(key, ts))).groupBy(key, "_b").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.max("_inner").alias("_last_inner")
    )
    wb = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(wb)
    first_starts = prev_last.isNull() | ((F.col("_first") - prev_last) > gap_micros)
    buckets = buckets.withColumn("_first_start", F.when(first_starts, F.col("_first")))
    buckets = buckets.withColumn("_bucket_last_start", F.coalesce("_last_inner", "_first_start"))
    carried = F.last("_bucket_last_start", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(key, "_b", F.coalesce(F.col("_first_start"), carried).alias("_entry"))

    out = rows.join(buckets, [key, "_b"])
    start = F.coalesce(F.col("_start_in"), F.col("_entry"))
    return out.withColumn("session_start", F.timestamp_micros(start)).drop("_m", "_b", "_prev", "_inner", "_start_in", "_entry")


def prior_running_max(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    name: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """For each row, the largest ``value`` among rows of its key with a strictly smaller
    timestamp ``order`` (NULL for the earliest). Adds column ``name``."""
    rows = df.withColumn("_o", utc_micros(order)).withColumn("_b", F.floor(F.col("_o") / bucket_micros))
    w = Window.partitionBy(key, "_b").orderBy("_o").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.max(value).over(w))
    buckets = rows.groupBy(key, "_b").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(key, "_b", F.max("_bmax").over(wb).alias("_before"))
    out = rows.join(buckets, [key, "_b"])
    return out.withColumn(name, F.greatest("_in", "_before")).drop("_o", "_b", "_in", "_before")


def positions_within_key(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: tuple[str, ...] = (),
    name: str = "position",
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Each row with its 1-based position among its key's rows in order of ``(ts, *tiebreak)``.

    Rows are numbered within ``(key, time bucket)``; each bucket's offset is the number of the
    key's rows in earlier buckets, a prefix sum over one count per key and bucket. Rows with a
    NULL key are dropped. Rows equal in every ordering column get consecutive positions in an
    arbitrary order among themselves.
    """
    rows = df.where(F.col(key).isNotNull()).withColumn("_b", F.floor(utc_micros(ts) / bucket_micros))
    w = Window.partitionBy(key, "_b").orderBy(ts, *tiebreak)
    rows = rows.withColumn("_rn", F.row_number().over(w))
    counts = rows.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_b", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    out = rows.join(offsets, [key, "_b"])
    return out.withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_b", "_rn", "_off")


def latest_event(
    points: DataFrame, events: DataFrame, key: str, at: str, ts: str, value: str, bucket_micros: int = DEFAULT_BUCKET_MICROS
) -> DataFrame:
    """Each row of ``points`` with ``ts`` and ``value`` of the latest event of its key that is not after ``at``:
    an as-of join. Of events at the same time, the one with the greatest ``value`` counts. Both columns are
    NULL where no event is early enough; the names must not occur in ``points``."""
    event = F.struct(F.col(ts).alias("ts"), F.col(value).alias("value"))
    point = F.struct(*points.columns)
    rows = points.select(F.col(key), F.col(at).alias("_at"), point.alias("_point")).unionByName(
        events.where(F.col(key).isNotNull()).select(F.col(key), F.col(ts).alias("_at"), event.alias("_event")),
        allowMissingColumns=True,
    )
    rows = rows.withColumn("_b", F.floor(utc_micros("_at") / bucket_micros))
    # The frame ends with all rows of the same time, whatever their order.
    w = Window.partitionBy(key, "_b").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumn("_in", F.max("_event").over(w)).where(F.col("_point").isNotNull())
    buckets = rows.groupBy(key, "_b").agg(F.max("_event").alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(key, "_b", F.max("_last").over(wb).alias("_before"))
    found = inside.join(buckets, [key, "_b"], "left").withColumn("_found", F.coalesce("_in", "_before"))
    return found.select("_point.*", F.col("_found.ts").alias(ts), F.col("_found.value").alias(value))
