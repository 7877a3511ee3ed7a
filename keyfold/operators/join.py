"""Outer co-grouping of keyed inputs.

The result is that of a full outer join giving one row per key: one entity record and the list
of detail values. Joining first would multiply the list by duplicate entity records, so both
sides must be reduced per key. Instead of aggregating each side and then sort-merge joining,
the inputs are unioned and reduced in a single ``groupBy``: one exchange, map-side partial
aggregation on both sides, no join sort. Rows with a NULL key identify no entity and are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.aggregate import ordered_items


def attach_list(
    entities: DataFrame,
    details: DataFrame,
    key: str,
    attrs: Sequence[str],
    item: str,
    alias: str,
    order_by: Sequence[str] = (),
    keep_null_items: bool = True,
) -> DataFrame:
    """Full outer co-group: one row per key found on either side.

    The entity record is the greatest ``attrs`` tuple (bytes, NULL lowest); all attributes are
    NULL without one. ``alias`` lists every detail ``item``, ordered by ``order_by`` then value;
    it is empty when the key has no detail. With ``keep_null_items=False`` a NULL item adds no
    element (its key still appears).
    """
    ent_struct = F.struct(*[F.col(a).alias(a) for a in attrs])
    det_fields = [F.col(c).alias(c) for c in order_by] + [F.col(item).alias("item")]
    det_struct = F.struct(*det_fields)
    ent_type = entities.select(ent_struct.alias("r")).schema["r"].dataType
    det_type = details.select(det_struct.alias("d")).schema["d"].dataType

    ent = entities.where(F.col(key).isNotNull()).select(
        F.col(key), ent_struct.alias("_rec"), F.lit(None).cast(det_type).alias("_det")
    )
    det_value = det_struct if keep_null_items else F.when(F.col(item).isNotNull(), det_struct)
    det = details.where(F.col(key).isNotNull()).select(
        F.col(key), F.lit(None).cast(ent_type).alias("_rec"), det_value.alias("_det")
    )
    grouped = ent.unionByName(det).groupBy(key).agg(
        F.max("_rec").alias("_rec"), F.collect_list("_det").alias("_dets")
    )
    return grouped.select(
        key,
        *[F.col(f"_rec.{a}").alias(a) for a in attrs],
        ordered_items(F.col("_dets")).alias(alias),
    )


def key_presence(key: str, sides: Mapping[str, DataFrame]) -> DataFrame:
    """For every non-NULL key of any side, a boolean ``has_<side>`` per side.

    One union and one ``groupBy`` with map-side combine: a hot key on one side costs one partial
    row per task, unlike an anti-join whose build side would hold it.
    """
    names = list(sides)
    parts = []
    for name, df in sides.items():
        flags = [F.lit(n == name).alias(f"has_{n}") for n in names]
        parts.append(df.where(F.col(key).isNotNull()).select(F.col(key), *flags))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy(key).agg(*[F.max(f"has_{n}").alias(f"has_{n}") for n in names])
