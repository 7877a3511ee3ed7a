"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that can be reached) of every end of ``links`` (``a``, ``b``).

    Alternates two star operations: each id hands its larger, then its smaller neighbours to the
    smallest id it knows, until every component is a star around its smallest member. Each round is
    written to the shared folder. An id's neighbours are only ever aggregated, never gathered."""
    stars = written(_pairs(links, "a", "b"), "components")
    seen = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        both = stars.select(F.col("low").alias("id"), F.col("high").alias("near")).union(stars.select("high", "low"))
        # Written first, so that Spark can split an id with very many neighbours in the join.
        least = written(both.groupBy("id").agg(F.least("id", F.min("near")).alias("least")), "components")
        larger = both.where("near > id").join(least, "id")
        stars = _pairs(larger, "near", "least")
        least = stars.groupBy("high").agg(F.min("low").alias("least"))
        smaller = stars.join(least, "high").select("low", "least")
        stars = written(_pairs(smaller.union(least.select("high", "least")), "low", "least"), "components")
    rest = stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return rest.union(stars.select("low", "low").distinct())


def _pairs(links: DataFrame, one: str, other: str) -> DataFrame:
    ends = links.select(F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))
    return ends.where("low < high").distinct()
