"""Learned models: held-out accuracy, held-out error, and the shape of their outputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyfold.plans import tables
from keyfold.sources.tables import table_path


def test_customer_segments_cover_each_customer_once(spark, sf001):
    seg = tables.customer_segments(spark, sf001).cache()
    customers = spark.read.parquet(table_path(sf001, "user_profiles")).select("user_id").distinct()
    assert seg.count() == customers.count() == seg.select("user_id").distinct().count()
    assert seg.join(customers, "user_id", "left_anti").count() == 0
    assert seg.select("segment").distinct().count() > 1


def test_customer_segments_are_deterministic_and_separate_customers(spark, sf001):
    a = {r.user_id: r.segment for r in tables.customer_segments(spark, sf001).collect()}
    b = {r.user_id: r.segment for r in tables.customer_segments(spark, sf001).collect()}
    assert a == b
    seg = tables.customer_segments(spark, sf001)
    feats = seg.select(
        "segment",
        F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))).alias("spend"),
        F.log1p(F.col("n_visits").cast("double")).alias("visits"),
    )
    total = feats.agg(F.var_pop("spend").alias("s"), F.var_pop("visits").alias("v")).first()
    within = feats.groupBy("segment").agg(
        (F.var_pop("spend") * F.count(F.lit(1))).alias("s"), (F.var_pop("visits") * F.count(F.lit(1))).alias("v")
    ).agg(F.sum("s").alias("s"), F.sum("v").alias("v")).first()
    n = feats.count()
    # Segments explain part of the spread of spend and visits.
    assert within.s / n < total.s and within.v / n < total.v
