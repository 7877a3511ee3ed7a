"""Mergeable sketches: approximate distinct counts and quantiles.

Both are partial aggregates: each task builds a bounded sketch (a DataSketches HyperLogLog,
a Greenwald-Khanna summary), only sketches are shuffled, and the estimate is deterministic for
a given input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8 % relative standard
# error, and small groups are counted exactly while the sketch is still in its list mode.
DISTINCT_LG_K = 14
# Rank accuracy of quantile summaries: rank error about 1 / QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, the empty string included."""
    value = F.col(c) if isinstance(c, str) else c
    # The sketch skips empty strings, so every value gets a first character; NULL stays NULL.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), lg_k))


def approx_quantiles(c: str | Column, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """An array of values of the input, one per probability, in non-decreasing order."""
    return F.percentile_approx(c, list(probabilities), accuracy)


def approx_median(c: str | Column, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """A value of the input whose rank is close to half the count."""
    return F.percentile_approx(c, 0.5, accuracy)
