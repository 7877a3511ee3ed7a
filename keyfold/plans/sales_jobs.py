"""Sales totals and revenue distribution over sales channels.

Sales lines carry ``product_id, quantity, revenue, channel`` as text; revenue is the line total,
not a unit price. A line is used only when both numbers parse as integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.aggregate import sum_by
from keyfold.operators.sketch import approx_quantiles
from keyfold.operators.setops import union_all
from keyfold.operators.validate import parsed, rejected

QUANTITY_AND_REVENUE = (("quantity", "integer"), ("revenue", "integer"))
REVENUE = (("revenue", "integer"),)


def sales_totals(*channels: DataFrame) -> DataFrame:
    """Total quantity and revenue per product over all channels pooled (64-bit sums; ANSI mode
    raises rather than wrapping on overflow)."""
    pooled = union_all(*[c.select("product_id", "quantity", "revenue") for c in channels])
    valid = parsed(pooled, QUANTITY_AND_REVENUE)
    return sum_by(valid, "product_id", {"total_quantity": "quantity", "total_revenue": "revenue"})


def sales_rejects(*channels: DataFrame) -> DataFrame:
    """Sales lines whose quantity or revenue does not parse, with the reason."""
    return rejected(union_all(*channels), QUANTITY_AND_REVENUE)


def approx_revenue_quartiles_per_channel(sales: DataFrame) -> DataFrame:
    """Valid lines and approximate revenue quartiles per sales channel."""
    valid = parsed(sales.select("channel", "revenue"), REVENUE)
    q = approx_quantiles("revenue", (0.25, 0.5, 0.75))
    out = valid.groupBy("channel").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return out.select("channel", "n_rows", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])


_VALID = "regexp_full_match(trim({c}, ' '), '-?[0-9]+')"

SALES_TOTALS_SQL = f"""
SELECT product_id, CAST(sum(CAST(trim(quantity, ' ') AS BIGINT)) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(trim(revenue, ' ') AS BIGINT)) AS BIGINT) AS total_revenue
FROM channel_sales WHERE {_VALID.format(c="quantity")} AND {_VALID.format(c="revenue")}
GROUP BY product_id
"""
