"""Purchase analytics over ``order_id, user_id, product_id, amount, purchased_at``, one row per order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.timeutil import MICROS_PER_DAY, utc_micros
from keyfold.operators.aggregate import collect_by, count_by
from keyfold.operators.sequence import latest_event


def repeat_purchase_rate(purchases: DataFrame, days: int = 30) -> DataFrame:
    """Per product: its buyers, those with two purchases at different times at most ``days`` apart,
    and their share. Rows without a user have no buyer."""
    times = purchases.where("user_id IS NOT NULL").select("product_id", "user_id", utc_micros("purchased_at").alias("_at"))
    earlier = Window.partitionBy("product_id", "user_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    soon = F.coalesce(F.col("_at") - F.max("_at").over(earlier) <= days * MICROS_PER_DAY, F.lit(False))
    buyers = times.withColumn("_again", soon).groupBy("product_id", "user_id").agg(F.max("_again").alias("_again"))
    out = buyers.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_buyers"), F.count(F.when(F.col("_again"), 1)).alias("n_repeat_buyers")
    )
    return out.withColumn("repeat_rate", F.col("n_repeat_buyers") / F.col("n_buyers"))


def products_bought_together(purchases: DataFrame) -> DataFrame:
    """Pairs of products that share an order, in how many orders, and how much more often than by chance.

    An order gives a row for each pair of its products, so the work grows with the size of orders and
    not with how popular a product is; pairs are counted before they are shuffled."""
    baskets = purchases.select("order_id", "product_id").distinct()
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
    pairs = count_by(pairs, ["product_a", "product_b"]).withColumnRenamed("n", "n_orders")
    alone = count_by(baskets, "product_id")
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"_{side}")), f"product_{side}")
    orders = purchases.select(F.count_distinct("order_id")).scalar()
    lift = F.col("n_orders") * orders / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.select("product_a", "product_b", "n_orders", lift.alias("lift"))


def order_baskets(purchases: DataFrame) -> DataFrame:
    """The different products of each order, by id."""
    return collect_by(purchases.select("order_id", "product_id").distinct(), "order_id", "product_id", name="products")


def last_page_before_order(purchases: DataFrame, visits: DataFrame) -> DataFrame:
    """For each order, the page its buyer visited last before or at the time of buying, and when."""
    orders = purchases.select("order_id", "user_id", "purchased_at").distinct()
    found = latest_event(orders, visits, "user_id", "purchased_at", "ts", "page")
    return found.select("order_id", "user_id", "purchased_at", "page", F.col("ts").alias("visited_at"))


def time_to_second_purchase(purchases: DataFrame) -> DataFrame:
    """Per product and number of days: how many buyers bought it again after exactly that many whole days, how many
    had waited at least as long, and the share that buys again within that time.

    Buyers who have not bought again yet count for as long as they have been watched (a Kaplan-Meier estimate), so recent
    buyers do not make products look worse."""
    times = purchases.where("user_id IS NOT NULL").select("product_id", "user_id", utc_micros("purchased_at").alias("_at")).distinct()
    order = Window.partitionBy("product_id", "user_id").orderBy("_at")
    buyers = times.withColumn("_n", F.row_number().over(order)).where("_n <= 2").groupBy("product_id", "user_id").agg(
        F.min("_at").alias("_first"), F.max(F.when(F.col("_n") == 2, F.col("_at"))).alias("_again")
    )
    end = purchases.select(F.max(utc_micros("purchased_at"))).scalar()
    days = F.floor((F.coalesce("_again", end) - F.col("_first")) / MICROS_PER_DAY).cast("int")
    waits = buyers.groupBy("product_id", days.alias("days")).agg(F.count("_again").alias("n_ended"), F.count(F.lit(1)).alias("_all"))
    # One row for each day at most is left of a product.
    by_days = Window.partitionBy("product_id").orderBy("days")
    waits = waits.withColumn("n_waiting", F.sum("_all").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    still = F.product(1 - F.col("n_ended") / F.col("n_waiting")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return waits.withColumn("share_again", 1 - still).where("n_ended > 0").select(
        "product_id", "days", "n_ended", "n_waiting", "share_again"
    )


TIME_TO_SECOND_PURCHASE_SQL = """
WITH t AS (SELECT DISTINCT product_id, user_id, epoch_us(purchased_at) AS bought FROM dated_purchases WHERE user_id IS NOT NULL),
g AS (SELECT *, lead(bought) OVER w AS again, row_number() OVER w AS n FROM t WINDOW w AS (PARTITION BY product_id, user_id ORDER BY bought)),
b AS (SELECT product_id, again IS NOT NULL AS ended,
             (coalesce(again, (SELECT max(epoch_us(purchased_at)) FROM dated_purchases)) - bought) // 86400000000 AS days FROM g WHERE n = 1),
d AS (SELECT product_id, days, count(*) FILTER (WHERE ended) AS n_ended,
             (SELECT count(*) FROM b x WHERE x.product_id = b.product_id AND x.days >= b.days) AS n_waiting FROM b GROUP BY ALL)
SELECT product_id, CAST(days AS INTEGER) AS days, n_ended, n_waiting,
       1 - (SELECT product(1 - x.n_ended / x.n_waiting) FROM d x WHERE x.product_id = d.product_id AND x.days <= d.days) AS share_again
FROM d WHERE n_ended > 0
"""
REPEAT_PURCHASE_RATE_SQL = """
WITH t AS (SELECT DISTINCT product_id, user_id, purchased_at FROM dated_purchases WHERE user_id IS NOT NULL),
g AS (SELECT product_id, user_id, purchased_at - lag(purchased_at) OVER (PARTITION BY product_id, user_id ORDER BY purchased_at)
        <= INTERVAL 720 HOURS AS again FROM t),
b AS (SELECT product_id, user_id, coalesce(bool_or(again), false) AS again FROM g GROUP BY ALL)
SELECT product_id, count(*) AS n_buyers, count(*) FILTER (WHERE again) AS n_repeat_buyers,
       count(*) FILTER (WHERE again) / count(*) AS repeat_rate FROM b GROUP BY product_id
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM dated_purchases),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(p.n)::DOUBLE * any_value(q.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN p ON p.product_id = x.product_id JOIN p q ON q.product_id = y.product_id GROUP BY 1, 2
"""
ORDER_BASKETS_SQL = "SELECT order_id, list(DISTINCT product_id ORDER BY product_id) AS products FROM dated_purchases GROUP BY order_id"
LAST_PAGE_BEFORE_ORDER_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, purchased_at FROM dated_purchases)
SELECT order_id, o.user_id, purchased_at, max(struct_pack(ts := ts, page := page)).page AS page, max(ts) AS visited_at
FROM o LEFT JOIN page_visits v ON v.user_id = o.user_id AND v.ts <= o.purchased_at GROUP BY 1, 2, 3
"""
