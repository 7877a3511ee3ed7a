"""Stock feed statistics: mean, moving average, daily change and volume-weighted price.

The feed holds ``symbol, trade_date, value, feed`` as text, where ``feed`` is ``price`` (value is
a price) or ``volume`` (value is a share count). Per-day jobs reduce the feed to one row per
symbol and trading day first, so their windows are bounded by the calendar, not by the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.parse import parse_double, parse_integer
from keyfold.operators.aggregate import mean_by
from keyfold.operators.validate import rejected

PRICE = (("value", "double"),)
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _tagged(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    p = prices.select("symbol", "trade_date", "value", F.lit("price").alias("feed"))
    v = volumes.select("symbol", "trade_date", "value", F.lit("volume").alias("feed"))
    return p.unionByName(v)


def average_stock_price_of_feed(feed: DataFrame) -> DataFrame:
    """Unweighted mean of valid prices per symbol; symbols with only volume rows get NULL.
    Invalid price rows count nowhere; volume rows contribute only their symbol."""
    price = F.when(F.col("feed") == "price", parse_double("value"))
    rows = feed.select("symbol", F.col("feed"), price.alias("price"))
    rows = rows.where((F.col("feed") == "volume") | F.col("price").isNotNull())
    return mean_by(rows, "symbol", "price", "avg_price")


def average_stock_price(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Unweighted mean of valid prices per symbol; symbols with only volume rows appear with no price."""
    return average_stock_price_of_feed(_tagged(prices, volumes))


def price_rejects(feed: DataFrame) -> DataFrame:
    """Price rows whose value does not parse, with the reason."""
    return rejected(feed.where(F.col("feed") == "price"), PRICE)


def _level_changes(prices: np.ndarray, least_days: int) -> list[int]:
    """Where the level of a stretch of prices changes: it is split where the spread (the sum of squared distances from
    the mean) of both parts is the least, if that halves the spread, and the parts are treated likewise."""
    splits, open_stretches = [], [(0, len(prices))]
    while open_stretches:
        start, end = open_stretches.pop()
        own, n = prices[start:end] - prices[start], end - start
        if n < 2 * least_days or not own.any():
            continue
        own = own - own.mean()
        sums, squares, sizes = own.cumsum(), (own**2).cumsum(), np.arange(1, n + 1)
        places = np.arange(least_days, n - least_days + 1)  # how many days the earlier part has
        first = squares[places - 1] - sums[places - 1] ** 2 / sizes[places - 1]
        second = squares[-1] - squares[places - 1] - (sums[-1] - sums[places - 1]) ** 2 / (n - places)
        best = int(np.argmin(np.round((first + second) / squares[-1], 12)))
        if first[best] + second[best] <= squares[-1] / 2:
            at = start + int(places[best])
            splits.append(at)
            open_stretches += [(start, at), (at, end)]
    return sorted(splits)


def price_level_changes(feed: DataFrame, least_days: int = 5) -> DataFrame:
    """Days on which the price level of a symbol changed, with the mean price of the level before and of the new one.

    A symbol has one price a day by then, so what a task gets at once is bounded by the calendar."""

    def changes(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("trade_date")
        prices = days["day_price"].to_numpy()
        splits = _level_changes(prices, least_days)
        means = [part.mean() for part in np.split(prices, splits)]
        return pd.DataFrame({
            "symbol": days["symbol"].iloc[0], "change_date": days["trade_date"].iloc[splits].to_numpy(),
            "mean_before": means[:-1], "mean_after": means[1:],
        })

    schema = "symbol string, change_date date, mean_before double, mean_after double"
    return daily_prices(feed).groupBy("symbol").applyInPandas(changes, schema)


def daily_prices(feed: DataFrame) -> DataFrame:
    """Mean valid price per symbol and valid ISO trade date."""
    date = F.when(F.col("trade_date").rlike(ISO_DATE), F.col("trade_date").try_cast("date"))
    rows = feed.where(F.col("feed") == "price").select(
        "symbol", date.alias("trade_date"), parse_double("value").alias("price")
    )
    rows = rows.where(F.col("trade_date").isNotNull() & F.col("price").isNotNull())
    return rows.groupBy("symbol", "trade_date").agg(F.avg("price").alias("day_price"))


def moving_average_stock_price(feed: DataFrame, days: int = 5) -> DataFrame:
    """Daily mean price per symbol and its average over the last five trading days present."""
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(days - 1), Window.currentRow)
    return daily_prices(feed).withColumn(f"avg_{days}", F.avg("day_price").over(w))


def daily_price_change(feed: DataFrame) -> DataFrame:
    """Change and relative change of each symbol's daily price from its previous trading day."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    d = daily_prices(feed)
    d = d.withColumn("prev_date", F.lag("trade_date").over(w)).withColumn("_prev", F.lag("day_price").over(w))
    change = F.col("day_price") - F.col("_prev")
    pct = F.when(F.col("_prev") != 0, change / F.col("_prev"))
    return d.select("symbol", "trade_date", "day_price", "prev_date", change.alias("change"), pct.alias("pct_change"))


def volume_weighted_average_price(feed: DataFrame) -> DataFrame:
    """Per symbol, over trading days (as written) that have a valid price and a valid volume."""
    rows = feed.select("symbol", "trade_date", "value", "feed").distinct()
    price = F.when(F.col("feed") == "price", parse_double("value"))
    volume = F.when(F.col("feed") == "volume", parse_integer("value"))
    days = rows.groupBy("symbol", "trade_date").agg(
        F.avg(price).alias("day_price"), F.sum(volume).alias("day_volume")
    )
    days = days.where(F.col("day_price").isNotNull() & F.col("day_volume").isNotNull())
    out = days.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("day_volume").alias("total_volume"),
        F.sum(F.col("day_price") * F.col("day_volume")).alias("_pv"),
    )
    vwap = F.when(F.col("total_volume") != 0, F.col("_pv") / F.col("total_volume"))
    return out.select("symbol", "n_days", "total_volume", vwap.alias("vwap"))


_PRICE_OK = r"regexp_full_match(trim(value, ' '), '-?[0-9]+(\.[0-9]+)?')"
_DAILY = f"""(SELECT symbol, CAST(trade_date AS DATE) AS trade_date, avg(CAST(trim(value, ' ') AS DOUBLE)) AS day_price
  FROM stock_feed WHERE feed = 'price' AND {_PRICE_OK}
    AND regexp_full_match(trade_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(trade_date AS DATE) IS NOT NULL
  GROUP BY 1, 2)"""

AVERAGE_STOCK_PRICE_SQL = f"""
SELECT symbol, avg(CASE WHEN feed = 'price' THEN CAST(trim(value, ' ') AS DOUBLE) END) AS avg_price
FROM stock_feed WHERE feed = 'volume' OR (feed = 'price' AND {_PRICE_OK})
GROUP BY symbol
"""
MOVING_AVERAGE_STOCK_PRICE_SQL = f"""
SELECT symbol, trade_date, day_price,
       avg(day_price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_5
FROM {_DAILY}
"""
DAILY_PRICE_CHANGE_SQL = f"""
SELECT symbol, trade_date, day_price, prev_date, day_price - prev_price AS change,
       CASE WHEN prev_price <> 0 THEN (day_price - prev_price) / prev_price END AS pct_change
FROM (SELECT *, lag(trade_date) OVER w AS prev_date, lag(day_price) OVER w AS prev_price
      FROM {_DAILY} WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
"""
VOLUME_WEIGHTED_AVERAGE_PRICE_SQL = f"""
WITH r AS (SELECT DISTINCT symbol, trade_date, value, feed FROM stock_feed),
d AS (
  SELECT symbol, trade_date,
         avg(CASE WHEN feed = 'price' AND {_PRICE_OK} THEN CAST(trim(value, ' ') AS DOUBLE) END) AS day_price,
         sum(CASE WHEN feed = 'volume' AND regexp_full_match(trim(value, ' '), '-?[0-9]+')
                  THEN CAST(trim(value, ' ') AS BIGINT) END) AS day_volume
  FROM r GROUP BY 1, 2
)
SELECT symbol, count(*) AS n_days, CAST(sum(day_volume) AS BIGINT) AS total_volume,
       CASE WHEN sum(day_volume) <> 0 THEN sum(day_price * day_volume) / sum(day_volume) END AS vwap
FROM d WHERE day_price IS NOT NULL AND day_volume IS NOT NULL GROUP BY symbol
"""
