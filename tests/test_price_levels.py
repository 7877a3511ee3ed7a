"""Price level changes against a direct search over all places, on the table and on planted changes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from keyfold.plans import stock_jobs


def spread(prices) -> float:
    return sum((p - sum(prices) / len(prices)) ** 2 for p in prices)


def direct(prices, start=0) -> list[int]:
    if len(prices) < 10 or len(set(prices)) == 1:
        return []
    both, at = min((round(spread(prices[:k]) + spread(prices[k:]), 9), k) for k in range(5, len(prices) - 4))
    if both > spread(prices) / 2:
        return []
    return [*direct(prices[:at], start), start + at, *direct(prices[at:], start + at)]


@pytest.mark.parametrize("dataset", ["sf001", "odd_root"])
def test_changes_of_the_feed(spark, request, dataset):
    feed = spark.read.parquet(f"{request.getfixturevalue(dataset)}/stock_feed.parquet")
    days = {}
    for r in sorted(stock_jobs.daily_prices(feed).collect()):
        days.setdefault(r.symbol, []).append((r.trade_date, r.day_price))
    expected = set()
    for symbol, own in days.items():
        prices = [p for _, p in own]
        cuts = [0, *direct(prices), len(prices)]
        means = [np.mean(prices[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        expected |= {(symbol, own[c][0], round(a, 6), round(b, 6)) for c, a, b in zip(cuts[1:-1], means[:-1], means[1:])}
    got = stock_jobs.price_level_changes(feed).collect()
    assert {(r.symbol, r.change_date, round(r.mean_before, 6), round(r.mean_after, 6)) for r in got} == expected and expected


def test_planted_changes_are_found(spark):
    levels = [10.0] * 8 + [20.0] * 7 + [5.0] * 9
    rows = [("S", str(dt.date(2026, 1, 1) + dt.timedelta(i)), f"{p + i % 2 / 10:.2f}", "price") for i, p in enumerate(levels)]
    rows += [("FLAT", r[1], "0.10", "price") for r in rows] + [("FEW", r[1], r[2], "price") for r in rows[4:12]]
    found = stock_jobs.price_level_changes(spark.createDataFrame(rows, "symbol string, trade_date string, value string, feed string"))
    assert [(r.symbol, r.change_date.day) for r in found.orderBy("change_date").collect()] == [("S", 9), ("S", 16)]
