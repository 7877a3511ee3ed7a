"""Jobs whose result is an estimate or a fixed point, against exact computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.plans import tables
from keyfold.sources.tables import table_path

DATASETS = ["sf001", "odd_root"]


def _t(spark, root, name):
    return spark.read.parquet(table_path(root, name))


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_ips_within_five_percent(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {r.day: (r.n_requests, r.n_ips) for r in tables.approx_distinct_ips_per_day(spark, root).collect()}
    exact = {r.day: (r.n_requests, r.n_ips) for r in tables.distinct_ips_per_day(spark, root).collect()}
    assert got.keys() == exact.keys()
    for day, (n, ips) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - ips) <= 0.05 * ips


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_words_within_five_percent(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {r.feed: (r.n_tokens, r.n_words) for r in tables.approx_distinct_words_per_feed(spark, root).collect()}
    per_feed = tables.word_count_per_feed(spark, root).groupBy("feed").agg(F.sum("n").alias("t"), F.count("*").alias("w"))
    for r in per_feed.collect():
        assert got[r.feed][0] == r.t
        assert abs(got[r.feed][1] - r.w) <= 0.05 * r.w


def _rank_ok(values, q, p, slack=0.01):
    v = np.sort(np.asarray(values))
    n = len(v)
    below, at_or_below = np.sum(v < q), np.sum(v <= q)
    return below <= (p + slack) * n and at_or_below >= (p - slack) * n and q in set(v.tolist())


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_median_temperature_rank_bounds(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    temps = _t(spark, root, "country_temps").select("country", F.trim("temp").alias("t")).where(F.col("t").rlike(r"^-?[0-9]+$"))
    values = {}
    for r in temps.collect():
        values.setdefault(r.country, []).append(int(r.t))
    out = tables.approx_median_temperature_by_country(spark, root).collect()
    assert {r.country for r in out} == set(values)
    for r in out:
        assert r.n_readings == len(values[r.country])
        assert _rank_ok(values[r.country], r.median_temp, 0.5)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_revenue_quartiles_rank_bounds(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    sales = _t(spark, root, "channel_sales").select("channel", F.trim("revenue").alias("v")).where(F.col("v").rlike(r"^-?[0-9]+$"))
    values = {}
    for r in sales.collect():
        values.setdefault(r.channel, []).append(int(r.v))
    for r in tables.approx_revenue_quartiles_per_channel(spark, root).collect():
        assert r.n_rows == len(values[r.channel])
        assert r.q1 <= r.q2 <= r.q3
        for q, p in ((r.q1, 0.25), (r.q2, 0.5), (r.q3, 0.75)):
            assert _rank_ok(values[r.channel], q, p)


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters_bounds(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    counts = {r.ip: r.n for r in tables.requests_per_ip(spark, root).collect()}
    total = sum(counts.values())
    got = {r.ip: r.n for r in tables.heavy_hitter_ips(spark, root).collect()}
    for ip, n in counts.items():
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.009 * total:
            assert ip not in got
    for ip, n in got.items():
        assert abs(n - counts[ip]) <= 0.001 * total


def test_page_rank_is_the_stationary_solution(spark, odd_root):
    pr = {r.page: r.score for r in tables.page_rank_of_pages(spark, odd_root).collect()}
    transitions = tables.page_transitions(spark, odd_root).collect()
    pages = sorted(r.page for r in _t(spark, odd_root, "page_visits").where("user_id IS NOT NULL").select("page").distinct().collect())
    assert sorted(pr) == pages
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    m = np.zeros((n, n))
    for r in transitions:
        m[idx[r.to_page], idx[r.from_page]] += r.n
    w = m.sum(axis=0)
    p = np.where(w > 0, m / np.where(w > 0, w, 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    mine = np.array([pr[q] for q in pages])
    assert abs(mine.sum() - 1.0) < 1e-9
    assert np.max(np.abs(mine - exact) / exact) < 1e-8
