"""Physical plan shapes: no Python in the hot path, pushdown and pruning at the scan, and the
number of shuffles each job is designed to use."""

from __future__ import annotations

import re

import pytest

from keyfold.plans import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return text.count("Exchange hashpartitioning") + text.count("Exchange rangepartitioning") + text.count("Exchange SinglePartition")


WITH_PYTHON_OR_STEPS = {
    "page_rank_of_pages", "post_sentiment_classifier", "movie_rating_recommender", "customer_segments",
    "sentiment_accuracy", "rating_model_error", "price_level_changes",
}
BATCH = [
    name for name, job in vars(tables).items()
    if getattr(job, "__module__", "") == tables.__name__ and not name.startswith("_") and name not in WITH_PYTHON_OR_STEPS
]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(tables, name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["movies_in_genre", "titles_containing", "lines_containing"])
def test_filters_need_no_shuffle(spark, sf0001, name):
    assert exchanges(plan(getattr(tables, name)(spark, sf0001))) == 0


def test_search_is_pushed_to_the_scan(spark, sf0001):
    text = tables.titles_containing(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(title,Gold)" in text
    assert "ReadSchema: struct<title:string>" in text


@pytest.mark.parametrize(
    "name",
    ["customer_purchase_history", "user_post_sentiments", "word_count", "requests_per_ip", "sales_totals",
     "dangling_movie_ratings", "users_without_activity", "average_stock_price", "min_temperature_by_country"],
)
def test_one_shuffle(spark, sf0001, name):
    """Outer co-groups, presence checks and keyed totals use a single exchange."""
    assert exchanges(plan(getattr(tables, name)(spark, sf0001))) == 1


def test_top_k_merges_only_k_rows(spark, sf0001):
    text = plan(tables.top_ips(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_rank_within_genre_limits_before_shuffle(spark, sf0001):
    text = plan(tables.rank_movies_within_genre(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def window_partitions(text: str) -> list[list[str]]:
    """Partition columns of each Window node (names without expression ids)."""
    specs = []
    for line in text.split("\n"):
        m = re.search(r"Window \[.*\], \[([^\]]*)\], \[[^\]]*\]\s*$", line)
        if m:
            specs.append([re.sub(r"#\d+L?$", "", c.strip()) for c in m.group(1).split(",") if c.strip()])
    return specs


@pytest.mark.parametrize(
    "name, key",
    [("page_transitions", "user_id"), ("visit_sessions", "user_id"), ("user_page_visit_positions", "user_id"),
     ("late_log_rows", "server")],
)
def test_row_windows_are_split_by_time_bucket(spark, sf0001, name, key):
    """Row-level windows of per-key ordered jobs partition by (key, hour bucket), so one key's
    rows spread over many tasks; only per-bucket summaries are windowed by the key alone."""
    specs = window_partitions(plan(getattr(tables, name)(spark, sf0001)))
    assert [key, "_b"] in specs
    assert all(spec in ([key, "_b"], [key]) for spec in specs)
