"""Properties: results do not depend on row order or partitioning, and counts add up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyfold.plans import tables
from keyfold.sources.tables import TABLE_NAMES, table_path

from compare import assert_same_rows, spark_rows

ORDER_FREE = [
    "word_count", "word_count_per_feed", "long_token_count", "multi_source_word_count", "top_words",
    "min_temperature_by_country", "yearly_min_temperature", "temperature_range_by_country",
    "monthly_average_temperature", "monthly_temperature_text_lines", "genre_year_count", "missing_genre_count",
    "all_genres_count", "reviews_per_user", "average_rating_by_movie", "movies_per_genre", "mean_rating_per_genre",
    "dangling_movie_ratings", "top_rated_movies", "rank_movies_within_genre", "sales_totals", "average_stock_price",
    "moving_average_stock_price", "daily_price_change", "volume_weighted_average_price", "requests_per_ip",
    "status_counts_per_server", "error_rate_per_path", "distinct_ips_per_day", "approx_distinct_ips_per_day",
    "top_ips", "heavy_hitter_ips", "hourly_requests", "late_log_rows", "visits_per_page", "action_counts_per_user",
    "first_and_last_visit_per_user", "login_days_per_user", "daily_active_users", "page_transitions",
    "visit_sessions", "user_activity", "one_profile_per_user", "profile_conflicts", "voter_count_by_gender",
    "customer_purchase_history", "purchase_history_text_lines", "user_page_visits", "user_post_sentiments",
    "users_without_activity", "spend_per_city", "sentiment_share_per_city", "product_buyers", "quarantine_report",
    "exact_duplicate_rows",
]


@pytest.fixture(scope="module")
def shuffled_root(spark, odd_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shuffled"))
    for name in TABLE_NAMES:
        df = spark.read.parquet(table_path(odd_root, name))
        df.orderBy(F.rand(17)).repartition(5).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", ORDER_FREE)
def test_same_result_on_shuffled_input(spark, odd_root, shuffled_root, name):
    fn = getattr(tables, name)
    _, a = spark_rows(fn(spark, odd_root))
    _, b = spark_rows(fn(spark, shuffled_root))
    assert_same_rows(b, a, name)


def _count(spark, root, name, where=None):
    df = spark.read.parquet(table_path(root, name))
    return (df.where(where) if where else df).count()


def test_counts_add_up(spark, odd_root):
    assert tables.requests_per_ip(spark, odd_root).agg(F.sum("n")).first()[0] == _count(spark, odd_root, "access_logs")
    assert tables.requests_per_path(spark, odd_root).agg(F.sum("n")).first()[0] == _count(spark, odd_root, "access_logs")
    assert tables.status_counts_per_server(spark, odd_root).agg(F.sum("n")).first()[0] == _count(spark, odd_root, "access_logs")
    assert tables.reviews_per_user(spark, odd_root).agg(F.sum("n")).first()[0] == _count(spark, odd_root, "movie_ratings")
    known = _count(spark, odd_root, "page_visits", "user_id IS NOT NULL")
    assert tables.action_counts_per_user(spark, odd_root).agg(F.sum("n")).first()[0] == known
    visits = tables.user_page_visits(spark, odd_root)
    assert visits.agg(F.sum(F.size("pages"))).first()[0] == known
    history = tables.customer_purchase_history(spark, odd_root)
    assert history.agg(F.sum(F.size("products"))).first()[0] == _count(spark, odd_root, "purchases")
    activity = tables.user_activity(spark, odd_root)
    non_login = _count(spark, odd_root, "page_visits", "user_id IS NOT NULL AND action <> 'login'")
    assert activity.agg(F.sum(F.size("activities"))).first()[0] == non_login
    deduped = spark.read.parquet(table_path(odd_root, "page_visits")).where("user_id IS NOT NULL").distinct().count()
    assert tables.visit_sessions(spark, odd_root).agg(F.sum("n_visits")).first()[0] == deduped


def test_outer_cogroup_keys_are_the_union(spark, odd_root):
    ids = lambda name: {r.user_id for r in spark.read.parquet(table_path(odd_root, name)).select("user_id").distinct().collect()}
    got = {r.user_id for r in tables.customer_purchase_history(spark, odd_root).select("user_id").collect()}
    assert got == ids("user_profiles") | ids("purchases")
    got = {r.user_id for r in tables.user_post_sentiments(spark, odd_root).select("user_id").collect()}
    assert got == ids("user_profiles") | ids("user_posts")


def test_multi_source_equals_per_feed_sum(spark, odd_root):
    lines = spark.read.parquet(table_path(odd_root, "text_lines"))
    from keyfold.plans import text_jobs

    per_feed = text_jobs.multi_source_word_count(lines.where("feed = 'a'")).unionByName(
        text_jobs.multi_source_word_count(lines.where("feed = 'b'"))
    ).groupBy("word").agg(F.sum("n").alias("n"))
    _, a = spark_rows(per_feed)
    _, b = spark_rows(tables.multi_source_word_count(spark, odd_root))
    assert_same_rows(b, a, "per-feed sum")


def test_visit_positions_spell_out_the_page_lists(spark, odd_root):
    lists = {r.user_id: list(r.pages) for r in tables.user_page_visits(spark, odd_root).collect() if r.pages}
    rows = sorted((r.user_id, r.position, r.page) for r in tables.user_page_visit_positions(spark, odd_root).collect())
    spelled = {}
    for user, position, page in rows:
        spelled.setdefault(user, []).append(page)
        assert position == len(spelled[user])
    assert spelled == lists
