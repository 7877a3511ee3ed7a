"""Streaming jobs run over a folder of Parquet tables until caught up, returning the result.

Each call starts a fresh run in a new folder under the cluster's shared checkpoint folder, so
the result always covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.session import run_folder
from keyfold.sources.tables import read_table, table_path
from keyfold.streaming import jobs
from keyfold.streaming.keyed_table import KeyedTable


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts maintained over text lines arriving as a stream; the full table is written after each batch."""
    base = run_folder(spark, "streaming_word_count")
    jobs.run_until_caught_up(jobs.start_word_count(spark, table_path(root, "text_lines"), f"{base}/out", f"{base}/checkpoint"))
    return KeyedTable(spark, f"{base}/out", ["word"]).read("word string, n bigint")


def streaming_requests_per_ip(spark: SparkSession, root: str) -> DataFrame:
    """Requests per client IP kept up to date in a keyed table as log rows stream in."""
    base = run_folder(spark, "streaming_requests_per_ip")
    jobs.run_until_caught_up(jobs.start_requests_per_ip(spark, table_path(root, "access_logs"), f"{base}/out", f"{base}/checkpoint"))
    return KeyedTable(spark, f"{base}/out", ["ip"]).read("ip string, n bigint")


def streaming_windowed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests per server in ten-minute windows of request time with a six-hour allowance for late rows."""
    base = run_folder(spark, "streaming_windowed_requests")
    for q in jobs.start_windowed_requests(
        spark, table_path(root, "access_logs"), f"{base}/out", f"{base}/checkpoint", f"{base}/final"
    ):
        jobs.run_until_caught_up(q)
    return KeyedTable(spark, f"{base}/out", ["server", "window_start"]).read(
        "server string, window_start timestamp, window_end timestamp, n bigint"
    )


def streaming_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The log stream with resent copies dropped, each distinct row kept once."""
    base = run_folder(spark, "streaming_log_dedup")
    jobs.run_until_caught_up(jobs.start_log_dedup(spark, table_path(root, "access_logs"), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def streaming_visit_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each streamed page visit with the visitor's chosen profile name and city."""
    base = run_folder(spark, "streaming_visit_enrichment")
    q = jobs.start_visit_enrichment(
        spark, table_path(root, "page_visits"), read_table(spark, root, "user_profiles"),
        f"{base}/out", f"{base}/checkpoint", f"{base}/profiles",
    )
    jobs.run_until_caught_up(q)
    return spark.read.parquet(f"{base}/out")


def streaming_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-product totals upserted as sales lines stream in; unparseable lines go to quarantine."""
    base = run_folder(spark, "streaming_sales_totals")
    q_totals, q_bad = jobs.start_sales_totals(
        spark, table_path(root, "channel_sales"), f"{base}/out", f"{base}/checkpoint", f"{base}/quarantine"
    )
    jobs.run_until_caught_up(q_totals)
    jobs.run_until_caught_up(q_bad)
    return KeyedTable(spark, f"{base}/out", ["product_id"]).read(
        "product_id string, total_quantity bigint, total_revenue bigint"
    )


def streaming_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-user latest login date and activity count upserted as visits stream in."""
    base = run_folder(spark, "streaming_user_activity")
    jobs.run_until_caught_up(jobs.start_user_activity(spark, table_path(root, "page_visits"), f"{base}/out", f"{base}/checkpoint"))
    return KeyedTable(spark, f"{base}/out", ["user_id"]).read("user_id string, login_date date, n_activities bigint")


def streaming_visits_without_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Visits that no purchase of the same user followed within a day, each appended once its day is over."""
    base = run_folder(spark, "streaming_visits_without_purchase")
    jobs.run_until_caught_up(
        jobs.start_visits_without_purchase(spark, table_path(root, "page_visits"), f"{base}/out", f"{base}/checkpoint")
    )
    return jobs.visits_without_purchase(spark, f"{base}/out")


def streaming_spend_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and their total per city, kept right while purchases and changed profiles stream in."""
    base = run_folder(spark, "streaming_spend_per_city")
    paths = [table_path(root, name) for name in ("purchases", "user_profiles")]
    jobs.run_until_caught_up(jobs.start_spend_per_city(spark, *paths, f"{base}/out", f"{base}/checkpoint"))
    return jobs.spend_per_city(spark, f"{base}/out")
