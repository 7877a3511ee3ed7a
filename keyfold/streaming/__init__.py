"""Structured Streaming versions of the counting, dedup, enrichment and upsert jobs."""

from keyfold.streaming.jobs import (
    read_stream,
    run_until_caught_up,
    start_log_dedup,
    start_requests_per_ip,
    start_sales_totals,
    start_user_activity,
    start_visit_enrichment,
    start_windowed_requests,
    start_word_count,
)
from keyfold.streaming.keyed_table import KeyedTable

__all__ = [
    "KeyedTable",
    "read_stream",
    "run_until_caught_up",
    "start_log_dedup",
    "start_requests_per_ip",
    "start_sales_totals",
    "start_user_activity",
    "start_visit_enrichment",
    "start_windowed_requests",
    "start_word_count",
]
