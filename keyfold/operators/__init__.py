"""Reusable DataFrame operators the jobs are built from."""

from keyfold.operators.aggregate import (
    arg_min_by,
    collect_by,
    count_by,
    count_where,
    mean_by,
    one_per_key,
    ordered_items,
    sum_by,
)
from keyfold.operators.join import attach_list, key_presence
from keyfold.operators.ranking import rank_within, top_k
from keyfold.operators.sequence import consecutive_pairs, gap_sessions, positions_within_key, prior_running_max
from keyfold.operators.setops import union_all
from keyfold.operators.sketch import approx_distinct, approx_median, approx_quantiles
from keyfold.operators.tokenize import tokenize
from keyfold.operators.validate import parsed, reason_column, rejected, tag_reasons

__all__ = [
    "approx_distinct",
    "approx_median",
    "approx_quantiles",
    "arg_min_by",
    "attach_list",
    "collect_by",
    "consecutive_pairs",
    "count_by",
    "count_where",
    "gap_sessions",
    "key_presence",
    "mean_by",
    "one_per_key",
    "ordered_items",
    "parsed",
    "positions_within_key",
    "prior_running_max",
    "rank_within",
    "reason_column",
    "rejected",
    "sum_by",
    "tag_reasons",
    "tokenize",
    "top_k",
    "union_all",
]
