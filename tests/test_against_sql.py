"""Each table-bound job against a SQL statement of its result, run by DuckDB.

Run on the scale-0.01 tables and on the odd tables (NULLs, copies, repeated keys).
"""

from __future__ import annotations

import pytest

from keyfold.plans import (
    quality_jobs,
    tables,
)
from keyfold.sources.tables import TABLE_NAMES

from compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("dataset", ["sf001", "odd_root"])
def test_quarantined_rows_match_sql(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got_df = tables.quarantined_rows(spark, root)
    _, got = spark_rows(got_df.select("table_name", "column_name", "reason"))
    _, want = duckdb_rows(root, quality_jobs.quarantined_rows_sql(), TABLE_NAMES)
    assert_same_rows(got, want, f"quarantined rows on {dataset}")
    assert got_df.where("record IS NULL").count() == 0
