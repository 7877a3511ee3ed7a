"""Tables stored as one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables the jobs read, as delivered.
TABLE_NAMES = (
    "text_lines",
    "country_temps",
    "month_temps",
    "movies",
    "movie_ratings",
    "channel_sales",
    "stock_feed",
    "access_logs",
    "user_profiles",
    "page_visits",
    "purchases",
    "user_posts",
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``. Filters and projections applied later are pushed
    into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))
