"""Text sinks.

Results stay typed DataFrames; these functions render them as lines only when writing.
``MODE_REPLACE`` overwrites an earlier output, ``MODE_FAIL_IF_EXISTS`` refuses to touch one.
Ordered output uses a global sort (range partitioning), so each part file holds a key range and
the parts concatenate in key order; no single task ever holds the whole output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.render import text_or_empty

MODE_REPLACE = "overwrite"
MODE_FAIL_IF_EXISTS = "errorifexists"


def write_lines(
    df: DataFrame,
    path: str,
    column: str = "line",
    mode: str = MODE_REPLACE,
    order_by: Sequence[str | Column] | None = None,
) -> None:
    """Write one text line per row from string column ``column``, sorted by ``order_by``."""
    out = df.sort(*order_by) if order_by else df
    out.select(F.col(column).alias("value")).write.mode(mode).text(path)


def keyed_line(key: str, values: Sequence[str | Column], sep: str = "\t") -> Column:
    """``key<sep>value<sep>...`` with NULLs printed as empty text."""
    parts = [text_or_empty(key)] + [text_or_empty(v) for v in values]
    return F.concat_ws(sep, *parts)


def write_keyed_text(
    df: DataFrame,
    path: str,
    key: str,
    values: Sequence[str | Column],
    mode: str = MODE_REPLACE,
    ordered: bool = True,
    sep: str = "\t",
) -> None:
    """Write ``key<TAB>value<TAB>...`` lines, in byte order of the key when ``ordered``."""
    lines = df.select(F.col(key), keyed_line(key, values, sep).alias("line"))
    write_lines(lines, path, mode=mode, order_by=[key] if ordered else None)


def write_quarantine(rejected: DataFrame, path: str, table: str, mode: str = MODE_REPLACE) -> None:
    """Write rejected rows as Parquet with the source table name and the rejection reason."""
    rejected.withColumn("table_name", F.lit(table)).write.mode(mode).parquet(path)
