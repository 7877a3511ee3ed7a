"""Data quality reports: fields that do not parse, and exact duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.parse import decimal_reason, integer_reason

# Numeric fields the jobs parse: (table, column, kind, row filter or None).
CHECKED_FIELDS: tuple[tuple[str, str, str, str | None], ...] = (
    ("country_temps", "year", "integer", None),
    ("country_temps", "temp", "integer", None),
    ("month_temps", "temp", "decimal", None),
    ("movie_ratings", "rating", "integer", None),
    ("channel_sales", "quantity", "integer", None),
    ("channel_sales", "revenue", "integer", None),
    ("stock_feed", "value", "decimal", "price"),
    ("purchases", "amount", "integer", None),
)


def _reason(column: str, kind: str):
    """A number of any length counts as one here, whatever type a job reads it into."""
    reason = integer_reason if kind == "integer" else decimal_reason
    return reason(column, column, any_size=True)


def _fields_by_table(fields: Sequence[tuple[str, str, str, str | None]]):
    by_table: dict[str, list[tuple[str, str, str | None]]] = {}
    for table, column, kind, feed in fields:
        by_table.setdefault(table, []).append((column, kind, feed))
    return by_table


def quarantine_report(tables: Mapping[str, DataFrame], fields=CHECKED_FIELDS) -> DataFrame:
    """Per checked field: rows checked and rows rejected. One global aggregate per table (a
    single scan with partial counts per task), stacked into one row per field."""
    parts = []
    for table, cols in _fields_by_table(fields).items():
        df = tables[table]
        aggs = []
        for column, kind, feed in cols:
            scope = F.col("feed") == feed if feed else F.lit(True)
            aggs.append(F.count(F.when(scope, 1)).alias(f"{column}__rows"))
            aggs.append(F.count(F.when(scope & _reason(column, kind).isNotNull(), 1)).alias(f"{column}__bad"))
        counts = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(column).alias("column_name"),
                        F.col(f"{column}__rows").alias("n_rows"),
                        F.col(f"{column}__bad").alias("n_rejected"),
                    )
                    for column, _, _ in cols
                ]
            )
        )
        parts.append(counts.select(rows.alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantined_rows(tables: Mapping[str, DataFrame], fields=CHECKED_FIELDS) -> DataFrame:
    """Every rejected row with its table, field and reason; the row itself as JSON text."""
    parts = []
    for table, cols in _fields_by_table(fields).items():
        df = tables[table]
        record = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        for column, kind, feed in cols:
            scope = F.col("feed") == feed if feed else F.lit(True)
            reason = _reason(column, kind)
            parts.append(
                df.where(scope & reason.isNotNull()).select(
                    F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    reason.alias("reason"), record.alias("record"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL) and the extra copies.

    Each table is one aggregate: a row count and a count of distinct whole rows, taken as one
    struct so NULL fields compare equal. Spark plans the distinct count in two phases keyed by
    the row itself, so copies combine map-side and a large group of copies is one partial row
    per task.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*df.columns)).alias("n_distinct")
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "n_rows", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))


def quarantine_report_sql(fields=CHECKED_FIELDS) -> str:
    parts = []
    for table, column, kind, feed in fields:
        pat = "-?[0-9]+" if kind == "integer" else r"-?[0-9]+(\.[0-9]+)?"
        scope = f" WHERE feed = '{feed}'" if feed else ""
        ok = f"coalesce(regexp_full_match(trim({column}, ' '), '{pat}'), false)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE NOT {ok}) AS n_rejected FROM {table}{scope}"
        )
    return "\nUNION ALL\n".join(parts)


def quarantined_rows_sql(fields=CHECKED_FIELDS) -> str:
    """Table, field and reason of each rejected row; the row itself is compared by the job's own
    tests, since JSON rendering differs between engines."""
    parts = []
    for table, column, kind, feed in fields:
        pat = "-?[0-9]+" if kind == "integer" else r"-?[0-9]+(\.[0-9]+)?"
        word = "an integer" if kind == "integer" else "a decimal"
        scope = f"feed = '{feed}' AND " if feed else ""
        t = f"trim({column}, ' ')"
        reason = (
            f"CASE WHEN {column} IS NULL THEN '{column}: missing' "
            f"ELSE '{column}: not {word}' END"
        )
        bad = f"({column} IS NULL OR NOT regexp_full_match({t}, '{pat}'))"
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, {reason} AS reason FROM {table} WHERE {scope}{bad}")
    return "\nUNION ALL\n".join(parts)


def exact_duplicate_rows_sql(names: Sequence[str]) -> str:
    parts = [
        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS n_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS n_distinct"
        for n in names
    ]
    return "SELECT *, n_rows - n_distinct AS n_extra FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"
