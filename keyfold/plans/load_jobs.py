"""Load raw text tables into typed ones, and set rows aside that do not parse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.validate import parsed, rejected
from keyfold.sources.versions import version_path, versions

# The fields of each table that must hold a number.
NUMBERS = {
    "country_temps": (("year", "integer"), ("temp", "integer")),
    "month_temps": (("temp", "double"),),
    "movie_ratings": (("rating", "integer"),),
    "channel_sales": (("quantity", "integer"), ("revenue", "integer")),
    "stock_feed": (("value", "double"),),
    "purchases": (("amount", "integer"),),
}
_DONE = "balance/_SUCCESS"


def load_raw_tables(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write typed tables and rejected rows to a new version under ``folder``, and return its balance: per
    table all rows, those loaded and those rejected.

    The version takes the place of earlier ones once its balance is written, which comes last. A row is
    rejected whole, with the reason, if one of its numbers does not parse."""
    spark = next(iter(tables.values())).sparkSession
    path = version_path(folder, max(versions(spark, folder, marker=None), default=0) + 1)
    balance = []
    for name, numbers in NUMBERS.items():
        table = tables[name]
        bad = rejected(table, numbers).select("reason", F.to_json(F.struct(*table.columns)).alias("record"))
        counts = [table.count()]
        for rows, target in ((parsed(table, numbers), f"{path}/{name}"), (bad, f"{path}/rejected/table_name={name}")):
            rows.write.parquet(target)
            counts.append(spark.read.schema(rows.schema).parquet(target).count())
        if counts[0] != counts[1] + counts[2]:
            raise RuntimeError(f"{name}: {counts[0]} rows, but {counts[1]} loaded and {counts[2]} rejected")
        balance.append((name, *counts))
    schema = "table_name string, n_rows long, n_loaded long, n_rejected long"
    spark.createDataFrame(balance, schema).coalesce(1).write.parquet(f"{path}/balance")
    return spark.read.schema(schema).parquet(f"{path}/balance")


def loaded_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A typed table of the latest whole load; ``rejected`` names the rows set aside."""
    return spark.read.parquet(f"{version_path(folder, versions(spark, folder, _DONE)[-1])}/{name}")


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE ok) AS n_loaded, count(*) FILTER (WHERE NOT ok) AS n_rejected FROM (SELECT "
    + " AND ".join(
        f"coalesce(regexp_full_match(trim({c}, ' '), '-?[0-9]+') AND TRY_CAST(trim({c}, ' ') AS BIGINT) IS NOT NULL, false)"
        if kind == "integer"
        else rf"coalesce(regexp_full_match(trim({c}, ' '), '-?[0-9]+(\.[0-9]+)?'), false)"
        for c, kind in numbers
    )
    + f" AS ok FROM {name})"
    for name, numbers in NUMBERS.items()
)
