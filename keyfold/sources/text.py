"""Text inputs: one record per line, optionally split into positional fields.

There is no CSV dialect: a line is split at every separator, with no quoting, header handling
or trimming, and extra fields are ignored. A missing field is NULL; the jobs decide whether a
row with missing or unparseable fields is quarantined or fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.parse import parse_decimal, parse_double, parse_integer


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Each line of the text file(s) as a row with one string column ``line``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def split_fields(lines: DataFrame, columns: Sequence[str], sep: str = ",", keep_line: bool = False) -> DataFrame:
    """Positional fields of ``line``: field i becomes ``columns[i]``, NULL when absent."""
    fields = F.split(F.col("line"), _literal_pattern(sep), -1)
    cols = [F.get(fields, i).alias(name) for i, name in enumerate(columns)]
    if keep_line:
        cols.append(F.col("line"))
    return lines.select(*cols)


def _typed(name: str, dtype: T.DataType) -> Column:
    """Field ``name`` converted to ``dtype``: integers and decimals parse strictly (ASCII spaces
    trimmed, no other text), other types use Spark's safe cast; NULL when it does not convert."""
    raw = F.col(name)
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return parse_integer(raw).try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(raw, dtype.simpleString())
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return parse_double(raw).try_cast(dtype)
    return raw.try_cast(dtype)


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | T.StructType,
    required: Sequence[str] = (),
    sep: str = ",",
    keep_line: bool = False,
    on_malformed: str = "keep",
) -> DataFrame:
    """Read separated text lines into columns by position.

    ``columns`` is a list of names (all strings) or a ``StructType`` whose fields are converted
    to their types. A row is malformed when a ``required`` field is missing or does not convert;
    ``on_malformed`` keeps it with NULLs (for a later quarantine step), ``"drop"`` removes it
    and ``"fail"`` raises.
    """
    schema = columns if isinstance(columns, T.StructType) else None
    names = [f.name for f in schema.fields] if schema else list(columns)
    df = split_fields(read_lines(spark, path), names, sep, keep_line)
    if schema:
        typed = [_typed(f.name, f.dataType).alias(f.name) for f in schema.fields]
        ok = F.lit(True)
        for name in required:
            ok = ok & _typed(name, schema[name].dataType).isNotNull()
        df = df.select(*typed, *(["line"] if keep_line else []), ok.alias("_ok"))
        present = F.col("_ok")
    else:
        present = F.lit(True)
        for name in required:
            present = present & F.col(name).isNotNull()
    if not required or on_malformed == "keep":
        return df.drop("_ok") if schema else df
    if on_malformed == "drop":
        out = df.where(present)
    elif on_malformed == "fail":
        msg = "malformed record: missing or unparseable one of " + ", ".join(required)
        out = df.where(F.when(present, F.lit(True)).otherwise(F.raise_error(F.lit(msg))))
    else:
        raise ValueError(f"unknown on_malformed: {on_malformed!r}")
    return out.drop("_ok") if schema else out


def read_sources(spark: SparkSession, sources: Sequence[tuple[str, Sequence[str]]], sep: str = ",") -> list[DataFrame]:
    """Several separated inputs, each with its own path and column layout."""
    return [read_delimited(spark, path, cols, sep=sep) for path, cols in sources]


def _literal_pattern(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
