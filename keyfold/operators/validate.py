"""Validation with quarantine.

A job declares which text fields must parse and how (``"integer"`` or ``"decimal"``).
``tag_reasons`` adds one ``reason`` column, NULL for good rows, so a single scan can feed both
the result and the quarantine output. Good rows get the parsed values in place of the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.parse import (
    decimal_reason,
    integer_reason,
    parse_decimal,
    parse_double,
    parse_integer,
)

Check = tuple[str, str]

_PARSERS = {"integer": parse_integer, "decimal": parse_decimal, "double": parse_double}
_REASONS = {"integer": integer_reason, "decimal": decimal_reason, "double": partial(decimal_reason, any_size=True)}


def reason_column(checks: Sequence[Check]) -> Column:
    """The first failing check's reason (in order), NULL when all pass."""
    reasons = [_REASONS[kind](F.col(col), col) for col, kind in checks]
    return F.coalesce(*reasons) if len(reasons) > 1 else reasons[0]


def tag_reasons(df: DataFrame, checks: Sequence[Check], name: str = "reason") -> DataFrame:
    """Add the rejection reason column (NULL for good rows)."""
    return df.withColumn(name, reason_column(checks))


def parsed(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Rows whose checked fields all parse, with those fields replaced by their values."""
    cond = F.lit(True)
    out = df
    for col, kind in checks:
        value = _PARSERS[kind](F.col(col))
        out = out.withColumn(col, value)
    for col, _ in checks:
        cond = cond & F.col(col).isNotNull()
    return out.where(cond)


def rejected(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Rows failing any check, unchanged, with a ``reason`` column."""
    return tag_reasons(df, checks).where(F.col("reason").isNotNull())
