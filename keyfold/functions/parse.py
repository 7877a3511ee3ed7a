"""Strict parsing of numbers that arrive as text.

Inputs carry numbers as strings, the way headerless comma-separated files deliver them. A field
parses only if, after removing leading and trailing ASCII spaces (U+0020, which is what Spark's
``trim`` removes), it is an optional ``-`` followed by ASCII digits, optionally with ``.`` and more
digits for decimals. Everything else (``7.5`` for an integer, ``NA``, ``12C``, a Unicode minus,
empty, NULL) is rejected, and the ``*_reason`` functions say why, for quarantine output.

All checks are plain JVM expressions (regex match plus ``try_cast``), so they stay inside
whole-stage code generation and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes after trimming ASCII spaces.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Exact decimal type used where a job needs exact decimal arithmetic (means rounded half away
# from zero). Eighteen fraction digits keep any realistic reading exact.
EXACT_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str) -> Column:
    """The field as a 64-bit integer, or NULL when it is not a plain integer (or overflows)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_decimal(c: Column | str, decimal_type: str = EXACT_DECIMAL) -> Column:
    """The field as an exact decimal, or NULL when it is not a plain decimal."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(decimal_type))


def parse_double(c: Column | str) -> Column:
    """The field as a double, or NULL when it is not a plain decimal."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_reason(c: Column | str, name: str, any_size: bool = False) -> Column:
    """Why the field is not an integer (of 64 bits, unless ``any_size``), or NULL when it is one."""
    raw = _col(c)
    t = F.trim(raw)
    return (
        F.when(raw.isNull(), F.lit(f"{name}: missing"))
        .when(~t.rlike(INTEGER_PATTERN), F.lit(f"{name}: not an integer"))
        .when(F.lit(not any_size) & t.try_cast("bigint").isNull(), F.lit(f"{name}: out of 64-bit range"))
    )


def decimal_reason(c: Column | str, name: str, decimal_type: str = EXACT_DECIMAL, any_size: bool = False) -> Column:
    """Why the field is not a plain decimal (that fits ``decimal_type``, unless ``any_size``), or NULL when it is one."""
    raw = _col(c)
    t = F.trim(raw)
    return (
        F.when(raw.isNull(), F.lit(f"{name}: missing"))
        .when(~t.rlike(DECIMAL_PATTERN), F.lit(f"{name}: not a decimal"))
        .when(F.lit(not any_size) & t.try_cast(decimal_type).isNull(), F.lit(f"{name}: out of range"))
    )
