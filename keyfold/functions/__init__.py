"""Column-level building blocks shared by the jobs."""

from keyfold.functions.parse import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_reason,
    integer_reason,
    parse_decimal,
    parse_double,
    parse_integer,
)
from keyfold.functions.text import (
    SPACE_PIECES,
    WHITESPACE_TOKENS,
    WORD_TOKENS,
    space_pieces,
    utf16_length,
    whitespace_tokens,
    word_tokens,
)
from keyfold.functions.timeutil import utc_date, utc_hour_start, utc_micros

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "SPACE_PIECES",
    "WHITESPACE_TOKENS",
    "WORD_TOKENS",
    "decimal_reason",
    "integer_reason",
    "parse_decimal",
    "parse_double",
    "parse_integer",
    "space_pieces",
    "utc_date",
    "utc_hour_start",
    "utc_micros",
    "utf16_length",
    "whitespace_tokens",
    "word_tokens",
]
