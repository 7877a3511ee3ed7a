"""Tokenizers and string measures.

Three tokenizers, matching three different notions of a word:

* ``word_tokens`` — maximal runs of characters other than space, tab, LF, CR and form feed.
  Vertical tab (U+000B) belongs to words. Never yields an empty token.
* ``whitespace_tokens`` — like ``word_tokens`` but vertical tab also separates.
* ``space_pieces`` — split at every single space (U+0020) only. Empty pieces before the first
  and between spaces are kept, trailing empty pieces are dropped, an empty line gives one empty
  piece and a line of spaces gives none.

All return ``array<string>`` Columns built from JVM regex functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns: the characters that make up a token.
WORD_TOKENS = r"[^ \t\n\r\f]+"
WHITESPACE_TOKENS = r"[^ \t\n\x0B\f\r]+"
SPACE_PIECES = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(c: Column | str) -> Column:
    """Runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_TOKENS), 0)


def whitespace_tokens(c: Column | str) -> Column:
    """Runs of characters other than space, tab, LF, vertical tab, form feed and CR."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKENS), 0)


def space_pieces(c: Column | str) -> Column:
    """Pieces between single spaces; trailing empty pieces dropped, an empty line gives one."""
    line = _col(c)
    body = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, SPACE_PIECES, -1))
    )


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count two."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("bigint")
