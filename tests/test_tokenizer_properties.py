"""Tokenizers against plain-Python statements of their rules, on random lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyfold.functions.text import space_pieces, utf16_length, whitespace_tokens, word_tokens

ALPHABET = [" ", "\t", "\n", "\r", "\x0c", "\x0b", "a", "B", ",", "é", "中", "\U0001F600", "-"]


def words(s: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", s)


def whitespace(s: str) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\f\r]+", s)


def single_spaces(s: str) -> list[str]:
    """Split at every space; trailing empty pieces dropped; an empty line is one empty piece."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def utf16_units(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60))
def test_tokenizers_follow_their_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    out = df.select(
        "i", word_tokens("line").alias("w"), whitespace_tokens("line").alias("s"),
        space_pieces("line").alias("p"), utf16_length("line").alias("n"),
    ).orderBy("i").collect()
    for s, r in zip(lines, out):
        assert r.w == words(s)
        assert r.s == whitespace(s)
        assert r.p == single_spaces(s)
        assert r.n == utf16_units(s)
