"""Table tokenizer: one row per token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.text import space_pieces, whitespace_tokens, word_tokens

_MODES = {"words": word_tokens, "whitespace": whitespace_tokens, "space": space_pieces}


def tokenize(df: DataFrame, column: str = "line", mode: str = "words", name: str = "word", keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode ``column`` into tokens.

    ``mode`` is ``"words"`` (runs of non space/tab/LF/CR/FF), ``"whitespace"`` (also splits on
    vertical tab) or ``"space"`` (every single space; empty pieces can occur).
    """
    try:
        split = _MODES[mode]
    except KeyError:
        raise ValueError(f"unknown tokenize mode: {mode!r}") from None
    return df.select(*keep, F.explode(split(column)).alias(name))
