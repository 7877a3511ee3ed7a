"""Keep documents whose text looks like prose, by a table of thresholds.

Each rule bounds one measure of a text: its length, the ratio of symbols or stop words to words, the
share of repeated lines. ``judge`` compiles the table into one projection of Spark's own functions:
no Python runs on the executors and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    *("the", "of", "and", "to", "in", "that", "is", "was", "for", "with", "it", "be", "by", "are", "this"),
    *("le", "la", "les", "de", "des", "du", "et", "en", "un", "une", "est", "que", "pour", "dans", "sur"),
    *("el", "los", "las", "del", "y", "se", "su", "con", "por", "para", "no", "es", "al", "lo", "como"),
    *("der", "die", "das", "und", "zu", "den", "von", "mit", "ist", "ein", "eine", "dem", "nicht", "auf", "im"),
)


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` lies from ``least`` to ``most``; None leaves a side open. The rule says
    nothing about texts of fewer than ``from_words`` words."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# The base rules reject short and self-repeating texts whatever the other rules say.
BASE_RULES = (
    Rule("too few words", "n_words", least=50),
    Rule("repeats itself", "100 * n_repeat_words / n_words", most=50),
)
RULES = (
    Rule("mean word length", "word_chars / n_words", least=2, most=20),
    Rule("symbols per word", "n_symbols / n_words", most=0.3),
    Rule("exclamation marks per word", "n_exclamations / n_words", most=0.3),
    Rule("stop words", "n_stop_words / n_words", least=0.01),
    Rule("repeated lines", "n_dup_lines / n_lines", most=0.5),
)


# Ratios say little about a few words, and a short text may well be clean: these rules keep it, if it has
# any word at all.
LENIENT_RULES = (
    Rule("no words", "n_words", least=1),
    *(replace(rule, from_words=50) for rule in (*BASE_RULES[1:], *RULES)),
)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with these counts of each whole text, as long columns:

    ``n_words`` (runs of characters other than ASCII white space), ``word_chars`` (code points in
    them), ``n_symbols`` (any of ``#*$%&|<>``), ``n_exclamations``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (of those, the ones equal to an earlier line), ``n_repeat_words`` (words inside a
    three-word window that occurs twice or more) and ``n_stop_words``. NULL counts as an empty text,
    whose counts are 0. Columns of ``documents`` with these names are replaced.
    """
    text, row = F.col("_text"), F.struct(*documents.columns).alias("_row")
    staged = documents.select(row, F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    staged = staged.withColumns(
        {
            "_words": F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    words, lines = F.col("_words"), F.col("_lines")
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    staged = staged.withColumn("_windows", windows)
    # Sorted with their places, equal windows stand side by side. Most short texts repeat none.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    staged = staged.withColumn("_placed", F.when(repeats, placed))

    def like_neighbour(one: Column, i: Column) -> Column:
        before, after = F.get(F.col("_placed"), i - 1), F.get(F.col("_placed"), i + 1)
        return one["window"].eqNullSafe(before["window"]) | one["window"].eqNullSafe(after["window"])

    starts = F.transform(F.filter("_placed", like_neighbour), lambda one: one["at"])
    staged = staged.withColumn("_starts", F.coalesce(starts, F.array().cast("array<int>")))
    second, third = F.transform("_starts", lambda at: at + 1), F.transform("_starts", lambda at: at + 2)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(_without(text, WHITE_SPACE)),
        "n_symbols": F.char_length(text) - F.char_length(_without(text, SYMBOLS)),
        "n_exclamations": F.char_length(text) - F.char_length(_without(text, "!")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_union(F.array_union("_starts", second), third)),
        "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS))),
    }
    return staged.select(
        *[F.col("_row")[c].alias(c) for c in documents.columns if c not in counts],
        *[c.cast("long").alias(name) for name, c in counts.items()],
    )


def _breaks(rule: Rule) -> Column:
    """Whether a text breaks ``rule``; a ratio without a value (a text without words) does not."""
    value = F.expr(f"try_divide({', '.join(rule.measure.split(' / '))})" if " / " in rule.measure else rule.measure)
    low = value < rule.least if rule.least is not None else F.lit(False)
    high = value > rule.most if rule.most is not None else F.lit(False)
    return F.coalesce((low | high) & (F.col("n_words") >= rule.from_words), F.lit(False))


def judge(
    documents: DataFrame, text_column: str = "text", base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``documents`` with the counts of ``measure``, ``base_failed`` (a base rule is broken),
    ``broken_rules`` (names of all broken rules) and ``kept`` (none is). An empty text is not kept."""
    measured = measure(documents, text_column)
    judged = measured.drop("base_failed", "broken_rules", "kept").withColumns(
        {
            "base_failed": F.greatest(F.lit(False), F.lit(False), *map(_breaks, base)),
            "broken_rules": F.array_compact(F.array(*[F.when(_breaks(r), F.lit(r.name)) for r in (*base, *rules)])),
        }
    )
    return judged.withColumn("kept", F.size("broken_rules") == 0)


def keep_prose(documents: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = LENIENT_RULES) -> DataFrame:
    """The rows of ``documents`` that break no rule, with their own columns."""
    whole = documents.select(F.struct(*documents.columns).alias("document"), F.col(text_column).alias("text"))
    judged = judge(whole, base=(), rules=rules).select("document", "kept", F.monotonically_increasing_id().alias("row"))
    # The row number keeps the optimizer from moving the filter below the projections, where it would
    # write out every measure again for each use.
    return judged.where("kept AND row >= 0").select("document.*")
