"""Word and token counts, searches and top words over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.text import utf16_length
from keyfold.operators.aggregate import count_by, count_where
from keyfold.operators.ranking import top_k
from keyfold.operators.sketch import approx_distinct
from keyfold.operators.tokenize import tokenize
from keyfold.session import shared_folder

LONG_TOKEN_LABEL = "Total count for token ="


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences of each word (runs of non space/tab/LF/CR/FF), case and punctuation kept."""
    return count_by(tokenize(lines, column, "words"), "word")


def word_count_per_feed(lines: DataFrame, column: str = "line", feed: str = "feed") -> DataFrame:
    """Word occurrences kept apart per input feed."""
    return count_by(tokenize(lines, column, "words", keep=(feed,)), [feed, "word"])


def long_token_count(lines: DataFrame, column: str = "line", min_length: int = 4, label: str = LONG_TOKEN_LABEL) -> DataFrame:
    """One labelled total of tokens (split on any whitespace, vertical tab included) at least
    ``min_length`` UTF-16 code units long; no row when none qualifies."""
    tokens = tokenize(lines, column, "whitespace")
    return count_where(tokens, utf16_length("word") >= min_length, label)


def multi_source_word_count(*sources: DataFrame, column: str = "line") -> DataFrame:
    """Word count over several inputs pooled, each line split at every single space."""
    pooled = sources[0].select(column)
    for s in sources[1:]:
        pooled = pooled.unionByName(s.select(column))
    return count_by(tokenize(pooled, column, "space"), "word")


def top_words(lines: DataFrame, k: int = 100, column: str = "line") -> DataFrame:
    """The hundred most frequent words, by count then by bytes."""
    counts = word_count(lines, column)
    ranked = top_k(counts, k, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "n")


def lines_containing(lines: DataFrame, text: str = "Gold", column: str = "line") -> DataFrame:
    """Every line containing ``text`` as a case-sensitive substring; rows unchanged."""
    return lines.where(F.col(column).contains(text))


def approx_distinct_words_per_feed(lines: DataFrame, column: str = "line", feed: str = "feed") -> DataFrame:
    """Exact word occurrences and an estimated number of distinct words per feed."""
    words = tokenize(lines, column, "words", keep=(feed,))
    return words.groupBy(feed).agg(F.count(F.lit(1)).alias("n_tokens"), approx_distinct("word").alias("n_words"))


def line_search_index(lines: DataFrame, column: str = "line", line_id: str = "line_id") -> DataFrame:
    """Occurrences ``n`` of each word in each line, and ``weight``: n times the logarithm of how many lines
    there are for each line with the word."""
    shared_folder(lines.sparkSession)
    places = count_by(tokenize(lines, column, "words", keep=(line_id,)), ["word", line_id])
    # As a stored table, the counts leave Spark free to split the lines of a frequent word.
    spread = places.groupBy("word").agg(F.count(F.lit(1)).alias("_lines")).checkpoint()
    total = lines.select(F.count(F.lit(1))).scalar()
    weight = F.col("n") * F.log(total / F.col("_lines"))
    return places.join(spread, "word").select("word", line_id, "n", weight.alias("weight"))


def write_line_index(index: DataFrame, path: str) -> DataFrame:
    """Store an index in order of its words, so that a filter on a word reads only the parts that hold it."""
    index.repartitionByRange("word", "line_id").sortWithinPartitions("word", "line_id").write.parquet(path)
    return index.sparkSession.read.parquet(path)


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_PER_FEED_SQL = r"""
SELECT feed, word, count(*) AS n
FROM (SELECT feed, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY feed, word
"""

LONG_TOKEN_COUNT_SQL = r"""
SELECT 'Total count for token =' AS label, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM text_lines)
WHERE length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) >= 4
HAVING count(*) > 0
"""

MULTI_SOURCE_WORD_COUNT_SQL = r"""
WITH pieces AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM text_lines WHERE feed IN ('a', 'b')
)
SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM pieces) GROUP BY word
"""

TOP_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n
      FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
      GROUP BY word)
QUALIFY rank <= 100
"""

LINES_CONTAINING_SQL = r"""
SELECT line_id, feed, line FROM text_lines WHERE contains(line, 'Gold')
"""

LINE_SEARCH_INDEX_SQL = r"""
WITH w AS (SELECT word, line_id, count(*) AS n
           FROM (SELECT line_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY ALL)
SELECT word, line_id, n, n * ln((SELECT count(*) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM w
"""
