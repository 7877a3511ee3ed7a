"""Find any text inside lines without reading all lines: a stored index of three-character pieces.

At every character of a line a piece starts that is three characters long, or shorter at the line's end. The index holds
which lines each piece occurs in and which character is ``next`` there, in order of pieces. A text of up to three characters is in exactly the lines with a piece
that starts with it. A longer text can only be in lines that hold all of its pieces. When many texts are searched, only the
lines of each one's rarest piece with its next character are looked up and confirmed on the lines themselves.

Characters are Unicode code points, compared as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import parts_by_length

PIECE = 3
SORTED = 500_000  # characters whose pieces one task sorts, where the session has shuffle partitions enough


def _pieces(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``pieces``: the distinct pieces of ``column``, each with the next character behind it. Splitting it into
    characters first keeps the work in proportion to its length."""
    rows = rows.withColumn("_c", F.regexp_extract_all(column, F.lit("(?s)."), F.lit(0)))
    joined = F.col("_c")
    for k in range(1, PIECE + 1):
        joined = F.zip_with(joined, F.slice("_c", k + 1, F.size("_c")), lambda piece, c: F.concat(piece, F.coalesce(c, F.lit(""))))
    return rows.withColumn("pieces", F.array_distinct(joined)).drop("_c")


def _piece_and_next(both: str) -> list[Column]:
    return [F.substring(both, 1, PIECE).alias("piece"), F.substring(both, PIECE + 1, 1).alias("next")]


def write_substring_index(lines: DataFrame, folder: str, column: str = "line", line_id: str = "line_id") -> None:
    """Index ``lines`` in a new ``folder``: ``places`` (which lines hold a piece), ``counts`` (how many they are) and
    ``lines`` (the texts). All three are stored in order of their key, so a filter reads only the parts that match."""
    spark = lines.sparkSession
    texts = lines.select(F.col(line_id).alias("line_id"), F.col(column).alias("line"))
    texts.repartitionByRange("line_id").sortWithinPartitions("line_id").write.parquet(f"{folder}/lines")
    # An outer explode keeps Spark from computing the pieces once more, to filter out empty lines.
    places = _pieces(texts, "line").select(F.explode_outer("pieces").alias("both"), "line_id").where("both IS NOT NULL")
    places = places.select(*_piece_and_next("both"), "line_id")
    parts = parts_by_length(_stored(spark, folder, "lines"), "line", SORTED)
    # Ranges of all columns split the lines of a frequent piece over several parts.
    order = ["piece", "next", "line_id"]
    places = places.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id())
    places.sortWithinPartitions("part", *order).write.partitionBy("part").parquet(f"{folder}/places")
    stored = _stored(spark, folder, "places")
    stored.groupBy("piece", "next", "part").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("piece").sortWithinPartitions(
        "piece"
    ).write.parquet(f"{folder}/counts")


_SCHEMAS = {
    "places": "piece string, next string, line_id long, part int",
    "counts": "piece string, next string, part int, n long",
    "lines": "line_id long, line string",
}


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}")


def find_lines(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """``line_id`` and ``line`` of the indexed lines that contain ``text``. An empty text is in every line."""
    lines = _stored(spark, folder, "lines")
    if not text:
        return lines
    own = sorted({text[i : i + PIECE] for i in range(max(len(text) - PIECE + 1, 1))})
    held = F.col("piece").startswith(text) if len(text) < PIECE else F.col("piece").isin(own)
    found = _stored(spark, folder, "places").where(held).select("piece", "line_id").distinct()
    found = found.groupBy("line_id").agg(F.count(F.lit(1)).alias("n"))
    if len(text) >= PIECE:
        found = found.where(F.col("n") == len(own))
    return lines.join(found.select("line_id"), "line_id", "left_semi").where(F.col("line").contains(text))


def mentions(spark: SparkSession, folder: str, texts: DataFrame) -> DataFrame:
    """Each distinct non-empty ``text`` with the ``line_id`` of every indexed line that contains it.

    What is joined first is a few rows for each text; with these, Spark can skip the parts of the index that hold none of
    the pieces looked up."""
    counts, places = _stored(spark, folder, "counts"), _stored(spark, folder, "places")
    texts = texts.select("text").where(F.col("text") != "").distinct()

    starts = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(PIECE)), lambda n: F.substring("piece", F.lit(1), n))))
    short = texts.where(F.length("text") <= PIECE).join(
        counts.select("piece", "part").distinct().select("piece", "part", starts.alias("text")), "text"
    )
    found = short.join(places, ["part", "piece"]).select("text", "line_id").distinct()

    whole = _pieces(texts.where(F.length("text") > PIECE), "text")
    whole = whole.select("text", F.filter("pieces", lambda p: F.length(p) > PIECE).alias("pieces"))
    whole = whole.select("text", F.size("pieces").alias("size"), F.explode("pieces").alias("both"))
    whole = whole.select("text", "size", *_piece_and_next("both"))
    spread = counts.groupBy("piece", "next").agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts"))
    whole = whole.join(spread, ["piece", "next"]).groupBy("text", "size").agg(
        F.count(F.lit(1)).alias("known"), F.min(F.struct("n", "piece", "next", "parts")).alias("rarest")
    )
    # A text with a piece that no line holds is nowhere.
    rare = whole.where("known = size").select("text", "rarest.piece", "rarest.next", F.explode("rarest.parts").alias("part"))
    # Lines of a second piece would be more rows than they rule out, and a task would have to hold them to match them.
    possible = rare.join(places, ["part", "piece", "next"]).select("text", "line_id")
    possible = possible.join(_stored(spark, folder, "lines"), "line_id")
    return found.union(possible.where(F.col("line").contains(F.col("text"))).select("text", "line_id"))


def title_mentions(lines: DataFrame, movies: DataFrame, folder: str) -> DataFrame:
    """``title`` and ``line_id`` of every line that contains a catalog title anywhere, after indexing ``lines`` in ``folder``."""
    write_substring_index(lines, folder)
    found = mentions(lines.sparkSession, folder, movies.select(F.col("title").alias("text")))
    return found.select(F.col("text").alias("title"), "line_id")


TITLE_MENTIONS_SQL = """
SELECT title, line_id FROM (SELECT DISTINCT title FROM movies WHERE title <> '') JOIN text_lines ON contains(line, title)
"""
