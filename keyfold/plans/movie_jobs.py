"""Movie catalog searches and rating statistics.

The catalog (``movie_id, title, genres, year``) may hold exact copies of a row; jobs that treat
it as a set of movies deduplicate it. Genres are the ``|``-separated pieces of ``genres``, taken
exactly (case-sensitive, untrimmed), empty pieces dropped. Ratings are valid when they parse as
integers; rating statistics are pre-aggregated per movie before any join, so a popular movie
never meets the catalog as millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from keyfold.operators.aggregate import count_by, count_where
from keyfold.operators.ranking import rank_within, top_k
from keyfold.operators.validate import parsed, rejected

RATING = (("rating", "integer"),)


def movies_in_genre(movies: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Every catalog row whose genres text contains ``genre`` (case-sensitive), unchanged."""
    return movies.where(F.col("genres").contains(genre))


def genre_year_count(movies: DataFrame, genre: str = "Documentary", year: str = "1995", label: str | None = None) -> DataFrame:
    """One labelled count of catalog rows with genre 'Documentary' and year exactly '1995'."""
    pred = F.col("genres").contains(genre) & (F.col("year") == F.lit(year))
    return count_where(movies, pred, label or f"{genre}_{year}")


def missing_genre_count(movies: DataFrame, label: str = "Missing_Genres") -> DataFrame:
    """One labelled count of catalog rows with an empty or missing genres field."""
    return count_where(movies, F.coalesce(F.col("genres"), F.lit("")) == "", label)


def titles_containing(movies: DataFrame, text: str = "Gold") -> DataFrame:
    """Titles of catalog rows whose title contains 'Gold' (case-sensitive)."""
    return movies.where(F.col("title").contains(text)).select("title")


def all_genres_count(movies: DataFrame, genres: Sequence[str] = ("Drama", "Romance"), label: str = "Drama_Romantic") -> DataFrame:
    """One labelled count of catalog rows whose genres contain both 'Drama' and 'Romance'."""
    pred = F.lit(True)
    for g in genres:
        pred = pred & F.col("genres").contains(g)
    return count_where(movies, pred, label)


def reviews_per_user(ratings: DataFrame) -> DataFrame:
    """Rating rows per reviewer, repeated rows included."""
    return count_by(ratings.select(F.col("user_id").alias("reviewer_id")), "reviewer_id")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings whose rating parses as an integer, with the parsed value."""
    return parsed(ratings.select("user_id", "movie_id", "rating"), RATING)


def rating_rejects(ratings: DataFrame) -> DataFrame:
    """Rating rows whose rating does not parse, with the reason."""
    return rejected(ratings, RATING)


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: number of valid ratings, their sum and mean."""
    stats = valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_sum")
    )
    return stats.withColumn("avg_rating", F.col("_sum") / F.col("n_ratings"))


def average_rating_by_movie(ratings: DataFrame) -> DataFrame:
    """Mean valid rating per movie id."""
    return rating_stats(ratings).select("movie_id", "avg_rating")


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre)`` pairs of the catalog."""
    pieces = movies.select("movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
    return pieces.where(F.col("genre") != "").distinct()


def catalog_titles(movies: DataFrame) -> DataFrame:
    """One title per catalog movie id (copies collapse; the greatest title wins otherwise)."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Distinct catalog movies per genre name."""
    return movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


def mean_rating_per_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each valid rating counts once per genre of its movie; unknown movies are left out."""
    stats = rating_stats(ratings).select("movie_id", "n_ratings", "_sum")
    joined = stats.join(movie_genres(movies), "movie_id")
    out = joined.groupBy("genre").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("_sum").alias("_sum"))
    return out.select("genre", "n_ratings", (F.col("_sum") / F.col("n_ratings")).alias("avg_rating"))


def dangling_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalog with their rating rows counted.

    One co-grouping aggregate over both inputs instead of an anti-join, so a hot movie is
    combined map-side before the shuffle.
    """
    r = ratings.select("movie_id", F.lit(1).alias("_n"), F.lit(False).alias("_cat"))
    m = movies.select("movie_id", F.lit(0).alias("_n"), F.lit(True).alias("_cat"))
    g = r.unionByName(m).groupBy("movie_id").agg(F.sum("_n").alias("n"), F.max("_cat").alias("_cat"))
    return g.where(~F.col("_cat") & (F.col("n") > 0)).select("movie_id", F.col("n").cast("bigint").alias("n"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 20, min_ratings: int = 50) -> DataFrame:
    """The twenty best-rated catalog movies among those with at least fifty valid ratings."""
    stats = rating_stats(ratings).where(F.col("n_ratings") >= min_ratings)
    cand = stats.join(catalog_titles(movies), "movie_id")
    order = [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()]
    return top_k(cand, k, order).select("rank", "movie_id", "title", "n_ratings", "avg_rating")


def rank_movies_within_genre(ratings: DataFrame, movies: DataFrame, min_ratings: int = 20, max_rank: int = 10) -> DataFrame:
    """Movies ranked by mean rating within each genre (ties share a rank), ranks up to ten."""
    stats = rating_stats(ratings).where(F.col("n_ratings") >= min_ratings).select("movie_id", "n_ratings", "avg_rating")
    cand = stats.join(movie_genres(movies), "movie_id")
    ranked = rank_within(cand, ["genre"], [F.col("avg_rating").desc()], max_rank)
    return ranked.select("genre", "movie_id", "n_ratings", "avg_rating", "rnk")


_VALID_RATING = "regexp_full_match(trim(rating, ' '), '-?[0-9]+')"
_GENRES = """(SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies) WHERE g <> '')"""
_STATS = f"""(SELECT movie_id, count(*) AS n_ratings, sum(CAST(trim(rating, ' ') AS BIGINT)) AS s,
  CAST(sum(CAST(trim(rating, ' ') AS BIGINT)) AS DOUBLE) / count(*) AS avg_rating FROM movie_ratings WHERE {_VALID_RATING} GROUP BY movie_id)"""

MOVIES_IN_GENRE_SQL = "SELECT movie_id, title, genres, year FROM movies WHERE contains(genres, 'Comedy')"
GENRE_YEAR_COUNT_SQL = """SELECT 'Documentary_1995' AS label, count(*) AS n FROM movies
WHERE contains(genres, 'Documentary') AND year = '1995' HAVING count(*) > 0"""
MISSING_GENRE_COUNT_SQL = """SELECT 'Missing_Genres' AS label, count(*) AS n FROM movies
WHERE coalesce(genres, '') = '' HAVING count(*) > 0"""
TITLES_CONTAINING_SQL = "SELECT title FROM movies WHERE contains(title, 'Gold')"
ALL_GENRES_COUNT_SQL = """SELECT 'Drama_Romantic' AS label, count(*) AS n FROM movies
WHERE contains(genres, 'Drama') AND contains(genres, 'Romance') HAVING count(*) > 0"""
REVIEWS_PER_USER_SQL = "SELECT user_id AS reviewer_id, count(*) AS n FROM movie_ratings GROUP BY user_id"
AVERAGE_RATING_BY_MOVIE_SQL = f"SELECT movie_id, avg_rating FROM {_STATS}"
MOVIES_PER_GENRE_SQL = f"SELECT genre, count(*) AS n_movies FROM {_GENRES} GROUP BY genre"
MEAN_RATING_PER_GENRE_SQL = f"""
SELECT genre, sum(n_ratings) AS n_ratings, sum(s) / sum(n_ratings) AS avg_rating
FROM {_STATS} st JOIN {_GENRES} g USING (movie_id) GROUP BY genre
"""
DANGLING_MOVIE_RATINGS_SQL = """
SELECT movie_id, count(*) AS n FROM movie_ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""
TOP_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, avg_rating
FROM {_STATS} st JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) USING (movie_id)
WHERE n_ratings >= 50
QUALIFY rank <= 20
"""
RANK_MOVIES_WITHIN_GENRE_SQL = f"""
SELECT genre, movie_id, n_ratings, avg_rating, rnk FROM (
  SELECT genre, movie_id, n_ratings, avg_rating,
         CAST(rank() OVER (PARTITION BY genre ORDER BY avg_rating DESC) AS INTEGER) AS rnk
  FROM {_STATS} st JOIN {_GENRES} g USING (movie_id) WHERE n_ratings >= 20
) WHERE rnk <= 10
"""
