"""File-to-file runs of the jobs: read text inputs, compute, write text outputs.

Inputs are text files in the jobs' original layouts: plain lines, or comma-separated records
read by position (see ``LAYOUTS``). Outputs are text: ``key<TAB>value`` lines in byte order of
the key unless stated otherwise. Jobs that validate numbers write rejected rows, with the reason,
to a ``quarantine`` folder: ``<output>-rejected`` unless the caller names another one, or none at
all if that is None. Outputs either replace an earlier output or refuse to run when one exists, per
job, and rejected rows do the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.render import render_double, render_float
from keyfold.plans import (
    learning_jobs,
    log_jobs,
    movie_jobs,
    profile_jobs,
    sales_jobs,
    stock_jobs,
    tables,
    temperature_jobs,
    text_jobs,
    visit_jobs,
)
from keyfold.sources.sinks import (
    MODE_FAIL_IF_EXISTS,
    MODE_REPLACE,
    write_keyed_text,
    write_lines,
    write_quarantine,
)
from keyfold.sources.tables import read_table
from keyfold.sources.text import read_delimited, read_lines, read_sources

BESIDE_OUTPUT = "beside the output"

# Positional layouts of the comma-separated inputs.
LAYOUTS = {
    "temperatures": ("country", "year", "temp"),
    "ratings": ("user_id", "movie_id", "rating"),
    "voters": ("id", "name", "gender"),
    "reviews": ("user_id",),
    "movies": ("movie_id", "title", "genres", "year"),
    "logins": ("user_id", "login_date"),
    "activities": ("user_id", "activity"),
    "sales": ("product_id", "quantity", "revenue"),
    "daily_temps": ("reading_date", "month", "temp"),
    "monthly_temps": ("month", "temp"),
    "prices": ("symbol", "trade_date", "value"),
    "volumes": ("symbol", "trade_date", "value"),
    "logs": ("ip", "ts", "method", "path", "status"),
    "profiles": ("user_id", "name", "age", "gender", "city"),
    "purchases": ("user_id", "product_id", "product", "amount"),
    "clicks": ("user_id", "ts", "page", "action"),
    "posts": ("user_id", "post_id", "text", "sentiment"),
}


def _read(spark: SparkSession, path: str, layout: str, keep_line: bool = False) -> DataFrame:
    return read_delimited(spark, path, LAYOUTS[layout], keep_line=keep_line)


def _read_both(spark: SparkSession, *sources: tuple[str, str]) -> list[DataFrame]:
    """The inputs of a job with several, each with its path and layout."""
    return read_sources(spark, [(path, LAYOUTS[layout]) for path, layout in sources])


def _set_aside(rejects: DataFrame, table: str, output: str, quarantine: str | None, mode: str) -> None:
    """Write what a job rejects to ``quarantine``, or next to its output."""
    if quarantine == BESIDE_OUTPUT:
        quarantine = f"{output.rstrip('/')}-rejected"
    if quarantine:
        write_quarantine(rejects, quarantine, table, mode=mode)


def _labelled(df: DataFrame, output: str, mode: str) -> None:
    write_keyed_text(df, output, "label", ["n"], mode=mode)


# Text
def run_word_count(spark, lines_path, output, mode=MODE_REPLACE):
    """Text lines in; 'word<TAB>n' lines in byte order of the word; replaces earlier output."""
    write_keyed_text(text_jobs.word_count(read_lines(spark, lines_path)), output, "word", ["n"], mode=mode)


def run_long_token_count(spark, lines_path, output, min_length=4, mode=MODE_REPLACE):
    """Text lines in; one 'label<TAB>n' line, or none; replaces earlier output."""
    _labelled(text_jobs.long_token_count(read_lines(spark, lines_path), min_length=min_length), output, mode)


def run_multi_source_word_count(spark, lines_a, lines_b, output, mode=MODE_REPLACE):
    """Two text inputs in; 'word<TAB>n' lines in byte order; replaces earlier output."""
    out = text_jobs.multi_source_word_count(read_lines(spark, lines_a), read_lines(spark, lines_b))
    write_keyed_text(out, output, "word", ["n"], mode=mode)


# Temperatures
def run_min_temperature_by_country(spark, temps_path, output, quarantine=BESIDE_OUTPUT, mode=MODE_REPLACE):
    """Records 'country,year,temp' in; 'country<TAB>year<TAB>min' lines; rejects to ``quarantine``."""
    temps = _read(spark, temps_path, "temperatures")
    _set_aside(temperature_jobs.min_temperature_rejects(temps), "temperatures", output, quarantine, mode)
    out = temperature_jobs.min_temperature_by_country(temps)
    write_keyed_text(out, output, "country", ["year", "min_temp"], mode=mode)


def run_monthly_average_temperature(spark, daily_path, monthly_path, output, quarantine=BESIDE_OUTPUT, mode=MODE_REPLACE):
    """Daily 'date,month,temp' and monthly 'month,temp' records in; 'month<TAB>mean' with two decimals."""
    daily, monthly = _read_both(spark, (daily_path, "daily_temps"), (monthly_path, "monthly_temps"))
    _set_aside(temperature_jobs.monthly_temperature_rejects(daily, monthly), "month_temps", output, quarantine, mode)
    lines = temperature_jobs.monthly_temperature_text_lines(daily, monthly)
    write_lines(lines, output, mode=mode, order_by=["month"])


# Movies and ratings
def run_average_rating_by_movie(spark, ratings_path, output, quarantine=BESIDE_OUTPUT, mode=MODE_REPLACE):
    """Records 'user,movie,rating' in; 'movie<TAB>mean' as a single-precision number; rejects to ``quarantine``."""
    ratings = _read(spark, ratings_path, "ratings")
    _set_aside(movie_jobs.rating_rejects(ratings), "ratings", output, quarantine, mode)
    out = movie_jobs.average_rating_by_movie(ratings)
    write_keyed_text(out, output, "movie_id", [render_float("avg_rating")], mode=mode)


def run_voter_count_by_gender(spark, voters_path, output, gender="Female", mode=MODE_REPLACE):
    """Records 'id,name,gender' in; one 'label<TAB>n' line, or none."""
    _labelled(profile_jobs.voter_count_by_gender(_read(spark, voters_path, "voters"), gender), output, mode)


def run_reviews_per_user(spark, reviews_path, output, mode=MODE_REPLACE):
    """Records keyed by their first field in; 'reviewer<TAB>n' lines in byte order."""
    out = movie_jobs.reviews_per_user(_read(spark, reviews_path, "reviews"))
    write_keyed_text(out, output, "reviewer_id", ["n"], mode=mode)


def run_movies_in_genre(spark, movies_path, output, genre="Comedy", mode=MODE_REPLACE):
    """Records 'id,title,genres,year' in; every matching record as its original line."""
    movies = _read(spark, movies_path, "movies", keep_line=True)
    write_lines(movie_jobs.movies_in_genre(movies, genre), output, mode=mode, order_by=["line"])


def run_genre_year_count(spark, movies_path, output, genre="Documentary", year="1995", mode=MODE_REPLACE):
    """Catalog records in; one 'label<TAB>n' line, or none."""
    _labelled(movie_jobs.genre_year_count(_read(spark, movies_path, "movies"), genre, year), output, mode)


def run_missing_genre_count(spark, movies_path, output, mode=MODE_REPLACE):
    """Catalog records in; one 'label<TAB>n' line, or none."""
    _labelled(movie_jobs.missing_genre_count(_read(spark, movies_path, "movies")), output, mode)


def run_titles_containing(spark, movies_path, output, text="Gold", mode=MODE_REPLACE):
    """Catalog records in; each matching title on its own line."""
    out = movie_jobs.titles_containing(_read(spark, movies_path, "movies"), text)
    write_lines(out, output, column="title", mode=mode, order_by=["title"])


def run_all_genres_count(spark, movies_path, output, genres=("Drama", "Romance"), mode=MODE_REPLACE):
    """Catalog records in; one 'label<TAB>n' line, or none."""
    _labelled(movie_jobs.all_genres_count(_read(spark, movies_path, "movies"), genres), output, mode)


# Two-input jobs
def run_user_activity(spark, logins_path, activities_path, output, mode=MODE_REPLACE):
    """Logins 'user,date' and activities 'user,activity' in; 'user<TAB>date<TAB>a, b, ' lines."""
    out = visit_jobs.user_activity(*_read_both(spark, (logins_path, "logins"), (activities_path, "activities")))
    write_lines(visit_jobs.user_activity_text_lines(out), output, mode=mode, order_by=["user_id"])


def run_sales_totals(spark, online_path, store_path, output, quarantine=BESIDE_OUTPUT, mode=MODE_REPLACE):
    """Two channels of 'product,quantity,revenue' in; 'product<TAB>quantity<TAB>revenue' lines; rejects to ``quarantine``."""
    online, store = _read_both(spark, (online_path, "sales"), (store_path, "sales"))
    _set_aside(sales_jobs.sales_rejects(online, store), "sales", output, quarantine, mode)
    out = sales_jobs.sales_totals(online, store)
    write_keyed_text(out, output, "product_id", ["total_quantity", "total_revenue"], mode=mode)


def run_average_stock_price(spark, prices_path, volumes_path, output, quarantine=BESIDE_OUTPUT, mode=MODE_FAIL_IF_EXISTS):
    """Prices and volumes 'symbol,date,value' in; 'symbol<TAB>mean' lines, NaN without a price; fails if the output exists."""
    prices, volumes = _read_both(spark, (prices_path, "prices"), (volumes_path, "volumes"))
    _set_aside(stock_jobs.price_rejects(prices.withColumn("feed", F.lit("price"))), "prices", output, quarantine, mode)
    out = stock_jobs.average_stock_price(prices, volumes)
    write_keyed_text(out, output, "symbol", [render_double("avg_price")], mode=mode)


def run_requests_per_ip(spark, logs_a, logs_b, output, mode=MODE_FAIL_IF_EXISTS):
    """Two server logs 'ip,ts,method,path,status' in; 'ip<TAB>n' lines; fails if the output exists."""
    out = log_jobs.requests_per_ip(*_read_both(spark, (logs_a, "logs"), (logs_b, "logs")))
    write_keyed_text(out, output, "ip", ["n"], mode=mode)


def run_customer_purchase_history(spark, profiles_path, purchases_path, output, mode=MODE_FAIL_IF_EXISTS):
    """Profiles and purchases in; 'id<TAB>name | age | gender | city | p, q, ' lines; fails if the output exists."""
    out = profile_jobs.customer_purchase_history(*_read_both(spark, (profiles_path, "profiles"), (purchases_path, "purchases")))
    write_lines(profile_jobs.profile_list_text_lines(out, "products"), output, mode=mode, order_by=["user_id"])


def run_user_page_visits(spark, clicks_path, profiles_path, output, mode=MODE_FAIL_IF_EXISTS):
    """Clicks 'user,ts,page,action' and profiles in; profile line with pages in time order; fails if the output exists."""
    out = profile_jobs.user_page_visits(*_read_both(spark, (clicks_path, "clicks"), (profiles_path, "profiles")))
    write_lines(profile_jobs.profile_list_text_lines(out, "pages"), output, mode=mode, order_by=["user_id"])


def run_user_post_sentiments(spark, posts_path, profiles_path, output, mode=MODE_FAIL_IF_EXISTS):
    """Posts 'user,post,text,label' and profiles in; profile line with labels by post id; fails if the output exists."""
    out = profile_jobs.user_post_sentiments(*_read_both(spark, (posts_path, "posts"), (profiles_path, "profiles")))
    write_lines(profile_jobs.profile_list_text_lines(out, "sentiments"), output, mode=mode, order_by=["user_id"])


# Jobs over a folder of Parquet tables
def run_quarantine_report(spark, root, output, quarantine, mode=MODE_REPLACE):
    """Write the per-field reject counts to ``output`` and every rejected row, with its table,
    field and reason, to ``quarantine`` (partitioned by table)."""
    tables.quarantine_report(spark, root).write.mode(mode).parquet(output)
    tables.quarantined_rows(spark, root).write.mode(mode).partitionBy("table_name").parquet(quarantine)


def run_post_sentiment_classifier(spark, root, output, report, mode=MODE_REPLACE):
    """Train on labelled posts outside the held-out set, write the held-out predictions to
    ``output`` and the held-out accuracy to ``report``; returns the accuracy."""
    posts = read_table(spark, root, "user_posts")
    predictions = learning_jobs.post_sentiment_classifier(posts)
    predictions.write.mode(mode).parquet(output)
    written = spark.read.parquet(output)
    accuracy = learning_jobs.sentiment_accuracy(written, posts)
    accuracy.write.mode(mode).json(report)
    return spark.read.json(report).first()["accuracy"]
