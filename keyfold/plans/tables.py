"""Every job bound to a folder of Parquet tables (one ``<name>.parquet`` per table).

Each function takes ``(spark, root)`` and returns the job's result DataFrame, reading only the
tables (and, through Catalyst pruning and pushdown, only the columns and rows) it needs. Jobs
with two logical inputs that live in one table (two feeds, channels, servers or kinds) read
that table once instead of once per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans import (
    identity_jobs,
    learning_jobs,
    load_jobs,
    log_jobs,
    movie_jobs,
    order_jobs,
    profile_jobs,
    quality_jobs,
    sales_jobs,
    search_jobs,
    stock_jobs,
    temperature_jobs,
    text_jobs,
    visit_jobs,
)
from keyfold.session import run_folder
from keyfold.sources.tables import TABLE_NAMES, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Text lines
def word_count(spark, root):
    """Occurrences of each word over all text lines; words are runs of characters other than space, tab, LF, CR and form feed, kept exactly as written."""
    return text_jobs.word_count(_t(spark, root, "text_lines"))


def word_count_per_feed(spark, root):
    """Word occurrences kept apart per input feed."""
    return text_jobs.word_count_per_feed(_t(spark, root, "text_lines"))


def long_token_count(spark, root):
    """One labelled total of whitespace-separated tokens at least four UTF-16 code units long; no row when none qualifies."""
    return text_jobs.long_token_count(_t(spark, root, "text_lines"))


def multi_source_word_count(spark, root):
    """Word count over both feeds together, splitting each line at every single space so empty words can occur."""
    lines = _t(spark, root, "text_lines").where(F.col("feed").isin("a", "b"))
    return text_jobs.multi_source_word_count(lines)


def top_words(spark, root):
    """The hundred most frequent words, by count then by bytes."""
    return text_jobs.top_words(_t(spark, root, "text_lines"))


def lines_containing(spark, root):
    """Every text line containing the literal text 'Gold', unchanged."""
    return text_jobs.lines_containing(_t(spark, root, "text_lines")).select("line_id", "feed", "line")


def approx_distinct_words_per_feed(spark, root):
    """Exact word occurrences and an estimated number of distinct words per feed."""
    return text_jobs.approx_distinct_words_per_feed(_t(spark, root, "text_lines"))


# Temperatures
def min_temperature_by_country(spark, root):
    """Lowest valid temperature per country and the earliest year it occurred."""
    return temperature_jobs.min_temperature_by_country(_t(spark, root, "country_temps"))


def yearly_min_temperature(spark, root):
    """Lowest valid temperature and number of valid readings per country and year."""
    return temperature_jobs.yearly_min_temperature(_t(spark, root, "country_temps"))


def temperature_range_by_country(spark, root):
    """Count, minimum, maximum and mean of valid temperatures per country."""
    return temperature_jobs.temperature_range_by_country(_t(spark, root, "country_temps"))


def approx_median_temperature_by_country(spark, root):
    """Valid readings and an approximate median temperature per country."""
    return temperature_jobs.approx_median_temperature_by_country(_t(spark, root, "country_temps"))


def monthly_average_temperature(spark, root):
    """Pooled daily and monthly readings per month label, exact mean rounded half away from zero to two places."""
    return temperature_jobs.monthly_average_temperature(_t(spark, root, "month_temps"))


def monthly_temperature_text_lines(spark, root):
    """The pooled monthly means as 'month<TAB>mean' lines with exactly two decimals."""
    return temperature_jobs.monthly_temperature_text_lines(_t(spark, root, "month_temps")).select("line")


# Movies and ratings
def movies_in_genre(spark, root):
    """Catalog rows whose genres contain 'Comedy' (case-sensitive), unchanged."""
    return movie_jobs.movies_in_genre(_t(spark, root, "movies"))


def genre_year_count(spark, root):
    """One labelled count of catalog rows with genre 'Documentary' and year exactly '1995'."""
    return movie_jobs.genre_year_count(_t(spark, root, "movies"))


def missing_genre_count(spark, root):
    """One labelled count of catalog rows with an empty or missing genres field."""
    return movie_jobs.missing_genre_count(_t(spark, root, "movies"))


def titles_containing(spark, root):
    """Titles of catalog rows whose title contains 'Gold' (case-sensitive)."""
    return movie_jobs.titles_containing(_t(spark, root, "movies"))


def all_genres_count(spark, root):
    """One labelled count of catalog rows whose genres contain both 'Drama' and 'Romance'."""
    return movie_jobs.all_genres_count(_t(spark, root, "movies"))


def reviews_per_user(spark, root):
    """Rating rows per reviewer, repeated rows included."""
    return movie_jobs.reviews_per_user(_t(spark, root, "movie_ratings"))


def average_rating_by_movie(spark, root):
    """Mean valid rating per movie id."""
    return movie_jobs.average_rating_by_movie(_t(spark, root, "movie_ratings"))


def movies_per_genre(spark, root):
    """Distinct catalog movies per genre name."""
    return movie_jobs.movies_per_genre(_t(spark, root, "movies"))


def mean_rating_per_genre(spark, root):
    """Valid ratings and their mean per genre, each rating counted once per genre of its movie."""
    return movie_jobs.mean_rating_per_genre(_t(spark, root, "movie_ratings"), _t(spark, root, "movies"))


def dangling_movie_ratings(spark, root):
    """Rated movie ids missing from the catalog, with their rating rows counted."""
    return movie_jobs.dangling_movie_ratings(_t(spark, root, "movie_ratings"), _t(spark, root, "movies"))


def top_rated_movies(spark, root):
    """The twenty best-rated catalog movies among those with at least fifty valid ratings."""
    return movie_jobs.top_rated_movies(_t(spark, root, "movie_ratings"), _t(spark, root, "movies"))


def rank_movies_within_genre(spark, root):
    """Movies ranked by mean rating within each genre (ties share a rank), ranks up to ten."""
    return movie_jobs.rank_movies_within_genre(_t(spark, root, "movie_ratings"), _t(spark, root, "movies"))


# Sales
def sales_totals(spark, root):
    """Total quantity and revenue per product over both sales channels, valid lines only."""
    sales = _t(spark, root, "channel_sales").where(F.col("channel").isin("online", "store"))
    return sales_jobs.sales_totals(sales)


def approx_revenue_quartiles_per_channel(spark, root):
    """Valid lines and approximate revenue quartiles per sales channel."""
    return sales_jobs.approx_revenue_quartiles_per_channel(_t(spark, root, "channel_sales"))


# Stock feed
def average_stock_price(spark, root):
    """Unweighted mean of valid prices per symbol; symbols with only volume rows appear with no price."""
    return stock_jobs.average_stock_price_of_feed(_t(spark, root, "stock_feed"))


def moving_average_stock_price(spark, root):
    """Daily mean price per symbol and its average over the last five trading days present."""
    return stock_jobs.moving_average_stock_price(_t(spark, root, "stock_feed"))


def daily_price_change(spark, root):
    """Change and relative change of each symbol's daily price from its previous trading day."""
    return stock_jobs.daily_price_change(_t(spark, root, "stock_feed"))


def volume_weighted_average_price(spark, root):
    """Volume-weighted mean price per symbol over days with both a valid price and a valid volume."""
    return stock_jobs.volume_weighted_average_price(_t(spark, root, "stock_feed"))


# Access logs
def requests_per_ip(spark, root):
    """Log rows per client IP exactly as written, over both servers."""
    logs = _t(spark, root, "access_logs")
    return log_jobs.requests_per_ip(logs)


def requests_per_path(spark, root):
    """Log rows per requested path exactly as written."""
    return log_jobs.requests_per_path(_t(spark, root, "access_logs"))


def status_counts_per_server(spark, root):
    """Log rows per server and status code."""
    return log_jobs.status_counts_per_server(_t(spark, root, "access_logs"))


def error_rate_per_path(spark, root):
    """Requests, server errors (5xx) and their share per path."""
    return log_jobs.error_rate_per_path(_t(spark, root, "access_logs"))


def distinct_ips_per_day(spark, root):
    """Requests and distinct client IPs per UTC day."""
    return log_jobs.distinct_ips_per_day(_t(spark, root, "access_logs"))


def approx_distinct_ips_per_day(spark, root):
    """Exact requests and an estimated number of distinct client IPs per UTC day."""
    return log_jobs.approx_distinct_ips_per_day(_t(spark, root, "access_logs"))


def top_ips(spark, root):
    """The twenty client IPs with the most log rows."""
    return log_jobs.top_ips(_t(spark, root, "access_logs"))


def heavy_hitter_ips(spark, root):
    """Client IPs sending at least one percent of all log rows, with their counts."""
    return log_jobs.heavy_hitter_ips(_t(spark, root, "access_logs"))


def hourly_requests(spark, root):
    """Requests, server errors and distinct IPs per server and UTC hour."""
    return log_jobs.hourly_requests(_t(spark, root, "access_logs"))


def late_log_rows(spark, root):
    """Per server and day, rows that arrived behind a one-hour watermark of request time, and the largest delay."""
    return log_jobs.late_log_rows(_t(spark, root, "access_logs"))


# Page visits
def visits_per_page(spark, root):
    """Visits and distinct known visitors per page."""
    return visit_jobs.visits_per_page(_t(spark, root, "page_visits"))


def action_counts_per_user(spark, root):
    """Visit rows per known user and action."""
    return visit_jobs.action_counts_per_user(_t(spark, root, "page_visits"))


def first_and_last_visit_per_user(spark, root):
    """First and last visit time and visit count per known user."""
    return visit_jobs.first_and_last_visit_per_user(_t(spark, root, "page_visits"))


def login_days_per_user(spark, root):
    """Distinct UTC login days and the latest one per user."""
    return visit_jobs.login_days_per_user(_t(spark, root, "page_visits"))


def daily_active_users(spark, root):
    """Visits and distinct known users per UTC day."""
    return visit_jobs.daily_active_users(_t(spark, root, "page_visits"))


def page_transitions(spark, root):
    """How often known users go from one page directly to another."""
    return visit_jobs.page_transitions(_t(spark, root, "page_visits"))


def visit_sessions(spark, root):
    """Each known user's visits split into sessions at gaps of more than thirty minutes."""
    return visit_jobs.visit_sessions(_t(spark, root, "page_visits"))


def user_page_visit_positions(spark, root):
    """Each known user's visits numbered 1, 2, ... in time order (ts, then page), one row per visit."""
    return visit_jobs.user_page_visit_positions(_t(spark, root, "page_visits"))


def page_rank_of_pages(spark, root):
    """PageRank (damping 0.85) of pages over users' page-to-page transitions."""
    return visit_jobs.page_rank_of_pages(_t(spark, root, "page_visits"))


def user_activity(spark, root):
    """For each user with a login or activity: the latest login date and all activities."""
    return visit_jobs.user_activity_of_visits(_t(spark, root, "page_visits"))


# Profiles and what users did
def one_profile_per_user(spark, root):
    """The chosen profile record of each user (greatest name, age, gender, city by bytes, NULL lowest)."""
    return profile_jobs.one_profile_per_user(_t(spark, root, "user_profiles"))


def profile_conflicts(spark, root):
    """Users with more than one different profile record, with record and variant counts."""
    return profile_jobs.profile_conflicts(_t(spark, root, "user_profiles"))


def voter_count_by_gender(spark, root):
    """One labelled count of profile records whose gender is 'Female' in any letter case."""
    return profile_jobs.voter_count_by_gender(_t(spark, root, "user_profiles"))


def customer_purchase_history(spark, root):
    """Each customer in profiles or purchases with the chosen profile and product names by product id."""
    return profile_jobs.customer_purchase_history(_t(spark, root, "user_profiles"), _t(spark, root, "purchases"))


def purchase_history_text_lines(spark, root):
    """The purchase history as the text lines the job writes, one per customer."""
    out = profile_jobs.purchase_history_text_lines(_t(spark, root, "user_profiles"), _t(spark, root, "purchases"))
    return out.select("line")


def user_page_visits(spark, root):
    """Each user in visits or profiles with the chosen profile and pages in time order."""
    visits = _t(spark, root, "page_visits").where(F.col("user_id").isNotNull())
    return profile_jobs.user_page_visits(visits, _t(spark, root, "user_profiles"))


def user_post_sentiments(spark, root):
    """Each user in posts or profiles with the chosen profile and post labels by post id."""
    return profile_jobs.user_post_sentiments(_t(spark, root, "user_posts"), _t(spark, root, "user_profiles"))


def orphan_purchases(spark, root):
    """Purchase rows whose user has no profile record."""
    return profile_jobs.orphan_purchases(_t(spark, root, "purchases"), _t(spark, root, "user_profiles"))


def users_without_activity(spark, root):
    """Users with a profile but no visit, purchase, post or rating."""
    return profile_jobs.users_without_activity(
        _t(spark, root, "user_profiles"),
        _t(spark, root, "page_visits"),
        _t(spark, root, "purchases"),
        _t(spark, root, "user_posts"),
        _t(spark, root, "movie_ratings"),
    )


def spend_per_city(spark, root):
    """Purchases and total valid amount per city of the buyer's chosen profile."""
    return profile_jobs.spend_per_city(_t(spark, root, "purchases"), _t(spark, root, "user_profiles"))


def sentiment_share_per_city(spark, root):
    """Positive, negative and neutral posts per city of the poster's chosen profile."""
    return profile_jobs.sentiment_share_per_city(_t(spark, root, "user_posts"), _t(spark, root, "user_profiles"))


def product_buyers(spark, root):
    """Purchase rows and distinct buyers per product."""
    return profile_jobs.product_buyers(_t(spark, root, "purchases"))


# Data quality
def quarantine_report(spark, root):
    """Per numeric field the jobs parse: rows checked and rows rejected."""
    names = {t for t, _, _, _ in quality_jobs.CHECKED_FIELDS}
    return quality_jobs.quarantine_report({n: _t(spark, root, n) for n in names})


def quarantined_rows(spark, root):
    """Every rejected row with its table, field, reason and the row as JSON."""
    names = {t for t, _, _, _ in quality_jobs.CHECKED_FIELDS}
    return quality_jobs.quarantined_rows({n: _t(spark, root, n) for n in names})


def exact_duplicate_rows(spark, root):
    """Per raw table: rows, distinct rows and extra exact copies."""
    return quality_jobs.exact_duplicate_rows({n: _t(spark, root, n) for n in TABLE_NAMES})


# Learned models
def post_sentiment_classifier(spark, root):
    """Sentiment predicted for held-out posts by a classifier trained on the other labelled posts."""
    return learning_jobs.post_sentiment_classifier(_t(spark, root, "user_posts"))


def movie_rating_recommender(spark, root):
    """Top ten unrated catalog movies per user from a learned rating model."""
    return learning_jobs.movie_rating_recommender(_t(spark, root, "movie_ratings"), _t(spark, root, "movies"))


def sentiment_accuracy(spark, root):
    """Held-out accuracy of the post sentiment classifier."""
    posts = _t(spark, root, "user_posts")
    return learning_jobs.sentiment_accuracy(learning_jobs.post_sentiment_classifier(posts), posts)


def rating_model_error(spark, root):
    """Held-out RMSE of the rating model next to predicting the mean rating."""
    return learning_jobs.rating_rmse(_t(spark, root, "movie_ratings"))


def customer_segments(spark, root):
    """K-means segments of customers by age, city, spend and visit behaviour."""
    return learning_jobs.customer_segments(
        _t(spark, root, "user_profiles"), _t(spark, root, "purchases"), _t(spark, root, "page_visits")
    )


# Orders, funnels and retention
def repeat_purchase_rate(spark, root):
    """Share of the buyers of each product who bought it again within 30 days."""
    return order_jobs.repeat_purchase_rate(_t(spark, root, "dated_purchases"))


def products_bought_together(spark, root):
    """Products bought in the same order, how often, and how much more often than by chance."""
    return order_jobs.products_bought_together(_t(spark, root, "dated_purchases"))


def order_baskets(spark, root):
    """The different products of each order."""
    return order_jobs.order_baskets(_t(spark, root, "dated_purchases"))


def last_page_before_order(spark, root):
    """For each order, the page its buyer visited last before buying."""
    return order_jobs.last_page_before_order(_t(spark, root, "dated_purchases"), _t(spark, root, "page_visits"))


def purchase_funnel(spark, root):
    """Per day, how many users viewed a page, then clicked, then purchased."""
    return visit_jobs.purchase_funnel(_t(spark, root, "page_visits"))


def session_length_distribution(spark, root):
    """Per day, quantiles of how long visit sessions last and how many visits they have."""
    return visit_jobs.session_length_distribution(_t(spark, root, "page_visits"))


def weekly_visitor_retention(spark, root):
    """Of the users first seen in each week, how many come back in each later week."""
    return visit_jobs.weekly_visitor_retention(_t(spark, root, "page_visits"))


def peak_requests_per_ip(spark, root):
    """The most requests each client IP sent within any 60 seconds."""
    return log_jobs.peak_requests_per_ip(_t(spark, root, "access_logs"))


def customer_overview(spark, root):
    """One row per user that brings together profile, visits, purchases, posts and ratings."""
    names = ("user_profiles", "page_visits", "purchases", "user_posts", "movie_ratings")
    return profile_jobs.customer_overview(*[_t(spark, root, name) for name in names])


def line_search_index(spark, root):
    """Which lines each word occurs in and how strongly it marks them, stored for look-ups by word."""
    index = text_jobs.line_search_index(_t(spark, root, "text_lines"))
    return text_jobs.write_line_index(index, run_folder(spark, "line-search-index"))


def load_raw_tables(spark, root):
    """Load the raw text tables into typed ones, set rows that do not parse aside, and report the balance."""
    raw = {name: _t(spark, root, name) for name in load_jobs.NUMBERS}
    return load_jobs.load_raw_tables(raw, run_folder(spark, "load-raw-tables"))


def time_to_second_purchase(spark, root):
    """Per product, how the share of buyers who have bought it again grows with time, counting recent buyers correctly."""
    return order_jobs.time_to_second_purchase(_t(spark, root, "dated_purchases"))


def title_mentions(spark, root):
    """Which text lines mention which catalog title, found through a stored index of all lines."""
    return search_jobs.title_mentions(_t(spark, root, "text_lines"), _t(spark, root, "movies"), run_folder(spark, "substring-index"))


def peak_active_users(spark, root):
    """The most users active on the site at the same moment, per day."""
    return visit_jobs.peak_active_users(_t(spark, root, "page_visits"))


def rolling_users_per_page(spark, root):
    """Per page and day, about how many users came in the last 7 and 28 days, and how many came back from the week before."""
    path = run_folder(spark, "page-user-sketches")
    visit_jobs.page_user_sketches(_t(spark, root, "page_visits")).write.parquet(path)
    return visit_jobs.rolling_users_per_page(spark.read.parquet(path))


def person_of_each_user(spark, root):
    """The user ids that belong to one person, although their email addresses may differ by a typing error."""
    return identity_jobs.person_of_each_user(_t(spark, root, "user_emails"))


def price_level_changes(spark, root):
    """Days on which the price level of a symbol changed, with the mean price before and after."""
    return stock_jobs.price_level_changes(_t(spark, root, "stock_feed"))
