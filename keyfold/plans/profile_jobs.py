"""User profiles and what users did: outer co-groups, orphans, per-city rollups.

A user may have several profile records. Wherever one is needed, the chosen record is the one
whose ``(name, age, gender, city)`` is greatest, comparing field by field as byte strings with
NULL lowest — deterministic, and the same choice in every job. Attributes are kept as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.parse import parse_integer
from keyfold.functions.render import list_with_trailing_separators, text_or_empty
from keyfold.operators.aggregate import count_where, one_per_key
from keyfold.operators.join import attach_list, key_presence

PROFILE_ATTRS = ("name", "age", "gender", "city")
SENTIMENTS = ("Positive", "Negative", "Neutral")
VOTER_LABEL = "No. of female voters are :"


def one_profile_per_user(profiles: DataFrame) -> DataFrame:
    """The chosen profile record of each user (greatest name, age, gender, city by bytes, NULL lowest)."""
    return one_per_key(profiles, "user_id", PROFILE_ATTRS)


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Users with at least two different records (NULL equal to NULL)."""
    variant = F.struct(*[F.col(a) for a in PROFILE_ATTRS])
    out = profiles.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct(variant).alias("n_variants")
    )
    return out.where(F.col("n_variants") >= 2)


def voter_count_by_gender(voters: DataFrame, gender: str = "Female", label: str = VOTER_LABEL) -> DataFrame:
    """Records whose gender equals ``gender`` ignoring letter case only (no trimming)."""
    return count_where(voters, F.lower(F.col("gender")) == F.lower(F.lit(gender)), label)


def customer_purchase_history(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each user in either input with the chosen profile and product names by product_id."""
    return attach_list(profiles, purchases, "user_id", PROFILE_ATTRS, "product", "products", order_by=["product_id"])


def user_page_visits(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each user in either input with the chosen profile and pages in time order."""
    return attach_list(profiles, visits, "user_id", PROFILE_ATTRS, "page", "pages", order_by=["ts"])


def user_post_sentiments(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each user in either input with the chosen profile and post labels by post_id.
    NULL labels add no element; nothing is classified."""
    return attach_list(
        profiles, posts, "user_id", PROFILE_ATTRS, "sentiment", "sentiments", order_by=["post_id"], keep_null_items=False
    )


def profile_list_line(result: DataFrame, list_col: str) -> Column:
    """``id<TAB>name | age | gender | city | item, item, `` with missing values empty."""
    head = F.concat_ws(" | ", *[text_or_empty(a) for a in PROFILE_ATTRS])
    return F.concat(
        F.col("user_id"), F.lit("\t"), head, F.lit(" | "), list_with_trailing_separators(list_col)
    )


def profile_list_text_lines(result: DataFrame, list_col: str) -> DataFrame:
    """Outer co-group results as text lines; carries ``user_id`` for ordered output."""
    return result.select("user_id", profile_list_line(result, list_col).alias("line"))


def purchase_history_text_lines(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """The purchase history as the text lines the job writes, one per customer."""
    return profile_list_text_lines(customer_purchase_history(profiles, purchases), "products")


def orphan_purchases(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchase rows whose user has no profile record, unchanged and with repeats."""
    # Without an aggregate on either side, a skewed buyer can be split at run time.
    return purchases.join(profiles.select("user_id"), "user_id", "left_anti").select("user_id", "product_id", "product", "amount")


def users_without_activity(profiles: DataFrame, visits: DataFrame, purchases: DataFrame, posts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Users with a profile but no visit, purchase, post or rating."""
    flags = key_presence(
        "user_id",
        {
            "profile": profiles.select("user_id"),
            "visit": visits.select("user_id"),
            "purchase": purchases.select("user_id"),
            "post": posts.select("user_id"),
            "rating": ratings.select("user_id"),
        },
    )
    active = F.col("has_visit") | F.col("has_purchase") | F.col("has_post") | F.col("has_rating")
    return flags.where(F.col("has_profile") & ~active).select("user_id")


def customer_overview(
    profiles: DataFrame, visits: DataFrame, purchases: DataFrame, posts: DataFrame, ratings: DataFrame
) -> DataFrame:
    """One row per user of any input: the chosen profile, and what the user visited, bought, posted and rated.

    The facts are reduced per user in one aggregate that combines before its shuffle, so the rows of one
    input never multiply those of another."""
    one, rating = F.lit(1), parse_integer("rating")
    facts = (
        visits.select("user_id", one.alias("_visit"), "ts"),
        purchases.select("user_id", one.alias("_purchase"), parse_integer("amount").alias("_amount")),
        posts.where("post_id IS NOT NULL").select("user_id", "post_id").distinct().select("user_id", one.alias("_post")),
        posts.select("user_id"),
        ratings.select("user_id", rating.alias("_rating")),
    )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).where("user_id IS NOT NULL")
    users = rows.groupBy("user_id").agg(
        F.count("_visit").alias("n_visits"), F.max("ts").alias("last_visit"), F.count("_purchase").alias("n_purchases"),
        F.sum("_amount").alias("total_amount"), F.count("_post").alias("n_posts"), F.count("_rating").alias("n_ratings"),
        F.avg("_rating").alias("avg_rating"),
    )
    chosen = one_profile_per_user(profiles.where("user_id IS NOT NULL")).select("user_id", *PROFILE_ATTRS)
    counts = [c for c in users.columns if c.startswith(("n_", "total"))]
    return chosen.join(users, "user_id", "full").fillna(0, counts).select("user_id", *PROFILE_ATTRS, *users.columns[1:])


def _city_rollup(profiles: DataFrame, facts: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per-user reduction of ``facts`` joined to the chosen profile's city, then per city.

    Facts are reduced per user with a hash aggregate that combines map-side; only the per-user
    results meet the chosen profiles (one record per user), in a join of two inputs already
    partitioned by user. Users without a profile drop out at the join.
    """
    per_user = facts.groupBy("user_id").agg(*[m.alias(n) for n, m in measures.items()])
    chosen = one_profile_per_user(profiles).select("user_id", "city")
    joined = per_user.join(chosen, "user_id")
    return joined.groupBy("city").agg(*[F.sum(n).alias(n) for n in measures])


def spend_per_city(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases and total valid amount per city of the buyer's chosen profile."""
    facts = purchases.select("user_id", parse_integer("amount").alias("amount")).where(F.col("amount").isNotNull())
    out = _city_rollup(
        profiles, facts, {"n_purchases": F.count("amount"), "total_amount": F.sum("amount")}
    )
    return out.where(F.col("n_purchases") > 0).select(
        "city", F.col("n_purchases").cast("bigint").alias("n_purchases"), F.col("total_amount").cast("bigint").alias("total_amount")
    )


def sentiment_share_per_city(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Positive, negative and neutral posts per city of the poster's chosen profile."""
    facts = posts.select("user_id", "sentiment").where(F.col("sentiment").isin(*SENTIMENTS))
    measures = {f"n_{s.lower()}": F.count(F.when(F.col("sentiment") == s, 1)) for s in SENTIMENTS}
    out = _city_rollup(profiles, facts, measures)
    n_posts = F.col("n_positive") + F.col("n_negative") + F.col("n_neutral")
    out = out.withColumn("n_posts", n_posts).where(F.col("n_posts") > 0)
    return out.select(
        "city", *[F.col(c).cast("bigint").alias(c) for c in ("n_posts", "n_positive", "n_negative", "n_neutral")]
    )


def product_buyers(purchases: DataFrame) -> DataFrame:
    """Purchase rows and distinct buyers per product."""
    return purchases.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.count_distinct("user_id").alias("n_buyers")
    )


_CHOSEN = """(SELECT user_id, name, age, gender, city FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY name DESC NULLS LAST, age DESC NULLS LAST,
                             gender DESC NULLS LAST, city DESC NULLS LAST) = 1)"""


def _list_sql(detail: str, item: str, order: str, keep_null: bool) -> str:
    filt = "" if keep_null else f" FILTER (WHERE {item} IS NOT NULL)"
    return f"""
WITH p AS {_CHOSEN},
d AS (SELECT user_id, coalesce(list({item} ORDER BY {order}, {item} NULLS FIRST){filt}, []) AS items
      FROM {detail} WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(p.user_id, d.user_id) AS user_id, p.name, p.age, p.gender, p.city, coalesce(d.items, []) AS {{alias}}
FROM p FULL OUTER JOIN d ON p.user_id = d.user_id
"""


ONE_PROFILE_PER_USER_SQL = f"SELECT * FROM {_CHOSEN}"
PROFILE_CONFLICTS_SQL = """
SELECT user_id, sum(c) AS n_records, count(*) AS n_variants
FROM (SELECT user_id, name, age, gender, city, count(*) AS c FROM user_profiles GROUP BY ALL)
GROUP BY user_id HAVING count(*) >= 2
"""
VOTER_COUNT_BY_GENDER_SQL = """SELECT 'No. of female voters are :' AS label, count(*) AS n FROM user_profiles
WHERE lower(gender) = 'female' HAVING count(*) > 0"""
CUSTOMER_PURCHASE_HISTORY_SQL = _list_sql("purchases", "product", "product_id", True).replace("{alias}", "products")
USER_PAGE_VISITS_SQL = _list_sql("page_visits", "page", "ts", True).replace("{alias}", "pages")
USER_POST_SENTIMENTS_SQL = _list_sql("user_posts", "sentiment", "post_id", False).replace("{alias}", "sentiments")
PURCHASE_HISTORY_TEXT_LINES_SQL = f"""
SELECT user_id || chr(9) || coalesce(name, '') || ' | ' || coalesce(age, '') || ' | ' || coalesce(gender, '')
       || ' | ' || coalesce(city, '') || ' | ' || coalesce(list_aggr(list_transform(products, lambda x: coalesce(x, '') || ', '), 'string_agg', ''), '') AS line
FROM ({CUSTOMER_PURCHASE_HISTORY_SQL})
"""
ORPHAN_PURCHASES_SQL = """SELECT * FROM purchases WHERE user_id NOT IN (SELECT user_id FROM user_profiles)"""
USERS_WITHOUT_ACTIVITY_SQL = """
SELECT DISTINCT user_id FROM user_profiles
WHERE user_id NOT IN (SELECT user_id FROM page_visits WHERE user_id IS NOT NULL)
  AND user_id NOT IN (SELECT user_id FROM purchases)
  AND user_id NOT IN (SELECT user_id FROM user_posts)
  AND user_id NOT IN (SELECT user_id FROM movie_ratings)
"""
SPEND_PER_CITY_SQL = f"""
SELECT p.city, count(*) AS n_purchases, CAST(sum(CAST(trim(amount, ' ') AS BIGINT)) AS BIGINT) AS total_amount
FROM purchases JOIN {_CHOSEN} p USING (user_id)
WHERE regexp_full_match(trim(amount, ' '), '-?[0-9]+')
GROUP BY p.city
"""
SENTIMENT_SHARE_PER_CITY_SQL = f"""
SELECT p.city, count(*) AS n_posts, count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral
FROM user_posts JOIN {_CHOSEN} p USING (user_id)
WHERE sentiment IN ('Positive', 'Negative', 'Neutral')
GROUP BY p.city
"""
PRODUCT_BUYERS_SQL = """SELECT product_id, count(*) AS n_purchases, count(DISTINCT user_id) AS n_buyers
FROM purchases GROUP BY product_id"""
ENRICHED_VISITS_SQL = f"""
SELECT v.user_id, v.ts, v.page, v.action, p.name, p.city
FROM page_visits v LEFT JOIN {_CHOSEN} p ON v.user_id = p.user_id
"""

CUSTOMER_OVERVIEW_SQL = r"""
WITH p AS (SELECT user_id, name, age, gender, city FROM user_profiles WHERE user_id IS NOT NULL QUALIFY row_number() OVER (
             PARTITION BY user_id ORDER BY name DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST, city DESC NULLS LAST) = 1),
v AS (SELECT user_id, count(*) AS n, max(ts) AS ts FROM page_visits GROUP BY user_id),
b AS (SELECT user_id, count(*) AS n,
        sum(CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+') THEN TRY_CAST(trim(amount, ' ') AS BIGINT) END) AS s FROM purchases GROUP BY user_id),
t AS (SELECT user_id, count(DISTINCT post_id) AS n FROM user_posts GROUP BY user_id),
r AS (SELECT user_id, count(x) AS n, avg(x) AS m FROM (SELECT user_id,
        CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS BIGINT) END AS x FROM movie_ratings) GROUP BY user_id),
u AS (SELECT user_id FROM p UNION SELECT user_id FROM v UNION SELECT user_id FROM b UNION SELECT user_id FROM t UNION SELECT user_id FROM r)
SELECT user_id, name, age, gender, city, coalesce(v.n, 0) AS n_visits, v.ts AS last_visit, coalesce(b.n, 0) AS n_purchases,
       CAST(coalesce(b.s, 0) AS BIGINT) AS total_amount, coalesce(t.n, 0) AS n_posts, coalesce(r.n, 0) AS n_ratings, r.m AS avg_rating
FROM u LEFT JOIN p USING (user_id) LEFT JOIN v USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN t USING (user_id)
LEFT JOIN r USING (user_id) WHERE user_id IS NOT NULL
"""
