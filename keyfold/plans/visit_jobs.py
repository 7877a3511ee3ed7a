"""Page visit analytics over ``user_id, ts, page, action, received_at``.

``user_id`` is NULL for anonymous visits. Jobs about users read only visits with a user. Jobs
that follow each user's visits in time order (transitions, sessions) bucket each user's
timeline so that a bot user with a large share of all visits is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.render import list_with_trailing_separators, text_or_empty
from keyfold.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date, utc_micros
from keyfold.operators.aggregate import count_by
from keyfold.operators.graph import pagerank
from keyfold.operators.join import attach_list
from keyfold.operators.sequence import consecutive_pairs, gap_sessions, positions_within_key

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def known(visits: DataFrame) -> DataFrame:
    """Visits that carry a user id."""
    return visits.where(F.col("user_id").isNotNull())


def visits_per_page(visits: DataFrame) -> DataFrame:
    """Visits and distinct known visitors per page."""
    return visits.groupBy("page").agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_distinct("user_id").alias("n_users")
    )


def action_counts_per_user(visits: DataFrame) -> DataFrame:
    """Visit rows per known user and action."""
    return count_by(known(visits).select("user_id", "action"), ["user_id", "action"])


def first_and_last_visit_per_user(visits: DataFrame) -> DataFrame:
    """First and last visit time and visit count per known user."""
    return known(visits).groupBy("user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_visits")
    )


def login_days_per_user(visits: DataFrame) -> DataFrame:
    """Distinct UTC login days and the latest one per user."""
    logins = known(visits).where(F.col("action") == "login").select("user_id", utc_date("ts").alias("day"))
    return logins.groupBy("user_id").agg(
        F.count_distinct("day").alias("n_days"), F.max("day").alias("last_login")
    )


def daily_active_users(visits: DataFrame) -> DataFrame:
    """Visits and distinct known users per UTC day."""
    return visits.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_distinct("user_id").alias("n_users")
    )


def page_transitions(visits: DataFrame) -> DataFrame:
    """How often users go from one page directly to the next (by ts, then page)."""
    pairs = consecutive_pairs(known(visits), "user_id", "ts", "page", distinct_rows=True)
    pairs = pairs.select(F.col("from_value").alias("from_page"), F.col("to_value").alias("to_page"))
    return count_by(pairs, ["from_page", "to_page"])


def visit_sessions(visits: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions of each user: a new one starts after more than ``gap_micros`` of inactivity."""
    labelled = gap_sessions(known(visits), "user_id", "ts", gap_micros, distinct_rows=True)
    return labelled.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("page").alias("n_pages"),
    )


def session_length_distribution(visits: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Per UTC day on which sessions start: their number, and exact quantiles of their length in whole
    seconds and of their visits. Equal values are counted first, so a day is a short table of values."""
    labelled = gap_sessions(known(visits), "user_id", "ts", gap_micros, distinct_rows=True)
    sessions = labelled.groupBy("user_id", "session_start").agg(F.max("ts").alias("_end"), F.count(F.lit(1)).alias("_visits"))
    seconds = F.floor((utc_micros("_end") - utc_micros("session_start")) / 1_000_000)
    measures = {"seconds": seconds, "visits": F.col("_visits")}
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])
    values = sessions.select(utc_date("session_start").alias("day"), F.explode(pairs).alias("_one")).select("day", "_one.*")
    values = count_by(values, ["day", "measure", "value"])
    w = Window.partitionBy("day", "measure")
    values = values.select("*", F.sum("n").over(w).alias("_all"), F.sum("n").over(w.orderBy("value")).alias("_up_to"))

    def quantile(name: str, percent: int):
        reached = (F.col("measure") == name) & (100 * F.col("_up_to") >= percent * F.col("_all"))
        return F.min(F.when(reached, F.col("value"))).alias(f"{name}_p{percent}")

    return values.groupBy("day").agg(F.max("_all").alias("n_sessions"), *[quantile(m, p) for m in measures for p in (50, 90, 99)])


def purchase_funnel(visits: DataFrame) -> DataFrame:
    """Per UTC day: users who viewed, of these the ones who clicked later, and of these the ones who
    purchased later still.

    Rows are summarised per user and hour first, which spreads a bot user; a day is then at most 24
    summaries: first view, first click, first click after the hour's first view, and last purchase."""
    steps = known(visits).where(F.col("action").isin("view", "click", "purchase")).select(
        "user_id", "action", utc_date("ts").alias("day"), utc_micros("ts").alias("_at")
    ).withColumn("_b", F.floor(F.col("_at") / MICROS_PER_HOUR))
    at = {action: F.when(F.col("action") == action, F.col("_at")) for action in ("view", "click", "purchase")}
    steps = steps.withColumn("_first_view", F.min(at["view"]).over(Window.partitionBy("user_id", "_b")))
    hours = steps.groupBy("user_id", "_b").agg(
        F.first("day").alias("day"),
        F.min(at["view"]).alias("view"),
        F.min(at["click"]).alias("click"),
        F.min(F.when(at["click"] > F.col("_first_view"), F.col("_at"))).alias("next_click"),
        F.max(at["purchase"]).alias("purchase"),
    )
    days = hours.groupBy("user_id", "day").agg(
        F.min("view").alias("view"), F.max("purchase").alias("purchase"),
        F.collect_list(F.struct("view", "click", "next_click")).alias("hours"),
    ).where("view IS NOT NULL")
    later = F.transform("hours", lambda h: F.when(h["view"] == F.col("view"), h["next_click"]).when(h["click"] > F.col("view"), h["click"]))
    days = days.select("day", "purchase", F.array_min(later).alias("click"))
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_viewed"), F.count("click").alias("n_clicked"),
        F.count(F.when(F.col("purchase") > F.col("click"), 1)).alias("n_purchased"),
    )


def weekly_visitor_retention(visits: DataFrame) -> DataFrame:
    """Of the users first seen in each week (from Monday, UTC), how many come back in each later week."""
    weeks = known(visits).select("user_id", F.trunc(utc_date("ts"), "week").alias("week")).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = weeks.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("n_users"))
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_week"))
    return counts.select("*", (F.col("n_users") / cohort).alias("share"))


def peak_active_users(visits: DataFrame) -> DataFrame:
    """Per UTC day: the most users in a session at the same moment, and the first such moment.

    Session starts and ends are added up in order of time. Running totals are taken within each minute and carried over
    from one minute to the next, so the work spreads by time and no user or day lands in one task."""
    sessions = gap_sessions(known(visits).select("user_id", "ts"), "user_id", "ts", SESSION_GAP_MICROS)
    sessions = sessions.groupBy("user_id", "session_start").agg(utc_micros(F.max("ts")).alias("_end"))
    sessions = sessions.select(utc_micros("session_start").alias("_start"), "_end")
    day = lambda at: F.floor(F.col(at) / MICROS_PER_DAY)
    # Each midnight inside a session is a moment of its own, which changes no count.
    midnights = F.transform(
        F.when(day("_start") < day("_end"), F.sequence(day("_start") + 1, day("_end"))),
        lambda d: F.struct((d * MICROS_PER_DAY).alias("at"), F.lit(0).alias("change"), F.lit(True).alias("counts")),
    )
    edges = F.array(
        F.struct(F.col("_start").alias("at"), F.lit(1).alias("change"), F.lit(True).alias("counts")),
        F.struct((F.col("_end") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("counts")),
    )
    moments = sessions.select(F.inline(F.concat(edges, F.coalesce(midnights, F.slice(edges, 1, 0)))))
    moments = moments.groupBy("at").agg(F.sum("change").alias("_change"), F.max("counts").alias("_counts"))
    moments = moments.withColumn("_minute", F.floor(F.col("at") / 60_000_000))
    minutes = moments.groupBy("_minute").agg(F.sum("_change").alias("_sum"))
    # One row for each minute of the whole time: few enough for one task.
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("_minute", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = F.sum("_change").over(Window.partitionBy("_minute").orderBy("at"))
    active = moments.withColumn("_inside", inside).join(minutes, "_minute").where("_counts")
    active = active.select(day("at").cast("int").alias("_day"), (F.col("_before") + F.col("_inside")).alias("n"), (-F.col("at")).alias("at"))
    peaks = active.groupBy("_day").agg(F.max(F.struct("n", "at")).alias("_peak"))
    return peaks.select(
        F.date_from_unix_date("_day").alias("day"), F.col("_peak.n").alias("peak_users"),
        F.timestamp_micros(-F.col("_peak.at")).alias("peak_at"),
    )


def page_user_sketches(visits: DataFrame) -> DataFrame:
    """A theta sketch of the known users of each page and UTC day. Sketches of any pages and days can be united and
    intersected later, without the visits. Up to 16,384 users are counted exactly; beyond that the standard error is 0.8 %."""
    return known(visits).groupBy("page", utc_date("ts").alias("day")).agg(F.theta_sketch_agg("user_id", F.lit(14)).alias("users"))


def users_in_range(sketches: DataFrame, first_day: str, last_day: str, pages: Sequence[str]) -> DataFrame:
    """About how many different users visited any of ``pages`` from ``first_day`` to ``last_day``, from sketches alone."""
    wanted = sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")) & F.col("page").isin(*pages))
    return wanted.agg(F.theta_sketch_estimate(F.theta_union_agg("users", F.lit(14))).alias("n_users"))


def rolling_users_per_page(sketches: DataFrame) -> DataFrame:
    """Per page and day: about how many users came in the last 7 and 28 days, and how many of the last week's users
    had come in the week before, from ``page_user_sketches``. A page has a row for each day until 27 days after a visit."""
    end = sketches.select(F.max("day")).scalar()
    later = F.explode(F.sequence("day", F.least(F.date_add("day", 27), end))).alias("day")
    days = sketches.select("page", later).distinct().join(sketches, ["page", "day"], "left")
    by_day = Window.partitionBy("page").orderBy(F.unix_date("day"))

    def united(first: int, last: int) -> Column:
        return F.theta_union_agg("users", F.lit(14)).over(by_day.rangeBetween(first, last))

    days = days.select("page", "day", united(-6, 0).alias("_7"), united(-27, 0).alias("_28"), united(-13, -7).alias("_week_before"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return days.select(
        "page", "day", count("_7").alias("users_7"), count("_28").alias("users_28"),
        count(F.theta_intersection("_7", "_week_before")).alias("users_back"),
    )


def user_page_visit_positions(visits: DataFrame) -> DataFrame:
    """Each visit of a known user with its 1-based position in the user's visits ordered by ts,
    then page: the row form of a user's page list, which no single user can overflow."""
    ranked = positions_within_key(known(visits).select("user_id", "ts", "page"), "user_id", "ts", ("page",))
    return ranked.select("user_id", "position", "ts", "page")


def page_rank_of_pages(visits: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of pages over the graph of users' page-to-page transitions (weights are the
    transition counts; pages visited by known users are the nodes)."""
    nodes = known(visits).select(F.col("page").alias("node"))
    edges = page_transitions(visits).select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("n").cast("double").alias("weight")
    )
    return pagerank(nodes, edges, damping).select(F.col("node").alias("page"), "score")


def user_activity(logins: DataFrame, activities: DataFrame) -> DataFrame:
    """For each user with a login or an activity: the latest login date and all activities.

    Outer co-group of both inputs (one exchange); the list is sorted by value.
    """
    return attach_list(logins, activities, "user_id", ["login_date"], "activity", "activities")


def user_activity_of_visits(visits: DataFrame) -> DataFrame:
    """``user_activity`` with both inputs taken from one scan of the visits."""
    k = known(visits)
    is_login = F.col("action") == "login"
    rows = k.select(
        "user_id",
        F.when(is_login, utc_date("ts").cast("string")).alias("login_date"),
        F.when(~is_login, F.col("action")).alias("activity"),
    )
    # Counted before they are listed, a user's visits are a few rows, however many there are.
    counted = rows.groupBy("user_id", "activity").agg(F.max("login_date").alias("login_date"), F.count("activity").cast("int").alias("n"))
    runs = F.sort_array(F.collect_list(F.when(F.col("activity").isNotNull(), F.struct("activity", "n"))))
    return counted.groupBy("user_id").agg(
        F.max("login_date").alias("login_date"),
        F.flatten(F.transform(runs, lambda run: F.array_repeat(run["activity"], run["n"]))).alias("activities"),
    )


def user_activity_text_lines(result: DataFrame) -> DataFrame:
    """``user_id<TAB>login_date<TAB>a, b, `` lines; carries ``user_id`` for ordered output."""
    line = F.concat_ws("\t", "user_id", text_or_empty("login_date"), list_with_trailing_separators("activities"))
    return result.select("user_id", line.alias("line"))


_DAY = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"

VISITS_PER_PAGE_SQL = "SELECT page, count(*) AS n_visits, count(DISTINCT user_id) AS n_users FROM page_visits GROUP BY page"
ACTION_COUNTS_PER_USER_SQL = """SELECT user_id, action, count(*) AS n FROM page_visits
WHERE user_id IS NOT NULL GROUP BY user_id, action"""
FIRST_AND_LAST_VISIT_PER_USER_SQL = """SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_visits
FROM page_visits WHERE user_id IS NOT NULL GROUP BY user_id"""
LOGIN_DAYS_PER_USER_SQL = f"""SELECT user_id, count(DISTINCT {_DAY}) AS n_days, max({_DAY}) AS last_login
FROM page_visits WHERE user_id IS NOT NULL AND action = 'login' GROUP BY user_id"""
DAILY_ACTIVE_USERS_SQL = f"""SELECT {_DAY} AS day, count(*) AS n_visits, count(DISTINCT user_id) AS n_users
FROM page_visits GROUP BY 1"""
PAGE_TRANSITIONS_SQL = """
SELECT from_page, to_page, count(*) AS n FROM (
  SELECT page AS from_page, lead(page) OVER (PARTITION BY user_id ORDER BY ts, page) AS to_page
  FROM (SELECT DISTINCT * FROM page_visits WHERE user_id IS NOT NULL)
) WHERE to_page IS NOT NULL GROUP BY 1, 2
"""
VISIT_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM page_visits WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session FROM d),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_visits,
       count(DISTINCT page) AS n_pages
FROM s GROUP BY user_id, sid
"""
SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT {_DAY.replace("ts", "session_start")} AS day, n_visits AS v,
                  (epoch_us(session_end) - epoch_us(session_start)) // 1000000 AS s FROM ({VISIT_SESSIONS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY s) AS i, row_number() OVER (PARTITION BY day ORDER BY v) AS k,
             count(*) OVER (PARTITION BY day) AS n FROM s)
SELECT day, count(*) AS n_sessions,
       {", ".join(f"min({c}) FILTER (WHERE 100 * {i} >= {p} * n) AS {name}_p{p}"
                  for c, i, name in (("s", "i", "seconds"), ("v", "k", "visits")) for p in (50, 90, 99))}
FROM r GROUP BY day
"""
PURCHASE_FUNNEL_SQL = f"""
WITH a AS (SELECT user_id, {_DAY} AS day, action, ts FROM page_visits WHERE user_id IS NOT NULL),
v AS (SELECT user_id, day, min(ts) AS ts FROM a WHERE action = 'view' GROUP BY ALL),
c AS (SELECT a.user_id, a.day, min(a.ts) AS ts FROM a JOIN v USING (user_id, day) WHERE action = 'click' AND a.ts > v.ts GROUP BY ALL),
p AS (SELECT DISTINCT a.user_id, a.day FROM a JOIN c USING (user_id, day) WHERE action = 'purchase' AND a.ts > c.ts)
SELECT v.day, count(*) AS n_viewed, count(c.user_id) AS n_clicked, count(p.user_id) AS n_purchased
FROM v LEFT JOIN c USING (user_id, day) LEFT JOIN p USING (user_id, day) GROUP BY v.day
"""
PEAK_ACTIVE_USERS_SQL = f"""
WITH s AS (SELECT session_start AS a, session_end AS b FROM ({VISIT_SESSIONS_SQL})),
m AS (SELECT DISTINCT a AS moment FROM s UNION
      SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)) FROM s),
n AS (SELECT moment, (SELECT count(*) FROM s WHERE a <= moment AND moment <= b) AS n FROM m)
SELECT {_DAY.replace("ts", "moment")} AS day, max(n) AS peak_users, arg_min(moment, (-n, moment)) AS peak_at FROM n GROUP BY 1
"""
ROLLING_USERS_PER_PAGE_SQL = f"""
WITH v AS (SELECT DISTINCT page, user_id, {_DAY} AS d FROM page_visits WHERE user_id IS NOT NULL),
g AS (SELECT DISTINCT page, CAST(unnest(generate_series(d, least(d + 27, (SELECT max(d) FROM v)), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
u AS (SELECT g.page, day, user_id, bool_or(d > day - 7) AS week, bool_or(d <= day - 7 AND d > day - 14) AS before
      FROM g JOIN v ON v.page = g.page AND d BETWEEN day - 27 AND day GROUP BY ALL)
SELECT page, day, count(*) FILTER (WHERE week) AS users_7, count(*) AS users_28, count(*) FILTER (WHERE week AND before) AS users_back
FROM u GROUP BY ALL
"""
WEEKLY_VISITOR_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS week FROM page_visits WHERE user_id IS NOT NULL),
c AS (SELECT week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS n_users,
       count(*) / (SELECT count(*) FROM c z WHERE z.cohort_week = c.cohort_week AND z.week = z.cohort_week) AS share
FROM c GROUP BY cohort_week, week
"""
USER_ACTIVITY_SQL = f"""
SELECT user_id,
       CAST(max(CASE WHEN action = 'login' THEN {_DAY} END) AS VARCHAR) AS login_date,
       coalesce(list(action ORDER BY action) FILTER (WHERE action <> 'login'), []) AS activities
FROM page_visits WHERE user_id IS NOT NULL GROUP BY user_id
"""
LATEST_LOGIN_AND_ACTIVITY_COUNT_SQL = f"""
SELECT user_id, max(CASE WHEN action = 'login' THEN {_DAY} END) AS login_date,
       count(*) FILTER (WHERE action <> 'login') AS n_activities
FROM page_visits WHERE user_id IS NOT NULL GROUP BY user_id
"""
# Positions are stated up to the order of rows equal in (ts, page), which look the same.
USER_PAGE_VISIT_POSITIONS_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, page) AS position, ts, page
FROM page_visits WHERE user_id IS NOT NULL
"""
