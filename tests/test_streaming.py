"""Streaming jobs fed in two installments with a stop in between must equal the batch jobs."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from keyfold.plans import profile_jobs
from keyfold.plans import tables as batch
from keyfold.sources.tables import table_path
from keyfold.streaming import jobs
from keyfold.streaming.keyed_table import KeyedTable

from compare import assert_same_rows


def arrival_groups(spark, root, table, order, groups=4):
    """The table cut into ``groups`` consecutive ranges of ``order`` (arrival order for a
    timestamp), or into hash groups of a string ``order``."""
    df = spark.read.parquet(table_path(root, table))
    dtype = df.schema[order].dataType.simpleString()
    if dtype == "string":
        return [df.where(F.pmod(F.hash(order), F.lit(groups)) == i) for i in range(groups)]
    key = F.unix_micros(order) if dtype == "timestamp" else F.col(order)
    cut = df.select(key.alias("k")).approxQuantile("k", [i / groups for i in range(1, groups)], 0.0)
    bounds = [None, *cut, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key > lo)
        if hi is not None:
            cond = cond & (key <= hi)
        out.append(df.where(cond))
    return out


def run_in_installments(spark, root, table, order, scratch, start, groups=4, stop_every=2, newest_first=False):
    """Deliver the groups one file each, in order or the other way round, restarting the job after
    every ``stop_every`` files from the same checkpoint."""
    src = os.path.join(scratch, "src")
    parts = arrival_groups(spark, root, table, order, groups)
    for i, part in enumerate(reversed(parts) if newest_first else parts):
        part.coalesce(1).write.mode("append").parquet(src)
        if (i + 1) % stop_every == 0 or i + 1 == groups:
            for q in start(src):
                jobs.run_until_caught_up(q)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def paths(scratch_dir):
    return {k: os.path.join(scratch_dir, k) for k in ("out", "ckpt", "bad", "copy")}


def test_word_count_resumes(spark, sf001, scratch_dir, paths):
    run_in_installments(spark, sf001, "text_lines", "line_id", scratch_dir,
                        lambda src: [jobs.start_word_count(spark, src, paths["out"], paths["ckpt"], max_files_per_trigger=1)])
    assert_same_rows(rows(KeyedTable(spark, paths["out"], ["word"]).read()), rows(batch.word_count(spark, sf001)), "word count")


def test_requests_per_ip_resumes(spark, sf001, scratch_dir, paths):
    run_in_installments(spark, sf001, "access_logs", "received_at", scratch_dir,
                        lambda src: [jobs.start_requests_per_ip(spark, src, paths["out"], paths["ckpt"], max_files_per_trigger=1)])
    got = KeyedTable(spark, paths["out"], ["ip"]).read()
    assert got.count() == got.select("ip").distinct().count()
    assert_same_rows(rows(got), rows(batch.requests_per_ip(spark, sf001)), "requests per ip")


def test_sales_totals_resume_and_quarantine(spark, sf001, scratch_dir, paths):
    run_in_installments(spark, sf001, "channel_sales", "product_id", scratch_dir,
                        lambda src: list(jobs.start_sales_totals(spark, src, paths["out"], paths["ckpt"], paths["bad"], max_files_per_trigger=1)))
    got = KeyedTable(spark, paths["out"], ["product_id"]).read()
    assert_same_rows(rows(got), rows(batch.sales_totals(spark, sf001)), "sales totals")
    report = {(r.column_name): r.n_rejected for r in batch.quarantine_report(spark, sf001).where("table_name = 'channel_sales'").collect()}
    bad = spark.read.parquet(paths["bad"])
    assert bad.count() >= max(report.values())
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_user_activity_resumes(spark, sf001, scratch_dir, paths):
    run_in_installments(spark, sf001, "page_visits", "received_at", scratch_dir,
                        lambda src: [jobs.start_user_activity(spark, src, paths["out"], paths["ckpt"])])
    got = KeyedTable(spark, paths["out"], ["user_id"]).read()
    v = spark.read.parquet(table_path(sf001, "page_visits")).where("user_id IS NOT NULL")
    want = v.groupBy("user_id").agg(
        F.max(F.when(F.col("action") == "login", F.to_date("ts"))).alias("login_date"),
        F.count(F.when(F.col("action") != "login", 1)).alias("n_activities"),
    )
    assert_same_rows(rows(got), rows(want), "user activity")


def test_keyed_table_replaces_a_null_key(spark, paths):
    table = KeyedTable(spark, paths["out"], ["ip"])
    table.upsert(spark.createDataFrame([(None, 1), ("a", 1)], "ip string, n long"), 0)
    table.upsert(spark.createDataFrame([(None, 2)], "ip string, n long"), 1)
    assert sorted(rows(table.read()), key=str) == [("a", 1), (None, 2)]


@pytest.mark.parametrize("newest_first", [False, True])
def test_log_dedup_keeps_each_distinct_row_once(spark, sf001, scratch_dir, paths, newest_first):
    run_in_installments(spark, sf001, "access_logs", "received_at", scratch_dir,
                        lambda src: [jobs.start_log_dedup(spark, src, paths["out"], paths["ckpt"], max_files_per_trigger=1)],
                        newest_first=newest_first)
    got = spark.read.parquet(paths["out"])
    want = spark.read.parquet(table_path(sf001, "access_logs")).distinct()
    assert_same_rows(rows(got), rows(want), "dedup")


def test_visit_enrichment_keeps_every_visit(spark, sf001, scratch_dir, paths):
    profiles = spark.read.parquet(table_path(sf001, "user_profiles"))
    run_in_installments(spark, sf001, "page_visits", "received_at", scratch_dir,
                        lambda src: [jobs.start_visit_enrichment(spark, src, profiles, paths["out"], paths["ckpt"], paths["copy"])])
    got = spark.read.parquet(paths["out"])
    chosen = batch.one_profile_per_user(spark, sf001).select("user_id", "name", "city")
    visits = spark.read.parquet(table_path(sf001, "page_visits"))
    want = visits.join(chosen, "user_id", "left").select("user_id", "ts", "page", "action", "name", "city")
    assert_same_rows(rows(got), rows(want), "enrichment")


def test_visit_enrichment_splits_a_very_active_user(spark, paths, scratch_dir):
    """Visits made up for the test: nearly all are of one user."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    user = F.when(F.col("id") % 100 == 0, F.concat(F.lit("u"), "id")).otherwise("bot")
    visits = spark.range(0, 100_000, 1, 8).select(
        user.alias("user_id"), F.timestamp_seconds("id").alias("ts"), F.sha2(F.col("id").cast("string"), 256).alias("page"), F.lit("view").alias("action")
    )
    source = f"{scratch_dir}/busy-visits"
    visits.write.parquet(source)
    profiles = visits.select("user_id", F.lit("n").alias("name"), F.lit("1").alias("age"), F.lit("x").alias("gender"), F.lit("c").alias("city")).distinct()
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        query = jobs.start_visit_enrichment(spark, source, profiles, paths["out"], paths["ckpt"], paths["copy"])
        jobs.run_until_caught_up(query)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in query._jsq.explainInternal(False)
    assert spark.read.parquet(paths["out"]).where("city = 'c'").count() == 100_000


def test_windowed_requests_count_every_on_time_row(spark, sf001, scratch_dir, paths):
    final = paths["copy"]
    run_in_installments(spark, sf001, "access_logs", "received_at", scratch_dir,
                        lambda src: list(jobs.start_windowed_requests(spark, src, paths["out"], paths["ckpt"], final, max_files_per_trigger=1)))
    got = KeyedTable(spark, paths["out"], ["server", "window_start"]).read()
    closed = spark.read.parquet(final)
    assert closed.count() > 0
    assert closed.count() == closed.select("server", "window_start").distinct().count()
    assert closed.join(got, ["server", "window_start", "window_end", "n"], "left_anti").count() == 0
    logs = spark.read.parquet(table_path(sf001, "access_logs"))
    w = F.window("ts", "10 minutes")
    on_time = F.unix_micros("received_at") - F.unix_micros("ts") <= 6 * 3600 * 1_000_000
    bounds = logs.groupBy("server", w.start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_all"), F.count(F.when(on_time, 1)).alias("n_on_time")
    )
    joined = bounds.join(got, ["server", "window_start"], "left").fillna(0, ["n"])
    assert joined.where((F.col("n") < F.col("n_on_time")) | (F.col("n") > F.col("n_all"))).count() == 0
    assert got.count() == got.select("server", "window_start").distinct().count()


STREAMED = {
    "streaming_word_count": "WORD_COUNT_SQL",
    "streaming_requests_per_ip": "REQUESTS_PER_IP_SQL",
    "streaming_log_dedup": "DISTINCT_LOG_ROWS_SQL",
    "streaming_visit_enrichment": "ENRICHED_VISITS_SQL",
    "streaming_sales_totals": "SALES_TOTALS_SQL",
    "streaming_user_activity": "LATEST_LOGIN_AND_ACTIVITY_COUNT_SQL",
}


@pytest.mark.parametrize("name", sorted(STREAMED))
def test_streamed_tables_match_sql_on_odd_rows(spark, odd_root, name):
    from keyfold.plans import log_jobs, profile_jobs, sales_jobs, text_jobs, visit_jobs
    from keyfold.sources.tables import TABLE_NAMES
    from keyfold.streaming import tables as streamed

    from compare import duckdb_rows, spark_rows

    modules = (text_jobs, log_jobs, profile_jobs, sales_jobs, visit_jobs)
    sql = next(getattr(m, STREAMED[name]) for m in modules if hasattr(m, STREAMED[name]))
    cols, got = spark_rows(getattr(streamed, name)(spark, odd_root))
    want_cols, want = duckdb_rows(odd_root, sql, TABLE_NAMES)
    assert cols == want_cols
    assert_same_rows(got, want, name)


def test_continuously_triggered_query_keeps_up(spark, sf001, paths):
    q = jobs.start_requests_per_ip(
        spark, table_path(sf001, "access_logs"), paths["out"], paths["ckpt"], available_now=False, interval="1 second"
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = KeyedTable(spark, paths["out"], ["ip"]).read()
    assert_same_rows(rows(got), rows(batch.requests_per_ip(spark, sf001)), "continuous requests per ip")


def test_keyed_table_upserts_are_idempotent_on_replay(spark, scratch_dir):
    table = KeyedTable(spark, os.path.join(scratch_dir, "kt"), ["k"])
    assert table.read() is None
    assert table.read("k string, n bigint").count() == 0
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    second = spark.createDataFrame([("b", 5), ("c", 1)], "k string, n bigint")
    table.upsert(first, 0)
    table.upsert(second, 1)
    expected = [("a", 1), ("b", 5), ("c", 1)]
    assert sorted(tuple(r) for r in table.read().collect()) == expected
    # A replayed batch rebuilds its version from the same base instead of stacking on itself.
    table.upsert(second, 1)
    assert sorted(tuple(r) for r in table.read().collect()) == expected
    assert table.versions() == [1, 2]


def test_small_batches_write_only_their_own_keys(spark, scratch_dir):
    root = os.path.join(scratch_dir, "kt")
    table = KeyedTable(spark, root, ["k"], whole_every=3)
    for batch_id in range(5):
        table.upsert(spark.createDataFrame([("same", batch_id), (f"k{batch_id}", 0)], "k string, n bigint"), batch_id)
        assert spark.read.parquet(f"{root}/v={batch_id + 1:012d}").count() == 2
    assert sorted(rows(table.read())) == [*((f"k{i}", 0) for i in range(5)), ("same", 4)]


def test_spend_moves_with_changed_profiles(spark, odd_root, scratch_dir, paths):
    """After every delivery, in turns of purchases and profiles, the table equals the batch result of the rows so far."""
    sources = {name: os.path.join(scratch_dir, name) for name in ("purchases", "user_profiles")}
    parts = {name: spark.read.parquet(table_path(odd_root, name)).randomSplit([1.0] * 3, seed=5) for name in sources}
    for name, path in sources.items():
        parts[name][0].limit(0).coalesce(1).write.parquet(path)
    for turn in range(3):
        for name, path in sources.items():
            parts[name][turn].coalesce(2).write.mode("append").parquet(path)
            jobs.run_until_caught_up(jobs.start_spend_per_city(spark, *sources.values(), paths["out"], paths["ckpt"], max_files_per_trigger=1))
            expected = profile_jobs.spend_per_city(*[spark.read.parquet(path) for path in sources.values()])
            assert_same_rows(rows(jobs.spend_per_city(spark, paths["out"])), rows(expected), f"spend per city, turn {turn}")


def test_a_batch_that_runs_again_finds_the_same_table(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir, ["k"], whole_every=2)
    for batch in range(5):
        table.upsert(spark.createDataFrame([(batch % 3, batch)], "k int, v int"), batch)
    assert {tuple(r) for r in table.read("k int, v int", before_batch=3).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert table.read("k int, v int", before_batch=0).count() == 0
    assert {tuple(r) for r in table.read().collect()} == {(0, 3), (1, 4), (2, 2)}


def test_visits_without_purchase_are_reported_once(spark, sf001, scratch_dir, paths):
    run_in_installments(spark, sf001, "page_visits", "received_at", scratch_dir,
                        lambda src: [jobs.start_visits_without_purchase(spark, src, paths["out"], paths["ckpt"], max_files_per_trigger=1)])
    visits = spark.read.parquet(table_path(sf001, "page_visits"))
    last = visits.agg(F.max("ts")).first()[0]
    late = F.col("received_at") > F.col("ts") + F.expr("INTERVAL 6 HOURS")
    bought = visits.where("action = 'purchase'").select(F.col("user_id").alias("buyer"), F.col("ts").alias("at"), late.alias("late"))
    known = visits.where("user_id IS NOT NULL AND action != 'purchase'").withColumn("was_late", late)

    def alone(purchases):
        follows = F.expr("user_id = buyer AND at > ts AND at <= ts + INTERVAL 24 HOURS")
        return known.join(purchases, follows, "left_anti")

    columns = ["user_id", "ts", "page", "action"]
    got = Counter(rows(spark.read.parquet(paths["out"]).select(*columns)))
    must = Counter(rows(alone(bought).where(~F.col("was_late") & (F.col("ts") < F.lit(last - timedelta(hours=30)))).select(*columns)))
    may = Counter(rows(alone(bought.where("NOT late")).where(F.col("ts") <= F.lit(last - timedelta(hours=24))).select(*columns)))
    assert not must - got and not got - may and sum(must.values()) > 1000


def test_a_visit_of_a_busy_user_is_not_paired_with_each_purchase(spark, scratch_dir, paths):
    """One user visits and buys 20,000 times within a day; others do at the very edges of the following day."""
    src, hour = os.path.join(scratch_dir, "src"), 3600
    edges = [  # user, second, action
        ("equal", 5 * hour, "view"), ("equal", 5 * hour, "purchase"), ("edge", 5 * hour, "view"), ("edge", 29 * hour, "purchase"),
        ("past", 5 * hour, "view"), ("past", 29 * hour + 1, "purchase"), ("before", 5 * hour, "view"), ("before", 4 * hour, "purchase"),
        ("twice", 23 * hour, None), ("twice", 23 * hour, None), (None, 5 * hour, "view"), ("open", 55 * hour, "view"), (None, 80 * hour, "view"),
    ]
    busy = spark.range(40_000).selectExpr("'busy' user_id", "id * 2 second", "if(id % 2 = 0, 'view', 'purchase') action")
    visits = busy.union(spark.createDataFrame(edges, "user_id string, second long, action string"))
    visits = visits.selectExpr("user_id", "timestamp_seconds(second) ts", "'/' page", "action", "timestamp_seconds(second) received_at")
    visits.coalesce(1).write.parquet(src)
    query = jobs.start_visits_without_purchase(spark, src, paths["out"], paths["ckpt"])
    done = query.awaitTermination(60)
    query.stop()
    assert done
    got = Counter(rows(jobs.visits_without_purchase(spark, paths["out"]).select("user_id")))
    assert got == {("equal",): 1, ("past",): 1, ("before",): 1, ("twice",): 2}


def test_spend_of_many_users_is_added_up_together(spark, scratch_dir, paths):
    """300,000 users with one purchase each, half of them moving from one city to another by a greater profile."""
    sources = {name: os.path.join(scratch_dir, name) for name in ("purchases", "user_profiles")}
    users = spark.range(300_000).selectExpr("concat('u', id) user_id", "id")
    users.selectExpr("user_id", "'p' product_id", "'P' product", "'2' amount").write.parquet(sources["purchases"])
    profiles = users.selectExpr("user_id", "'a' name", "'1' age", "'f' gender", "'Old' city")
    profiles.union(users.where("id % 2 = 0").selectExpr("user_id", "'b'", "NULL", "NULL", "'New'")).write.parquet(sources["user_profiles"])
    query = jobs.start_spend_per_city(spark, *sources.values(), paths["out"], paths["ckpt"])
    done = query.awaitTermination(60)
    query.stop()
    assert done
    assert sorted(rows(jobs.spend_per_city(spark, paths["out"]))) == [("New", 150_000, 300_000), ("Old", 150_000, 300_000)]
