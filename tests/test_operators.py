"""Operators against brute-force Python versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from keyfold.functions.parse import integer_reason, parse_decimal, parse_integer
from keyfold.functions.text import space_pieces, utf16_length, whitespace_tokens, word_tokens
from keyfold.operators.graph import pagerank
from keyfold.operators.ids import dense_ids
from keyfold.operators.join import attach_list, key_presence
from keyfold.operators.sequence import consecutive_pairs, gap_sessions, positions_within_key, prior_running_max
from keyfold.operators.sketch import approx_distinct

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)
SECOND = 1_000_000


def visits_rows(seed=5, n=400):
    """Made-up visits: one heavy key, ties on time, identical rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        user = "hot" if rng.random() < 0.4 else f"u{rng.randint(1, 8)}"
        ts = T0 + dt.timedelta(seconds=rng.choice([0, 5, 5, 60, 61, 1800, 1801, 3600, 7200]) * rng.randint(0, 6))
        rows.append((user, ts, rng.choice(["/a", "/b", "/c", "/A"])))
    rows += rows[:10]
    return rows


def test_consecutive_pairs_match_sorted_scan(spark):
    rows = visits_rows()
    df = spark.createDataFrame(rows, "user_id string, ts timestamp, page string")
    got = sorted(tuple(r) for r in consecutive_pairs(df, "user_id", "ts", "page", bucket_micros=45 * SECOND).collect())
    want = []
    for user, grp in groupby(sorted(rows), key=lambda r: r[0]):
        g = list(grp)
        want += [(user, a[2], b[2]) for a, b in zip(g, g[1:])]
    assert got == sorted(want)


def test_gap_sessions_match_sorted_scan(spark):
    rows = visits_rows(seed=9)
    df = spark.createDataFrame(rows, "user_id string, ts timestamp, page string")
    gap = 30 * 60 * SECOND
    out = gap_sessions(df, "user_id", "ts", gap, bucket_micros=20 * 60 * SECOND)
    got = sorted((r.user_id, r.ts, r.page, r.session_start) for r in out.collect())
    want = []
    for user, grp in groupby(sorted(rows), key=lambda r: r[0]):
        start, prev = None, None
        for r in grp:
            if prev is None or (r[1] - prev).total_seconds() > 1800:
                start = r[1]
            want.append((user, r[1], r[2], start))
            prev = r[1]
    assert got == sorted(want)


def test_prior_running_max_matches_quadratic_scan(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        arrived = T0 + dt.timedelta(seconds=rng.randint(0, 4000))
        rows.append((rng.choice(["s1", "s2"]), arrived - dt.timedelta(seconds=rng.choice([0, 10, 3700, 9000])), arrived))
    df = spark.createDataFrame(rows, "server string, ts timestamp, received_at timestamp")
    out = prior_running_max(df, "server", "received_at", "ts", "seen", bucket_micros=300 * SECOND)
    got = sorted((r.server, r.ts, r.received_at, r.seen) for r in out.collect())
    want = []
    for s, ts, rx in rows:
        earlier = [t for s2, t, rx2 in rows if s2 == s and rx2 < rx]
        want.append((s, ts, rx, max(earlier) if earlier else None))
    assert got == sorted(want, key=lambda r: (r[0], r[1], r[2], r[3] or T0))


def test_tokenizers(spark):
    lines = ["a  b\ta ", "", "   ", "x\x0by z\x0c", " a  b ", "\U0001F600\U0001F600 ab"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    out = df.select(word_tokens("line").alias("w"), whitespace_tokens("line").alias("s"), space_pieces("line").alias("p")).collect()
    assert [r.w for r in out] == [["a", "b", "a"], [], [], ["x\x0by", "z"], ["a", "b"], ["\U0001F600\U0001F600", "ab"]]
    assert [r.s for r in out] == [["a", "b", "a"], [], [], ["x", "y", "z"], ["a", "b"], ["\U0001F600\U0001F600", "ab"]]
    java_split = [["a", "", "b\ta"], [""], [], ["x\x0by", "z\x0c"], ["", "a", "", "b"], ["\U0001F600\U0001F600", "ab"]]
    assert [r.p for r in out] == java_split
    lengths = df.select(utf16_length("line").alias("n")).collect()
    assert [r.n for r in lengths] == [7, 0, 3, 6, 6, 7]


def test_number_parsing(spark):
    values = [" 42", "-7", "7.5", "NA", "−5", "", None, "9999", "99999999999999999999", " 1.25 ", "1.", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(parse_integer("v").alias("i"), parse_decimal("v").alias("d"), integer_reason("v", "v").alias("r")).collect()
    assert [r.i for r in out] == [42, -7, None, None, None, None, None, 9999, None, None, None, None]
    assert [None if r.d is None else float(r.d) for r in out] == [42.0, -7.0, 7.5, None, None, None, None, 9999.0, 99999999999999999999.0, 1.25, None, None]
    assert out[8].r == "v: out of 64-bit range" and out[6].r == "v: missing" and out[0].r is None


def test_attach_list_full_outer_without_multiplying(spark):
    ent = spark.createDataFrame(
        [("c1", "Ann", "30"), ("c1", "Ann", "31"), ("c1", "Ann", "31"), ("c2", None, "9"), (None, "Nobody", "1")],
        "user_id string, name string, age string",
    )
    det = spark.createDataFrame(
        [("c1", "p2", "Ink"), ("c1", "p1", "Pen"), ("c3", "p1", None), ("c3", "p0", "Cap"), (None, "p9", "Lost")],
        "user_id string, product_id string, product string",
    )
    out = {r.user_id: (r.name, r.age, r.items) for r in attach_list(ent, det, "user_id", ["name", "age"], "product", "items", ["product_id"]).collect()}
    assert out == {"c1": ("Ann", "31", ["Pen", "Ink"]), "c2": (None, "9", []), "c3": (None, None, ["Cap", None])}
    dropped = attach_list(ent, det, "user_id", ["name"], "product", "items", ["product_id"], keep_null_items=False)
    assert {r.user_id: r.items for r in dropped.collect()}["c3"] == ["Cap"]


def test_key_presence(spark):
    a = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    b = spark.createDataFrame([("y",), ("y",), ("z",)], "k string")
    out = {r.k: (r.has_a, r.has_b) for r in key_presence("k", {"a": a, "b": b}).collect()}
    assert out == {"x": (True, False), "y": (True, True), "z": (False, True)}


def test_dense_ids_are_a_permutation(spark):
    df = spark.range(0, 5000, numPartitions=7).select(F.concat(F.lit("k"), (F.col("id") % 1234).cast("string")).alias("k"))
    ids = dense_ids(df, "k")
    got = sorted(r.idx for r in ids.collect())
    assert got == list(range(1234))
    assert ids.select("k").distinct().count() == 1234


def test_positions_within_key_match_sorted_numbering(spark):
    rows = visits_rows(seed=21)
    df = spark.createDataFrame(rows, "user_id string, ts timestamp, page string")
    out = positions_within_key(df, "user_id", "ts", ("page",), bucket_micros=40 * SECOND)
    got = sorted((r.user_id, r.position, r.ts, r.page) for r in out.collect())
    want = []
    for user, grp in groupby(sorted(rows), key=lambda r: r[0]):
        want += [(user, i + 1, r[1], r[2]) for i, r in enumerate(grp)]
    assert got == sorted(want)


def visits_with_copies(seed=33):
    """Made-up visits with an extra column, exact copies, and rows differing only in action."""
    rows = [(u, ts, p, "view") for u, ts, p in visits_rows(seed=seed)]
    rows += [(u, ts, p, "click") for u, ts, p, _ in rows[:15]]
    rows += [(u, ts, p, None) for u, ts, p, _ in rows[20:25]]
    return rows + rows[:30]


def test_pairs_and_sessions_drop_exact_copies(spark):
    rows = visits_with_copies()
    df = spark.createDataFrame(rows, "user_id string, ts timestamp, page string, action string")
    distinct = sorted(set(rows), key=lambda r: (r[0], r[1], r[2], r[3] or ""))

    pairs = consecutive_pairs(df, "user_id", "ts", "page", bucket_micros=45 * SECOND, distinct_rows=True)
    want_pairs = []
    for user, grp in groupby(sorted(distinct, key=lambda r: (r[0], r[1], r[2])), key=lambda r: r[0]):
        g = list(grp)
        want_pairs += [(user, a[2], b[2]) for a, b in zip(g, g[1:])]
    assert sorted(tuple(r) for r in pairs.collect()) == sorted(want_pairs)

    gap = 30 * 60 * SECOND
    out = gap_sessions(df, "user_id", "ts", gap, bucket_micros=20 * 60 * SECOND, distinct_rows=True)
    got = sorted((r.user_id, r.ts, r.page, r.action or "", r.session_start) for r in out.collect())
    want = []
    for user, grp in groupby(sorted(distinct, key=lambda r: (r[0], r[1])), key=lambda r: r[0]):
        start, prev = None, None
        for r in grp:
            if prev is None or (r[1] - prev).total_seconds() > 1800:
                start = r[1]
            want.append((user, r[1], r[2], r[3] or "", start))
            prev = r[1]
    assert got == sorted(want)


def test_numbers_followed_by_a_line_break_are_rejected(spark):
    rows = spark.createDataFrame([("5\n",), ("5\r",), ("5.5\n",), (" 5 ",)], "v string")
    got = rows.select(parse_integer("v").alias("i"), parse_decimal("v").isNotNull().alias("d")).collect()
    assert [(r.i, r.d) for r in got] == [(None, False), (None, False), (None, False), (5, True)]


def test_approx_distinct_counts_the_empty_value(spark):
    rows = spark.createDataFrame([("",), ("a",), ("-",), ("a",), (None,)], "v string")
    assert rows.select(approx_distinct("v")).first()[0] == 3


def test_pagerank_refuses_unfinished_scores(spark):
    nodes = spark.createDataFrame([(n,) for n in "abc"], "node string")
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "b", 1)], "src string, dst string, weight int")
    with pytest.raises(RuntimeError, match="after 2 steps"):
        pagerank(nodes, edges, max_steps=2)


def test_pagerank_is_the_same_without_a_broadcast(spark):
    rng = random.Random(8)
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(30)], "node string")
    rows = [(f"n{rng.randrange(25)}", f"n{rng.randrange(30)}", rng.randrange(1, 5)) for _ in range(120)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight int")
    wide, narrow = (
        {r.node: r.score for r in pagerank(nodes, edges, tol=1e-6, max_broadcast_nodes=most).collect()} for most in (0, 100)
    )
    assert wide.keys() == narrow.keys() and all(wide[n] == pytest.approx(narrow[n]) for n in wide)
