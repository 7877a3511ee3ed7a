"""The substring index against a plain search, on lines made up here."""

from __future__ import annotations

import random

from keyfold.plans import search_jobs

from test_plans import plan

LINES = ["", " ", "a", "ab", "abab", "Gold", "golden Golden", "Marigold", "x\ny\u000b", "\U0001F600\U0001F601", "e\u0301\u00e9", "aaa" * 500]


def test_every_text_is_found_in_exactly_its_lines(spark, scratch_dir):
    rng = random.Random(1)
    lines = LINES + ["".join(rng.choices("ab \U0001F600", k=rng.randrange(12))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").repartition(3)
    search_jobs.write_substring_index(rows, f"{scratch_dir}/index")
    texts = {"".join(rng.choices("ab \U0001F600", k=n)) for n in (1, 2, 3, 4, 5, 7) for _ in range(12)}
    texts |= {"", "Gold", "old", "gold", "zzz", "Goldx", "\n", "\U0001F601", "\u0301", "a" * 1500, "a" * 1501, "golden Golden"}
    expected = {(t, i) for t in texts if t for i, line in enumerate(lines) if t in line}
    found = search_jobs.mentions(spark, f"{scratch_dir}/index", spark.createDataFrame([(t,) for t in [*texts, "old"]], "text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    for text in ["", "a", "ab", "Gold", "golden", "b\U0001F600a", "a" * 1500]:
        one = search_jobs.find_lines(spark, f"{scratch_dir}/index", text).collect()
        assert sorted(map(tuple, one)) == [(i, line) for i, line in enumerate(lines) if text in line]


def test_a_search_reads_only_matching_parts(spark, scratch_dir):
    rows = spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")
    search_jobs.write_substring_index(rows, f"{scratch_dir}/index")
    assert "In(piece, [Gol,old])" in plan(search_jobs.find_lines(spark, f"{scratch_dir}/index", "Gold"))
    assert "StringStartsWith(piece,Go)" in plan(search_jobs.find_lines(spark, f"{scratch_dir}/index", "Go"))
    many = search_jobs.mentions(spark, f"{scratch_dir}/index", spark.createDataFrame([("Gold",)], "text string"))
    assert "dynamicpruning" in plan(many)


def test_a_title_is_looked_up_by_one_piece_without_gathering_its_lines(spark, scratch_dir):
    # "Gold" and "gold" share most pieces; only lines with the looked-up piece and its next character reach the lines.
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(["Golf", "Gold", "bold", "Gold", None, ""])], "line_id long, line string")
    search_jobs.write_substring_index(rows, f"{scratch_dir}/index")
    found = search_jobs.mentions(spark, f"{scratch_dir}/index", spark.createDataFrame([("Gold",), (None,), ("Gold",)], "text string"))
    assert sorted(map(tuple, found.collect())) == [("Gold", 1), ("Gold", 3)]
    whole = plan(found).split("Union", 1)[-1]
    assert not [line for line in whole.splitlines() if "Aggregate" in line and "line_id" in line and "text" in line and "size" in line]
