"""File to job to text output, compared exactly, on small hand-made inputs with edge cases.

Each case lists the input lines of each input file and the exact output lines in order.
"""

from __future__ import annotations

import glob
import os

import pytest

from keyfold.plans import load_jobs, runners

CASES = {
    "word_count": (runners.run_word_count, [["a  b\ta ", "", "A a,"]], ["A\t1", "a\t2", "a,\t1", "b\t1"]),
    "long_token_count": (runners.run_long_token_count, [[" one four four", "ab,c abc \U0001F600\U0001F600"]], ["Total count for token =\t4"]),
    "min_temperature_by_country": (
        runners.run_min_temperature_by_country,
        [["NO,2003,-12", "NO,2001,-12", "NO,1999,-2", "PE,2000,10", "PE,2005,9"]],
        ["NO\t2001\t-12", "PE\t2005\t9"],
    ),
    "average_rating_by_movie": (runners.run_average_rating_by_movie, [["1,x,80", "2,x,80", "3,x,81", "4,y,70,extra"]], ["x\t80.333336", "y\t70.0"]),
    "voter_count_by_gender": (
        runners.run_voter_count_by_gender,
        [["1,a,Female", "2,b,FEMALE", "3,c, Female", "4,d,Male", "5,e,F"]],
        ["No. of female voters are :\t2"],
    ),
    "voter_count_none": (runners.run_voter_count_by_gender, [["4,d,Male"]], []),
    "reviews_per_user": (runners.run_reviews_per_user, [["r10,x", "r9,y", "r10,x", ""]], ["\t1", "r10\t2", "r9\t1"]),
    "movies_in_genre": (
        runners.run_movies_in_genre,
        [["1,A,Dark Comedy|Drama,1995,extra", "2,B,comedy,1995", '3,"C, The",Comedy,1995']],
        ["1,A,Dark Comedy|Drama,1995,extra"],
    ),
    "genre_year_count": (
        runners.run_genre_year_count,
        [["1,A,Documentary|War,1995", "2,B,Documentary, 1995", "3,C,Documentary,1996", "4,D,Drama"]],
        ["Documentary_1995\t1"],
    ),
    "missing_genre_count": (runners.run_missing_genre_count, [["1,A,,1995", "2,B, ,1995", "3,C,(no genres listed),1995"]], ["Missing_Genres\t1"]),
    "titles_containing": (
        runners.run_titles_containing,
        [["1,Golden Hour,Drama,1990", "2,Golden Hour,War,2001", "3,Marigold,Drama,1992", "4,golden,War,1990"]],
        ["Golden Hour", "Golden Hour"],
    ),
    "all_genres_count": (
        runners.run_all_genres_count,
        [["1,A,Romance|War|Drama,1990", "2,B,Drama,1990", "3,C,Drama|Romance,1991"]],
        ["Drama_Romantic\t2"],
    ),
    "multi_source_word_count": (
        runners.run_multi_source_word_count,
        [[" a  b ", "", "   "], ["a\tb a"]],
        ["\t3", "a\t2", "a\tb\t1", "b\t1"],
    ),
    "user_activity": (
        runners.run_user_activity,
        [["u1,02/01/24", "u1,01/01/24", "u2,03/01/24"], ["u1,View", "u1,Buy", "u1,View", "u3,Click"]],
        ["u1\t02/01/24\tBuy, View, View, ", "u2\t03/01/24\t", "u3\t\tClick, "],
    ),
    "sales_totals": (
        runners.run_sales_totals,
        [["p1,2,20", "p1,2,20", "p2,1,5"], ["p1,-1,-10", "p3,4,8"]],
        ["p1\t3\t30", "p2\t1\t5", "p3\t4\t8"],
    ),
    "monthly_average_temperature": (
        runners.run_monthly_average_temperature,
        [["d1,Jan,10", "d2,Jan,20", "d3,Feb,0.125"], ["Jan,60", "Apr,1.005"]],
        ["Apr\t1.01", "Feb\t0.13", "Jan\t30.00"],
    ),
    "average_stock_price": (
        runners.run_average_stock_price,
        [["A,d1,10", "A,d2,15", "B,d1,10000000"], ["A,d1,1", "A,d2,999", "C,d1,5"]],
        ["A\t12.5", "B\t1.0E7", "C\tNaN"],
    ),
    "requests_per_ip": (
        runners.run_requests_per_ip,
        [["10.0.0.2,t,GET,/,200", "10.0.0.10,t,GET,/,500"], ["10.0.0.2,t,GET,/,200"]],
        ["10.0.0.10\t1", "10.0.0.2\t2"],
    ),
    "customer_purchase_history": (
        runners.run_customer_purchase_history,
        [["c1,Ann,30,F,Oslo", "c1,Ann,31,F,Rome", "c2,Bo,n/a,M,Lima"], ["c1,p2,Ink,5", "c1,p1,Pen,3", "c3,p1,Pen,3"]],
        ["c1\tAnn | 31 | F | Rome | Pen, Ink, ", "c2\tBo | n/a | M | Lima | ", "c3\t |  |  |  | Pen, "],
    ),
    "user_page_visits": (
        runners.run_user_page_visits,
        [
            ["u1,2024-01-01 10:05:00,/a,click", "u1,2024-01-01 10:00:00,/b,scroll", "u3,2024-01-01 11:00:00,/a,click"],
            ["u1,Ann,30,F,Oslo", "u2,Bo,41,M,Lima"],
        ],
        ["u1\tAnn | 30 | F | Oslo | /b, /a, ", "u2\tBo | 41 | M | Lima | ", "u3\t |  |  |  | /a, "],
    ),
    "user_post_sentiments": (
        runners.run_user_post_sentiments,
        [["u1,p1,fine,Positive", "u1,p2,fine,Positive", "u1,p3,good,not great,Neutral"], ["u1,Ann,30,F,Oslo"]],
        ["u1\tAnn | 30 | F | Oslo | Positive, Positive, not great, "],
    ),
}


def write_inputs(folder: str, inputs: list[list[str]]) -> list[str]:
    paths = []
    for i, lines in enumerate(inputs):
        path = os.path.join(folder, f"in{i}.txt")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
        paths.append(path)
    return paths


def read_output(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as f:
            lines.extend(f.read().split("\n")[:-1])
    return lines


@pytest.mark.parametrize("name", sorted(CASES))
def test_text_output(spark, scratch_dir, name):
    run, inputs, expected = CASES[name]
    paths = write_inputs(scratch_dir, inputs)
    out = os.path.join(scratch_dir, "out")
    run(spark, *paths, out)
    assert read_output(out) == expected


def test_replace_mode_overwrites(spark, scratch_dir):
    paths = write_inputs(scratch_dir, [["a b a"]])
    out = os.path.join(scratch_dir, "out")
    runners.run_word_count(spark, paths[0], out)
    runners.run_word_count(spark, paths[0], out)
    assert read_output(out) == ["a\t2", "b\t1"]


def test_fail_mode_refuses_existing_output(spark, scratch_dir):
    paths = write_inputs(scratch_dir, [["10.0.0.1,t,GET,/,200"], ["10.0.0.1,t,GET,/,200"]])
    out = os.path.join(scratch_dir, "out")
    runners.run_requests_per_ip(spark, paths[0], paths[1], out)
    with pytest.raises(Exception):
        runners.run_requests_per_ip(spark, paths[0], paths[1], out)
    assert read_output(out) == ["10.0.0.1\t2"]


def test_quarantine_keeps_rejected_rows_with_reason(spark, scratch_dir):
    paths = write_inputs(scratch_dir, [["1,x,80", "1,x", "1,x,8.5", "1,x, 80", "id,name,marks"]])
    out, bad = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "bad")
    runners.run_average_rating_by_movie(spark, paths[0], out, quarantine=bad)
    assert read_output(out) == ["x\t80.0"]
    rejected = {(r["rating"], r["reason"]) for r in spark.read.parquet(bad).collect()}
    assert rejected == {(None, "rating: missing"), ("8.5", "rating: not an integer"), ("marks", "rating: not an integer")}


REJECTS = {
    "min_temperature_by_country": (runners.run_min_temperature_by_country, [["A,1990,5", "A,1990,x"]], {"temp: not an integer": 1}),
    "average_rating_by_movie": (runners.run_average_rating_by_movie, [["1,x,80", "1,x"]], {"rating: missing": 1}),
    "sales_totals": (runners.run_sales_totals, [["p,1,2", "p,,2"], ["q,1,", "q,2,3"]], {"quantity: not an integer": 1, "revenue: not an integer": 1}),
    "monthly_average_temperature": (
        runners.run_monthly_average_temperature, [["d,Jan,1", "d,Jan,12C"], ["Jan,2", "Feb,NA"]], {"temp: not a decimal": 2}
    ),
    "average_stock_price": (runners.run_average_stock_price, [["S,d,1.5", "S,d,N/A"], ["S,d,x"]], {"value: not a decimal": 1}),
}


@pytest.mark.parametrize("name", sorted(REJECTS))
def test_rejected_rows_are_written_beside_the_output(spark, scratch_dir, name):
    run, inputs, expected = REJECTS[name]
    paths, out = write_inputs(scratch_dir, inputs), os.path.join(scratch_dir, "out")
    run(spark, *paths, out)
    assert {r["reason"]: r["count"] for r in spark.read.parquet(f"{out}-rejected").groupBy("reason").count().collect()} == expected
    run(spark, *paths, os.path.join(scratch_dir, "other"), quarantine=None)
    assert not os.path.exists(os.path.join(scratch_dir, "other-rejected"))


def test_a_new_load_takes_the_place_of_an_earlier_one(spark, sf0001, odd_root, scratch_dir):
    for root in (odd_root, sf0001):
        raw = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in load_jobs.NUMBERS}
        balance = {r.table_name: r for r in load_jobs.load_raw_tables(raw, scratch_dir).collect()}
        for name in raw:
            assert load_jobs.loaded_table(spark, scratch_dir, name).count() == balance[name].n_loaded
        rejected = load_jobs.loaded_table(spark, scratch_dir, "rejected")
        assert rejected.count() == sum(r.n_rejected for r in balance.values())


def test_wide_sums_do_not_wrap(spark, scratch_dir):
    paths = write_inputs(scratch_dir, [["p,1,2147483647"], ["p,1,1"]])
    out = os.path.join(scratch_dir, "out")
    runners.run_sales_totals(spark, paths[0], paths[1], out)
    assert read_output(out) == ["p\t2\t2147483648"]


def test_trailing_empty_field_counts_as_missing_genre(spark, scratch_dir):
    paths = write_inputs(scratch_dir, [["1,A,"]])
    out = os.path.join(scratch_dir, "out")
    runners.run_missing_genre_count(spark, paths[0], out)
    assert read_output(out) == ["Missing_Genres\t1"]


def test_malformed_records_fail_drop_or_stay(spark, scratch_dir):
    from keyfold.sources.text import read_delimited

    paths = write_inputs(scratch_dir, [["1,x,80", "2,y", ""]])
    cols = ("id", "name", "marks")
    kept = read_delimited(spark, paths[0], cols)
    assert [tuple(r) for r in kept.collect()] == [("1", "x", "80"), ("2", "y", None), ("", None, None)]
    dropped = read_delimited(spark, paths[0], cols, required=("name", "marks"), on_malformed="drop")
    assert [tuple(r) for r in dropped.collect()] == [("1", "x", "80")]
    failing = read_delimited(spark, paths[0], cols, required=("name", "marks"), on_malformed="fail")
    with pytest.raises(Exception, match="malformed record"):
        failing.collect()


def test_typed_records_parse_strictly(spark, scratch_dir):
    from pyspark.sql import types as T

    from keyfold.sources.text import read_delimited

    paths = write_inputs(scratch_dir, [["NO,2001, -12", "PE,2000,7.5", "SE,x,3", "FI,1999,4"]])
    schema = T.StructType([
        T.StructField("country", T.StringType()), T.StructField("year", T.LongType()), T.StructField("temp", T.LongType())
    ])
    kept = read_delimited(spark, paths[0], schema)
    assert [tuple(r) for r in kept.collect()] == [("NO", 2001, -12), ("PE", 2000, None), ("SE", None, 3), ("FI", 1999, 4)]
    dropped = read_delimited(spark, paths[0], schema, required=("year", "temp"), on_malformed="drop")
    assert [tuple(r) for r in dropped.collect()] == [("NO", 2001, -12), ("FI", 1999, 4)]
    with pytest.raises(Exception, match="malformed record"):
        read_delimited(spark, paths[0], schema, required=("temp",), on_malformed="fail").collect()


def test_fields_split_on_every_separator_without_quoting(spark, scratch_dir):
    from keyfold.sources.text import read_delimited

    paths = write_inputs(scratch_dir, [['3,"C, The",Comedy,1995', "a|b|c"]])
    rows = read_delimited(spark, paths[0], ("movie_id", "title", "genres", "year")).collect()
    assert tuple(rows[0]) == ("3", '"C', ' The"', "Comedy")
    piped = read_delimited(spark, paths[0], ("x", "y"), sep="|").collect()
    assert tuple(piped[1]) == ("a", "b")


def test_page_text_is_kept_as_written(spark, scratch_dir):
    paths = write_inputs(scratch_dir, [["u1,t1,/PAGE:x,click"], ["u1,Ann,30,F,Oslo"]])
    out = os.path.join(scratch_dir, "out")
    runners.run_user_page_visits(spark, paths[0], paths[1], out)
    assert read_output(out) == ["u1\tAnn | 30 | F | Oslo | /PAGE:x, "]


def test_command_line_runs_a_job(spark, scratch_dir):
    from keyfold.__main__ import main

    paths = write_inputs(scratch_dir, [["p1,2,20", "p1,x,1"], ["p2,1,5"]])
    out, bad = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "bad")
    assert main(["run", "sales_totals", paths[0], paths[1], out, "--quarantine", bad]) == 0
    assert read_output(out) == ["p1\t2\t20", "p2\t1\t5"]
    assert spark.read.parquet(bad).count() == 1


def test_quarantine_report_runner_writes_rejected_rows(spark, odd_root, scratch_dir):
    out, bad = os.path.join(scratch_dir, "report"), os.path.join(scratch_dir, "bad")
    runners.run_quarantine_report(spark, odd_root, out, bad)
    report = {(r.table_name, r.column_name): r.n_rejected for r in spark.read.parquet(out).collect()}
    rows = spark.read.parquet(bad)
    counted = {(r.table_name, r.column_name): r["count"] for r in rows.groupBy("table_name", "column_name").count().collect()}
    assert {k: v for k, v in report.items() if v} == counted
    assert rows.where("reason IS NULL OR record IS NULL").count() == 0


def test_classifier_runner_reports_accuracy(spark, sf001, scratch_dir):
    out, report = os.path.join(scratch_dir, "pred"), os.path.join(scratch_dir, "report")
    accuracy = runners.run_post_sentiment_classifier(spark, sf001, out, report)
    assert accuracy >= 0.8
    assert spark.read.parquet(out).columns == ["post_id", "predicted"]


def test_command_line_runs_a_table_job_with_two_outputs(spark, sf001, scratch_dir):
    from keyfold.__main__ import main

    out, report = os.path.join(scratch_dir, "pred"), os.path.join(scratch_dir, "report")
    assert main(["run", "post_sentiment_classifier", sf001, out, report]) == 0
    assert spark.read.json(report).first()["accuracy"] >= 0.8
