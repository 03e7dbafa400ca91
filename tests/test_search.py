"""Literal needle search on lines and whole documents."""

from __future__ import annotations

from collections import Counter

import brute
import pytest
from plans import plan_text

from scriptorium.operators import search


def lines_df(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies, 1)], "paper_id bigint, body string")


def test_search_lines_fixture(spark):
    df = lines_df(spark, ["cat cat", "cat cat", "concatenate", "Cat"])
    assert {r["line"]: r["cnt"] for r in search.search_lines(df, "cat").collect()} == {"cat cat": 2, "concatenate": 1}
    assert search.search_line_total(df, "cat").collect()[0]["matching_lines"] == 3


def test_empty_needle_matches_every_line(spark):
    df = lines_df(spark, ["x", "", None, "a\nb"])
    got = Counter(r["line"] for r in search.matching_lines(df, "").collect())
    assert got == Counter({"x": 1, "": 2, "a": 1, "b": 1})


def test_matching_lines_cut_at_every_break(spark):
    df = lines_df(spark, ["the a\r\nno\rthe b\nthe\n", "nothing here", None])
    got = Counter((r["paper_id"], r["line"]) for r in search.matching_lines(df, "the", keep=["paper_id"]).collect())
    want = Counter((i, line) for i, b in enumerate(["the a\r\nno\rthe b\nthe\n", "nothing here", None], 1)
                   for line in brute.lines(b) if "the" in line)
    assert got == want


def test_search_line_total_empty_input(spark):
    empty = spark.createDataFrame([], "paper_id bigint, body string")
    assert search.search_line_total(empty, "x").collect()[0]["matching_lines"] == 0


def test_occurrences_fixture(spark):
    df = spark.createDataFrame([("1", "aaaaa"), ("aa", "b"), ("3", None)], "paper_id string, body string")
    got = {r["paper_id"]: r["cnt"] for r in search.occurrences(df, "aa", keep=["paper_id"]).collect()}
    assert got == {"1": 2, "aa": 0, "3": 0}
    demo = spark.createDataFrame([("1", "hellokhellosdajfkohello")], "paper_id string, body string")
    assert search.occurrences(demo, "hello", keep=["paper_id"]).collect()[0]["cnt"] == 3


def test_occurrences_non_ascii_and_breaks(spark):
    bodies = ["é the\nthe", "théthe", "ΣΣΣΣ", "x\r\ny"]
    df = lines_df(spark, bodies)
    for needle in ["the", "ΣΣ", "\r\n", "é"]:
        got = {r["paper_id"]: r["cnt"] for r in search.occurrences(df, needle, keep=["paper_id"]).collect()}
        assert got == {i: brute.occurrences(b, needle) for i, b in enumerate(bodies, 1)}


def test_occurrence_total_cases(spark):
    df = spark.createDataFrame([("1", "a. ab a."), ("2", "A. a.")], "paper_id string, body string")
    assert [tuple(r) for r in search.occurrence_total(df, "a.").collect()] == [("a.", 3)]
    one = spark.createDataFrame([("1", "abc")], "paper_id string, body string")
    assert [tuple(r) for r in search.occurrence_total(one, "z").collect()] == [("z", 0)]
    empty = spark.createDataFrame([], "paper_id string, body string")
    assert search.occurrence_total(empty, "z").collect() == []


def test_empty_needle_rejected_for_counts(spark):
    df = lines_df(spark, ["x"])
    with pytest.raises(ValueError):
        search.occurrences(df, "")
    with pytest.raises(ValueError):
        search.occurrence_total(df, "")


def test_top_documents_one_row_per_record(spark):
    rows = [
        (1, "f1", 1, "the the the"),
        (1, "f1", 1, "the the the"),  # an exact re-delivery of the row above
        (2, "f1", 2, "the the"),
        (3, "f2", 1, "the the"),
        (4, "f2", 2, "none"),
        (5, "f0", 9, None),
    ]
    df = spark.createDataFrame(rows, "paper_id bigint, source_file string, line_no bigint, body string")
    got = [tuple(r) for r in search.top_documents(df, "the", 10).collect()]
    assert got == [("f1", 1, 1, 3), ("f1", 2, 2, 2), ("f2", 1, 3, 2)]


def test_whole_text_filter_reaches_the_scan(spark, scratch):
    df = lines_df(spark, ["the cat", "dog"])
    df.write.parquet(str(scratch / "p"))
    plan = plan_text(search.search_lines(spark.read.parquet(str(scratch / "p")), "cat"))
    assert "StringContains" in plan and "PushedFilters" in plan


def test_filter_contains_on_a_lines_table(spark):
    lines = spark.createDataFrame([("the cat",), ("Cat",), (None,), ("",), ("concatenate",)], "line string")
    assert sorted(r["line"] for r in search.filter_contains(lines, "cat").collect()) == ["concatenate", "the cat"]
    assert search.filter_contains(lines, "").count() == 5


def test_titles_containing_with_counts(spark):
    titles = spark.createDataFrame([("The Cat", 1), ("the dog", 2), ("the dog", 2), (None, 3), ("bathe", 4)],
                                   "title string, paper_id bigint")
    counts = spark.createDataFrame([(2, 5), (9, 1)], "cited_id bigint, cnt bigint")
    got = sorted(tuple(r) for r in search.titles_containing(titles, counts, "the").collect())
    assert got == [(2, "the dog", 5), (2, "the dog", 5), (4, "bathe", 0)]
