"""Count-file lines: splitting, strict parsing, quarantine, merging and top N."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scriptorium.operators import ranking, tally

# Made-up count-file lines covering every malformed shape.
LINES = [
    "k\tv",
    "k2\ta\tb",
    "notab",
    "",
    "\tv",
    "q\t\"x\"",
    "a\t+5",
    "b\t-007",
    "c\t 12 \r",
    "d\t5.0",
    "e\tabc",
    "f\t",
    "g\t99999999999999999999",
    "h\t9223372036854775807",
    "i\t5\t",
    "j\t5\t6",
    "007\t1",
    "7\t2",
    "a\t0",
    "a\t-1",
    "A\t3",
    "a \t4",
]


def lines_df(spark, lines=LINES):
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)],
                                 "file_name string, line_no bigint, line string")


def test_tally_pairs_split_at_first_tab(spark):
    got = [(r["key"], r["value"]) for r in tally.tally_pairs(lines_df(spark, LINES[:6])).orderBy("line_no").collect()]
    assert got == [("k", "v"), ("k2", "a\tb"), ("notab", ""), ("", ""), ("", "v"), ("q", "\"x\"")]


def test_parse_counts_and_quarantine_partition_the_lines(spark):
    df = lines_df(spark)
    good = {r["line_no"]: (r["item"], r["cnt"]) for r in tally.parse_counts(df).collect()}
    bad = {r["line_no"]: r["line"] for r in tally.malformed_counts(df).collect()}
    assert set(good) | set(bad) == set(range(1, len(LINES) + 1)) and not set(good) & set(bad)
    assert good[7] == ("a", 5) and good[8] == ("b", -7) and good[9] == ("c", 12)
    assert good[14] == ("h", 9223372036854775807) and good[15] == ("i", 5)
    assert good[17] == ("007", 1) and good[18] == ("7", 2)
    assert {LINES[i - 1] for i in bad} == {"k\tv", "k2\ta\tb", "notab", "", "\tv", "q\t\"x\"", "d\t5.0", "e\tabc",
                                          "f\t", "g\t99999999999999999999", "j\t5\t6"}


def test_tally_totals_compare_items_exactly(spark):
    got = {r["item"]: r["cnt"] for r in tally.tally_totals(lines_df(spark)).collect()}
    assert got["a"] == 5 + 0 - 1 and got["A"] == 3 and got["a "] == 4
    assert got["007"] == 1 and got["7"] == 2


def test_tally_totals_overflow_is_an_error(spark):
    df = lines_df(spark, ["x\t9223372036854775807", "x\t1"])
    with pytest.raises(PySparkException):
        tally.tally_totals(df).collect()


def test_top_items_sums_before_ranking(spark):
    df = lines_df(spark, ["a\t5", "b\t4", "b\t4"])
    assert [tuple(r) for r in tally.top_items(df, 1).collect()] == [("b", 8)]


def test_top_n_ties_and_order(spark):
    counts = spark.createDataFrame([("c", 200), ("a", 300), ("b", 200), ("d", 1)], "item string, cnt bigint")
    assert [tuple(r) for r in ranking.top_n(counts, 2).collect()] == [("a", 300), ("b", 200)]
    assert [tuple(r) for r in ranking.top_n(counts, 2, ascending=True).collect()] == [("b", 200), ("a", 300)]
    signed = spark.createDataFrame([("a", -1), ("b", 0), ("c", None)], "item string, cnt bigint")
    assert [tuple(r) for r in ranking.top_n(signed, 10).collect()] == [("b", 0), ("a", -1)]


def test_top_n_rejects_non_positive_n(spark):
    counts = spark.createDataFrame([("a", 1)], "item string, cnt bigint")
    for n in (0, -3):
        with pytest.raises(ValueError):
            ranking.top_n(counts, n)


def test_sort_by_key_byte_order(spark):
    pairs = spark.createDataFrame([("a", "2"), ("9", ""), ("é", ""), ("B", ""), ("10", ""), ("a", "1"), ("a", "1")],
                                  "key string, value string")
    got = [tuple(r) for r in ranking.sort_by_key(pairs).collect()]
    assert got == [("10", ""), ("9", ""), ("B", ""), ("a", "1"), ("a", "1"), ("a", "2"), ("é", "")]


def test_parse_count_rejects_non_ascii_digits(spark):
    from scriptorium.functions.numbers import parse_count

    df = spark.createDataFrame([("٣",), ("１２",), ("+",), ("-0",)], "v string")
    assert [r[0] for r in df.select(parse_count(F.col("v"))).collect()] == [None, None, None, 0]


def test_partial_sums_beyond_64_bits_do_not_fail(spark):
    import itertools

    from pyspark.errors import ArithmeticException
    from scriptorium.operators.ranking import sum_by_key

    most = 2**63 - 1
    for order in itertools.permutations([most, 1, -5]):
        counts = spark.createDataFrame([("a", c) for c in order], "item string, cnt long").coalesce(1)
        assert sum_by_key(counts).first()["cnt"] == most - 4
    with pytest.raises(ArithmeticException):
        sum_by_key(spark.createDataFrame([("a", most), ("a", 1)], "item string, cnt long")).collect()
