"""Random inputs against plain-Python statements of the parsing and search rules."""

from __future__ import annotations

import re

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scriptorium.operators import search, tally

COUNT = re.compile(r"[+-]?[0-9]+")


def python_count(line: str):
    """The count rule, stated plainly: text after the first TAB, trimmed of
    spaces, TABs and CRs, an optional sign and ASCII digits within 64 bits."""
    if "\t" not in line:
        return None
    text = line.split("\t", 1)[1].strip(" \t\r")
    if not COUNT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


lines = st.lists(st.text(alphabet="0123456789+-\t \r a9", max_size=24), min_size=1, max_size=12)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_count_parsing_matches_the_rule(spark, raw):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(raw, 1)],
                               "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r["cnt"] for r in tally.classify_counts(df).collect()}
    assert got == {i: python_count(line) for i, line in enumerate(raw, 1)}


texts = st.lists(st.one_of(st.none(), st.text(alphabet="ab\n\r ", max_size=30)), min_size=1, max_size=8)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts, st.sampled_from(["a", "ab", "aa", "b\n", " "]))
def test_needle_counts_match_python(spark, bodies, needle):
    df = spark.createDataFrame(list(enumerate(bodies, 1)), "paper_id bigint, body string")
    got = {r["paper_id"]: r["cnt"] for r in search.occurrences(df, needle, keep=["paper_id"]).collect()}
    assert got == {i: brute.occurrences(b, needle) for i, b in enumerate(bodies, 1)}
    lines = sorted(r["line"] for r in search.matching_lines(df, needle).collect())
    assert lines == sorted(line for b in bodies for line in brute.lines(b) if needle in line)
