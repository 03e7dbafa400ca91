"""Tokens, words, lines and trigrams on rows the tests build, including odd ones."""

from __future__ import annotations

from collections import Counter

import brute
import pytest
from plans import plan_text
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scriptorium.operators import index, text
from scriptorium.plans import compositions

# Made-up bodies with the awkward cases: every delimiter, CR/LF mixes, TABs,
# empty and NULL bodies, Greek with capital sigma, dotted capital I.
ODD_BODIES = [
    "The cat,the\tCAT.",
    "don't (3.14)",
    "\"cat\" end! a-b",
    "<É>|é:",
    "",
    None,
    "ΟΔΟΣ ΣΑ aΣ1 ΑΣ.Β",
    "İstanbul İİ",
    "a\r\nb c d\rx y z\n\nlast line here\r",
    "  lead and trail  ",
    "a b. c d",
    "x y\nz w",
]


def docs(spark, bodies, ids=None):
    ids = ids or list(range(1, len(bodies) + 1))
    return spark.createDataFrame(list(zip(ids, bodies)), "paper_id bigint, body string")


def test_word_count_fixture(spark):
    rows = [("The cat,the\tCAT.",), ("don't (3.14)",), ("\"cat\" end! a-b",), ("<É>|é:",), ("",), (None,)]
    df = spark.createDataFrame(rows, "body string")
    got = {r["word"]: r["cnt"] for r in text.word_count(df).collect()}
    assert got == {"the": 2, "cat": 2, "don": 1, "t": 1, "3": 1, "14": 1, "\"cat\"": 1, "end!": 1, "a-b": 1, "é": 2}


def test_word_stats_fixture(spark):
    df = spark.createDataFrame([("a A b",), ("b c",)], "body string")
    assert text.word_stats(text.word_count(df)).collect()[0].asDict() == {"total_words": 5, "unique_words": 3}
    empty = spark.createDataFrame([], "body string")
    assert text.word_stats(text.word_count(empty)).collect()[0].asDict() == {"total_words": 0, "unique_words": 0}


def test_unicode_lowercase_is_per_token(spark):
    got = [r["word"] for r in text.tokenize(docs(spark, ["ΟΔΟΣ ΣΑ aΣ1 ΑΣ.Β İt"]), keep=[]).collect()]
    # Final sigma at the end of a token, even when a cased letter follows a
    # full stop; dotted capital I becomes i plus a combining dot above.
    assert got == ["οδος", "σα", "aς1", "ας", "β", "i̇t"]


def test_tokens_match_brute_force(spark):
    got = Counter((r["paper_id"], r["word"]) for r in text.tokenize(docs(spark, ODD_BODIES), keep=["paper_id"]).collect())
    want = Counter((i, w) for i, b in enumerate(ODD_BODIES, 1) for w in brute.words(b))
    assert got == want


def test_body_lines_pieces(spark):
    df = docs(spark, ["a\r\nb\rc\n\nd\r", "", None, "one"])
    got = sorted((r["paper_id"], r["piece_no"], r["line"]) for r in text.body_lines(df, keep=["paper_id"]).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, ""), (1, 5, "d"), (1, 6, ""),
                   (2, 1, ""), (3, 1, ""), (4, 1, "one")]


def test_trigram_fixture(spark):
    df = spark.createDataFrame([("a b. c d",), ("a b c",), ("A b c",), ("a b",), ("x y\nz w",), ("",)], "body string")
    got = {r["trigram"]: r["cnt"] for r in text.trigram_counts(df).collect()}
    assert got == {"a b c": 2, "b c d": 1, "A b c": 1}


def test_trigram_demo_sentence(spark):
    df = spark.createDataFrame([("the Art of Map Reduce Programming",)], "body string")
    assert [r["trigram"] for r in text.trigrams(df).collect()] == [
        "the Art of", "Art of Map", "of Map Reduce", "Map Reduce Programming"]


def test_trigrams_match_brute_force(spark):
    got = Counter((r["paper_id"], r["trigram"]) for r in text.trigrams(docs(spark, ODD_BODIES), keep=["paper_id"]).collect())
    want = Counter((i, g) for i, b in enumerate(ODD_BODIES, 1) for g in brute.trigrams(b))
    assert got == want


def test_document_terms_keep_repeated_records(spark):
    df = docs(spark, ["Red red fox", "red hen", "fox", ""], ids=[2, 10, 2, 4])
    got = Counter((r["paper_id"], r["word"]) for r in text.document_terms(df, keep=["paper_id"]).collect())
    assert got == Counter({(2, "red"): 1, (2, "fox"): 2, (10, "red"): 1, (10, "hen"): 1})


def test_inverted_index_numeric_order_and_repeats(spark):
    df = docs(spark, ["Red red fox", "red hen", "fox", "", "red"], ids=[2, 10, 2, 4, 9])
    got = {r["word"]: r["paper_ids"] for r in index.inverted_index(df).collect()}
    assert got == {"red": "2,9,10", "fox": "2,2", "hen": "10"}


def test_term_and_document_frequencies(spark):
    df = docs(spark, ["a a b", "a", "b b"], ids=[1, 1, 2])
    tf = {(r["paper_id"], r["word"]): r["cnt"] for r in text.term_frequencies(df).collect()}
    assert tf == {(1, "a"): 3, (1, "b"): 1, (2, "b"): 2}
    dfreq = {r["word"]: r["records"] for r in text.document_frequency(df).collect()}
    assert dfreq == {"a": 2, "b": 2}


def test_top_words_ties_by_bytes(spark):
    df = spark.createDataFrame([("b a é c",), ("b a é",)], "body string")
    got = [(r["word"], r["cnt"]) for r in compositions.top_words(df, 3).collect()]
    assert got == [("a", 2), ("b", 2), ("é", 2)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab .,\n\r\tΣİ'x", max_size=40), min_size=1, max_size=6))
def test_counting_laws(spark, bodies):
    df = docs(spark, bodies)
    counts = text.word_count(df)
    stats = text.word_stats(counts).collect()[0]
    want = Counter(w for b in bodies for w in brute.words(b))
    assert stats["total_words"] == sum(want.values())
    assert stats["unique_words"] == len(want)
    tri = text.trigram_counts(df).collect()
    assert sum(r["cnt"] for r in tri) == sum(
        max(len(brute.tokens(line)) - 2, 0) for b in bodies for line in brute.lines(b))


def test_results_survive_repartitioning(spark):
    df = docs(spark, ODD_BODIES * 3)
    a = sorted(map(tuple, text.word_count(df).collect()))
    b = sorted(map(tuple, text.word_count(df.repartition(7)).collect()))
    assert a == b


@pytest.mark.parametrize("fn", [text.word_count, text.trigram_counts, text.document_frequency])
def test_plans_stay_in_the_jvm(spark, fn):
    plan = plan_text(fn(docs(spark, ["a b c d"])))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
