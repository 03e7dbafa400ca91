"""Input checks: self-citations, multiply titled papers, papers loaded as several records."""

from __future__ import annotations

from scriptorium.operators import validation


def test_self_citations(spark):
    e = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (3, 3), (4, None)], "citing_id bigint, cited_id bigint")
    assert sorted(tuple(r) for r in validation.self_citations(e).collect()) == [(1, 2), (3, 1)]


def test_title_variants(spark):
    t = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2), ("C", 2), ("c", 2), (None, 3), (None, 3), ("D", 4)],
                              "title string, paper_id bigint")
    got = sorted(tuple(r) for r in validation.title_variants(t).collect())
    assert got == [(1, 2, 1), (2, 3, 3), (3, 2, 0)]


def test_paper_revisions(spark):
    p = spark.createDataFrame([(1, "f", 1), (1, "f", 1), (1, "g", 7), (2, "f", 2), (2, "f", 2), (3, "f", 3)],
                              "paper_id bigint, source_file string, line_no bigint")
    assert sorted(tuple(r) for r in validation.paper_revisions(p).collect()) == [(1, 2, 3)]
