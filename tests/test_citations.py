"""Citation counts, title joins, the tagged union, top cited and PageRank."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from scriptorium.operators import citations as cit
from scriptorium.operators import graph, joins
from scriptorium.plans import compositions


def edges(spark, rows):
    return spark.createDataFrame(rows, "citing_id bigint, cited_id bigint")


def test_in_degree_counts_repeats_loops_and_null_group(spark):
    e = edges(spark, [(1, 7), (1, 7), (7, 7), (2, 8), (3, None), (4, None)])
    got = {r["cited_id"]: r["cnt"] for r in cit.citation_counts(e).collect()}
    assert got == {7: 3, 8: 1, None: 2}
    assert sum(got.values()) == 6


def test_text_ids_stay_distinct(spark):
    e = spark.createDataFrame([("1", "7"), ("1", "7"), ("7", "7"), ("2", "007"), ("3", "7,8"), ("4", "")],
                              "citing_id string, cited_id string")
    got = {r["cited_id"]: r["cnt"] for r in cit.citation_counts(e).collect()}
    assert got == {"7": 3, "007": 1, "7,8": 1, "": 1}


def test_reference_counts_include_null_targets(spark):
    e = edges(spark, [(1, 7), (1, None), (2, 2)])
    assert {r["citing_id"]: r["cnt"] for r in cit.reference_counts(e).collect()} == {1: 2, 2: 1}


def test_paper_counts_and_dangling(spark):
    papers = spark.createDataFrame([(7,), (7,), (9,)], "paper_id bigint")
    e = edges(spark, [(1, 7), (1, 7), (2, 8), (3, None)])
    assert {r["paper_id"]: r["cnt"] for r in cit.paper_citation_counts(papers, e).collect()} == {7: 2, 9: 0}
    assert {r["cited_id"]: r["cnt"] for r in cit.dangling_citations(e, papers).collect()} == {8: 1}


def test_count_lines_null_id_is_empty_field(spark):
    e = edges(spark, [(1, 7), (2, None)])
    assert sorted(r["line"] for r in cit.count_lines(cit.citation_counts(e)).collect()) == ["\t1", "7\t1"]


def test_join_titles_fixture(spark):
    titles = spark.createDataFrame(
        [("Alpha", 1), ("Beta", 2), ("Delta", 4), ("Delta II", 4), ("Echo", 5), ("Echo II", 5)],
        "title string, paper_id bigint")
    counts = spark.createDataFrame([(1, 9), (3, 8), (4, 7), (6, 1), (6, 2)], "cited_id bigint, cnt bigint")
    assert [tuple(r) for r in joins.join_titles(titles, counts).collect()] == [("Alpha[1]", 9)]


def test_join_titles_null_title_and_repeated_rows(spark):
    titles = spark.createDataFrame([(None, 1), ("Twice", 2), ("Twice", 2), (" Pad ", 3)], "title string, paper_id bigint")
    e = edges(spark, [(9, 1), (9, 2), (9, 3), (8, 3)])
    got = {tuple(r) for r in joins.join_titles_to_citations(titles, e).collect()}
    assert got == {("[1]", 1), (" Pad [3]", 2)}


def test_join_one_to_one_drops_rather_than_multiplies(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "n")], "k bigint, x string")
    right = spark.createDataFrame([(1, "p"), (2, "q"), (3, "r"), (3, "s"), (4, "t")], "k bigint, y string")
    assert [tuple(r) for r in joins.join_one_to_one(left, right, "k", ["x"], ["y"]).collect()] == [(1, "a", "p")]


def test_tagged_union_keeps_all_rows(spark):
    titles = spark.createDataFrame([("T", 1), (None, 2), ("T", 1)], "title string, paper_id bigint")
    counts = spark.createDataFrame([(1, 5)], "cited_id bigint, cnt bigint")
    got = Counter(tuple(r) for r in joins.tagged_union(titles, counts).collect())
    assert got == Counter({("1", "T", 1): 2, ("2", "", 1): 1, ("1", "5", 2): 1})


def test_top_cited_titles_ranks_before_joining(spark):
    e = edges(spark, [(9, 1)] * 5 + [(9, 2)] * 4 + [(9, 3)] * 4 + [(9, 4)] * 1 + [(9, None)] * 9)
    titles = spark.createDataFrame([("One", 1), ("Two", 2), ("Two b", 2), ("Four", 4)], "title string, paper_id bigint")
    got = [tuple(r) for r in compositions.top_cited_titles(e, titles, 3).collect()]
    # 2 has two titles and 3 none, so only 1 of the top three is left; 4 is outside the top three.
    assert got == [("One[1]", 5)]


def test_top_cited_ties_by_id(spark):
    e = edges(spark, [(1, 5), (1, 3), (2, 5), (2, 3), (3, 4)])
    assert [tuple(r) for r in cit.top_cited(e, 2).collect()] == [(3, 2), (5, 2)]


def _pagerank_exact(rows, d=0.85):
    nodes = sorted({a for a, _ in rows} | {b for _, b in rows if b is not None})
    pos = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    links = [(a, b) for a, b in rows if b is not None]
    out = Counter(a for a, _ in links)
    m = np.zeros((n, n))
    for a, b in links:
        m[pos[b], pos[a]] += 1.0 / out[a]
    dangling = np.array([1.0 if out[v] == 0 else 0.0 for v in nodes])
    # r = (1-d)/N + d (M r + (dangling . r)/N); the ranks sum to one.
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {v: r[pos[v]] for v in nodes}


def test_pagerank_matches_linear_solve(spark):
    rows = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 2), (5, None), (2, 6), (6, 6), (7, 1)]
    got = {r["paper_id"]: r["rank"] for r in graph.pagerank(edges(spark, rows)).collect()}
    want = _pagerank_exact(rows)
    assert set(got) == set(want)
    for v, r in want.items():
        assert abs(got[v] - r) <= 1e-6 * r
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_rejects_bad_damping(spark):
    with pytest.raises(ValueError):
        graph.pagerank(edges(spark, [(1, 2)]), damping=1.0)


def test_tag_sources_generic_union(spark):
    a = spark.createDataFrame([("x", 1), ("y", None)], "k string, v bigint")
    b = spark.createDataFrame([(7, "seven")], "id bigint, name string")
    got = Counter(tuple(r) for r in joins.tag_sources((a, "k", "v"), (b, "id", "name")).collect())
    assert got == Counter({("x", "1", 1): 1, ("y", "", 1): 1, ("7", "seven", 2): 1})
    with pytest.raises(ValueError):
        joins.tag_sources()


def test_pagerank_without_broadcast_keeps_edges_in_place(spark):
    rows = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 2), (5, None), (2, 6), (6, 6), (7, 1)]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {r["paper_id"]: r["rank"] for r in graph.pagerank(edges(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    for v, r in _pagerank_exact(rows).items():
        assert abs(got[v] - r) <= 1e-6 * r
