"""Co-citation and lineage against plain Python over small graphs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from scriptorium.operators import cocitation
from scriptorium.operators.lineage import citation_lineage


def edges(spark, rows):
    return spark.createDataFrame(rows, "citing_id bigint, cited_id bigint").repartition(3)


def references(rows):
    lists: dict = {}
    for citing, cited in rows:
        if citing is not None and cited is not None:
            lists.setdefault(citing, set()).add(cited)
    return lists


def related(rows, n):
    shared = Counter(pair for cited in references(rows).values() for pair in permutations(cited, 2))
    by_paper: dict = {}
    for (a, b), count in shared.items():
        by_paper.setdefault(a, []).append((-count, b))
    return {(a, b, -count) for a, others in by_paper.items() for count, b in sorted(others)[:n]}


def graph():
    rng = random.Random(2)
    rows = [(rng.randrange(60), int(rng.paretovariate(0.7)) % 90) for _ in range(900)]
    # One paper cites everything, one is cited by all, some edges repeat, and some cite nothing known.
    return rows + [(500, i) for i in range(90)] + [(i, 7) for i in range(60)] + rows[:50] + [(3, None), (9, 9), (None, 4)]


@pytest.mark.parametrize("block", [3, 20, 256])
def test_related_papers(spark, monkeypatch, block):
    monkeypatch.setattr(cocitation, "BLOCK", block)
    rows = graph()
    assert {tuple(r) for r in cocitation.related_papers(edges(spark, rows), 4).collect()} == related(rows, 4)


def test_no_row_holds_a_whole_long_list(spark, monkeypatch):
    monkeypatch.setattr(cocitation, "BLOCK", 10)
    rows = cocitation.reference_blocks(edges(spark, [(1, i) for i in range(400)])).collect()
    assert max(len(r.lower) + len(r.upper or []) for r in rows) < 60
    pairs = Counter()
    for r in rows:
        pairs.update((min(a, b), max(a, b)) for a in r.lower for b in (r.upper or [x for x in r.lower if x > a]))
    assert len(pairs) == 400 * 399 / 2 and set(pairs.values()) == {1}


def test_related_papers_of_nothing(spark):
    assert cocitation.related_papers(edges(spark, [(1, 2), (2, None)])).collect() == []
    with pytest.raises(ValueError):
        cocitation.related_papers(edges(spark, []), 0)


def lineage(rows, paper):
    hops, last = {paper: 0}, {paper}
    while last:
        last = {a for a, b in rows if b in last and a is not None} - hops.keys()
        hops |= dict.fromkeys(last, max(hops.values()) + 1)
    return hops


def test_lineage_through_cycles_and_long_chains(spark):
    rows = [(i + 1, i) for i in range(8)] + [(0, 8), (5, 2), (5, 2), (5, 5), (20, 4), (None, 3), (30, 31), (6, None)]
    for paper in (0, 4, 30, 77):
        found = citation_lineage(edges(spark, rows), paper)
        assert {r.paper_id: r.hops for r in found.collect()} == lineage(rows, paper)
        assert found.columns == ["paper_id", "hops"]


def test_lineage_of_text_ids(spark):
    rows = spark.createDataFrame([("a b", "07"), ("x", "a b"), ("y", "7")], "citing_id string, cited_id string")
    assert {tuple(r) for r in citation_lineage(rows, "07").collect()} == {("07", 0), ("a b", 1), ("x", 2)}


def test_lineage_report_starts_at_the_most_cited_paper(spark, sf001):
    from scriptorium.plans import reports
    from scriptorium.sources.tables import Corpus

    rows = [tuple(r) for r in Corpus(spark, sf001).citations().collect()]
    counts = Counter(b for _, b in rows if b is not None)
    start = min(counts, key=lambda b: (-counts[b], b))
    citing: dict = {}
    for a, b in rows:
        citing.setdefault(b, set()).add(a)
    hops, last = {start: 0}, {start}
    while last:
        last = set().union(*(citing.get(b, set()) for b in last)) - hops.keys()
        hops |= dict.fromkeys(last, max(hops.values()) + 1)
    assert {r.paper_id: r.hops for r in reports.citation_lineage(spark, sf001).collect()} == hops
