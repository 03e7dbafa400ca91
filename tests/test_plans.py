"""The physical plans have the shape the operators rely on at scale."""

from __future__ import annotations

import re

from plans import plan_text

from scriptorium.operators import cocitation
from scriptorium.plans import reports
from scriptorium.sources import tables


def test_top_n_is_take_ordered(spark, sf001):
    for report in (reports.top_words, reports.top_trigrams, reports.top_n, reports.top_cited_papers):
        assert "TakeOrderedAndProject" in plan_text(report(spark, sf001))


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_text(reports.citation_count(spark, sf001), "simple")
    # A partial aggregation feeds the exchange on the key, so a hot id moves as one row per task.
    assert re.search(r"Exchange hashpartitioning\(cited_id.*\n.*HashAggregate\(keys=\[cited_id.*partial_count", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(reports.word_count(spark, sf001))
    assert "ReadSchema: struct<body:string>" in plan
    plan = plan_text(reports.reference_counts(spark, sf001))
    assert "ReadSchema: struct<citing_id:bigint>" in plan


def test_no_python_outside_the_export(spark, sf001):
    for report in (reports.word_count, reports.inverted_index, reports.join_titles, reports.tally_totals,
                   reports.index_requests, reports.needle_top_documents):
        plan = plan_text(report(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_cited_titles_filters_titles_at_the_scan(spark, sf001):
    plan = plan_text(reports.top_cited_titles(spark, sf001))
    assert re.search(r"PushedFilters: \[.*In\(paper_id", plan)


def test_pairs_are_counted_in_more_tasks_for_more_citations(spark, sf001, monkeypatch):
    monkeypatch.setattr(cocitation, "TASK_CITATIONS", 300)
    tasks = 1 + tables.Corpus(spark, sf001).citations().count() // 300
    assert re.search(rf"hashpartitioning\(a#\d+L, b#\d+L, {tasks}\)", plan_text(reports.related_papers(spark, sf001)))


def test_larger_tables_give_more_tasks_not_larger_ones(spark, sf001, monkeypatch):
    monkeypatch.setattr(tables, "PART_BYTES", 10_000)
    parts = -(-tables.file_bytes(tables.Corpus(spark, sf001).table("papers")) // 10_000)
    for report in (reports.term_frequencies, reports.next_words):
        assert f"RoundRobinPartitioning({parts})" in plan_text(report(spark, sf001))


def test_trigrams_are_counted_in_more_tasks_for_more_text(spark, sf001, monkeypatch):
    expected = {tuple(r) for r in reports.trigram_counts(spark, sf001).collect()}
    monkeypatch.setattr(tables, "TRIGRAM_PART_BYTES", 10_000)
    parts = -(-tables.file_bytes(tables.Corpus(spark, sf001).table("papers")) // 10_000)
    counts = reports.trigram_counts(spark, sf001)
    assert f"RoundRobinPartitioning({parts})" in plan_text(counts)
    assert {tuple(r) for r in counts.collect()} == expected


def test_next_words_shuffles_tokens_as_one_text(spark, sf001):
    plan = plan_text(reports.next_words(spark, sf001))
    assert "hashpartitioning(trigram#" in plan and "hashpartitioning(pair#" in plan
