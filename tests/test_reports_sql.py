"""Every named report against its independent DuckDB statement, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from oracle import bag_difference, duckdb_rows

from scriptorium.plans import reference_sql, reports
from scriptorium.streaming import freshness, history, incremental, streams


def report_function(name):
    for candidate in (f"{name}_report", name):
        for module in (streams, freshness, incremental, history, reports):
            fn = getattr(module, candidate, None)
            if callable(fn):
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.BY_REPORT))
def test_report_matches_reference_sql(spark, sf001, name):
    df = report_function(name)(spark, sf001)
    columns, expected = duckdb_rows(sf001, reference_sql.BY_REPORT[name])
    assert df.columns == columns
    only_spark, only_sql = bag_difference(df.collect(), expected, json_columns=name in ("index_requests", "requests_from_files"))
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_ranked_reports_keep_their_order(spark, sf001):
    for name in ("top_words", "top_trigrams", "top_n", "top_cited_papers", "top_cited_titles",
                 "needle_top_documents", "sort_pairs"):
        got = [tuple(r) for r in report_function(name)(spark, sf001).collect()]
        _, expected = duckdb_rows(sf001, reference_sql.BY_REPORT[name])
        assert got == [tuple(r) for r in expected], name
