"""Records become searchable with the first successful request after they were loaded, however the rows arrive."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from scriptorium.sources.tables import PAPERS_SCHEMA, REQUEST_LOG_SCHEMA
from scriptorium.streaming.freshness import index_freshness_stream


def at(hour):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def generated(seed):
    """Made-up records and requests with few papers and hours, so that times meet; some rows are there twice."""
    rng = random.Random(seed)
    papers = [(rng.randrange(5), f"f{i % 2}", i, None, at(rng.randrange(12)), "text") for i in range(20)]
    requests = [(i, rng.randrange(6), at(rng.randrange(14)), 10, rng.choice([200, 201, 404, None]), rng.choice([1, 2, 2, 0, None]),
                 rng.choice([0, 0, 0, 1, None])) for i in range(40)]
    papers, requests = papers + papers[:4], requests + requests[:6]
    rng.shuffle(papers)
    rng.shuffle(requests)
    return papers, requests


def expected(papers, requests):
    ok = [(paper, sent) for _, paper, sent, _, status, stored, failed in requests
          if status in (200, 201) and stored and failed == 0]
    return {(f, i, paper, loaded.replace(tzinfo=None), min((s.replace(tzinfo=None) for p, s in ok if p == paper and s >= loaded),
                                                         default=None)) for paper, f, i, _, loaded, _ in papers}


@pytest.mark.parametrize("seed, first", [(1, "papers"), (2, "requests")])
def test_freshness_over_several_batches_and_a_restart(spark, scratch, seed, first):
    papers, requests = generated(seed)

    def arrive(papers, requests):
        spark.createDataFrame(papers, PAPERS_SCHEMA).repartition(2).write.mode("append").parquet(str(scratch / "papers"))
        spark.createDataFrame(requests, REQUEST_LOG_SCHEMA).repartition(2).write.mode("append").parquet(str(scratch / "requests"))
        query, table = index_freshness_stream(spark, str(scratch / "papers"), str(scratch / "requests"), str(scratch / "table"),
                                              str(scratch / "checkpoint"), max_files_per_trigger=1)
        query.awaitTermination()
        rows = table.current(spark).select("source_file", "line_no", "paper_id", "loaded_at", "searchable_at").collect()
        assert len(rows) == len({r[:2] for r in rows})
        return {tuple(r) for r in rows}

    early = (papers, requests[:3]) if first == "papers" else (papers[:3], requests)
    late = ([], requests[3:]) if first == "papers" else (papers[3:], [])
    assert arrive(*early) == expected(*early)
    assert arrive(*late) == expected(papers, requests)
