"""The command line runs the file-to-file jobs and prints their counters."""

from __future__ import annotations

import json

from scriptorium.__main__ import main
from scriptorium.sources.tables import PAPERS_SCHEMA


def test_word_count_and_daily_commands(spark, scratch, capsys):
    import datetime as dt

    day = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    papers = str(scratch / "papers.parquet")
    spark.createDataFrame([(1, "f", 1, None, day, "A a b"), (2, "f", 2, None, day, None)],
                          PAPERS_SCHEMA).write.parquet(papers)
    assert main(["word-count", papers, str(scratch / "wc")]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out == {"job": "word-count", "result": {"total_words": 3, "unique_words": 2}}
    assert main(["word-count-daily", papers, str(scratch / "store"), "--before", "2100-01-01"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out == {"job": "word-count-daily", "result": ["2026-03-01"]}
    assert main(["export-index", papers, str(scratch / "log"), "--dry-run"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["result"] == {"requests": 2}
    assert main(["postings", papers, str(scratch / "index")]) == 0
    assert main(["search-index", str(scratch / "index"), "b A", str(scratch / "found")]) == 0
    assert [r.value for r in spark.read.text(str(scratch / "found")).collect()] == ["1"]


def test_report_command_writes_a_named_report(spark, scratch, capsys, data_root):
    folder = str(data_root / "sf0.001")
    assert main(["report", "top_cited_papers", folder, str(scratch / "top")]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out == {"job": "report", "result": {"rows": 10}}
    assert main(["report", "word_count_stream", folder, str(scratch / "wcs"), "--format", "json"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    from scriptorium.plans import reports

    assert out["result"]["rows"] == reports.word_count(spark, folder).count()
