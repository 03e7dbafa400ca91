"""Streams and daily merges end at the batch answers, across stops, restarts and replays."""

from __future__ import annotations

from collections import Counter

import pytest
from plans import plan_text

from scriptorium.operators import citations as cit
from scriptorium.operators import export as exp
from scriptorium.operators import index, search, text
from scriptorium.sources.tables import CITATIONS_SCHEMA, INDEX_REPLIES_SCHEMA, PAPERS_SCHEMA
from scriptorium.streaming import incremental, streams


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def landing_folder(spark, scratch, name, schema, chunks):
    """Write each chunk of rows as its own file, in order, like arriving files."""
    folder = scratch / name
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"part-{i:03d}"))
    return str(folder) + "/*"


def paper_chunks():
    import datetime as dt

    day1 = dt.datetime(2026, 2, 17, 3, tzinfo=dt.timezone.utc)
    day2 = dt.datetime(2026, 2, 18, 23, 59, tzinfo=dt.timezone.utc)
    return [
        [(1, "a", 1, None, day1, "The cat the cat\nsaw it"), (2, "a", 2, day1, day1, None)],
        [(1, "a", 1, None, day1, "The cat the cat\nsaw it")],  # repeated row
        [(3, "b", 1, day1, day2, "ΟΔΟΣ the dog\r\nthe cat saw it"), (4, "b", 2, None, day2, "")],
    ]


def all_rows(chunks):
    return [r for c in chunks for r in c]


def land(spark, scratch, name, schema, i, rows):
    """Write one more arriving file into a landing folder."""
    folder = scratch / name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"part-{i:03d}"))
    return str(folder) + "/*"


def test_word_count_stream_survives_stop_and_replay(spark, scratch):
    chunks = paper_chunks()
    table, ckpt = str(scratch / "table"), str(scratch / "ckpt")
    src = land(spark, scratch, "papers", PAPERS_SCHEMA, 0, chunks[0])
    q, t = streams.word_count_stream(spark, src, table, ckpt)
    q.awaitTermination()
    # The next file's batch is written by the sink, then the job dies before
    # the batch is committed, as in a crash between the two.
    land(spark, scratch, "papers", PAPERS_SCHEMA, 1, chunks[1])
    calls = {"n": 0}

    def crash_after_write(batch, batch_id):
        t.write_batch(batch, batch_id)
        calls["n"] += 1
        raise RuntimeError("made-up crash after the sink wrote")

    agg = text.word_count(streams.stream_table(spark, src, "papers"))
    q = streams.start_running(agg, t, ckpt, on_batch=crash_after_write)
    with pytest.raises(Exception):
        q.awaitTermination()
    assert calls["n"] == 1
    # More data lands; the restarted job replays the failed batch and goes on.
    land(spark, scratch, "papers", PAPERS_SCHEMA, 2, chunks[2])
    q, t = streams.word_count_stream(spark, src, table, ckpt)
    q.awaitTermination()
    want = text.word_count(spark.createDataFrame(all_rows(chunks), PAPERS_SCHEMA))
    assert bag(t.current(spark)) == bag(want)


def test_running_table_compaction_keeps_current_values(spark, scratch):
    chunks = paper_chunks()
    table, ckpt = str(scratch / "table"), str(scratch / "ckpt")
    src = land(spark, scratch, "papers", PAPERS_SCHEMA, 0, chunks[0])
    q, t = streams.word_count_stream(spark, src, table, ckpt)
    q.awaitTermination()
    first = bag(t.current(spark))
    # The only batch may still be replayed, so there is nothing to snapshot yet.
    assert t.compact(spark) is None and bag(t.current(spark)) == first
    # Batches after the snapshot are combined with it.
    for i in (1, 2):
        land(spark, scratch, "papers", PAPERS_SCHEMA, i, chunks[i])
        q, t = streams.word_count_stream(spark, src, table, ckpt)
        q.awaitTermination()
    want = bag(text.word_count(spark.createDataFrame(all_rows(chunks), PAPERS_SCHEMA)))
    assert bag(t.current(spark)) == want
    assert t.compact(spark) == 1 and bag(t.current(spark)) == want


def test_compaction_leaves_a_half_written_batch_to_its_replay(spark, scratch):
    table = streams.word_table(str(scratch / "table"))
    table.write_batch(spark.createDataFrame([("a", 1)], "word string, cnt long"), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], "word string, cnt long"), 1)
    assert table.compact(spark) == 0
    # The last batch is replayed whole after the snapshot.
    table.write_batch(spark.createDataFrame([("a", 2), ("b", 5)], "word string, cnt long"), 1)
    assert bag(table.current(spark)) == Counter({("a", 2): 1, ("b", 5): 1})


def test_daily_store_merges_late_days_and_leaves_open_ones(spark, scratch):
    import datetime as dt

    def papers(*days):
        return spark.createDataFrame([(d, "f", d, None, dt.datetime(2026, 3, d, 8, tzinfo=dt.timezone.utc), f"w{d}") for d in days],
                                     PAPERS_SCHEMA)

    store = incremental.word_count_store(spark, str(scratch / "store"))
    assert [d.day for d in store.run(papers(2, 5, 6), before=dt.date(2026, 3, 6))] == [2, 5]
    assert [d.day for d in store.run(papers(2, 3, 5, 6), before=dt.date(2026, 3, 7))] == [3, 6]
    assert bag(store.current()) == bag(text.word_count(papers(2, 3, 5, 6)))
    folder = str(scratch / "papers")
    papers(2, 3).write.parquet(folder)
    pending = incremental.pending_rows(spark.read.schema(PAPERS_SCHEMA).parquet(folder), [dt.date(2026, 3, 3)])
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at" in plan and "LessThan(loaded_at" in plan


def test_citation_and_trigram_streams(spark, scratch):
    edge_chunks = [[(1, 7), (1, 7)], [(2, None), (3, 7)], [(4, 8)]]
    src = landing_folder(spark, scratch, "cites", CITATIONS_SCHEMA, edge_chunks)
    q, t = streams.citation_count_stream(spark, src, str(scratch / "ct"), str(scratch / "cc"), max_files_per_trigger=1)
    q.awaitTermination()
    assert bag(t.current(spark)) == Counter({(7, 3): 1, (None, 1): 1, (8, 1): 1})
    chunks = paper_chunks()
    psrc = landing_folder(spark, scratch, "papers", PAPERS_SCHEMA, chunks)
    q, t = streams.trigram_count_stream(spark, psrc, str(scratch / "tt"), str(scratch / "tc"), max_files_per_trigger=2)
    q.awaitTermination()
    assert bag(t.current(spark)) == bag(text.trigram_counts(spark.createDataFrame(all_rows(chunks), PAPERS_SCHEMA)))


def test_index_stats_stream(spark, scratch):
    import datetime as dt

    now = dt.datetime(2026, 2, 17, tzinfo=dt.timezone.utc)
    chunks = [[(1, 201, 1, 0, now), (1, 201, 1, 0, now)], [(2, 500, None, None, now)], [(3, 200, 2, 0, now)]]
    src = landing_folder(spark, scratch, "replies", INDEX_REPLIES_SCHEMA, chunks)
    q, t = streams.index_stats_stream(spark, src, str(scratch / "st"), str(scratch / "sc"), max_files_per_trigger=1)
    q.awaitTermination()
    assert streams.current_stats(spark, t).collect()[0].asDict() == {"success_docs": 3, "error_docs": 1}
    empty = streams.stats_table(str(scratch / "never-written"))
    assert streams.current_stats(spark, empty).collect()[0].asDict() == {"success_docs": 0, "error_docs": 0}


def test_text_search_stream_exactly_once_across_restart(spark, scratch):
    chunks = paper_chunks()
    out, ckpt = str(scratch / "hits"), str(scratch / "hc")
    src = land(spark, scratch, "papers", PAPERS_SCHEMA, 0, chunks[0])
    streams.text_search_stream(spark, src, out, ckpt).awaitTermination()
    for i in (1, 2):
        land(spark, scratch, "papers", PAPERS_SCHEMA, i, chunks[i])
    streams.text_search_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new must not emit anything twice.
    streams.text_search_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    want = search.matching_lines(spark.createDataFrame(all_rows(chunks), PAPERS_SCHEMA), "the", keep=["paper_id"])
    assert bag(streams.read_search_output(spark, out)) == bag(want)


def test_daily_word_count_store_resumes(spark, scratch):
    rows = spark.createDataFrame(all_rows(paper_chunks()), PAPERS_SCHEMA)
    root = str(scratch / "store")
    store = incremental.word_count_store(spark, root)
    assert store.run(rows, max_days=1) == [__import__("datetime").date(2026, 2, 17)]
    # A new run (after a stop) reads the log and merges only the remaining day.
    again = incremental.word_count_store(spark, root)
    assert [d.isoformat() for d in again.run(rows)] == ["2026-02-18"]
    assert again.run(rows) == []
    assert bag(again.current()) == bag(text.word_count(rows))
    assert [r["day"].isoformat() for r in again.log()] == ["2026-02-17", "2026-02-18"]


def test_daily_inverted_index_store(spark, scratch):
    rows = spark.createDataFrame(all_rows(paper_chunks()), PAPERS_SCHEMA)
    store = incremental.inverted_index_store(spark, str(scratch / "ix"))
    store.run(rows)
    assert bag(incremental.postings_as_text(store)) == bag(index.inverted_index(rows))


def test_utc_day_ignores_session_time_zone(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2026, 2, 17, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(incremental.utc_day("ts")).collect()[0][0] == dt.date(2026, 2, 17)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_streaming_plans_are_the_batch_operators(spark, scratch):
    # The stream runs the very operators the batch reports use.
    edges = spark.createDataFrame([(1, 2)], CITATIONS_SCHEMA)
    assert bag(cit.citation_counts(edges)) == Counter({(2, 1): 1})
    assert exp.index_stats is streams.exp.index_stats


def test_daily_store_crash_between_version_and_log(spark, scratch, monkeypatch):
    rows = spark.createDataFrame(all_rows(paper_chunks()), PAPERS_SCHEMA)
    root = str(scratch / "store")
    store = incremental.word_count_store(spark, root)
    real_commit = incremental.DailyStore._commit
    calls = {"n": 0}

    def dies_on_second_day(self, entries, day, batch):
        calls["n"] += 1
        if calls["n"] == 2:
            # Write the day's version, then stop before the log row: a made-up crash.
            batch.write.parquet(f"{self.root}/versions/orphan-{day.isoformat()}")
            raise RuntimeError("made-up crash before the log row")
        return real_commit(self, entries, day, batch)

    monkeypatch.setattr(incremental.DailyStore, "_commit", dies_on_second_day)
    with pytest.raises(RuntimeError):
        store.run(rows)
    monkeypatch.setattr(incremental.DailyStore, "_commit", real_commit)
    again = incremental.word_count_store(spark, root)
    assert [r["day"].isoformat() for r in again.log()] == ["2026-02-17"]
    assert [d.isoformat() for d in again.run(rows)] == ["2026-02-18"]
    assert bag(again.current()) == bag(text.word_count(rows))


def test_daily_store_compaction_keeps_the_table(spark, scratch):
    import datetime as dt

    days = [dt.datetime(2026, 3, d, 8, tzinfo=dt.timezone.utc) for d in range(1, 8)]
    rows = spark.createDataFrame([(i, "f", i, None, ts, f"w{i % 3} common") for i, ts in enumerate(days, 1)],
                                 PAPERS_SCHEMA)
    store = incremental.DailyStore(spark, str(scratch / "store"), incremental.WORD_COUNT_SCHEMA, "word",
                                   incremental._count_words, incremental._add_counts, compact_every=3)
    assert len(store.run(rows)) == 7
    kinds = [e["kind"] for e in store.log()]
    assert kinds == ["segment", "segment", "base", "segment", "segment", "base", "segment"]
    assert bag(store.current()) == bag(text.word_count(rows))


def test_trigram_stream_keeps_no_state_but_its_table(spark, scratch):
    chunks = paper_chunks()
    src = land(spark, scratch, "papers", PAPERS_SCHEMA, 0, chunks[0])
    table, ckpt = str(scratch / "tt"), scratch / "tc"
    q, t = streams.trigram_count_stream(spark, src, table, str(ckpt))
    q.awaitTermination()
    land(spark, scratch, "papers", PAPERS_SCHEMA, 1, chunks[1])

    def crash_after_write(batch, batch_id):
        t.write_batch(batch, batch_id)
        raise RuntimeError("made-up crash after the sink wrote")

    q, _ = streams.trigram_count_stream(spark, src, table, str(ckpt), on_batch=crash_after_write)
    with pytest.raises(Exception):
        q.awaitTermination()
    # The restarted job replays the batch, whose counts are there already.
    land(spark, scratch, "papers", PAPERS_SCHEMA, 2, chunks[2])
    q, t = streams.trigram_count_stream(spark, src, table, str(ckpt))
    q.awaitTermination()
    want = bag(text.trigram_counts(spark.createDataFrame(all_rows(chunks), PAPERS_SCHEMA)))
    assert bag(t.current(spark)) == want
    assert not (ckpt / "state").exists()
    assert t.compact(spark) == 2 and t.compact(spark) is None and bag(t.current(spark)) == want


def test_trigram_stream_counts_more_text_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "TRIGRAM_PART_TEXT", 10)
    bodies = ["a b c d e", None, "", "a b c\nd e", "é b c" * 40]
    batches = [[(i, "f", i, None, None, body) for i, body in enumerate(bodies)], [(9, "f", 9, None, None, None)]]
    src = landing_folder(spark, scratch, "papers", PAPERS_SCHEMA, batches)
    plans = []

    def write(counts, batch_id):
        plans.append(plan_text(counts, "simple"))
        table.write_batch(counts, batch_id)

    table = streams.trigram_table(str(scratch / "table"))
    query, _ = streams.trigram_count_stream(spark, src, table.path, str(scratch / "checkpoint"), 1, on_batch=write)
    query.awaitTermination()
    parts = -(-sum(len((body or "").encode()) for body in bodies) // 10)
    # The text without a body needs no part of its own.
    assert [f"RoundRobinPartitioning({parts})" in plan for plan in plans].count(True) == 1 and len(plans) == 2
    assert bag(table.current(spark)) == bag(text.trigram_counts(spark.createDataFrame(all_rows(batches), PAPERS_SCHEMA)))


@pytest.mark.parametrize("make", [incremental.word_count_store, incremental.inverted_index_store])
def test_daily_store_folds_few_days_often_and_many_seldom(spark, scratch, make):
    import datetime as dt

    # The third day has no words.
    rows = spark.createDataFrame([(i, "f", i, None, dt.datetime(2026, 3, i, 8, tzinfo=dt.timezone.utc),
                                   None if i == 3 else f"w{i % 3} common") for i in range(1, 10)], PAPERS_SCHEMA)
    store = make(spark, str(scratch / "store"))
    store.compact_every = 2
    assert len(store.run(rows, max_days=3)) == 3 and len(store.run(rows)) == 6
    assert [e["first"] for e in store.log()] == [0, 0, 2, 0, 4, 4, 6, 0, 8]
    found = store.current() if make is incremental.word_count_store else incremental.postings_as_text(store)
    assert bag(found) == bag((text.word_count if make is incremental.word_count_store else index.inverted_index)(rows))


def test_the_log_of_many_days_has_few_files(spark, scratch):
    import datetime as dt

    rows = spark.createDataFrame([(i, "f", i, None, dt.datetime(2026, 3, i, 8, tzinfo=dt.timezone.utc), f"w{i}")
                                  for i in range(1, 11)], PAPERS_SCHEMA)
    store = incremental.word_count_store(spark, str(scratch / "store"))
    store.run(rows)
    assert [e["day"].day for e in store.log()] == list(range(1, 11))
    # One at the fold of the first eight days and one at the end.
    assert len(list((scratch / "store" / "merged").glob("*.json"))) == 2


def test_a_day_is_written_once_as_its_segment(spark, scratch):
    rows = spark.createDataFrame(all_rows(paper_chunks()), PAPERS_SCHEMA)
    root = scratch / "store"
    store = incremental.word_count_store(spark, str(root))
    store.run(rows)
    written = {str(path.parent) for path in root.rglob("part-*.parquet")}
    assert written == {entry["version"] for entry in store.log()} and len(written) == 2
