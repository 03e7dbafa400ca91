"""Jobs that read each other's text files, numbered lines, sorted shards and the stored citation history."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from scriptorium.plans import jobs
from scriptorium.sources import sinks
from scriptorium.sources.text_files import numbered_lines
from scriptorium.streaming.history import CitationHistory, citation_file_lines


def written(folder):
    parts = sorted(p for p in folder.iterdir() if p.name.startswith("part-"))
    return [line for p in parts for line in p.read_text(encoding="utf-8").split("\n")[:-1]]


def test_lines_are_numbered_across_splits(spark, scratch):
    rng = random.Random(4)
    texts = {f"f{i}.txt": ["x" * rng.randrange(60) for _ in range(rng.choice([1, 700]))] for i in range(5)}
    for name, lines in texts.items():
        (scratch / name).write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = numbered_lines(spark, str(scratch)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in rows}
    assert found == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}
    assert len(rows) == len(found)


def test_each_job_reads_what_the_one_before_wrote(spark, scratch):
    citations, titles = scratch / "citations.tsv", scratch / "titles.tsv"
    citations.write_text("p\ta b\nq\ta b\np\t7\np\t007\nq\tx\ty\nr\tx\ty\ns\tx\ty\nno tab\n\nz\ttwice\n", encoding="utf-8")
    titles.write_text("Ünder\ta b\n Seven \t7\nPair[1]\tx\ty\nT\ttwice\nT\ttwice\nempty\nuncited\tu\n", encoding="utf-8")
    found = jobs.cited_titles_job(spark, str(citations), str(titles), str(scratch / "out"), n=2)
    expected = {("a b", "Ünder[a b]", 2), ("7", " Seven [7]", 1), ("x\ty", "Pair[1][x\ty]", 3), ("", "empty[]", 2)}
    assert {tuple(r) for r in found.collect()} == expected
    assert Counter(written(scratch / "out/counts")) == Counter(["a b\t2", "7\t1", "007\t1", "x\ty\t3", "\t2", "twice\t1"])
    assert Counter(written(scratch / "out/titled")) == Counter(f"{label}\t{cnt}" for _, label, cnt in expected)
    assert written(scratch / "out/top") == ["Pair[1][x\ty]\t3", "empty[]\t2"]


def test_word_jobs_read_plain_text(spark, scratch):
    (scratch / "texts").mkdir()
    (scratch / "texts/a.txt").write_text("A b c\nb c d the\n", encoding="utf-8")
    path = str(scratch / "texts")
    assert jobs.word_count_job(spark, path, str(scratch / "words"), text_files=True) == {"total_words": 7, "unique_words": 5}
    jobs.top_n_job(spark, str(scratch / "words"), str(scratch / "top"), 1, text_files=True)
    assert written(scratch / "top") == ["b\t2"]
    assert jobs.text_search_job(spark, path, str(scratch / "hits"), "the", text_files=True) == {"matching_lines": 1}
    jobs.inverted_index_job(spark, path, str(scratch / "index"), text_files=True)
    assert written(scratch / "index") == []


def test_shards_are_sorted_and_hold_whole_words(spark, scratch):
    rows = [(rng_word, i) for i in range(3000) for rng_word in ({"the", f"w{i % 37}", "é" * (i % 3 + 1)})]
    sinks.write_shards(spark.createDataFrame(rows + rows[:9], "word string, paper_id long"), str(scratch / "out"), 4, "word", "paper_id")
    shard_of, found = {}, []
    for shard in sorted((scratch / "out").glob("shard=*")):
        parts = sorted(shard.glob("part-*"))
        held = [tuple(r) for p in parts for r in spark.read.parquet(str(p)).coalesce(1).collect()]
        assert [(w.encode(), i) for w, i in held] == sorted((w.encode(), i) for w, i in held)
        for word, _ in held:
            assert shard_of.setdefault(word, shard.name) == shard.name
        found += held
    assert Counter(found) == Counter(rows + rows[:9])
    read = sinks.read_shards(spark, str(scratch / "out"), "word string, paper_id long")
    assert {(r.word, f"shard={r.shard}") for r in read.collect()} == set(shard_of.items())
    # The most frequent word lies in more than one file when its rows are many.
    assert read.columns == ["shard", "word", "paper_id"]


DAYS = [dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc) for day, hour in ((1, 0), (2, 23), (9, 5))]
LINES = [("a\tx", 0), ("b\tx", 0), ("b\tx", 1), ("a\ty\tz", 1), ("no tab", 2), ("", 2), ("c\tx", 2), ("x\tx", 2)]


def history_of(lines):
    counts = Counter(((line.split("\t", 1) + [""])[1], DAYS[day].date()) for line, day in lines)
    return {(cited, day, n, sum(m for (c, d), m in counts.items() if c == cited and d <= day))
            for (cited, day), n in counts.items()}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_history_is_the_same_in_any_order_of_dates(spark, scratch, order):
    def loaded(days):
        return spark.createDataFrame([(line, DAYS[day]) for line, day in LINES if day in days], "line string, loaded_at timestamp")

    store = CitationHistory(spark, str(scratch / "store"))
    assert store.current().collect() == []
    for i, day in enumerate(order, 1):
        assert CitationHistory(spark, store.root).merge(loaded(order[:i])) == [DAYS[day].date()]
        assert {tuple(r) for r in store.current().collect()} == history_of([x for x in LINES if x[1] in order[:i]])
    assert store.merge(loaded(order)) == []


def test_history_resumes_after_a_stop(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(line, DAYS[day]) for line, day in LINES], "line string, loaded_at timestamp")
    store = CitationHistory(spark, str(scratch / "store"))
    assert store.merge(rows, before=DAYS[2].date(), max_days=1) == [DAYS[0].date()]
    with monkeypatch.context() as stopped:
        # The run ends after its counts were written and before the dates were recorded.
        stopped.setattr(type(spark), "createDataFrame", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(rows)
    assert store.merge(rows) == [DAYS[1].date(), DAYS[2].date()]
    assert {tuple(r) for r in store.current().collect()} == history_of(LINES)


def test_history_of_text_files(spark, scratch):
    (scratch / "c.tsv").write_text("a\tx\nb\tx\n")
    store = CitationHistory(spark, str(scratch / "store"))
    assert len(store.merge(citation_file_lines(spark, str(scratch / "c.tsv")))) == 1
    assert [(r.cited, r.cnt, r.total) for r in store.current().collect()] == [("x", 2, 2)]
