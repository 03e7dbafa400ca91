"""Text and SequenceFile sinks, and the file-to-file jobs built on them."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from scriptorium.plans import jobs
from scriptorium.sources import sinks
from scriptorium.sources.text_files import read_kv, read_lines


def part_files(folder: Path) -> list[Path]:
    return sorted(p for p in folder.iterdir() if p.name.startswith("part-"))


def raw_lines(folder: Path) -> list[str]:
    out = []
    for p in part_files(folder):
        out.extend(p.read_text(encoding="utf-8").split("\n")[:-1])
    return out


def test_read_kv_mixed_line_ends(spark, scratch):
    path = scratch / "kv.txt"
    path.write_bytes("k\tv\r\nk2\ta\tb\rnotab\n\n\tv\nq\t\"x\"\n".encode("utf-8"))
    got = [tuple(r) for r in read_kv(spark, str(path)).collect()]
    assert got == [("k", "v"), ("k2", "a\tb"), ("notab", ""), ("", ""), ("", "v"), ("q", "\"x\"")]
    assert read_lines(spark, str(path)).count() == 6


def test_write_kv_nulls_and_existing_folder(spark, scratch):
    df = spark.createDataFrame([("k", "a\tb"), ("n", None), (None, "v")], "key string, value string")
    out = scratch / "out"
    sinks.write_kv(df.coalesce(1), str(out))
    assert Counter(raw_lines(out)) == Counter(["k\ta\tb", "n\t", "\tv"])
    with pytest.raises(PySparkException):
        sinks.write_kv(df, str(out))


def test_write_sharded_keys_in_one_sorted_shard(spark, scratch):
    rows = [(f"w{i % 37}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, value bigint")
    out = scratch / "sharded"
    sinks.write_sharded(df, str(out), 3)
    seen = {}
    for p in part_files(out):
        keys = [line.split("\t", 1)[0] for line in p.read_text(encoding="utf-8").split("\n")[:-1]]
        assert [k.encode() for k in keys] == sorted(k.encode() for k in keys)
        for k in set(keys):
            assert k not in seen
            seen[k] = p.name
    assert len(part_files(out)) <= 3 and len(seen) == 37


def test_sequence_file_block_compressed_and_totally_ordered(spark, scratch):
    pairs = spark.createDataFrame([("b", "2"), ("a", "1"), ("é", "3"), ("B", "4"), ("10", "5"), ("9", "6")] * 5,
                                  "key string, value string").repartition(4)
    out = scratch / "seq"
    sinks.write_sequence_file(sinks.total_order(pairs), str(out))
    files = part_files(out)
    header = files[0].read_bytes()[:200]
    assert header[:3] == b"SEQ" and b"org.apache.hadoop.io.Text" in header
    keys = []
    for f in files:
        keys.extend(r["key"] for r in sinks.read_sequence_file(spark, str(f)).collect())
    assert [k.encode() for k in keys] == sorted(k.encode() for k in keys) and len(keys) == 30
    # Version byte, key class, value class, then the compressed and block-compressed flags.
    raw = files[0].read_bytes()
    flags_at = 4 + 1 + len("org.apache.hadoop.io.Text") + 1 + len("org.apache.hadoop.io.Text")
    assert raw[flags_at:flags_at + 2] == b"\x01\x01"


PAPERS = [
    (1, "f", 1, None, None, "The cat saw the cat.\nThe end"),
    (2, "f", 2, None, None, None),
    (2, "f", 3, None, None, "the the the"),
]


def papers_table(spark, scratch):
    from scriptorium.sources.tables import PAPERS_SCHEMA

    path = scratch / "papers.parquet"
    spark.createDataFrame(PAPERS, PAPERS_SCHEMA).write.parquet(str(path))
    return str(path)


def test_word_count_job_two_sorted_shards_and_true_totals(spark, scratch):
    out = scratch / "wc"
    counters = jobs.word_count_job(spark, papers_table(spark, scratch), str(out))
    lines = raw_lines(out)
    assert Counter(lines) == Counter(["the\t6", "cat\t2", "saw\t1", "end\t1"])
    assert counters == {"total_words": 10, "unique_words": 4}
    assert len(part_files(out)) <= 2
    with pytest.raises(PySparkException):
        jobs.word_count_job(spark, papers_table(spark, scratch / "again"), str(out))


def test_top_trigrams_job_keeps_counts_and_top_n(spark, scratch):
    out = scratch / "tri"
    best = jobs.top_trigrams_job(spark, papers_table(spark, scratch), str(out), n=1)
    assert best == [("The cat saw", 1)]
    assert Counter(raw_lines(out)) == Counter(["The cat saw\t1", "cat saw the\t1", "saw the cat\t1", "the the the\t1"])
    assert len(raw_lines(out / "topN")) == 1


def test_search_docs_job_rejects_empty_needle_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        jobs.search_docs_job(spark, str(scratch / "missing.parquet"), str(scratch / "out"), "")
    out = scratch / "sd"
    assert jobs.search_docs_job(spark, papers_table(spark, scratch), str(out), "the") == 4
    assert raw_lines(out) == ["the\t4"]


def test_text_search_job_counter(spark, scratch):
    out = scratch / "ts"
    assert jobs.text_search_job(spark, papers_table(spark, scratch), str(out), "the") == {"matching_lines": 2}
    assert Counter(raw_lines(out)) == Counter(["The cat saw the cat.\t1", "the the the\t1"])


def test_inverted_index_job_ten_shards(spark, scratch):
    out = scratch / "ii"
    jobs.inverted_index_job(spark, papers_table(spark, scratch), str(out))
    assert Counter(raw_lines(out)) == Counter(["the\t1,2", "cat\t1", "saw\t1", "end\t1"])
    assert len(part_files(out)) <= 10


def test_top_n_job_quarantines_bad_lines(spark, scratch):
    from scriptorium.sources.tables import TALLY_FILES_SCHEMA

    tally = scratch / "tally.parquet"
    spark.createDataFrame([("a", 1, "x\t3"), ("a", 2, "y\tbad"), ("b", 1, "x\t4"), ("b", 2, "z")],
                          TALLY_FILES_SCHEMA).write.parquet(str(tally))
    out, bad = scratch / "top", scratch / "bad"
    jobs.top_n_job(spark, str(tally), str(out), n=5, quarantine=str(bad))
    assert raw_lines(out) == ["x\t7"]
    assert sorted(tuple(r) for r in spark.read.parquet(str(bad)).collect()) == [("a", 2, "y\tbad"), ("b", 2, "z")]


def test_citation_then_join_titles_jobs(spark, scratch):
    from scriptorium.sources.tables import CITATIONS_SCHEMA, TITLES_SCHEMA

    cits, titles = scratch / "c.parquet", scratch / "t.parquet"
    spark.createDataFrame([(1, 5), (2, 5), (3, 6), (4, None)], CITATIONS_SCHEMA).write.parquet(str(cits))
    spark.createDataFrame([("Five", 5), ("Six", 6), ("Six again", 6)], TITLES_SCHEMA).write.parquet(str(titles))
    counts = scratch / "counts"
    jobs.citation_count_job(spark, str(cits), str(counts))
    assert Counter(raw_lines(counts)) == Counter(["5\t2", "6\t1", "\t1"])
    out = scratch / "joined"
    jobs.join_titles_job(spark, str(titles), str(counts), str(out))
    assert raw_lines(out) == ["Five[5]\t2"]


def test_sort_pairs_job(spark, scratch):
    from scriptorium.sources.tables import TITLES_SCHEMA

    titles = scratch / "t.parquet"
    spark.createDataFrame([("b", 2), (None, 3), ("a", 10), ("a", 9)], TITLES_SCHEMA).write.parquet(str(titles))
    out = scratch / "seq"
    jobs.sort_pairs_job(spark, str(titles), str(out))
    got = []
    for f in part_files(out):
        got.extend(tuple(r) for r in sinks.read_sequence_file(spark, str(f)).collect())
    assert got == [("", "3"), ("a", "10"), ("a", "9"), ("b", "2")]


def test_citation_lines_read_back_give_the_counts(spark, scratch, data_root):
    from pyspark.sql import functions as F

    from scriptorium.operators import citations as cit
    from scriptorium.sources.tables import Corpus

    folder = str(data_root / "sf0.001")
    out = scratch / "lines"
    jobs.citation_lines_job(spark, f"{folder}/citations.parquet", str(out))
    back = read_kv(spark, str(out)).select(
        F.when(F.col("key") == "", None).otherwise(F.col("key").cast("bigint")).alias("cited_id"),
        F.col("value").cast("bigint").alias("cnt"))
    want = cit.citation_counts(Corpus(spark, folder).citations())
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in want.collect())


def test_parse_counts_job_splits_good_and_bad_lines(spark, scratch):
    from scriptorium.sources.tables import TALLY_FILES_SCHEMA

    tally = scratch / "tally.parquet"
    # Made-up count-file lines, one of them malformed.
    spark.createDataFrame([("a", 1, "x\t+3"), ("a", 2, "y\t3.5"), ("b", 1, "z\t-007")],
                          TALLY_FILES_SCHEMA).write.parquet(str(tally))
    got = jobs.parse_counts_job(spark, str(tally), str(scratch / "good"), str(scratch / "bad"))
    assert got == {"parsed": 2, "quarantined": 1}
    assert sorted(tuple(r) for r in spark.read.parquet(str(scratch / "good")).collect()) == [
        ("a", 1, "x", 3), ("b", 1, "z", -7)]
    assert [tuple(r) for r in spark.read.parquet(str(scratch / "bad")).collect()] == [("a", 2, "y\t3.5")]
