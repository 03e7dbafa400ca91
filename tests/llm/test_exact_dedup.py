"""Exact dedup against plain-Python grouping."""

from __future__ import annotations

from collections import defaultdict

from scriptorium.llm import exact_dedup

PREFIX = "x" * exact_dedup.PREFIX_BYTES
TEXTS = [
    (1, "same"), (2, "same"), (3, "Same"), (4, ""), (5, None), (6, PREFIX + "a"), (7, PREFIX + "b"), (8, PREFIX + "a"),
    (9, "é"), (10, "é"), (11, "same "), (12, "long " * 50_000), (13, "long " * 50_000), (None, "same"),
    (14, "twice"), (14, "twice"), (15, "emas"),
]


def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in TEXTS], "doc_id long, text string, kept string, _bytes int")


def test_groups_match_plain_python(spark):
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[text or ""].append(i)
    expected = sorted(
        (str(i), str(max(ids, key=lambda x: -1 if x is None else x)), len(ids)) for ids in groups.values() for i in ids
    )
    rows = exact_dedup.duplicate_groups(docs(spark), carry=("_bytes",)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.kept is False or r.doc_id == r.keep_id for r in rows) and {r["_bytes"] for r in rows} == {7}


def test_dropping_keeps_one_row_of_each_text_and_all_columns(spark):
    kept = exact_dedup.drop_exact_duplicates(docs(spark))
    assert kept.columns == ["doc_id", "text", "kept", "_bytes"]
    rows = kept.collect()
    assert len(rows) == len({t or "" for _, t in TEXTS}) == len({r.text or "" for r in rows})
    assert {2, 5, 8, 13, 14} <= {r.doc_id for r in rows} and {r.kept for r in rows} == {"clash"}


def test_shared_bitmap_slots_never_join_different_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BITMAP_BITS", 2)
    rows = exact_dedup.duplicate_groups(docs(spark)).collect()
    assert sum(r.kept for r in rows) == len({t or "" for _, t in TEXTS})


def test_empty_table(spark):
    empty = docs(spark).limit(0)
    assert exact_dedup.duplicate_groups(empty).count() == 0 and exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_main_path_has_no_python(spark):
    plan = exact_dedup.drop_exact_duplicates(docs(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
