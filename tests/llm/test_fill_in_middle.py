"""Rearranged documents against a plain statement of the rules, and restored exactly."""

from __future__ import annotations

import hashlib
import re

import pytest

from scriptorium.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text, name = text or "", "" if doc_id is None else doc_id
    units, code = UNIT.findall(text), sha(f"42:{name}")
    h1, h2, h3, h4 = (int(code[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranges_by_the_rules_and_restores(spark):
    texts = ["one two  three\nfour ", " \t\n", "", None, "é ü x y 日本 語\x1c z\x0b", "a <M> b", "<P", "word", " lead",
             "x" * 50_000 + " y" * 50_000]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(300)] + [(7, texts[7], "again"), (None, "no id at all", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    found = fill_in_middle.restore(fill_in_middle.rearrange(docs))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored",
                             "restored_sha256"]
    got = found.collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((expected(i, t) for i, t, _ in rows), key=key)
    texts_of = {i: t or "" for i, t, _ in rows}
    assert all(r.restored == texts_of[r.doc_id] and r.restored_sha256 == sha(r.restored) for r in got)
    assert all(r.output_sha256 == sha(r.output) for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("percent, suffix_first, form", [(0, 0, "plain"), (100, 0, "psm"), (100, 100, "spm")])
def test_shares_of_the_forms(spark, percent, suffix_first, form):
    docs = spark.range(20).selectExpr("cast(id AS string) AS name", "'a b c' AS body", "id AS form")
    found = fill_in_middle.rearrange(docs, "name", "body", percent=percent, suffix_first=suffix_first)
    assert [r.form for r in found.collect()] == [form] * 20


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.restore(fill_in_middle.rearrange(docs)).collect() == []


def test_cutting_splits_one_piece():
    pieces = [fill_in_middle.Piece(b"abcdef", 1, 3), fill_in_middle.Piece(b"xyz", 0, 3)]
    for at in range(6):
        before, after = fill_in_middle.cut(pieces, at)
        assert [b"".join(fill_in_middle.streamed(p)) for p in (before, after)] == [b"bcxyz"[:at], b"bcxyz"[at:]]
