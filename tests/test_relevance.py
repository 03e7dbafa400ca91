"""Ranked search, keywords and next words against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from brute import lines, tokens, words
from plans import plan_text

from scriptorium.operators import relevance, text

BODIES = ["the cat sat on the mat", "The dog. The end", "a cat, a dog (and) a CAT", None, "", " ,. ", "ΟΔΟΣ İstanbul 'the'",
          "zz yy xx ww vv uu tt ss rr qq pp oo", "the the the the"]
ROWS = [("f1", i, 100 + i % 3, body) for i, body in enumerate(BODIES)]
# Copies of a row are one document; the same text in another line is another.
COPIES = [ROWS[0]] * 3 + [ROWS[2]] + [("f2", 0, 100, BODIES[0])]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "source_file string, line_no bigint, paper_id bigint, body string"
    return spark.createDataFrame(ROWS + COPIES, schema).repartition(3)


def documents():
    return {(f, i): (p, Counter(words(body))) for f, i, p, body in ROWS + COPIES}


def bm25(query, n):
    docs, out = documents(), []
    mean = sum(sum(c.values()) for _, c in docs.values()) / len(docs)
    for key, (paper, counts) in docs.items():
        score, length = 0.0, sum(counts.values())
        for word in set(words(query)) & counts.keys():
            holders, f = sum(word in c for _, c in docs.values()), counts[word]
            score += math.log(1 + (len(docs) - holders + 0.5) / (holders + 0.5)) * 2.2 * f / (
                f + 1.2 * (0.25 + 0.75 * length / mean))
        if set(words(query)) & counts.keys():
            out.append((-round(score, 6), *key, paper))
    return [(f, i, paper, -score) for score, f, i, paper in sorted(out)[:n]]


@pytest.mark.parametrize("query, n", [("the cat", 10), ("THE the, Dog.", 2), ("οδος istanbul", 5), ("nowhere", 3), ("", 3)])
def test_ranked_search(docs, query, n):
    found = relevance.ranked_search(docs, query, n, keep=["paper_id"]).collect()
    expected = bm25(query, n)
    assert [tuple(r)[:3] for r in found] == [r[:3] for r in expected]
    assert [r.score for r in found] == pytest.approx([r[3] for r in expected], abs=2e-6)


@pytest.mark.parametrize("n", [1, 3, 50])
def test_keywords(docs, n):
    expected, all_docs = {}, documents()
    for key, (paper, counts) in all_docs.items():
        scored = sorted((-round(cnt * math.log(len(all_docs) / sum(w in c for _, c in all_docs.values())), 6), w.encode(), cnt)
                        for w, cnt in counts.items())
        expected |= {(*key, paper, w.decode(), cnt): -score for score, w, cnt in scored[:n]}
    found = {tuple(r)[:5]: r.score for r in relevance.keywords(docs, n, keep=["paper_id"]).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key], abs=2e-6) for key in found)


def test_keywords_shuffle_only_rare_words_to_their_frequencies(docs, monkeypatch):
    expected = {tuple(r) for r in relevance.keywords(docs, 3).collect()}
    monkeypatch.setattr(relevance, "COMMON_WORDS", 4)
    found = relevance.keywords(docs, 3)
    assert {tuple(r) for r in found.collect()} == expected
    assert "LeftAnti, BuildRight" in plan_text(relevance.keywords(docs, 3), "simple")


def test_no_documents(docs):
    nothing = docs.limit(0)
    assert relevance.keywords(nothing).collect() == [] == relevance.ranked_search(nothing, "the").collect()


def test_next_words(spark):
    bodies = ["a b c a b d\na b", "a b d\r\na b c", "A b. c", None, "x y", "a b é a b e"]
    docs = spark.createDataFrame([(b,) for b in bodies], "body string")
    follow: dict = defaultdict(Counter)
    for body in bodies:
        for line in lines(body):
            t = tokens(line)
            for a, b, c in zip(t, t[1:], t[2:]):
                follow[a, b][c] += 1
    expected = set()
    for pair, counts in follow.items():
        c = min(counts, key=lambda w: (-counts[w], w.encode()))
        expected.add((*pair, c, counts[c], counts[c] / sum(counts.values())))
    assert {tuple(r) for r in text.next_words(docs).collect()} == expected
