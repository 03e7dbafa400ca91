"""The rule ensemble on made-up good and bad texts that it has not seen."""

from __future__ import annotations

import random

import pytest

from scriptorium.llm import quality


def text(rng, good):
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
    if good:
        return " ".join(words) + "."
    return rng.choice([" ".join(w + "%%%" for w in words), " ".join(words[:2] * 60), "!! ".join(words).upper()])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, None), (None, 1), (7777, 0)], "doc_id long, quality int")
    return quality.fit(docs, labels)


def test_unseen_texts_are_told_apart(spark, model):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, text(rng, i % 2), i % 2) for i in range(300)], "doc_id long, text string, label int")
    rows = model.score(docs).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in rows) >= 0.97 * len(rows)
    assert 0 < len(model.rules) and all(rule.weight for rule in model.rules) and "signs" in " ".join(map(str, model.rules))


def test_odd_rows_and_clashing_names(spark, model):
    docs = spark.createDataFrame([(1, None, 5, "x"), (1, "", 5, "x"), (None, "long " * 200_000, None, None)],
                                 "doc_id long, text string, words int, score string")
    scored = model.score(docs)
    assert scored.columns == ["doc_id", "text", "words", "score"]
    rows = scored.collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows) and rows[0].score == rows[1].score
    assert model.score(docs.limit(0)).count() == 0


def test_labels_of_one_kind_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, quality int")
    assert all(r.score < 0.01 for r in quality.fit(docs, labels).score(docs).collect())
    assert all(r.score > 0.99 for r in quality.fit(docs, labels.limit(0)).score(docs).collect())
