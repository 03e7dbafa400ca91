"""Words that rise from month to month, texts that name titles, and searches in a written index, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from brute import words

from scriptorium.operators import index, mentions, trends
from scriptorium.plans import jobs
from scriptorium.sources.sinks import read_shards


def day(month, d=1, hour=0):
    return dt.datetime(2026, month, d, hour, tzinfo=dt.timezone.utc)


DATED = [
    ("f1", 1, day(1), "old old word the the the"),
    ("f1", 2, day(1, 31, 23), "the word. OLD"),
    ("f1", 3, day(2), "new new the Word"),
    ("f1", 4, day(2, 28), None),
    ("f1", 5, day(4), "the (new) old zz yy xx"),
    ("f1", 6, None, "never counted"),
    ("f2", 1, day(4), "the the the aa bb"),
]
# A row loaded more than once is one document.
DATED += [DATED[2]] * 2 + [DATED[4]]


@pytest.mark.parametrize("n", [1, 2, 10])
def test_trending_words(spark, n):
    docs = spark.createDataFrame(DATED, "source_file string, line_no bigint, written_at timestamp, body string").repartition(3)
    counts = defaultdict(Counter)
    for _, _, written, body in set(DATED):
        if written:
            counts[written.date().replace(day=1)].update(words(body))
    expected = {}
    for month in sorted(counts)[1:]:
        before = sum((c for m, c in counts.items() if m < month), Counter())
        now, all_before, scored = sum(counts[month].values()), sum(before.values()), []
        for word, a in counts[month].items():
            b = before[word]
            if a * all_before > b * now:
                p = (a + b) / (now + all_before)
                score = 2 * (a * math.log(a / (now * p)) + (b * math.log(b / (all_before * p)) if b else 0))
                scored.append((-round(score, 6), word.encode(), a))
        expected |= {(month, word.decode(), a): -score for score, word, a in sorted(scored)[:n]}
    found = trends.trending_words(trends.monthly_word_counts(docs), n).collect()
    assert {tuple(r)[:3] for r in found} == expected.keys() and len(found) == len(expected)
    assert all(r.score == pytest.approx(expected[tuple(r)[:3]], abs=2e-6) for r in found)


TITLES = [(1, "The Cat"), (1, "the cat!"), (1, "The Cat"), (2, "the  (cat)"), (3, "cat"), (4, " .,"), (5, None), (6, "Dog: a life"),
          (7, "at sat"), (8, "the the"), (9, "On the mat the cat"), (10, "nowhere at all"), (None, "dog")]
TEXTS = [("f", 1, 1, "The cat sat on the mat"), ("f", 2, 2, "On the\nmat, the CAT."), ("f", 3, 3, "dog a\tlife the the the"),
         ("f", 4, 4, None), ("f", 5, 5, "thecat the.cat"), ("f", 6, 6, "the dog, a cat"), ("f", 7, 7, "cat"), ("f", 8, 8, "")]


def test_title_mentions(spark):
    titles = spark.createDataFrame(TITLES, "paper_id bigint, title string")
    docs = spark.createDataFrame(TEXTS + TEXTS[:3], "source_file string, line_no bigint, paper_id bigint, body string")
    expected = Counter()
    for paper, title in set(TITLES):
        phrase = words(title)
        if phrase:
            expected[paper, title, sum(
                owner != paper and any(words(body)[i:i + len(phrase)] == phrase for i in range(len(words(body))))
                for _, _, owner, body in TEXTS)] += 1
    assert Counter(tuple(r) for r in mentions.title_mentions(titles, docs).collect()) == expected
    assert {r.records for r in mentions.title_mentions(titles, docs.limit(0)).collect()} == {0}
    assert mentions.title_mentions(titles.limit(0), docs).collect() == []


def test_parts_of_titles_are_not_kept_from_texts(spark, monkeypatch):
    rows, saved = {}, mentions.saved

    def counting(df, purpose):
        table = saved(df, purpose)
        if "line_no" in table.columns:
            rows[purpose] = table.count()
        return table

    monkeypatch.setattr(mentions, "saved", counting)
    titles = spark.createDataFrame([(1, "on the mat of the cat in a hat"), (2, "a dog of the cat")], "paper_id bigint, title string")
    texts = [("f", i, 3, "on the mat the cat in of the cat a dog of") for i in range(50)] + [("f", 50, 3, "on the mat of the cat in a hat")]
    docs = spark.createDataFrame(texts, "source_file string, line_no bigint, paper_id bigint, body string")
    assert {(r.paper_id, r.records) for r in mentions.title_mentions(titles, docs).collect()} == {(1, 1), (2, 0)}
    assert rows and max(rows.values()) < len(texts)


LINES = ["a b\tThe cat. the Cat", "x,1\tcat", "x,1\tthe", "\tthe cat sat", "007\tcat the", "7\tcat\tthe", "no text", "", "9\tthe"]


@pytest.fixture(scope="module")
def written_index(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("index")
    (folder / "texts").write_bytes("\r\n".join(LINES).encode())
    jobs.postings_job(spark, str(folder / "texts"), str(folder / "index"), text_files=True)
    return str(folder / "index")


@pytest.mark.parametrize("query", ["the cat", "CAT, the the", "cat", "sat the cat", "dog the", "", " .,"])
def test_indexed_search(spark, written_index, query):
    texts = defaultdict(set)
    for line in LINES:
        doc_id, _, body = line.partition("\t")
        texts[doc_id].update(words(body))
    expected = sorted(doc_id for doc_id, held in texts.items() if words(query) and held >= set(words(query)))
    assert sorted(r.paper_id for r in jobs.indexed_search(spark, written_index, query, text_files=True).collect()) == expected


def test_a_search_opens_only_the_shards_of_its_words(spark, written_index):
    postings = read_shards(spark, written_index, "word string, paper_id string")
    plan = index.documents_with_all(postings, "cat")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word,cat)" in plan
