"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa

from scriptorium.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return TERM.findall((text or "").translate(SMALL))


def brute(docs, queries, k):
    counts = [(i, Counter(words(t))) for i, t in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    asked: dict = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(words(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for i, c in counts:
            m, score = 100 - 90 + 90 * sum(c.values()) * n // length, 0
            for term in terms & c.keys():
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                score += w * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def searched(spark, docs, queries, k=10):
    index, documents = ranked_search.build_index(docs)
    found = ranked_search.search(index, documents, queries, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return Counter(tuple(r) for r in found.collect())


def test_equals_scoring_every_document(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Über", "naïve", "日本", "A1b"]
    often = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, often, k=rng.choice([1, 5, 40, 400])))) for i in range(1500)]
    docs += [(2000 + i, docs[3][1]) for i in range(700)]
    docs += [(5000, None), (5001, ""), (5002, " ,;- \x00"), (5003, "w1 " * 90_000), (None, "w1 w2"), (7, "w7-W7 W8"), (7, "w7-W7 W8")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(40)]
    queries += [(50, "w0"), (51, None), (52, "nowhere"), (53, "w1 w1, W1"), (54, "w2"), (54, "w3"), (None, "w9 über Über")]
    rows = [(i, t, "clash", 1) for i, t in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, term string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert searched(spark, table, asked) == brute(docs, queries, 10)
    assert searched(spark, table, asked, 1) == brute(docs, queries, 1)


def test_no_documents_and_no_queries(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a c")], "item_id long, text string")
    assert not searched(spark, docs.limit(0), queries) and not searched(spark, docs, queries.limit(0))
    assert searched(spark, docs, queries) == brute([(1, "a b"), (2, "c")], [(1, "a c")], 10)


def test_blocks_without_a_candidate_stay_packed(monkeypatch):
    # One rare term in the first block outweighs a common one, whose other blocks can't reach the best.
    texts = ["rare common"] * 3 + ["common"] * 2000
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], names=["id", "text"])
    _, lists = ranked_search._index_shard(0, batch, len(texts), 2006)
    rows = {}
    for row in lists.to_pylist():
        entry = {name: ranked_search.np.array(row[name]) for name in ("blocks", "tops", "ends")}
        rows[row["term"]] = entry | {"postings": ranked_search.np.frombuffer(row["postings"], dtype="<u4")}
    opened = []
    unpacked = ranked_search.ShardList.unpacked
    monkeypatch.setattr(ranked_search.ShardList, "unpacked", lambda self, place: opened.append(place) or unpacked(self, place))
    asked = [ranked_search.ShardList(rows["rare"], 6000), ranked_search.ShardList(rows["common"], 1)]
    found, _ = ranked_search.best_of_shard(asked, 8, 3)
    assert found.tolist() == [0, 1, 2] and opened == [0, 0]
