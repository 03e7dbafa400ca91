"""URL rules case by case, and the models on held-out made-up addresses."""

from __future__ import annotations

import random

import numpy as np

from scriptorium.llm import url_filter
from scriptorium.llm.url_filter import Rule

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]
CASES = [
    ("http://a.example.net/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://EXAMPLE.Net/EN/1#y", "example.net", "/EN/1", "net/", "block"),
    ("http://myexample.com/de/1", "myexample.com", "/de/1", None, None),
    ("http://x.net?q=/", "x.net", "", None, None),
    ("http://example.com/de/://b.net/", "example.com", "/de/://b.net/", "example.com/de/", "block"),
    ("no scheme", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
]


def test_rules(spark):
    table = spark.createDataFrame([(c[0], i, "clash") for i, c in enumerate(CASES)], "url string, n int, host string")
    rows = url_filter.apply_rules(table, RULES).orderBy("n").collect()
    assert [(r.url, r.host, r.path, r.rule, r.rule_verdict) for r in rows] == CASES


def test_smoothed_models_are_distributions(spark):
    rng = random.Random(2)
    # Made-up addresses of few letters, so that contexts of all lengths repeat.
    labelled = [("".join(rng.choices("abя新", k=rng.randint(0, 30))), rng.random() < 0.7) for _ in range(300)]
    table = url_filter.count_contexts(spark.createDataFrame(labelled, "url string, accepted boolean")).cache()
    contexts = ["abяabя", "新新新新新a", "zzzzza", "zzzzzz", url_filter.EDGE * url_filter.ORDER]
    seen = "abя新" + url_filter.EDGE
    asked = spark.createDataFrame([(c + x,) for c in contexts for x in seen + "?"], "window string")
    found = {r.window: np.array([r.accepted, r.rejected]) for r in url_filter.probabilities(table, asked).collect()}
    for c in contexts:
        unseen = (url_filter.CHARACTERS - len(seen)) * found[c + "?"]
        assert np.allclose(sum(found[c + x] for x in seen) + unseen, 1)


def test_letters_of_any_script_and_long_contexts_count(spark):
    # Made-up addresses that differ only in Cyrillic or Chinese letters, or in what follows a letter five
    # characters later.
    pairs = [("новости", "казино"), ("新闻", "赌场"), ("a1234x", "a1234y"), ("b1234y", "b1234x")]
    labelled = [(f"http://{word}.example/{i}", good) for i in range(60) for pair in pairs for word, good in zip(pair, (True, False))]
    model = url_filter.fit(spark.createDataFrame(labelled, "url string, accepted boolean"))
    fresh = spark.createDataFrame([(f"http://{w}.example/77",) for pair in pairs for w in pair], "url string")
    verdicts = {r.url.split("/")[2][:-8]: r.verdict for r in url_filter.judge_urls(fresh, [], model).collect()}
    assert verdicts == {w: v for pair in pairs for w, v in zip(pair, ("allow", "block"))}
    contexts = {r.text for r in model.table.where("step % 2 = 0").collect()}
    assert {"", "овости", "/新闻.ex", "/a1234"} <= contexts


def test_models_tell_unseen_addresses_apart(spark):
    rng = random.Random(4)

    def address(kind):
        words = ["news", "science", "library", "garden"] if kind else ["pills", "casino", "xxx", "free-win"]
        return f"http://{rng.choice(words)}{rng.randint(0, 99)}.example/{rng.choice(words)}/{rng.randint(0, 9999)}"

    labelled = spark.createDataFrame([(address(i % 3 > 0), i % 3 > 0) for i in range(1500)], "url string, accepted boolean")
    model = url_filter.fit(labelled)
    fresh = [(address(i % 2), i % 2) for i in range(400)]
    scores = {r.url: r.score for r in model.score(spark.createDataFrame(fresh, "url string, kind int")).collect()}
    assert sum((scores[u] >= model.threshold) == bool(kind) for u, kind in fresh) >= 0.97 * len(fresh)
    pages = spark.createDataFrame([(u,) for u, _ in fresh] + [(None,), ("http://a.net/",)], "url string")
    rows = {r.url: r for r in url_filter.judge_urls(pages, RULES, model).collect()}
    assert all((rows[u].verdict == "allow") == (scores[u] >= model.threshold) for u, _ in fresh)
    assert rows["http://a.net/"].verdict == "block" and rows[None].verdict in ("allow", "block")


def test_without_both_labels_nothing_is_rejected(spark):
    only = spark.createDataFrame([("http://a/", True)], "url string, accepted boolean")
    for labelled in (only, only.limit(0)):
        assert url_filter.fit(labelled).threshold == -np.inf


def test_what_rules_cannot_look_at(spark):
    urls = ["http://m.News.example.com/de/a/b?q#f", "http://example.net/en/1", "http://org", "http://a..b.c.d//x/", "no scheme", "", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in rows.select(url_filter.beyond_rules("url", RULES)).collect()] == [
        "m.news/a/b", "/1", "", "a..b/x/", "no scheme", "", None]
    assert rows.select(url_filter.beyond_rules("url", [])).first()[0] == "m.news.example.com/de/a/b"


def by_host(spark, label):
    """Made-up addresses on 300 hosts, ten of each, with the label that ``label`` gives to a word and a domain."""
    rng = random.Random(6)
    rows = []
    for i in range(300):
        word, domain = rng.choice(["news", "garden", "casino", "pills"]), rng.choice(["net", "org"])
        rows += [(f"http://{word}{i}.example.{domain}/en/{rng.randint(0, 9999)}", label(word, domain)) for _ in range(10)]
    return spark.createDataFrame(rows, "url string, accepted boolean").withColumns(
        {"beyond": url_filter.beyond_rules("url", RULES), "host": url_filter.host_and_path("url")[0]})


def test_labels_that_only_repeat_the_domain_reject_nothing(spark):
    labelled = by_host(spark, lambda word, domain: domain == "org")
    assert url_filter.fit(labelled, "beyond", together="host").threshold == -np.inf


def test_labels_by_host_name_carry_over_to_new_hosts(spark):
    model = url_filter.fit(by_host(spark, lambda word, domain: word in ("news", "garden")), "beyond", together="host")
    # Made-up hosts that were not learned, each on a domain that no rule decides.
    fresh = spark.createDataFrame([(f"http://{w}777.example.com/en/5",) for w in ("news", "garden", "casino", "pills")], "url string")
    judged = url_filter.judge_urls(fresh.withColumn("beyond", url_filter.beyond_rules("url", RULES)), RULES, model, scored="beyond")
    assert [r.verdict for r in judged.orderBy("url").collect()] == ["block", "allow", "allow", "block"]
