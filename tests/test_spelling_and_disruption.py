"""Spelling suggestions and citation disruption against plain Python that compares everything with everything."""

from __future__ import annotations

import random

from scriptorium.operators.disruption import citation_disruption
from scriptorium.operators.spelling import suggestions


def one_slip(a, b):
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                    and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_suggestions(spark):
    rng = random.Random(3)
    made_up = {"".join(rng.choices("abé新", k=rng.randint(1, 6))) for _ in range(700)} | {"x" * 3000, "x" * 3001, "alone-word", "7", "😀"}
    counts = {w: int(rng.paretovariate(0.8)) for w in sorted(made_up)}
    expected = set()
    for w, n in counts.items():
        near = [(-m, v.encode(), v) for v, m in counts.items() if m > n and one_slip(w, v)]
        if near:
            expected.add((w, n, min(near)[2], -min(near)[0]))
    found = suggestions(spark.createDataFrame(list(counts.items()), "word string, records bigint").repartition(3))
    assert found.columns == ["word", "records", "suggestion", "suggestion_records"]
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected) > 100


def test_disruption(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(70), int(rng.paretovariate(0.6)) % 80) for _ in range(700)]
    # One paper is cited by all and cites many; some rows repeat, cite each other, themselves or nothing known.
    rows += [(i, 7) for i in range(70)] + [(7, i) for i in range(0, 80, 3)] + rows[:40] + [(3, None), (None, 3), (9, 9), (200, 201)]
    links = {(a, b) for a, b in rows if a is not None and b is not None and a != b}
    expected = set()
    for paper in {b for _, b in links} & {a for a, _ in links}:
        sources, followers = {b for a, b in links if a == paper}, {a for a, b in links if b == paper}
        together = sum(any((f, s) in links for s in sources) for f in followers)
        expected.add((paper, together, len(followers) - together, (len(followers) - 2 * together) / len(followers)))
    found = citation_disruption(spark.createDataFrame(rows, "citing_id bigint, cited_id bigint").repartition(3))
    assert {tuple(r) for r in found.collect()} == expected
    assert citation_disruption(spark.createDataFrame([], "citing_id bigint, cited_id bigint")).count() == 0
