"""Exact search against all inner products, with ties, odd rows and several blocks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scriptorium.llm import exact_search


def brute(rows, scale, k, every):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    out = []
    for query, asked in whole:
        if query % every == 0:
            near = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in whole if i != query)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(near[:k], 1)]
    return sorted(out)


def searched(table, scale, k, every):
    whole = exact_search.scaled_to_integers(table, scale)
    found = exact_search.top_k(whole.where(f"id % {every} = 0"), whole, k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("grid", [False, True])
def test_equals_all_inner_products(spark, monkeypatch, grid):
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(exact_search, "BINS", 16)
    rng = np.random.default_rng(3)
    # Small integers give many equal scores, and a third of all rows are one vector.
    vectors = rng.integers(-1, 2, (400, 6)) / 4 if grid else rng.standard_normal((400, 6))
    vectors[100:230] = vectors[7]
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(400), vectors)]
    odd = [(500, None), (510, []), (520, [float("nan")] * 6), (530, [None] * 6), (540, [1.0]), (550, [float("inf")] * 6),
           (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    assert searched(table, 256, 5, 10) == brute(rows, 256, 5, 10)


def test_large_components_are_exact(spark):
    rows = [(i, [2.0**27 + i, 2.0**27 - i, 1.0]) for i in range(12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert searched(table, 8, 3, 4) == brute(rows, 8, 3, 4)
    far = spark.createDataFrame([(0, [1e18]), (1, [1e18])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError):
        searched(far, 1, 3, 1)


def test_few_repeated_and_no_rows(spark):
    rows = [(0, [1.0, 0.0], "x"), (0, [1.0, 0.0], "x"), (1, [2.0, 1.0], "y"), (1, [2.0, 1.0], "y")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    assert searched(table, 1, 5, 2) == [(0, 1, 1, 2), (0, 2, 1, 2)]
    assert searched(table.limit(0), 1, 5, 2) == []
    assert searched(table.where("vec_id = 1"), 1, 5, 2) == []
