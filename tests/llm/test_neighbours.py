"""Neighbours against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from scriptorium.llm import neighbours


def brute(rows, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float64)
    out = {}
    for i, v in rows:
        if i % 20 == 0:
            scores = vectors @ np.array(v, dtype=np.float64)
            order = [j for j in np.lexsort((ids, -scores.round(12))) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_recall_order_and_scores(spark, spread, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 700)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * np.exp(spread * rng.standard_normal((3000, 1)))
    vectors[100:900] = vectors[7]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4020, []), (4040, [0.0] * 24), (4060, [float("nan")] * 24), (4080, [None] * 24), (4100, [1.0] * 3), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found: dict[int, list] = {}
    for r in neighbours.nearest(table.where("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    expected = brute(rows, 20)
    assert found.keys() == expected.keys() and all(len(v) == 20 for v in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.95 * 20 * len(expected)
    by_id = dict(rows)
    for query, near in found.items():
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - np.dot(np.float64(by_id[query]), np.float64(by_id[i]))) < 1e-9 for i, s in near)
    assert found[100] == expected[100] or [i for i, _ in found[100]] == [i for i, _ in expected[100]]


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(table.where("vec_id = 0"), table).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 1.0), (0, 2, 2, 0.5)]
    assert neighbours.nearest(table, table.limit(0)).count() == 0 == neighbours.nearest(table.limit(0), table).count()


def test_ties_go_to_smaller_ids(spark, monkeypatch):
    # Small integers: nearly every place is a tie, also the last one. Crowded cells are searched in blocks.
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(5)
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(600), rng.integers(-2, 3, (600, 4)).astype(float)) if v.any()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found: dict[int, list] = {}
    for r in neighbours.nearest(table.where("vec_id % 20 = 0"), table, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == brute(rows, 7)


def test_only_crowded_cells_are_copied(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    wanted = spark.createDataFrame([(1,)] * 10 + [(2,)] * 25 + [(3,)], "cell int")
    assert [tuple(r) for r in neighbours.crowded_cells(wanted).collect()] == [(2, 3)]


def test_chi_square_quantile():
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
