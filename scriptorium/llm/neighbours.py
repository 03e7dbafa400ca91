"""Approximate nearest neighbours by largest inner product.

Vectors are projected onto a few random normal directions. For such a
projection the squared projected distance over the squared true distance
follows a chi-square law, whatever the vectors are. A kd-tree over the
projections yields neighbours in order of projected distance; each is
verified by its true inner product, and the search stops once the law says
that a vector still unseen and nearer than the k-th found one would, with the
wanted probability, have come up already.

The upper part of the tree cuts the corpus into cells, which are shuffled and
searched independently by all queries that the stopping test sends there; the
lower part is built within a cell. Largest inner products become smallest
distances by one added coordinate that gives all vectors the same norm.

Rules: vectors that are NULL, zero, hold NULL or non-finite components or
have another dimension than most take no part. Ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.runtime import prepare, saved

# Random directions; an even number, for the closed form of the law.
DIRECTIONS = 8

# Probability with which a true neighbour is found.
CONFIDENCE = 0.98

# The upper tree is fitted on at most this many vectors; all are indexed.
SAMPLE_ROWS = 32_768

# Vectors in a cell (about) and in a leaf of its tree, queries in a block.
CELL_ROWS = 16_384
LEAF_ROWS = 256
BLOCK_QUERIES = 32_768

SEED = 11


def chi_square_quantile(probability: float, freedom: int) -> float:
    """The value that a chi-square variable of even ``freedom`` stays below with ``probability``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (middle, high) if above > 1 - probability else (low, middle)
    return high


class Projection:
    """Directions and the common norm that all vectors are lifted to."""

    def __init__(self, dimension: int, norm: float):
        self.norm = norm
        self.directions = np.random.default_rng(SEED).standard_normal((dimension + 1, DIRECTIONS))

    def corpus(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.norm**2 - np.einsum("ij,ij->i", vectors, vectors)))
        return np.hstack([vectors, rest[:, None]]) @ self.directions

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return self._scaled(vectors) @ self.directions[:-1]

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        return vectors * (self.norm / np.linalg.norm(vectors, axis=1))[:, None]

    def squared_distance(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Squared lifted distance of each query to a vector with the given inner product."""
        return np.maximum(0, 2 * self.norm**2 - 2 * self.norm * products / np.linalg.norm(queries, axis=1))


def kd_boxes(points: np.ndarray, rows: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Leaves of at most ``rows`` points: their indexes and the bounds of the space each covers."""
    unbounded = np.full(points.shape[1], np.inf)
    open_boxes, leaves = [(np.arange(len(points)), -unbounded, unbounded)], []
    while open_boxes:
        own, low, high = open_boxes.pop()
        spread = np.ptp(points[own], axis=0) if len(own) else unbounded * 0
        axis = int(np.argmax(spread))
        cut = np.median(points[own, axis]) if len(own) > rows and spread[axis] > 0 else None
        below = points[own, axis] < cut if cut is not None else None
        if cut is None or below.all() or not below.any():
            leaves.append((own, low, high))
            continue
        middle_high, middle_low = high.copy(), low.copy()
        middle_high[axis] = middle_low[axis] = cut
        open_boxes += [(own[below], low, middle_high), (own[~below], middle_low, high)]
    indexes, lows, highs = zip(*leaves)
    return list(indexes), np.array(lows), np.array(highs)


def _squared_gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    gaps = np.empty((len(points), len(low)))
    for box in range(len(low)):
        gap = np.maximum(0, np.maximum(low[box] - points, points - high[box]))
        gaps[:, box] = np.einsum("ij,ij->i", gap, gap)
    return gaps


def _best(products: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest products of each line; of equal ones, those with the smallest rows."""
    best = np.argpartition(-products, k - 1, axis=1)[:, :k]
    taken = np.take_along_axis(products, best, 1)
    least = taken.min(axis=1, keepdims=True)
    tied = np.flatnonzero((products == least).sum(axis=1) > (taken == least).sum(axis=1))
    best[tied] = np.lexsort((rows[tied], -products[tied]), axis=1)[:, :k]
    return best


def search(vectors: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int, projection: Projection,
           stop: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and inner product of the ``k`` best vectors found for each query (-1 where fewer), ties to smaller rows.

    ``radius`` is a squared distance within which ``k`` neighbours are known
    to exist, here or elsewhere.
    """
    leaves, low, high = kd_boxes(projection.corpus(vectors), LEAF_ROWS)
    gaps = _squared_gaps(projection.queries(queries), low, high)
    order = np.argsort(gaps, axis=1)
    rows, scores = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    radius = radius.copy()
    for leaf_order in order.T:
        active = np.flatnonzero(gaps[np.arange(len(queries)), leaf_order] <= stop * radius)
        if not len(active):
            break
        for leaf in np.unique(leaf_order[active]):
            own = active[leaf_order[active] == leaf]
            products = np.hstack([scores[own], queries[own] @ vectors[leaves[leaf]].T])
            found = np.hstack([rows[own], np.broadcast_to(leaves[leaf], (len(own), len(leaves[leaf])))])
            best = _best(products, found, k)
            scores[own], rows[own] = np.take_along_axis(products, best, 1), np.take_along_axis(found, best, 1)
            worst = scores[own].min(axis=1)
            full = np.isfinite(worst)
            radius[own[full]] = np.minimum(radius[own[full]],
                                           projection.squared_distance(queries[own[full]], worst[full]))
    return rows, scores


def _matrix(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _usable(df: DataFrame, id_col: str, vector: str) -> DataFrame:
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(id_col).cast("bigint").alias("id"), values.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists(values, lambda x: x != 0)
    )


def crowded_cells(wanted: DataFrame) -> DataFrame:
    """``(cell, blocks)`` for the cells that more than :data:`BLOCK_QUERIES` queries ask."""
    asked = wanted.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_QUERIES)
    return asked.select("cell", F.ceil(F.col("n") / BLOCK_QUERIES).alias("blocks"))


def nearest(queries: DataFrame, corpus: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest found for each query, its own id left out."""
    spark = corpus.sparkSession
    prepare(spark)
    # Equal vectors are one entry of the index. Beyond k others and the
    # query itself, larger ids of a vector can't be among the k nearest.
    by_id = Window.partitionBy("vector").orderBy("id")
    distinct = (
        _usable(corpus, id_col, vector).withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.collect_list("id").alias("ids"))
    )
    distinct = saved(distinct, "neighbours")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = distinct.groupBy(F.size("vector").alias("dimension")).agg(F.count("*").alias("n"), F.max(norm).alias("norm"))
    most = sizes.orderBy(F.desc("n"), "dimension").first()
    schema = f"query_id bigint, rank int, {id_col} bigint, score double"
    if most is None:
        return spark.createDataFrame([], schema)
    dimension, rows = most["dimension"], most["n"]
    projection, stop = Projection(dimension, most["norm"]), chi_square_quantile(CONFIDENCE, DIRECTIONS)
    distinct = distinct.where(F.size("vector") == dimension)
    part = distinct.select("vector").sample(min(1.0, SAMPLE_ROWS / rows), SEED).limit(SAMPLE_ROWS)
    sample = _matrix(part.toArrow().column(0), dimension)
    cells, low, high = kd_boxes(projection.corpus(sample), max(8, len(sample) * CELL_ROWS // rows))
    fitted = spark.sparkContext.broadcast((projection, sample, low, high))

    def to_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection, _, low, high = fitted.value
        for batch in batches:
            if batch.num_rows:
                gaps = _squared_gaps(projection.corpus(_matrix(batch.column(0), dimension)), low, high)
                yield pa.RecordBatch.from_arrays([pa.array(gaps.argmin(axis=1), pa.int32()), *batch.columns],
                                                 names=["cell", "vector", "ids"])

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection, sample, low, high = fitted.value
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column(1), dimension)
                radius = np.full(len(own), np.inf)
                if len(sample) > k:
                    known = np.concatenate([-np.partition(-(part @ sample.T), k, axis=1)[:, k]
                                            for part in np.array_split(own, len(own) // 256 + 1)])
                    radius = projection.squared_distance(own, known)
                query, cell = np.nonzero(_squared_gaps(projection.queries(own), low, high) <= stop * radius[:, None])
                taken = batch.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), *taken.columns, pa.array(radius[query])],
                                                 names=["cell", "id", "vector", "radius"])

    def search_cell(entries: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if entries.num_rows and asked.num_rows:
            # In the order of their smallest ids, so that ties go to these.
            entries = entries.take(np.argsort([min(ids) for ids in entries.column("ids").to_pylist()]))
            ids, query_ids = entries.column("ids").to_pylist(), asked.column("id").to_pylist()
            # One more than k, because the query's own vector may be found.
            rows, scores = search(_matrix(entries.column("vector"), dimension), _matrix(asked.column("vector"), dimension),
                                  asked.column("radius").to_numpy(), k + 1, fitted.value[0], stop)
            for query, own, products in zip(query_ids, rows.tolist(), scores.tolist()):
                near = sorted((-p, i) for row, p in zip(own, products) if row >= 0 for i in ids[row] if i != query)
                found += [(query, i, -p) for p, i in near[:k]]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "id", "score"])

    entries = distinct.mapInArrow(to_cell, "cell int, vector array<double>, ids array<bigint>")
    wanted = _usable(queries, id_col, vector).where(F.size("vector") == dimension)
    wanted = saved(wanted.mapInArrow(to_cells, "cell int, id bigint, vector array<double>, radius double"), "neighbours")
    # Only a cell that very many queries ask is searched in several blocks, each with a copy of the cell.
    crowded = crowded_cells(wanted)
    blocks = F.coalesce("blocks", F.lit(1))
    wanted = wanted.join(crowded, "cell", "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks)).drop("blocks")
    entries = entries.join(crowded, "cell", "left").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))).drop("blocks")
    found = entries.groupBy("cell", "block").cogroup(wanted.groupBy("cell", "block")).applyInArrow(
        search_cell, "query_id bigint, id bigint, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
