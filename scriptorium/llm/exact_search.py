"""Exact top-k search by inner product over integer vectors.

Every query is scored against every vector. No task keeps or sorts the scores:
each returns a histogram of them, the sum of all histograms tells which bin
holds a query's k-th best score, and the next pass divides that bin alone,
until it is one value wide. A last pass then fetches the scores from that value
up, and ties go to the smaller id.

The vectors stay where they are stored; queries come to them in blocks. A block
and its histograms have a fixed size, so memory doesn't grow with the tables.

Rules: vectors that are NULL, empty, hold NULL or non-finite components or have
another dimension than most take no part, nor do rows without an id. Each row
is a candidate of its own, repeated or not; of several queries with one id, the
smallest vector asks. A query's own id is never among its results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.runtime import prepare, saved
from scriptorium.session import fresh_folder

# Queries in a block (about), and bins of a query's histogram.
BLOCK_QUERIES = 2048
BINS = 512

# Vectors that are scored at once against a block.
CHUNK_ROWS = 512


def scaled_to_integers(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, vector)`` with every component x as floor(scale * x); rows that can't take part are left out."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & finite & (F.size(vector) > 0))
    return usable.select(F.col(id_col).cast("bigint").alias("id"),
                         F.transform(values, lambda x: F.floor(F.lit(float(scale)) * x)).alias("vector"))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


class Block:
    """A block of queries and what is known of each one's k-th best score.

    It lies in ``span`` values from ``low`` on, where ``need`` scores are
    still to be counted from the top; higher scores are counted already.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm: float, k: int):
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        most = float(norms.max() * norm)
        if most >= 2.0**62:
            raise ValueError("inner products of these vectors leave the 64-bit range")
        # Doubles are exact, and faster, while no partial sum reaches 2^53.
        self.kind = np.float64 if most < 2.0**53 else np.int64
        self.ids, self.vectors, self.bins = ids, vectors.astype(self.kind), BINS
        reach = np.ceil(norms * norm).astype(np.int64) + 1
        self.low, self.span, self.need = -reach, 2 * reach + 1, np.full(len(ids), k)

    @property
    def width(self) -> np.ndarray:
        return -(-self.span // self.bins)

    def narrow(self, query: np.ndarray, bin_: np.ndarray, above: np.ndarray) -> None:
        """Go on within the bin that holds the k-th score; queries without one have too few scores and take all."""
        width, few = self.width, np.ones(len(self.ids), dtype=bool)
        few[query] = False
        self.low[query] += bin_ * width[query]
        self.need[query] -= above
        self.span = np.where(few, 1, width)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of some vectors, their scores for each query, and which of these are of the query's own id."""
        for batch in batches:
            vectors = _matrix(batch.column(1), self.vectors.shape[1]).astype(self.kind)
            ids = batch.column(0).to_numpy()
            for start in range(0, len(ids), CHUNK_ROWS):
                own = ids[start:start + CHUNK_ROWS]
                found = vectors[start:start + CHUNK_ROWS] @ self.vectors.T
                yield own, found.astype(np.int64), own[:, None] == self.ids

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(query, bin, n, need)`` for the highest bins that hold ``need`` scores.

        All scores together have their k-th best no lower than any part of
        them has, so lower bins can't matter.
        """
        counts = np.zeros(len(self.ids) * self.bins, dtype=np.int64)
        first = np.arange(len(self.ids)) * self.bins
        for _, scores, same in self.scores(batches):
            bins = (scores - self.low) // self.width
            inside = (scores >= self.low) & (scores < self.low + self.span) & ~same
            counts += np.bincount((bins + first)[inside], minlength=len(counts))
        counts = counts.reshape(-1, self.bins)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bin_ = np.nonzero((counts > 0) & (above < self.need[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bin_), pa.array(counts[query, bin_]),
                                          pa.array(self.need[query])], names=["query", "bin", "n", "need"])

    def best(self, batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
        """``(query_id, id, score)``: the ``k`` best here of each query, none below its k-th best score."""
        query, ids, scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
        for own, found, same in self.scores(batches):
            row, asked = np.nonzero((found >= self.low) & ~same)
            if len(row):
                query, ids = np.append(query, asked), np.append(ids, own[row])
                scores = np.append(scores, found[row, asked])
                order = np.lexsort((ids, -scores, query))
                place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                kept = order[place < k]
                query, ids, scores = query[kept], ids[kept], scores[kept]
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(ids), pa.array(scores)],
                                         names=["query_id", "id", "score"])


def _locate(vectors: DataFrame, block: Block) -> Block:
    """Narrow the block's ranges until each is the k-th best score itself."""
    from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
    while block.span.max() > 1:
        asked = vectors.sparkSession.sparkContext.broadcast(block)
        counted = vectors.mapInArrow(lambda batches, asked=asked: asked.value.histograms(batches),
                                     "query bigint, bin bigint, n bigint, need bigint")
        reached = counted.groupBy("query", "need", "bin").agg(F.sum("n").alias("n")).withColumn(
            "total", F.sum("n").over(from_top))
        holding = reached.where("total >= need AND total - n < need").selectExpr("query", "bin", "total - n AS above")
        block.narrow(*(column.to_numpy() for column in holding.toArrow().columns))
        asked.unpersist()
    return block


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors with the largest inner product for each query.

    Both tables are ``(id, vector array<bigint>)``, as
    :func:`scaled_to_integers` makes them.
    """
    spark = vectors.sparkSession
    prepare(spark)
    vectors = saved(vectors, "exact-search")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    sizes = vectors.groupBy(F.size("vector").alias("dimension")).agg(F.count("*").alias("n"), F.max(norm).alias("norm"))
    most = sizes.orderBy(F.desc("n"), "dimension").first()
    schema = "query_id bigint, id bigint, score bigint"
    found = spark.createDataFrame([], schema)
    if most is not None:
        same_size = F.size("vector") == most["dimension"]
        vectors = vectors.where(same_size)
        asking = saved(queries.where(same_size).groupBy("id").agg(F.min("vector").alias("vector")), "exact-search")
        blocks = -(-asking.count() // BLOCK_QUERIES)
        folder = fresh_folder(spark, "exact-search")
        for number in range(blocks):
            part = asking.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks()
            if part.num_rows:
                ids, matrix = part.column(0).to_numpy(), _matrix(part.column(1).combine_chunks(), most["dimension"])
                asked = spark.sparkContext.broadcast(_locate(vectors, Block(ids, matrix, most["norm"], k)))
                best = vectors.mapInArrow(lambda batches, asked=asked: asked.value.best(batches, k), schema)
                best.write.mode("append").parquet(folder)
        if blocks:
            found = spark.read.schema(schema).parquet(folder)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
