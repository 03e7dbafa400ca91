"""PageRank over the citation graph, iterated to convergence on Spark."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import checkpoint_root


def _extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Weights g (summing to 1) that minimise |sum_j g_j u_j| given the Gram
    matrix of the differences u_j; the last iterate alone when unsolvable."""
    k = gram.shape[0]
    fallback = np.eye(k)[-1]
    scale = np.max(np.diag(gram))
    if not np.isfinite(scale) or scale <= 0:
        return fallback
    g = gram / scale
    y = np.linalg.lstsq(g, np.ones(k), rcond=1e-13)[0]
    total = y.sum()
    if not np.all(np.isfinite(y)) or abs(total) < 1e-300:
        return fallback
    weights = y / total
    # Never accept a combination whose residual is larger than the last step's.
    if weights @ g @ weights > g[-1, -1] * (1 + 1e-9):
        return fallback
    return weights


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8, max_iterations: int = 1000,
             window: int = 6, extrapolate: bool = True, citing: str = "citing_id", cited: str = "cited_id",
             out: str = "paper_id") -> DataFrame:
    """``(paper_id, rank)`` for every node of the graph; ranks sum to 1.

    Nodes are all citing ids and all non-NULL cited ids. Each edge row is one
    edge, so repeated rows are parallel edges and self-citations loops. The
    rank solves ``r(v) = (1-d)/N + d * (sum_{u->v} r(u)/outdeg(u) + S/N)``,
    where S is the rank held by nodes without out-edges.

    The dangling rank S is spread evenly, so it adds the same amount to every
    node, and ``r`` is proportional to the solution of ``x = c + W x`` with
    ``W[v, u] = d * mult(u, v) / outdeg(u)``. A node that nobody cites has
    ``x = 1``, so its out-edges fold into the constant ``c`` of their
    targets, computed once; only edges between cited nodes take part in the
    iteration. The ranks are ``x`` over its sum.

    Iteration runs in cycles of ``window`` steps ``x' = c + W x``, chained
    into one Spark job that ends in a reliable checkpoint under
    ``spark.checkpoint.dir``. With ``extrapolate``, each cycle then restarts
    from the combination of its iterates with the smallest residual (reduced
    rank extrapolation; for a linear iteration it equals restarted GMRES):
    the Gram matrix of the step differences, ``window`` x ``window``
    numbers, is the only data that reaches the driver. The fixed point is
    unchanged; only the path to it is shorter. Iteration stops when the
    first step of a cycle changes no value by more than ``tolerance``
    relative to itself.

    Each step is one join of the values with the edges and one aggregation
    per target (partial aggregation absorbs targets with very many
    in-edges). Every node also has a carry row in the edge table, so a step
    reads the previous values once and carries them along. The edges are
    hash-partitioned by source and cached, and since each step's values come
    out of the per-node aggregation partitioned the same way, the join moves
    neither side: a step shuffles per-node values only. Ranks that have not
    converged after ``max_iterations`` are an error.
    """
    if not 0.0 < damping < 1.0:
        raise ValueError("damping must lie strictly between 0 and 1")
    if window < 2:
        raise ValueError("window must be at least 2")
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.where(F.col(cited).isNotNull()).select(F.col(citing).alias("src"), F.col(cited).alias("dst"))

    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = (
        links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
        .join(out_degree, "src")
        .select("src", "dst", (F.lit(damping) * F.col("mult") / F.col("outdeg")).alias("w"))
    )
    cited_nodes = links.select(F.col("dst").alias("node")).distinct().checkpoint()
    sources = cited_nodes.withColumnRenamed("node", "src")
    constants = (
        weighted.join(sources, "src", "left_anti")
        .groupBy("dst").agg(F.sum("w").alias("c"))
        .join(cited_nodes.withColumnRenamed("node", "dst"), "dst", "right")
        .select(F.col("dst").alias("node"), (F.lit(1.0) + F.coalesce("c", F.lit(0.0))).alias("c"))
        .checkpoint()
    )
    # Edges whose source is cited iterate (the others only feed constants),
    # plus one carry row (no weight) per cited node.
    carry = cited_nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                               F.lit(None).cast("double").alias("w"))
    moving = weighted.join(sources, "src", "left_semi").unionByName(carry).checkpoint()

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edge_side = moving.repartition(partitions, "src").persist(StorageLevel.MEMORY_AND_DISK)

    def step(wide: DataFrame, j: int) -> DataFrame:
        """x_{j+1} = c + W x_j, carrying x_0 .. x_j along."""
        kept = [f"x{i}" for i in range(j + 1)]
        new = f"x{j + 1}"
        values = wide.select(F.col("node").alias("src"), *kept)
        joined = edge_side.join(values.hint("shuffle_hash"), "src")
        is_carry = F.col("w").isNull()
        spread = joined.select(
            F.col("dst").alias("node"),
            F.when(is_carry, F.lit(0.0)).otherwise(F.col("w") * F.col(f"x{j}")).alias(new),
            *[F.when(is_carry, F.col(k)).otherwise(F.lit(0.0)).alias(k) for k in kept],
        )
        base = constants.select("node", F.col("c").alias(new), *[F.lit(0.0).alias(k) for k in kept])
        return base.unionByName(spread).groupBy("node").agg(*[F.sum(k).alias(k) for k in [*kept, new]])

    start = constants.select("node", F.col("c").alias("x"))
    final = None
    iterations = 0
    while final is None:
        wide = start.select("node", F.col("x").alias("x0"))
        for j in range(window):
            wide = step(wide, j)
        wide = wide.checkpoint()
        iterations += window
        diffs = [F.col(f"x{i + 1}") - F.col(f"x{i}") for i in range(window)]
        sums = [F.sum(diffs[i] * diffs[j]) for i in range(window) for j in range(i, window)]
        stats = wide.agg(F.max(F.abs(diffs[0]) / F.col("x1")), *sums).first()
        change = stats[0]
        if change is not None and change > tolerance and iterations >= max_iterations:
            edge_side.unpersist()
            raise RuntimeError(f"PageRank still changes by {change:.3g} after {iterations} iterations")
        if change is None or change <= tolerance:
            final = wide.select("node", F.col("x1").alias("x"))
            break
        if extrapolate:
            gram = np.zeros((window, window))
            values = iter(stats[1:])
            for i in range(window):
                for j in range(i, window):
                    gram[i, j] = gram[j, i] = next(values) or 0.0
            weights = _extrapolation_weights(gram)
        else:
            weights = np.eye(window)[-1]
        combined = sum(F.lit(float(g)) * F.col(f"x{i + 1}") for i, g in enumerate(weights))
        start = wide.select("node", combined.alias("x"))

    uncited = (
        edges.select(F.col(citing).alias("node")).where(F.col("node").isNotNull()).distinct()
        .join(cited_nodes, "node", "left_anti")
        .select("node", F.lit(1.0).alias("x"))
    )
    values = final.unionByName(uncited)
    total = values.agg(F.sum("x")).first()[0] or 1.0
    # The values are checkpointed, so the result no longer needs the cache.
    edge_side.unpersist()
    return values.select(F.col("node").alias(out), (F.col("x") / F.lit(total)).alias("rank"))
