"""Approximate aggregates with bounded memory per task.

Both sketches are built-in Spark aggregates: each task folds its rows into a
fixed-size sketch, sketches are merged after the shuffle, and no task ever
holds a per-key table, however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the register count of the HyperLogLog distinct-count sketch. 2^16
# registers (32 KiB per sketch) give a relative standard error near 0.4 %,
# so a 2 % error is about a five-sigma event.
DISTINCT_LG_K = 16

# Items each frequent-items sketch tracks. The count error of such a sketch
# is at most about 3.5 / 8192 of the rows counted, far inside 1/2000 of
# them, which keeps the top-k set and its estimates within 1/1000.
TRACKED_ITEMS = 16384

# Hash buckets that each offer one value where the sketch returns too few.
FILLERS = 256


def approx_distinct(df: DataFrame, column: str, out: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row: ``out``, the estimated number of distinct non-NULL values (DOUBLE).

    Each task builds a HyperLogLog sketch of ``2**lg_k`` registers; the
    sketches are unioned and estimated once. The estimate is deterministic:
    the same input gives the same value.
    """
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return df.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(out))


def approx_top_k(df: DataFrame, column: str, k: int = 10, out_item: str = "item",
                 out_count: str = "cnt_estimate", tracked: int = TRACKED_ITEMS) -> DataFrame:
    """``(item, cnt_estimate)``: the ``k`` most frequent non-NULL values, estimated.

    A frequent-items sketch per task is merged into one. It omits values
    rarer than its error, so where it returns fewer than ``k``, others fill
    the result with estimate 1, taken from :data:`FILLERS` hash buckets of
    the values left. Fewer than ``k`` rows come only from few values.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    values = df.where(F.col(column).isNotNull()).select(column)
    sketch = values.agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})").alias("_top")
    )
    top = sketch.select(F.explode("_top").alias("_e")).select(
        F.col("_e.item").alias(out_item), F.col("_e.count").cast("bigint").alias(out_count)
    )
    others = values.select(F.col(column).alias(out_item)).join(F.broadcast(top.select(out_item)), out_item, "left_anti")
    fillers = others.groupBy(F.pmod(F.xxhash64(out_item), F.lit(FILLERS))).agg(F.min(out_item).alias(out_item))
    filled = top.unionByName(fillers.select(out_item, F.lit(1).cast("bigint").alias(out_count)))
    return filled.orderBy(F.desc(out_count), out_item).limit(k)
