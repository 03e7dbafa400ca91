"""What the operators that run Python on the executors need from a session."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.sources.storage import saved

__all__ = ["join_groups", "prepare", "saved", "slices"]

# Largest Arrow batch handed to a Python worker, in bytes. Rows are whole
# texts, so a limit on the number of rows alone would not bound memory.
BATCH_BYTES = 32 * 1024 * 1024

# Largest groups that are looked up in a broadcast table. Any other group has
# at most one in so many of all rows.
LARGEST_GROUPS = 1000

_shipped: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors once per application and bound the
    bytes of an Arrow batch.

    Executors then import the operators by name, so what a worker has
    learned (compiled patterns, encoded words) serves all of its tasks.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="scriptorium-package-")) / package.name
        spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _shipped.add(application)


def slices(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """A batch cut so that no part has much more than ``most`` bytes of text in ``column``, but for a longer single text."""
    before = np.cumsum(pc.binary_length(batch.column(column)).to_numpy().astype(np.int64)) // most
    starts = np.flatnonzero(np.diff(before, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, row_id: str) -> DataFrame:
    """``rows`` with the other columns of their row in ``groups``, NULL where there is none.

    ``groups`` has one row per ``keys`` and in ``size`` (at least 1) how many
    rows share them. Rows of the :data:`LARGEST_GROUPS` find theirs in a
    broadcast table and are then dealt out by ``row_id``, so that no task
    gets all rows of a large group. ``keys`` are never NULL.
    """
    values = F.struct(*[c for c in groups.columns if c not in keys])
    largest = groups.orderBy(F.desc(size)).limit(LARGEST_GROUPS).select(*keys, values.alias("_largest"))
    found = F.col("_largest").isNotNull()
    dealt = rows.join(F.broadcast(largest), keys, "left").withColumn(
        "_deal", F.when(found, F.pmod(F.xxhash64(row_id), F.lit(1 << 20)) + 1).otherwise(F.lit(0)).cast("bigint"))
    # Always 0, but not a constant, which Spark would take out of the join's keys.
    others = groups.select(*keys, values.alias("_other"), F.least(F.col(size), F.lit(0)).cast("bigint").alias("_deal"))
    joined = dealt.join(others, [*keys, "_deal"], "left")
    return joined.select(*rows.columns, F.coalesce("_largest", "_other").alias("_group")).select(*rows.columns, "_group.*")
