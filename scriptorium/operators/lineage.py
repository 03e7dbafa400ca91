"""Papers that build on a paper, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import fresh_folder
from scriptorium.sources.storage import saved


def citation_lineage(edges: DataFrame, paper: int | str, citing: str = "citing_id", cited: str = "cited_id",
                     out: str = "paper_id") -> DataFrame:
    """``(paper_id, hops)``: every paper that cites ``paper`` over any number of steps, and the fewest such steps.

    The paper itself has 0 hops, whether or not anyone cites it. Each step
    joins the papers found last with the citations, drops those found
    before and writes the rest to the checkpoint folder, so a lost executor
    costs one step. The search ends at the first step that finds nothing;
    cycles and repeated citations don't prolong it.
    """
    spark = edges.sparkSession
    kind = edges.schema[cited].dataType
    steps = saved(edges.where(F.col(citing) != F.col(cited)).select(
        F.col(citing).cast(kind).alias("later"), F.col(cited).alias("earlier")).distinct(), "lineage-steps")
    folder = fresh_folder(spark, "lineage")
    schema = f"node {kind.simpleString()}"
    last, hops = spark.range(1).select(F.lit(paper).cast(kind).alias("node")), 0
    while True:
        last.write.parquet(f"{folder}/hops={hops}")
        last = spark.read.schema(schema).parquet(f"{folder}/hops={hops}")
        found = spark.read.schema(f"{schema}, hops int").parquet(folder)
        if last.isEmpty():
            return found.select(F.col("node").alias(out), "hops")
        citing_last = steps.join(last, steps["earlier"] == last["node"], "left_semi").select(F.col("later").alias("node"))
        last, hops = citing_last.distinct().join(found, "node", "left_anti"), hops + 1
