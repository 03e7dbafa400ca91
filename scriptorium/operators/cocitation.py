"""Papers that are cited together, for suggestions of further reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# References that one row may hold. A longer list is dealt into blocks of
# about this size, and each two blocks are paired in a row of their own.
BLOCK = 256

# Copies of the entry of a long list, so that its references are spread over as many tasks.
COPIES = 32


# Citations for each task that counts pairs of cited papers.
TASK_CITATIONS = 100_000


def reference_blocks(edges: DataFrame, citing: str = "citing_id", cited: str = "cited_id") -> DataFrame:
    """``(lower, upper)``: lists of cited ids that share a citing paper, such that every two different references of
    a paper meet in exactly one row: both in ``lower``, or one in each.

    A reference list of usual length is one row whose ``upper`` is NULL. Only
    lists over :data:`BLOCK` are dealt out, by hash, so no row and no task
    holds or pairs a whole long list. Repeated references count once.
    """
    references = edges.where(F.col(citing).isNotNull() & F.col(cited).isNotNull()) \
        .select(F.col(citing).alias("citing"), F.col(cited).alias("cited")).distinct()
    long_lists = (
        references.groupBy("citing").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
        .select("citing", F.ceil(F.col("n") / BLOCK).alias("blocks"),
                F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    )
    dealt = (
        references.withColumn("copy", F.pmod(F.hash("cited"), F.lit(COPIES))).join(long_lists, ["citing", "copy"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("cited"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    )
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return (
        dealt.groupBy("citing", low.alias("low"), high.alias("high"))
        .agg(F.collect_list(F.when(F.col("own") == low, F.col("cited"))).alias("lower"),
             F.collect_list(F.when(F.col("own") != low, F.col("cited"))).alias("upper"))
        .select("lower", F.when(F.col("low") != F.col("high"), F.col("upper")).alias("upper"))
    )


def cited_together(edges: DataFrame, citing: str = "citing_id", cited: str = "cited_id") -> DataFrame:
    """``(a, b, shared)`` for every two papers a < b cited together: by how many papers.

    Most pairs are rare, so a task holds nearly all that it counts. They are
    dealt over tasks in proportion to the citations, which keeps a task's
    memory the same however large the graph.
    """
    tasks = 1 + edges.count() // TASK_CITATIONS
    blocks = reference_blocks(edges, citing, cited)
    pairs = blocks.select("upper", F.explode("lower").alias("a"), F.coalesce("upper", "lower").alias("others")) \
        .select("upper", "a", F.explode("others").alias("b")).where(F.col("upper").isNotNull() | (F.col("a") < F.col("b")))
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ordered.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def related_papers(edges: DataFrame, n: int = 10, citing: str = "citing_id", cited: str = "cited_id") -> DataFrame:
    """``(cited_id, related_id, shared)``: the ``n`` papers most often cited together with each paper.

    ``shared`` is the number of papers that cite both; ties go to the smaller
    id. Every pair is counted once and then read in both directions. Each
    task keeps the best ``n`` it has of a paper before they are brought
    together, so a paper cited with most others costs ``n`` rows a task.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    a, b = F.col("a"), F.col("b")
    both = cited_together(edges, citing, cited).select(
        F.inline(F.array(F.struct(a.alias(cited), b.alias("related_id")), F.struct(b.alias(cited), a.alias("related_id")))),
        "shared")
    most_shared = Window.partitionBy(cited).orderBy(F.desc("shared"), "related_id")
    return both.withColumn("_rank", F.row_number().over(most_shared)).where(F.col("_rank") <= n).drop("_rank")
