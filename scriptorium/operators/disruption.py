"""Whether later papers cite a paper in place of its own sources or together with them."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.sources.storage import saved


def _triangles(links: DataFrame) -> DataFrame:
    """Every three papers ``x``, ``y``, ``z`` of which each two are linked, once, with a flag such as ``xy`` for "x cites y".

    Each triangle is found from its paper with the fewest links. The others
    have at least as many, so no paper has more than the square root of twice
    the number of links to pair, however often it is cited.
    """
    a, b = F.least("citing", "cited"), F.greatest("citing", "cited")
    pairs = saved(links.groupBy(a.alias("a"), b.alias("b")).agg(
        F.bool_or(F.col("citing") == a).alias("ab"), F.bool_or(F.col("citing") == b).alias("ba")), "linked-papers")
    degrees = saved(pairs.select(F.explode(F.array("a", "b")).alias("paper")).groupBy("paper").agg(F.count("*").alias("n")),
                    "paper-links")
    ranked = pairs.join(degrees.select(F.col("paper").alias("a"), F.col("n").alias("na")), "a") \
        .join(degrees.select(F.col("paper").alias("b"), F.col("n").alias("nb")), "b")
    first = F.struct("na", "a") <= F.struct(F.col("nb").alias("na"), F.col("b").alias("a"))
    ordered = ranked.select(*[F.when(first, one).otherwise(F.col(other)).alias(name) for one, other, name in (
        (F.col("a"), "b", "x"), (F.col("b"), "a", "y"), (F.col("ab"), "ba", "xy"), (F.col("ba"), "ab", "yx"))])
    other = ordered.select("x", F.col("y").alias("z"), F.col("xy").alias("xz"), F.col("yx").alias("zx"))
    closing = pairs.select(F.col("a").alias("y"), F.col("b").alias("z"), F.col("ab").alias("yz"), F.col("ba").alias("zy"))
    return ordered.join(other, "x").where("y < z").join(closing, ["y", "z"])


def citation_disruption(edges: DataFrame, citing: str = "citing_id", cited: str = "cited_id") -> DataFrame:
    """``(paper_id, consolidating, disrupting, disruption)`` for every paper that cites and is cited.

    Of the papers that cite it, ``consolidating`` also cite at least one of
    its sources and ``disrupting`` cite none. ``disruption`` is their
    difference over their sum, from -1 to 1. Repeated citations count once;
    a paper's citation of itself, or of NULL, doesn't count.
    """
    links = saved(edges.select(F.col(citing).alias("citing"), F.col(cited).alias("cited"))
                  .where("citing <> cited").distinct(), "citation-links")
    # A follower f of p that also cites p's source s.
    both = [F.when(F.col(f + p) & F.col(p + s) & F.col(f + s), F.struct(F.col(p).alias("paper_id"), F.col(f).alias("follower")))
            for f, p, s in permutations("xyz")]
    consolidating = _triangles(links).select(F.inline(F.array_compact(F.array(*both)))).distinct() \
        .groupBy("paper_id").agg(F.count("*").alias("consolidating"))
    followers = links.groupBy(F.col("cited").alias("paper_id")).agg(F.count("*").alias("followers"))
    with_sources = links.select(F.col("citing").alias("paper_id")).distinct()
    counted = followers.join(with_sources, "paper_id", "left_semi").join(consolidating, "paper_id", "left").select(
        "paper_id", F.coalesce("consolidating", F.lit(0)).alias("consolidating"), "followers")
    disrupting = F.col("followers") - F.col("consolidating")
    return counted.select("paper_id", "consolidating", disrupting.alias("disrupting"),
                          ((disrupting - F.col("consolidating")) / F.col("followers")).alias("disruption"))
