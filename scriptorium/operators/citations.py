"""Counting over the citation graph, given as an edge list.

In-degree is heavily skewed: one paper can be the target of a large share
of all edges. Every count here is a ``groupBy`` with partial aggregation,
so a hot id is reduced to one row per map task before the shuffle and no
reducer ever receives its raw edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.ranking import top_n
from scriptorium.sources.sinks import kv_line


def citation_counts(edges: DataFrame, cited: str = "cited_id", out: str = "cited_id") -> DataFrame:
    """``(cited_id, cnt)``: records per cited id (in-degree).

    Repeated edges and self-citations count; the citing side plays no part.
    Rows with a NULL cited id form one group with a NULL id.
    """
    return edges.groupBy(F.col(cited).alias(out)).agg(F.count(F.lit(1)).alias("cnt"))


def known_citation_counts(edges: DataFrame, cited: str = "cited_id", out: str = "cited_id") -> DataFrame:
    """Like :func:`citation_counts`, without the group of NULL ids."""
    return citation_counts(edges.where(F.col(cited).isNotNull()), cited, out)


def reference_counts(edges: DataFrame, citing: str = "citing_id") -> DataFrame:
    """``(citing_id, cnt)``: records per citing id (out-degree), NULL targets included."""
    return edges.groupBy(citing).agg(F.count(F.lit(1)).alias("cnt"))


def paper_citation_counts(papers: DataFrame, edges: DataFrame, id_col: str = "paper_id",
                          cited: str = "cited_id") -> DataFrame:
    """``(paper_id, cnt)`` for every distinct paper id, 0 when nobody cites it.

    Both sides are reduced to one row per id before the join, so the join
    input is bounded by the number of distinct ids, not by the edge count.
    """
    ids = papers.select(id_col).distinct()
    counts = known_citation_counts(edges, cited, out=id_col)
    return ids.join(counts, id_col, "left").select(id_col, F.coalesce("cnt", F.lit(0)).alias("cnt"))


def dangling_citations(edges: DataFrame, papers: DataFrame, id_col: str = "paper_id",
                       cited: str = "cited_id") -> DataFrame:
    """``(cited_id, cnt)`` for cited ids that have no paper row."""
    counts = known_citation_counts(edges, cited, out=cited)
    ids = papers.select(F.col(id_col).alias(cited)).distinct()
    return counts.join(ids, cited, "left_anti")


def top_cited(edges: DataFrame, n: int = 10, cited: str = "cited_id") -> DataFrame:
    """``(cited_id, cnt)``: the ``n`` most-cited ids, ties broken by id ascending."""
    return top_n(known_citation_counts(edges, cited), n, item=cited)


def count_lines(counts: DataFrame, key: str = "cited_id", cnt: str = "cnt") -> DataFrame:
    """``(line)``: ``id<TAB>count`` text lines, a NULL id as an empty field."""
    return counts.select(kv_line(key, cnt))
