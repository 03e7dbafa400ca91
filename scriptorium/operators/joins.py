"""Joins on a document id: one-to-one pairing, title labels, tagged union."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.citations import known_citation_counts


def single_records(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``(key, columns...)`` for the keys that have exactly one row.

    Repeated identical rows count separately. The count and the kept row are
    computed in one aggregation with partial aggregation, so a key with
    very many rows costs one buffer per map task; with fixed-width columns
    it is a hash aggregation. NULL keys are dropped: they never match in a
    join.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in columns])
        .where(F.col("_n") == 1)
        .select(key, *columns)
    )


def join_one_to_one(left: DataFrame, right: DataFrame, on: str, left_columns: list[str],
                    right_columns: list[str]) -> DataFrame:
    """Inner join that keeps a key only when each side has exactly one row.

    A key with several rows on either side is dropped, never multiplied.
    Both sides come out of an aggregation hash-partitioned on ``on``, so the
    join reuses that partitioning and needs no further shuffle (or becomes a
    broadcast join when adaptive execution sees a small side).
    """
    lhs = single_records(left, on, left_columns)
    rhs = single_records(right, on, right_columns)
    return lhs.join(rhs, on, "inner").select(on, *left_columns, *right_columns)


def title_label(title: Column | str, doc_id: Column | str) -> Column:
    """``title[id]``: the title byte for byte (NULL as empty) and the id in decimal."""
    t = F.col(title) if isinstance(title, str) else title
    i = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.concat(F.coalesce(t, F.lit("")), F.lit("["), i.cast("string"), F.lit("]"))


def join_titles(titles: DataFrame, counts: DataFrame, id_col: str = "paper_id", count_id: str = "cited_id",
                cnt: str = "cnt") -> DataFrame:
    """``(label, cnt)``: counts labelled ``title[id]``.

    An id survives only with exactly one title row and exactly one count
    row; ids with several titles, no title or no count are dropped.
    """
    renamed = counts.select(F.col(count_id).alias(id_col), F.col(cnt).alias("cnt"))
    joined = join_one_to_one(titles, renamed, id_col, ["title"], ["cnt"])
    return joined.select(title_label("title", id_col).alias("label"), "cnt")


def join_titles_to_citations(titles: DataFrame, edges: DataFrame, id_col: str = "paper_id") -> DataFrame:
    """:func:`join_titles` applied to the citation counts of an edge list."""
    return join_titles(titles, known_citation_counts(edges), id_col)


def tag_sources(*sources: tuple[DataFrame, str, str]) -> DataFrame:
    """``(key, value, tag)``: several ``(DataFrame, key column, value column)``
    inputs stacked as text, the i-th (from 1) tagged ``i``; all rows kept.

    A NULL value becomes empty text, a NULL key stays NULL.
    """
    if not sources:
        raise ValueError("at least one source is needed")
    parts = [
        df.select(F.col(k).cast("string").alias("key"), F.coalesce(F.col(v).cast("string"), F.lit("")).alias("value"),
                  F.lit(i).alias("tag"))
        for i, (df, k, v) in enumerate(sources, 1)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tagged_union(titles: DataFrame, counts: DataFrame, id_col: str = "paper_id", count_id: str = "cited_id",
                 cnt: str = "cnt") -> DataFrame:
    """``(key, value, tag)``: titles (tag 1) and counts (tag 2) as one text stream.

    Both are re-keyed by the id as text: titles give ``(id, title)`` with a
    NULL title as empty, counts give ``(id, count)``. All rows are kept.
    """
    return tag_sources((titles, id_col, "title"), (counts, count_id, cnt))
