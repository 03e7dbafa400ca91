"""Checks of the input tables: anomalies that explain dropped or doubled rows.

Each is a grouped count with partial aggregation, so a key with very many
rows reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def self_citations(edges: DataFrame, citing: str = "citing_id", cited: str = "cited_id",
                   out: str = "paper_id") -> DataFrame:
    """``(paper_id, cnt)``: papers that cite themselves, with the number of such edge rows."""
    loops = edges.where(F.col(citing) == F.col(cited))
    return loops.groupBy(F.col(citing).alias(out)).agg(F.count(F.lit(1)).alias("cnt"))


def title_variants(titles: DataFrame, id_col: str = "paper_id", title: str = "title") -> DataFrame:
    """``(paper_id, title_rows, distinct_titles)`` for ids with more than one title row.

    These are the ids a one-to-one title join drops. Repeated identical rows
    count in ``title_rows``; ``distinct_titles`` counts different non-NULL
    titles byte for byte.
    """
    per_title = titles.groupBy(id_col, title).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_title.groupBy(id_col)
        .agg(F.sum("_n").alias("title_rows"), F.count(title).alias("distinct_titles"))
        .where(F.col("title_rows") > 1)
        .select(id_col, F.col("title_rows").cast("bigint"), F.col("distinct_titles").cast("bigint"))
    )


def paper_revisions(papers: DataFrame, id_col: str = "paper_id",
                    record_keys: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """``(paper_id, records, rows)`` for ids loaded as more than one distinct record.

    A record is a distinct value of ``record_keys``; ``rows`` counts every
    row, exact re-deliveries included.
    """
    keys = list(record_keys)
    per_record = papers.groupBy(id_col, *keys).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_record.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("records"), F.sum("_n").cast("bigint").alias("rows"))
        .where(F.col("records") > 1)
    )
