"""Operators chained into complete answers: top words, top trigrams, top cited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.citations import top_cited
from scriptorium.operators.joins import single_records, title_label
from scriptorium.operators.ranking import top_n
from scriptorium.operators.text import trigram_counts, word_count


def top_words(docs: DataFrame, n: int = 10, text: str = "body") -> DataFrame:
    """``(word, cnt)``: the ``n`` most frequent lower-cased words."""
    return top_n(word_count(docs, text), n, item="word")


def top_trigrams(docs: DataFrame, n: int = 10, text: str = "body") -> DataFrame:
    """``(trigram, cnt)``: the ``n`` most frequent case-kept trigrams."""
    return top_n(trigram_counts(docs, text), n, item="trigram")


def top_cited_titles(edges: DataFrame, titles: DataFrame, n: int = 10, id_col: str = "paper_id") -> DataFrame:
    """``(label, cnt)``: the ``n`` most-cited ids, labelled ``title[id]``.

    The ranking comes first, so an id without exactly one title row drops
    out and fewer than ``n`` rows may remain. The top ``n`` (at most ``n``
    rows) is taken to the driver once; the titles are then filtered to those
    ids with an ``IN`` list that reaches the Parquet scan, so the edge list
    is read once and only the matching title rows are shuffled.
    """
    spark = edges.sparkSession
    best = top_cited(edges, n).collect()
    ids = [row["cited_id"] for row in best]
    # The (at most n) ranked rows become a literal table, built in the JVM.
    entries = [
        F.struct(F.lit(row["cited_id"]).cast("bigint").alias(id_col), F.lit(row["cnt"]).cast("bigint").alias("cnt"),
                 F.lit(i).alias("position"))
        for i, row in enumerate(best)
    ]
    ranked = spark.range(1).select(F.inline(F.array(*entries))) if entries else spark.createDataFrame(
        [], f"{id_col} bigint, cnt bigint, position int")
    candidates = titles.where(F.col(id_col).isin(ids)) if ids else titles.limit(0)
    titled = single_records(candidates, id_col, ["title"])
    return (
        ranked.join(titled, id_col, "inner")
        .orderBy("position")
        .select(title_label("title", id_col).alias("label"), "cnt")
    )
