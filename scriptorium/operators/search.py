"""Literal substring search over document lines and whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.search import occurrence_count, require_needle
from scriptorium.functions.text import split_lines


def filter_contains(lines: DataFrame, needle: str, line: str = "line") -> DataFrame:
    """The rows of a one-line-per-row table whose ``line`` contains ``needle``.

    A case-sensitive literal test, neither a regex nor a whole-word match;
    an empty needle keeps every row, and a NULL line never matches. On a
    Parquet table the test is pushed into the scan.
    """
    if needle == "":
        return lines
    return lines.where(F.col(line).contains(needle))


def matching_lines(docs: DataFrame, needle: str, text: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per line that contains ``needle``: ``keep..., line``.

    Matching is a case-sensitive literal substring test; an empty needle
    matches every line. For a non-empty needle, whole texts that cannot
    match are dropped before they are split, so only candidate documents
    are exploded into lines.
    """
    keep = list(keep or [])
    # A NULL text holds one empty line, which a non-empty needle cannot
    # match, so the raw column can be tested; unlike a coalesced one, that
    # test is pushed into the Parquet scan.
    candidates = docs if needle == "" else docs.where(F.col(text).contains(needle))
    lines = candidates.select(*keep, F.explode(split_lines(text)).alias("line"))
    return filter_contains(lines, needle)


def search_lines(docs: DataFrame, needle: str, text: str = "body") -> DataFrame:
    """``(line, cnt)``: each distinct matching line and how often that line occurs."""
    return matching_lines(docs, needle, text).groupBy("line").agg(F.count(F.lit(1)).alias("cnt"))


def search_line_total(docs: DataFrame, needle: str, text: str = "body") -> DataFrame:
    """``(matching_lines)``: the number of matching lines, repeats included (0 if none)."""
    return matching_lines(docs, needle, text).agg(F.count(F.lit(1)).alias("matching_lines"))


def occurrences(docs: DataFrame, needle: str, text: str = "body", keep: list[str] | None = None) -> DataFrame:
    """``(keep..., cnt)``: non-overlapping occurrences of ``needle`` in each row, zeros included."""
    require_needle(needle)
    return docs.select(*(keep or []), occurrence_count(text, needle).alias("cnt"))


def occurrence_total(docs: DataFrame, needle: str, text: str = "body") -> DataFrame:
    """``(needle, cnt)``: the corpus-wide occurrence total as one row.

    No match gives ``(needle, 0)``; an empty input gives no row, because the
    grouping key is a constant with no input rows to carry it.
    """
    require_needle(needle)
    return (
        docs.select(occurrence_count(text, needle).alias("cnt"))
        .groupBy(F.lit(needle).alias("needle"))
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def top_documents(docs: DataFrame, needle: str, n: int = 10, record_keys: tuple[str, ...] = ("source_file", "line_no"),
                  id_col: str = "paper_id", text: str = "body") -> DataFrame:
    """The ``n`` records with the most occurrences of ``needle``.

    A record is a distinct value of ``record_keys``; repeated rows of one
    record count once. Records without an occurrence are left out before
    the records are de-duplicated, so only matching rows are shuffled, and
    only their keys and counts. Ties go to the smaller record keys.
    """
    require_needle(needle)
    if n <= 0:
        raise ValueError("n must be positive")
    keys = list(record_keys)
    hits = (
        docs.where(F.col(text).contains(needle))
        .select(*keys, id_col, occurrence_count(text, needle).alias("cnt"))
    )
    records = hits.groupBy(*keys).agg(F.min(id_col).alias(id_col), F.max("cnt").alias("cnt"))
    order = [F.col("cnt").desc()] + [F.col(k).asc() for k in keys]
    return records.orderBy(*order).limit(n).select(*keys, id_col, "cnt")


def titles_containing(titles: DataFrame, counts: DataFrame, needle: str, id_col: str = "paper_id",
                      title: str = "title", count_id: str = "cited_id", cnt: str = "cnt") -> DataFrame:
    """``(paper_id, title, cnt)`` for every title row containing ``needle``,
    with the paper's citation count (0 when uncited).

    The needle test reaches the titles scan; only matching titles meet the
    counts, which hold one row per id, so the join never multiplies rows.
    """
    hits = filter_contains(titles.select(id_col, title), needle, title)
    ids = counts.select(F.col(count_id).alias(id_col), F.col(cnt).alias("cnt"))
    return hits.join(ids, id_col, "left").select(id_col, title, F.coalesce("cnt", F.lit(0)).alias("cnt"))
