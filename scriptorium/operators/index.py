"""Inverted index: for each word, the ids of the records that contain it."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import DELIMITER_RUN, lower_word
from scriptorium.operators.text import document_terms
from scriptorium.sources.sinks import shard_of


def postings(docs: DataFrame, id_col: str = "paper_id", text: str = "body") -> DataFrame:
    """``(word, id)``: one row per record and distinct word of its text.

    This flat form has no limit on how many records share a word; write it
    with :func:`scriptorium.sources.sinks.write_sharded` when posting lists
    may outgrow one row.
    """
    return document_terms(docs, text, keep=[id_col]).select("word", id_col)


def id_list_text(ids: Column | str) -> Column:
    """Comma-joined decimal ids of an array, in its order."""
    c = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(c.cast("array<string>"), ",")


def inverted_index(docs: DataFrame, id_col: str = "paper_id", text: str = "body",
                   out: str = "paper_ids", as_text: bool = True) -> DataFrame:
    """``(word, paper_ids)``: each word's ids in ascending numeric order.

    An id appears once per record containing the word, so an id with two
    records containing it appears twice. Lists are sorted in the id's own
    type before they are turned into text, so ``10`` follows ``9``. With
    ``as_text=False`` the list stays an array.

    Each map task first collects the ids it holds per word (partial
    aggregation); a word's final list is merged in one task and must fit in
    one row.
    """
    lists = postings(docs, id_col, text).groupBy("word").agg(F.sort_array(F.collect_list(id_col)).alias(out))
    if as_text:
        return lists.select("word", id_list_text(out).alias(out))
    return lists


def documents_with_all(postings: DataFrame, query: str, shards: int = 10, id_col: str = "paper_id") -> DataFrame:
    """``(id)``: the distinct ids under which the texts hold every word of ``query``.

    ``postings`` is an index in ``shards`` shards, as
    :func:`scriptorium.sources.sinks.read_shards` reads it. The words are known
    before the scan, so it opens only their shards, and in these skips the
    parts that can't hold them. A query without words finds nothing.
    """
    asked = [lower_word(F.lit(token)) for token in re.split(DELIMITER_RUN, query) if token]
    if not asked:
        return postings.select(id_col).limit(0)
    in_shard = F.col("shard").isin([shard_of(word, shards) for word in asked])
    found = postings.where(in_shard & F.col("word").isin(asked)).select(id_col, "word").distinct()
    complete = F.count(F.lit(1)) == F.size(F.array_distinct(F.array(*asked)))
    return found.groupBy(id_col).agg(complete.alias("_complete")).where("_complete").select(id_col)
