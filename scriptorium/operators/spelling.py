"""A 'did you mean' table: words that are one typing slip away from a commoner one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(kind: Column | str, text: Column) -> Column:
    """A short stand-in for a string of a kind; words can be long and have a key for every character."""
    return F.unhex(F.md5(F.concat(F.lit(kind) if isinstance(kind, str) else kind, F.lit(":"), text)))


def suggestions(vocabulary: DataFrame, word: str = "word", records: str = "records") -> DataFrame:
    """``(word, records, suggestion, suggestion_records)`` for every word with a commoner neighbour.

    Neighbours differ by one character inserted, removed or replaced, or by
    two adjacent ones swapped. The suggestion is the neighbour with the most
    records, ties to the first in byte order.

    No two words are ever compared. Each word is entered under keys such as
    itself without its third character, and asks under those keys where any
    neighbour must be entered. A key only keeps its commonest word, so keys
    that very many words share cost no more than others.
    """
    text, n = F.col("_word"), F.length("_word")
    words = vocabulary.select(F.col(word).alias("_word"), F.col(records).alias("_records")).where(n > 0)

    def without(i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n))

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(1)), F.substring(text, i, F.lit(1)),
                        F.substring(text, i + 2, n))

    places = F.sequence(F.lit(1), n)
    replaced = F.transform(places, lambda i: _key(i.cast("string"), without(i)))
    entered = F.concat(F.array(_key("word", text)), replaced, F.transform(places, lambda i: _key("shorter", without(i))))
    asked = F.concat(F.array(_key("shorter", text)), replaced, F.transform(places, lambda i: _key("word", without(i))),
                     F.transform(places, lambda i: _key("word", swapped(i))))
    # The smallest of these has the most records and then the first word.
    rank = F.struct((-F.col("_records")).alias("minus"), text.alias("suggestion"))
    commonest = words.select(F.explode(entered).alias("_key"), rank.alias("_rank")).groupBy("_key").agg(F.min("_rank").alias("_best"))
    found = words.select("_word", "_records", F.explode(asked).alias("_key")).join(commonest, "_key") \
        .where(-F.col("_best.minus") > F.col("_records"))
    return found.groupBy("_word", "_records").agg(F.min("_best").alias("_best")).select(
        text.alias(word), F.col("_records").alias(records), "_best.suggestion", (-F.col("_best.minus")).alias("suggestion_records"))
