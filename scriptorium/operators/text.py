"""Word and trigram operators over documents.

Each function takes and returns DataFrames and chains with
``DataFrame.transform``. Tokens are produced by a built-in split and
exploded; counting is a ``groupBy`` whose partial aggregation combines
repeated words inside each map task before the shuffle, so a very frequent
word costs one row per task on the network, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import lower_word, lower_words, split_lines, tokens, trigram_structs


def body_lines(docs: DataFrame, text: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per line of each text: ``keep..., piece_no, line``.

    The text is cut at every CRLF, lone CR and lone LF; ``piece_no`` is the
    1-based position of the line in its text. Empty lines are kept, so an
    empty (or NULL) text gives one empty line.
    """
    keep = list(keep or [])
    return (
        docs.select(*keep, F.posexplode(split_lines(text)).alias("pos", "line"))
        .select(*keep, (F.col("pos") + 1).cast("int").alias("piece_no"), "line")
    )


def tokenize(docs: DataFrame, text: str = "body", keep: list[str] | None = None,
             lowercase: bool = True, out: str = "word") -> DataFrame:
    """One row per token occurrence: ``keep..., word``.

    Tokens are maximal runs of characters other than the 13 delimiters of
    :data:`scriptorium.functions.text.TOKEN_DELIMITERS`; with ``lowercase``
    each token is lower-cased on its own.
    """
    keep = list(keep or [])
    exploded = docs.select(*keep, F.explode(tokens(text)).alias("_token"))
    word = lower_word("_token") if lowercase else F.col("_token")
    return exploded.select(*keep, word.alias(out))


def document_terms(docs: DataFrame, text: str = "body", keep: list[str] | None = None) -> DataFrame:
    """The distinct lower-cased words of each input row: ``keep..., word``.

    De-duplication happens inside the row (``array_distinct``), so it needs
    no shuffle. Rows are not merged by id: two rows of one id that share a
    word give two identical output rows.
    """
    keep = list(keep or [])
    with_tokens = docs.select(*keep, tokens(text).alias("_tokens"))
    return with_tokens.select(*keep, F.explode(F.array_distinct(lower_words("_tokens"))).alias("word"))


def trigrams(docs: DataFrame, text: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per run of three consecutive tokens within one line: ``keep..., trigram``.

    Case is kept, tokens are joined by one space, punctuation between tokens
    is crossed but line ends are not; a line of k tokens gives max(k - 2, 0)
    rows. The token array is projected into its own column before it is
    zipped, so the split runs once per line.
    """
    keep = list(keep or [])
    return _token_runs(docs, text, keep).select(*keep, F.concat_ws(" ", "_z.a", "_z.b", "_z.c").alias("trigram"))


def _token_runs(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep..., _z``: every three consecutive tokens of a line as a struct (a, b, c)."""
    lines = docs.select(*keep, F.explode(split_lines(text)).alias("_line"))
    toks = lines.select(*keep, tokens("_line").alias("_t")).where(F.size("_t") >= 3)
    return toks.select(*keep, F.explode(trigram_structs("_t")).alias("_z")).where(F.col("_z.c").isNotNull())


def count_by(df: DataFrame, *keys: str, out: str = "cnt") -> DataFrame:
    """Rows per distinct key combination, as BIGINT ``out``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def word_count(docs: DataFrame, text: str = "body") -> DataFrame:
    """``(word, cnt)``: occurrences of each lower-cased word in all texts."""
    return count_by(tokenize(docs, text), "word")


def word_stats(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """``(total_words, unique_words)`` of a word-count table, as one row.

    Computed as an aggregate over the counts (never from accumulators, which
    re-count on task retries). An empty table gives 0 and 0.
    """
    return counts.agg(
        F.coalesce(F.sum(cnt), F.lit(0)).cast("bigint").alias("total_words"),
        F.count(F.lit(1)).alias("unique_words"),
    )


def trigram_counts(docs: DataFrame, text: str = "body") -> DataFrame:
    """``(trigram, cnt)``: occurrences of each case-kept trigram."""
    return count_by(trigrams(docs, text), "trigram")


def term_frequencies(docs: DataFrame, id_col: str = "paper_id", text: str = "body") -> DataFrame:
    """``(id, word, cnt)``: occurrences of each word per id, over all rows of that id."""
    return count_by(tokenize(docs, text, keep=[id_col]), id_col, "word")


def document_frequency(docs: DataFrame, text: str = "body") -> DataFrame:
    """``(word, records)``: the number of input rows whose text holds the word."""
    return count_by(document_terms(docs, text), "word", out="records")


def next_words(docs: DataFrame, text: str = "body") -> DataFrame:
    """``(token1, token2, next_token, cnt, probability)``: the likeliest token after every two tokens in a row.

    Case is kept and line ends are not crossed, as in :func:`trigrams`. Of
    equally frequent followers the first in byte order is taken.
    ``probability`` is the follower's share of all that follow the two. Both
    aggregations combine rows before they shuffle them, so neither a frequent
    trigram nor a context with very many followers gathers in one task. What
    they shuffle is one text for the two or three tokens, which no token can
    hold a space of: that takes fewer bytes than a column for each.
    """
    followers = trigram_counts(docs, text).select(
        F.substring_index("trigram", " ", 2).alias("pair"), F.substring_index("trigram", " ", -1).alias("c"), "cnt")
    likeliest = F.min(F.struct((-F.col("cnt")).alias("minus"), "c")).alias("best")
    return followers.groupBy("pair").agg(likeliest, F.sum("cnt").alias("all")).select(
        F.substring_index("pair", " ", 1).alias("token1"), F.substring_index("pair", " ", -1).alias("token2"),
        F.col("best.c").alias("next_token"),
        (-F.col("best.minus")).alias("cnt"), (-F.col("best.minus") / F.col("all")).alias("probability"))
