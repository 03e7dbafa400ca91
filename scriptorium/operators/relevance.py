"""How much words say about documents: ranked search (BM25) and keywords (TF-IDF).

A document is one value of the key columns. Rows with equal keys are copies of
one document and count once. Bodies are never shuffled to find copies: what is
counted in them is, and that is small.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import DELIMITER_RUN, lower_word, lower_words, tokens
from scriptorium.operators.text import count_by
from scriptorium.sources.storage import saved

DOCUMENT_KEY = ["source_file", "line_no"]

# The commonest words, which make up most of any text, are looked up in a table of this many that every task gets.
COMMON_WORDS = 50_000


def _query_words(query: str) -> tuple[Column, int]:
    """The distinct words of a query as an array, and the most it can hold."""
    cut = [token for token in re.split(DELIMITER_RUN, query) if token]
    return F.array_distinct(F.array(*[lower_word(F.lit(token)) for token in cut])), len(cut)


def ranked_search(docs: DataFrame, query: str, n: int = 10, text: str = "body", key: list[str] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """``(key..., keep..., score)``: the ``n`` documents most relevant to the words of ``query``, best first.

    Scores are BM25 with k1 = 1.2 and b = 0.75 over the lower-cased words,
    rounded to 6 decimals; ties go to the smaller key. Documents without a
    word of the query are never returned. Each body is read once and reduced
    to its length and the counts of the query's words. The corpus statistics
    are a subquery over these.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    key, keep = key or DOCUMENT_KEY, keep or []
    asked, most = _query_words(query)
    words = docs.select(*key, *keep, lower_words(tokens(text)).alias("_words"))
    size = F.size("_words")
    found = [F.coalesce(size - F.size(F.array_remove("_words", F.get(asked, F.lit(i)))), F.lit(0)) for i in range(most)]
    measured = words.select(*key, *keep, size.alias("_length"), *[f.alias(f"_f{i}") for i, f in enumerate(found)])
    measured = measured.dropDuplicates(key)
    corpus = measured.select(F.struct(
        F.count(F.lit(1)).alias("documents"), F.avg("_length").alias("length"),
        *[F.count_if(F.col(f"_f{i}") > 0).alias(f"n{i}") for i in range(most)])).scalar()
    scored = measured.where(F.greatest(F.lit(0), F.lit(0), *[F.col(f"_f{i}") for i in range(most)]) > 0) \
        .withColumn("_corpus", corpus)
    score = F.lit(0.0)
    for i in range(most):
        f, holders = F.col(f"_f{i}"), F.col(f"_corpus.n{i}")
        rarity = F.log(1 + (F.col("_corpus.documents") - holders + 0.5) / (holders + 0.5))
        score += rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * F.col("_length") / F.col("_corpus.length")))
    return scored.select(*key, *keep, F.round(score, 6).alias("score")).orderBy(F.desc("score"), *key).limit(n)


def keywords(docs: DataFrame, n: int = 10, text: str = "body", key: list[str] | None = None,
             keep: list[str] | None = None) -> DataFrame:
    """``(key..., keep..., word, cnt, score)``: the ``n`` most characteristic words of each document.

    The score is cnt * ln(documents / documents with the word), rounded to 6
    decimals; ties go to the smaller word in byte order. Documents without
    words have no row.

    Besides its words, every row counts the empty word once. No text holds
    it, so its count is the document's number of copies, which the other
    counts are divided by, and its frequency is the number of documents. The
    frequencies of the :data:`COMMON_WORDS` commonest words are looked up
    where the counts are; only rarer words are shuffled to theirs.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    key, keep = key or DOCUMENT_KEY, keep or []
    words = docs.select(*key, *keep, F.explode(F.concat(tokens(text), F.array(F.lit("")))).alias("_token"))
    counts = saved(count_by(words.select(*key, *keep, lower_word("_token").alias("word")), *key, *keep, "word"), "keywords")
    holders = saved(count_by(counts, "word", out="holders"), "keywords")
    documents = holders.where("word = ''").select("holders").scalar()
    common = F.broadcast(holders.orderBy(F.desc("holders"), "word").limit(COMMON_WORDS))
    frequent = counts.join(common, "word")
    rare = counts.join(common, "word", "left_anti").join(holders, "word")
    weighted = frequent.unionByName(rare).withColumn("_rarity", F.log(documents / F.col("holders")))
    # A group is the vocabulary of one document.
    entry = F.struct("word", "cnt", "_rarity")
    copies = F.max(F.when(F.col("word") == "", F.col("cnt")))
    grouped = weighted.groupBy(*key, *keep).agg(copies.alias("_copies"), F.collect_list(
        F.when(F.col("word") != "", entry)).alias("_words"))
    scored = F.transform("_words", lambda w: F.struct(
        (-F.round(w["cnt"] / F.col("_copies") * w["_rarity"], 6)).alias("minus"), w["word"].alias("word"),
        (w["cnt"] / F.col("_copies")).cast("bigint").alias("cnt")))
    best = grouped.select(*key, *keep, F.inline(F.slice(F.array_sort(scored), 1, n)))
    return best.select(*key, *keep, "word", "cnt", (-F.col("minus")).alias("score"))
