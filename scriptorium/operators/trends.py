"""Words whose use rises from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.dates import utc_day
from scriptorium.operators.relevance import DOCUMENT_KEY
from scriptorium.operators.text import count_by, tokenize
from scriptorium.sources.storage import saved


def monthly_word_counts(docs: DataFrame, text: str = "body", written: str = "written_at",
                        key: list[str] | None = None) -> DataFrame:
    """``(month, word, cnt)``: occurrences of each lower-cased word in the documents written in a UTC month.

    Rows with equal ``key`` are copies of one document and count once; rows
    without a date are left out. Texts aren't shuffled to find the copies:
    only the keys are, and each count is divided by the number of copies that
    it was made from. The table of repeated keys is written first, so that
    Spark knows its size and broadcasts it only if it is small.
    """
    key = key or DOCUMENT_KEY
    dated = docs.where(F.col(written).isNotNull())
    repeated = saved(count_by(dated, *key, out="_copies").where("_copies > 1"), "repeated_documents")
    month = F.trunc(utc_day(written), "month").alias("month")
    weighted = dated.join(repeated, key, "left").select(month, F.coalesce("_copies", F.lit(1)).alias("_copies"), text)
    counts = count_by(tokenize(weighted, text, keep=["month", "_copies"]), "month", "_copies", "word")
    return counts.groupBy("month", "word").agg(F.sum(F.expr("cnt div _copies")).alias("cnt"))


def trending_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """``(month, word, cnt, score)``: the ``n`` words of each month that rose most over all earlier months.

    ``counts`` are those of :func:`monthly_word_counts`. A word rises if its
    share of all words is larger than before. The score is the log-likelihood
    ratio of the two shares against one common share, rounded to 6 decimals,
    so a rare word needs a steeper rise than a common one. Ties go to the
    smaller word in byte order. The first month with words has no rows.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    counts = saved(counts, "monthly_words")
    # One row per month, however many words there are.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = counts.groupBy("month").agg(F.sum("cnt").alias("_all")).withColumn("_all_before", F.sum("_all").over(before))
    word_before = Window.partitionBy("word").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    history = counts.withColumn("_before", F.coalesce(F.sum("cnt").over(word_before), F.lit(0)))
    rising = history.join(F.broadcast(months), "month").where("cnt / _all > _before / _all_before")

    share = (F.col("cnt") + F.col("_before")) / (F.col("_all") + F.col("_all_before"))
    now = F.col("cnt") * F.log(F.col("cnt") / (F.col("_all") * share))
    earlier = F.when(F.col("_before") > 0, F.col("_before") * F.log(F.col("_before") / (F.col("_all_before") * share)))
    scored = rising.select("month", "word", "cnt", F.round(2 * (now + F.coalesce(earlier, F.lit(0.0))), 6).alias("score"))
    best = Window.partitionBy("month").orderBy(F.desc("score"), "word")
    return scored.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= n).drop("_rank")
