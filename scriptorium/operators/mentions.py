"""Texts that name a paper by its title."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import lower_words, tokens
from scriptorium.operators.relevance import DOCUMENT_KEY
from scriptorium.operators.text import count_by
from scriptorium.sources.storage import saved

# Titles of up to so many words are looked up whole, longer ones by so many of their words in a row.
RUN_WORDS = 4

# The most bits of the filter that every task gets (16 MB).
FILTER_BITS = 1 << 27


def _phrase(words: str) -> Column:
    """Words with a space around each, so that one phrase holds another only at whole words."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _runs(df: DataFrame, *keep: str) -> DataFrame:
    """``keep..., _1, _2, ...``: each of the ``_words`` and those that follow it, up to :data:`RUN_WORDS`, NULL after the last."""
    following = [F.slice("_words", n, 1 << 30).alias(f"_{n}") for n in range(1, RUN_WORDS + 1)]
    return df.select(*keep, F.inline(F.arrays_zip(*following)))


def _slots(hashed: str, bits: int) -> list[Column]:
    """The two bits that stand for a hash in a filter."""
    return [F.col(hashed).bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(hashed, 32).bitwiseAND(F.lit(bits - 1))]


def _membership(hashes: DataFrame) -> Callable[[str], Column]:
    """A test whether a column's value is among the ``_hash`` of a table: true for all of these, rarely for others.

    Each value is kept as two bits (a Bloom filter), so that every task can
    have them all however many there are.
    """
    bits = min(FILTER_BITS, max(1 << 10, 1 << (32 * hashes.count()).bit_length()))
    slots = hashes.select(F.explode(F.array(*_slots("_hash", bits))).alias("_slot"))
    filled = slots.groupBy(F.shiftright("_slot", 6).alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_slot & 63 AS INT))")).alias("_bits"))
    every = hashes.sparkSession.range(bits >> 6).join(filled, "id", "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("_bits", F.lit(0)).alias("_bits"))))
    table = saved(every.agg(in_order.alias("_all")).select("_all._bits"), "title_filter").scalar()

    def holds(hashed: str) -> Column:
        first, second = [F.getbit(F.get(table, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int")) == 1
                         for slot in _slots(hashed, bits)]
        return first & second

    return holds


def _lookups(phrases: DataFrame) -> DataFrame:
    """``(_phrase, _run)``: the words that each title is looked up by.

    Of a long title these are the words in a row that the fewest other titles
    have, so that a common beginning doesn't compare many texts with many titles.
    """
    columns = [f"_{n}" for n in range(1, RUN_WORDS + 1)]
    runs = _runs(phrases.where(F.size("_words") > RUN_WORDS), "_phrase").where(F.col(columns[-1]).isNotNull()) \
        .select("_phrase", F.concat_ws(" ", *columns).alias("_run")).distinct()
    rarest = runs.join(count_by(runs, "_run", out="_titles"), "_run").groupBy("_phrase").agg(
        F.min(F.struct("_titles", "_run")).alias("_rarest"))
    whole = phrases.where(F.size("_words") <= RUN_WORDS).select("_phrase", F.array_join("_words", " ").alias("_run"))
    return whole.unionByName(rarest.select("_phrase", "_rarest._run"))


def title_mentions(titles: DataFrame, docs: DataFrame, id_col: str = "paper_id", text: str = "body",
                   key: list[str] | None = None) -> DataFrame:
    """``(paper_id, title, records)``: how many documents of other papers name each title, 0 if none.

    A document names a title if the title's lower-cased words follow one
    another in it; case, punctuation and line ends don't matter. Rows with
    equal ``key`` are copies of one document. Titles without words have no
    row, repeated ones have one.

    Every few words in a row of a text are looked up in a filter of the
    titles where the text is read, and only those that pass are shuffled.
    Titles of up to :data:`RUN_WORDS` words are found by that alone. For
    longer ones the texts that hold their rarest words are then searched for
    the whole title. A title that several papers share is searched once, and
    each paper's own documents are subtracted from the count.
    """
    key = key or DOCUMENT_KEY
    named = saved(titles.select(id_col, "title", lower_words(tokens("title")).alias("_words")).where(F.size("_words") > 0)
                  .select(id_col, "title", _phrase("_words").alias("_phrase"), "_words").distinct(), "titles")
    lookups = saved(_lookups(named.select("_phrase", "_words").distinct()), "title_lookups")
    words = F.split("_run", " ")
    holds = _membership(lookups.select(F.xxhash64(*[F.get(words, F.lit(i)) for i in range(RUN_WORDS)]).alias("_hash")).distinct())

    texts = docs.select(*key, F.col(id_col).alias("_owner"), lower_words(tokens(text)).alias("_words"))
    columns = [f"_{n}" for n in range(1, RUN_WORDS + 1)]
    # Hashes of the first word, the first two and so on; only where one is known are the words put together.
    hashes = F.posexplode(F.array(*[F.xxhash64(*columns[:n]) for n in range(1, RUN_WORDS + 1)])).alias("_more", "_hash")
    known = _runs(texts, *key, "_owner").select(*key, "_owner", *columns, hashes).where(holds("_hash"))
    run = F.concat_ws(" ", F.slice(F.array(*columns), 1, F.col("_more") + 1)).alias("_run")
    # The filter lets a few others pass, which no title is looked up by.
    found = saved(known.select(*key, "_owner", run).distinct(), "title_words")

    is_whole = F.col("_phrase") == F.concat(F.lit(" "), "_run", F.lit(" "))
    short = found.join(lookups.where(is_whole), "_run").select("_phrase", "_owner")
    candidates = saved(found.join(lookups.where(~is_whole), "_run").groupBy(*key)
                       .agg(F.collect_set("_phrase").alias("_phrases")), "title_candidates")
    searched = docs.join(candidates, key).select(
        *key, F.col(id_col).alias("_owner"), "_phrases", lower_words(tokens(text)).alias("_words"))
    long = searched.select(*key, "_owner", _phrase("_words").alias("_text"), F.explode("_phrases").alias("_phrase")) \
        .where(F.contains("_text", "_phrase")).select(*key, "_owner", "_phrase").distinct().select("_phrase", "_owner")

    mentions = saved(count_by(short.unionByName(long), "_phrase", "_owner", out="_records"), "mentions")
    everyone = mentions.groupBy("_phrase").agg(F.sum("_records").alias("_all"))
    own = mentions.select("_phrase", F.col("_owner").alias(id_col), F.col("_records").alias("_own"))
    counted = named.select(id_col, "title", "_phrase").join(everyone, "_phrase", "left").join(own, ["_phrase", id_col], "left")
    return counted.select(id_col, "title", (F.coalesce("_all", F.lit(0)) - F.coalesce("_own", F.lit(0))).alias("records"))
