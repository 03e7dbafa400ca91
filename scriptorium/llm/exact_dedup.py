"""Exact duplicate removal by progressive refinement.

Rows are told apart by the cheapest key that does so: first the length of
the text, then a hash of its beginning, and only where both are shared the
SHA-256 of the whole text. Which keys are shared is kept as a bitmap of fixed
size, so it can be broadcast whatever the corpus holds, and no text is ever
shuffled to find duplicates. A bit that two different keys happen to share
only costs one more full hash; it never changes a result.

Rules: a NULL text counts as empty. Of equal texts the row with the largest
id stays (NULL ids are smallest; among rows equal in id and text, one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.runtime import join_groups, saved

# Bytes of text that the second key covers.
PREFIX_BYTES = 256

# Size of a bitmap of shared keys, and the bits per row that Spark's bitmap
# functions use. 2^26 bits are 8 MB at most, in 2048 rows.
BITMAP_BITS = 1 << 26
ROW_BITS = 32768


def _content(text: str) -> Column:
    return F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")


def _slot(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(BITMAP_BITS))


def _shared_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """``(_chunk, _bits)``: a bitmap of the slots that more than one row falls into."""
    crowded = rows.groupBy(_slot(*keys).alias("_slot")).count().where("count > 1")
    return crowded.groupBy(F.floor(F.col("_slot") / ROW_BITS).alias("_chunk")).agg(
        F.bitmap_construct_agg(F.col("_slot") % ROW_BITS).alias("_bits")
    )


def _with_shared(rows: DataFrame, bitmap: DataFrame, flag: str, *keys: str) -> DataFrame:
    """``rows`` with the boolean ``flag``: whether another row may have the same keys."""
    position = _slot(*keys) % ROW_BITS
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    bit = F.floor(byte.cast("int") / F.pow(F.lit(2), position % 8)) % 2 == 1
    return (
        rows.join(F.broadcast(bitmap), F.floor(_slot(*keys) / ROW_BITS) == F.col("_chunk"), "left")
        .withColumn(flag, F.coalesce(bit, F.lit(False)))
        .drop("_chunk", "_bits")
    )


def _refined(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_bytes``, ``_prefix`` and ``_digest`` of its ``_text``.

    ``_digest`` is NULL where length and beginning already show that no
    other row has the same text.
    """
    keyed = rows.withColumn("_bytes", F.octet_length(_content("_text")).cast("bigint"))
    lengths = _shared_keys(keyed.select("_bytes"), "_bytes")
    keyed = _with_shared(keyed, lengths, "_length_shared", "_bytes").withColumn(
        "_prefix", F.when(F.col("_length_shared"), F.xxhash64(F.substring(_content("_text"), 1, PREFIX_BYTES)))
    )
    prefixes = _shared_keys(keyed.where("_length_shared").select("_bytes", "_prefix"), "_bytes", "_prefix")
    return _with_shared(keyed, prefixes, "_prefix_shared", "_bytes", "_prefix").withColumn(
        "_digest", F.when(F.col("_length_shared") & F.col("_prefix_shared"), F.sha2(_content("_text"), 256))
    )


KEYS = ["_bytes", "_prefix", "_digest"]


def duplicate_groups(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """``(id, keep_id, group_size, kept)`` and the ``carry`` columns for every row.

    The keys of all rows are written once to the checkpoint folder; groups
    are then formed from those narrow rows, reduced before each shuffle.
    """
    carried = {f"_carry_{i}": c for i, c in enumerate(carry)}
    rows = docs.select(F.col(text).alias("_text"), F.col(id_col).alias("_id"),
                       *[F.col(c).alias(alias) for alias, c in carried.items()])
    keyed = _refined(rows).select("_id", *KEYS, *carried, F.monotonically_increasing_id().alias("_row"))
    keyed = saved(keyed, "exact-dedup")
    out = [F.col(alias).alias(c) for alias, c in carried.items()]
    alone = keyed.where("_digest IS NULL").select(
        F.col("_id").alias(id_col), F.col("_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), *out,
    )
    compared = keyed.where("_digest IS NOT NULL")
    groups = compared.groupBy(*KEYS).agg(F.max(F.struct("_id", "_row")).alias("_keep"), F.count("*").alias("_size"))
    members = join_groups(compared, groups, KEYS, "_size", "_row").select(
        F.col("_id").alias(id_col), F.col("_keep._id").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_keep._row")).alias("kept"), *out,
    )
    return alone.unionByName(members)


def drop_exact_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows whose text is unique pass straight through; only members of
    possible groups are aggregated, which drops copies before the shuffle.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    keyed = _refined(docs.select(F.col(text).alias("_text"), F.struct(id_col).alias("_order"), row))
    alone = keyed.where("_digest IS NULL").select("_row.*")
    best = keyed.where("_digest IS NOT NULL").groupBy(*KEYS).agg(F.max_by("_row", "_order").alias("_row"))
    return alone.unionByName(best.select("_row.*"))
