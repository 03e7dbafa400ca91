"""Reading the item<TAB>count lines that earlier counting jobs wrote.

A raw line is either a count (an item, a TAB, and a valid decimal count) or
malformed. Malformed lines are not fatal: they are set aside with their file
name and line number so they can be quarantined and inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.numbers import parse_count
from scriptorium.operators.ranking import sum_by_key, top_n
from scriptorium.sources.text_files import split_first_tab, split_last_tab

LINE_KEYS = ["file_name", "line_no"]


def tally_pairs(lines: DataFrame, line: str = "line", keys: list[str] | None = None) -> DataFrame:
    """``(keys..., key, value)``: every raw line cut at its first TAB."""
    keys = LINE_KEYS if keys is None else keys
    k, v = split_first_tab(line)
    return lines.select(*keys, k.alias("key"), v.alias("value"))


def classify_counts(lines: DataFrame, line: str = "line", keys: list[str] | None = None,
                    items_with_tabs: bool = False) -> DataFrame:
    """``(keys..., line, item, cnt)`` for every raw line; ``cnt`` is NULL when
    the line is malformed (no TAB, or a count that is not a valid 64-bit
    whole number). With ``items_with_tabs`` the count follows the last TAB
    instead of the first, as in files of text ids and titles."""
    keys = LINE_KEYS if keys is None else keys
    if items_with_tabs:
        item, cnt = split_last_tab(line)
        return lines.select(*keys, line, item.alias("item"), parse_count(cnt).alias("cnt"))
    parts = F.split(F.col(line), "\t", 2)
    has_tab = F.size(parts) == 2
    return lines.select(
        *keys,
        line,
        F.get(parts, 0).alias("item"),
        F.when(has_tab, parse_count(F.get(parts, 1))).alias("cnt"),
    )


def parse_counts(lines: DataFrame, line: str = "line", keys: list[str] | None = None) -> DataFrame:
    """``(keys..., item, cnt)`` of the well-formed count lines."""
    keys = LINE_KEYS if keys is None else keys
    return classify_counts(lines, line, keys).where(F.col("cnt").isNotNull()).select(*keys, "item", "cnt")


def malformed_counts(lines: DataFrame, line: str = "line", keys: list[str] | None = None) -> DataFrame:
    """``(keys..., line)`` of the lines that cannot be read as item<TAB>count."""
    keys = LINE_KEYS if keys is None else keys
    return classify_counts(lines, line, keys).where(F.col("cnt").isNull()).select(*keys, line)


def tally_totals(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(item, cnt)``: the valid counts of each item added up across all files."""
    return sum_by_key(parse_counts(lines, line).select("item", "cnt"))


def top_items(lines: DataFrame, n: int = 10, line: str = "line") -> DataFrame:
    """``(item, cnt)``: the ``n`` items with the largest summed valid counts."""
    if n <= 0:
        raise ValueError("n must be positive")
    return top_n(tally_totals(lines, line), n)
