"""Column expressions for literal substring search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scriptorium.functions.text import text_or_empty


def require_needle(needle: str) -> str:
    """Reject an empty needle, which has no finite occurrence count."""
    if not isinstance(needle, str) or needle == "":
        raise ValueError("the needle must be a non-empty string")
    return needle


def contains(c: Column | str, needle: str) -> Column:
    """Case-sensitive literal containment; an empty needle matches everything."""
    return text_or_empty(c).contains(F.lit(needle))


def occurrence_count(c: Column | str, needle: str) -> Column:
    """Non-overlapping, left-to-right occurrences of a literal needle (BIGINT).

    ``replace`` removes every non-overlapping match in one left-to-right pass,
    so the length lost, divided by the needle's length, is the match count
    ("aa" occurs twice in "aaaaa"). No regex is involved, so the needle needs
    no escaping. NULL reads as empty and gives 0.
    """
    require_needle(needle)
    text = text_or_empty(c)
    removed = F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("bigint")
