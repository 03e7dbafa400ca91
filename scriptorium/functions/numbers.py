"""Strict parsing of decimal counts written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a count before it is parsed:
# space, TAB and CR.
COUNT_PADDING = " \t\r"

# A count is an optional sign and one or more ASCII digits.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_count(c: Column | str) -> Column:
    """BIGINT value of a count text, or NULL when it is not a valid count.

    Valid means: after trimming spaces, TABs and CRs from both ends, an
    optional ``+`` or ``-`` and ASCII digits, with a value inside the signed
    64-bit range. Leading zeros are ignored (``-007`` is -7). ``5.0``,
    ``abc``, an empty text and out-of-range values are invalid.
    """
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(col, F.lit(COUNT_PADDING))
    return F.when(trimmed.rlike(COUNT_PATTERN), trimmed.try_cast("bigint"))
