"""Column expressions for text: line splitting, tokenizing, lower-casing.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 13 characters that separate tokens: CR, LF, TAB, space, comma, pipe,
# both parentheses, both angle brackets, apostrophe, full stop and colon.
# Everything else (quotes, ! ? ; - / [ ] and all non-ASCII) stays inside a token.
TOKEN_DELIMITERS = "\r\n\t ,|()<>'.:"

# One or more delimiters in a row; splitting on it leaves the tokens, plus an
# empty piece before a leading and after a trailing delimiter run.
DELIMITER_RUN = "[\\r\\n\\t ,|()<>'.:]+"

# A line break is CRLF, a lone CR or a lone LF; CRLF is tried first so that it
# counts as one break.
LINE_BREAK = "\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: Column | str) -> Column:
    """The text, with NULL read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def split_lines(c: Column | str) -> Column:
    """array<string> of the lines of a text, without their breaks.

    k breaks give k + 1 lines, so an empty text gives one empty line and a
    trailing break gives a trailing empty line. NULL reads as empty.
    """
    return F.split(text_or_empty(c), LINE_BREAK, -1)


def tokens(c: Column | str) -> Column:
    """array<string> of the maximal runs of non-delimiter characters, case kept.

    NULL reads as empty and gives an empty array.
    """
    return F.array_remove(F.split(text_or_empty(c), DELIMITER_RUN, -1), "")


def lower_word(c: Column | str) -> Column:
    """Locale-independent full Unicode lower-casing of one token.

    Spark's ``lower`` maps dotted capital I to ``i`` + U+0307 and a final
    capital sigma to the final form, whatever the JVM locale. Apply it to a
    single token, not to a whole text: final-sigma context must not reach
    across the delimiters around the token.
    """
    return F.lower(_col(c))


def lower_words(c: Column | str) -> Column:
    """Lower-case every token of an array<string> (see :func:`lower_word`)."""
    return F.transform(_col(c), lambda t: F.lower(t))


def trigram_structs(token_array: Column | str) -> Column:
    """array<struct<a, b, c>> of every three consecutive tokens of an array.

    ``arrays_zip`` pads the shifted copies with NULL, so the last two entries
    hold a NULL ``c`` and must be filtered out after exploding. A built-in
    zip avoids a per-element lambda.
    """
    t = _col(token_array)
    return F.arrays_zip(
        t.alias("a"),
        F.slice(t, 2, 1 << 30).alias("b"),
        F.slice(t, 3, 1 << 30).alias("c"),
    )
