"""Built-in column expressions shared by the operators."""

from scriptorium.functions.export import base_url, document_url, json_body, reply_ok
from scriptorium.functions.numbers import parse_count
from scriptorium.functions.search import contains, occurrence_count, require_needle
from scriptorium.functions.text import (
    DELIMITER_RUN,
    LINE_BREAK,
    TOKEN_DELIMITERS,
    lower_word,
    lower_words,
    split_lines,
    text_or_empty,
    tokens,
    trigram_structs,
)

__all__ = [
    "DELIMITER_RUN",
    "LINE_BREAK",
    "TOKEN_DELIMITERS",
    "base_url",
    "contains",
    "document_url",
    "json_body",
    "lower_word",
    "lower_words",
    "occurrence_count",
    "parse_count",
    "reply_ok",
    "require_needle",
    "split_lines",
    "text_or_empty",
    "tokens",
    "trigram_structs",
]
