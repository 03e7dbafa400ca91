"""Plain-Python statements of the text rules, used as brute-force checks."""

from __future__ import annotations

import re

TOKEN = re.compile(r"[^\r\n\t,|()<> '.:]+")
LINE_BREAK = re.compile(r"\r\n|\r|\n")


def tokens(text):
    return TOKEN.findall(text or "")


def words(text):
    return [t.lower() for t in tokens(text)]


def lines(text):
    return LINE_BREAK.split(text or "")


def trigrams(text):
    out = []
    for line in lines(text):
        t = tokens(line)
        out.extend(" ".join(t[i:i + 3]) for i in range(len(t) - 2))
    return out


def occurrences(text, needle):
    return (text or "").count(needle)
