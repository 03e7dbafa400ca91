"""Main text of web pages from the distribution of text over lines.

Markup is stripped so that every block element starts a line. Elements that
are never part of an article (menus, footers, forms, adverts, comments, ...)
leave empty lines behind, and so does everything outside the page's article
or main element if it has one. The text lengths of the lines are summed over a
sliding window: where the sum surges the main text begins, where it dives to
nothing it ends, and what lies between is kept. Links count only inside the
page's article or main element, where all text is the article's. An element
that holds the article is never left out for its class or for being a form.

Rules: a NULL or empty page has an empty text. Character references are
decoded, white space within a block becomes one space, blocks are joined by
one line feed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.runtime import prepare

# Lines in a window. Text surges from this share of the page's fullest window
# on, and at the latest from so many characters. Inside an article element any
# text counts.
WINDOW_LINES = 3
SURGE_SHARE = 0.25
SURGE_CHARS = 80

# Elements whose content is not text of the page.
RAW = ("script", "style", "noscript", "template", "svg", "textarea", "title", "iframe", "object")

# Elements that hold what surrounds an article.
SURROUNDING = frozenset("nav header footer aside form menu dialog button select".split())

# Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# End tags may be left out: what ends where an element starts ...
TABLE_PARTS = frozenset("tbody td tfoot th thead tr".split())
ENDED_BY_START = dict.fromkeys((BLOCKS | {"dialog"}) - TABLE_PARTS - {"body", "html", "option"}, ("p",)) | {
    "li": ("li", "p"), "dd": ("dd", "dt", "p"), "dt": ("dd", "dt", "p"), "option": ("option",), "td": ("td", "th"),
    "th": ("td", "th"), "tr": ("td", "th", "tr"),
    **dict.fromkeys(("tbody", "tfoot", "thead"), ("td", "th", "tr", "tbody", "tfoot", "thead")),
}

# ... and the open elements that a tag doesn't reach out of.
CELLS = ("table", "td", "th", "button")
WALLS = dict.fromkeys(TABLE_PARTS, ("table",)) | dict.fromkeys(("table", "article", "main"), ()) | dict.fromkeys(
    ("li", "dd", "dt"), (*CELLS, "ul", "ol", "menu", "dl"))

# Elements that go on in a block that starts within them.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())

# Words of a class or id that mark what surrounds an article. A class such as
# "has-sidebar" marks what the element holds, not what it is.
SURROUNDING_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|legal|masthead|menu|"
    r"modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

TAG = re.compile(
    rf"<!--.*?(?:-->|$)|<({'|'.join(RAW)})\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)>""",
    re.IGNORECASE | re.DOTALL,
)
ARTICLE = re.compile(r"<(?:article|main)\b", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _surrounds(tag: str, attributes: str) -> bool:
    return tag in SURROUNDING or bool(attributes) and any(
        SURROUNDING_NAME.search("".join(found)) for found in NAMES.findall(attributes)
    )


class OpenElements:
    """The block elements that are open at a place of a page, and those that ``start`` was told of besides."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def start(self, tag: str) -> None:
        self.places[tag].append(len(self.names))
        self.names.append(tag)

    def end(self, tag: str, ended: tuple[str, ...], least: int) -> None:
        """End the outermost of the innermost ``ended`` elements that ``tag`` reaches, from the place ``least`` on."""
        places = self.places
        found = [places[name][-1] for name in ended if places[name]]
        if not found:
            return
        least = max([least, *(places[name][-1] for name in WALLS.get(tag, CELLS) if places[name])])
        first = min((place for place in found if place >= least), default=len(self.names))
        while len(self.names) > first:
            places[self.names.pop()].pop()


def page_lines(html: str, wrapped: bool = False) -> tuple[list[tuple[str, int]], bool]:
    """``(text, length that counts)`` for each line of a page, and whether it marks its article.

    With ``wrapped``, forms and elements with the class of a surrounding one
    are left out within the article only.
    """
    container = ""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    plain = at = links = 0
    opened = OpenElements()
    # Places of the open containers and of the element that is skipped.
    inside: list[int] = []
    skipped: int | None = None

    def end_line() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(parts)).split())
        lines.append((text, min(plain, len(text))))
        parts.clear()
        plain = 0

    for match in TAG.finditer(html + "<hr>"):
        if skipped is None and (inside or not container) and match.start() > at:
            text = html[at:match.start()]
            parts.append(text)
            plain += 0 if links and not container else len(text)
        at = match.end()
        tag = (match[3] or "").lower()
        closing = bool(match[2])
        if not tag:
            continue
        if tag == "a":
            links = 0 if closing or skipped is not None else 1
        least = inside[-1] + 1 if inside else 0
        if closing:
            opened.end(tag, (tag,), least - (tag == container and least > 0))
        elif tag in ENDED_BY_START:
            goes_on = skipped is not None and opened.names[skipped] in FORMATTING
            opened.end(tag, ENDED_BY_START[tag], skipped + 1 if goes_on else least)
        if skipped is not None and len(opened.names) > skipped:
            if not closing and tag not in VOID and (tag in BLOCKS or tag == opened.names[skipped]):
                opened.start(tag)
            continue
        skipped = None
        if tag in BLOCKS:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if not container and not closing and tag in ("article", "main"):
            # What came before surrounds the article.
            container = tag
            lines.clear()
        if tag == container:
            if not closing:
                inside.append(len(opened.names))
            elif inside:
                inside.pop()
            lines += [("", 0)] * WINDOW_LINES
        elif not closing and tag not in VOID and tag not in ("html", "body") and (
                _surrounds(tag, match[4]) if inside or not wrapped else tag in SURROUNDING and tag != "form"):
            end_line()
            lines += [("", 0)] * WINDOW_LINES
            skipped = len(opened.names)
            links = 0 if tag == "a" else links
        if not closing and tag not in VOID and (tag in BLOCKS or skipped is not None):
            opened.start(tag)
    return lines, bool(container)


def main_text(html: str | None) -> str:
    """The main text of one page."""
    lines, marked = page_lines(html or "")
    if not marked and html and ARTICLE.search(html):
        # The article may lie within an element that was left out.
        within, marked = page_lines(html, wrapped=True)
        lines = within if marked else lines
    lengths = [length for _, length in lines]
    fullest = max((sum(lengths[i:i + WINDOW_LINES]) for i in range(len(lengths))), default=0)
    surge = 1 if marked else max(1, min(SURGE_CHARS, SURGE_SHARE * fullest))
    kept: list[str] = []
    run: list[str] = []
    surged = False
    for i, (text, _) in enumerate(lines):
        window = sum(lengths[i:i + WINDOW_LINES])
        if not window and not sum(lengths[max(0, i - WINDOW_LINES + 1):i + 1]):
            kept += run if surged else []
            run, surged = [], False
            continue
        surged = surged or window >= surge
        if text:
            run.append(text)
    return "\n".join(kept + (run if surged else []))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with its ``html`` replaced by ``main_text``, the main text of each page."""
    prepare(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["row", "main_text"])

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "main_text")]
    rows = pages.select(F.struct(F.lit(1).alias("_one"), *others).alias("row"), F.col(html).alias("html"))
    text = rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, main_text string")
    return text.select("row.*", "main_text").drop("_one")
