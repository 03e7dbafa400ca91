"""Fill-in-the-middle: documents rearranged so that a model learns to write what is missing.

A document is a list of pieces, each a span of one of two buffers that never
change: the text and the sentinels. Cutting splits a piece, rearranging permutes
the pieces, and text is copied only when the result is written or hashed, piece
by piece. Restoring cuts the written text at its sentinels and permutes back.

Rules: a NULL text is empty and stays as it is. So does a text that holds a
sentinel, since it couldn't be told from a rearranged one. A NULL id chooses as
the empty id does. Every row is rearranged by its id alone, so repeated rows
give equal results. Only the id and the text are read; other columns don't
reach the result, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.runtime import prepare

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE

# The order of prefix (0), middle (1) and suffix (2) in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARKS = (PREFIX, MIDDLE, SUFFIX)

# White space that ends a word.
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Piece(NamedTuple):
    """A span of one of the buffers, in bytes."""

    buffer: bytes
    start: int
    end: int


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after a position; the one that holds it is split."""
    for i, (buffer, start, end) in enumerate(pieces):
        if at < end - start:
            return [*pieces[:i], Piece(buffer, start, start + at)], [Piece(buffer, start + at, end), *pieces[i + 1:]]
        at -= end - start
    return pieces, []


def streamed(pieces: list[Piece]) -> Iterator[memoryview]:
    """The bytes of the pieces in order, without copying them."""
    for buffer, start, end in pieces:
        yield memoryview(buffer)[start:end]


def digest(pieces: list[Piece]) -> str:
    whole = hashlib.sha256()
    for part in streamed(pieces):
        whole.update(part)
    return whole.hexdigest()


def _sentinel(mark: bytes) -> Piece:
    start = SENTINELS.index(mark)
    return Piece(SENTINELS, start, start + len(mark))


def rearranged(parts: list[list[Piece]], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each after its sentinel."""
    return [piece for part in ORDERS[form] for piece in (_sentinel(MARKS[part]), *parts[part])]


def restored(text: bytes, form: str) -> list[Piece]:
    """The pieces of the document that ``rearranged`` made ``text`` from."""
    if form == "plain":
        return [Piece(text, 0, len(text))]
    rest, parts = [Piece(text, 0, len(text))], []
    order = ORDERS[form]
    starts = [text.index(MARKS[part]) for part in order]
    for start, end in zip(starts, [*starts[1:], len(text)]):
        part, rest = cut(rest, end - start)
        parts.append(cut(part, len(PREFIX))[1])
    return [piece for part in np.argsort(order) for piece in parts[part]]


def unit_ends(text: bytes) -> np.ndarray:
    """Where each word ends, with the white space before it; white space at the end is a unit too."""
    space = SPACE[np.frombuffer(text, dtype=np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def _characters(pieces: list[Piece]) -> int:
    return sum(int(np.count_nonzero(np.frombuffer(part, dtype=np.uint8) & 0xC0 != 0x80)) for part in streamed(pieces))


class Chooser(NamedTuple):
    """How documents are rearranged: the seed, and percentages of all documents and of the rearranged ones."""

    seed: int
    rearranged: int
    suffix_first: int

    def arrange(self, doc_id: int | str | None, text: bytes) -> tuple[int, str, int | None, int | None, list[Piece]]:
        """The number of units, the form, the characters of prefix and middle, and the pieces."""
        name = f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        chance = np.frombuffer(hashlib.sha256(name).digest()[:16], dtype=">u4").tolist()
        ends, pieces = unit_ends(text), [Piece(text, 0, len(text))]
        plain = not text or any(mark in text for mark in MARKS) or chance[2] % 100 >= self.rearranged
        if plain:
            return len(ends), "plain", None, None, pieces
        low, high = sorted(number % (len(ends) + 1) for number in chance[:2])
        borders = [0, *ends.tolist()]
        prefix, rest = cut(pieces, borders[low])
        middle, suffix = cut(rest, borders[high] - borders[low])
        form = "spm" if chance[3] % 100 < self.suffix_first else "psm"
        return len(ends), form, _characters(prefix), _characters(middle), rearranged([prefix, middle, suffix], form)


def rearrange(docs: DataFrame, id_col: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50,
              suffix_first: int = 80) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output, output_sha256)`` of every document.

    ``percent`` of the documents are rearranged, of these ``suffix_first``
    percent with the suffix before the prefix (``spm``), others as ``psm``.
    ``n`` is the number of units that the text may be cut between.
    """
    prepare(docs.sparkSession)
    chooser = Chooser(seed, percent, suffix_first)

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, outputs = batch.column(0), [], []
            for doc_id, content in zip(ids.to_pylist(), batch.column(1)):
                *row, pieces = chooser.arrange(doc_id, content.as_buffer().to_pybytes())
                rows.append((*row, digest(pieces)))
                outputs.append(b"".join(streamed(pieces)))
            n, form, prefix, middle, sha = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(sha, pa.string())],
                names=["id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    asked = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return asked.mapInArrow(arrange, f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
                                     "output string, output_sha256 string").withColumnRenamed("id", id_col)


def restore(arranged: DataFrame, output: str = "output", form: str = "form", out: str = "restored") -> DataFrame:
    """``arranged`` with the text that ``output`` was made from as ``out``, and its digest as ``<out>_sha256``.

    Columns of these names are replaced.
    """
    prepare(arranged.sparkSession)
    rest = arranged.drop(out, f"{out}_sha256")

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_buffer().to_pybytes() for text in batch.column(output))
            pieces = [restored(text, kind) for text, kind in zip(texts, batch.column(form).to_pylist())]
            back = pa.array([b"".join(streamed(p)) for p in pieces], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, back, pa.array(map(digest, pieces), pa.string())],
                                             names=[*batch.schema.names, out, f"{out}_sha256"])

    columns = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), f"`{out}` string",
               f"`{out}_sha256` string"]
    return rest.mapInArrow(put_back, ", ".join(columns))
