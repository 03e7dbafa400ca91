"""Byte-level BPE encoding and decoding with a lazily determinised transducer.

Merges are compiled into a finite-state transducer over bytes. A state holds
the tokenizations that may still turn out right: for each, the tokens not yet
certain and the beginning of the token under way. Two tokens may follow each
other only if merging their joined bytes gives just these two, which leaves
exactly one tokenization per complete piece. Tokens that all candidates share
are emitted at once, so the lookahead is at most one token's length. States
and transitions are determinised when a text first needs them.

Decoding is streaming: bytes go through an incremental UTF-8 decoder, which
holds back a character that is not complete yet.
"""

from __future__ import annotations

import base64
import codecs
import math
import re
import string
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.runtime import prepare, slices

# Splits a text into the pieces that are encoded separately: contractions,
# words, numbers, other signs (each with one leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Transitions and words a worker remembers before it starts afresh, and the
# longest word worth remembering.
REMEMBERED_TRANSITIONS = 1_000_000
REMEMBERED_WORDS = 50_000
LONGEST_REMEMBERED = 48

# A piece always starts at a space that a visible character follows.
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")

# Characters of a text split into pieces at a time.
WINDOW_CHARS = 1_000_000

# Bytes of text that a task encodes before it hands on their ids.
STEP_BYTES = 4 * 1024 * 1024

# Tokens decoded at a time.
DECODE_STEP = 65_536


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int], least: int = 1) -> list[bytes]:
    """Tokens of ``piece`` by repeatedly merging the adjacent pair of lowest rank, leftmost first.

    Stops early once only ``least`` parts are left.
    """
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > least:
        rank, at = min((ranks.get(a + b, len(ranks) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if parts[at] + parts[at + 1] not in ranks:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Byte-level BPE encoder for pieces of any length, in time linear in the length.

    A candidate is ``(last, pending, begun)``: the token before the one under
    way, the tokens not emitted yet, and the bytes of the token under way.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.halves: dict[bytes, list[bytes]] = {}
        self._restart()

    def _restart(self) -> None:
        start = ((b"", (), b""),)
        self.may_follow: dict[tuple[bytes, bytes], bool] = {}
        self.states = [start]
        self.numbers = {start: 0}
        self.transitions: dict[int, tuple[tuple[int, ...], int]] = {}

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts that the last merge joins to ``token``; more parts if merging never gets there."""
        halves = self.halves.get(token)
        if halves is None:
            halves = self.halves[token] = merge(token, self.ranks, least=2)
        return halves

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether merging the joined bytes gives just these two tokens.

        Goes back through the merges that made the two, latest first. The
        parts that meet at the border at any time must not have been the
        next to merge: their rank comes after the next merge on either side.
        """
        if len(self._halves(token)) > 2:
            return False
        ranks = self.ranks
        before_left = before_right = math.inf
        while last:
            across = ranks.get(last + token, math.inf)
            if across < before_left and across <= before_right:
                return False
            if len(token) > 1 and (len(last) == 1 or ranks[token] >= ranks[last]):
                before_right = ranks[token]
                token = self._halves(token)[0]
            elif len(last) > 1:
                before_left = ranks[last]
                last = self._halves(last)[1]
            else:
                break
        return True

    def _determinise(self, state: int, byte: int) -> tuple[tuple[int, ...], int]:
        candidates = []
        for last, pending, begun in self.states[state]:
            begun += byte.to_bytes()
            if begun in self.beginnings:
                candidates.append((last, pending, begun))
            rank = self.ranks.get(begun)
            if rank is not None:
                follows = self.may_follow.get((last, begun))
                if follows is None:
                    follows = self.may_follow[last, begun] = self._follows(last, begun)
                if follows:
                    candidates.append((begun, (*pending, rank), b""))
        emitted = candidates[0][1]
        for _, pending, _ in candidates:
            while emitted != pending[:len(emitted)]:
                emitted = emitted[:-1]
        certain = len(emitted)
        return emitted, self._number(tuple(sorted((last, pending[certain:], begun) for last, pending, begun in candidates)))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece; a piece that is a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        out: list[int] = []
        state = 0
        transitions = self.transitions
        for byte in piece:
            step = transitions.get(state << 8 | byte)
            if step is None:
                if len(transitions) + len(self.may_follow) > REMEMBERED_TRANSITIONS:
                    # Start afresh from where the piece is.
                    reached = self.states[state]
                    self._restart()
                    transitions, state = self.transitions, self._number(reached)
                step = transitions[state << 8 | byte] = self._determinise(state, byte)
            emitted, state = step
            if emitted:
                out += emitted
        out += next((pending for _, pending, begun in self.states[state] if not begun), ())
        return out


class SpacedWords(dict):
    """Token ids of words with a space before them, by word, as native 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.find_pieces = regex.compile(SPLIT_PATTERN).findall
        self.transducer = Transducer(ranks)

    def ids(self, pieces: Iterable[str]) -> bytes:
        encode = self.transducer.encode
        return b"".join([array("i", encode(piece.encode("utf-8"))).tobytes() for piece in pieces])

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            ids = self.ids(self.find_pieces(" " + word))
        elif letters == word:
            ids = self.ids([" " + word])
        else:
            # The signs after a word are a piece of their own.
            ids = self[letters] + self.ids([word[len(letters):]])
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class Codec:
    """Encodes and decodes texts with one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @cached_property
    def words(self) -> SpacedWords:
        return SpacedWords(self.ranks)

    @cached_property
    def tokens(self) -> pa.Array:
        """The bytes of every token at its id."""
        by_id = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            by_id[rank] = token
        return pa.array(by_id, pa.binary())

    def _windows(self, text: str) -> Iterator[str]:
        """``text`` in parts of bounded size, cut only where two pieces always meet."""
        start = 0
        while len(text) - start > WINDOW_CHARS and (cut := SPACE_BEFORE_WORD.search(text, start + WINDOW_CHARS)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        encoded = []
        for window in self._windows(text):
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
            first, *others = SPACE_BEFORE_WORD.split(window) if SPACE_BEFORE_SPACE.search(window) else window.split(" ")
            encoded.append(self.words.ids(self.words.find_pieces(first)))
            encoded += map(self.words.__getitem__, others)
        return np.frombuffer(b"".join(encoded), dtype=np.int32)

    def decode(self, ids: Iterable[Sequence[int]]) -> Iterator[str]:
        """Text of a stream of id lists; bytes that are not UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            # The data of an Arrow array are its values one after another.
            _, ends, data = self.tokens.take(pa.array(part, pa.int32())).buffers()
            yield decoder.decode(data.slice(0, np.frombuffer(ends, np.int32)[len(part)]).to_pybytes() if data else b"")
        yield decoder.decode(b"", final=True)

    def text(self, ids: np.ndarray) -> str:
        """The text of all ids of a document."""
        return "".join(self.decode(ids[i:i + DECODE_STEP] for i in range(0, len(ids), DECODE_STEP)))


@lru_cache(maxsize=2)
def codec(ranks_path: str) -> Codec:
    with open(ranks_path, "rb") as lines:
        return Codec(read_ranks(lines))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", id_col: str = "doc_id",
                 round_trip: bool = False) -> DataFrame:
    """``(id, ids)``: the token ids of every whole text; a NULL text has none.

    With ``round_trip`` there is also ``decoded``, the text that the ids
    decode to, to check an encoding while it is written: the ids then don't
    travel to a second Python process.

    ``ranks_path`` names a file of ``base64 rank`` lines that the executors
    can read. Special tokens are ordinary text.
    """
    prepare(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(ranks_path)
        for batch in (part for whole in batches for part in slices(whole, 1, STEP_BYTES)):
            ids = [encoder.encode(content.as_py()) for content in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            columns = {"id": batch.column(0),
                       "ids": pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))}
            if round_trip:
                columns["decoded"] = pa.array(map(encoder.text, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    schema = f"id {kind}, ids array<int>" + ", decoded string" * round_trip
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of its token ids (NULL ids: empty).

    A column of that name is replaced.
    """
    prepare(encoded.sparkSession)
    kept = encoded.drop("decoded").columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(ranks_path)
        for batch in batches:
            texts = [decoder.text(row.values.to_numpy()) if row.is_valid else "" for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "decoded"])

    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    rows = encoded.select(row, F.col(ids).alias("ids"))
    decoded = rows.mapInArrow(decode, f"row {rows.schema['row'].dataType.simpleString()}, decoded string")
    return decoded.select("row.*", "decoded")
