"""Packing of tokenized documents into training sequences of a fixed size.

Documents are tokenized on the executors, ended with one token and, only if
longer than a sequence, cut into full pieces and a rest. How many pieces of
each length exist is a table of at most ``max_tokens`` rows, whatever the
corpus holds. Bin completion runs on that table: the longest remaining piece
gets the best undominated filling of the space beside it, and the filling is
repeated as often as the counts allow. If that takes more sequences than the
volume asks for, the last ones are packed anew by branch-and-bound over whole
packings: a branch ends once its waste exceeds what one sequence less would
leave. Pieces then find their place from
their rank among the pieces of their length, so no task and no driver ever
sees all documents.

Rules: a NULL text is an empty document and still has its end token; rows
that repeat are packed as often as they occur.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.runtime import prepare, saved

MAX_TOKENS = 4096

# Ranks within a length are counted in this many independent shares, so that
# a length that many pieces have is not ranked by one task.
SHARES = 256

# Branches followed for one sequence before its best filling so far is taken.
BRANCHES = 2_000

# Sequences at the end of a plan that are packed anew, and the steps of one
# search for it. A packing of up to so many sequences is the best there is
# unless the search runs out of steps.
REPACKED = 40
SEARCH_STEPS = 1_000_000

# Encoded words a worker remembers, and the longest word worth remembering.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 48

# Small letters a-z and \u00df-\u00ff in UTF-8, which no normalisation changes.
SMALL_LETTER = rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])"
SMALL_LETTERS = re.compile(SMALL_LETTER + rb"+")

# A word and the signs after it, which these vocabularies never merge.
WORD_AND_SIGNS = re.compile(rb"(.*" + SMALL_LETTER + rb")([!-/:-@\[-`{-~]+)", re.DOTALL)

# Byte-level vocabularies write bytes that are no visible character as those from U+0100 on.
BYTE_NAMES = {0x7F + i: 0x121 + i for i in range(34)} | {0xAD: 0x143}


class WordEncoder(dict):
    """Token ids by word, as little-endian unsigned 32-bit numbers.

    The vocabularies this is for are byte-level, ignore case and white space
    and never merge across white space, so a text's ids are those of its
    words in order and each distinct word needs the tokenizer once. A word of
    small letters goes straight to the merges, since normalising and
    splitting would leave it as it is.
    """

    def __init__(self, path: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__({b"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        if SMALL_LETTERS.fullmatch(word):
            tokens = self.merge(word.decode("latin-1").translate(BYTE_NAMES))
            ids = np.array([token.id for token in tokens], dtype="<u4").tobytes()
        elif parts := WORD_AND_SIGNS.fullmatch(word):
            ids = self[parts[1]] + self[parts[2]]
        else:
            encoded = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        # Only A-Z are lower-cased here; the tokenizer does the rest.
        words = text.encode("utf-8").lower().replace(b"\n", b" ").split(b" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def document_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end_id: int = 1,
                    text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(id, piece, start, length, ids)``: every document's tokens in pieces of at most ``max_tokens``.

    ``ids`` holds little-endian unsigned 32-bit numbers; ``tokenizer`` is the
    path of a tokenizer file that the executors can read.
    """
    prepare(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer).encode
        for batch in batches:
            owner, piece, start, ids = [], [], [], []
            for row, content in enumerate(batch.column(1)):
                tokens = encode(content.as_py() or "") + end
                for number, at in enumerate(range(0, len(tokens), 4 * max_tokens)):
                    owner.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    ids.append(tokens[at:at + 4 * max_tokens])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start bigint, length bigint, ids binary"
    )
    return pieces.withColumnRenamed("id", id_col)


def _fillings(space: int, lengths: list[int], counts: dict[int, int]) -> Iterator[tuple[int, list[int]]]:
    """``(waste, pieces)`` for the fillings of ``space``, largest pieces first.

    The first one is the best-fit filling. A branch ends where even all
    smaller pieces together could not fill the space better than the best
    filling so far. The search ends after ``BRANCHES`` branches, but never
    without a filling.
    """
    best, branches = space + 1, 0
    # All pieces up to each length together.
    together = list(accumulate(size * counts[size] for size in lengths))
    stack = [(space, bisect_right(lengths, space) - 1, [])]
    while stack and best and (branches < BRANCHES or best > space):
        left, at, chosen = stack.pop()
        branches += 1
        if left - (together[at] if at >= 0 else 0) >= best:
            continue
        while at >= 0 and (lengths[at] > left or chosen.count(lengths[at]) >= counts[lengths[at]]):
            at = min(at - 1, bisect_right(lengths, left) - 1)
        if at < 0 or not left:
            if left < best:
                best = left
                yield left, chosen
            continue
        if at > 0:
            stack.append((left, at - 1, chosen))
        elif left < best:
            stack.append((left, -1, chosen))
        size = lengths[at]
        if counts.get(left, 0) > chosen.count(left):
            size = left
        stack.append((left - size, min(at, bisect_right(lengths, left - size) - 1), [*chosen, size]))


def _dominated(waste: int, filling: list[int], counts: dict[int, int]) -> bool:
    """Whether one other piece could stand in for two of the filling without needing more space.

    The single piece is harder to place later, so the filling with it is
    never worse.
    """
    pairs = {a + b for i, a in enumerate(filling) for b in filling[i + 1:]}
    return any(counts.get(total + more, 0) > filling.count(total + more) for total in pairs for more in range(min(waste, 8) + 1))


def _repacked(pieces: list[int], capacity: int, sequences: int) -> list[list[int]] | None:
    """``pieces`` in at most ``sequences`` sequences, or None if no such packing was found."""
    counts = Counter(pieces)
    lengths = sorted(counts, reverse=True)
    steps = 0

    def fillings(space: int, at: int, most_waste: int) -> Iterator[list[int]]:
        """Fillings that no piece could be added to, with pieces from the place ``at`` on; they are taken while in use."""
        nonlocal steps
        fitting = False
        for place, size in enumerate(lengths):
            steps += 1
            if steps > SEARCH_STEPS:
                return
            if size <= space and counts[size]:
                fitting = True
                if place >= at:
                    counts[size] -= 1
                    for rest in fillings(space - size, place, most_waste):
                        yield [size, *rest]
                    counts[size] += 1
        if not fitting and space <= most_waste:
            yield []

    def packed(waste: int) -> list[list[int]] | None:
        largest = next((size for size in lengths if counts[size]), None)
        if largest is None:
            return []
        counts[largest] -= 1
        for filling in fillings(capacity - largest, 0, waste):
            others = packed(waste - (capacity - largest - sum(filling)))
            if others is not None:
                return [[largest, *filling], *others]
        counts[largest] += 1
        return None

    return packed(sequences * capacity - sum(pieces))


def complete_bins(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)`` for each kind of sequence, so that all pieces are placed.

    The work depends on the number of different lengths, not on the number
    of pieces: a filling is repeated until one of its lengths runs out.
    """
    least = max(-(-sum(size * n for size, n in histogram.items()) // capacity),
                sum(n for size, n in histogram.items() if 2 * size > capacity))
    plan = _completed(histogram, capacity)
    while sum(times for times, _ in plan) > least:
        last: list[list[int]] = []
        while plan and len(last) < REPACKED:
            times, pieces = plan.pop()
            taken = min(times, REPACKED - len(last))
            last += [pieces] * taken
            if times > taken:
                plan.append((times - taken, pieces))
        fewer = _repacked([size for pieces in last for size in pieces], capacity, len(last) - 1)
        plan += [(1, pieces) for pieces in fewer or reversed(last)]
        if fewer is None:
            break
    return plan


def _completed(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """A plan of the best filling for each largest piece in turn, the incumbent of :func:`complete_bins`."""
    counts = {size: n for size, n in histogram.items() if n}
    lengths = sorted(counts)
    plan = []
    while lengths:
        largest = lengths[-1]
        counts[largest] -= 1
        incumbent: tuple[int, list[int]] | None = None
        for waste, filling in _fillings(capacity - largest, lengths, counts):
            if incumbent is None or waste < incumbent[0] and not _dominated(waste, filling, counts):
                incumbent = waste, filling
        counts[largest] += 1
        pieces = [largest, *incumbent[1]]
        used = {size: pieces.count(size) for size in pieces}
        times = min(counts[size] // n for size, n in used.items())
        plan.append((times, pieces))
        for size, n in used.items():
            counts[size] -= n * times
            if not counts[size]:
                del counts[size]
                lengths.remove(size)
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """By length, rows ``(first rank, copies, first sequence, offset)`` in order of rank."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    ranked: dict[int, int] = {}
    sequence = 0
    for times, pieces in plan:
        offset = 0
        for size in dict.fromkeys(pieces):
            copies = pieces.count(size)
            places.setdefault(size, []).append((ranked.get(size, 0), copies, sequence, offset))
            ranked[size] = ranked.get(size, 0) + copies * times
            offset += copies * size
        sequence += times
    return {size: np.array(rows, dtype=np.int64) for size, rows in places.items()}


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added; columns of these names are replaced.

    ``pieces`` needs a column ``length`` between 1 and ``max_tokens``; every
    sequence is filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    prepare(spark)
    columns = pieces.drop("sequence_id", "offset").columns
    rows = pieces.select(F.col("length").alias("length"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    rows = saved(rows.withColumn("share", F.floor(F.rand(7) * SHARES).cast("int")), "packing")
    shares = rows.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = saved(shares.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "packing")
    # At most max_tokens rows reach the driver, however many pieces there are.
    histogram = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(complete_bins(histogram, max_tokens)))
    order = Window.partitionBy("length", "share").orderBy(F.monotonically_increasing_id())
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1).join(shares, ["length", "share"]).select(
        "row", "length", (F.col("rank") + F.col("before")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for size in np.unique(lengths):
                own, table = np.flatnonzero(lengths == size), places.value[int(size)]
                first, copies, start, at = table[np.searchsorted(table[:, 0], ranks[own], side="right") - 1].T
                sequence[own] = start + (ranks[own] - first) // copies
                offset[own] = at + (ranks[own] - first) % copies * size
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)],
                                             names=["row", "sequence_id", "offset"])

    row_type = rows.schema["row"].dataType.simpleString()
    placed = ranked.mapInArrow(place, f"row {row_type}, sequence_id bigint, offset bigint")
    return placed.select("row.*", "sequence_id", "offset")


def training_sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """``(sequence_id, ids)``: the tokens of each sequence, joined in order of offset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", ids)))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part[ids]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
