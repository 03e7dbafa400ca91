"""SimHash near-duplicates: fingerprints within a few bits, linked into groups.

A fingerprint has a bit set where more than half of the text's shingle
hashes have it. Close fingerprints are found with deletion-variant
signatures: with ``max_bits`` differing bits and half as many segments, one
segment differs by at most one bit, so both fingerprints share the variant of
that segment in which this one bit is left out. Variants meet by equality;
each candidate is then verified on all bits.

Equal fingerprints are reduced to one before that. Within a set of rows that
share a variant, links are reduced to a tree, so their number grows with the
rows and not with the pairs, and no link between groups is lost.

Rules: A-Z are lower-cased, words are runs without ASCII white space. A text
of fewer words than a shingle is one shingle; a text without words (NULL,
empty) has fingerprint 0, which links like any other. Rows with equal ids
count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.components import connected_components
from scriptorium.llm.runtime import prepare, saved

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Bytes of a text hashed at a time.
WINDOW_BYTES = 4_000_000

# Fingerprints that may share one variant before they are told apart by the
# variants of their other segments as well.
CROWDED = 2_000

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _windows(content: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded number at a time."""
    start = 0
    while start < len(content):
        stop = start + WINDOW_BYTES
        while stop < len(content) and content[stop] not in b" \t\n\v\f\r":
            stop += 1
        yield content[start:stop].translate(LOWER).split()
        start = stop


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text over XXH64 hashes of its word shingles, repeats included."""
    ones, total, carried = np.zeros(BITS, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for words in _windows((text or "").encode("utf-8")):
        words = carried + words
        carried = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
        if len(words) < shingle_words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:-1]])[: len(words) - shingle_words + 1].tolist()
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]
        ones += _bit_counts(hashes)
        total += len(hashes)
    if not total:
        if not carried:
            return 0
        ones, total = _bit_counts([digest(b" ".join(carried), SEED)]), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: list[int]) -> np.ndarray:
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, BITS // 8)
    return np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, bits)``: the fingerprint of every row as a signed 64-bit number."""
    prepare(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["id", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"id {kind}, bits bigint").withColumnRenamed("id", id_col)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of segments so few that one differs by at most one bit."""
    n = max_bits // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _part(bits: np.ndarray, segment: tuple[int, int]) -> np.ndarray:
    first, width = segment
    return bits >> np.uint64(first) & np.uint64((1 << width) - 1)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after linking ``a`` to ``b``; every row points at the first row of its group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def _groups(bits: np.ndarray, segment: tuple[int, int], bit: int, key: np.ndarray, max_bits: int) -> np.ndarray:
    """The first row that each row is linked to, among rows that share ``key``, their variant without ``bit``.

    Two equal segments share all their variants and are compared in the
    first only. Rows are sorted by key, so rows to compare are neighbours.
    """
    root = np.arange(len(bits))
    part = _part(bits, segment)
    wanted = np.array([1 << bit] if bit else [1, 0], dtype=np.uint64)
    left = root[:-1]
    step = 1
    while len(left := left[left + step < len(bits)]) and len(left := left[key[left] == key[left + step]]):
        near = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= max_bits]
        near = near[np.isin(part[near] ^ part[near + step], wanted)]
        root = _unite(root, near, near + step)
        step += 1
    return root


def _links(bits: np.ndarray, parts: list[tuple[int, int]], number: int, max_bits: int,
           crowded: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints that have come together for variant ``number`` of ``parts``.

    Where more than ``crowded`` share a variant, the other segments are cut
    in two: again one of these parts differs by at most one bit.
    """
    segment, bit = [(part, bit) for part in parts for bit in range(part[1])][number]
    key = _part(bits, segment) & ~np.uint64(1 << bit)
    order = np.argsort(key, kind="stable")
    bits, key = bits[order], key[order]
    _, starts, sizes = np.unique(key, return_index=True, return_counts=True)
    others = [half for first, width in parts if (first, width) != segment
              for half in ((first, width // 2), (first + width // 2, width - width // 2))]
    for start, size in zip(starts[sizes > crowded], sizes[sizes > crowded]) if others else ():
        for narrower in range(sum(width for _, width in others)):
            yield from _links(bits[start:start + size], others, narrower, max_bits, len(bits))
    few = np.repeat(sizes <= crowded, sizes) if others else np.ones(len(bits), bool)
    bits = bits[few]
    root = _groups(bits, segment, bit, key[few], max_bits)
    linked = np.flatnonzero(root != np.arange(len(root)))
    yield bits[linked], bits[root[linked]]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """``(a, b)``: links that join all distinct fingerprints within ``max_bits`` of each other into groups."""
    prepare(distinct.sparkSession)
    parts = segments(max_bits)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy()
            number = 0
            for part in parts:
                for bit in range(part[1]):
                    key = (_part(bits.view(np.uint64), part) & ~np.uint64(1 << bit)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(bits), number, np.int32)), pa.array(key), pa.array(bits)],
                        names=["number", "key", "bits"])
                    number += 1

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One shuffle partition of 64-bit numbers; Spark sizes it.
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if rows:
            number, bits = (np.concatenate(column) for column in zip(*rows))
            for n in np.unique(number):
                for a, b in _links(bits[number == n].view(np.uint64), parts, int(n), max_bits, crowded):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                     names=["a", "b"])

    keyed = distinct.select("bits").mapInArrow(variants, "number int, key bigint, bits bigint")
    return keyed.repartition("number", "key").select("number", "bits").mapInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, bits, component_id)``: each row's fingerprint and the smallest id it is linked to, itself included."""
    prints = saved(fingerprints(docs, text, id_col, shingle_words).withColumnRenamed(id_col, "id"), "simhash")
    distinct = saved(prints.groupBy("bits").agg(F.min("id").alias("first")), "simhash")
    groups = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "bits")
    members = distinct.join(groups, "bits", "left").withColumn("group", F.coalesce("component", "bits"))
    least = members.groupBy("group").agg(F.min("first").alias("component_id"))
    members = members.join(least, "group").select("bits", "component_id")
    return prints.join(members, "bits").select(F.col("id").alias(id_col), "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the document of the smallest id of each group; rows without an id stay."""
    groups = near_duplicate_groups(docs, text, id_col, shingle_words, max_bits)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
