"""Packing: tokens against the tokenizer itself, places without gaps or loss, and few sequences."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from scriptorium.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", None, "One two,  three.\n\nIT'S 12½ ", "ΑΣ ΟΔΟΣ. İİ Å", "x" * 5000, "a\tb c\x1cd\r\n", "<|endoftext|> 世界 😀", "word " * 9000]


def test_tokens_and_pieces(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece string")
    found: dict[int, bytes] = {}
    for r in packing.document_pieces(docs, TOKENIZER, max_tokens=500).orderBy("doc_id", "piece").collect():
        assert r.start == 500 * r.piece == len(found.get(r.doc_id, b"")) // 4 and len(r.ids) == 4 * r.length <= 2000
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(found[i], "<u4").tolist() == ids


@pytest.mark.parametrize("draw,slack", [
    (lambda r: r.randint(1, 100), 1.03), (lambda r: r.randint(1, 30), 1.005), (lambda r: 51, 2.0), (lambda r: 100, 1.0),
    # Two of 34 leave a gap that too few ones can fill: the best is 5 to 6 % above the volume.
    (lambda r: r.choice([50, 33, 34, 1]), 1.06),
])
def test_plan_places_every_piece_in_few_sequences(draw, slack):
    rng = random.Random(8)
    histogram = Counter(draw(rng) for _ in range(5000))
    plan = packing.complete_bins(histogram, 100)
    placed = Counter()
    for times, pieces in plan:
        assert sum(pieces) <= 100
        for size in pieces:
            placed[size] += times
    assert placed == histogram
    assert sum(times for times, _ in plan) <= slack * -(-sum(k * n for k, n in histogram.items()) // 100)


def fewest(pieces, capacity):
    """The least number of sequences, from every subset of the pieces."""
    best = {0: (1, 0)}
    for subset in range(1, 1 << len(pieces)):
        options = []
        for i, size in enumerate(pieces):
            if subset >> i & 1:
                bins, used = best[subset & ~(1 << i)]
                options.append((bins, used + size) if used + size <= capacity else (bins + 1, size))
        best[subset] = min(options)
    return best[(1 << len(pieces)) - 1][0]


def test_small_packings_are_the_best_there_are():
    rng = random.Random(6)
    cases = [[60, 45, 44, 41, 30, 25, 22, 18, 15]] + [[rng.randint(10, 70) for _ in range(10)] for _ in range(60)]
    for pieces in cases:
        plan = packing.complete_bins(Counter(pieces), 100)
        assert Counter(size for times, sizes in plan for size in sizes * times) == Counter(pieces)
        assert all(sum(sizes) <= 100 for _, sizes in plan)
        assert sum(times for times, _ in plan) == fewest(pieces, 100)


def test_search_ends_with_many_small_pieces():
    # Pieces of even lengths can't fill sequences of an odd size, so one sequence less is never found.
    rng = random.Random(7)
    pieces = [2 * rng.randint(1, 300) for _ in range(600)] + [2] * 2000
    least = -(-sum(pieces) // 4096)
    assert packing._repacked(pieces, 4097, least - 1) is None
    spread = Counter(rng.choice([2, 4, 2 * rng.randint(1, 2048)]) for _ in range(20_000))
    plan = packing.complete_bins(spread, 4097)
    assert sum(times * len(sizes) for times, sizes in plan) == 20_000


def test_columns_of_the_same_names_are_replaced(spark):
    pieces = spark.createDataFrame([(1, 5, "x", None), (2, 60, "y", None)], "doc_id long, length long, offset string, sequence_id int")
    packed = packing.pack(pieces, max_tokens=64)
    assert packed.columns == ["doc_id", "length", "sequence_id", "offset"] and packed.count() == 2


def test_places_have_no_gaps_and_keep_rows(spark):
    rng = random.Random(9)
    lengths = [rng.choice([7, 64, rng.randint(1, 64)]) for _ in range(900)]
    pieces = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, row string").repartition(5)
    rows = packing.pack(pieces, max_tokens=64).collect()
    assert Counter((r.doc_id, r.length) for r in rows) == Counter((i // 2, n) for i, n in enumerate(lengths))
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * sum(lengths) / 64 + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_training_sequences_join_the_tokens(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string")
    packed = packing.pack(packing.document_pieces(docs, TOKENIZER, 16), 16).persist()
    by_place = {(r.sequence_id, r.offset): bytes(r.ids) for r in packed.collect()}
    for r in packing.training_sequences(packed).collect():
        assert bytes(r.ids) == b"".join(ids for (s, _), ids in sorted(by_place.items()) if s == r.sequence_id)


def test_search_ends_where_no_filling_is_exact():
    few = {2 * i: 1 for i in range(1, 60)}
    assert [(times, sorted(pieces)) for times, pieces in packing.complete_bins(few, 4097)] == [(1, sorted(few))]
    many = {2 * i: 3 for i in range(10, 90)}
    plan = packing.complete_bins(many, 1001)
    assert sum(times * len(pieces) for times, pieces in plan) == 240
    assert sum(times for times, _ in plan) == -(-sum(size * n for size, n in many.items()) // 1000)
