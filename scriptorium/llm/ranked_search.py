"""Ranked full-text search: the best documents for each of many queries, by BM25 in whole numbers.

``build_index`` cuts the documents into shards. A shard's list of a term names
the documents that hold it, in blocks of neighbouring documents; each block is
packed and keeps the largest share that it adds to a score. ``search`` takes
every query through every shard by Block-Max MaxScore:

- lists whose largest shares together can't lift a document among the best
  found so far are not essential: only the other lists propose candidates;
- a candidate stays only if its share from these, with the block maxima of the
  rest, may still reach the best. Blocks without one are never unpacked.

The shards' best are merged at the end. A shard holds a bounded amount of text,
so memory doesn't grow with the documents, and no term is too frequent.

Rules: terms are runs of ASCII letters and digits and of all other characters
outside ASCII, with A to Z in small letters. Texts without a term, NULL ones
among them, are not counted and never found, nor are rows without an id. Each
row is a document of its own. Query rows with one id are one query with the
terms of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.runtime import prepare, saved, slices

# Bytes of text in a shard (one longer text is a shard of its own).
SHARD_BYTES = 8 * 1024 * 1024

# Documents that a block covers. A packed posting is the place in the block
# above 20 bits of the share, which stays below a million.
BLOCK_DOCUMENTS = 256
SHARE_BITS = 20

# Query terms that search a shard together.
TERMS_AT_ONCE = 1_000_000

# What every byte of a text becomes: A to Z small, other ASCII than letters and digits a space.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

INDEX_SCHEMA = ("shard bigint, term string, doc_ids array<bigint>, n bigint, blocks array<int>, tops array<int>, "
                "ends array<int>, postings binary")


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and how many each text has."""
    valid, offsets, data = texts.buffers()
    small = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    lists = pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, small],
                                                            offset=texts.offset))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    return words.filter(real), np.bincount(owner.filter(real).to_numpy(), minlength=len(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = terms(batch.column(1))[1]
        yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(lengths)], pa.int64()),
                                          pa.array([lengths.sum()], pa.int64())], names=["documents", "terms"])


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, pa.int32()))


def _index_shard(shard: int, batch: pa.RecordBatch, documents: int, all_terms: int) -> Iterator[pa.RecordBatch]:
    """The lists of a shard, and one without a term that names its documents."""
    batch = batch.take(pc.sort_indices(batch.column(0)))
    words, lengths = terms(batch.column(1))
    names = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("n", pa.int64()),
                       *((name, pa.list_(pa.int32())) for name in ("blocks", "tops", "ends")), ("postings", pa.binary())])
    if not len(words):
        return
    yield pa.RecordBatch.from_pylist([{"shard": shard, "doc_ids": batch.column(0).to_pylist()}], names)
    words = words.dictionary_encode()
    pairs = words.indices.to_numpy().astype(np.int64) * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
    pairs, times = np.unique(pairs, return_counts=True)
    term, document = np.divmod(pairs, len(lengths))
    penalty = 100 - 90 + 90 * lengths * documents // all_terms
    share = 1_000_000_000 * times // (1000 * times + 8 * penalty[document])
    packed = ((document % BLOCK_DOCUMENTS) << SHARE_BITS | share).astype("<u4")
    block = document // BLOCK_DOCUMENTS
    block_starts = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
    list_starts = np.flatnonzero(np.diff(term, prepend=-1))
    sizes = np.diff(np.append(list_starts, len(term)))
    first_blocks = np.searchsorted(block_starts, list_starts)
    ends = np.append(block_starts[1:], len(term)) - np.repeat(list_starts, np.diff(np.append(first_blocks, len(block_starts))))
    postings = pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(np.append(list_starts, len(term)).astype(np.int32) * 4), pa.py_buffer(packed)])
    nothing = pa.nulls(len(sizes), pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(sizes), shard)), words.dictionary.take(pa.array(term[list_starts])), nothing, pa.array(sizes),
         _lists(block[block_starts], first_blocks), _lists(np.maximum.reduceat(share, block_starts), first_blocks),
         _lists(ends, first_blocks), postings], schema=names)


def build_index(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """The index of all documents, written to the checkpoint folder, and the number of documents with a term."""
    prepare(docs.sparkSession)
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"),
                                                        F.coalesce(text, F.lit("")).alias("text"))
    counted = docs.mapInArrow(_count, "documents bigint, terms bigint").agg(F.sum("documents"), F.sum("terms")).first()
    documents, all_terms = counted[0] or 0, counted[1] or 0

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1, SHARD_BYTES):
                yield from _index_shard(shard, part, documents, all_terms)
                shard += 1

    return saved(docs.mapInArrow(index, INDEX_SCHEMA), "ranked-search"), documents


class ShardList:
    """A term's list in a shard, for a query that gives the term a weight."""

    def __init__(self, row: dict, weight: int):
        self.row, self.weight = row, weight
        self.most = int(row["tops"].max()) * weight

    def unpacked(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block, by their place in it, and what the term adds to their scores."""
        start = self.row["ends"][place - 1] if place else 0
        packed = self.row["postings"][start:self.row["ends"][place]]
        return packed >> SHARE_BITS, (packed & (1 << SHARE_BITS) - 1).astype(np.int64) * self.weight


def best_of_shard(lists: list[ShardList], n_blocks: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (by their order in the shard) and scores of the ``k`` best, the lesser document first on ties."""
    lists = sorted(lists, key=lambda entry: entry.most)
    reach = np.cumsum([entry.most for entry in lists])
    # For each list and block: the place of the block in the list, and the most it can add.
    places, bounds = np.full((len(lists), n_blocks), -1), np.zeros((len(lists), n_blocks), dtype=np.int64)
    for i, entry in enumerate(lists):
        places[i, entry.row["blocks"]] = np.arange(len(entry.row["blocks"]))
        bounds[i, entry.row["blocks"]] = entry.row["tops"].astype(np.int64) * entry.weight
    below = np.cumsum(bounds, axis=0)
    documents, scores, least = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 1
    for block in np.argsort(-below[-1], kind="stable"):
        if below[-1, block] < least:
            break
        others = int(np.searchsorted(reach, least))
        total = np.zeros(BLOCK_DOCUMENTS, dtype=np.int64)
        for i in range(len(lists) - 1, -1, -1):
            if i < others and not ((total > 0) & (total + below[i, block] >= least)).any():
                break
            if places[i, block] >= 0:
                where, added = lists[i].unpacked(places[i, block])
                total[where] += added
        else:
            found = np.flatnonzero(total >= least)
            documents, scores = np.append(documents, found + block * BLOCK_DOCUMENTS), np.append(scores, total[found])
            order = np.lexsort((documents, -scores))[:k]
            documents, scores = documents[order], scores[order]
            if len(scores) == k:
                least = max(1, int(scores[-1]))
    return documents, scores


def _search_shard(table: pa.Table, k: int) -> pa.Table:
    """The best of a shard for each query; the rows are its lists with the queries that ask for them."""
    queries: dict[int | None, list[ShardList]] = {}
    doc_ids = np.zeros(0, dtype=np.int64)
    for row in table.to_batches():
        for i in range(row.num_rows):
            if row.column("term")[i].as_py() is None:
                doc_ids = row.column("doc_ids")[i].values.to_numpy()
                continue
            entry = {name: row.column(name)[i].values.to_numpy() for name in ("blocks", "tops", "ends")}
            entry["postings"] = np.frombuffer(row.column("postings")[i].as_buffer(), dtype="<u4")
            for asked in row.column("asked")[i].as_py():
                queries.setdefault(asked["query"], []).append(ShardList(entry, asked["weight"]))
    found = []
    for query, lists in queries.items():
        documents, scores = best_of_shard(lists, -(-len(doc_ids) // BLOCK_DOCUMENTS), k)
        found += [(query, doc_id, score) for doc_id, score in zip(doc_ids[documents].tolist(), scores.tolist())]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table([pa.array(column, pa.int64()) for column in columns], names=["query", "id", "score"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, lengths = terms(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(lengths)), lengths))), words],
                                         names=["query", "term"])


def search(index: DataFrame, documents: int, queries: DataFrame, k: int = 10, query_id: str = "item_id",
           text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best documents with a score above 0, ties to the smaller id.

    A term of weight w that is t times in a document of n terms adds
    w * (10^9 t div (1000 t + 8 m)), where m is 10 + 90 n over the mean
    length, and w is 1000 ln((2 N + 2) / (2 f + 1)) for f of N documents with
    the term, both rounded down.
    """
    texts = queries.select(F.col(query_id).cast("bigint").alias("query"), F.coalesce(text, F.lit("")).alias("text"))
    asked = saved(texts.mapInArrow(_query_terms, "query bigint, term string").distinct(), "ranked-search")
    groups = F.lit(-(-asked.count() // TERMS_AT_ONCE) or 1)
    holders = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("f"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("f") + 1)))
    weighted = asked.join(holders, "term").withColumn("part", F.pmod(F.xxhash64("query"), groups)).groupBy("part", "term").agg(
        F.collect_list(F.struct("query", weight.alias("weight"))).alias("asked"))
    lists = index.drop("n").join(weighted, "term")
    # Every group of queries needs the names of the shard's documents too.
    named = index.drop("n").where("term IS NULL").withColumn("part", F.explode(F.sequence(F.lit(0), groups - 1)))
    together = lists.unionByName(named, allowMissingColumns=True)

    def best(table: pa.Table) -> pa.Table:
        return _search_shard(table, k)

    found = together.groupBy("shard", "part").applyInArrow(best, "query bigint, id bigint, score bigint")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score")
