"""File-to-file jobs: read input locations, compute, write text outputs.

Each job reads Parquet tables with explicit schemas or, with ``text_files``,
plain text files: one text a line for words, trigrams and line search, else two
fields with a TAB between them. It writes ``key<TAB>value`` text lines without
header or escaping, so one job's output is another's input, and refuses an
output folder that already exists. Counters are returned as a dict computed by aggregates over
the result (never by accumulators, which count again on task retries).
Results written twice (counts plus their top N) are persisted once, so the
input is read a single time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.search import require_needle
from scriptorium.operators import citations as cit
from scriptorium.operators import export as exp
from scriptorium.operators import index, joins, search, tally, text
from scriptorium.operators.ranking import sum_by_key, top_n
from scriptorium.sources.sinks import (read_shards, total_order, write_kv, write_lines, write_sequence_file, write_sharded,
                                        write_shards)
from scriptorium.sources.tables import read_citations, read_papers, read_tally_files, read_titles, spread
from scriptorium.sources.text_files import numbered_lines, read_kv, read_lines, split_last_tab


def _texts(spark: SparkSession, path: str, text_files: bool) -> DataFrame:
    """``(body)``: paper bodies, or the lines of text files."""
    if text_files:
        return read_lines(spark, path).withColumnRenamed("line", "body")
    return spread(read_papers(spark, path).select("body"))


def _documents(spark: SparkSession, path: str, text_files: bool) -> DataFrame:
    """``(paper_id, body)``: papers, or ``id<TAB>text`` lines, whose ids are text."""
    if text_files:
        return read_kv(spark, path).toDF("paper_id", "body")
    return spread(read_papers(spark, path).select("paper_id", "body"))


def _citations(spark: SparkSession, path: str, text_files: bool) -> DataFrame:
    return read_kv(spark, path).toDF("citing_id", "cited_id") if text_files else read_citations(spark, path)


def _titles(spark: SparkSession, path: str, text_files: bool) -> DataFrame:
    return read_kv(spark, path).toDF("title", "paper_id") if text_files else read_titles(spark, path)


def word_count_job(spark: SparkSession, papers_path: str, output: str, shards: int = 2,
                   text_files: bool = False) -> dict[str, int]:
    """Write ``word<TAB>count`` lines in ``shards`` sorted shards; return the corpus totals."""
    counts = text.word_count(_texts(spark, papers_path, text_files))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_sharded(counts, output, shards, key="word", value="cnt")
        stats = text.word_stats(counts).first()
    finally:
        counts.unpersist()
    return {"total_words": int(stats["total_words"]), "unique_words": int(stats["unique_words"])}


def citation_count_job(spark: SparkSession, citations_path: str, output: str, text_files: bool = False) -> None:
    """Write ``cited<TAB>count`` lines; the group of missing ids has an empty id field."""
    counts = cit.citation_counts(_citations(spark, citations_path, text_files))
    write_kv(counts, output, key="cited_id", value="cnt")


def top_trigrams_job(spark: SparkSession, papers_path: str, output: str, n: int = 10,
                     text_files: bool = False) -> list[tuple[str, int]]:
    """Write every ``trigram<TAB>count`` line to ``output`` and the top ``n`` to ``output/topN``.

    The top N is written only after the full counts were written; both
    outputs are kept, and the top N is also returned.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    counts = text.trigram_counts(_texts(spark, papers_path, text_files))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_kv(counts, output, key="trigram", value="cnt")
        best = top_n(counts, n, item="trigram")
        write_kv(best.coalesce(1), f"{output.rstrip('/')}/topN", key="trigram", value="cnt")
        return [(r["trigram"], int(r["cnt"])) for r in best.collect()]
    finally:
        counts.unpersist()


def inverted_index_job(spark: SparkSession, papers_path: str, output: str, shards: int = 10,
                       text_files: bool = False) -> None:
    """Write ``word<TAB>id,id,...`` lines in ``shards`` shards, each sorted by word."""
    papers = _documents(spark, papers_path, text_files)
    write_sharded(index.inverted_index(papers), output, shards, key="word", value="paper_ids")


def postings_job(spark: SparkSession, papers_path: str, output: str, shards: int = 10, text_files: bool = False) -> None:
    """Write the inverted index with one ``(word, paper_id)`` row per posting, in sorted Parquet shards.

    No row holds a list, so a word may be in any number of papers.
    """
    postings = index.postings(_documents(spark, papers_path, text_files))
    write_shards(postings, output, shards, key="word", value="paper_id")


def indexed_search(spark: SparkSession, index_path: str, query: str, shards: int = 10,
                   text_files: bool = False) -> DataFrame:
    """``(paper_id)``: the papers that hold every word of ``query``, found in the index of :func:`postings_job` alone.

    ``shards`` and ``text_files`` are those that the index was written with.
    """
    ids = "string" if text_files else "bigint"
    return index.documents_with_all(read_shards(spark, index_path, f"word string, paper_id {ids}"), query, shards)


def text_search_job(spark: SparkSession, papers_path: str, output: str, needle: str,
                    text_files: bool = False) -> dict[str, int]:
    """Write ``line<TAB>count`` for each distinct matching line; return the matching-line count."""
    papers = _texts(spark, papers_path, text_files)
    lines = search.search_lines(papers, needle).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_kv(lines, output, key="line", value="cnt")
        total = lines.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    finally:
        lines.unpersist()
    return {"matching_lines": int(total)}


def search_docs_job(spark: SparkSession, papers_path: str, output: str, needle: str,
                    text_files: bool = False) -> int | None:
    """Write one ``needle<TAB>total`` line; the needle is checked before anything is read."""
    require_needle(needle)
    papers = _documents(spark, papers_path, text_files)
    total = search.occurrence_total(papers, needle).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_kv(total.coalesce(1), output, key="needle", value="cnt")
        row = total.first()
    finally:
        total.unpersist()
    return None if row is None else int(row["cnt"])


def top_n_job(spark: SparkSession, tally_path: str, output: str, n: int = 10,
              quarantine: str | None = None, text_files: bool = False) -> None:
    """Merge count-file lines, write the top ``n`` as ``item<TAB>count``.

    Lines without a TAB or with an invalid count are set aside; with
    ``quarantine`` they are written there as ``file_name``, ``line_no`` and
    the raw ``line`` (Parquet). The input may be the output of any counting
    job (``text_files``); its items may hold TABs.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    lines = numbered_lines(spark, tally_path) if text_files else read_tally_files(spark, tally_path)
    classified = tally.classify_counts(lines, items_with_tabs=text_files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine:
            classified.where(F.col("cnt").isNull()).select("file_name", "line_no", "line") \
                .write.mode("errorifexists").parquet(quarantine)
        totals = sum_by_key(classified)
        write_kv(top_n(totals, n).coalesce(1), output, key="item", value="cnt")
    finally:
        classified.unpersist()


def parse_counts_job(spark: SparkSession, tally_path: str, output: str, quarantine: str) -> dict[str, int]:
    """Write the well-formed count lines as a typed ``(file_name, line_no, item, cnt)`` table and the
    malformed ones as ``(file_name, line_no, line)`` to ``quarantine`` (both Parquet); return both counts.

    The lines are classified once and kept, so the input is read a single time.
    """
    classified = tally.classify_counts(read_tally_files(spark, tally_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("cnt").isNotNull()).select("file_name", "line_no", "item", "cnt") \
            .write.mode("errorifexists").parquet(output)
        classified.where(F.col("cnt").isNull()).select("file_name", "line_no", "line") \
            .write.mode("errorifexists").parquet(quarantine)
        good, bad = classified.agg(F.count_if(F.col("cnt").isNotNull()), F.count_if(F.col("cnt").isNull())).first()
    finally:
        classified.unpersist()
    return {"parsed": int(good), "quarantined": int(bad)}


def titled_counts(spark: SparkSession, titles_path: str, counts_path: str, text_files: bool = False) -> DataFrame:
    """``(cited, label, cnt)``: written ``id<TAB>count`` lines with the label ``title[id]``.

    Ids are compared as text, as they appear in the count lines; an id needs
    exactly one title row and exactly one count line.
    """
    titles = _titles(spark, titles_path, text_files).select("title", F.col("paper_id").cast("string").alias("cited"))
    doc_id, cnt = split_last_tab("line")
    counts = read_lines(spark, counts_path).select(doc_id.alias("cited"), cnt.cast("bigint").alias("cnt"))
    joined = joins.join_one_to_one(titles, counts, "cited", ["title"], ["cnt"])
    return joined.select("cited", joins.title_label("title", "cited").alias("label"), "cnt")


def join_titles_job(spark: SparkSession, titles_path: str, counts_path: str, output: str, text_files: bool = False) -> None:
    """Join titles with the lines that :func:`citation_count_job` wrote and write ``title[id]<TAB>count``."""
    write_kv(titled_counts(spark, titles_path, counts_path, text_files), output, key="label", value="cnt")


def cited_titles_job(spark: SparkSession, citations_path: str, titles_path: str, output: str, n: int = 10) -> DataFrame:
    """From text files of citations and titles to the most cited titles, each job reading what the one before wrote.

    Writes ``id<TAB>count`` lines to ``output/counts``, ``title[id]<TAB>count``
    lines to ``output/titled`` and the ``n`` most cited of these to
    ``output/top``. Returns :func:`titled_counts`.
    """
    counts, titled = f"{output.rstrip('/')}/counts", f"{output.rstrip('/')}/titled"
    citation_count_job(spark, citations_path, counts, text_files=True)
    join_titles_job(spark, titles_path, counts, titled, text_files=True)
    top_n_job(spark, titled, f"{output.rstrip('/')}/top", n, text_files=True)
    return titled_counts(spark, titles_path, counts, text_files=True)


def sort_pairs_job(spark: SparkSession, titles_path: str, output: str, text_files: bool = False) -> None:
    """Write titles as (title, id) text pairs, totally ordered, as a block-compressed SequenceFile."""
    titles = _titles(spark, titles_path, text_files)
    pairs = titles.select(F.coalesce("title", F.lit("")).alias("key"), F.col("paper_id").cast("string").alias("value"))
    write_sequence_file(total_order(pairs), output)


def citation_lines_job(spark: SparkSession, citations_path: str, output: str) -> None:
    """Write the citation count as raw text lines (same content as :func:`citation_count_job`)."""
    write_lines(cit.count_lines(cit.citation_counts(read_citations(spark, citations_path))), output)


def export_documents(docs: DataFrame, reply_log: str, transport_factory: Callable[[], object],
                     prefix: str | None = None, concurrency: int = 1) -> None:
    """Send every document once and write the replies as a Parquet reply log.

    The log is the only action on the sending plan, so each document is sent
    once per successful task (task retries resend, which an idempotent PUT
    by id tolerates).
    """
    replies = exp.index_documents(docs, transport_factory, prefix, concurrency=concurrency)
    replies.write.mode("errorifexists").parquet(reply_log)


def _addressed(spark: SparkSession, papers_path: str, set_aside: str | None, text_files: bool) -> DataFrame:
    """The documents to export. Lines without an id can't be addressed and are written to ``set_aside``, if given."""
    if not text_files:
        return read_papers(spark, papers_path).select("paper_id", "body")
    lines = numbered_lines(spark, papers_path)
    if set_aside:
        exp.lines_without_id(lines).write.mode("errorifexists").parquet(set_aside)
    return exp.documents_of_lines(lines).select(F.col("doc_id").alias("paper_id"), "body")


def write_requests_job(spark: SparkSession, papers_path: str, output: str, prefix: str | None = None,
                       set_aside: str | None = None, text_files: bool = False) -> dict[str, int]:
    """Write the requests that an export would send as JSON lines ``(paper_id, url, body)``, and send none."""
    requests = exp.index_requests(_addressed(spark, papers_path, set_aside, text_files), prefix)
    requests.write.mode("errorifexists").json(output)
    return {"requests": spark.read.schema(requests.schema).json(output).count()}


def export_index_job(spark: SparkSession, papers_path: str, reply_log: str, transport_factory: Callable[[], object],
                     prefix: str | None = None, resume_from: str | None = None, concurrency: int = 1,
                     set_aside: str | None = None, text_files: bool = False) -> dict[str, int]:
    """Export every paper row, or with ``resume_from`` (an earlier reply log)
    only the papers that have no ok reply there; return the reply counts."""
    papers = _addressed(spark, papers_path, set_aside, text_files)
    if resume_from:
        earlier = spark.read.parquet(resume_from)
        retry = exp.export_retry_list(papers.select("paper_id"), earlier)
        papers = papers.join(retry, "paper_id", "left_semi")
    export_documents(spread(papers), reply_log, transport_factory, prefix, concurrency)
    stats = exp.index_stats(spark.read.parquet(reply_log)).first()
    return {"success_docs": int(stats["success_docs"]), "error_docs": int(stats["error_docs"])}
