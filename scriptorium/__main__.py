"""Command line: ``python -m scriptorium <job> <locations...>``.

Each job reads its inputs, writes its outputs and prints its counters as one
JSON line. Run it with ``spark-submit`` on a cluster (ship this package with
``--py-files``) or plainly with Python for a local session.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import date

from scriptorium.functions.export import base_url
from scriptorium.plans import jobs, reports
from scriptorium.plans.reports import DEFAULT_NEEDLE
from scriptorium.session import build_session
from scriptorium.sources.search_server import HttpTransport
from scriptorium.sources.sinks import write_lines
from scriptorium.sources.tables import read_papers
from scriptorium.streaming import freshness, history, incremental, streams


# Jobs that read text files as well as Parquet tables.
TEXT_FILE_JOBS = ("word-count", "citation-count", "top-trigrams", "inverted-index", "postings", "text-search", "search-docs",
                  "search-index", "top-n", "join-titles", "sort-pairs", "export-index")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="scriptorium", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, help_text, *args):
        s = sub.add_parser(name, help=help_text)
        for a in args:
            s.add_argument(a)
        return s

    job("word-count", "word<TAB>count lines in sorted shards, with corpus totals", "papers", "output") \
        .add_argument("--shards", type=int, default=2)
    job("citation-count", "cited<TAB>count lines", "citations", "output")
    job("top-trigrams", "all trigram counts plus the top N in output/topN", "papers", "output") \
        .add_argument("--n", type=int, default=10)
    job("inverted-index", "word<TAB>id,id,... lines in sorted shards", "papers", "output") \
        .add_argument("--shards", type=int, default=10)
    job("text-search", "distinct matching lines with counts", "papers", "output") \
        .add_argument("needle", nargs="?", default=DEFAULT_NEEDLE)
    job("search-docs", "total needle occurrences as one line", "papers", "output") \
        .add_argument("needle", nargs="?", default=DEFAULT_NEEDLE)
    top = job("top-n", "top N items of count-file lines", "tally_files", "output", "n")
    top.add_argument("--quarantine", default=None)
    job("parse-counts", "typed counts of count-file lines, malformed lines quarantined", "tally_files", "output",
        "quarantine")
    job("join-titles", "title[id]<TAB>count lines", "titles", "counts", "output")
    job("cited-titles", "text files of citations and titles to the most cited titles", "citations", "titles", "output") \
        .add_argument("--n", type=int, default=10)
    job("postings", "one word and paper id per row, in sorted Parquet shards", "papers", "output") \
        .add_argument("--shards", type=int, default=10)
    find = job("search-index", "the papers that hold every word of a query, from the output of postings", "index", "query", "output")
    find.add_argument("--shards", type=int, default=10, help="as given to postings")
    job("sort-pairs", "titles as a sorted block-compressed SequenceFile", "titles", "output")
    export = job("export-index", "PUT every paper to a search server; write the reply log", "papers", "reply_log")
    export.add_argument("--host", default="localhost")
    export.add_argument("--dry-run", action="store_true", help="write the requests to REPLY_LOG instead of sending them")
    export.add_argument("--set-aside", default=None, help="where lines without an id go (with --text-files)")
    export.add_argument("--resume-from", default=None, help="earlier reply log: send only papers without an ok reply")
    export.add_argument("--concurrency", type=int, default=4, help="requests in flight per task")
    for name in TEXT_FILE_JOBS:
        sub.choices[name].add_argument("--text-files", action="store_true", help="the input is text files, not Parquet tables")
    for name, what in (("word-count-stream", "running word counts"), ("trigram-count-stream", "running trigram counts"),
                       ("citation-count-stream", "running citation counts"),
                       ("index-stats-stream", "running export reply counts")):
        job(name, what + " of files arriving in a folder", "source", "table", "checkpoint")
    job("index-freshness-stream", "when each arriving paper record became searchable", "papers", "requests", "table", "checkpoint")
    job("text-search-stream", "append matching lines of arriving papers", "source", "output", "checkpoint") \
        .add_argument("needle", nargs="?", default=DEFAULT_NEEDLE)
    compact = sub.add_parser("compact-stream", help="snapshot a running-count table so reads skip old batches")
    compact.add_argument("kind", choices=["words", "trigrams", "citations", "stats"])
    compact.add_argument("table")
    rep = job("report", "run a named report over a data-set folder and write it", "name", "folder", "output")
    rep.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    for name, table in (("word-count-daily", "word-count table"), ("inverted-index-daily", "inverted index")):
        daily = job(name, f"merge each loaded_at day into a stored {table}", "papers", "store")
        daily.add_argument("--before", required=True, type=date.fromisoformat,
                           help="first UTC day that is left out, such as the day still being loaded")
    daily = job("citation-history", "merge each day's citation text files into a stored history", "citations", "store")
    daily.add_argument("--before", required=True, type=date.fromisoformat,
                       help="first UTC day that is left out, such as the day still being loaded")
    return p


def report_function(name: str):
    """The report called ``name``: a batch report, or a stream or daily store run to completion."""
    for candidate in (f"{name}_report", name):
        for module in (streams, freshness, incremental, history, reports):
            fn = getattr(module, candidate, None)
            if callable(fn) and not candidate.startswith("_"):
                return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"scriptorium-{args.job}")
    result: object = None
    j = args.job
    if j == "word-count":
        result = jobs.word_count_job(spark, args.papers, args.output, args.shards, args.text_files)
    elif j == "citation-count":
        jobs.citation_count_job(spark, args.citations, args.output, args.text_files)
    elif j == "top-trigrams":
        result = jobs.top_trigrams_job(spark, args.papers, args.output, args.n, args.text_files)
    elif j == "inverted-index":
        jobs.inverted_index_job(spark, args.papers, args.output, args.shards, args.text_files)
    elif j == "postings":
        jobs.postings_job(spark, args.papers, args.output, args.shards, args.text_files)
    elif j == "search-index":
        found = jobs.indexed_search(spark, args.index, args.query, args.shards, args.text_files)
        write_lines(found.select(found["paper_id"].cast("string")), args.output, "paper_id")
    elif j == "text-search":
        result = jobs.text_search_job(spark, args.papers, args.output, args.needle, args.text_files)
    elif j == "search-docs":
        result = jobs.search_docs_job(spark, args.papers, args.output, args.needle, args.text_files)
    elif j == "top-n":
        jobs.top_n_job(spark, args.tally_files, args.output, int(args.n), args.quarantine, args.text_files)
    elif j == "parse-counts":
        result = jobs.parse_counts_job(spark, args.tally_files, args.output, args.quarantine)
    elif j == "join-titles":
        jobs.join_titles_job(spark, args.titles, args.counts, args.output, args.text_files)
    elif j == "cited-titles":
        result = {"titled": jobs.cited_titles_job(spark, args.citations, args.titles, args.output, args.n).count()}
    elif j == "sort-pairs":
        jobs.sort_pairs_job(spark, args.titles, args.output, args.text_files)
    elif j == "export-index":
        prefix = base_url(args.host)
        if args.dry_run:
            result = jobs.write_requests_job(spark, args.papers, args.reply_log, prefix, args.set_aside, args.text_files)
        else:
            result = jobs.export_index_job(spark, args.papers, args.reply_log, HttpTransport, prefix, args.resume_from,
                                           args.concurrency, args.set_aside, args.text_files)
    elif j == "index-freshness-stream":
        query, _ = freshness.index_freshness_stream(spark, args.papers, args.requests, args.table, args.checkpoint,
                                                    available_now=False)
        query.awaitTermination()
    elif j.endswith("-stream") and j != "text-search-stream":
        start = {"word-count-stream": streams.word_count_stream, "trigram-count-stream": streams.trigram_count_stream,
                 "citation-count-stream": streams.citation_count_stream,
                 "index-stats-stream": streams.index_stats_stream}[j]
        query, _ = start(spark, args.source, args.table, args.checkpoint, available_now=False)
        query.awaitTermination()
    elif j == "text-search-stream":
        streams.text_search_stream(spark, args.source, args.output, args.checkpoint, args.needle,
                                   available_now=False).awaitTermination()
    elif j == "compact-stream":
        tables = {"words": streams.word_table, "trigrams": streams.trigram_table,
                  "citations": streams.citation_table, "stats": streams.stats_table}
        result = tables[args.kind](args.table).compact(spark)
    elif j == "report":
        df = report_function(args.name)(spark, args.folder)
        df.write.mode("errorifexists").format(args.format).save(args.output)
        result = {"rows": spark.read.format(args.format).schema(df.schema).load(args.output).count()}
    elif j in ("word-count-daily", "inverted-index-daily"):
        make = incremental.word_count_store if j == "word-count-daily" else incremental.inverted_index_store
        result = [d.isoformat() for d in make(spark, args.store).run(read_papers(spark, args.papers), before=args.before)]
    elif j == "citation-history":
        store = history.CitationHistory(spark, args.store)
        result = [d.isoformat() for d in store.merge(history.citation_file_lines(spark, args.citations), args.before)]
    print(json.dumps({"job": j, "result": result}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
