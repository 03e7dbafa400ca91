"""Export of documents to a search server, one HTTP PUT per document.

The requests are built with built-in expressions. Sending them is the one
step that must run Python on the executors: ``mapInPandas`` hands each task
its rows in Arrow batches, and the task opens one connection through the
supplied transport and reuses it for all its documents. The outcome of
every request is returned as a row, so it can be written once as a reply
log; statistics and retries are then computed from that log, never by
sending again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.export import base_url as default_base_url
from scriptorium.functions.export import document_url, json_body, reply_ok
from scriptorium.sources import search_server
from scriptorium.sources.text_files import split_first_tab


def index_requests(docs: DataFrame, prefix: str | None = None, id_col: str = "paper_id", text: str = "body",
                   encode_id: bool | None = None, keep: list[str] | None = None) -> DataFrame:
    """``(keep..., id, url, body)``: the address and JSON body sent for every row.

    Text ids are encoded in the address unless ``encode_id`` says otherwise.
    """
    prefix = default_base_url() if prefix is None else prefix
    encode_id = docs.schema[id_col].dataType == T.StringType() if encode_id is None else encode_id
    return docs.select(*(keep or []), id_col, document_url(prefix, id_col, encode_id).alias("url"),
                       json_body(text).alias("body"))


def documents_of_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, doc_id, body)`` of raw ``id<TAB>text`` lines that have an id, nothing trimmed."""
    doc_id, body = split_first_tab("line")
    return lines.where(doc_id != "").select("file_name", "line_no", doc_id.alias("doc_id"), body.alias("body"))


def lines_without_id(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of the lines that can't be addressed, to be set aside; blank lines too."""
    return lines.where(split_first_tab("line")[0] == "").select("file_name", "line_no", "line")


def failures_by_size(requests: DataFrame) -> DataFrame:
    """``(size_from, requests, failed)``: logged index requests by the size of their bodies.

    Sizes are grouped by the largest power of two that they reach, those
    below 1 as 0 and unknown ones as NULL. A request logged twice counts
    once; a retry is a request of its own.
    """
    size = F.col("body_bytes")
    size_from = F.when(size >= 1, F.expr("shiftleft(1L, length(bin(body_bytes)) - 1)")).when(size < 1, F.lit(0))
    ok = reply_ok("http_status", "shards_successful", "shards_failed")
    once = requests.select("request_id", size_from.alias("size_from"), ok.alias("ok")).dropDuplicates(["request_id"])
    return once.groupBy("size_from").agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("ok")).alias("failed"))


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add ``ok``: a 2xx status with at least one successful and no failed shard."""
    return replies.withColumn("ok", reply_ok("http_status", "shards_successful", "shards_failed"))


def export_outcomes(replies: DataFrame) -> DataFrame:
    """``(paper_id, http_status, replied_at, ok)`` for every logged reply."""
    return classify_replies(replies).select("paper_id", "http_status", "replied_at", "ok")


def index_stats(replies: DataFrame) -> DataFrame:
    """One row ``(success_docs, error_docs)`` over every reply row (0 and 0 if none)."""
    ok = reply_ok("http_status", "shards_successful", "shards_failed")
    return replies.agg(F.count_if(ok).alias("success_docs"), F.count_if(~ok).alias("error_docs"))


def export_retry_list(papers: DataFrame, replies: DataFrame, id_col: str = "paper_id") -> DataFrame:
    """``(paper_id)``: distinct paper ids without any ok reply.

    Papers with no reply at all and papers whose replies all failed are
    listed; ids that appear only among the replies are not.
    """
    ok_ids = replies.where(reply_ok("http_status", "shards_successful", "shards_failed")).select(
        F.col("paper_id").alias(id_col)
    )
    return papers.select(id_col).distinct().join(ok_ids, id_col, "left_anti")


def _ship_by_value() -> None:
    """Pickle the sending code and the transports by value, so executors
    need not have this package installed to run the export."""
    for module in (sys.modules[__name__], search_server):
        cloudpickle.register_pickle_by_value(module)


def _send_partition(transport_factory: Callable[[], object],
                    concurrency: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import threading
        from concurrent.futures import ThreadPoolExecutor

        local = threading.local()
        opened = []

        def transport():
            if not hasattr(local, "transport"):
                local.transport = transport_factory()
                opened.append(local.transport)
            return local.transport

        def put(request):
            doc_id, url, body = request
            reply = transport().put(url, body)
            return (doc_id, reply.status, reply.shards_successful, reply.shards_failed,
                    pd.Timestamp.now(tz="UTC"))

        pool = ThreadPoolExecutor(max_workers=concurrency) if concurrency > 1 else None
        try:
            for batch in batches:
                requests = zip(batch["paper_id"], batch["url"], batch["body"])
                rows = list(pool.map(put, requests)) if pool else [put(r) for r in requests]
                out = pd.DataFrame(rows, columns=["paper_id", "http_status", "shards_successful", "shards_failed",
                                                  "replied_at"])
                out["http_status"] = out["http_status"].astype("int32")
                out["shards_successful"] = out["shards_successful"].astype("Int32")
                out["shards_failed"] = out["shards_failed"].astype("Int32")
                yield out
        finally:
            if pool:
                pool.shutdown(wait=True)
            for t in opened:
                close = getattr(t, "close", None)
                if close is not None:
                    close()

    return send


def index_documents(docs: DataFrame, transport_factory: Callable[[], object], prefix: str | None = None,
                    id_col: str = "paper_id", text: str = "body", concurrency: int = 1) -> DataFrame:
    """Send every row with one PUT and return one reply row per request.

    Each task sends up to ``concurrency`` requests at a time, each sending
    thread over its own transport, so the cluster keeps at most
    ``concurrency`` requests per task in flight. ``transport_factory`` is
    called on the executor once per sending thread and must return an
    object whose ``put(url, body)`` returns a reply with
    ``status``, ``shards_successful`` and ``shards_failed`` (see
    :mod:`scriptorium.sources.search_server`). An error status is a reply
    that is not ok; a connection error fails the task, and Spark's retry
    sends the task's documents again, which is safe because a PUT by id is
    idempotent.

    The result is lazy: write it once (for example as the reply log) before
    computing anything else from it, or every action sends again.
    """
    _ship_by_value()
    requests = index_requests(docs, prefix, id_col, text).withColumnRenamed(id_col, "paper_id")
    kind = requests.schema["paper_id"].dataType.simpleString()
    replies = requests.mapInPandas(
        _send_partition(transport_factory, max(1, int(concurrency))),
        f"paper_id {kind}, http_status int, shards_successful int, shards_failed int, replied_at timestamp",
    )
    return classify_replies(replies)
