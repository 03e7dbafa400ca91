"""Search-index export: requests, reply classification, sending, statistics, retries."""

from __future__ import annotations

import json

from scriptorium.operators import export as exp
from scriptorium.plans import jobs
from scriptorium.sources.search_server import Reply, parse_reply


def test_index_requests_fixture(spark):
    docs = spark.createDataFrame([("1", "say \"hi\" \\"), ("a b/c", "x\ty"), ("n", None)], "paper_id string, body string")
    got = {r["paper_id"]: (r["url"], json.loads(r["body"]))
           for r in exp.index_requests(docs, "http://search.invalid/d/", encode_id=True).collect()}
    assert got == {
        "1": ("http://search.invalid/d/1", {"body": "say \"hi\" \\"}),
        "a b/c": ("http://search.invalid/d/a%20b%2Fc", {"body": "x\ty"}),
        "n": ("http://search.invalid/d/n", {"body": ""}),
    }


def test_default_address(spark):
    docs = spark.createDataFrame([(7, "t")], "paper_id bigint, body string")
    assert exp.index_requests(docs).collect()[0]["url"] == "http://search.invalid:9200/wikipedia/doc/7"


def test_reply_rule(spark):
    replies = spark.createDataFrame(
        [(1, 201, 1, 0), (2, 201, 2, 0), (3, 200, 1, 1), (4, 400, None, None), (5, 201, 0, 0), (6, 503, 1, 0),
         (7, 200, None, 0)],
        "paper_id bigint, http_status int, shards_successful int, shards_failed int")
    got = {r["paper_id"]: r["ok"] for r in exp.classify_replies(replies).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: False}
    assert exp.index_stats(replies).collect()[0].asDict() == {"success_docs": 2, "error_docs": 5}
    empty = replies.limit(0)
    assert exp.index_stats(empty).collect()[0].asDict() == {"success_docs": 0, "error_docs": 0}


def test_retry_list(spark):
    papers = spark.createDataFrame([(1,), (2,), (2,), (3,)], "paper_id bigint")
    replies = spark.createDataFrame([(1, 201, 1, 0), (2, 500, None, None), (2, 429, None, None), (9, 201, 1, 0)],
                                    "paper_id bigint, http_status int, shards_successful int, shards_failed int")
    assert sorted(r["paper_id"] for r in exp.export_retry_list(papers, replies).collect()) == [2, 3]


def test_parse_reply():
    assert parse_reply(201, b'{"_shards": {"total": 2, "successful": 1, "failed": 0}}') == Reply(201, 1, 0)
    assert parse_reply(400, b"not json") == Reply(400, None, None)


def test_export_job_and_resume(spark, scratch):
    from scriptorium.sources.tables import PAPERS_SCHEMA

    class FlakyServer:
        """A made-up in-process server: ids divisible by 3 get a 503 reply.

        Defined inside the test so that it is shipped to the executors by value.
        """

        def put(self, url, body):
            doc_id = int(url.rsplit("/", 1)[1])
            json.loads(body)
            return Reply(503, None, None) if doc_id % 3 == 0 else Reply(201, 1, 0)

    papers = scratch / "papers.parquet"
    rows = [(i, "f", i, None, None, f"text {i}\tx") for i in range(1, 10)]
    spark.createDataFrame(rows, PAPERS_SCHEMA).write.parquet(str(papers))
    first = jobs.export_index_job(spark, str(papers), str(scratch / "log1"), FlakyServer)
    assert first == {"success_docs": 6, "error_docs": 3}
    second = jobs.export_index_job(spark, str(papers), str(scratch / "log2"), healthy_server(),
                                   resume_from=str(scratch / "log1"))
    assert second == {"success_docs": 3, "error_docs": 0}
    resent = sorted(r["paper_id"] for r in spark.read.parquet(str(scratch / "log2")).collect())
    assert resent == [3, 6, 9]


def healthy_server(checked=None):
    """A made-up in-process server that stores every document; ``checked(url, body)`` may say otherwise.

    Its class is local, so it is shipped to the executors by value.
    """
    class Server:
        def put(self, url, body):
            stored = list(json.loads(body)) == ["body"] and (checked is None or checked(url, body))
            return Reply(201, 1, 0) if stored else Reply(400, None, None)

    return Server


def test_text_ids_stay_text_in_replies_and_are_encoded_in_addresses(spark, scratch):
    files = scratch / "docs"
    files.mkdir()
    (files / "a.tsv").write_text("a b/c\tone\ttwo\n007\t\n\tno id\n\nonly an id\né*~+&\t\"q\" \\\\\n", encoding="utf-8")
    addresses = {"a b/c": "a%20b%2Fc", "007": "007", "only an id": "only%20an%20id", "é*~+&": "%C3%A9%2A~%2B%26"}
    known = {f"http://h/{end}" for end in addresses.values()}
    replies = jobs.export_index_job(spark, str(files), str(scratch / "log"), healthy_server(lambda url, _: url in known),
                                    "http://h/", set_aside=str(scratch / "bad"), text_files=True)
    assert replies == {"success_docs": 4, "error_docs": 0}
    assert {r.paper_id for r in spark.read.parquet(str(scratch / "log")).collect()} == addresses.keys()
    bad = spark.read.parquet(str(scratch / "bad")).collect()
    assert sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in bad) == [("a.tsv", 3, "\tno id"), ("a.tsv", 4, "")]
    # A dry run writes the same requests and sends nothing.
    assert jobs.write_requests_job(spark, str(files), str(scratch / "dry"), "http://h/", text_files=True) == {"requests": 4}
    written = {r.paper_id: (r.url, json.loads(r.body)["body"]) for r in spark.read.json(str(scratch / "dry")).collect()}
    assert {doc_id: url for doc_id, (url, _) in written.items()} == {i: f"http://h/{end}" for i, end in addresses.items()}
    assert written["a b/c"][1] == "one\ttwo" and written["only an id"][1] == ""


def test_failures_by_size(spark):
    rows = [(1, 0, 200, 1, 0), (2, 1, 200, 1, 0), (3, 1023, 500, None, None), (3, 1023, 500, None, None), (4, 1024, 201, 1, 0),
            (5, None, None, None, None), (6, 2**62 + 5, 200, 1, 1), (7, 700, 200, 2, 0), (8, -3, 200, 0, 0)]
    log = spark.createDataFrame(rows, "request_id long, body_bytes long, http_status int, shards_successful int, shards_failed int")
    assert {tuple(r) for r in exp.failures_by_size(log).collect()} == {
        (0, 2, 1), (1, 1, 0), (512, 2, 1), (1024, 1, 0), (None, 1, 1), (2**62, 1, 1)}


def test_concurrent_sending_gives_one_reply_per_document(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(1, 41)], "paper_id bigint, body string").repartition(3)
    prefix = "http://search.invalid:9200/wikipedia/doc/"
    replies = exp.index_documents(docs, healthy_server(), prefix, concurrency=4).collect()
    assert sorted(r["paper_id"] for r in replies) == list(range(1, 41))
    assert all(r["ok"] for r in replies)


def test_export_report_has_a_request_for_every_row(spark, data_root):
    from scriptorium.plans import reports
    from scriptorium.sources.tables import Corpus

    folder = str(data_root / "sf0.001")
    rows = Corpus(spark, folder).table("papers").count()
    bodies = [r.body for r in reports.index_requests(spark, folder).collect()]
    assert all(list(json.loads(body)) == ["body"] for body in bodies) and len(bodies) == rows
    size = sum(len(body.encode()) for body in bodies)
    assert reports.export_index(spark, folder).collect()[0].asDict() == {"requests": rows, "body_bytes": size}


def test_http_transport_reopens_a_closed_keepalive_connection(monkeypatch):
    import http.client

    from scriptorium.sources import search_server

    opened = []

    class StubConnection:
        """A made-up connection: the first one was closed by the server."""

        def __init__(self, netloc, timeout):
            self.broken = not opened
            opened.append(netloc)

        def request(self, method, path, body, headers):
            if self.broken:
                raise http.client.RemoteDisconnected("closed")
            self.sent = (method, path, body, headers["Content-Type"])

        def getresponse(self):
            class Response:
                status = 201

                def read(self):
                    return b'{"_shards": {"successful": 1, "failed": 0}}'

            return Response()

        def close(self):
            pass

    monkeypatch.setattr(search_server.http.client, "HTTPConnection", StubConnection)
    transport = search_server.HttpTransport()
    assert transport.put("http://h:9200/wikipedia/doc/7", '{"body": "x"}') == Reply(201, 1, 0)
    assert opened == ["h:9200", "h:9200"]
