"""WARC archives: the round trip through files, record framing and damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from scriptorium.llm import warc

PAGES = [
    (3, "http://a.example/x", "<p>same</p>"), (1, "http://a.example/é y\n", "<p>same</p>"), (2, None, None), (9, "u", ""),
    (4, "u", "é\r\n\r\nWARC/1.1\r\n"), (5, "u", "long " * 100_000), (None, "u", "no id"),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archives(pages.repartition(3), f"{scratch}/a")
    rows = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert len(rows) == len(PAGES) and all(r.intact for r in rows.values())
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), rows["" if page_id is None else str(page_id)]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {3: "1", 9: "2"}.get(page_id)
        assert (r.record_type, r.refers_to) == (("revisit", first) if first else ("response", None))
        assert r.payload == (None if first else payload)
    warc.write_archives(pages, f"{scratch}/b", min_revisit_bytes=5)
    types = {r.record_id: r.record_type for r in warc.read_archives(spark, f"{scratch}/b").collect()}
    assert types["9"] == "response" and types["3"] == "revisit"
    warc.write_archives(pages.limit(0), f"{scratch}/c")
    assert warc.read_archives(spark, f"{scratch}/c").count() == 0


def test_one_member_per_record_and_damage():
    members = [warc.record(i, "u", b"text %d" % i * 9000, None, "2026-01-01T00:00:00Z") for i in range(3)]
    assert [r["record_id"] for r in warc.read_records(io.BytesIO(b"".join(members)))] == ["0", "1", "2"]
    assert gzip.decompress(members[1]).startswith(b"WARC/1.1\r\n")
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(members[0] + members[1][:-9])))
    plain = gzip.decompress(members[0])
    changed = gzip.compress(plain.replace(b"text 0text", b"text 1text", 1))
    assert [r["intact"] for r in warc.read_records(io.BytesIO(changed))] == [False]
    for size, what in ((10, "longer"), (-10, "shorter")):
        old = plain.partition(b"\r\nContent-Length: ")[2].partition(b"\r\n")[0]
        other = plain.replace(b"\r\nContent-Length: " + old, b"\r\nContent-Length: %d" % (int(old) - size), 1)
        with pytest.raises(ValueError, match=what):
            list(warc.read_records(io.BytesIO(gzip.compress(other))))
