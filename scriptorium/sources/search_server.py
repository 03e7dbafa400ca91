"""Transports that deliver index requests to a search server.

A transport is created once per Spark task (on the executor) and offers
``put(url, body) -> Reply``. :class:`HttpTransport` talks HTTP/1.1 to a server
over one kept-alive connection.
"""

from __future__ import annotations

import http.client
import json
from dataclasses import dataclass
from urllib.parse import urlsplit


@dataclass(frozen=True)
class Reply:
    """What the server said about one document."""

    status: int
    shards_successful: int | None
    shards_failed: int | None


def parse_reply(status: int, payload: bytes) -> Reply:
    """Read the shard section of a search server's JSON reply, if any."""
    try:
        shards = json.loads(payload.decode("utf-8")).get("_shards") or {}
    except (ValueError, AttributeError):
        shards = {}
    return Reply(status, shards.get("successful"), shards.get("failed"))


class HttpTransport:
    """HTTP PUT with a JSON body over one connection per task."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout
        self._conn: http.client.HTTPConnection | None = None
        self._netloc: str | None = None

    def _connection(self, scheme: str, netloc: str) -> http.client.HTTPConnection:
        if self._conn is None or self._netloc != netloc:
            self.close()
            cls = http.client.HTTPSConnection if scheme == "https" else http.client.HTTPConnection
            self._conn = cls(netloc, timeout=self.timeout)
            self._netloc = netloc
        return self._conn

    def put(self, url: str, body: str) -> Reply:
        """Send one document. A kept-alive connection that the server has
        closed is reopened once; any other connection error propagates."""
        parts = urlsplit(url)
        path = parts.path + (f"?{parts.query}" if parts.query else "")
        payload = body.encode("utf-8")
        headers = {"Content-Type": "application/json; charset=utf-8"}
        for attempt in (1, 2):
            conn = self._connection(parts.scheme, parts.netloc)
            try:
                conn.request("PUT", path, body=payload, headers=headers)
                response = conn.getresponse()
                return parse_reply(response.status, response.read())
            except (http.client.RemoteDisconnected, ConnectionResetError, BrokenPipeError):
                self.close()
                if attempt == 2:
                    raise
        raise AssertionError("unreachable")

    def close(self) -> None:
        if self._conn is not None:
            self._conn.close()
            self._conn = None
