"""Column expressions for the search-index export: addresses, bodies, outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scriptorium.functions.text import text_or_empty

# Port, index and type of the document endpoint the export writes to.
DEFAULT_HOST = "search.invalid"
DOCUMENT_PATH = ":9200/wikipedia/doc/"


def base_url(host: str = DEFAULT_HOST) -> str:
    """Prefix of a document address; the id is appended to it."""
    return f"http://{host}{DOCUMENT_PATH}"


def document_url(prefix: str, doc_id: Column | str, encode: bool = False) -> Column:
    """Address of one document: the prefix followed by its id as text.

    Numeric ids need no escaping. With ``encode=True`` every UTF-8 byte of a
    text id other than ASCII letters, digits and ``-._~`` is percent-encoded
    (a space becomes ``%20``, a slash ``%2F``), so different ids have
    different addresses.
    """
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    id_text = col.cast("string")
    if encode:
        id_text = F.url_encode(id_text)
        # Form encoding, which url_encode applies, differs in three characters.
        for form, address in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
            id_text = F.replace(id_text, F.lit(form), F.lit(address))
    return F.concat(F.lit(prefix), id_text)


def json_body(text: Column | str) -> Column:
    """A JSON object with one string member, ``body``, equal to the text.

    NULL text gives ``""``, because ``to_json`` would drop a NULL member.
    """
    return F.to_json(F.struct(text_or_empty(text).alias("body")))


def reply_ok(status: Column | str, shards_successful: Column | str, shards_failed: Column | str) -> Column:
    """True when a reply stored the document: a 2xx status, at least one
    successful shard and no failed shard. A missing shard field is not ok."""
    s = F.col(status) if isinstance(status, str) else status
    ok_n = F.col(shards_successful) if isinstance(shards_successful, str) else shards_successful
    bad_n = F.col(shards_failed) if isinstance(shards_failed, str) else shards_failed
    return F.coalesce(s.between(200, 299) & (ok_n >= 1) & (bad_n == 0), F.lit(False))
