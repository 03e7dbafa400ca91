"""Helpers that run the reference SQL in DuckDB and compare answers as bags."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

TABLES = ("papers", "citations", "titles", "tally_files", "index_replies", "document_files", "title_files", "citation_files",
          "request_log")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm_value(v, json_columns: bool):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if json_columns and isinstance(v, str) and v.startswith("{"):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def normalise(rows, json_columns: bool = False) -> Counter:
    return Counter(tuple(_norm_value(v, json_columns) for v in row) for row in rows)


def bag_difference(spark_rows, duck_rows, json_columns: bool = False, limit: int = 5) -> tuple[list, list]:
    a = normalise([tuple(r) for r in spark_rows], json_columns)
    b = normalise(duck_rows, json_columns)
    only_spark = list((a - b).items())[:limit]
    only_duck = list((b - a).items())[:limit]
    return only_spark, only_duck
