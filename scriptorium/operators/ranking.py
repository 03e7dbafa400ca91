"""Ranking and sorting: summing repeated items, top-N, total key order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(counts: DataFrame, item: str = "item", cnt: str = "cnt") -> DataFrame:
    """``(item, cnt)`` with the counts of repeated items added up.

    Rows with a NULL count are ignored. Counts are added as decimals, so only
    a total outside the signed 64-bit range fails the job (under ANSI mode),
    never a partial sum.
    """
    total = F.sum(F.col(cnt).cast("decimal(20,0)")).cast("bigint")
    return counts.where(F.col(cnt).isNotNull()).groupBy(item).agg(total.alias(cnt))


def top_n(counts: DataFrame, n: int = 10, item: str = "item", cnt: str = "cnt", ascending: bool = False) -> DataFrame:
    """The ``n`` rows with the largest ``cnt``, ties broken by ``item`` ascending.

    Items compare by UTF-8 bytes. Rows with a NULL count are ignored. The
    plan is a ``TakeOrderedAndProject``: each task keeps its own best ``n``
    and only those reach the final merge. The result is largest first;
    ``ascending=True`` returns the same rows smallest first.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    best = counts.where(F.col(cnt).isNotNull()).orderBy(F.col(cnt).desc(), F.col(item).asc()).limit(n)
    if ascending:
        return best.orderBy(F.col(cnt).asc(), F.col(item).desc())
    return best


def sort_by_key(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Rows sorted by key, then value, both in UTF-8 byte order; repeats kept.

    The sort range-partitions by sampled key bounds, so it runs in parallel
    and the partitions are in key order.
    """
    return pairs.orderBy(F.col(key).asc(), F.col(value).asc())
