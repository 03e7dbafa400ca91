"""Stored tables kept current by merging each day's newly loaded rows.

A store is a folder with three parts:

``segments/``
    One folder per run with the summaries of the days that it found pending,
    partitioned by day, so the input is read once per run however many days
    it merges. A day's partition is its segment, written once and never
    changed.
``versions/``
    Bases: the summaries of several days in a row, folded into one.
``merged/``
    The merge log: one JSON row per merged day naming the segment or the
    base written for it, and the first day that a base covers. A folder
    counts only once its log row is committed; the table is the latest
    bases and segments that together cover all days, combined in one
    aggregation.

Days (UTC dates of ``loaded_at``) are merged in ascending order, each at
most once: a restart reads the log and merges the days that are not in it.
A merged day costs a write of its own summary, not of the whole table. The
log is written at every fold and at the end of a run, also of one that fails. Every
``compact_every`` days their segments are folded into a base, every
``compact_every`` such bases into a larger one, and so on: with k days to a
fold, a row is rewritten about log_k(days) times, and the table never has more
than k - 1 parts of a size. If a run stops after writing a
folder but before logging it, that folder is never read and the day is
merged again, with the days since the last fold. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.dates import utc_day
from scriptorium.operators import index, text
from scriptorium.session import fresh_folder
from scriptorium.sources.storage import read_or_empty
from scriptorium.sources.tables import Corpus

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("version", T.StringType()),
    T.StructField("kind", T.StringType()),
    # The seq of the first day in a base; without it, a base holds all days up to its own.
    T.StructField("first", T.LongType()),
])

# Parts of one size (days at first) that are folded into the next larger one.
COMPACT_EVERY = 8


def _day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def pending_rows(rows: DataFrame, days: list[dt.date], ts: str = "loaded_at") -> DataFrame:
    """The rows of ``days`` with their ``day``; the outer bounds of the days are plain filters on ``ts``."""
    start, end = _day_bounds(days[0])[0], _day_bounds(days[-1])[1]
    within = rows.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))
    return within.withColumn("day", utc_day(ts)).where(F.col("day").isin(days))


class DailyStore:
    """A table keyed by ``key`` with one version per merged day.

    ``summarize(rows, by)`` turns rows into the table's shape grouped by the
    extra columns ``by`` as well; ``combine(tables)`` merges a list of tables
    in one aggregation.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str,
                 summarize: Callable[[DataFrame, list[str]], DataFrame],
                 combine: Callable[[list[DataFrame]], DataFrame], compact_every: int = COMPACT_EVERY):
        if compact_every < 1:
            raise ValueError("compact_every must be at least 1")
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.summarize = summarize
        self.combine = combine
        self.compact_every = compact_every
        # The folder of the segments that the current run writes.
        self.segments = f"{self.root}/segments"

    @property
    def log_path(self) -> str:
        return f"{self.root}/merged"

    def log(self) -> list:
        """Merged days in order, as ``(seq, day, version, kind)`` rows (one per day)."""
        rows = read_or_empty(self.spark, self.log_path, LOG_SCHEMA, "json").collect()
        return sorted(rows, key=lambda r: r["seq"])

    @staticmethod
    def _first(entry: Row) -> int:
        """The seq of the first day that an entry's folder covers."""
        if entry["first"] is not None:
            return entry["first"]
        return entry["seq"] if entry["kind"] == "segment" else 0

    def _live(self, entries: list) -> list:
        """The latest bases and segments that together cover every merged day once, in order."""
        live: list = []
        for entry in reversed(entries):
            if not live or entry["seq"] < self._first(live[-1]):
                live.append(entry)
        return live[::-1]

    def _combined(self, folders: list[str]) -> DataFrame:
        """The tables in ``folders`` as one; they are read in one scan, which packs small ones into few tasks."""
        table = self.spark.read.schema(self.schema).parquet(*folders)
        return table if len(folders) == 1 else self.combine([table])

    @staticmethod
    def _folders(live: list) -> list[str]:
        """The folders of ``live`` entries; a day without any word has none."""
        return [e["version"] for e in live if e["version"] is not None]

    def _version(self, entries: list) -> DataFrame:
        folders = self._folders(self._live(entries))
        return self._combined(folders) if folders else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        """The table after the last merged day (no rows before the first)."""
        return self._version(self.log())

    def _fold_from(self, seq: int) -> int:
        """The seq of the first day to fold into the version of day ``seq``; ``seq`` itself if none is due."""
        if self.compact_every == 1:
            return 0
        days = 1
        while (seq + 1) % (days * self.compact_every) == 0:
            days *= self.compact_every
        return seq + 1 - days

    def _commit(self, entries: list, day: dt.date, batch: DataFrame | None) -> list:
        """Add the entry of ``day``, whose summary is ``batch`` (None if it has no rows), after any fold that is due."""
        seq = entries[-1]["seq"] + 1 if entries else 0
        folded = [e for e in self._live(entries) if e["seq"] >= self._fold_from(seq)]
        kind, first = ("base", self._first(folded[0])) if folded else ("segment", seq)
        location = None if batch is None else f"{self.segments}/day={day.isoformat()}"
        folders = self._folders(folded) + ([] if location is None else [location])
        if folded and folders:
            location = f"{self.root}/versions/{seq:08d}-{day.isoformat()}-{uuid.uuid4().hex[:12]}"
            self._combined(folders).select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(location)
        return [*entries, Row(seq=seq, day=day, version=location, kind=kind, first=first)]

    def _record(self, entries: list) -> None:
        """Write entries to the merge log, in one file."""
        if entries:
            rows = [F.struct(*[F.lit(e[f.name]).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA]) for e in entries]
            self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows))).write.mode("append").json(self.log_path)

    def run(self, rows: DataFrame, ts: str = "loaded_at", max_days: int | None = None,
            before: dt.date | None = None) -> list[dt.date]:
        """Merge every day that is not in the log yet, in order (at most ``max_days``).

        Days are found by reading ``ts`` alone, so a day that arrives after
        later ones is merged too. A day is merged once: give ``before`` to
        leave out the days that are still being loaded. The bounds of the
        pending days reach the scan of ``rows``.

        The rows of all pending days are summarized in one pass, grouped by
        day, and written partitioned by day: the segments of these days. The
        rows of a day are brought together first, so that a segment has few
        files however many days there are. Returns the days merged.
        """
        entries = self.log()
        merged = {entry["day"] for entry in entries}
        loaded = rows.select(utc_day(ts).alias("day")).where("day IS NOT NULL").distinct().collect()
        days = sorted(r["day"] for r in loaded if r["day"] not in merged and (before is None or r["day"] < before))
        days = days if max_days is None else days[:max_days]
        if not days:
            return []
        dated = pending_rows(rows, days, ts)
        self.segments = f"{self.root}/segments/{uuid.uuid4().hex}"
        self.summarize(dated, ["day"]).hint("rebalance", "day") \
            .write.mode("errorifexists").partitionBy("day").parquet(self.segments)
        schema = T.StructType([*self.schema.fields, T.StructField("day", T.DateType())])
        filled = {r["day"] for r in self.spark.read.schema(schema).parquet(self.segments).select("day").distinct().collect()}
        recorded = len(entries)
        try:
            for day in days:
                batch = self.spark.read.schema(self.schema).parquet(f"{self.segments}/day={day.isoformat()}") \
                    if day in filled else None
                entries = self._commit(entries, day, batch)
                if entries[-1]["kind"] == "base":
                    self._record(entries[recorded:])
                    recorded = len(entries)
        finally:
            self._record(entries[recorded:])
        return days


WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])
POSTINGS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("paper_ids", T.ArrayType(T.LongType())),
])


def _count_words(rows: DataFrame, by: list[str]) -> DataFrame:
    return text.count_by(text.tokenize(rows, keep=by), *by, "word")


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def _add_counts(tables: list[DataFrame]) -> DataFrame:
    return _union(tables).groupBy("word").agg(F.sum("cnt").alias("cnt"))


def _postings(rows: DataFrame, by: list[str]) -> DataFrame:
    terms = text.document_terms(rows, keep=[*by, "paper_id"])
    return terms.groupBy(*by, "word").agg(F.sort_array(F.collect_list("paper_id")).alias("paper_ids"))


def _merge_postings(tables: list[DataFrame]) -> DataFrame:
    merged = _union(tables).groupBy("word").agg(F.flatten(F.collect_list("paper_ids")).alias("paper_ids"))
    return merged.select("word", F.array_sort("paper_ids").alias("paper_ids"))


def word_count_store(spark: SparkSession, root: str) -> DailyStore:
    """A stored word-count table ``(word, cnt)`` merged day by day."""
    return DailyStore(spark, root, WORD_COUNT_SCHEMA, "word", _count_words, _add_counts)


def inverted_index_store(spark: SparkSession, root: str) -> DailyStore:
    """A stored inverted index ``(word, paper_ids array)`` merged day by day."""
    return DailyStore(spark, root, POSTINGS_SCHEMA, "word", _postings, _merge_postings)


def postings_as_text(store: DailyStore) -> DataFrame:
    """``(word, paper_ids)`` with the ids comma-joined, ascending."""
    return store.current().select("word", index.id_list_text("paper_ids").alias("paper_ids"))


def word_count_incremental_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of a fresh store after merging every day of the papers table."""
    store = word_count_store(spark, fresh_folder(spark, "word_count_incremental"))
    store.run(Corpus(spark, folder).papers(["loaded_at", "body"]))
    return store.current()


def inverted_index_incremental_report(spark: SparkSession, folder: str) -> DataFrame:
    """The inverted index of a fresh store after merging every day of the papers table."""
    store = inverted_index_store(spark, fresh_folder(spark, "inverted_index_incremental"))
    store.run(Corpus(spark, folder).papers(["paper_id", "loaded_at", "body"]))
    return postings_as_text(store)
