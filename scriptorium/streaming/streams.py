"""Structured Streaming jobs: running counts and a line search over arriving rows.

Running counts
    The count is a streaming ``groupBy`` whose state lives in Spark's state
    store, checkpointed with the source offsets. Each micro-batch emits the
    keys it changed with their new totals ("update" mode), and the sink
    appends those rows to a table partitioned by batch id. The current value
    of a key is its row with the highest batch id. A batch that is replayed
    after a failure recomputes exactly the same rows from the same offsets
    and state, so a second copy of it cannot change any current value: the
    table is correct whether a batch was written zero, one or two times
    before the restart, and nothing is ever deleted.

Counts of keys that rarely repeat
    Almost every trigram is new, so state with a row per trigram would grow
    as large as the text. Trigrams are counted within each micro-batch
    instead, and these counts are the state: a table with one committed part
    per batch, which readers add up. A batch costs its own rows only,
    however much was counted before. A replayed batch is committed once.

Line search
    Matching lines need no state; they go to Spark's file sink, whose own
    commit log makes each batch's files visible exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scriptorium.operators import citations as cit
from scriptorium.operators import export as exp
from scriptorium.operators import search, text
from scriptorium.session import fresh_folder
from scriptorium.sources.storage import read_or_empty, read_parquet_or_empty
from scriptorium.sources.tables import SCHEMAS, Corpus, in_parts

BATCH_ID = "batch_id"
DEFAULT_NEEDLE = "the"

# Bytes of text whose trigrams one task counts: it holds nearly all of them in memory.
TRIGRAM_PART_TEXT = 8 << 20


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                 spread: int | None = None) -> DataFrame:
    """A streaming read of one table's Parquet files, with the table's schema.

    ``path`` is a folder that new files land in, a glob, or a single file;
    a single file is read through a glob that names only it, because the
    file source watches folders. ``spread`` deals each micro-batch's rows
    round-robin over that many partitions, for sources whose micro-batches
    hold too few files to keep the cluster busy.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        head, _, leaf = path.rstrip("/").rpartition("/")
        path = f"{head}/{{{leaf}}}"
    df = reader.parquet(path)
    return df.repartition(int(spread)) if spread else df


SNAPSHOT_LOG_SCHEMA = T.StructType([
    T.StructField("upto", T.LongType()),
    T.StructField("location", T.StringType()),
])


@dataclass(frozen=True)
class RunningTable:
    """A table of running aggregates, appended to once per micro-batch.

    ``path`` holds one partition of updated rows per batch id. Reading the
    current values would otherwise aggregate every batch ever written, so
    :meth:`compact` writes a snapshot of the current values up to some batch
    into ``<path>_snapshots``; readers then combine the latest snapshot with
    the batches after it only. Compaction never deletes anything and may run
    while the stream is writing.
    """

    path: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    schema: T.StructType

    @property
    def snapshot_root(self) -> str:
        return f"{self.path.rstrip('/')}_snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append one micro-batch's updated rows to the folder of its batch id.

        The folder name carries the batch id as a partition value, so the
        write needs no dynamic partitioning.
        """
        batch.select(*self.keys, *self.values).write.mode("append") \
            .parquet(f"{self.path.rstrip('/')}/{BATCH_ID}={int(batch_id)}")

    def _rows(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH_ID, T.LongType())])
        rows = read_parquet_or_empty(spark, self.path, schema)
        snapshots = read_or_empty(spark, f"{self.snapshot_root}/log", SNAPSHOT_LOG_SCHEMA, "json").collect()
        if not snapshots:
            return rows
        latest = max(snapshots, key=lambda r: r["upto"])
        base = spark.read.schema(self.schema).parquet(latest["location"]) \
            .withColumn(BATCH_ID, F.lit(latest["upto"]).cast("bigint"))
        return base.unionByName(rows.where(F.col(BATCH_ID) > F.lit(latest["upto"])))

    def _latest(self, rows: DataFrame) -> DataFrame:
        # A key's rows in one batch are identical (a replayed batch recomputes
        # the same rows), so taking each value from the highest batch id
        # separately yields one consistent row, with a hash aggregation.
        latest = [F.max_by(F.col(v), F.col(BATCH_ID)).alias(v) for v in self.values]
        return rows.groupBy(*self.keys).agg(*latest).select(*self.keys, *self.values)

    def current(self, spark: SparkSession) -> DataFrame:
        """The current value of every key: its row with the highest batch id."""
        return self._latest(self._rows(spark))

    def compact(self, spark: SparkSession) -> int | None:
        """Snapshot the current values of all batches but the last; returns the last batch id covered.

        The last batch may be half written, or be replayed after a failure,
        so it is left to a later snapshot. None if there is nothing new.
        """
        rows = self._rows(spark)
        last = rows.agg(F.max(BATCH_ID)).first()[0]
        upto = rows.where(F.col(BATCH_ID) < F.lit(last)).agg(F.max(BATCH_ID)).first()[0] if last is not None else None
        if upto is None:
            return None
        location = f"{self.snapshot_root}/upto-{int(upto):012d}-{uuid.uuid4().hex[:12]}"
        self._latest(rows.where(F.col(BATCH_ID) <= F.lit(upto))).write.mode("errorifexists").parquet(location)
        spark.range(1).select(F.lit(int(upto)).cast("bigint").alias("upto"), F.lit(location).alias("location")) \
            .write.mode("append").json(f"{self.snapshot_root}/log")
        return int(upto)


BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("first", T.LongType()),
    T.StructField("upto", T.LongType()),
    T.StructField("location", T.StringType()),
])


@dataclass(frozen=True)
class AddedCounts:
    """A table of running counts that stores what each micro-batch adds.

    Every batch is a folder of its own under ``path``. It counts once its row
    is in the log, so a half-written batch is never read and a replayed one
    is never added twice. :meth:`compact` folds the batches so far into one
    part. Nothing is deleted.
    """

    path: str
    key: str
    schema: T.StructType
    cnt: str = "cnt"

    @property
    def log_path(self) -> str:
        return f"{self.path.rstrip('/')}_log"

    def _parts(self, spark: SparkSession) -> list:
        """The log rows that make up the table: the longest fold and the batches after it, one row each."""
        logged = read_or_empty(spark, self.log_path, BATCH_LOG_SCHEMA, "json").collect()
        parts: list = []
        for row in sorted(logged, key=lambda r: (r["first"], -r["upto"], r["location"])):
            if not parts or row["first"] > parts[-1]["upto"]:
                parts.append(row)
        return parts

    def _write(self, rows: DataFrame, first: int, upto: int) -> None:
        location = f"{self.path.rstrip('/')}/{first:012d}-{upto:012d}-{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(location)
        rows.sparkSession.range(1).select(
            F.lit(first).cast("bigint").alias("first"), F.lit(upto).cast("bigint").alias("upto"),
            F.lit(location).alias("location")).write.mode("append").json(self.log_path)

    def write_batch(self, counts: DataFrame, batch_id: int) -> None:
        """Add the counts of one micro-batch, unless they were added before."""
        parts = self._parts(counts.sparkSession)
        if not parts or parts[-1]["upto"] < batch_id:
            self._write(counts, int(batch_id), int(batch_id))

    def current(self, spark: SparkSession) -> DataFrame:
        """The current count of every key."""
        parts = self._parts(spark)
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*[part["location"] for part in parts])
        # The keys of one part are distinct.
        return rows if len(parts) == 1 else rows.groupBy(self.key).agg(F.sum(self.cnt).alias(self.cnt))

    def compact(self, spark: SparkSession) -> int | None:
        """Fold all batches into one part; returns the last batch id covered, None if there is nothing to fold."""
        parts = self._parts(spark)
        if len(parts) < 2:
            return None
        self._write(self.current(spark), parts[0]["first"], parts[-1]["upto"])
        return parts[-1]["upto"]


def start_running(aggregate: DataFrame, table: RunningTable | AddedCounts, checkpoint: str, available_now: bool = True,
                  once: bool = False, on_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start a streaming aggregation that keeps ``table`` current.

    ``available_now`` processes everything present and stops; ``once``
    processes a single micro-batch. ``on_batch`` replaces the table writer,
    for example to add monitoring around :meth:`RunningTable.write_batch`.
    """
    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(on_batch or table.write_batch)
    if once:
        writer = writer.trigger(once=True)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def word_table(path: str) -> RunningTable:
    return RunningTable(path, ("word",), ("cnt",), T.StructType([
        T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())]))


def trigram_table(path: str) -> AddedCounts:
    return AddedCounts(path, "trigram", T.StructType([
        T.StructField("trigram", T.StringType()), T.StructField("cnt", T.LongType())]))


def citation_table(path: str) -> RunningTable:
    return RunningTable(path, ("cited_id",), ("cnt",), T.StructType([
        T.StructField("cited_id", T.LongType()), T.StructField("cnt", T.LongType())]))


def stats_table(path: str) -> RunningTable:
    return RunningTable(path, (), ("success_docs", "error_docs"), T.StructType([
        T.StructField("success_docs", T.LongType()), T.StructField("error_docs", T.LongType())]))


def word_count_stream(spark: SparkSession, papers_path: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, spread: int | None = None,
                      **trigger) -> tuple[StreamingQuery, RunningTable]:
    """Running word counts of arriving paper rows."""
    papers = stream_table(spark, papers_path, "papers", max_files_per_trigger, spread)
    table = word_table(table_path)
    return start_running(text.word_count(papers), table, checkpoint, **trigger), table


def trigram_count_stream(spark: SparkSession, papers_path: str, table_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, spread: int | None = None,
                         on_batch: Callable[[DataFrame, int], None] | None = None,
                         **trigger) -> tuple[StreamingQuery, AddedCounts]:
    """Running trigram counts of arriving paper rows.

    The checkpoint holds the progress, the table the counts of each batch.
    ``on_batch`` replaces the table writer, as in :func:`start_running`. A
    batch is counted in more tasks the more text it has.
    """
    papers = stream_table(spark, papers_path, "papers", max_files_per_trigger, spread)
    table = trigram_table(table_path)
    write = on_batch or table.write_batch

    def count(batch: DataFrame, batch_id: int) -> None:
        size = batch.agg(F.sum(F.octet_length("body"))).first()[0] or 0
        write(text.trigram_counts(in_parts(batch, size, TRIGRAM_PART_TEXT)), batch_id)

    return start_running(papers.select("body"), table, checkpoint, on_batch=count, **trigger), table


def citation_count_stream(spark: SparkSession, citations_path: str, table_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, spread: int | None = None,
                          **trigger) -> tuple[StreamingQuery, RunningTable]:
    """Running in-degree of every cited id as edge rows arrive."""
    edges = stream_table(spark, citations_path, "citations", max_files_per_trigger, spread)
    table = citation_table(table_path)
    return start_running(cit.citation_counts(edges), table, checkpoint, **trigger), table


def index_stats_stream(spark: SparkSession, replies_path: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, spread: int | None = None,
                       **trigger) -> tuple[StreamingQuery, RunningTable]:
    """Running success and error counts of logged export replies."""
    replies = stream_table(spark, replies_path, "index_replies", max_files_per_trigger, spread)
    table = stats_table(table_path)
    return start_running(exp.index_stats(replies), table, checkpoint, **trigger), table


def current_stats(spark: SparkSession, table: RunningTable) -> DataFrame:
    """The latest ``(success_docs, error_docs)``; 0 and 0 before any reply."""
    latest = table.current(spark)
    return latest.agg(
        F.coalesce(F.max("success_docs"), F.lit(0)).cast("bigint").alias("success_docs"),
        F.coalesce(F.max("error_docs"), F.lit(0)).cast("bigint").alias("error_docs"),
    )


def text_search_stream(spark: SparkSession, papers_path: str, output_path: str, checkpoint: str,
                       needle: str = DEFAULT_NEEDLE, max_files_per_trigger: int | None = None,
                       available_now: bool = True, once: bool = False, spread: int | None = None) -> StreamingQuery:
    """Append every arriving body line that contains ``needle`` to a Parquet table."""
    papers = stream_table(spark, papers_path, "papers", max_files_per_trigger, spread)
    hits = search.matching_lines(papers, needle, keep=["paper_id"])
    writer = hits.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).option("path", output_path)
    if once:
        writer = writer.trigger(once=True)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_search_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The committed rows of a search stream's output table."""
    return read_parquet_or_empty(spark, output_path, "paper_id bigint, line string")


# Reports over a data-set folder: each runs its stream over the whole table from a fresh
# checkpoint under the cluster's checkpoint folder and returns the resulting table. If the papers
# table has few input splits, its text is spread over the cluster's cores before it is tokenized.


def _spread(spark: SparkSession, folder: str) -> int | None:
    cores = spark.sparkContext.defaultParallelism
    return cores if Corpus(spark, folder).table("papers").rdd.getNumPartitions() < cores else None


def _run(start, spark: SparkSession, source: str, purpose: str, spread: int | None = None):
    run = fresh_folder(spark, purpose)
    query, table = start(spark, source, f"{run}/table", f"{run}/checkpoint", spread=spread)
    query.awaitTermination()
    return table


def word_count_stream_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts kept by the stream once every papers row has arrived."""
    return _run(word_count_stream, spark, Corpus(spark, folder).path("papers"), "word_count_stream",
                _spread(spark, folder)).current(spark)


def trigram_count_stream_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trigram counts kept by the stream once every papers row has arrived."""
    return _run(trigram_count_stream, spark, Corpus(spark, folder).path("papers"),
                "trigram_count_stream", _spread(spark, folder)).current(spark)


def citation_count_stream_report(spark: SparkSession, folder: str) -> DataFrame:
    """Citation counts kept by the stream once every edge row has arrived."""
    return _run(citation_count_stream, spark, Corpus(spark, folder).path("citations"),
                "citation_count_stream").current(spark)


def index_stats_stream_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export reply statistics kept by the stream once every reply has arrived."""
    table = _run(index_stats_stream, spark, Corpus(spark, folder).path("index_replies"), "index_stats_stream")
    return current_stats(spark, table)


def text_search_stream_report(spark: SparkSession, folder: str) -> DataFrame:
    """Matching lines appended by the search stream once every papers row has arrived."""
    run = fresh_folder(spark, "text_search_stream")
    query = text_search_stream(spark, Corpus(spark, folder).path("papers"), f"{run}/table", f"{run}/checkpoint",
                               spread=_spread(spark, folder))
    query.awaitTermination()
    return read_search_output(spark, f"{run}/table")
