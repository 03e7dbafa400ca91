"""How soon loaded paper records become searchable, followed while records and index requests stream in.

One stream reads both tables. Each micro-batch is appended to a log of events,
and the records of every paper that it touches are judged anew from all that
the log holds on that paper. So it doesn't matter which table runs ahead, how
late a row comes or how the rows were cut into batches. The log has no texts.

A batch that is replayed after a failure logs the same events again and judges
the same records alike, and neither changes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scriptorium.functions.export import reply_ok
from scriptorium.session import fresh_folder
from scriptorium.sources.tables import Corpus
from scriptorium.streaming.streams import BATCH_ID, RunningTable, start_running, stream_table

EVENTS_SCHEMA = "paper_id bigint, source_file string, line_no bigint, loaded_at timestamp, sent_at timestamp"


def freshness_table(path: str) -> RunningTable:
    """The state of every record; ``searchable_at`` is NULL while it waits."""
    return RunningTable(path, ("source_file", "line_no"), ("paper_id", "loaded_at", "searchable_at"), T.StructType([
        T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("paper_id", T.LongType()), T.StructField("loaded_at", T.TimestampType()),
        T.StructField("searchable_at", T.TimestampType())]))


def index_events(papers: DataFrame, requests: DataFrame) -> DataFrame:
    """Loaded records and successful index requests in one table; a request has ``sent_at`` and no record."""
    loaded = papers.select("paper_id", "source_file", "line_no", "loaded_at", F.lit(None).cast("timestamp").alias("sent_at"))
    sent = requests.where(reply_ok("http_status", "shards_successful", "shards_failed")).select("paper_id", "sent_at")
    return loaded.unionByName(sent, allowMissingColumns=True)


def record_freshness(events: DataFrame) -> DataFrame:
    """``(source_file, line_no, paper_id, loaded_at, searchable_at)`` of every record in :func:`index_events`.

    A record is searchable from the earliest successful request for its paper
    that was sent when it was loaded or later. Going back in time over a
    paper's events, that is the smallest time of a request so far, so records
    and requests are never paired.
    """
    since = Window.partitionBy("paper_id").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timed = events.withColumn("_at", F.coalesce("sent_at", "loaded_at"))
    judged = timed.withColumn("searchable_at", F.min("sent_at").over(since)).where("sent_at IS NULL")
    return judged.select("source_file", "line_no", "paper_id", "loaded_at", "searchable_at").distinct()


def index_freshness_stream(spark: SparkSession, papers_path: str, requests_path: str, table_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, **trigger) -> tuple[StreamingQuery, RunningTable]:
    """Keep a table of when each arriving record became searchable; the events are logged in ``<table_path>_events``."""
    table, log = freshness_table(table_path), f"{table_path.rstrip('/')}_events"

    def judge(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to a session of its own.
        session = batch.sparkSession
        batch.distinct().write.mode("append").parquet(f"{log}/{BATCH_ID}={int(batch_id)}")
        events = session.read.schema(f"{EVENTS_SCHEMA}, {BATCH_ID} bigint").parquet(log)
        touched = events.where(F.col(BATCH_ID) == F.lit(batch_id)).select("paper_id").distinct()
        table.write_batch(record_freshness(events.join(touched, "paper_id", "left_semi")), batch_id)

    events = index_events(stream_table(spark, papers_path, "papers", max_files_per_trigger),
                          stream_table(spark, requests_path, "request_log", max_files_per_trigger))
    return start_running(events, table, checkpoint, on_batch=judge, **trigger), table


def index_freshness_stream_report(spark: SparkSession, folder: str) -> DataFrame:
    """When each record became searchable, once both tables have arrived as streams."""
    corpus, run = Corpus(spark, folder), fresh_folder(spark, "index_freshness_stream")
    query, table = index_freshness_stream(spark, corpus.path("papers"), corpus.path("request_log"), f"{run}/table",
                                          f"{run}/checkpoint")
    query.awaitTermination()
    return table.current(spark).select("source_file", "line_no", "paper_id", "loaded_at", "searchable_at")
