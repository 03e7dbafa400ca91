"""Readers for the corpus tables, each with an explicit schema.

No schema is inferred: a reader names its columns and types, so a changed
file fails loudly instead of silently changing a result. Column pruning and
filters still reach the Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAPERS_SCHEMA = T.StructType([
    T.StructField("paper_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CITATIONS_SCHEMA = T.StructType([
    T.StructField("citing_id", T.LongType()),
    T.StructField("cited_id", T.LongType()),
])

TITLES_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("paper_id", T.LongType()),
])

TALLY_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

INDEX_REPLIES_SCHEMA = T.StructType([
    T.StructField("paper_id", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("shards_successful", T.IntegerType()),
    T.StructField("shards_failed", T.IntegerType()),
    T.StructField("replied_at", T.TimestampType()),
])

# Raw lines of an archive's text files; citations also have the time their file was loaded.
CITATION_FILES_SCHEMA = T.StructType([*TALLY_FILES_SCHEMA.fields, T.StructField("loaded_at", T.TimestampType())])

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("paper_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("body_bytes", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("shards_successful", T.IntegerType()),
    T.StructField("shards_failed", T.IntegerType()),
])

SCHEMAS = {
    "papers": PAPERS_SCHEMA,
    "citations": CITATIONS_SCHEMA,
    "titles": TITLES_SCHEMA,
    "tally_files": TALLY_FILES_SCHEMA,
    "index_replies": INDEX_REPLIES_SCHEMA,
    "document_files": TALLY_FILES_SCHEMA,
    "title_files": TALLY_FILES_SCHEMA,
    "citation_files": CITATION_FILES_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table (file, folder or glob) with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_papers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "papers")


def read_citations(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "citations")


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "titles")


def read_tally_files(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "tally_files")


def read_index_replies(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "index_replies")


# Bytes of Parquet files behind the text that one task gets where it holds most words or trigrams of it in memory.
PART_BYTES = 8 << 20

# The same for counts of trigrams. Every token begins one, which takes the room of three.
TRIGRAM_PART_BYTES = 4 << 20


def file_bytes(df: DataFrame) -> int:
    """The size of the files that a table is read from."""
    files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer input splits than the cluster has cores.

    A Parquet file with a single row group is read by one task, which would
    then tokenize the whole corpus alone. When the scan has fewer partitions
    than the default parallelism, rows are dealt round-robin over that many
    partitions; a large scan, which already has enough splits, is returned
    unchanged and pays no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_parts(docs: DataFrame, size: int, part: int) -> DataFrame:
    """``docs`` of ``size`` bytes, dealt into parts of about ``part`` bytes if its own are over twice as large.

    For work that holds most of a task's text in memory: the text is shuffled
    once, so that a task holds the same however large the input's splits are.
    Smaller splits stay as they are, since that shuffle would gain little.
    """
    parts = math.ceil(size / part)
    return docs.repartition(parts) if 2 * docs.rdd.getNumPartitions() < parts else docs


class Corpus:
    """The tables of one data set folder: ``<folder>/<table>.parquet``.

    Text-heavy tables are spread over the cluster's cores when their scan is
    too narrow (see :func:`spread`).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def papers(self, columns: list[str] | None = None) -> DataFrame:
        df = self.table("papers")
        if columns:
            df = df.select(*columns)
        return spread(df)

    def papers_in_parts(self, columns: list[str]) -> DataFrame:
        """The papers in parts of about :data:`PART_BYTES`, for counts that hardly shrink within a task.

        Counting words by paper, or trigrams, keeps nearly every token of a
        task's text in memory. With parts of a fixed size a larger table gives
        more tasks, not larger ones.
        """
        df = self.table("papers")
        parts = math.ceil(file_bytes(df) / PART_BYTES)
        df = spread(df.select(*columns))
        return df.repartition(parts) if df.rdd.getNumPartitions() < parts else df

    def citations(self) -> DataFrame:
        return self.table("citations")

    def titles(self) -> DataFrame:
        return self.table("titles")

    def tally_files(self) -> DataFrame:
        return self.table("tally_files")

    def index_replies(self) -> DataFrame:
        return self.table("index_replies")
