"""A stored history of citations per paper and day, kept current as citation files arrive.

The store is append-only:

``days/``
    One folder per run with ``(cited, load_date, cnt)`` for the dates that the
    run merged.
``merged/``
    One row per merged date, naming the folder. A folder counts only once it is
    named here, so a run that stops halfway leaves nothing behind, and the next
    one merges the same dates.

Running totals are not stored but summed when the history is read, from one row
per paper and day. A date that arrives weeks late is therefore merged like any
other, at the price of its own lines, and raises the later totals by itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions.dates import utc_day
from scriptorium.session import fresh_folder
from scriptorium.sources.storage import read_or_empty
from scriptorium.sources.tables import Corpus
from scriptorium.sources.text_files import split_first_tab
from scriptorium.streaming.incremental import pending_rows

DAYS_SCHEMA = "cited string, load_date date, cnt bigint"
MERGED_SCHEMA = "load_date date, folder string"


def citation_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line, loaded_at)`` of citation text files; a file was loaded when it was last written."""
    return spark.read.text(path).select(F.col("value").alias("line"),
                                        F.col("_metadata.file_modification_time").alias("loaded_at"))


class CitationHistory:
    """The history stored at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def merged(self) -> dict[dt.date, str]:
        """The merged dates, each with the folder that holds its counts."""
        rows = read_or_empty(self.spark, f"{self.root}/merged", MERGED_SCHEMA, "json").collect()
        return {row["load_date"]: row["folder"] for row in rows}

    def merge(self, lines: DataFrame, before: dt.date | None = None, max_days: int | None = None) -> list[dt.date]:
        """Merge the load dates of ``lines(line, loaded_at)`` that aren't in the history yet; return them.

        A line is ``citing id<TAB>cited id``; without a TAB the cited id is
        empty, and that counts too. A date is merged once, so leave out the
        dates still being loaded with ``before``. At most ``max_days`` dates,
        the earliest, are merged.
        """
        merged = self.merged()
        loaded = lines.select(utc_day("loaded_at").alias("day")).where("day IS NOT NULL").distinct().collect()
        days = sorted(row["day"] for row in loaded if row["day"] not in merged and (before is None or row["day"] < before))
        days = days[:max_days]
        if days:
            cited = split_first_tab("line")[1].alias("cited")
            counts = pending_rows(lines, days).groupBy(cited, F.col("day").alias("load_date")).agg(
                F.count(F.lit(1)).alias("cnt"))
            folder = f"{self.root}/days/{uuid.uuid4().hex}"
            counts.write.parquet(folder)
            entries = self.spark.createDataFrame([(day, folder) for day in days], MERGED_SCHEMA)
            entries.coalesce(1).write.mode("append").json(f"{self.root}/merged")
        return days

    def current(self) -> DataFrame:
        """``(cited, load_date, cnt, total)``: lines naming an id loaded on a date, and on that or any earlier date."""
        folders = sorted(set(self.merged().values()))
        if not folders:
            return self.spark.createDataFrame([], f"{DAYS_SCHEMA}, total bigint")
        until = Window.partitionBy("cited").orderBy("load_date")
        return self.spark.read.schema(DAYS_SCHEMA).parquet(*folders).withColumn("total", F.sum("cnt").over(until))


def citation_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh history after merging every load date of the citation files."""
    history = CitationHistory(spark, fresh_folder(spark, "citation_history"))
    history.merge(Corpus(spark, folder).table("citation_files").select("line", "loaded_at"))
    return history.current()
