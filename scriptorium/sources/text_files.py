"""Line-oriented text sources: lines, and key/value pairs split at the first TAB."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder of files: ``(line)``.

    LF, CR and CRLF all end a line, and blank lines are rows.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def split_first_tab(line: Column | str) -> tuple[Column, Column]:
    """(key, value) of a line cut at its first TAB.

    Later TABs stay in the value. A line without a TAB is all key with an
    empty value; nothing is trimmed or unquoted.
    """
    col = F.col(line) if isinstance(line, str) else line
    parts = F.split(col, "\t", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def split_last_tab(line: Column | str) -> tuple[Column, Column]:
    """(key, value) of a line cut at its last TAB, for lines whose value can't hold one, such as ``item<TAB>count``.

    A line without a TAB is all key with a NULL value.
    """
    col = F.col(line) if isinstance(line, str) else line
    value = F.when(F.contains(col, F.lit("\t")), F.substring_index(col, "\t", -1))
    return F.coalesce(F.left(col, F.length(col) - F.length(value) - 1), col), value


def key_value(df: DataFrame, line: str = "line", key: str = "key", value: str = "value",
              keep: list[str] | None = None) -> DataFrame:
    """Add key and value columns split from a text column at the first TAB."""
    k, v = split_first_tab(line)
    return df.select(*(keep or []), k.alias(key), v.alias(value))


def read_kv(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` rows of a ``key<TAB>value`` text file or folder."""
    return key_value(read_lines(spark, path))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of a text file or folder, lines numbered from 1 in each file.

    Large files are read in several splits. Each split counts its own lines,
    and a line's number is its place in the split after the lines of the
    splits before.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["file_name", "split"]).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line")
