"""Text and SequenceFile sinks.

All writers fail when the output folder already exists: a finished result is
never overwritten by accident. Each writer is one Spark job; rows go from the
executors straight to the file system.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def kv_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value`` with NULL fields written as empty text.

    Each side is coalesced first: ``concat_ws`` alone would drop a NULL
    together with its TAB.
    """
    return F.concat(_as_text(key), F.lit("\t"), _as_text(value)).alias("line")


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text column as lines, without header, quoting or escaping."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_kv(df: DataFrame, path: str, key: str = "key", value: str = "value",
             mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines; fails if ``path`` exists."""
    write_lines(df.select(kv_line(key, value)), path, mode=mode)


def write_sharded(df: DataFrame, path: str, num_shards: int, key: str = "key", value: str = "value",
                  mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines in ``num_shards`` hash shards.

    Every key lands in exactly one shard, and each shard file is sorted by the
    key's UTF-8 bytes. Spark may leave out the file of an empty shard.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    sharded = df.repartition(num_shards, key).sortWithinPartitions(key, value)
    write_kv(sharded, path, key, value, mode)


def shard_of(key: Column | str, num_shards: int) -> Column:
    """The shard that :func:`write_shards` puts a key in."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")


def write_shards(df: DataFrame, path: str, num_shards: int, key: str, value: str) -> None:
    """Write ``(key, value)`` rows as Parquet in ``num_shards`` hash shards, each a folder ``shard=<i>``.

    All rows of a key lie in one shard. A shard is sorted by key in byte
    order, then by value: within each of its files and from file to file in
    name order. The rows are range-partitioned by shard, key and value, so
    more tasks than shards can write, and a very frequent key is spread over
    several of them.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    order = ["shard", key, value]
    sharded = df.select(shard_of(key, num_shards).alias("shard"), key, value)
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """``(shard, key, value)`` of :func:`write_shards`; ``schema`` names the types of key and value."""
    rows = spark.read.schema(f"{schema}, shard int").parquet(path)
    return rows.select("shard", *[name for name in rows.columns if name != "shard"])


def total_order(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Rows in ascending byte order of key, then value.

    The sort range-partitions the rows, so consecutive output files hold
    consecutive key ranges and their concatenation is totally ordered.
    """
    return df.orderBy(F.col(key).asc(), F.col(value).asc())


TEXT_WRITABLE = "org.apache.hadoop.io.Text"


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write ``(key, value)`` text pairs as a block-compressed SequenceFile.

    Row order and partitioning are kept, so a sorted input (see
    :func:`total_order`) gives part files in total key order. Hadoop's
    output format refuses an existing folder. This is the one sink that goes
    through the RDD API, since DataFrames have no SequenceFile writer.
    """
    pairs = df.select(_as_text(key).alias("k"), _as_text(value).alias("v")).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsHadoopFile(
        path,
        "org.apache.hadoop.mapred.SequenceFileOutputFormat",
        keyClass=TEXT_WRITABLE,
        valueClass=TEXT_WRITABLE,
        compressionCodecClass="org.apache.hadoop.io.compress.DefaultCodec",
    )


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read a Text/Text SequenceFile back as ``(key, value)`` rows.

    The rows keep the file order: part files in name order, records in
    file order.
    """
    rdd = spark.sparkContext.sequenceFile(path, TEXT_WRITABLE, TEXT_WRITABLE)
    return spark.createDataFrame(rdd, f"{key} string, {value} string")
