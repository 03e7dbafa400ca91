"""Tables that may not have been written yet, and tables written to cut the lineage."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scriptorium.session import fresh_folder


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` in format ``fmt`` with ``schema``, or no rows if nothing is there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], schema)
        raise


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return read_or_empty(spark, path, schema, "parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: later steps, and retries after a lost executor, read
    the files instead of computing the rows again.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
