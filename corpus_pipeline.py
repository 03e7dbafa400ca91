"""From raw documents to training sequences: quality filter, deduplication, packing.

``run`` applies the stages to the documents table of a data-set folder. Each
stage reads all that the one before it kept, from Parquet files in the shared
checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptorium.llm import exact_dedup, packing, reports, simhash
from scriptorium.llm.runtime import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = reports.quality_model(docs, folder).score(docs, out="_quality")
    return scored.where(scored["_quality"] >= reports.QUALITY_CUTOFF).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of close SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in sequences of a fixed number of tokens."""
    pieces = packing.document_pieces(docs, reports.tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
