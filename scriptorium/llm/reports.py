"""The operators of this package over the tables of a data-set folder, with production parameters.

Each function takes ``(spark, folder)``, reads whole tables and returns one
row per document, page or neighbour, so results can be compared by id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import (byte_bpe, exact_dedup, exact_search, fill_in_middle, html_text, neighbours, packing, quality,
                             ranked_search, simhash, url_filter, warc)
from scriptorium.session import fresh_folder

# Least score of a document that is good enough to keep.
QUALITY_CUTOFF = 0.3

URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def read(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents", "doc_id bigint, text string")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings", "vec_id bigint, embedding array<float>")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, folder, "pages", "page_id bigint, url string, html string")
    return html_text.extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                                F.length("main_text").cast("bigint").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id it is linked to."""
    groups = simhash.near_duplicate_groups(_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    pieces = packing.document_pieces(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.encode_texts(_documents(spark, folder), ranks, round_trip=True)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for measuring the classifier, never for learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    """The classifier learned from the labels of ``folder`` that are not held out."""
    labels = read(docs.sparkSession, folder, "labels", "doc_id bigint, quality int")
    return quality.fit(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    docs = _documents(spark, folder)
    scored = quality_model(docs, folder).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back."""
    pages = read(spark, folder, "pages", "page_id bigint, url string, html string")
    archives = fresh_folder(spark, "warc")
    warc.write_archives(pages, archives)
    return warc.read_archives(spark, archives).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), "intact",
    )


def judged_urls(spark: SparkSession, folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """The verdict on every page's address, by a rule or by the models.

    The models learn from ``labelled`` (``url`` and the boolean ``accepted``).
    By default these are the addresses that a rule decides. In any case the
    models only see what the rules don't look at.
    """
    pages = read(spark, folder, "pages", "page_id bigint, url string")
    if labelled is None:
        labelled = url_filter.apply_rules(pages, URL_RULES).where("rule IS NOT NULL").select(
            "url", (F.col("rule_verdict") == "allow").alias("accepted"))
    beyond = url_filter.beyond_rules("url", URL_RULES)
    known = labelled.select("accepted", beyond.alias("beyond"), url_filter.host_and_path("url")[0].alias("host"))
    model = url_filter.fit(known, "beyond", together="host")
    judged = url_filter.judge_urls(pages.withColumn("beyond", beyond), URL_RULES, model, scored="beyond")
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text, and the text's digest."""
    docs = _documents(spark, folder).withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_dedup.duplicate_groups(docs, carry=("text_sha256",))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the output and of the text put back."""
    arranged = fill_in_middle.restore(fill_in_middle.rearrange(_documents(spark, folder)))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def documents_by_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most relevant to every benchmark item, to find items that leaked into the corpus."""
    index, documents = ranked_search.build_index(_documents(spark, folder))
    return ranked_search.search(index, documents, read(spark, folder, "benchmark", "item_id bigint, text string"), k=10)


def exact_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every vector whose id is divisible by 50, on a grid of 1/256."""
    vectors = exact_search.scaled_to_integers(read(spark, folder, "embeddings", "vec_id bigint, embedding array<float>"), 256)
    return exact_search.top_k(vectors.where("id % 50 = 0"), vectors, k=5)
