"""Named reports over a data-set folder holding the corpus tables.

Each function takes a SparkSession and a folder with ``papers.parquet``,
``citations.parquet``, ``titles.parquet``, ``tally_files.parquet`` and
``index_replies.parquet``, and returns a lazy DataFrame. They are the
catalogue of ready-made questions; the operators they call work on any
DataFrame with the right columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.export import base_url
from scriptorium.operators import citations as cit
from scriptorium.operators import export as exp
from scriptorium.operators import (cocitation, disruption, graph, index, joins, lineage, mentions, ranking, relevance, search,
                                   sketches, spelling, tally, text, trends, validation)
from scriptorium.plans import compositions
from scriptorium.session import fresh_folder
from scriptorium.sources import tables
from scriptorium.sources.sinks import read_shards, write_shards
from scriptorium.sources.storage import saved
from scriptorium.sources.tables import Corpus

DEFAULT_NEEDLE = "the"
DEFAULT_N = 10
DEFAULT_HOST = "search.invalid"
DEFAULT_QUERY = "than there 2020"


def _papers(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return Corpus(spark, folder).papers(list(columns) if columns else None)


# Text ---------------------------------------------------------------------------------------------------------------


def body_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every paper body cut into its lines, with the row's file position."""
    docs = _papers(spark, folder, "paper_id", "source_file", "line_no", "body")
    return text.body_lines(docs, keep=["paper_id", "source_file", "line_no"])


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lower-cased word occurrence, with its paper id."""
    return text.tokenize(_papers(spark, folder, "paper_id", "body"), keep=["paper_id"])


def document_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct lower-cased words of each paper row."""
    return text.document_terms(_papers(spark, folder, "paper_id", "body"), keep=["paper_id"])


def trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Every case-kept trigram occurrence within a body line, with its paper id."""
    return text.trigrams(_papers(spark, folder, "paper_id", "body"), keep=["paper_id"])


def trigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct trigram."""
    size = tables.file_bytes(Corpus(spark, folder).table("papers"))
    return text.trigram_counts(tables.in_parts(_papers(spark, folder, "body"), size, tables.TRIGRAM_PART_BYTES))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased word over all paper bodies."""
    return text.word_count(_papers(spark, folder, "body"))


def word_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus size in word occurrences and vocabulary size."""
    return text.word_stats(text.word_count(_papers(spark, folder, "body")))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent lower-cased words."""
    return compositions.top_words(_papers(spark, folder, "body"), DEFAULT_N)


def top_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent case-kept trigrams."""
    return compositions.top_trigrams(_papers(spark, folder, "body"), DEFAULT_N)


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word per paper id, over all rows of that paper."""
    return text.term_frequencies(Corpus(spark, folder).papers_in_parts(["paper_id", "body"]))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number of paper rows whose body holds each word."""
    return text.document_frequency(_papers(spark, folder, "body"))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each word with the comma-joined ids of the paper rows containing it."""
    return index.inverted_index(_papers(spark, folder, "paper_id", "body"))


def next_words(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest token after every two tokens in a row, with its probability."""
    return text.next_words(Corpus(spark, folder).papers_in_parts(["body"]))


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each word of the papers, the commonest word that is one typing slip away, if that is commoner."""
    return spelling.suggestions(saved(text.document_frequency(_papers(spark, folder, "body")), "vocabulary"))


def paper_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most characteristic words of every paper record."""
    docs = Corpus(spark, folder).papers_in_parts(["source_file", "line_no", "paper_id", "body"])
    return relevance.keywords(docs, DEFAULT_N, keep=["paper_id"])


def postings_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The inverted index written as flat postings in ten sorted shards, read back with each row's shard."""
    output = fresh_folder(spark, "postings_shards")
    postings = index.postings(_papers(spark, folder, "paper_id", "body"))
    write_shards(postings, output, 10, key="word", value="paper_id")
    return read_shards(spark, output, "word string, paper_id bigint")


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words of each month whose use rose most over all earlier months."""
    docs = _papers(spark, folder, "source_file", "line_no", "written_at", "body")
    return trends.trending_words(trends.monthly_word_counts(docs), DEFAULT_N)


def approx_unique_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size, in bounded memory."""
    words = text.tokenize(_papers(spark, folder, "body"))
    return sketches.approx_distinct(words, "word", "unique_words_estimate")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words with estimated counts, in bounded memory."""
    words = text.tokenize(_papers(spark, folder, "body"))
    return sketches.approx_top_k(words, "word", DEFAULT_N, out_item="word")


# Search -------------------------------------------------------------------------------------------------------------


def matching_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every body line containing the needle, with its paper id."""
    return search.matching_lines(_papers(spark, folder, "paper_id", "body"), DEFAULT_NEEDLE, keep=["paper_id"])


def text_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct body line containing the needle, with how often it occurs."""
    return search.search_lines(_papers(spark, folder, "body"), DEFAULT_NEEDLE)


def search_line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Number of body lines containing the needle."""
    return search.search_line_total(_papers(spark, folder, "body"), DEFAULT_NEEDLE)


def occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Non-overlapping needle occurrences in each paper row."""
    return search.occurrences(_papers(spark, folder, "paper_id", "body"), DEFAULT_NEEDLE, keep=["paper_id"])


def search_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Total needle occurrences over all paper bodies, as one row."""
    return search.occurrence_total(_papers(spark, folder, "body"), DEFAULT_NEEDLE)


def needle_top_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten paper records with the most needle occurrences."""
    docs = _papers(spark, folder, "paper_id", "source_file", "line_no", "body")
    return search.top_documents(docs, DEFAULT_NEEDLE, DEFAULT_N)


def ranked_search(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, n: int = DEFAULT_N) -> DataFrame:
    """The paper records most relevant to the words of a query."""
    docs = _papers(spark, folder, "source_file", "line_no", "paper_id", "body")
    return relevance.ranked_search(docs, query, n, keep=["paper_id"])


def title_search(spark: SparkSession, folder: str) -> DataFrame:
    """Titles containing the needle, with their papers' citation counts."""
    corpus = Corpus(spark, folder)
    return search.titles_containing(corpus.titles(), cit.known_citation_counts(corpus.citations()), DEFAULT_NEEDLE)


# Count files --------------------------------------------------------------------------------------------------------


def tally_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw count-file line cut at its first TAB."""
    return tally.tally_pairs(Corpus(spark, folder).tally_files())


def parse_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed item<TAB>count lines as typed counts."""
    return tally.parse_counts(Corpus(spark, folder).tally_files())


def tally_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed count-file lines, for quarantine."""
    return tally.malformed_counts(Corpus(spark, folder).tally_files())


def tally_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid counts of each item summed over all count files."""
    return tally.tally_totals(Corpus(spark, folder).tally_files())


def top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items with the largest summed counts."""
    return tally.top_items(Corpus(spark, folder).tally_files(), DEFAULT_N)


# Citations and titles -----------------------------------------------------------------------------------------------


def citation_count(spark: SparkSession, folder: str) -> DataFrame:
    """Citation records per cited id (in-degree), NULL ids as one group."""
    return cit.citation_counts(Corpus(spark, folder).citations())


def citation_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The cited<TAB>count text lines of the citation count."""
    return cit.count_lines(cit.citation_counts(Corpus(spark, folder).citations()))


def reference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Citation records per citing id (out-degree)."""
    return cit.reference_counts(Corpus(spark, folder).citations())


def paper_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Citation count of every loaded paper, zero when uncited."""
    corpus = Corpus(spark, folder)
    return cit.paper_citation_counts(corpus.table("papers").select("paper_id"), corpus.citations())


def dangling_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Cited ids without a paper row, with their citation counts."""
    corpus = Corpus(spark, folder)
    return cit.dangling_citations(corpus.citations(), corpus.table("papers").select("paper_id"))


def top_cited_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-cited paper ids."""
    return cit.top_cited(Corpus(spark, folder).citations(), DEFAULT_N)


def top_cited_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-cited papers labelled title[id], when singly titled."""
    corpus = Corpus(spark, folder)
    return compositions.top_cited_titles(corpus.citations(), corpus.titles(), DEFAULT_N)


def title_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """How many records of other papers name each title."""
    docs = _papers(spark, folder, "source_file", "line_no", "paper_id", "body")
    return mentions.title_mentions(Corpus(spark, folder).titles(), docs)


def join_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Citation counts labelled title[id] for ids with exactly one title."""
    corpus = Corpus(spark, folder)
    return joins.join_titles_to_citations(corpus.titles(), corpus.citations())


def join_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Titles paired with paper rows where each side has exactly one row per id."""
    corpus = Corpus(spark, folder)
    return joins.join_one_to_one(
        corpus.titles(),
        corpus.table("papers").select("paper_id", "source_file", "line_no", "loaded_at"),
        "paper_id",
        ["title"],
        ["source_file", "line_no", "loaded_at"],
    )


def tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    """Titles and citation counts as one id-keyed text stream, tagged 1 and 2."""
    corpus = Corpus(spark, folder)
    return joins.tagged_union(corpus.titles(), cit.known_citation_counts(corpus.citations()))


def sort_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Titles as (title, id) text pairs in byte order of key, then value."""
    titles = Corpus(spark, folder).titles()
    pairs = titles.select(F.coalesce("title", F.lit("")).alias("key"), F.col("paper_id").cast("string").alias("value"))
    return ranking.sort_by_key(pairs)


def citation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every node of the citation graph."""
    return graph.pagerank(Corpus(spark, folder).citations())


def related_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten papers most often cited together with each cited paper."""
    return cocitation.related_papers(Corpus(spark, folder).citations(), DEFAULT_N)


def citation_disruption(spark: SparkSession, folder: str) -> DataFrame:
    """For each cited paper, how many papers cite it with its sources, and how many in their place."""
    return disruption.citation_disruption(Corpus(spark, folder).citations())


def citation_lineage(spark: SparkSession, folder: str, paper: int | None = None) -> DataFrame:
    """Every paper that builds on ``paper`` (the most cited one by default), and over how many citations."""
    edges = Corpus(spark, folder).citations()
    if paper is None:
        most_cited = cit.top_cited(edges, 1).first()
        if most_cited is None:
            return spark.createDataFrame([], "paper_id bigint, hops int")
        paper = most_cited["cited_id"]
    return lineage.citation_lineage(edges, paper)


def approx_distinct_cited(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct cited papers, in bounded memory."""
    return sketches.approx_distinct(Corpus(spark, folder).citations(), "cited_id", "cited_papers_estimate")


def approx_top_cited(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-cited ids with estimated counts, in bounded memory."""
    return sketches.approx_top_k(Corpus(spark, folder).citations(), "cited_id", DEFAULT_N, out_item="cited_id")


# Search-index export ------------------------------------------------------------------------------------------------


def index_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Address and JSON body of the index request for every paper row."""
    return exp.index_requests(_papers(spark, folder, "paper_id", "body"), base_url(DEFAULT_HOST))


def requests_from_files(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Address and JSON body of the request for every id<TAB>text line that has an id."""
    docs = exp.documents_of_lines(Corpus(spark, folder).table("document_files"))
    return exp.index_requests(docs, base_url(host), id_col="doc_id", keep=["file_name", "line_no"])


def export_failures_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Logged index requests and how many of them failed, by the size of the body."""
    return exp.failures_by_size(Corpus(spark, folder).table("request_log"))


def export_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged reply classified as ok or not."""
    return exp.export_outcomes(Corpus(spark, folder).index_replies())


def index_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of ok and failed logged replies."""
    return exp.index_stats(Corpus(spark, folder).index_replies())


def export_retry_list(spark: SparkSession, folder: str) -> DataFrame:
    """Paper ids that still need to be sent: no ok reply was logged for them."""
    corpus = Corpus(spark, folder)
    return exp.export_retry_list(corpus.table("papers").select("paper_id"), corpus.index_replies())


def export_index(spark: SparkSession, folder: str) -> DataFrame:
    """The number of index requests for all paper rows and the total size of their bodies, to plan an export."""
    return index_requests(spark, folder).agg(
        F.count("url").alias("requests"), F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("body_bytes"))


# Input checks ---------------------------------------------------------------------------------------------------------


def self_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Papers that cite themselves, with how many such edge rows there are."""
    return validation.self_citations(Corpus(spark, folder).citations())


def title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Paper ids with more than one title row: the ids title joins drop."""
    return validation.title_variants(Corpus(spark, folder).titles())


def paper_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Paper ids loaded as more than one distinct record (revisions)."""
    papers = Corpus(spark, folder).table("papers").select("paper_id", "source_file", "line_no")
    return validation.paper_revisions(papers)
