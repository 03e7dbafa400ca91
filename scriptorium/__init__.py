"""scriptorium: text and citation analytics as Spark DataFrame operators.

Word and trigram counts, inverted indexes, literal substring search,
citation counts and PageRank, title joins, top-N ranking, count-file
parsing, sorted and sharded text sinks, SequenceFiles, running counts over
streams and an export of documents to a search server. Every operator is a
function from DataFrames to a DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
