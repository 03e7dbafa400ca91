"""Independent statements of what the named reports return, as DuckDB SQL.

Each constant is one DuckDB query over views named ``papers``,
``citations``, ``titles``, ``tally_files`` and ``index_replies``. The test
suite runs them and compares the answers with the Spark reports; they are
written from the definitions, not from the Spark code, so they catch a
wrong plan rather than repeat it.

DuckDB lower-cases dotted capital I to a plain ``i`` and never produces a
final sigma, while the reports use full Unicode lower-casing. The word
definition below patches exactly those two cases before ``lower``.
Timestamps are returned as UTC wall-clock times, as Spark returns them in
a UTC session.
"""

from __future__ import annotations

# Token pattern: runs of characters other than CR, LF, TAB, space, comma,
# pipe, parentheses, angle brackets, apostrophe, full stop and colon.
TOKEN_RE = r"[^\r\n\t,|()<> ''.:]+"
LINE_BREAK_RE = r"\r\n|\r|\n"

# Full Unicode lower-casing of one token t (see the module docstring).
_LOWER = (
    "lower(regexp_replace(replace(t, 'İ', 'i' || chr(775)), "
    r"'([\p{Lu}\p{Ll}\p{Lt}]\p{Mn}*)Σ(\p{Mn}*(?:[^\p{Lu}\p{Ll}\p{Lt}\p{Mn}]|$))', '\1ς\2', 'g'))"
)

_RECORDS = """records AS (
  SELECT row_number() OVER () AS rid, paper_id, source_file, line_no, loaded_at, coalesce(body, '') AS body
  FROM papers)"""

_WORDS = f"""WITH {_RECORDS},
toks AS (SELECT rid, paper_id, unnest(regexp_extract_all(body, '{TOKEN_RE}')) AS t FROM records),
words AS (SELECT rid, paper_id, {_LOWER} AS word FROM toks)
"""

_LINES = f"""WITH {_RECORDS},
split AS (SELECT rid, paper_id, source_file, line_no, regexp_split_to_array(body, '{LINE_BREAK_RE}') AS parts
          FROM records),
lines AS (SELECT rid, paper_id, source_file, line_no, generate_subscripts(parts, 1) AS piece_no,
                 unnest(parts) AS line FROM split)
"""

_TRIGRAMS = _LINES + f""",
line_toks AS (SELECT paper_id, regexp_extract_all(line, '{TOKEN_RE}') AS t FROM lines),
tri AS (SELECT paper_id, a || ' ' || b || ' ' || c AS trigram
        FROM (SELECT paper_id, unnest(t) AS a, unnest(t[2:]) AS b, unnest(t[3:]) AS c FROM line_toks)
        WHERE c IS NOT NULL)
"""

_NEEDLE = "the"

_HITS = _LINES + f""",
hits AS (SELECT paper_id, line FROM lines WHERE contains(line, '{_NEEDLE}'))
"""

_OCCURRENCES = f"""WITH {_RECORDS},
occ AS (SELECT paper_id, source_file, line_no, (len(string_split(body, '{_NEEDLE}')) - 1)::BIGINT AS cnt
        FROM records)
"""

_TALLY = """WITH split AS (
  SELECT file_name, line_no, line, strpos(line, chr(9)) AS tab FROM tally_files),
kv AS (
  SELECT file_name, line_no, line, tab > 0 AS has_tab,
         CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) ELSE line END AS key,
         CASE WHEN tab > 0 THEN substr(line, tab + 1) ELSE '' END AS value
  FROM split),
parsed AS (
  SELECT file_name, line_no, line, key AS item,
         CASE WHEN has_tab AND regexp_full_match(trim(value, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(13)) AS BIGINT) END AS cnt
  FROM kv)
"""

_CITES = """WITH cites AS (SELECT cited_id, count(*)::BIGINT AS cnt FROM citations GROUP BY cited_id),
known AS (SELECT cited_id, cnt FROM cites WHERE cited_id IS NOT NULL),
single_titles AS (SELECT paper_id, any_value(title) AS title FROM titles GROUP BY paper_id HAVING count(*) = 1)
"""

_OK = ("(http_status BETWEEN 200 AND 299 AND coalesce(shards_successful >= 1 AND shards_failed = 0, false))")

BODY_LINES_SQL = _LINES + "SELECT paper_id, source_file, line_no, piece_no::INTEGER AS piece_no, line FROM lines"

TOKENS_SQL = _WORDS + "SELECT paper_id, word FROM words"

WORD_COUNT_SQL = _WORDS + "SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word"

WORD_STATS_SQL = _WORDS + (
    "SELECT count(*)::BIGINT AS total_words, count(DISTINCT word)::BIGINT AS unique_words FROM words"
)

TOP_WORDS_SQL = _WORDS + (
    "SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word ORDER BY cnt DESC, word LIMIT 10"
)

TERM_FREQUENCIES_SQL = _WORDS + (
    "SELECT paper_id, word, count(*)::BIGINT AS cnt FROM words GROUP BY paper_id, word"
)

DOCUMENT_TERMS_SQL = _WORDS + "SELECT paper_id, word FROM (SELECT DISTINCT rid, paper_id, word FROM words)"

DOCUMENT_FREQUENCY_SQL = _WORDS + (
    "SELECT word, count(DISTINCT rid)::BIGINT AS records FROM words GROUP BY word"
)

INVERTED_INDEX_SQL = _WORDS + """SELECT word, string_agg(paper_id::VARCHAR, ',' ORDER BY paper_id) AS paper_ids
FROM (SELECT DISTINCT rid, paper_id, word FROM words) GROUP BY word"""

TRIGRAMS_SQL = _TRIGRAMS + "SELECT paper_id, trigram FROM tri"

TRIGRAM_COUNTS_SQL = _TRIGRAMS + "SELECT trigram, count(*)::BIGINT AS cnt FROM tri GROUP BY trigram"

TOP_TRIGRAMS_SQL = _TRIGRAMS + (
    "SELECT trigram, count(*)::BIGINT AS cnt FROM tri GROUP BY trigram ORDER BY cnt DESC, trigram LIMIT 10"
)

MATCHING_LINES_SQL = _HITS + "SELECT paper_id, line FROM hits"

TEXT_SEARCH_SQL = _HITS + "SELECT line, count(*)::BIGINT AS cnt FROM hits GROUP BY line"

SEARCH_LINE_TOTAL_SQL = _HITS + "SELECT count(*)::BIGINT AS matching_lines FROM hits"

OCCURRENCES_SQL = _OCCURRENCES + "SELECT paper_id, cnt FROM occ"

SEARCH_DOCS_SQL = _OCCURRENCES + (
    f"SELECT '{_NEEDLE}' AS needle, sum(cnt)::BIGINT AS cnt FROM occ HAVING count(*) > 0"
)

NEEDLE_TOP_DOCUMENTS_SQL = _OCCURRENCES + """SELECT source_file, line_no, min(paper_id) AS paper_id, max(cnt) AS cnt
FROM occ WHERE cnt > 0 GROUP BY source_file, line_no ORDER BY cnt DESC, source_file, line_no LIMIT 10"""

TALLY_PAIRS_SQL = _TALLY + "SELECT file_name, line_no, key, value FROM kv"

PARSE_COUNTS_SQL = _TALLY + "SELECT file_name, line_no, item, cnt FROM parsed WHERE cnt IS NOT NULL"

TALLY_VALIDATION_SQL = _TALLY + "SELECT file_name, line_no, line FROM parsed WHERE cnt IS NULL"

TALLY_TOTALS_SQL = _TALLY + (
    "SELECT item, sum(cnt)::BIGINT AS cnt FROM parsed WHERE cnt IS NOT NULL GROUP BY item"
)

TOP_N_SQL = _TALLY + """SELECT item, sum(cnt)::BIGINT AS cnt FROM parsed WHERE cnt IS NOT NULL GROUP BY item
ORDER BY cnt DESC, item LIMIT 10"""

CITATION_COUNT_SQL = _CITES + "SELECT cited_id, cnt FROM cites"

CITATION_COUNT_LINES_SQL = _CITES + "SELECT coalesce(cited_id::VARCHAR, '') || chr(9) || cnt::VARCHAR AS line FROM cites"

REFERENCE_COUNTS_SQL = "SELECT citing_id, count(*)::BIGINT AS cnt FROM citations GROUP BY citing_id"

PAPER_CITATION_COUNTS_SQL = _CITES + """SELECT p.paper_id, coalesce(k.cnt, 0)::BIGINT AS cnt
FROM (SELECT DISTINCT paper_id FROM papers) p LEFT JOIN known k ON k.cited_id = p.paper_id"""

DANGLING_CITATIONS_SQL = _CITES + """SELECT cited_id, cnt FROM known k
WHERE NOT EXISTS (SELECT 1 FROM papers p WHERE p.paper_id = k.cited_id)"""

TOP_CITED_PAPERS_SQL = _CITES + "SELECT cited_id, cnt FROM known ORDER BY cnt DESC, cited_id LIMIT 10"

TOP_CITED_TITLES_SQL = _CITES + """SELECT coalesce(s.title, '') || '[' || t.cited_id::VARCHAR || ']' AS label, t.cnt
FROM (SELECT cited_id, cnt FROM known ORDER BY cnt DESC, cited_id LIMIT 10) t
JOIN single_titles s ON s.paper_id = t.cited_id
ORDER BY t.cnt DESC, t.cited_id"""

JOIN_TITLES_SQL = _CITES + """SELECT coalesce(s.title, '') || '[' || k.cited_id::VARCHAR || ']' AS label, k.cnt
FROM known k JOIN single_titles s ON s.paper_id = k.cited_id"""

JOIN_ONE_TO_ONE_SQL = """WITH t AS (SELECT paper_id, any_value(title) AS title FROM titles GROUP BY paper_id HAVING count(*) = 1),
p AS (SELECT paper_id, any_value(source_file) AS source_file, any_value(line_no) AS line_no,
             any_value(loaded_at) AS loaded_at FROM papers GROUP BY paper_id HAVING count(*) = 1)
SELECT t.paper_id, t.title, p.source_file, p.line_no, timezone('UTC', p.loaded_at) AS loaded_at
FROM t JOIN p USING (paper_id)"""

TAGGED_UNION_SQL = _CITES + """SELECT paper_id::VARCHAR AS key, coalesce(title, '') AS value, 1 AS tag FROM titles
UNION ALL SELECT cited_id::VARCHAR, cnt::VARCHAR, 2 FROM known"""

SORT_PAIRS_SQL = """SELECT coalesce(title, '') AS key, paper_id::VARCHAR AS value FROM titles
ORDER BY key, value"""

INDEX_REQUESTS_SQL = """SELECT paper_id, 'http://search.invalid:9200/wikipedia/doc/' || paper_id::VARCHAR AS url,
       to_json({'body': coalesce(body, '')})::VARCHAR AS body FROM papers"""

EXPORT_OUTCOMES_SQL = (f"SELECT paper_id, http_status, timezone('UTC', replied_at) AS replied_at, {_OK} AS ok "
                       "FROM index_replies")

INDEX_STATS_SQL = f"""SELECT count(*) FILTER (WHERE {_OK})::BIGINT AS success_docs,
       count(*) FILTER (WHERE NOT {_OK})::BIGINT AS error_docs FROM index_replies"""

EXPORT_RETRY_LIST_SQL = f"""SELECT DISTINCT paper_id FROM papers p
WHERE NOT EXISTS (SELECT 1 FROM index_replies r WHERE r.paper_id = p.paper_id AND {_OK})"""

SELF_CITATIONS_SQL = """SELECT citing_id AS paper_id, count(*)::BIGINT AS cnt FROM citations
WHERE citing_id = cited_id GROUP BY citing_id"""

TITLE_VARIANTS_SQL = """SELECT paper_id, count(*)::BIGINT AS title_rows, count(DISTINCT title)::BIGINT AS distinct_titles
FROM titles GROUP BY paper_id HAVING count(*) > 1"""

PAPER_REVISIONS_SQL = """SELECT paper_id, count(DISTINCT (source_file, line_no))::BIGINT AS records, count(*)::BIGINT AS rows
FROM papers GROUP BY paper_id HAVING count(DISTINCT (source_file, line_no)) > 1"""

TITLE_SEARCH_SQL = _CITES + f"""SELECT t.paper_id, t.title, coalesce(k.cnt, 0)::BIGINT AS cnt
FROM titles t LEFT JOIN known k ON k.cited_id = t.paper_id WHERE contains(t.title, '{_NEEDLE}')"""

RELATED_PAPERS_SQL = """WITH refs AS (SELECT DISTINCT citing_id, cited_id FROM citations WHERE cited_id IS NOT NULL),
shared AS (SELECT a.cited_id, b.cited_id AS related_id, count(*)::BIGINT AS shared
           FROM refs a JOIN refs b ON a.citing_id = b.citing_id AND a.cited_id <> b.cited_id GROUP BY ALL)
SELECT cited_id, related_id, shared FROM shared
QUALIFY row_number() OVER (PARTITION BY cited_id ORDER BY shared DESC, related_id) <= 10"""

CITATION_DISRUPTION_SQL = """WITH links AS (SELECT DISTINCT citing_id, cited_id FROM citations WHERE citing_id <> cited_id),
followers AS (SELECT l.cited_id AS paper_id, EXISTS (
  SELECT 1 FROM links source JOIN links other ON source.cited_id = other.cited_id
  WHERE source.citing_id = l.cited_id AND other.citing_id = l.citing_id) AS shares
  FROM links l WHERE l.cited_id IN (SELECT citing_id FROM links))
SELECT paper_id, count(*) FILTER (WHERE shares)::BIGINT AS consolidating, count(*) FILTER (WHERE NOT shares)::BIGINT AS disrupting,
       (count(*) FILTER (WHERE NOT shares) - count(*) FILTER (WHERE shares)) / count(*) AS disruption
FROM followers GROUP BY paper_id"""

NEXT_WORDS_SQL = _LINES + f""",
line_toks AS (SELECT regexp_extract_all(line, '{TOKEN_RE}') AS t FROM lines),
runs AS (SELECT unnest(t) AS token1, unnest(t[2:]) AS token2, unnest(t[3:]) AS next_token FROM line_toks),
counts AS (SELECT token1, token2, next_token, count(*)::BIGINT AS cnt FROM runs WHERE next_token IS NOT NULL GROUP BY ALL)
SELECT token1, token2, next_token, cnt, cnt / sum(cnt) OVER (PARTITION BY token1, token2) AS probability FROM counts
QUALIFY row_number() OVER (PARTITION BY token1, token2 ORDER BY cnt DESC, next_token) = 1"""

# Documents without their copies, and the words of each.
_DOCUMENT_WORDS = f"""WITH docs AS (SELECT source_file, line_no, any_value(paper_id) AS paper_id,
                     coalesce(any_value(body), '') AS body FROM papers GROUP BY source_file, line_no),
toks AS (SELECT source_file, line_no, paper_id, unnest(regexp_extract_all(body, '{TOKEN_RE}')) AS t FROM docs),
counts AS (SELECT source_file, line_no, paper_id, {_LOWER} AS word, count(*)::BIGINT AS cnt FROM toks GROUP BY ALL),
holders AS (SELECT word, count(*) AS n FROM counts GROUP BY word)
"""

PAPER_KEYWORDS_SQL = _DOCUMENT_WORDS + """SELECT source_file, line_no, paper_id, word, cnt,
       round(cnt * ln((SELECT count(*) FROM docs) / n), 6) AS score
FROM counts JOIN holders USING (word)
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY score DESC, word) <= 10"""

RANKED_SEARCH_SQL = _DOCUMENT_WORDS + """, corpus AS (
  SELECT count(*) AS d, (SELECT sum(cnt) FROM counts) / count(*) AS a FROM docs),
lengths AS (SELECT source_file, line_no, sum(cnt) AS l FROM counts GROUP BY ALL)
SELECT source_file, line_no, any_value(paper_id) AS paper_id,
       round(sum(ln(1 + (d - n + 0.5::DOUBLE) / (n + 0.5::DOUBLE)) * 2.2::DOUBLE * cnt
                 / (cnt + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * l / a))), 6) AS score
FROM counts JOIN holders USING (word) JOIN lengths USING (source_file, line_no), corpus
WHERE word IN ('than', 'there', '2020')
GROUP BY source_file, line_no ORDER BY score DESC, source_file, line_no LIMIT 10"""

TRENDING_WORDS_SQL = f"""WITH docs AS (
  SELECT date_trunc('month', timezone('UTC', any_value(written_at)))::DATE AS month, coalesce(any_value(body), '') AS body
  FROM papers WHERE written_at IS NOT NULL GROUP BY source_file, line_no),
toks AS (SELECT month, unnest(regexp_extract_all(body, '{TOKEN_RE}')) AS t FROM docs),
counts AS (SELECT month, {_LOWER} AS word, count(*)::BIGINT AS a FROM toks GROUP BY ALL),
both_times AS (
  SELECT month, word, a, coalesce((SELECT sum(o.a) FROM counts o WHERE o.word = c.word AND o.month < c.month), 0)::DOUBLE AS b,
         (SELECT sum(o.a) FROM counts o WHERE o.month = c.month)::DOUBLE AS all_a,
         (SELECT sum(o.a) FROM counts o WHERE o.month < c.month)::DOUBLE AS all_b FROM counts c),
scored AS (SELECT month, word, a AS cnt, round(2 * (a * ln(a / (all_a * ((a + b) / (all_a + all_b))))
    + CASE WHEN b > 0 THEN b * ln(b / (all_b * ((a + b) / (all_a + all_b)))) ELSE 0 END), 6) AS score
  FROM both_times WHERE all_b > 0 AND a / all_a > b / all_b)
SELECT month, word, cnt, score FROM scored QUALIFY row_number() OVER (PARTITION BY month ORDER BY score DESC, word) <= 10"""

_PHRASE = f"' ' || array_to_string(list_transform(regexp_extract_all(%s, '{TOKEN_RE}'), lambda t: {_LOWER}), ' ') || ' '"

TITLE_MENTIONS_SQL = f"""WITH docs AS (
  SELECT any_value(paper_id) AS owner, {_PHRASE % "coalesce(any_value(body), '')"} AS words FROM papers GROUP BY source_file, line_no),
named AS (SELECT DISTINCT paper_id, title, {_PHRASE % "title"} AS phrase FROM titles WHERE regexp_matches(title, '{TOKEN_RE}'))
SELECT paper_id, title, (SELECT count(*) FROM docs WHERE owner <> paper_id AND contains(words, phrase))::BIGINT AS records FROM named"""

# A raw line cut at its first TAB.
_KEY = "CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END"
_VALUE = "CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END"

CITATION_HISTORY_SQL = f"""WITH days AS (
  SELECT {_VALUE} AS cited, timezone('UTC', loaded_at)::DATE AS load_date, count(*)::BIGINT AS cnt FROM citation_files GROUP BY ALL)
SELECT cited, load_date, cnt, (sum(cnt) OVER (PARTITION BY cited ORDER BY load_date))::BIGINT AS total FROM days"""

REQUESTS_FROM_FILES_SQL = f"""SELECT file_name, line_no, doc_id,
       'http://search.invalid:9200/wikipedia/doc/' || url_encode(doc_id) AS url, to_json({{'body': body}})::VARCHAR AS body
FROM (SELECT file_name, line_no, {_KEY} AS doc_id, {_VALUE} AS body FROM document_files) WHERE doc_id <> ''"""

EXPORT_FAILURES_BY_SIZE_SQL = f"""WITH once AS (
  SELECT request_id, any_value(body_bytes) AS size, bool_or({_OK}) AS ok FROM request_log GROUP BY request_id),
sized AS (SELECT ok, CASE WHEN size < 1 THEN 0
                          ELSE (SELECT max(1::BIGINT << i) FROM range(62) r(i) WHERE (1::BIGINT << i) <= size) END AS size_from
          FROM once)
SELECT size_from, count(*)::BIGINT AS requests, count(*) FILTER (WHERE NOT ok)::BIGINT AS failed FROM sized GROUP BY size_from"""

INDEX_FRESHNESS_SQL = f"""SELECT source_file, line_no, any_value(paper_id) AS paper_id,
       any_value(timezone('UTC', loaded_at)) AS loaded_at, min(timezone('UTC', sent_at)) AS searchable_at
FROM papers p LEFT JOIN (SELECT paper_id AS sent_id, sent_at FROM request_log WHERE {_OK}) r
  ON r.sent_id = p.paper_id AND r.sent_at >= p.loaded_at GROUP BY source_file, line_no"""

# Report name -> statement of its answer. Streams and incremental jobs end at
# the same answer as the batch report they keep current.
BY_REPORT = {
    "body_lines": BODY_LINES_SQL,
    "tokens": TOKENS_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_stats": WORD_STATS_SQL,
    "top_words": TOP_WORDS_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "document_terms": DOCUMENT_TERMS_SQL,
    "document_frequency": DOCUMENT_FREQUENCY_SQL,
    "inverted_index": INVERTED_INDEX_SQL,
    "trigrams": TRIGRAMS_SQL,
    "trigram_counts": TRIGRAM_COUNTS_SQL,
    "top_trigrams": TOP_TRIGRAMS_SQL,
    "matching_lines": MATCHING_LINES_SQL,
    "text_search": TEXT_SEARCH_SQL,
    "search_line_total": SEARCH_LINE_TOTAL_SQL,
    "occurrences": OCCURRENCES_SQL,
    "search_docs": SEARCH_DOCS_SQL,
    "needle_top_documents": NEEDLE_TOP_DOCUMENTS_SQL,
    "tally_pairs": TALLY_PAIRS_SQL,
    "parse_counts": PARSE_COUNTS_SQL,
    "tally_validation": TALLY_VALIDATION_SQL,
    "tally_totals": TALLY_TOTALS_SQL,
    "top_n": TOP_N_SQL,
    "citation_count": CITATION_COUNT_SQL,
    "citation_count_lines": CITATION_COUNT_LINES_SQL,
    "reference_counts": REFERENCE_COUNTS_SQL,
    "paper_citation_counts": PAPER_CITATION_COUNTS_SQL,
    "dangling_citations": DANGLING_CITATIONS_SQL,
    "top_cited_papers": TOP_CITED_PAPERS_SQL,
    "top_cited_titles": TOP_CITED_TITLES_SQL,
    "join_titles": JOIN_TITLES_SQL,
    "join_one_to_one": JOIN_ONE_TO_ONE_SQL,
    "tagged_union": TAGGED_UNION_SQL,
    "sort_pairs": SORT_PAIRS_SQL,
    "index_requests": INDEX_REQUESTS_SQL,
    "export_outcomes": EXPORT_OUTCOMES_SQL,
    "index_stats": INDEX_STATS_SQL,
    "export_retry_list": EXPORT_RETRY_LIST_SQL,
    "self_citations": SELF_CITATIONS_SQL,
    "title_variants": TITLE_VARIANTS_SQL,
    "paper_revisions": PAPER_REVISIONS_SQL,
    "title_search": TITLE_SEARCH_SQL,
    "related_papers": RELATED_PAPERS_SQL,
    "citation_disruption": CITATION_DISRUPTION_SQL,
    "next_words": NEXT_WORDS_SQL,
    "paper_keywords": PAPER_KEYWORDS_SQL,
    "ranked_search": RANKED_SEARCH_SQL,
    "trending_words": TRENDING_WORDS_SQL,
    "title_mentions": TITLE_MENTIONS_SQL,
    "citation_history": CITATION_HISTORY_SQL,
    "requests_from_files": REQUESTS_FROM_FILES_SQL,
    "export_failures_by_size": EXPORT_FAILURES_BY_SIZE_SQL,
    "word_count_stream": WORD_COUNT_SQL,
    "word_count_incremental": WORD_COUNT_SQL,
    "trigram_count_stream": TRIGRAM_COUNTS_SQL,
    "citation_count_stream": CITATION_COUNT_SQL,
    "text_search_stream": MATCHING_LINES_SQL,
    "index_stats_stream": INDEX_STATS_SQL,
    "inverted_index_incremental": INVERTED_INDEX_SQL,
    "index_freshness_stream": INDEX_FRESHNESS_SQL,
}
