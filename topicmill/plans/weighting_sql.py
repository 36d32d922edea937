"""DuckDB reference SQL for the queries in :mod:`topicmill.plans.weighting`."""

from topicmill.plans.shared_sql import (
    IDF,
    NO_STOP_WORDS,
    RAW_TOKENS,
    TEST_WORDS,
    TRAIN_WORDS,
    single_line_sql,
    words,
)


def term_frequencies(occurrences: str) -> str:
    """Build a subquery with the relative term frequency ``tf`` of each term in each document."""
    return f"""(
        SELECT doc_id, term, count(*) / sum(count(*)) OVER (PARTITION BY doc_id) AS tf
        FROM {occurrences} GROUP BY doc_id, term
    )"""


DOCUMENT_TERM_FREQUENCIES = f"""
SELECT doc_id, coalesce(doc_len, 0) AS doc_len, coalesce(frequencies, []) AS frequencies
FROM train_docs
LEFT JOIN (SELECT doc_id, count(*) AS doc_len FROM {TRAIN_WORDS} GROUP BY doc_id) USING (doc_id)
LEFT JOIN (
    SELECT doc_id, list(struct_pack(term, tf) ORDER BY term) AS frequencies
    FROM {term_frequencies(TRAIN_WORDS)} GROUP BY doc_id
) USING (doc_id)
"""

INVERSE_DOCUMENT_FREQUENCY = f"""
SELECT term, count(DISTINCT doc_id) AS doc_freq, ln((SELECT count(*) FROM train_docs) / count(DISTINCT doc_id)) AS idf
FROM {words("train_docs", stop=NO_STOP_WORDS)} GROUP BY term
"""

TFIDF_WEIGHTS = f"""
SELECT term, doc_id, tf, idf, tf * idf AS tfidf FROM {term_frequencies(TRAIN_WORDS)} JOIN {IDF} USING (term)
"""

DOCUMENT_KEYWORDS = f"""
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(tf * idf, 9) DESC, term)::INTEGER AS word_rank,
    term, tf * idf AS tfidf
FROM {term_frequencies(TEST_WORDS)} JOIN {IDF} USING (term) WHERE idf > 0 QUALIFY word_rank <= 5
"""

TFIDF_SEARCH = f"""
WITH wanted AS (
    SELECT DISTINCT query_id, term FROM {words("(SELECT query_id, query_text AS text FROM search_queries)", "query_id")}
),
scores AS (
    SELECT query_id, doc_id, sum(tfidf) AS score FROM wanted JOIN ({TFIDF_WEIGHTS}) USING (term) GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)::INTEGER AS hit_rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY hit_rank <= 10
"""

RAW_TOKEN_TFIDF = f"""
WITH lines AS (SELECT row_number() OVER (ORDER BY doc_id) - 1 AS line_no, {single_line_sql("text")} AS text FROM train_docs)
SELECT *, tf * idf AS tfidf FROM (
    SELECT term, line_no, count(*) / n_fields AS tf,
        ln((SELECT count(*) FROM lines) / count(*) OVER (PARTITION BY term)) AS idf
    FROM (SELECT line_no, len(string_split(text, ' ')) AS n_fields, unnest({RAW_TOKENS}) AS term FROM lines)
    GROUP BY term, line_no, n_fields
)
"""
