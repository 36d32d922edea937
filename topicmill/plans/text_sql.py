"""DuckDB reference SQL for the queries in :mod:`topicmill.plans.text`."""

from topicmill.plans.shared_sql import (
    INSTANCES,
    NO_STOP_WORDS,
    RAW_TOKENS,
    TEST_WORDS,
    TRAIN_WORDS,
    WHITESPACE,
    clean_text_sql,
    single_line_sql,
    strip_whitespace_sql,
    tokenize_sql,
    words,
)

NUMBERED_LINES = f"""
SELECT row_number() OVER (ORDER BY doc_id) - 1 AS line_no, {strip_whitespace_sql(single_line_sql("text"))} AS text FROM train_docs
"""

NORMALIZED_TEXT = rf"""
SELECT doc_id, {clean_text_sql()} AS cleaned_text, trim({clean_text_sql()}) AS canonical_text,
    {clean_text_sql(join_hyphens=True)} AS hyphenless_text,
    regexp_replace(coalesce(text, ''), '{WHITESPACE}{{2,}}|\+', ' ', 'g') AS spaced_text
FROM train_docs
"""

DOCUMENT_TOKENS = f"""
SELECT doc_id, {tokenize_sql()} AS tokens, coalesce(kept, []) AS training_tokens,
    list_filter(coalesce(kept, []), lambda word: length(word) >= 3) AS scoring_tokens
FROM test_docs
LEFT JOIN (SELECT doc_id, list(term ORDER BY position) AS kept FROM {TEST_WORDS} GROUP BY ALL) USING (doc_id)
"""

DOCUMENT_LENGTHS = f"""
SELECT doc_id, len(string_split(coalesce(text, ''), ' ')) AS n_fields, len({RAW_TOKENS}) AS n_tokens,
    coalesce(n_words, 0) AS n_words, coalesce(n_terms, 0) AS n_terms
FROM train_docs LEFT JOIN (
    SELECT doc_id, count(*) AS n_words, count(DISTINCT term) AS n_terms FROM {TRAIN_WORDS} GROUP BY ALL
) USING (doc_id)
"""

DOCUMENT_TERM_COUNTS = f"""
SELECT doc_id, term, count(*) AS term_count, sum(count(*)) OVER (PARTITION BY doc_id)::BIGINT AS doc_len
FROM {TRAIN_WORDS} GROUP BY doc_id, term
"""

VOCABULARY_INDEX = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM (SELECT DISTINCT term FROM {TRAIN_WORDS})
"""

SPARSE_COUNT_VECTORS = f"""
SELECT doc_id,
    coalesce(list(term_id ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_ids,
    coalesce(list(n ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_counts,
    coalesce(sum(n), 0)::BIGINT AS doc_len,
    coalesce(sum(n) FILTER (term_id IS NULL), 0)::BIGINT AS n_unknown
FROM test_docs
LEFT JOIN (SELECT doc_id, term, count(*) AS n FROM {TEST_WORDS} GROUP BY ALL) USING (doc_id)
LEFT JOIN ({VOCABULARY_INDEX}) USING (term)
GROUP BY doc_id
"""

DENSE_COUNT_VECTORS = f"""
WITH features AS (SELECT term, count(*) AS total FROM {TRAIN_WORDS} GROUP BY term ORDER BY total DESC, term LIMIT 200),
vectors AS (
    SELECT doc_id, list(coalesce(n, 0) ORDER BY total DESC, term) AS counts
    FROM (SELECT doc_id, term, total FROM train_docs, features)
    LEFT JOIN (SELECT doc_id, term, count(*) AS n FROM {TRAIN_WORDS} GROUP BY ALL) USING (doc_id, term)
    GROUP BY doc_id
)
SELECT doc_id, label AS topic, coalesce(counts, []) AS counts FROM {INSTANCES} LEFT JOIN vectors USING (doc_id)
"""

WATCH_TERM_OCCURRENCES = f"""
SELECT doc_id, term, count(*) AS n_occurrences
FROM {words("train_docs", stop=NO_STOP_WORDS)} WHERE term IN (SELECT term FROM watch_terms) GROUP BY ALL
"""
