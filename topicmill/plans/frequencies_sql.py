"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`topicmill.plans.frequencies`."""

from topicmill.plans.shared_sql import (
    NO_STOP_WORDS,
    single_line_sql,
    strip_whitespace_sql,
    words,
)

_ALL_WORDS = words("train_docs", stop=NO_STOP_WORDS, join_hyphens=True)

WORD_FREQUENCY_REPORT = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, term) AS word_rank, term, count(*) AS term_count
FROM {words("train_docs", join_hyphens=True)} GROUP BY term
"""

ZIPF_LAW_FIT = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS n_words, count(*) AS n_terms, count(*) FILTER (n = 1) AS n_once,
    if(count(DISTINCT n) > 1, regr_slope(ln(n), ln(place)), NULL) AS slope,
    if(count(DISTINCT n) > 1, regr_intercept(ln(n), ln(place)), NULL) AS intercept,
    if(count(DISTINCT n) > 1, regr_r2(ln(n), ln(place)), NULL) AS r_squared
FROM (SELECT count(*) AS n, row_number() OVER (ORDER BY count(*) DESC) AS place FROM {_ALL_WORDS} GROUP BY term)
"""

VOCABULARY_GROWTH = f"""
SELECT doc_percent, count(term) AS n_words, count(DISTINCT term) AS n_terms
FROM (SELECT unnest(range(1, 101))::INTEGER AS doc_percent) JOIN train_docs ON (doc_id % 100 + 100) % 100 < doc_percent
LEFT JOIN {words("train_docs")} USING (doc_id)
GROUP BY 1
"""

ZIPF_STOP_WORDS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, term) AS word_rank, term, count(*) AS term_count,
    count(*) / (SELECT count(*) FROM {_ALL_WORDS}) AS word_share, count(DISTINCT doc_id) AS doc_freq
FROM {words("train_docs", join_hyphens=True)} GROUP BY term QUALIFY word_rank <= 100
"""

MERGED_STOP_LIST = f"""
WITH standard AS (SELECT {single_line_sql("term")} AS term FROM stop_words),
custom AS (SELECT {single_line_sql("term")} AS term FROM custom_stop_words)
SELECT term, term IN (SELECT term FROM standard) AS in_standard, term IN (SELECT term FROM custom) AS in_custom
FROM (SELECT term FROM standard UNION SELECT term FROM custom) WHERE {strip_whitespace_sql("term")} != ''
"""

STOP_LIST_AUDIT = f"""
SELECT term, n_lines, regexp_full_match(term, '[a-z]+') AS can_match,
    count(doc_id) AS n_removed, count(DISTINCT doc_id) AS n_docs
FROM (SELECT term, count(*) AS n_lines FROM stop_words GROUP BY term)
LEFT JOIN {words("train_docs", stop=NO_STOP_WORDS)} USING (term)
GROUP BY term, n_lines
"""

WORD_COLLOCATIONS = f"""
WITH occurrences AS (
    SELECT doc_id, term AS first_term, lead(term) OVER (PARTITION BY doc_id ORDER BY position) AS second_term
    FROM {words("train_docs", stop=NO_STOP_WORDS)} QUALIFY second_term IS NOT NULL
),
pairs AS (
    SELECT first_term, second_term, count(*) AS n, count(DISTINCT doc_id) AS n_docs, sum(count(*)) OVER () AS total,
        sum(count(*)) OVER (PARTITION BY first_term) * sum(count(*)) OVER (PARTITION BY second_term) AS by_chance
    FROM occurrences GROUP BY first_term, second_term
)
SELECT first_term, second_term, n AS pair_count, n_docs, ln(n * total / by_chance) / ln(total / n) AS npmi FROM pairs
WHERE n >= 5 AND n * total > by_chance
    AND first_term NOT IN (SELECT term FROM stop_words) AND second_term NOT IN (SELECT term FROM stop_words)
"""
