"""DuckDB reference queries for the reports in :mod:`topicmill.llm.queries`, where they can be expressed in SQL."""

EXACT_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER by_preference AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER by_preference = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW by_preference AS (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
"""

# The columns of the quality report that don't depend on thresholds.
QUALITY_COUNTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
windows AS (
    SELECT row_no, generate_subscripts(words, 1) AS start,
        unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM split
),
repeated AS (
    SELECT * FROM windows WHERE third IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, first, second, third) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT position) AS n_covered
    FROM (SELECT row_no, unnest([start, start + 1, start + 2]) AS position FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

RANKED_DOCUMENTS = f"""
WITH numbered AS (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents),
occurrences AS (SELECT row_no, doc_id, {_TERMS} AS term FROM numbered),
corpus AS (SELECT count(DISTINCT row_no) AS n_docs, count(*) AS n_terms FROM occurrences),
postings AS (
    SELECT row_no, doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY row_no) AS n
    FROM (SELECT row_no, doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL)
),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS} AS term FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY item_id, row_no, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

# Exact nearest neighbours: the ground truth against which nearest_embeddings has at least 90% recall.
EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
pairs AS (
    SELECT asker.vec_id AS query_id, other.vec_id, list_distance(asker.vector, other.vector) AS score
    FROM usable AS asker JOIN usable AS other ON asker.vec_id != other.vec_id WHERE asker.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10
"""
