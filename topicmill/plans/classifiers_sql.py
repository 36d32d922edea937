"""DuckDB reference SQL for the exact queries in :mod:`topicmill.plans.classifiers`."""

from topicmill.plans.shared_sql import (
    IDF,
    INSTANCES,
    NO_STOP_WORDS,
    SCORED_TEST_WORDS,
    TEST_WORDS,
    TOPIC_MEMBERSHIP,
    TRAIN_WORDS,
    build_classifier_cte,
    lowercase_sql,
    strip_whitespace_sql,
    words,
)
from topicmill.plans.weighting_sql import term_frequencies

_LANGUAGE_CLASSIFIER = build_classifier_cte(
    instances="(SELECT doc_id, lang AS label FROM documents WHERE doc_id % 5 != 0 AND lang IS NOT NULL)",
    train_words=words("documents", stop=NO_STOP_WORDS),
    targets="(SELECT doc_id FROM documents WHERE doc_id % 5 = 0)",
    target_words=words("documents", stop=NO_STOP_WORDS),
    scores_word="length(term) >= 3",
)
CLASSIFY_LABELLED_TABLE = f"""{_LANGUAGE_CLASSIFIER}
SELECT doc_id, lang, prediction FROM predictions JOIN documents USING (doc_id)
"""

MULTI_TOPIC_TAGGING = f"""
WITH membership AS {TOPIC_MEMBERSHIP},
counts AS (
    SELECT topic, term, count(*) FILTER (has_topic) AS n_with, count(*) FILTER (NOT has_topic) AS n_without
    FROM membership JOIN {TRAIN_WORDS} USING (doc_id) GROUP BY topic, term
),
sides AS (
    SELECT topic, count(*) FILTER (has_topic) / count(*) FILTER (NOT has_topic) AS prior_odds
    FROM membership GROUP BY topic HAVING NOT bool_and(has_topic)
),
divisors AS (
    SELECT topic, sum(n_with) + count(*) AS size_with, sum(n_without) + count(*) AS size_without
    FROM counts GROUP BY topic
)
SELECT doc_id, topic, ln(prior_odds) + coalesce(
    sum(ln((coalesce(n_with, 0) + 1) / size_with) - ln((coalesce(n_without, 0) + 1) / size_without))
    FILTER (term IS NOT NULL), 0
) AS log_odds
FROM (SELECT * FROM test_docs, (SELECT * FROM sides JOIN divisors USING (topic)))
LEFT JOIN {SCORED_TEST_WORDS} USING (doc_id) LEFT JOIN counts USING (topic, term)
GROUP BY doc_id, topic, prior_odds HAVING log_odds > 1e-9
"""

COMPLEMENT_CLASSIFIER = f"""{build_classifier_cte()},
complements AS (
    SELECT classes.label, term, sum(n) AS m FROM classes JOIN class_counts ON classes.label != class_counts.label
    GROUP BY ALL
),
divisors AS (SELECT *, sum(n_tokens) OVER () - n_tokens + vocab_size AS divisor FROM classes WHERE vocab_size > 0),
complement_scores AS (
    SELECT doc_id, label,
        ln(n_docs / n_instances) - coalesce(sum(ln((coalesce(m, 0) + 1) / divisor)) FILTER (term NOTNULL), 0) AS score
    FROM targets JOIN divisors USING (variant)
    LEFT JOIN target_words USING (variant, doc_id) LEFT JOIN complements USING (label, term)
    GROUP BY doc_id, label, n_docs, n_instances
)
SELECT doc_id, label AS prediction, score FROM complement_scores
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, label) = 1
"""

_CODE_INSTANCES = f"""(
    SELECT doc_id, {lowercase_sql("code")} AS label
    FROM (SELECT doc_id, unnest(string_split({strip_whitespace_sql("label_line")}, ',')) AS code FROM train_labels)
    JOIN train_docs USING (doc_id) WHERE code != '' AND NOT contains(code, 'CAT')
)"""
FINE_CODE_SUGGESTIONS = f"""{build_classifier_cte(instances=_CODE_INSTANCES, decimals=6)}
SELECT doc_id, place::INTEGER AS code_rank, label AS code, score FROM ranking WHERE place <= 3
"""

_BUREAU_CLASSIFIERS = build_classifier_cte(
    variants="SELECT DISTINCT [bureau] FROM test_docs",
    instances=f"(SELECT * FROM {INSTANCES} JOIN train_docs USING (doc_id))",
    trains_on="bureau IS NOT DISTINCT FROM variant[1]",
    predicts="bureau IS NOT DISTINCT FROM variant[1]",
    decimals=6,
)
PER_BUREAU_CLASSIFIERS = f"""{_BUREAU_CLASSIFIERS}
SELECT doc_id, bureau, coalesce(n_instances, 0) AS n_instances, prediction
FROM test_docs LEFT JOIN (SELECT doc_id, prediction FROM predictions) USING (doc_id)
LEFT JOIN (SELECT DISTINCT variant, n_instances FROM classes) ON bureau IS NOT DISTINCT FROM variant[1]
"""

TFIDF_WEIGHTED_CLASSIFIER = f"""
WITH weights AS (
    SELECT label, term, sum(tf * idf) AS n
    FROM {INSTANCES} JOIN {term_frequencies(TRAIN_WORDS)} USING (doc_id) JOIN {IDF} USING (term) GROUP BY ALL
),
classes AS (
    SELECT label, prior, coalesce(total, 0) + 0.1 * (SELECT count(DISTINCT term) FROM weights) AS divisor
    FROM (SELECT label, count(*) / sum(count(*)) OVER () AS prior FROM {INSTANCES} GROUP BY label)
    LEFT JOIN (SELECT label, sum(n) AS total FROM weights GROUP BY label) USING (label)
),
scores AS (
    SELECT doc_id, label, ln(prior) + coalesce(sum(tf * idf * ln((coalesce(n, 0) + 0.1) / divisor)), 0) AS score
    FROM (SELECT * FROM test_docs, classes WHERE divisor > 0)
    LEFT JOIN {term_frequencies(TEST_WORDS)} USING (doc_id)
    LEFT JOIN {IDF} USING (term) LEFT JOIN weights USING (label, term)
    GROUP BY doc_id, label, prior
)
SELECT doc_id, label AS prediction, score FROM scores
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, label) = 1
"""


def unit_vectors_sql(postings_sql: str) -> str:
    """Return a subquery for each document's L2-normalised TF-IDF vector, as ``(doc_id, term, value)``."""
    return f"""(
        SELECT doc_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS value
        FROM (SELECT doc_id, term, sum(idf) AS weight FROM {postings_sql} JOIN {IDF} USING (term) GROUP BY ALL)
        WHERE weight > 0
    )"""


TFIDF_CENTROID_CLASSIFIER = f"""
WITH centroids AS (
    SELECT label, term, sum(value) / sqrt(sum(sum(value) ** 2) OVER (PARTITION BY label)) AS direction
    FROM {INSTANCES} JOIN {unit_vectors_sql(TRAIN_WORDS)} USING (doc_id) GROUP BY label, term
),
nearest AS (
    SELECT doc_id, label, sum(value * direction) AS cosine
    FROM {unit_vectors_sql(TEST_WORDS)} JOIN centroids USING (term) GROUP BY doc_id, label
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(cosine, 9) DESC, label) = 1
)
SELECT doc_id, label AS prediction, coalesce(cosine, 0) AS similarity FROM test_docs LEFT JOIN nearest USING (doc_id)
"""
