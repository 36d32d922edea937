"""DuckDB reference SQL for the queries in :mod:`topicmill.plans.model`."""

from topicmill.plans.shared_sql import (
    INSTANCES,
    RAW_TOKENS,
    SCORED_TEST_WORDS,
    TOPIC_MEMBERSHIP,
    TRAIN_WORDS,
    build_classifier_cte,
    topics,
)

CLASSIFY_ARTICLES = f"""{build_classifier_cte()}
SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS line_no, prediction FROM predictions
"""

_UNCLEANED_CLASSIFIER = build_classifier_cte(
    instances=f"(SELECT doc_id, unnest({topics()}) AS label FROM train_docs JOIN train_labels USING (doc_id))",
    train_words=f"(SELECT doc_id, unnest({RAW_TOKENS}) AS term FROM train_docs)",
    target_words=f"(SELECT doc_id, unnest({RAW_TOKENS}) AS term FROM test_docs)",
)
CLASSIFY_FROM_LIKELIHOOD_TABLES = (
    f"{_UNCLEANED_CLASSIFIER} SELECT doc_id, prediction, score FROM predictions"
)

CLASS_PRIORS = f"""{build_classifier_cte()}
SELECT label AS topic, n_docs, n_tokens, n_docs / n_instances AS prior, n_instances, vocab_size FROM classes
"""

TRAIN_AND_SAVE_MODEL = f"{build_classifier_cte()} SELECT label AS topic, term, n AS term_count FROM class_counts"

TERM_LIKELIHOODS = f"""{build_classifier_cte()}
SELECT label AS topic, term, coalesce(n, 0) AS term_count, (coalesce(n, 0) + 1) / (n_tokens + vocab_size) AS prob
FROM classes JOIN (SELECT DISTINCT variant, term FROM class_counts) USING (variant)
LEFT JOIN class_counts USING (variant, label, term)
"""

SCORE_WITH_SAVED_MODEL = (
    f"{build_classifier_cte()} SELECT doc_id, label AS topic, score FROM scores"
)

_EVIDENCE = """
SELECT doc_id, label AS topic, term, term_count, coalesce(n, 0) AS class_count,
    (coalesce(n, 0) + 1) / nullif(n_tokens + vocab_size, 0) AS prob
FROM (SELECT variant, doc_id, term, count(*) AS term_count FROM target_words GROUP BY ALL)
JOIN classes USING (variant) LEFT JOIN class_counts USING (variant, label, term)
"""
LOOKUP_CLASS_COUNTS = build_classifier_cte() + _EVIDENCE

TOPIC_KEYWORDS = f"""{build_classifier_cte()},
ratios AS (
    SELECT label, term, n, ln((n + 1) / (n_tokens + vocab_size))
        - ln((sum(n) OVER (PARTITION BY term) - n + 1) / (sum(n) OVER () - n_tokens + vocab_size)) AS log_ratio
    FROM class_counts JOIN classes USING (label)
)
SELECT label AS topic,
    row_number() OVER (PARTITION BY label ORDER BY round(log_ratio, 9) DESC, term)::INTEGER AS word_rank,
    term, n AS term_count, log_ratio
FROM ratios WHERE length(term) >= 3 QUALIFY word_rank <= 25
"""

CHI_SQUARE_TERMS = f"""
WITH membership AS {TOPIC_MEMBERSHIP},
sides AS (
    SELECT topic, count(*) FILTER (has_topic) AS n_with, count(*) FILTER (NOT has_topic) AS n_without
    FROM membership GROUP BY topic
),
cells AS (
    SELECT topic, term, a, b, n_with - a AS c, n_without - b AS d
    FROM (
        SELECT topic, term, count(*) FILTER (has_topic)::HUGEINT AS a, count(*) FILTER (NOT has_topic)::HUGEINT AS b
        FROM membership JOIN (SELECT DISTINCT doc_id, term FROM {TRAIN_WORDS}) USING (doc_id) GROUP BY topic, term
    ) JOIN sides USING (topic)
),
tested AS (
    SELECT *, (a + b + c + d) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM cells WHERE a * d > b * c
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(chi_square, 6) DESC, term)::INTEGER AS word_rank,
    term, a::BIGINT AS n_docs, chi_square
FROM tested QUALIFY word_rank <= 100
"""

PREDICTION_EXPLANATIONS = f"""{build_classifier_cte()},
evidence AS (
    SELECT evidence.*, place FROM ({_EVIDENCE}) AS evidence
    JOIN ranking ON evidence.doc_id = ranking.doc_id AND topic = label
),
contributions AS (
    SELECT doc_id, term, best.topic AS prediction, rival.topic AS runner_up,
        best.term_count * ln(best.prob / rival.prob) AS contribution
    FROM evidence AS best JOIN evidence AS rival USING (doc_id, term) WHERE best.place = 1 AND rival.place = 2
)
SELECT doc_id,
    row_number() OVER (PARTITION BY doc_id ORDER BY round(contribution, 9) DESC, term)::INTEGER AS word_rank,
    prediction, runner_up, term, contribution
FROM contributions WHERE contribution > 0 QUALIFY word_rank <= 3
"""

UNSEEN_WORD_RATES = f"""
WITH known AS (SELECT DISTINCT term, true AS is_known FROM {INSTANCES} JOIN {TRAIN_WORDS} USING (doc_id))
SELECT bureau, count(DISTINCT doc_id) AS n_docs, count(term) AS n_scored,
    count(term) FILTER (is_known IS NULL) AS n_unseen, count(DISTINCT term) FILTER (is_known IS NULL) AS n_unseen_terms,
    n_unseen / nullif(n_scored, 0) AS unseen_rate
FROM test_docs LEFT JOIN {SCORED_TEST_WORDS} USING (doc_id) LEFT JOIN known USING (term)
GROUP BY bureau
"""
