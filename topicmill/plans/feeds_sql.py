"""DuckDB reference SQL for the queries in :mod:`topicmill.plans.feeds`, after all batches have been processed."""

from topicmill.plans.search_sql import phrase_hits_sql
from topicmill.plans.shared_sql import (
    CURRENT_ARTICLES,
    DISTINCT_MESSAGES,
    FEED_INSTANCES,
    INSTANCES,
    PUBLICATION_DAY,
    TRAIN_WORDS,
    build_classifier_cte,
    verdict,
    words,
)

_MESSAGE_CLASSIFIER = build_classifier_cte(
    targets="(SELECT DISTINCT message_id AS doc_id FROM article_feed)",
    target_words=words(DISTINCT_MESSAGES, "message_id AS doc_id"),
    scores_word="length(term) >= 3",
)
_CLASSIFIED_MESSAGES_CTE = f"""{_MESSAGE_CLASSIFIER},
classified AS (
    SELECT * FROM {DISTINCT_MESSAGES}
    LEFT JOIN (SELECT doc_id AS message_id, prediction FROM predictions) USING (message_id)
)
"""

CORPUS_UPSERT = f"SELECT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at) FROM {CURRENT_ARTICLES}"

INCREMENTAL_MODEL_UPDATE = f"""
SELECT label AS topic, term, count(*) AS term_count FROM (
    SELECT label, term FROM {INSTANCES} JOIN {TRAIN_WORDS} USING (doc_id)
    UNION ALL SELECT label, term FROM {FEED_INSTANCES} JOIN {words(CURRENT_ARTICLES)} USING (doc_id)
) GROUP BY ALL
"""

STREAM_MODEL_TRAINING = f"""{build_classifier_cte(instances=FEED_INSTANCES, train_words=words(CURRENT_ARTICLES))}
SELECT label AS topic, n_docs, n_tokens, n_terms, n_docs / n_instances AS prior, vocab_size FROM classes
"""

STREAM_CLASSIFY = f"""{_CLASSIFIED_MESSAGES_CTE}
SELECT message_id, doc_id, prediction FROM classified WHERE prediction IS NOT NULL
"""

STREAM_TOPIC_VOLUME = f"""{_CLASSIFIED_MESSAGES_CTE}
SELECT date_trunc('hour', make_timestamp(epoch_us(published_at))) AS hour_start, prediction, count(*) AS n_messages
FROM classified WHERE prediction IS NOT NULL AND epoch_us(received_at) - epoch_us(published_at) <= 24 * 3600000000
GROUP BY ALL
"""

STREAM_WORD_COUNTS = f"""
SELECT term, count(*) AS term_count, count(DISTINCT message_id) AS n_messages
FROM {words(DISTINCT_MESSAGES, "message_id", join_hyphens=True)} GROUP BY term
"""

STREAM_WORD_BURSTS = f"""
WITH counted AS (
    SELECT message_id, doc_id, epoch_us(published_at) AS instant, text FROM {DISTINCT_MESSAGES}
    WHERE epoch_us(received_at) - epoch_us(published_at) <= 24 * 3600000000
),
uses AS (
    SELECT *, coalesce(instant - lag(instant) OVER in_order > 6 * 3600000000, true) AS begins
    FROM (SELECT DISTINCT term, message_id, doc_id, instant FROM {words("counted", "message_id, doc_id, instant")})
    WINDOW in_order AS (PARTITION BY term ORDER BY instant, message_id)
),
runs AS (
    SELECT term, min(instant) AS opening, max(instant) AS closing, count(*) AS n_messages,
        count(DISTINCT doc_id) AS n_docs
    FROM (SELECT *, count_if(begins) OVER (PARTITION BY term ORDER BY instant, message_id) AS run FROM uses)
    GROUP BY term, run HAVING n_docs >= 3
)
SELECT * FROM (
    SELECT term, make_timestamp(opening) AS burst_start, make_timestamp(closing) AS burst_end, n_messages, n_docs,
        n_messages * (SELECT count(*) + 1 FROM train_docs)
            / ((SELECT count(*) FROM counted WHERE instant BETWEEN opening AND closing) * (coalesce(df, 0) + 1)) AS lift
    FROM runs LEFT JOIN (SELECT term, count(DISTINCT doc_id) AS df FROM {TRAIN_WORDS} GROUP BY term) USING (term)
) WHERE lift >= 10
"""

STREAM_NEW_TERMS = f"""
SELECT term, make_timestamp(epoch_us(min(received_at))) AS first_seen,
    first(doc_id ORDER BY received_at, doc_id) AS first_doc_id, count(DISTINCT doc_id) AS n_docs
FROM {words("article_feed", "doc_id, received_at")}
WHERE length(term) >= 3 AND term NOT IN (SELECT term FROM {TRAIN_WORDS}) GROUP BY term
"""

STREAM_ACCURACY = f"""{_CLASSIFIED_MESSAGES_CTE}
SELECT publication_day, count(*) FILTER (verdict = 'T') AS n_true, count(*) FILTER (verdict = 'F') AS n_false,
    count(*) FILTER (verdict = 'S') AS n_skipped
FROM (
    SELECT {PUBLICATION_DAY} AS publication_day, {verdict()} AS verdict
    FROM classified JOIN (SELECT DISTINCT * FROM label_feed) USING (doc_id)
    WHERE epoch_us(coded_at) - epoch_us(published_at) BETWEEN 0 AND 72 * 3600000000
) GROUP BY publication_day
"""

_DATED_ARTICLES = f"(SELECT {PUBLICATION_DAY} AS publication_day, text FROM {CURRENT_ARTICLES} WHERE published_at IS NOT NULL)"
FEED_DRIFT_REPORT = f"""
WITH usual AS (SELECT term, count(*) / sum(count(*)) OVER () AS q FROM {TRAIN_WORDS} GROUP BY term),
daily AS (
    SELECT publication_day, term, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY publication_day) AS p
    FROM {words(_DATED_ARTICLES, "publication_day")} GROUP BY publication_day, term
),
contributions AS (
    SELECT *, (if(p = 0, 0, p * log2(2 * p / (p + q))) + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2 AS contribution
    FROM (
        SELECT publication_day, term, coalesce(p, 0) AS p, coalesce(q, 0) AS q
        FROM (SELECT * FROM usual, (SELECT DISTINCT publication_day FROM daily))
        FULL JOIN daily USING (publication_day, term) WHERE EXISTS (SELECT * FROM usual)
    )
)
SELECT publication_day, n_docs, coalesce(n_words, 0) AS n_words, divergence, coalesce(rising, [])[:10] AS rising_terms
FROM (SELECT publication_day, count(*) AS n_docs FROM {_DATED_ARTICLES} GROUP BY ALL)
LEFT JOIN (SELECT publication_day, sum(n)::BIGINT AS n_words FROM daily GROUP BY ALL) USING (publication_day)
LEFT JOIN (
    SELECT publication_day, sum(contribution) AS divergence,
        list(term ORDER BY round(contribution, 9) DESC, term) FILTER (p > q) AS rising
    FROM contributions GROUP BY ALL
) USING (publication_day)
"""

STREAM_PHRASE_SEARCH = phrase_hits_sql(CURRENT_ARTICLES)
