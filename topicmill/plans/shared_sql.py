"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They implement the definitions directly, per word and per class, without any of the Spark code's
optimizations. That makes them an independent reference implementation, suitable only for small tables.
"""

from __future__ import annotations

import string

STANDARD_STOP_WORDS = "SELECT term FROM stop_words"
MERGED_STOP_WORDS = (
    "SELECT term FROM stop_words UNION SELECT term FROM custom_stop_words"
)
NO_STOP_WORDS = "SELECT '' AS term"

WHITESPACE = r"[ \t\n\x0B\f\r]"
RAW_TOKENS = r"regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')"


def lowercase_sql(text: str) -> str:
    """Build an expression that lowercases ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def strip_whitespace_sql(text: str) -> str:
    """Build an expression that strips leading and trailing ASCII whitespace."""
    return f"regexp_replace(coalesce({text}, ''), '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def single_line_sql(text: str) -> str:
    """Build an expression that replaces line breaks with spaces, matching the line file format."""
    return rf"regexp_replace(coalesce({text}, ''), '[\r\n]', ' ', 'g')"


def clean_text_sql(text: str = "text", join_hyphens: bool = False) -> str:
    """Build an expression that normalizes text to lowercase letters and single spaces."""
    punctuation = "''.;:?!-" if join_hyphens else "''.;:?!"
    without_punctuation = f"regexp_replace(coalesce({lowercase_sql(text)}, ''), '[{punctuation}]', '', 'g')"
    return f"regexp_replace({without_punctuation}, '(&quot|&amp|[^a-z])+', ' ', 'g')"


def tokenize_sql(text: str = "text", join_hyphens: bool = False) -> str:
    """Build an expression that tokenizes text into a list of normalized words."""
    return f"regexp_extract_all({clean_text_sql(text, join_hyphens)}, '[a-z]+')"


def words(
    table: str,
    columns: str = "doc_id",
    stop: str = STANDARD_STOP_WORDS,
    join_hyphens: bool = False,
) -> str:
    """Build a subquery with one row per word occurrence: the given columns, the ``term`` and its ``position``."""
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (list), unnest(list) AS term, generate_subscripts(list, 1) AS position
            FROM (SELECT {columns}, {tokenize_sql("text", join_hyphens)} AS list FROM {table})
        ) WHERE term NOT IN ({stop})
    )"""


def topic_codes_sql(label_line: str = "label_line") -> str:
    """Build an expression that parses a label line into a list of topic codes, preserving case."""
    return f"list_filter(string_split(coalesce({label_line}, ''), ','), lambda code: contains(code, 'CAT'))"


def topics(label_line: str = "label_line") -> str:
    """Build an expression that parses a label line into a list of lowercase topics."""
    return f"list_transform({topic_codes_sql(label_line)}, lambda code: {lowercase_sql('code')})"


def verdict(prediction: str = "prediction") -> str:
    """Build an expression that evaluates a prediction against ``label_line``: T (correct), F (wrong), S (no topics)."""
    return f"CASE WHEN len({topics()}) = 0 THEN 'S' WHEN list_contains({topics()}, {prediction}) THEN 'T' ELSE 'F' END"


TRAINING_TOPICS = topics(strip_whitespace_sql("label_line"))
INSTANCES = f"(SELECT doc_id, unnest({TRAINING_TOPICS}) AS label FROM train_docs JOIN train_labels USING (doc_id))"
TRAIN_WORDS = words("train_docs")
TEST_WORDS = words("test_docs")
SCORED_TEST_WORDS = f"(SELECT * FROM {TEST_WORDS} WHERE length(term) >= 3)"
IDF = f"""(
    SELECT term, ln((SELECT count(*) FROM train_docs) / count(DISTINCT doc_id)) AS idf FROM {TRAIN_WORDS} GROUP BY term
)"""

# One row per (labelled training article, topic) pair, with a flag for whether the article has that topic.
TOPIC_MEMBERSHIP = f"""(
    SELECT doc_id, topic, bool_or(label = topic) AS has_topic
    FROM {INSTANCES}, (SELECT DISTINCT label AS topic FROM {INSTANCES}) GROUP BY ALL
)"""

DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM article_feed)"
CURRENT_ARTICLES = """(
    SELECT doc_id, article.message_id, bureau, published_at, text, label_line
    FROM (
        SELECT * FROM article_feed
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY published_at DESC NULLS LAST, message_id DESC) = 1
    ) AS article LEFT JOIN (
        SELECT * FROM label_feed
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY coded_at DESC, message_id DESC) = 1
    ) USING (doc_id)
)"""
FEED_INSTANCES = (
    f"(SELECT doc_id, unnest({TRAINING_TOPICS}) AS label FROM {CURRENT_ARTICLES})"
)
PUBLICATION_DAY = "make_timestamp(epoch_us(published_at))::DATE"


def build_classifier_cte(
    instances: str = INSTANCES,
    train_words: str = TRAIN_WORDS,
    targets: str = "test_docs",
    target_words: str = SCORED_TEST_WORDS,
    variants: str = "SELECT 0",
    trains_on: str = "true",
    predicts: str = "true",
    keeps_word: str = "true",
    scores_word: str = "true",
    alpha: str = "1",
    decimals: int = 9,
) -> str:
    """Build a ``WITH`` clause that trains and applies one naive Bayes model per ``variant``.

    It defines the CTEs ``variants``, ``class_counts``, ``classes``, ``scores`` and ``predictions``. The
    predicate arguments select the instances, targets and words for each variant.
    """
    return f"""
    WITH variants(variant) AS ({variants}),
    instances AS (SELECT variant, doc_id, label FROM variants JOIN {instances} ON {trains_on}),
    class_counts AS (
        SELECT variant, label, term, count(*) AS n
        FROM instances JOIN {train_words} USING (doc_id) WHERE {keeps_word} GROUP BY ALL
    ),
    classes AS (
        SELECT variant, label, n_docs, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_terms, 0) AS n_terms,
            sum(n_docs) OVER (PARTITION BY variant)::BIGINT AS n_instances, coalesce(vocab_size, 0) AS vocab_size
        FROM (SELECT variant, label, count(*) AS n_docs FROM instances GROUP BY ALL)
        LEFT JOIN (
            SELECT variant, label, sum(n)::BIGINT AS n_tokens, count(*) AS n_terms FROM class_counts GROUP BY ALL
        ) USING (variant, label)
        LEFT JOIN (SELECT variant, count(DISTINCT term) AS vocab_size FROM class_counts GROUP BY ALL) USING (variant)
    ),
    targets AS (SELECT variant, doc_id FROM variants JOIN {targets} ON {predicts}),
    target_words AS (
        SELECT variant, doc_id, term FROM targets JOIN {target_words} USING (doc_id)
        WHERE ({keeps_word}) AND ({scores_word})
    ),
    scores AS (
        SELECT variant, doc_id, label, ln(n_docs / n_instances) + coalesce(
            sum(ln((coalesce(n, 0) + {alpha}) / (n_tokens + {alpha} * vocab_size))) FILTER (term IS NOT NULL), 0
        ) AS score
        FROM targets JOIN classes USING (variant)
        LEFT JOIN target_words USING (variant, doc_id) LEFT JOIN class_counts USING (variant, label, term)
        WHERE vocab_size > 0 GROUP BY variant, doc_id, label, n_docs, n_instances
    ),
    ranking AS (
        SELECT *,
            row_number() OVER (PARTITION BY variant, doc_id ORDER BY round(score, {decimals}) DESC, label) AS place
        FROM scores
    ),
    predictions AS (SELECT variant, doc_id, label AS prediction, score FROM ranking WHERE place = 1)
    """
