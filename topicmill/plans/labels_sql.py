"""DuckDB reference SQL for the queries in :mod:`topicmill.plans.labels`."""

from topicmill.plans.shared_sql import (
    INSTANCES,
    MERGED_STOP_WORDS,
    TRAIN_WORDS,
    build_classifier_cte,
    single_line_sql,
    strip_whitespace_sql,
    topic_codes_sql,
    topics,
    tokenize_sql,
    words,
)

_LABEL_FILE = f"""(
    SELECT row_number() OVER (ORDER BY doc_id) - 1 AS line_no, {topic_codes_sql(single_line_sql("label_line"))} AS codes
    FROM train_labels
)"""

CLEAN_LABEL_FILE = f"""
SELECT line_no, if(len(codes) = 0, 'empty list', array_to_string(codes, ',')) AS cleaned_line FROM {_LABEL_FILE}
"""

LABEL_PAIRS = f"SELECT line_no, unnest(codes) AS label FROM {_LABEL_FILE}"

LABEL_PAIRS_WITH_UNLABELLED = f"""
SELECT line_no, if(contains(item, 'empty'), NULL, item) AS label
FROM (SELECT line_no, unnest(string_split(cleaned_line, ',')) AS item FROM ({CLEAN_LABEL_FILE}))
"""

PREPARE_TRAINING_INSTANCES = f"""
SELECT doc_id, unnest({topics()}) AS topic, coalesce(clean_text, '') AS clean_text
FROM train_docs JOIN train_labels USING (doc_id) LEFT JOIN (
    SELECT doc_id, string_agg(term, ' ' ORDER BY position) AS clean_text
    FROM {words("train_docs", stop=MERGED_STOP_WORDS)} GROUP BY doc_id
) USING (doc_id)
"""

LABEL_COOCCURRENCE = """
WITH codes AS (
    SELECT doc_id, code, count(*) OVER (PARTITION BY code) AS n
    FROM (SELECT DISTINCT doc_id, unnest(string_split(label_line, ',')) AS code FROM train_labels) WHERE code != ''
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM codes AS a JOIN codes AS b ON a.doc_id = b.doc_id AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
"""


def _build_hierarchy_cte(line_expr: str) -> str:
    """Build a ``WITH`` clause that defines the ``lines``, ``codes`` and ``hierarchy`` CTEs."""
    return f"""
    WITH RECURSIVE
    lines AS (SELECT row_number() OVER (ORDER BY doc_id) - 1 AS line_no, {line_expr} AS line FROM train_labels),
    codes AS (
        SELECT DISTINCT line_no, {strip_whitespace_sql("item")} AS code
        FROM (SELECT line_no, unnest(string_split(line, ',')) AS item FROM lines) WHERE code != ''
    ),
    counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS n, contains(code, 'CAT') AS is_topic FROM codes),
    parents AS (
        SELECT own.code, own.n AS n_lines, other.code AS parent, count(*) / own.n AS share
        FROM counted AS own JOIN counted AS other USING (line_no)
        WHERE NOT own.is_topic AND (other.is_topic OR other.n > own.n)
        GROUP BY own.code, own.n, other.code, other.n, other.is_topic
        HAVING count(*) >= 5 AND 10 * count(*) >= 9 * own.n
        QUALIFY row_number() OVER (PARTITION BY own.code ORDER BY other.is_topic, other.n, other.code) = 1
    ),
    climbed AS (
        SELECT code, parent AS ancestor, 1 AS height FROM parents
        UNION ALL
        SELECT climbed.code, parent, height + 1 FROM climbed JOIN parents ON parents.code = ancestor
    ),
    hierarchy AS (
        SELECT * FROM parents
        JOIN (SELECT code, list(ancestor ORDER BY height) AS ancestors FROM climbed GROUP BY code) USING (code)
    )
    """


CODE_HIERARCHY = f"{_build_hierarchy_cte('label_line')} SELECT * FROM hierarchy"

COMPLETED_LABEL_FILE = f"""{_build_hierarchy_cte(single_line_sql("label_line"))},
lacking AS (
    SELECT line_no, unnest(ancestors) AS code FROM codes JOIN hierarchy USING (code) EXCEPT SELECT * FROM codes
)
SELECT line_no, coalesce({strip_whitespace_sql("line")} || ',' || added, line) AS completed_line FROM lines
LEFT JOIN (SELECT line_no, string_agg(code, ',' ORDER BY code) AS added FROM lacking GROUP BY line_no) USING (line_no)
"""


def _quality_issues_sql(corpus: str) -> str:
    return f"""
    SELECT '{corpus}' AS corpus, doc_id, unnest([
        if(codes IS NULL, 'missing_label', NULL),
        if(n_words = 0, 'no_words', NULL),
        if(n_words IS NULL, 'orphan_label', NULL),
        if(len(codes) = 0, 'no_topic', NULL),
        if(len(codes) > list_unique(codes), 'repeated_topic', NULL),
        if(NOT list_has_all(['CCAT', 'ECAT', 'GCAT', 'MCAT'], codes), 'unknown_topic', NULL)
    ]) AS problem
    FROM (SELECT doc_id, len({tokenize_sql()}) AS n_words FROM {corpus}_docs)
    FULL JOIN (SELECT doc_id, {topic_codes_sql(strip_whitespace_sql("label_line"))} AS codes FROM {corpus}_labels) USING (doc_id)
    """


INPUT_ALIGNMENT_AUDIT = f"SELECT * FROM ({_quality_issues_sql('train')} UNION ALL {_quality_issues_sql('test')}) WHERE problem IS NOT NULL"

DOUBTFUL_LABELS = f"""{build_classifier_cte()},
coded AS (SELECT doc_id, list(label) AS labels FROM {INSTANCES} GROUP BY doc_id),
own_words AS (
    SELECT doc_id, term, count(*) AS k, count(*) OVER (PARTITION BY term) = 1 AS is_unique
    FROM coded JOIN {TRAIN_WORDS} USING (doc_id) GROUP BY doc_id, term
),
remaining AS (
    SELECT doc_id, labels, label, len(list_filter(labels, lambda one: one = label)) AS own,
        (n_docs - own) / (n_instances - len(labels)) AS prior, vocab_size - coalesce(n_unique, 0) AS vocabulary,
        n_tokens - own * coalesce(n_words, 0) + vocabulary AS divisor
    FROM (SELECT * FROM coded, classes) LEFT JOIN (
        SELECT doc_id, sum(k) AS n_words, count(*) FILTER (is_unique) AS n_unique FROM own_words GROUP BY doc_id
    ) USING (doc_id)
),
left_out AS (
    SELECT doc_id, labels, label,
        ln(prior)
        + coalesce(sum(k * ln((coalesce(n, 0) - own * k + 1) / divisor)) FILTER (length(term) >= 3), 0) AS score
    FROM (SELECT * FROM remaining WHERE vocabulary > 0 AND prior > 0)
    LEFT JOIN own_words USING (doc_id) LEFT JOIN class_counts USING (label, term) GROUP BY doc_id, labels, label, prior
)
SELECT doc_id, list_sort(list_distinct(labels)) AS topics,
    first(label ORDER BY round(score, 9) DESC, label) AS suggested_topic, 1 / sum(exp(score - top)) AS confidence
FROM (SELECT *, max(score) OVER (PARTITION BY doc_id) AS top FROM left_out) GROUP BY doc_id, labels
HAVING NOT list_contains(labels, suggested_topic) AND round(confidence, 9) >= 0.99
"""
