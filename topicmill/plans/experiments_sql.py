"""DuckDB reference SQL for the queries in :mod:`topicmill.plans.experiments`."""

from topicmill.plans.shared_sql import (
    CURRENT_ARTICLES,
    FEED_INSTANCES,
    INSTANCES,
    NO_STOP_WORDS,
    PUBLICATION_DAY,
    TEST_WORDS,
    TRAIN_WORDS,
    build_classifier_cte,
    verdict,
    words,
)

_ACCURACY_COLUMNS = "n_judged, n_right, n_right / nullif(n_judged, 0) AS accuracy"

_WORD_TOTALS = f"""(
    SELECT term, count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, term) AS word_rank
    FROM {INSTANCES} JOIN {TRAIN_WORDS} USING (doc_id) GROUP BY term
)"""


def _with_word_totals_sql(words_sql: str) -> str:
    return f"(SELECT * FROM {words_sql} LEFT JOIN {_WORD_TOTALS} USING (term))"


def _with_stop_flags_sql(table: str) -> str:
    return f"""(
        SELECT *, term IN (SELECT term FROM stop_words) AS is_standard,
            term IN (SELECT term FROM custom_stop_words) AS is_custom
        FROM {words(table, stop=NO_STOP_WORDS)}
    )"""


def _build_report_cte(
    labels_table: str = "test_labels",
    scores_word: str = "length(term) >= 3",
    **options: str,
) -> str:
    """Build the classifier's ``WITH`` clause and append a ``report`` CTE with one row per variant."""
    return f"""{build_classifier_cte(scores_word=scores_word, **options)},
    report AS (
        SELECT variant, coalesce(max(n_instances), 0) AS n_instances, coalesce(max(vocab_size), 0) AS vocab_size,
            count(*) FILTER (verdict != 'S') AS n_judged, count(*) FILTER (verdict = 'T') AS n_right
        FROM variants
        LEFT JOIN (SELECT DISTINCT variant, n_instances, vocab_size FROM classes) USING (variant)
        LEFT JOIN (SELECT variant, {verdict()} AS verdict FROM predictions JOIN {labels_table} USING (doc_id)) USING (variant)
        GROUP BY variant
    )
    """


CROSS_VALIDATION = (
    _build_report_cte(
        "train_labels",
        variants="SELECT unnest(range(5))::INTEGER",
        trains_on="(doc_id % 5 + 5) % 5 != variant",
        targets="train_docs",
        target_words=TRAIN_WORDS,
        predicts="(doc_id % 5 + 5) % 5 = variant",
    )
    + f"SELECT variant AS fold, {_ACCURACY_COLUMNS} FROM report"
)

LEARNING_CURVE = (
    _build_report_cte(
        variants="SELECT unnest([1, 10, 50, 100])",
        trains_on="(doc_id % 100 + 100) % 100 < variant",
    )
    + f"SELECT variant AS train_percent, n_instances, {_ACCURACY_COLUMNS} FROM report"
)

SMOOTHING_SWEEP = (
    _build_report_cte(
        variants="SELECT unnest([0.01, 0.1, 0.5, 1, 2, 10])::DOUBLE",
        alpha="variant",
    )
    + f"SELECT variant AS alpha, {_ACCURACY_COLUMNS} FROM report"
)

PREPROCESSING_ABLATION = (
    _build_report_cte(
        variants="""
        SELECT struct_pack(stop_list, min_length)
        FROM (SELECT unnest(['none', 'standard', 'merged']) AS stop_list), (SELECT unnest([1, 3]) AS min_length)
    """,
        train_words=_with_stop_flags_sql("train_docs"),
        target_words=_with_stop_flags_sql("test_docs"),
        keeps_word="variant.stop_list = 'none' OR NOT (is_standard OR is_custom AND variant.stop_list = 'merged')",
        scores_word="length(term) >= variant.min_length",
    )
    + f"SELECT variant.stop_list, variant.min_length, vocab_size, {_ACCURACY_COLUMNS} FROM report"
)

VOCABULARY_PRUNING_SWEEP = (
    _build_report_cte(
        variants="SELECT unnest([1, 2, 5, 20, 100])",
        train_words=_with_word_totals_sql(TRAIN_WORDS),
        target_words=_with_word_totals_sql(TEST_WORDS),
        keeps_word="total >= variant",
    )
    + f"SELECT variant AS min_count, vocab_size, {_ACCURACY_COLUMNS} FROM report"
)

_TUNING_STEPS = _build_report_cte(
    variants="SELECT unnest(range(11))::INTEGER",
    train_words=_with_word_totals_sql(TRAIN_WORDS),
    target_words=_with_word_totals_sql(TEST_WORDS),
    keeps_word="coalesce(word_rank > 20 * variant, true)",
)
STOP_LIST_TUNING = f"""{_TUNING_STEPS},
added AS (
    SELECT (word_rank + 19) // 20 AS variant, list(term ORDER BY word_rank) AS terms FROM {_WORD_TOTALS} GROUP BY 1
)
SELECT variant::INTEGER AS round_no, coalesce(terms, []) AS added_terms, n_judged, n_right
FROM report LEFT JOIN added USING (variant)
WHERE variant <= (
    SELECT coalesce(min(variant), 10) FROM report WHERE n_right < 0.99 * (SELECT n_right FROM report WHERE variant = 0)
)
"""

_DATED_ARTICLES = f"(SELECT doc_id, {PUBLICATION_DAY} AS day FROM {CURRENT_ARTICLES} WHERE published_at IS NOT NULL)"
DAILY_RETRAINING_BACKTEST = (
    _build_report_cte(
        CURRENT_ARTICLES,
        variants=f"SELECT DISTINCT day FROM {_DATED_ARTICLES}",
        instances=f"(SELECT * FROM {FEED_INSTANCES} JOIN {_DATED_ARTICLES} USING (doc_id))",
        train_words=words(CURRENT_ARTICLES),
        trains_on="day < variant",
        targets=_DATED_ARTICLES,
        target_words=words(CURRENT_ARTICLES),
        predicts="day = variant",
    )
    + f"SELECT variant AS publication_day, n_instances, {_ACCURACY_COLUMNS} FROM report WHERE vocab_size > 0"
)
