"""DuckDB reference SQL for the queries in :mod:`topicmill.plans.evaluation`."""

from topicmill.plans.shared_sql import (
    build_classifier_cte,
    single_line_sql,
    topics,
    verdict,
)

_ACCURACY_COLUMNS = """
count(*) FILTER (verdict = 'T') AS n_true, count(*) FILTER (verdict = 'F') AS n_false,
count(*) FILTER (verdict = 'S') AS n_skipped, n_true / nullif(n_true + n_false, 0) AS accuracy
"""

_VERDICTS_CTE = f"""{build_classifier_cte()},
verdicts AS (
    SELECT doc_id, prediction, score, list_distinct({topics()}) AS true_topics, {verdict()} AS verdict
    FROM predictions JOIN test_labels USING (doc_id)
),
judged AS (SELECT * FROM verdicts WHERE verdict != 'S')
"""

EVALUATE_PREDICTION_FILE = f"""
SELECT {verdict()} AS verdict, count(*) AS n_docs
FROM (
    SELECT {single_line_sql("label_line")} AS label_line, {single_line_sql("prediction")} AS prediction
    FROM test_labels JOIN saved_predictions USING (doc_id)
) GROUP BY 1
"""

PREDICTION_VERDICTS = f"""
SELECT doc_id, {topics()} AS true_topics, prediction, {verdict()} AS verdict
FROM test_labels JOIN saved_predictions USING (doc_id)
"""

ACCURACY_BY_BUREAU = f"""
SELECT bureau, {_ACCURACY_COLUMNS} FROM ({PREDICTION_VERDICTS}) JOIN test_docs USING (doc_id) GROUP BY bureau
"""

TRAIN_PREDICT_EVALUATE = f"{_VERDICTS_CTE} SELECT {_ACCURACY_COLUMNS} FROM verdicts"

CONFUSION_MATRIX = f"""{_VERDICTS_CTE}
SELECT true_topic, prediction, count(*) AS n_docs, count(*) FILTER (verdict = 'F') AS n_wrong
FROM (SELECT unnest(true_topics) AS true_topic, prediction, verdict FROM judged) GROUP BY ALL
"""

TOPIC_PRECISION_RECALL = f"""{_VERDICTS_CTE}
SELECT topic, count(*) FILTER (list_contains(true_topics, topic)) AS n_actual,
    count(*) FILTER (prediction = topic) AS n_predicted,
    count(*) FILTER (prediction = topic AND list_contains(true_topics, topic)) AS n_right,
    n_right / nullif(n_predicted, 0) AS topic_precision, n_right / nullif(n_actual, 0) AS topic_recall,
    2 * n_right / nullif(n_actual + n_predicted, 0) AS f1
FROM judged, (SELECT unnest(true_topics) AS topic FROM judged UNION SELECT prediction FROM judged)
GROUP BY topic
"""

COMPARE_WITH_SAVED_PREDICTIONS = f"""{_VERDICTS_CTE},
outcomes AS (
    SELECT verdict = 'T' AS new_right, coalesce(list_contains(true_topics, saved.prediction), false) AS saved_right
    FROM judged JOIN saved_predictions AS saved USING (doc_id)
)
SELECT count(*) FILTER (new_right AND saved_right) AS n_both,
    count(*) FILTER (new_right AND NOT saved_right) AS n_new_only,
    count(*) FILTER (saved_right AND NOT new_right) AS n_saved_only,
    count(*) FILTER (NOT saved_right AND NOT new_right) AS n_neither,
    (n_new_only - n_saved_only) ** 2 / nullif(n_new_only + n_saved_only, 0) AS chi_square
FROM outcomes
"""

CONFIDENCE_CALIBRATION = f"""{_VERDICTS_CTE},
confident AS (
    SELECT doc_id, verdict, 1 / sum(exp(scores.score - judged.score)) AS confidence
    FROM judged JOIN scores USING (doc_id) GROUP BY ALL
)
SELECT least(9, floor(10 * round(confidence, 9)))::INTEGER AS bin, count(*) AS n_judged,
    count(*) FILTER (verdict = 'T') AS n_right, n_right / n_judged AS accuracy, avg(confidence) AS mean_confidence
FROM confident GROUP BY 1
"""

AUTOMATION_TRADEOFF = f"""{_VERDICTS_CTE},
leads AS (
    SELECT verdict, round(coalesce(judged.score - ranking.score, 0), 6) AS margin
    FROM judged LEFT JOIN ranking ON judged.doc_id = ranking.doc_id AND place = 2
)
SELECT min_margin, count(margin) AS n_accepted, count(*) FILTER (verdict = 'T') AS n_right,
    n_accepted / nullif((SELECT count(*) FROM leads), 0) AS coverage, n_right / nullif(n_accepted, 0) AS accuracy
FROM (SELECT unnest([0, 1, 2, 5, 10, 20, 50])::DOUBLE AS min_margin) LEFT JOIN leads ON margin >= min_margin
GROUP BY min_margin
"""

TOPIC_RANKING_AUC = f"""{_VERDICTS_CTE},
margins AS (
    SELECT own.label AS topic, list_contains(true_topics, own.label) AS is_positive,
        round(own.score - max(other.score), 6) AS margin
    FROM judged JOIN scores AS own USING (doc_id)
    LEFT JOIN scores AS other ON own.doc_id = other.doc_id AND own.label != other.label
    GROUP BY own.doc_id, own.label, own.score, true_topics
),
contests AS (
    SELECT topic, avg((sign(high.margin - low.margin) + 1) / 2) AS auc
    FROM margins AS high JOIN margins AS low USING (topic) WHERE high.is_positive AND NOT low.is_positive GROUP BY topic
)
SELECT topic, count(*) FILTER (is_positive) AS n_positive, count(*) FILTER (NOT is_positive) AS n_negative, auc
FROM (SELECT label AS topic FROM classes WHERE vocab_size > 0)
LEFT JOIN margins USING (topic) LEFT JOIN contests USING (topic) GROUP BY topic, auc
"""

# The columns of accuracy_intervals that don't depend on resampling.
ACCURACY_ESTIMATES = f"""
WITH judged AS (
    SELECT {topics()} AS truth, prediction FROM test_labels JOIN saved_predictions USING (doc_id) WHERE len(truth) > 0
),
f1 AS (
    SELECT 'f1_' || topic AS metric, 2 * count(*) FILTER (prediction = topic AND list_contains(truth, topic))
        / greatest(count(*) FILTER (list_contains(truth, topic)) + count(*) FILTER (prediction = topic), 1) AS value
    FROM (VALUES ('ccat'), ('ecat'), ('gcat'), ('mcat')) AS known(topic) LEFT JOIN judged ON true GROUP BY topic
)
SELECT metric, n_judged, if(n_judged > 0, value, NULL) AS estimate
FROM (
    SELECT * FROM f1
    UNION ALL SELECT 'macro_f1', avg(value) FROM f1
    UNION ALL SELECT 'accuracy', count(*) FILTER (list_contains(truth, prediction)) / count(*) FROM judged
), (SELECT count(*) AS n_judged FROM judged)
"""
