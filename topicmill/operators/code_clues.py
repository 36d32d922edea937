"""Log-likelihood evidence for whether a label line belongs to an article.

Naive Bayes predicts each article's topic and fine-grained code. Its probabilities are too overconfident
to be summed over a file, so each prediction's likelihood ratio is estimated on held-out training
articles: how much more often the predicted code is on the article's own line than on a random one.
Only lines that have a code at the prediction's level (topic or fine-grained) count for or against a match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, pmod, xxhash64

from topicmill.functions.labels import TOPIC_MARKER
from topicmill.functions.scores import best_label, margin
from topicmill.operators import bayes
from topicmill.operators.joins import lookup_join
from topicmill.operators.labels import explode_labels
from topicmill.operators.linear import LinearScorer
from topicmill.sources.scratch import SizedFrame, materialize, store

# One in this many training articles is held out to evaluate the predictions.
HOLDOUT_MODULUS = 4
SMOOTHING = 0.3
# A prediction's grade is the number of these thresholds, in nats, that its margin over the runner-up reaches.
MARGIN_THRESHOLDS = (1, 4, 16)
# Pseudo-count that shrinks precision estimates based on few articles towards the pooled estimate.
PRIOR_PSEUDO_COUNT = 10

CLUES_SCHEMA = "array<struct<code: string, if_present: double, if_absent: double>>"


@dataclass(frozen=True)
class CodeClassifier:
    """A classifier over all codes, with evidence weights (``worth``) for each predicted ``code`` and ``grade``.

    The weights are two log-likelihood ratios: ``if_present`` when the code is on a line, and ``if_absent`` otherwise.
    """

    scorer: LinearScorer
    worth: SizedFrame


def _code_level_sql(code: str) -> str:
    """Return a SQL expression that is 0 for a topic code and 1 for a fine-grained code."""
    return f"int(NOT contains({code}, '{TOPIC_MARKER.lower()}'))"


def _predict_codes(docs: DataFrame, scorer: LinearScorer) -> DataFrame:
    """Return up to two rows per document: its best topic and best fine-grained ``code``, each with its ``grade``."""
    scores_by_level = f"transform(array(0, 1), kind -> filter(scores, entry -> {_code_level_sql('entry.label')} = kind))"
    scored = scorer.score(bayes.scoring_postings(docs.select("doc_id", "words")))
    predictions = scored.selectExpr(
        "doc_id", f"posexplode_outer({scores_by_level}) AS (kind, scores)"
    ).select(
        "doc_id",
        "kind",
        best_label("scores").alias("code"),
        margin("scores").alias("lead"),
    )
    return predictions.withColumn(
        "grade",
        sum((col("lead") >= threshold).cast("int") for threshold in MARGIN_THRESHOLDS),
    ).drop("lead")


def fit_code_classifier(labelled: DataFrame) -> CodeClassifier:
    """Train on ``(doc_id, words, labels)`` with distinct lower-case codes. Articles without codes are ignored."""
    docs_with_codes = labelled.where("size(labels) > 0")
    is_held_out = pmod(xxhash64("doc_id"), HOLDOUT_MODULUS) == 0
    term_counts = bayes.count_instance_terms(
        explode_labels(docs_with_codes.where(~is_held_out))
    )
    scorer = bayes.fit_from_counts(term_counts, alpha=SMOOTHING).scorer

    lines = store(
        docs_with_codes.selectExpr(
            "doc_id",
            "labels",
            f"transform(labels, code -> {_code_level_sql('code')}) AS kinds",
        ),
        n_with_topic="count_if(array_contains(kinds, 0))",
        n_with_finer="count_if(array_contains(kinds, 1))",
    )
    n_lines_at_level = f"if(kind = 0, {lines.totals['n_with_topic']}L, {lines.totals['n_with_finer']}L)"
    true_codes = lines.frame.select(explode("labels").alias("code")).withColumn(
        "kind", expr(_code_level_sql("code"))
    )
    prevalence = store(
        true_codes.groupBy("kind", "code").agg(
            expr(f"(count(*) + 1) / ({n_lines_at_level} + 2) AS prevalence")
        )
    )
    holdout_predictions = (
        _predict_codes(docs_with_codes.where(is_held_out), scorer)
        .join(lines.frame, "doc_id")
        .where("array_contains(kinds, kind)")
    )
    holdout_counts = materialize(
        holdout_predictions.groupBy("kind", "grade", "code").agg(
            expr("count(*) AS n_tried"),
            expr("count_if(array_contains(labels, code)) AS n_right"),
        )
    )
    grade_precision = store(
        holdout_counts.groupBy("kind", "grade").agg(
            expr("(sum(n_right) + 1) / (sum(n_tried) + 2) AS usual")
        )
    )

    # A code that was never predicted on the holdout set falls back to the pooled precision of its grade.
    code_grade_pairs = prevalence.frame.selectExpr(
        "*", f"explode(sequence(0, {len(MARGIN_THRESHOLDS)})) AS grade"
    )
    stats = lookup_join(code_grade_pairs, grade_precision, ["kind", "grade"]).join(
        holdout_counts, ["kind", "grade", "code"], "left"
    )
    precision = f"(coalesce(n_right, 0) + {PRIOR_PSEUDO_COUNT} * usual) / (coalesce(n_tried, 0) + {PRIOR_PSEUDO_COUNT})"
    log_likelihood_ratios = stats.withColumn(
        "precision", expr(f"greatest({precision}, prevalence)")
    ).selectExpr(
        "code",
        "grade",
        "ln(precision / prevalence) AS if_present",
        "ln((1 - precision) / (1 - prevalence)) AS if_absent",
    )
    return CodeClassifier(scorer, store(log_likelihood_ratios))


def compute_code_evidence(docs: DataFrame, classifier: CodeClassifier) -> DataFrame:
    """Map ``(doc_id, words)`` to ``(doc_id, clues)``; see :data:`CLUES_SCHEMA`. The array is empty without evidence."""
    predictions = lookup_join(
        _predict_codes(docs, classifier.scorer),
        classifier.worth,
        ["code", "grade"],
        "left",
    )
    evidence_sql = "if(if_present IS NULL, NULL, struct(code, if_present, if_absent))"
    return predictions.groupBy("doc_id").agg(
        expr(f"sort_array(collect_list({evidence_sql})) AS clues")
    )
