"""Classifier variants: one-vs-rest, complement naive Bayes, per-group models, TF-IDF weights and nearest centroid."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    expr,
    log,
    posexplode,
)

from topicmill.functions.expressions import sql_list
from topicmill.functions.scores import best, best_label, rank_scores
from topicmill.operators import bayes, tfidf
from topicmill.operators.bayes import NaiveBayes
from topicmill.operators.joins import lookup_join
from topicmill.operators.labels import explode_labels
from topicmill.operators.linear import LinearScorer, collect_classes, group_by_term
from topicmill.operators.words import document_term_counts, build_instance_postings
from topicmill.sources.scratch import SizedFrame, store

# Sentinel label for a class containing every training document. Real labels are never empty.
ALL_DOCUMENTS_LABEL = ""

# Log odds up to this value are treated as floating-point error around zero.
LOG_ODDS_TOLERANCE = 1e-9


def fit_one_vs_rest(docs: DataFrame) -> tuple[NaiveBayes, DataFrame]:
    """Count ``(labels, words)`` documents once under each distinct label, and once under :data:`ALL_DOCUMENTS_LABEL`.

    The counts of each label's negative class then follow by subtraction. Returns the model and its
    real classes, with the totals ``all_docs`` and ``all_tokens``. Unlabelled documents are excluded.
    """
    exploded_labels = explode(
        array_append(array_distinct("labels"), ALL_DOCUMENTS_LABEL)
    )
    model = bayes.fit(
        docs.where("size(labels) > 0").select("words", exploded_labels.alias("label"))
    )
    totals = model.classes.selectExpr(
        "struct(max(n_docs) AS all_docs, max(n_tokens) AS all_tokens)"
    ).scalar()
    classes = model.classes.where(col("label") != ALL_DOCUMENTS_LABEL).withColumn(
        "overall", totals
    )
    return model, classes.select("*", "overall.*").drop("overall")


def tag_documents(training_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Classify one-vs-rest for each label, and return ``(doc_id, label, log_odds)`` for each positive prediction."""
    model, classes = fit_one_vs_rest(training_docs)
    offsets = classes.where("n_docs < all_docs").selectExpr(
        "label",
        "ln(n_docs / (all_docs - n_docs)) AS intercept",
        "ln(try_divide(all_tokens - n_tokens + vocab_size, n_tokens + vocab_size)) AS per_word",
    )
    class_count = "coalesce(counts[{label}], 0)"
    scorer = LinearScorer(
        model.words,
        f"ln(({class_count} + 1) / (counts['{ALL_DOCUMENTS_LABEL}'] - {class_count} + 1))",
        offsets,
    )
    log_odds = scorer.score(bayes.scoring_postings(docs)).selectExpr(
        "doc_id", "inline(scores) AS (label, log_odds)"
    )
    return log_odds.where(col("log_odds") > LOG_ODDS_TOLERANCE)


def score_by_complement(docs: DataFrame, model: NaiveBayes) -> DataFrame:
    """Score documents with complement naive Bayes (Rennie, Shih, Teevan and Karger, 2003).

    A class scores higher the worse the words fit all *other* classes. The complements are more balanced
    in size than the classes, so a small class is estimated as well as a large one.
    """
    complement_tokens = model.classes.agg(F.sum("n_tokens")).scalar() - col("n_tokens")
    offsets = model.classes.where("vocab_size > 0").withColumns(
        {
            "intercept": expr("ln(n_docs / n_instances)"),
            "per_word": log(complement_tokens + col("vocab_size")),
        }
    )
    words = model.words.select("term", "counts", total=bayes.TOTAL_COUNT)
    scorer = LinearScorer(
        words, "-ln(total - coalesce(counts[{label}], 0) + 1)", offsets
    )
    return scorer.score(bayes.scoring_postings(docs))


def suggest_labels(
    docs: DataFrame, model: NaiveBayes, k: int, decimals: int = 6
) -> DataFrame:
    """Return each document's top ``k`` classes as ``(doc_id, label_rank, label, score)``."""
    top_k = F.slice(rank_scores("scores", decimals), 1, k)
    scored = bayes.score_documents(docs, replace(model, needs_words=False))
    entries = scored.select("doc_id", posexplode(top_k).alias("position", "entry"))
    return entries.selectExpr(
        "doc_id", "position + 1 AS label_rank", "entry.label", "entry.score"
    )


def predict_per_group(
    instances: DataFrame, docs: DataFrame, group_col: str, decimals: int = 6
) -> DataFrame:
    """Predict each document with the model for its ``group_col`` value. Null is treated as its own group.

    All models are trained in one pass and share one table, so a large group is distributed across the
    cluster like the whole corpus would be. ``prediction`` is null if the group has no training words.
    """
    model_key = f"coalesce(concat('=', {group_col}), '') AS model_key"
    model = bayes.fit(instances.selectExpr("label", "words", model_key), ["model_key"])
    instance_counts = model.table.frame.where("term IS NULL")
    group_sizes = store(
        instance_counts.selectExpr("model_key", f"{bayes.TOTAL_COUNT} AS n_instances")
    )
    scored = bayes.score_documents(docs.selectExpr("doc_id", "words", model_key), model)
    return lookup_join(scored, group_sizes, ["model_key"], "left").select(
        "doc_id",
        expr(f"if(model_key = '', NULL, substr(model_key, 2)) AS {group_col}"),
        expr("coalesce(n_instances, 0) AS n_instances"),
        best_label("scores", decimals).alias("prediction"),
    )


def _with_word_weight(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", "1 / greatest(size(words), 1) AS share")


def fit_tfidf_weighted(
    instances: DataFrame, idf: SizedFrame, alpha: float
) -> NaiveBayes:
    """Train on TF-IDF weights instead of counts. The IDF is applied after aggregation, not to every posting."""
    postings = build_instance_postings(_with_word_weight(instances)).selectExpr(
        "*", "if(term IS NULL, 1, share) AS tf"
    )
    tf_sums = lookup_join(
        bayes.class_term_counts(postings, weight="tf"),
        idf.select("term", "idf"),
        ["term"],
        "left",
    )
    return bayes.fit_from_counts(
        tf_sums.withColumn("term_count", expr("term_count * coalesce(idf, 1)")),
        alpha=alpha,
    )


def score_tfidf_weighted(
    docs: DataFrame, model: NaiveBayes, idf: SizedFrame
) -> DataFrame:
    """Score documents with a :func:`fit_tfidf_weighted` model. Words of any length count; unknown ones have weight 0."""
    term_counts = document_term_counts(_with_word_weight(docs), keep_wordless=True)
    postings = lookup_join(term_counts, tfidf.idf_by_term(idf), ["term"], "left")
    weighted = postings.selectExpr("*", "term_count * share * idf AS value").drop(
        "term_count", "share", "idf"
    )
    return replace(model, needs_words=False).scorer.score(weighted)


def predict_nearest_centroid(
    corpus: DataFrame, label_lists: DataFrame, docs: DataFrame
) -> DataFrame:
    """Predict the class with the nearest centroid (mean unit TF-IDF vector), and report the cosine ``similarity``.

    If no similarity is positive, ``prediction`` is null and ``similarity`` is 0.
    """
    corpus = tfidf.fingerprinted(corpus)
    docs = tfidf.fingerprinted(docs)
    vector_space = tfidf.vector_space(corpus)
    instances = tfidf.unit_postings(corpus, vector_space).join(
        explode_labels(label_lists), "doc_id"
    )
    sums = instances.groupBy("label", "term").agg(F.sum("value").alias("total"))
    centroids = store(group_by_term(sums, "total", "sums"))
    norms = collect_classes(
        centroids.frame.selectExpr("explode(sums)")
        .groupBy("key")
        .agg(expr("sqrt(sum(value * value))"))
    )
    norm_sql = f"map({', '.join(map(sql_list, norms))})[{{label}}]"
    scorer = LinearScorer(
        centroids,
        f"sums[{{label}}] / {norm_sql}",
        [(label, 0.0, 0.0) for label, _ in norms],
    )

    scored = scorer.score(tfidf.unit_postings(docs, vector_space), ["doc_id"])
    nearest = scored.select("doc_id", best("scores").alias("nearest"))
    return (
        docs.select("doc_id")
        .join(nearest, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "if(nearest.score > 0, nearest.label, NULL) AS prediction",
            "coalesce(nearest.score, 0) AS similarity",
        )
    )
