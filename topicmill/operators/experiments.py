"""Compare classifier variants, aggregating the training data only once regardless of the number of variants.

``instances`` are ``(doc_id, label, words)``, ``docs`` are ``(doc_id, words)``, and ``truth`` is
``(doc_id, label_line)``. No documents are evaluated for a variant that has no training words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, get, lit

from topicmill.functions.expressions import sql_list, string_array
from topicmill.functions.labels import RIGHT, SKIPPED, TOPIC_MARKER, training_topics
from topicmill.operators import bayes, holdout
from topicmill.operators.bayes import NaiveBayes
from topicmill.operators.counts import rank_words
from topicmill.operators.evaluation import count_verdict, judge
from topicmill.operators.joins import lookup_join
from topicmill.operators.words import explode_words
from topicmill.sources.scratch import SizedFrame, materialize, store
from topicmill.sources.tables import frame_from_rows


def _build_accuracy_report(
    scored: DataFrame,
    truth: DataFrame,
    variants: DataFrame,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one accuracy row per row of ``variants``, including the per-variant model ``sizes`` if given."""
    keys = variants.columns
    dfs = [
        variants,
        judge(truth, bayes.predict_from_scores(scored)).select(*keys, "verdict"),
        *([] if sizes is None else [sizes]),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return (
        combined.groupBy(*keys)
        .agg(
            *(
                expr(f"coalesce(max({name}), 0) AS {name}")
                for name in combined.drop(*keys, "verdict").columns
            ),
            expr(f"count_if(verdict != '{SKIPPED}') AS n_judged"),
            count_verdict(RIGHT).alias("n_right"),
        )
        .selectExpr("*", "try_divide(n_right, n_judged) AS accuracy")
    )


def _create_variants_df(df: DataFrame, schema: str, values: Sequence) -> DataFrame:
    return frame_from_rows(df.sparkSession, [(value,) for value in values], schema)


def with_fold(df: DataFrame, n_folds: int) -> DataFrame:
    """Add a ``fold`` column, computed as ``doc_id`` modulo ``n_folds``."""
    return df.selectExpr("*", f"int(pmod(doc_id, {n_folds})) AS fold")


def _to_training_instances(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(
        *columns, "words", explode(training_topics("label_line")).alias("label")
    )


def cross_validate(docs: DataFrame, n_folds: int) -> DataFrame:
    """Compute accuracy on each ``fold`` of ``(doc_id, words, label_line)``, training on the other folds."""
    docs = materialize(
        with_fold(docs.where(col("label_line").contains(TOPIC_MARKER)), n_folds)
    )
    model = holdout.pool_other_slices(
        bayes.fit(_to_training_instances(docs, "fold"), ["fold"])
    )
    scored = bayes.score_documents(docs.drop("label_line"), model)
    return _build_accuracy_report(
        scored, docs, _create_variants_df(docs, "fold int", range(n_folds))
    )


def backtest(docs: DataFrame, period: str) -> DataFrame:
    """Compute accuracy for each period of ``(doc_id, period, words, label_line)``, training on all earlier periods.

    Periods with no earlier training words are omitted.
    """
    docs = materialize(docs)
    model = holdout.pool_earlier_slices(
        bayes.fit(_to_training_instances(docs, period), [period]), docs
    )
    sizes = model.classes.where("vocab_size > 0").select(period, "n_instances")
    scored = bayes.score_documents(docs.select("doc_id", period, "words"), model)
    return _build_accuracy_report(scored, docs, sizes.select(period), sizes)


def learning_curve(
    instances: DataFrame, docs: DataFrame, truth: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute accuracy for each ``train_percent`` of the training documents, sampled by ``doc_id`` modulo 100."""
    first_step_sql = f"array_min(filter(array({sql_list(percents)}), p -> pmod(doc_id, 100) < p)) AS step"
    report = growing_training_set(
        instances.selectExpr("*", first_step_sql), docs, truth, percents
    )
    return report.withColumnRenamed("step", "train_percent")


def growing_training_set(
    instances: DataFrame, docs: DataFrame, truth: DataFrame, steps: Sequence[int]
) -> DataFrame:
    """Compute ``n_instances`` and accuracy at each ``step``, training on all instances up to and including it."""
    steps_sql = f"array({sql_list(steps)})"
    counts_by_first_step = bayes.count_instance_terms(instances, ["step"])
    expanded_counts = counts_by_first_step.withColumn(
        "step", expr(f"explode(filter({steps_sql}, later -> later >= step))")
    )
    model = bayes.fit_from_counts(
        bayes.class_term_counts(expanded_counts, ["step"], weight="term_count"),
        ["step"],
    )
    scored = bayes.score_documents(
        docs.selectExpr("*", f"explode({steps_sql}) AS step"), model
    )
    return _build_accuracy_report(
        scored,
        truth,
        _create_variants_df(docs, "step int", steps),
        model.classes.select("step", "n_instances"),
    )


def smoothing_sweep(
    model: NaiveBayes, docs: DataFrame, truth: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    """Compute accuracy for each additive smoothing parameter ``alpha``, used in place of add-one smoothing."""
    alphas = [float(alpha) for alpha in alphas]
    explode_alphas_sql = f"explode(array({sql_list(alphas)})) AS alpha"
    smoothed_models = replace(
        model,
        classes=model.classes.selectExpr("*", explode_alphas_sql),
        keys=["alpha"],
        alpha="alpha",
    )
    scored = smoothed_models.scorer.score(
        bayes.scoring_postings(docs),
        fan_out=lambda df: df.selectExpr("*", explode_alphas_sql),
    )
    return _build_accuracy_report(
        scored, truth, _create_variants_df(docs, "alpha double", alphas)
    )


def _build_pruned_models(
    model: NaiveBayes, term_table: DataFrame, n_steps: int
) -> NaiveBayes:
    """Build one model per vocabulary pruning ``step``.

    ``term_table`` is the model's table plus ``dropped_at``, the step at which each word is pruned, if any. Pruning
    a word doesn't affect other words' counts, so all steps share the table and differ only in their totals.
    """
    retained_terms = _expand_pruning_steps(term_table, n_steps).where(
        "term IS NULL OR is_kept"
    )
    return replace(
        model,
        classes=materialize(bayes.class_stats(retained_terms, ["step"])),
        keys=["step"],
    )


def _expand_pruning_steps(df: DataFrame, n_steps: int) -> DataFrame:
    expanded = df.selectExpr("*", f"explode(sequence(0, {n_steps - 1})) AS step")
    return expanded.selectExpr(
        "*", "coalesce(step < dropped_at, true) AS is_kept"
    ).drop("dropped_at")


def _score_pruning_steps(
    model: NaiveBayes,
    postings: DataFrame,
    drop_steps: SizedFrame,
    n_steps: int,
    unlisted_dropped_at: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Score postings at each vocabulary pruning ``step``, pruning the same terms in training and scoring.

    ``drop_steps`` maps each ``term`` to the step it is ``dropped_at``. Returns the scored documents and each
    step's ``vocab_size``.
    """

    def with_dropped_at(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, drop_steps, ["term"], "left")
        return joined.withColumn(
            "dropped_at", coalesce("dropped_at", lit(unlisted_dropped_at))
        )

    def fan_out(df: DataFrame) -> DataFrame:
        return (
            _expand_pruning_steps(df, n_steps)
            .withColumn("value", expr("if(is_kept, value, 0)"))
            .drop("is_kept")
        )

    pruned_models = _build_pruned_models(
        model, with_dropped_at(model.table.frame), n_steps
    )
    return pruned_models.scorer.score(
        with_dropped_at(postings), fan_out=fan_out
    ), pruned_models.classes.select("step", "vocab_size")


def pruning_sweep(
    model: NaiveBayes, docs: DataFrame, truth: DataFrame, min_counts: Sequence[int]
) -> DataFrame:
    """Compute vocabulary size and accuracy using only the words that occur at least ``min_count`` times."""
    thresholds_sql = f"array({sql_list(sorted(min_counts))})"
    drop_steps = model.words.select("term", total=bayes.TOTAL_COUNT).select(
        "term",
        dropped_at=f"size(filter({thresholds_sql}, min_count -> total >= min_count))",
    )
    postings = bayes.scoring_postings(docs)
    scored, sizes = _score_pruning_steps(
        model, postings, drop_steps, len(min_counts), unlisted_dropped_at=0
    )
    report = _build_accuracy_report(
        scored,
        truth,
        _create_variants_df(docs, "step int", range(len(min_counts))),
        sizes,
    )
    return report.selectExpr(f"{thresholds_sql}[step] AS min_count", "*").drop("step")


def preprocessing_ablation(
    model: NaiveBayes,
    docs: DataFrame,
    truth: DataFrame,
    stop_lists: Mapping[str, DataFrame],
    min_lengths: Sequence[int],
) -> DataFrame:
    """Compute accuracy for each combination of ``stop_list`` and minimum scored word length, ``min_length``.

    The model and the documents must not have had any words filtered out. Stop lists are cumulative:
    each is applied on top of the previous ones.
    """
    steps = range(len(stop_lists))
    stop_word_dfs = (
        stop_words.selectExpr("term", f"{step} AS step")
        for step, stop_words in zip(steps, stop_lists.values())
    )
    drop_steps = store(
        reduce(DataFrame.union, stop_word_dfs)
        .groupBy("term")
        .agg(F.min("step").alias("dropped_at"))
    )

    explode_lengths_sql = f"explode(array({sql_list(min_lengths)})) AS min_length"
    postings = explode_words(docs, keep_wordless=True).selectExpr(
        "*", explode_lengths_sql
    )
    postings = postings.selectExpr("*", "if(length(term) >= min_length, 1, 0) AS value")
    scored, sizes = _score_pruning_steps(model, postings, drop_steps, len(steps))

    variants = frame_from_rows(
        docs.sparkSession, product(steps, min_lengths), "step int, min_length int"
    )
    report = _build_accuracy_report(
        scored, truth, variants, sizes.selectExpr("*", explode_lengths_sql)
    )
    return report.select(
        get(string_array(stop_lists), "step").alias("stop_list"), "*"
    ).drop("step")


def tune_stop_list(
    model: NaiveBayes,
    docs: DataFrame,
    truth: DataFrame,
    words_per_step: int,
    max_steps: int,
    keep_percent: int,
) -> DataFrame:
    """Add the most frequent words to the stop list in steps, until too few predictions remain correct.

    Step 0 is the baseline model. Each row has a ``step``, its ``added_terms``, its accuracy, and ``holds``,
    which is true if its number of correct predictions is at least ``keep_percent`` of the baseline's. The
    first step that fails this check is the last one returned. Removing a word doesn't change the frequency
    of the others, so all steps are known in advance and are scored in one pass.
    """
    term_counts = model.words.frame.selectExpr(
        "term", f"{bayes.TOTAL_COUNT} AS term_count"
    )
    candidates = store(
        rank_words(term_counts, words_per_step * max_steps).selectExpr(
            "term",
            "word_rank",
            f"int((word_rank - 1) DIV {words_per_step} + 1) AS dropped_at",
        )
    )
    drop_steps = candidates.select("term", "dropped_at")
    scored, _ = _score_pruning_steps(
        model, bayes.scoring_postings(docs), drop_steps, max_steps + 1
    )
    added_terms = candidates.frame.groupBy(col("dropped_at").alias("step")).agg(
        expr("sort_array(collect_list(struct(word_rank, term))).term AS added_terms")
    )
    report = _build_accuracy_report(
        scored, truth, _create_variants_df(docs, "step int", range(max_steps + 1))
    ).join(added_terms, "step", "left")
    stored_report = store(report, baseline="max(if(step = 0, n_right, 0))")

    results = stored_report.frame.withColumns(
        {
            "added_terms": expr("coalesce(added_terms, array())"),
            "holds": col("n_right") * 100
            >= keep_percent * stored_report.totals["baseline"],
        }
    )
    last_step = results.selectExpr(f"min(if(holds, {max_steps}, step))").scalar()
    return results.where(col("step") <= last_step)
