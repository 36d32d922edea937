"""Jobs that repair line files: realign labels, add missing ancestor codes and correct spelling in articles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from topicmill.archive import Archive
from topicmill.functions.labels import distinct_codes
from topicmill.jobs.line_files import read_documents
from topicmill.operators import realignment
from topicmill.operators.code_clues import (
    CodeClassifier,
    compute_code_evidence,
    fit_code_classifier,
)
from topicmill.operators.corrections import apply_corrections, propose_corrections
from topicmill.operators.hierarchy import add_ancestor_codes, learn_hierarchy
from topicmill.operators.words import to_documents
from topicmill.session import run_concurrently
from topicmill.sources.lines import read_indexed_lines, write_lines
from topicmill.sources.scratch import materialize
from topicmill.sources.tables import repartition_if_underparallelized
from topicmill.sources.versions import new_version

# Minimum confidence required to apply a spelling correction.
MIN_CONFIDENCE = 0.9


@dataclass(frozen=True)
class RepairResult:
    """The output of :func:`realign_labels`. ``folder`` contains the repaired ``labels`` file and these tables.

    :param assignments: each article's ``line_no`` with its ``label_line_no`` and ``label_line``, null if unmatched.
    :param shifts: ``(line_no, shift, change)`` wherever the line offset between the two files changes.
    :param set_aside: ``(label_line_no, label_line)`` of the label lines that match no article.
    :param doubtful: ``(line_no, label_line_no)`` of the low-confidence assignments, for manual review.
    """

    folder: str
    assignments: DataFrame
    shifts: DataFrame
    set_aside: DataFrame
    doubtful: DataFrame


def train_code_model(archive: Archive) -> CodeClassifier:
    """Fit a classifier that predicts label codes from text, using the archive's training tables."""
    return fit_code_classifier(
        to_documents(
            archive.texts("train_docs").join(
                archive.label_lists(distinct_codes), "doc_id"
            )
        )
    )


def realign_labels(
    spark: SparkSession,
    classifier: CodeClassifier,
    articles_path: str,
    labels_path: str,
    output_path: str,
) -> RepairResult:
    """Write a label file with one line per article, blank where the label line is missing, along with report tables.

    The order of the label lines is preserved, and a correctly aligned file is written unchanged.
    """
    articles, labels = run_concurrently(
        spark,
        lambda: read_indexed_lines(spark, articles_path),
        lambda: read_indexed_lines(spark, labels_path),
    )
    docs_df = to_documents(
        repartition_if_underparallelized(
            articles.frame.toDF("doc_id", "text"), articles.n_tasks
        )
    )
    segments_df = realignment.align_lines(
        compute_code_evidence(docs_df, classifier).toDF("line_no", "clues"),
        labels.frame,
    )

    pairs_df = realignment.explode_line_pairs(segments_df)
    label_lines_df = labels.frame.toDF("label_line_no", "label_line")
    line_numbers_df = spark.range(articles.n_lines).toDF("line_no")
    assignments_df = line_numbers_df.join(
        pairs_df.join(label_lines_df, "label_line_no"), "line_no", "left"
    )
    with new_version(spark, output_path) as folder:
        tables = run_concurrently(
            spark,
            lambda: materialize(assignments_df, f"{folder}/assignments"),
            lambda: materialize(
                realignment.shift_changes(segments_df), f"{folder}/shifts"
            ),
            lambda: materialize(
                label_lines_df.join(pairs_df, "label_line_no", "left_anti"),
                f"{folder}/set_aside",
            ),
            lambda: materialize(
                realignment.explode_line_pairs(segments_df.where("NOT is_sure")),
                f"{folder}/doubtful",
            ),
        )
        write_lines(tables[0], "label_line", f"{folder}/labels", order_by=["line_no"])
    return RepairResult(folder, *tables)


@dataclass(frozen=True)
class RewriteResult:
    """The path of a rewritten file, with line numbers preserved, and the ``changes`` table written alongside it."""

    lines: str
    changes: DataFrame


def complete_labels(
    spark: SparkSession, labels_path: str, output_path: str
) -> RewriteResult:
    """Rewrite a label file with missing ancestor codes added, using the ``hierarchy`` inferred from the file."""
    label_lines_df = read_indexed_lines(spark, labels_path).frame.toDF(
        "line_no", "label_line"
    )
    hierarchy = learn_hierarchy(label_lines_df)
    completed_df = materialize(add_ancestor_codes(label_lines_df, hierarchy))
    with new_version(spark, output_path) as folder:
        changes_df, _, _ = run_concurrently(
            spark,
            lambda: materialize(
                completed_df.where("size(added) > 0"), f"{folder}/changes"
            ),
            lambda: materialize(hierarchy.frame, f"{folder}/hierarchy"),
            lambda: write_lines(
                completed_df, "label_line", f"{folder}/labels", order_by=["line_no"]
            ),
        )
    return RewriteResult(f"{folder}/labels", changes_df)


def correct_articles(
    spark: SparkSession,
    articles_path: str,
    reference_path: str,
    output_path: str,
    min_confidence: float = MIN_CONFIDENCE,
) -> RewriteResult:
    """Rewrite an article file as cleaned words, applying high-confidence corrections for typos and missing spaces."""
    docs_df = read_documents(spark, articles_path)
    candidates_df = propose_corrections(docs_df, read_documents(spark, reference_path))
    accepted_df = candidates_df.where(
        (col("n_edits") > 0) & (col("confidence") >= min_confidence)
    )
    # Materialise before sorting: the sort samples its input, which would correct every article twice.
    corrected_df = materialize(
        apply_corrections(docs_df, accepted_df).select(
            "doc_id", array_join("words", " ").alias("text")
        )
    )
    with new_version(spark, output_path) as folder:
        changes_df = materialize(
            accepted_df.withColumnRenamed("doc_id", "line_no"), f"{folder}/changes"
        )
        write_lines(corrected_df, "text", f"{folder}/articles", order_by=["doc_id"])
    return RewriteResult(f"{folder}/articles", changes_df)
