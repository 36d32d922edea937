"""Export archive tables as headerless line files, the exchange format for corpora."""

from __future__ import annotations

from dataclasses import dataclass

from topicmill.archive import Archive
from topicmill.session import run_concurrently
from topicmill.sources.lines import write_lines


@dataclass(frozen=True)
class ClassifierFiles:
    """The four input paths of :func:`topicmill.jobs.line_files.classify_files`."""

    train_articles: str
    train_labels: str
    test_articles: str
    stop_words: str


def export_column(
    archive: Archive,
    table: str,
    column: str,
    folder: str,
    n_parts: int | None = None,
    in_order: bool = True,
) -> str:
    """Write one line per table row and return the path. Lines are sorted by ``doc_id`` if ``in_order`` is set."""
    path = f"{folder}/{table}"
    write_lines(
        archive.table(table),
        column,
        path,
        order_by=["doc_id"] if in_order else [],
        n_parts=n_parts,
    )
    return path


def export_word_list(archive: Archive, table: str, folder: str) -> str:
    """Write one line per entry of a word list, and return the path."""
    path = f"{folder}/{table}"
    write_lines(archive.table(table), "term", path)
    return path


def aligned_labels(archive: Archive, corpus: str) -> DataFrame:
    """Return ``(doc_id, label_line)`` by left joining the ``train`` or ``test`` articles to their labels."""
    return (
        archive.table(f"{corpus}_docs")
        .select("doc_id")
        .join(archive.table(f"{corpus}_labels"), "doc_id", "left")
    )


def export_aligned_labels(archive: Archive, folder: str, corpus: str = "train") -> str:
    """Write exactly one label line per article, blank if it is unlabelled, and return the path."""
    path = f"{folder}/{corpus}_labels"
    write_lines(
        aligned_labels(archive, corpus), "label_line", path, order_by=["doc_id"]
    )
    return path


def export_classifier_files(archive: Archive, folder: str) -> ClassifierFiles:
    """Write the training articles, their labels, the test articles and the stop list."""
    paths = run_concurrently(
        archive.spark,
        lambda: export_column(archive, "train_docs", "text", folder),
        lambda: export_aligned_labels(archive, folder),
        lambda: export_column(archive, "test_docs", "text", folder),
        lambda: export_word_list(archive, "stop_words", folder),
    )
    return ClassifierFiles(*paths)


def export_evaluation_files(archive: Archive, folder: str) -> tuple[str, str]:
    """Write the test labels and the saved predictions, aligned so that a line number identifies the same article.

    Articles present in only one of the tables are dropped, since they would misalign all subsequent lines.
    """
    joined_df = archive.table("test_labels").join(
        archive.table("saved_predictions"), "doc_id"
    )
    labels_path = f"{folder}/test_labels"
    predictions_path = f"{folder}/saved_predictions"
    run_concurrently(
        archive.spark,
        lambda: write_lines(joined_df, "label_line", labels_path, order_by=["doc_id"]),
        lambda: write_lines(
            joined_df, "prediction", predictions_path, order_by=["doc_id"]
        ),
    )
    return labels_path, predictions_path
