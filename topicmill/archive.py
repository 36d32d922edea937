"""Load a directory of archive tables as the input DataFrames used by jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from topicmill.functions.labels import training_topics
from topicmill.operators import bayes
from topicmill.operators.bayes import NaiveBayes
from topicmill.operators.labels import attach_labels
from topicmill.operators.words import WordList, to_documents
from topicmill.sources import filesystem
from topicmill.sources.tables import (
    count_busy_tasks,
    read_table,
    repartition_if_underparallelized,
    get_table_path,
)

LabelParser = Callable[[str], Column]


class Archive:
    """Reader for the tables in :data:`topicmill.sources.tables.SCHEMAS`. Only the tables a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._busy_tasks = cache(partial(count_busy_tasks, spark, folder))

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.folder, name)

    def stored_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return filesystem.get_total_bytes(self.spark, get_table_path(self.folder, name))

    @cached_property
    def stop_list(self) -> WordList:
        """The standard stop word list."""
        return WordList(self.table("stop_words"))

    def texts(self, name: str, *columns: str) -> DataFrame:
        """Return ``(doc_id, text)`` plus ``columns`` from an article table, repartitioned for tokenisation if needed."""
        return repartition_if_underparallelized(
            self.table(name).select("doc_id", *columns, "text"), self._busy_tasks(name)
        )

    def documents(self, name: str, *columns: str) -> DataFrame:
        """Return ``(doc_id, words)`` plus ``columns`` from an article table, with standard stop words removed."""
        return to_documents(self.texts(name, *columns), self.stop_list)

    def label_lists(self, parse: LabelParser = training_topics) -> DataFrame:
        """Return ``(doc_id, labels)`` for the training set."""
        return self.table("train_labels").select(
            "doc_id", parse("label_line").alias("labels")
        )

    def labelled_documents(self) -> DataFrame:
        """Return ``(doc_id, labels, words)`` for each training article that has a label line."""
        return to_documents(
            self.texts("train_docs").join(self.label_lists(), "doc_id"), self.stop_list
        )

    def instances(
        self, *columns: str, parse: LabelParser = training_topics
    ) -> DataFrame:
        """Return ``(doc_id, words, label)`` plus ``columns``, with one row per label of each training article."""
        return attach_labels(
            self.texts("train_docs", *columns), self.label_lists(parse), self.stop_list
        )

    def tally(self) -> DataFrame:
        """Aggregate the training instances into the counts used to fit or save a model."""
        return bayes.count_instance_terms(self.instances())

    def train(self) -> NaiveBayes:
        """Train the topic classifier."""
        return bayes.fit_from_counts(self.tally())
