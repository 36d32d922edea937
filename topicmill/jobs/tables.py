"""Jobs that transform DataFrames of articles into Parquet tables. Each writes a new version of its output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicmill.archive import Archive
from topicmill.functions.scores import best
from topicmill.functions.text import tokenize
from topicmill.operators import bayes, tfidf
from topicmill.operators.audit import audit_alignment
from topicmill.session import run_concurrently
from topicmill.sources.scratch import materialize, store
from topicmill.sources.tables import validate_table_schemas, corpus_from_rows
from topicmill.sources.versions import get_latest_version_path, new_version

Corpus = DataFrame | Iterable[Sequence]

PRIORS_SCHEMA = "label string, n_docs bigint, n_tokens bigint, n_instances bigint, vocab_size bigint, prior double"
LIKELIHOODS_SCHEMA = "label string, term string, term_count bigint, prob double"


def publish_table(df: DataFrame, output: str) -> DataFrame:
    """Write ``df`` as a new version of a single-table output, and return the written table."""
    with new_version(df.sparkSession, output) as folder:
        return materialize(df, folder)


def write_tfidf(docs_df: DataFrame, output: str, raw_tokens: bool = False) -> DataFrame:
    """Write the ``term_frequencies``, ``idf`` and ``weights`` tables for ``(doc_id, words)``, and return ``weights``.

    Each table is computed from the previous one, so the texts are tokenised only once. With ``raw_tokens``,
    the input is ``(doc_id, text)`` and is not cleaned, so case, digits and punctuation are preserved.
    """
    postings_df = (
        tfidf.raw_term_frequency(docs_df)
        if raw_tokens
        else tfidf.term_frequency(docs_df)
    )
    with new_version(docs_df.sparkSession, output) as folder:
        tf_df = materialize(postings_df, f"{folder}/term_frequencies")
        idf = store(tfidf.idf_of_postings(tf_df, docs_df), f"{folder}/idf")
        weights_df = tfidf.join_tf_idf(tf_df, idf).select(
            "term", "doc_id", "tf", "idf", "tfidf"
        )
        return materialize(weights_df, f"{folder}/weights")


def _tokenize_corpus(spark: SparkSession, corpus: Corpus) -> DataFrame:
    texts_df = (
        corpus if isinstance(corpus, DataFrame) else corpus_from_rows(spark, corpus)
    )
    return texts_df.withColumn("words", tokenize("text"))


def write_likelihood_tables(
    spark: SparkSession, train_corpus: Corpus, output: str
) -> str:
    """Write the ``priors`` and ``likelihoods`` tables for whitespace-tokenised, uncleaned text.

    ``train_corpus`` is a DataFrame or an iterable of ``(doc_id, text, label)`` rows. Unlabelled rows are ignored.
    """
    model = bayes.fit(_tokenize_corpus(spark, train_corpus).where("label IS NOT NULL"))
    with new_version(spark, output) as folder:
        run_concurrently(
            spark,
            lambda: bayes.class_priors(model).write.parquet(f"{folder}/priors"),
            lambda: bayes.term_likelihoods(model).write.parquet(
                f"{folder}/likelihoods"
            ),
        )
    return folder


def classify_with_likelihood_tables(
    spark: SparkSession, corpus: Corpus, tables_path: str
) -> DataFrame:
    """Return ``(doc_id, prediction, score)`` using only the tables written by :func:`write_likelihood_tables`."""
    folder = get_latest_version_path(spark, tables_path)
    scored_df = bayes.score_from_likelihoods(
        _tokenize_corpus(spark, corpus).select("doc_id", "words"),
        spark.read.schema(PRIORS_SCHEMA).parquet(f"{folder}/priors"),
        spark.read.schema(LIKELIHOODS_SCHEMA).parquet(f"{folder}/likelihoods"),
    )
    return bayes.predict_from_scores(scored_df, score=best("scores")["score"])


def audit_inputs(archive: Archive, output: str) -> DataFrame:
    """Validate the training and test tables, then write and return the findings as ``(corpus, doc_id, problem)``."""
    corpora = ("train", "test")
    validate_table_schemas(
        archive.spark,
        archive.folder,
        [f"{name}_{kind}" for name in corpora for kind in ("docs", "labels")],
    )
    findings = (
        audit_alignment(
            archive.texts(f"{name}_docs"), archive.table(f"{name}_labels")
        ).select(lit(name).alias("corpus"), "*")
        for name in corpora
    )
    return publish_table(reduce(DataFrame.union, findings), output)
