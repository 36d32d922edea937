"""Turn a raw corpus into packed training sequences: quality filter, exact and near dedup, PII replacement, packing.

Each stage takes a Spark session, the previous stage's output documents, and the tables directory.
Run as a script to write the sequences::

    spark-submit corpus_pipeline.py --tables hdfs:///corpus --output hdfs:///corpus/sequences
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from topicmill.jobs.tables import publish_table
from topicmill.llm import exact_dedup, packing, pii, pinned, quality, queries, simhash
from topicmill.session import get_broadcast_threshold, build_session
from topicmill.sources import filesystem
from topicmill.sources.scratch import IterationScratch, materialize
from topicmill.sources.tables import get_table_path
from topicmill.sources.versions import get_latest_version_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule for their language and source.

    Null and empty texts are dropped, and long texts are not truncated. A null language or source forms its own
    group. Duplicate rows get the same verdict, other columns pass through, and empty input gives empty output.
    """
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null text is treated as empty, long texts are compared in full, and null ids sort last. Duplicate rows
    are reduced to one, other columns pass through, and empty input gives empty output.
    """
    return exact_dedup.drop_copies(docs, exact_dedup.without_white_space, length)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster linked by similar SimHash fingerprints.

    Null texts and texts without words form one cluster, long texts are hashed in full, and null ids sort last.
    Duplicate rows are reduced to one, other columns pass through, and empty input gives empty output.
    """
    return simhash.drop_near_copies(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` to match the new text.

    All rows are kept, including duplicates and null ids. Null and empty texts are unchanged, and long texts
    are scanned in full. Other columns pass through, and empty input gives empty output.
    """
    replaced = pii.replace_entities(
        docs, queries.get_surrogate_secret(spark), with_spans=False
    )
    if "n_chars" not in docs.columns:
        return replaced
    n_chars = expr("if(text IS NULL OR n_chars IS NULL, n_chars, length(text))")
    return replaced.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their token chunks into sequences.

    A null or empty text yields only the end token, and a long text spans as many sequences as needed.
    Duplicate rows and null ids are packed too. Other columns are dropped, and empty input gives empty output.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii_surrogates", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized under ``spark.checkpoint.dir``, so losing an executor only reruns its own
    tasks. Once a stage completes, the previous stage's tables are deleted. If the corpus is so large that its filter
    results might not be broadcast, it is written with ``pinned.pin``, so no stage after the first shuffles it.
    """
    docs = queries.read_documents(spark, sf_dir)
    scratch = IterationScratch(spark)
    is_large = filesystem.get_total_bytes(
        spark, get_table_path(sf_dir, "documents")
    ) > get_broadcast_threshold(spark)
    checkpoint = pinned.pin if is_large else materialize
    for _, stage in STAGES:
        with scratch.step():
            docs = checkpoint(stage(spark, docs, sf_dir))
    return pinned.drop_address_columns(docs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and publish the padded sequences as a new version of the output table."""
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder that receives the sequences"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    chunks = run(spark, args.tables)
    publish_table(
        packing.assemble_sequences(
            chunks, queries.SEQUENCE_TOKENS, queries.SEQUENCE_END_ID
        ),
        args.output,
    )
    print(f"Wrote {get_latest_version_path(spark, args.output)}")


if __name__ == "__main__":
    main()
