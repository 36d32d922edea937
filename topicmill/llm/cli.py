"""Command-line interface for the corpus operators: ``python -m topicmill.llm COMMAND --help``.

Inputs are Parquet tables or the output of another command, so commands can be chained. Each run
publishes a new version of its output. If a run is interrupted, the previous version remains current.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from topicmill.cli import add_commands, run_command
from topicmill.jobs.tables import publish_table
from topicmill.llm import (
    byte_pairs,
    exact_dedup,
    language_id,
    lexical_search,
    neighbours,
    packing,
    periodic_runs,
    pii,
    quality,
    saved_models,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from topicmill.llm.periodic_runs import MIN_RUN_WORDS
from topicmill.llm.queries import (
    MAX_BIT_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    get_surrogate_secret,
)
from topicmill.sources.versions import resolve_input_path


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(resolve_input_path(spark, path))


def filter_quality(
    spark: SparkSession, documents: str, output: str, group_by: str = "lang,source"
) -> None:
    """Keep the documents that pass the quality thresholds of their group."""
    group_columns = [name for name in group_by.split(",") if name]
    publish_table(
        quality.drop_low_quality(_read_table(spark, documents), group_columns), output
    )


def drop_copies(spark: SparkSession, documents: str, output: str) -> None:
    """Deduplicate documents by exact text, keeping the smallest id in each group."""
    publish_table(exact_dedup.drop_copies(_read_table(spark, documents)), output)


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> None:
    """Remove near-duplicate documents using SimHash, keeping the smallest id in each cluster."""
    publish_table(
        simhash.drop_near_copies(
            _read_table(spark, documents), shingle_words, max_distance
        ),
        output,
    )


def replace_personal_data(spark: SparkSession, documents: str, output: str) -> None:
    """Replace PII with surrogate values, keyed by the spark.topicmill.surrogateSecret setting."""
    publish_table(
        pii.replace_entities(
            _read_table(spark, documents), get_surrogate_secret(spark)
        ),
        output,
    )


def train_languages(
    spark: SparkSession,
    documents: str,
    model: str,
    max_rows: int = language_id.MAX_ROWS,
) -> None:
    """Train and save a language identification model, using the lang column as labels."""
    saved_models.save_language_model(
        spark, language_id.train(_read_table(spark, documents), max_rows), model
    )


def identify_languages(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Predict each document's language using a saved model."""
    publish_table(
        language_id.identify(
            _read_table(spark, documents),
            saved_models.load_language_model(spark, model),
        ),
        output,
    )


def train_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    model: str,
    max_rows: int = toxicity.MAX_ROWS,
) -> None:
    """Train and save a toxicity classifier, using a (doc_id, toxic) table as labels."""
    fitted_model = toxicity.train(
        _read_table(spark, documents), _read_table(spark, labels), max_rows=max_rows
    )
    saved_models.save_toxicity_model(spark, fitted_model, model)


def score_toxicity(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Predict each document's toxicity probability using a saved model."""
    publish_table(
        toxicity.score(
            _read_table(spark, documents),
            saved_models.load_toxicity_model(spark, model),
        ),
        output,
    )


def shard(
    spark: SparkSession, documents: str, output: str, shards: int, key: str = "doc_id"
) -> None:
    """Write the documents as shards balanced by text size in bytes and ordered by a key column."""
    sharded_df = sharding.assign_shards(
        _read_table(spark, documents), shards, col(key), octet_length("text")
    )
    sharding.write_shards(sharded_df, output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str,
    end_id: int,
    window: int = SEQUENCE_TOKENS,
) -> None:
    """Pack the documents into training sequences, padded with the end token id."""
    pieces_df = packing.pack(_read_table(spark, documents), tokenizer, window, end_id)
    publish_table(packing.assemble_sequences(pieces_df, window, end_id), output)


def write_tokens(
    spark: SparkSession, documents: str, output: str, tokenizer: str, end_id: int
) -> None:
    """Write the documents' token ids as compressed files for random access."""
    token_files.write_token_files(
        _read_table(spark, documents), output, tokenizer, end_id
    )


def encode(spark: SparkSession, documents: str, output: str, ranks: str) -> None:
    """Encode each text as byte-level BPE token ids using a ranks file."""
    publish_table(byte_pairs.encode(_read_table(spark, documents), ranks), output)


def decode(spark: SparkSession, encoded: str, output: str, ranks: str) -> None:
    """Decode the ids column to bytes using a ranks file."""
    publish_table(byte_pairs.decode(_read_table(spark, encoded), ranks), output)


def collapse_runs(
    spark: SparkSession, documents: str, output: str, min_words: int = MIN_RUN_WORDS
) -> None:
    """Collapse consecutive repeats of words and passages to their first occurrence, and record their positions."""
    publish_table(
        periodic_runs.collapse_runs(_read_table(spark, documents), min_words), output
    )


def rank_documents(
    spark: SparkSession, documents: str, queries: str, output: str, count: int = 50
) -> None:
    """Retrieve the top-ranked documents for each query in a (query_id, text) table."""
    publish_table(
        lexical_search.rank_documents(
            _read_table(spark, documents), _read_table(spark, queries), count
        ),
        output,
    )


def index_embeddings(
    spark: SparkSession, embeddings: str, index: str, count: int = 10
) -> None:
    """Build and save an index of a (vec_id, embedding) table for finding up to --count nearest neighbours."""
    saved_models.save_vector_index(_read_table(spark, embeddings), index, k=count)


def add_embeddings(spark: SparkSession, embeddings: str, index: str) -> None:
    """Append a (vec_id, embedding) table to a saved index without re-encoding existing vectors."""
    saved_models.extend_vector_index(_read_table(spark, embeddings), index)


def find_neighbours(
    spark: SparkSession,
    index: str,
    queries: str,
    output: str,
    count: int = 10,
    audited: int = 0,
) -> None:
    """Find nearest neighbours for a (vec_id, embedding) table, optionally measuring recall on --audited rows."""
    vector_index = saved_models.load_vector_index(spark, index)
    queries_df = _read_table(spark, queries)
    publish_table(
        neighbours.nearest_neighbours(vector_index, queries_df, count), output
    )
    if audited:
        print(
            f"recall {neighbours.measure_recall(_read_table(spark, output), vector_index, queries_df, count, audited):.1%}"
        )


COMMANDS = {
    "filter-quality": filter_quality,
    "drop-copies": drop_copies,
    "drop-near-copies": drop_near_copies,
    "replace-personal-data": replace_personal_data,
    "train-languages": train_languages,
    "identify-languages": identify_languages,
    "train-toxicity": train_toxicity,
    "score-toxicity": score_toxicity,
    "shard": shard,
    "pack": pack,
    "write-tokens": write_tokens,
    "encode": encode,
    "decode": decode,
    "collapse-runs": collapse_runs,
    "rank-documents": rank_documents,
    "index-embeddings": index_embeddings,
    "add-embeddings": add_embeddings,
    "find-neighbours": find_neighbours,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="topicmill.llm", description="Prepare training data for language models."
    )
    add_commands(parser, COMMANDS)
    options = vars(parser.parse_args(argv))
    return run_command(COMMANDS[options.pop("command")], options.pop("master"), options)
