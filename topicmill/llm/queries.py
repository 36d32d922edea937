"""Predefined reports that apply each operator to a full table in a directory, usually ``documents``.

Reports return digests instead of token ids so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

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
    sharding,
    simhash,
    token_files,
    toxicity,
)
from topicmill.llm.batches import text_bytes
from topicmill.llm.tokens import ID, resolve_vocabulary_path
from topicmill.sources.scratch import new_scratch_path
from topicmill.sources.tables import (
    count_busy_tasks,
    repartition_if_underparallelized,
    get_table_path,
)

TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 0
FILE_END_ID = 2
N_SHARDS = 24
# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD = 8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
N_RANKED_DOCUMENTS = 50
N_NEIGHBOURS = 10
# Embeddings whose id is a multiple of this value are used as queries.
QUERY_ID_STEP = 100
SURROGATE_SECRET_SETTING = "spark.topicmill.surrogateSecret"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few files to use all cores."""
    docs = spark.read.parquet(get_table_path(tables_dir, "documents"))
    return repartition_if_underparallelized(
        docs, count_busy_tasks(spark, tables_dir, "documents")
    )


def get_surrogate_secret(spark: SparkSession) -> str | None:
    """Return the secret used to generate PII surrogates, or ``None`` if it is not configured."""
    return spark.conf.get(SURROGATE_SECRET_SETTING, None)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece with a checksum and, last, its token ids."""
    pieces_df = packing.pack(
        docs, resolve_vocabulary_path(TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece within the 1,024-token training sequences."""
    return pack_documents(read_documents(spark, tables_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    verdicts_df = quality.evaluate_quality(read_documents(spark, tables_dir))
    return verdicts_df.select(
        *columns, array_join("broken_rules", ",").alias("broken_rules")
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace. The longest text in a group is marked as kept."""

    def digest(content: Column) -> list[Column]:
        return [sha2(content, 256).alias("text_sha256")]

    docs = read_documents(spark, tables_dir)
    return exact_dedup.find_duplicates(
        docs, exact_dedup.without_white_space, length, describe=digest
    ).drop("row_key")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes, ordered by text hash so that duplicates are adjacent."""
    records_df = read_documents(spark, tables_dir).select(
        "doc_id",
        (octet_length(text_bytes()).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        xxhash64(text_bytes()).alias("text_hash"),
        lit("bytes").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        records_df, N_SHARDS, col("text_hash"), col("size")
    )
    return sharded_df.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, tables_dir)
    is_held_out = _in_fold(1, 3)
    predictions_df = language_id.identify(
        docs, language_id.train(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    components_df = simhash.find_near_duplicates(
        read_documents(spark, tables_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    ).drop("row_key")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's position and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, tables_dir),
        output_path,
        resolve_vocabulary_path(TOKENIZER),
        FILE_END_ID,
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the documents from training."""
    docs = read_documents(spark, tables_dir)
    is_held_out = _in_fold(0, 5)
    labels_df = spark.read.parquet(get_table_path(tables_dir, "labels")).where(
        ~is_held_out
    )
    scores_df = toxicity.score(docs, toxicity.train(docs, labels_df))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their positions."""
    return pii.replace_entities(
        read_documents(spark, tables_dir).select("doc_id", "text"),
        get_surrogate_secret(spark),
    )


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count and digest of each document's byte-level BPE ids, and the digest of the decoded text."""
    round_trip_df = byte_pairs.encode(
        read_documents(spark, tables_dir),
        resolve_vocabulary_path(TOKEN_RANKS),
        and_decode=True,
    )
    return round_trip_df.selectExpr(
        "doc_id",
        f"octet_length(ids) DIV {ID.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each ``benchmark`` item, to reveal possible contamination."""
    queries_df = spark.read.parquet(get_table_path(tables_dir, "benchmark")).selectExpr(
        "item_id AS query_id", "text"
    )
    ranked_df = lexical_search.rank_documents(
        read_documents(spark, tables_dir), queries_df, N_RANKED_DOCUMENTS
    )
    return ranked_df.withColumnRenamed("query_id", "item_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth vector in ``embeddings``, with the distance as ``score``."""
    vectors = spark.read.parquet(get_table_path(tables_dir, "embeddings"))
    index = neighbours.build_index(vectors, N_NEIGHBOURS)
    queries_df = vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.nearest_neighbours(
        index, queries_df, N_NEIGHBOURS
    ).withColumnRenamed("distance", "score")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of all runs and the collapsed text."""
    sort_keys = "transform(runs, run -> struct(-run.length AS shortness, run.start, run.period, run.length))"
    runs_csv = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    collapsed_df = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    return collapsed_df.withColumn("longest", expr(f"array_min({sort_keys})")).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        expr(f"sha2({runs_csv}, 256) AS runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )
