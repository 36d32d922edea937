"""Single-pass summaries whose memory usage and shuffle size are independent of the vocabulary size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    spark_partition_id,
)

from topicmill.functions.expressions import sql_list
from topicmill.operators.words import explode_words
from topicmill.sources.tables import frame_from_rows

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
REGISTER_BITS = 14

# A frequent-items sketch that tracks m items overcounts by at most FREQUENT_ITEMS_ERROR / m of the total count.
FREQUENT_ITEMS_ERROR = 3.5

# Per-task sketches are pre-merged in this many groups so that no single task receives all of them.
MERGE_GROUPS = 256


def estimate_vocabulary(docs: DataFrame, group_col: str) -> DataFrame:
    """Return the exact word count ``n_words`` and approximate distinct count ``approx_terms`` per ``group_col``.

    An additional row, flagged by ``is_total``, holds the overall totals.
    """
    partial_sketches = (
        explode_words(docs.select(group_col, "words"), keep_wordless=True)
        .groupBy(group_col, (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("term").alias("n_words"),
            hll_sketch_agg("term", REGISTER_BITS).alias("sketch"),
        )
    )
    merge_aggs = [
        expr("coalesce(sum(n_words), 0) AS n_words"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    per_group = partial_sketches.groupBy(group_col).agg(*merge_aggs)
    # Union the sketch with itself: its estimate depends on input order until it is merged with a populated sketch.
    estimate_sql = "hll_sketch_estimate(hll_union(sketch, sketch))"
    return (
        per_group.withColumn("is_total", lit(False))
        .unionByName(
            per_group.agg(*merge_aggs).withColumn("is_total", lit(True)),
            allowMissingColumns=True,
        )
        .selectExpr(
            "is_total",
            group_col,
            "n_words",
            f"if(n_words = 0, 0, {estimate_sql}) AS approx_terms",
        )
    )


def frequent_words(docs: DataFrame, min_share: float, max_error: float) -> DataFrame:
    """Return the words that account for at least ``min_share`` of ``n_words``, each with its ``approx_count``.

    Counts are never underestimated, and are overestimated by at most ``max_error * n_words``. There are
    therefore no false negatives, and no word with a share below ``min_share - max_error`` is returned.
    """
    n_tracked = math.ceil(FREQUENT_ITEMS_ERROR / max_error)
    n_reported = math.ceil(1 / (min_share - max_error))
    # Spark can't combine an empty set of sketches, so a null row guarantees one even if the corpus has no words.
    placeholder_df = frame_from_rows(docs.sparkSession, [(None,)], "term string")
    return (
        explode_words(docs.select("words"))
        .union(placeholder_df)
        .groupBy((spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("term").alias("n_words"),
            expr(f"approx_top_k_accumulate(term, {n_tracked}) AS sketch"),
        )
        .selectExpr(
            "sum(n_words) AS n_words",
            f"approx_top_k_combine(sketch, {n_tracked}) AS sketch",
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {n_reported})) AS (term, approx_count)",
            "n_words",
        )
        .where(f"term IS NOT NULL AND approx_count >= {min_share:.12f} * n_words")
    )


def compute_length_quantiles(
    instances: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return, per ``label`` and ``quantile``, the smallest ``doc_len`` whose cumulative share reaches the quantile.

    Lengths are small integers, so a histogram is exact and no larger than a quantile sketch would be.
    Only the histogram is shuffled and sorted.
    """
    histogram = instances.groupBy(
        "label", expr("bigint(size(words)) AS doc_len")
    ).count()
    return (
        histogram.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY label ORDER BY doc_len) AS n_so_far",
            "sum(count) OVER (PARTITION BY label) AS n_docs",
        )
        .selectExpr(
            "*", f"explode(array({sql_list(map(float, quantiles))})) AS quantile"
        )
        .where("n_so_far / n_docs >= quantile")
        .groupBy("label", "quantile")
        .agg(F.min("doc_len").alias("doc_len"), F.min("n_docs").alias("n_docs"))
    )
