"""Size-bounded stratified sampling of labelled rows for training the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
)

from topicmill.llm.rows import unit_hash
from topicmill.sources.scratch import materialize, store


def sample_per_class(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, taking the smallest hashes of each class up to an equal quota.

    Duplicates affect only the added ``weight``, the number of rows in its class that each sampled row
    represents. Rows with a null label are excluded. Only hashes and the sampled rows are shuffled, and
    the broadcast tables have at most ``max_rows`` rows.
    """
    hashed_df = df.where(col(label_col).isNotNull()).withColumn(
        "draw", unit_hash(*df.columns)
    )
    distinct_df = materialize(
        hashed_df.groupBy(label_col, "draw").agg(count("*").alias("copies"))
    )
    class_counts = store(
        distinct_df.groupBy(label_col).agg(
            count("*").alias("n_distinct"), F.sum("copies").alias("n_rows")
        )
    )
    if class_counts.n_rows > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows can't cover {class_counts.n_rows} classes."
        )
    quota = max_rows // max(1, class_counts.n_rows)

    # The prefilter oversamples, so the probability that it leaves a class short of its quota is below 10^-20.
    candidates_df = distinct_df.join(broadcast(class_counts.frame), label_col).where(
        f"draw * n_distinct < {2 * quota + 60}"
    )
    smallest_hashes = F.slice(sort_array(collect_list("draw")), 1, quota).alias("draws")
    per_class_df = candidates_df.groupBy(label_col, "n_rows").agg(smallest_hashes)
    sampled_keys_df = per_class_df.select(
        label_col,
        expr("n_rows / size(draws) AS weight"),
        explode("draws").alias("draw"),
    )
    return (
        hashed_df.join(broadcast(sampled_keys_df), [label_col, "draw"])
        .select(*df.columns, "weight")
        .distinct()
    )
