"""Holdout models, each trained on slices of the data other than the one it scores.

Counts are additive, so the texts are aggregated only once, per slice. Each slice's model is then
derived from window sums over those counts, and contains only the terms that the slice itself will
look up. No window is larger than the number of slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from topicmill.functions.expressions import string_array
from topicmill.operators.bayes import NaiveBayes
from topicmill.operators.linear import class_labels
from topicmill.sources.scratch import materialize, store

# Sums a value over the slices that a row's model is trained on, given an ordered window of all slices.
PoolingFunction = Callable[[Column, WindowSpec], Column]


def _sum_all_slices(value: Column, slices: WindowSpec) -> Column:
    return F.sum(value).over(
        slices.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _sum_other_slices(value: Column, slices: WindowSpec) -> Column:
    return _sum_all_slices(value, slices) - coalesce(value, lit(0))


def _sum_earlier_slices(value: Column, slices: WindowSpec) -> Column:
    return F.sum(value).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def pool_other_slices(per_slice_model: NaiveBayes) -> NaiveBayes:
    """Combine per-slice models so that each slice gets a model trained on all other slices."""

    def compute_vocab_size(slices: WindowSpec) -> Column:
        return _sum_all_slices(col("n_first"), slices) - col("n_unknown")

    return _pool_slices(
        per_slice_model,
        per_slice_model.classes.limit(0),
        _sum_other_slices,
        compute_vocab_size,
    )


def pool_earlier_slices(per_slice_model: NaiveBayes, slices: DataFrame) -> NaiveBayes:
    """Combine per-slice models so that each slice gets a model trained on all earlier slices.

    ``slices`` lists the requested slices, which may include some with no training instances of their own.
    """
    return _pool_slices(
        per_slice_model,
        slices,
        _sum_earlier_slices,
        lambda window: _sum_earlier_slices(col("n_first"), window),
    )


def _pool_slices(
    per_slice_model: NaiveBayes,
    extra_slices_df: DataFrame,
    pool_fn: PoolingFunction,
    vocab_size_fn: Callable[[WindowSpec], Column],
) -> NaiveBayes:
    """Pool term counts and class totals across slices.

    Vocabulary sizes are not additive, so ``vocab_size_fn`` derives them from the number of terms that first
    appear in each slice (``n_first``) and the number of its terms missing from its model (``n_unknown``).
    """
    (slice_key,) = per_slice_model.keys
    labels = class_labels(per_slice_model.tally.where("term IS NULL"))
    if not labels:
        return per_slice_model

    term_window = Window.partitionBy("term").orderBy(slice_key)
    pooled_counts = array(
        *(pool_fn(col("counts")[label], term_window) for label in labels)
    )
    is_unknown = coalesce(pool_fn(lit(1), term_window), lit(0)) == 0
    pooled_columns = {
        "counts": when(
            ~is_unknown, map_from_arrays(string_array(labels), pooled_counts)
        ),
        "is_first": row_number().over(term_window) == 1,
        "is_unknown": is_unknown,
    }
    pooled_table = store(per_slice_model.table.frame.withColumns(pooled_columns))

    # Keep the instance rows (null term) so that a slice whose instances have no words still gets its classes.
    vocab_stats_df = pooled_table.frame.groupBy(slice_key).agg(
        expr("count_if(is_first AND term IS NOT NULL) AS n_first"),
        expr("count_if(is_unknown AND term IS NOT NULL) AS n_unknown"),
    )
    slice_totals_df = (
        vocab_stats_df.unionByName(
            extra_slices_df.select(slice_key).distinct(), allowMissingColumns=True
        )
        .withColumn("label", explode(string_array(labels)))
        .unionByName(
            per_slice_model.classes.select(slice_key, "label", "n_docs", "n_tokens"),
            allowMissingColumns=True,
        )
        .groupBy(slice_key, "label")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n_docs", "n_tokens", "n_first", "n_unknown")
            )
        )
    )
    label_window = Window.partitionBy("label").orderBy(slice_key)
    classes_df = (
        slice_totals_df.select(
            slice_key,
            "label",
            pool_fn(col("n_docs"), label_window).alias("n_docs"),
            pool_fn(col("n_tokens"), label_window).alias("n_tokens"),
            vocab_size_fn(label_window).alias("vocab_size"),
        )
        .where("n_docs > 0")
        .withColumn("n_instances", F.sum("n_docs").over(Window.partitionBy(slice_key)))
    )
    return NaiveBayes(
        pooled_table.where("NOT is_unknown").select(slice_key, "term", "counts"),
        materialize(classes_df),
        per_slice_model.keys,
    )
