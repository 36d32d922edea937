"""A mergeable quantile sketch for non-negative values, represented as a DataFrame.

Like DDSketch (Masson et al., 2019), it counts values in log-scaled buckets, so a quantile's error is
at most 1% of its value plus 0.0001. Sketches merge by summing counts, which makes the result
independent of row order and partitioning. Values up to 10^9 need at most 2,600 buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expm1, log1p, when

RELATIVE_ERROR = 0.01
# Below this value, bucket widths are roughly constant.
LINEAR_THRESHOLD = 0.01


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of ``value`` grouped by ``keys``, returning the key columns, ``bucket`` and ``n``."""
    bucket = ceil(log1p(value / LINEAR_THRESHOLD) / math.log1p(RELATIVE_ERROR)).alias(
        "bucket"
    )
    return df.groupBy(*keys, bucket).agg(count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example after a union of several crawls."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float | Column],
) -> DataFrame:
    """Return each sketch's keys, its value count ``n``, and one quantile column per entry in ``probabilities``.

    A probability may reference the column ``total``, the sketch's value count.
    """
    window = Window.partitionBy(*keys)
    totals_df = sketches.withColumn("total", F.sum("n").over(window))
    cdf_df = totals_df.withColumn(
        "share", F.sum("n").over(window.orderBy("bucket")) / col("total")
    )

    def quantile(probability: float | Column) -> Column:
        bucket = F.min(when(col("share") >= probability, col("bucket")))
        return expm1(bucket * math.log1p(RELATIVE_ERROR)) * LINEAR_THRESHOLD

    return cdf_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(quantile(probabilities[name]).alias(name) for name in probabilities),
    )
