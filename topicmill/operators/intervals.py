"""Bootstrap confidence intervals for accuracy and F1 (Efron, 1979).

These metrics depend only on the number of predictions with each outcome: the set of true topics, the
predicted topic, and whether it is correct. Resampling the predictions is therefore equivalent to drawing
those counts from a multinomial distribution. The predictions are read and aggregated once, so the
cost of resampling doesn't grow with the number of predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    count_if,
    lit,
)
from pyspark.sql.types import StructType

from topicmill.functions.expressions import string_array
from topicmill.functions.labels import RIGHT, SKIPPED
from topicmill.shipping import distribute_package

INTERVALS_SCHEMA = "metric string, n_judged bigint, estimate double, lower_bound double, upper_bound double"
_OUTCOME_COLUMNS = ["true_set", "predicted", "is_right"]

# Each additional topic doubles the possible outcomes, and a single task resamples all outcomes of a group.
MAX_TOPICS = 12
MAX_COUNTS_PER_BATCH = 2**22


def _compute_metrics(
    counts: np.ndarray, outcomes: pa.Table, n_topics: int
) -> np.ndarray:
    """Compute accuracy, per-topic F1 and macro F1 for each row of outcome counts."""
    true_bitmask, predicted_index, is_correct = (
        outcomes[name].to_numpy()[:, None] for name in _OUTCOME_COLUMNS
    )
    is_true = true_bitmask >> np.arange(n_topics) & 1
    is_predicted = predicted_index == np.arange(n_topics)
    counts = counts.astype(float)
    f1 = (
        2
        * (counts @ (is_true * is_predicted))
        / np.maximum(counts @ (is_true + is_predicted), 1)
    )
    return np.column_stack(
        [counts @ is_correct / counts.sum(axis=1, keepdims=True), f1, f1.mean(axis=1)]
    )


def _bootstrap(
    outcomes: pa.Table, n_topics: int, confidence: float, n_resamples: int
) -> np.ndarray:
    """Return the estimates, lower bounds and upper bounds. Sorting and a fixed seed make them deterministic for given counts."""
    outcomes = outcomes.filter(outcomes["count"].to_numpy() > 0).sort_by(
        [(name, "ascending") for name in _OUTCOME_COLUMNS]
    )
    counts = outcomes["count"].to_numpy()
    if not len(counts):
        return np.full((3, n_topics + 2), np.nan)
    rng = np.random.default_rng(0)
    max_batch_size = max(1, MAX_COUNTS_PER_BATCH // len(counts))
    batch_sizes = (
        min(max_batch_size, n_resamples - offset)
        for offset in range(0, n_resamples, max_batch_size)
    )
    resample_batches = (
        rng.multinomial(counts.sum(), counts / counts.sum(), size)
        for size in batch_sizes
    )
    resampled_metrics = np.concatenate(
        [_compute_metrics(batch, outcomes, n_topics) for batch in resample_batches]
    )
    bounds = np.quantile(
        resampled_metrics, [(1 - confidence) / 2, (1 + confidence) / 2], axis=0
    )
    return np.concatenate([_compute_metrics(counts[None], outcomes, n_topics), bounds])


def metric_intervals(
    evaluated_df: DataFrame,
    topics: Sequence[str],
    *group_cols: str,
    confidence: float = 0.95,
    n_resamples: int = 20_000,
) -> DataFrame:
    """Compute confidence intervals for ``accuracy``, each ``f1_<topic>`` and ``macro_f1``, overall or by ``group_cols``.

    ``evaluated_df`` is the output of :func:`topicmill.operators.evaluation.judge`, and the result has the
    group columns followed by :data:`INTERVALS_SCHEMA`. Skipped predictions are excluded; if none remain,
    the estimates and bounds are null. A topic that is never true or predicted has an F1 of 0.
    """
    if not 0 < len(topics) <= MAX_TOPICS:
        raise ValueError(f"Give 1 to {MAX_TOPICS} topics.")
    metric_names = ["accuracy", *(f"f1_{topic}" for topic in topics), "macro_f1"]
    true_bitmask = sum(
        array_contains("true_topics", topic).cast("int") * 2**bit
        for bit, topic in enumerate(topics)
    )
    predicted_index = (
        coalesce(array_position(string_array(topics), F.col("prediction")), lit(0)) - 1
    )
    outcome_cols = (
        col.alias(name)
        for col, name in zip(
            [true_bitmask, predicted_index, F.col("verdict") == RIGHT], _OUTCOME_COLUMNS
        )
    )
    outcomes_df = evaluated_df.groupBy(*group_cols, *outcome_cols).agg(
        count_if(F.col("verdict") != SKIPPED).alias("count")
    )
    if not group_cols:
        outcomes_df = outcomes_df.union(
            evaluated_df.sparkSession.range(1).selectExpr("0", "-1L", "false", "0L")
        )

    def compute_group_intervals(group_outcomes: pa.Table) -> pa.Table:
        interval_arrays = (
            pa.array(row, mask=np.isnan(row))
            for row in _bootstrap(group_outcomes, len(topics), confidence, n_resamples)
        )
        key_arrays = (
            group_outcomes.select(group_cols).take([0] * len(metric_names)).columns
        )
        n_evaluated = pa.array(
            [group_outcomes["count"].to_numpy().sum()] * len(metric_names), pa.int64()
        )
        column_names = [
            *group_cols,
            "metric",
            "n_judged",
            "estimate",
            "lower_bound",
            "upper_bound",
        ]
        return pa.table(
            [*key_arrays, pa.array(metric_names), n_evaluated, *interval_arrays],
            column_names,
        )

    distribute_package(evaluated_df.sparkSession)
    schema = StructType(
        [
            *evaluated_df.select(*group_cols).schema,
            *StructType.fromDDL(INTERVALS_SCHEMA),
        ]
    )
    return outcomes_df.groupBy(*group_cols, lit(True)).applyInArrow(
        compute_group_intervals, schema
    )
