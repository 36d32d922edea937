"""Linear scoring of documents against per-class term weights, shared by all classifiers::

    score(document, class) = intercept(class) + sum of value * (per_word(class) + weight(term, class))

The sum runs over the document's postings. ``per_word`` applies to every word, seen or unseen, so the
weights can stay sparse. Weights are pivoted into one row per term: a posting costs one join probe
regardless of the number of classes, and each task pre-aggregates its documents before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    count,
    expr,
    flatten,
    lit,
    map_from_entries,
    raise_error,
    sequence,
    transform,
    when,
)

from topicmill.functions.expressions import let, sql_list
from topicmill.operators.joins import LookupTable, lookup_join
from topicmill.sources.scratch import SizedFrame, materialize, store

# Maximum number of classes inlined as literals in a query plan. Above this, the scorer reads them from a table.
MAX_INLINE_CLASSES = 10_000

# With more classes than this, weights are split into several rows per term to keep generated code small.
BLOCK_WIDTH = 24

_OFFSETS_IN_ORDER = (
    "sort_array(collect_list(struct(label, intercept, per_word))) AS offsets"
)

# Scoring needs all classes in one row, so their number is limited even when they don't each get a column.
MAX_CLASSES = 1_000_000
_TOO_MANY_CLASSES = "There are too many classes to score a document against them all; check the label column."

Label = str | int
Offsets = Sequence[tuple[Label, float, float]]
FanOut = Callable[[DataFrame], DataFrame]


def collect_classes(classes: DataFrame) -> list[Row]:
    """Collect a one-row-per-class table in sorted order, for operators that need a column per class."""
    rows = _take_sorted_classes(classes)
    if len(rows) > MAX_INLINE_CLASSES:
        raise ValueError(
            f"This operator takes at most {MAX_INLINE_CLASSES} classes; check the label column."
        )
    return rows


def _take_sorted_classes(classes: DataFrame) -> list[Row]:
    return classes.orderBy(classes.columns[0]).take(MAX_INLINE_CLASSES + 1)


def aggregate_classes_to_literal(classes: DataFrame, aggregate_sql: str) -> Column:
    """Aggregate a one-row-per-class table as a scalar subquery, which fails if there are too many classes."""
    checked_agg = when(count("*") <= MAX_CLASSES, expr(aggregate_sql)).otherwise(
        raise_error(_TOO_MANY_CLASSES)
    )
    return classes.limit(MAX_CLASSES + 1).select(checked_agg).scalar()


def class_labels(classes: DataFrame) -> list[Label]:
    """Return the sorted distinct values of ``label``."""
    return [row.label for row in collect_classes(classes.select("label").distinct())]


def group_by_term(
    entries: DataFrame, value_col: str, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``(label, term, value)`` rows into one row per term, with a map from label to value."""
    return entries.groupBy(*keys, "term").agg(
        expr(f"map_from_entries(collect_list(struct(label, {value_col}))) AS {name}")
    )


class LinearScorer:
    """A linear model, or a keyed set of models, prepared once and reused to score multiple batches.

    :param table: one row per ``term``, and per model if it also has the key columns.
    :param weight: SQL expression over ``table`` for a term's weight in class ``{label}``; null is treated as 0.
    :param offsets: ``(label, intercept, per_word)`` for each class, and for each model if there are keys.
    :param keys: non-null columns that select the model for each document.
    :param adjusted_weight: SQL expression that replaces a looked-up ``{weight}``. It can reference the keys,
        so that models which differ only by a formula share one table.
    """

    def __init__(
        self,
        table: SizedFrame,
        weight: str,
        offsets: DataFrame | Offsets,
        keys: Sequence[str] = (),
        adjusted_weight: str = "{weight}",
    ):
        self._keys = list(keys)
        self._adjusted = adjusted_weight
        self._join_keys = [*(key for key in keys if key in table.frame.columns), "term"]
        if keys:
            self._offsets = store(offsets.groupBy(*keys).agg(expr(_OFFSETS_IN_ORDER)))
            offsets = self._offsets.frame.selectExpr(
                "explode(offsets.label) AS label"
            ).distinct()
        elif isinstance(offsets, DataFrame):
            offsets = offsets.select("label", "intercept", "per_word")
        self._classes = (
            _take_sorted_classes(offsets) if isinstance(offsets, DataFrame) else offsets
        )
        if isinstance(offsets, DataFrame) and len(self._classes) > MAX_INLINE_CLASSES:
            self._read_classes_from(materialize(offsets))
        else:
            self._spell_out_classes()
        self._n_blocks = max(1, math.ceil(self._n_labels / BLOCK_WIDTH))
        self._width = max(1, math.ceil(self._n_labels / self._n_blocks))
        self._slots = [f"w{slot}" for slot in range(self._width)]
        self._weights = LookupTable(self._lay_out(table, weight), self._join_keys)

    def _spell_out_classes(self) -> None:
        label_type = (
            "int" if self.labels and isinstance(self.labels[0], int) else "string"
        )
        structs_sql = ", ".join(
            f"struct({sql_list(offset)})" for offset in self._classes
        )
        offsets_type = (
            f"array<struct<label: {label_type}, intercept: double, per_word: double>>"
        )
        self._n_labels = len(self._classes)
        self._label_array = expr(
            f"CAST(array({sql_list(self.labels)}) AS array<{label_type}>)"
        )
        self._offset_array = (
            None
            if self._keys
            else expr(f"CAST(array({structs_sql}) AS {offsets_type})")
        )

    def _read_classes_from(self, table: DataFrame) -> None:
        self._classes = table
        self._n_labels = table.count()
        self._label_array = aggregate_classes_to_literal(
            table, "sort_array(collect_list(label))"
        )
        self._offset_array = (
            None
            if self._keys
            else aggregate_classes_to_literal(table, _OFFSETS_IN_ORDER)
        )

    @property
    def labels(self) -> list[Label]:
        """The class labels, in the same order as the scores."""
        if isinstance(self._classes, DataFrame):
            return class_labels(self._classes)
        return [entry[0] for entry in self._classes]

    def _lay_out(self, table: SizedFrame, weight: str) -> SizedFrame:
        """Pivot the weights into per-class columns ``w0``, ``w1``, ..., split into as many blocks as needed."""
        weight_lambda = f"label -> double({weight.format(label='label')})"
        weights_sql = (
            f"transform(labels, {weight_lambda})" if self._n_labels else "array(0D)"
        )
        slot_exprs = {
            name: f"get(weights, {slot})" for slot, name in enumerate(self._slots)
        }
        with_labels = replace(
            table, frame=table.frame.withColumn("labels", self._label_array)
        )
        weight_arrays = with_labels.select(*self._join_keys, weights=weights_sql)
        if self._n_blocks == 1:
            return weight_arrays.select(*self._join_keys, **slot_exprs)

        block_sql = f"slice(weights, block * {self._width} + 1, {self._width})"
        blocks = weight_arrays.frame.selectExpr(
            *self._join_keys,
            f"posexplode(transform(sequence(0, {self._n_blocks - 1}), block -> {block_sql})) AS (block, weights)",
        )
        # Always keep a term's first block, so that the postings joined to block 0 sum to the document's length.
        required_blocks = blocks.where("block = 0 OR array_max(weights) IS NOT NULL")
        pivoted = required_blocks.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in slot_exprs.items())
        ).drop("weights")
        return replace(store(pivoted), demand=table.demand)

    def score(
        self,
        postings: DataFrame,
        doc_cols: Sequence[str] | None = None,
        fan_out: FanOut | None = None,
    ) -> DataFrame:
        """Score ``(term, value)`` postings grouped by ``doc_cols``, which defaults to all other columns.

        Returns one row per document with its ``length`` (the sum of its values) and its ``scores`` in
        label order. The scores are empty or null if the document has no model.

        To score each document with several models that share the table, pass a ``fan_out`` that replicates
        the postings per model. It runs after the join, so each posting is still looked up only once.
        """
        if fan_out or self._adjusted != "{weight}":
            joined = self._weights.join(postings, "left")
            joined = fan_out(joined) if fan_out else joined
        else:
            projected = (
                postings.select(*doc_cols, "term", "value") if doc_cols else postings
            )
            joined = self._weights.join_condensed(projected, self._merge_hot_postings)
        doc_cols = list(
            doc_cols or joined.drop("term", "value", "block", *self._slots).columns
        )
        return self._with_scores(self._sum_weights(joined, doc_cols)).select(
            *doc_cols, "length", "scores"
        )

    def _merge_hot_postings(self, postings: DataFrame) -> DataFrame:
        """Merge each document's hot-term postings, which already have weights, into one with their weighted mean."""
        mean_weights = (
            expr(f"try_divide(sum(value * {slot}), sum(value)) AS {slot}")
            for slot in self._slots
        )
        masked = postings.withColumn("term", expr("if(is_hot, NULL, term)"))
        group_cols = postings.drop("value", *self._slots).columns
        return masked.groupBy(group_cols).agg(
            *mean_weights, expr("sum(value) AS value")
        )

    def _sum_weights(self, joined: DataFrame, doc_cols: list[str]) -> DataFrame:
        """Compute each document's ``length`` and the ``sums`` of its weights, in label order."""
        length = expr("double(coalesce(sum(value), 0)) AS length")
        sums_sql = ", ".join(
            f"sum(value * {self._adjusted.format(weight=slot)})" for slot in self._slots
        )
        if self._n_blocks == 1:
            return joined.groupBy(*doc_cols).agg(
                length, expr(f"array({sums_sql}) AS sums")
            )

        def concat_blocks(blocks: Column) -> Column:
            zeros = array_repeat(lit(0.0), self._width)
            block_ids = sequence(lit(0), lit(self._n_blocks - 1))
            return flatten(
                transform(block_ids, lambda block_id: coalesce(blocks[block_id], zeros))
            )

        return (
            joined.groupBy(*doc_cols, expr("coalesce(block, 0) AS block"))
            .agg(length, expr(f"array({sums_sql}) AS sums"))
            .groupBy(*doc_cols)
            .agg(
                expr("min_by(length, block) AS length"),
                expr("collect_list(struct(block, sums)) AS sums"),
            )
            .withColumn("sums", let(map_from_entries("sums"), concat_blocks))
        )

    def _with_scores(self, docs: DataFrame) -> DataFrame:
        """Add the class offsets to each document's weight sums. A null ``per_word`` is ignored for empty documents."""
        offset_sql = "class.intercept + if(length = 0, 0, class.per_word * length)"
        format_score = (
            f"struct(class.label, {offset_sql} + coalesce({{}}, 0) AS score)".format
        )
        sums_sql = f"slice(sums, 1, {self._n_labels})"
        if self._keys:
            sums_by_label = f"map_from_arrays(all_labels, {sums_sql})"
            scores_sql = f"transform(array({sums_by_label}), sums -> transform(offsets, class -> {format_score('sums[class.label]')}))"
            with_offsets = lookup_join(
                docs, self._offsets, self._keys, "left"
            ).withColumn("all_labels", self._label_array)
            return with_offsets.selectExpr("*", f"{scores_sql}[0] AS scores")
        scores_sql = f"zip_with(offsets, {sums_sql}, (class, total) -> {format_score('total')}) AS scores"
        return docs.withColumn("offsets", self._offset_array).selectExpr(
            "*", scores_sql
        )
