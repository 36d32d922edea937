"""Infer the code hierarchy from label lines alone, and fill in the ancestor codes that editors omitted.

A broader code subsumes another if it occurs on nearly all of that code's lines (Sanderson and Croft, 1999).
A line with only non-topic codes yields no training instance, so adding its ancestors recovers the article.
Codes are trimmed before comparison and are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from topicmill.functions.labels import TOPIC_MARKER, split_labels
from topicmill.functions.text import strip_whitespace
from topicmill.operators.joins import lookup_join
from topicmill.operators.labels import code_cooccurrence
from topicmill.sources.scratch import SizedFrame, IterationScratch, store

# Minimum percentage and minimum number of a child's lines on which its parent must also occur.
MIN_PERCENT = 90
MIN_LINES = 5


def _code_set(col_name: str) -> Column:
    return sort_array(
        array_remove(
            array_distinct(transform(split_labels(col_name), strip_whitespace)), ""
        )
    )


def _find_parents(
    label_lines: DataFrame, min_percent: int, min_lines: int
) -> DataFrame:
    """Find each code's parent. Cycles can't occur: topics are roots, and other parents outnumber their children."""
    pairs = code_cooccurrence(
        label_lines.select(array_join(_code_set("label_line"), ",").alias("label_line"))
    )
    directed_pairs_sql = "stack(2, code_a, n_a, code_b, n_b, code_b, n_b, code_a, n_a) AS (code, n_lines, parent, n_parent)"
    parent_is_topic = col("parent").contains(TOPIC_MARKER)
    return (
        pairs.selectExpr("n_both", directed_pairs_sql)
        .where(
            ~col("code").contains(TOPIC_MARKER)
            & (parent_is_topic | expr("n_parent > n_lines"))
        )
        .where(f"n_both >= {min_lines} AND 100 * n_both >= {min_percent} * n_lines")
        .groupBy("code", "n_lines")
        .agg(
            F.min(struct(parent_is_topic, "n_parent", "parent", "n_both")).alias(
                "narrowest"
            )
        )
        .selectExpr(
            "code", "n_lines", "narrowest.parent", "narrowest.n_both / n_lines AS share"
        )
    )


def learn_hierarchy(
    label_lines: DataFrame, min_percent: int = MIN_PERCENT, min_lines: int = MIN_LINES
) -> SizedFrame:
    """Return ``(code, n_lines, parent, share, ancestors)`` for each non-topic code in ``label_line`` with a parent.

    ``parent`` is the most specific subsuming code: non-topic codes are preferred, then the fewest lines, then
    alphabetical order. ``share`` is the fraction of the code's ``n_lines`` that also have the parent.
    ``ancestors`` is the path from the parent to the root, built by pointer jumping: each join doubles its reach.
    """
    scratch = IterationScratch(label_lines.sparkSession)
    parents = _find_parents(label_lines, min_percent, min_lines)
    totals = {"n_links": "coalesce(sum(size(ancestors)), 0)"}
    with scratch.step():
        paths, prev_n_links = (
            store(parents.withColumn("ancestors", array("parent")), **totals),
            0,
        )
    while paths.totals["n_links"] > prev_n_links:
        prev_n_links = paths.totals["n_links"]
        with scratch.step():
            path_ends = paths.frame.selectExpr(
                "struct(*) AS own", "element_at(ancestors, -1) AS code"
            )
            joined = lookup_join(
                path_ends, paths.select("code", "ancestors"), ["code"], "left"
            )
            extended_path = col("own").withField(
                "ancestors", expr("concat(own.ancestors, coalesce(ancestors, array()))")
            )
            paths = store(
                joined.select(extended_path.alias("own")).select("own.*"), **totals
            )
    return paths


def add_ancestor_codes(label_lines: DataFrame, hierarchy: SizedFrame) -> DataFrame:
    """Append missing ancestor codes to each ``label_line`` and list them, sorted, in ``added``.

    Modified lines are trimmed; all others, including nulls, are unchanged. Ancestors are looked up
    once per distinct set of codes.
    """
    lines = label_lines.withColumn("codes", _code_set("label_line"))
    exploded_codes = (
        lines.select("codes").distinct().withColumn("code", explode("codes"))
    )
    with_ancestors = lookup_join(
        exploded_codes, hierarchy.select("code", "ancestors"), ["code"]
    )
    missing_ancestors = with_ancestors.selectExpr(
        "codes", "explode(array_except(ancestors, codes)) AS code"
    )
    additions = store(
        missing_ancestors.groupBy("codes").agg(
            sort_array(collect_set("code")).alias("added")
        )
    )
    extended_line = concat(
        strip_whitespace("label_line"), lit(","), array_join("added", ",")
    )
    output_cols = {
        "label_line": coalesce(extended_line, "label_line"),
        "added": expr("coalesce(added, array())"),
    }
    return (
        lookup_join(lines, additions, ["codes"], "left")
        .withColumns(output_cols)
        .drop("codes")
    )
