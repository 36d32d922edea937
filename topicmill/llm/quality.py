"""Quality filtering with adaptive thresholds per language and source.

Long words are normal in German, as are symbols in a programming forum. A document is therefore rejected
when a signal is far outside the quartiles of its own group, which are estimated from mergeable sketches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
)

from topicmill.llm import quantile_sketch
from topicmill.llm.batches import map_texts
from topicmill.llm.characters import IS_UPPERCASE, to_code_points
from topicmill.llm.rows import filter_by_verdicts, row_key
from topicmill.operators.joins import lookup_join
from topicmill.sources.scratch import materialize, store

GROUP_BY = ("lang", "source")
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
SYMBOL_CHARS = b"#*$%&|<>"

# Documents that are too short to evaluate or mostly repetition are always rejected and don't affect the thresholds.
BASE_FILTER_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# A group's tail ends at this quantile and excludes the maximum, so a single outlier can't set its own threshold.
TAIL_QUANTILE = 0.995


@dataclass(frozen=True)
class QualityRule:
    """A signal (a SQL expression over the counts) that must stay within the bounds of the document's group.

    The bounds are Tukey-style fences, ``reach`` times the group's spread beyond its quartiles. The spread
    is the interquartile range, floored at ``least_spread`` so that a uniform group tolerates small deviations.

    Quartiles are uninformative for a signal that is mostly 0, so its spread is the distance from the lower
    quartile to the tail quantile. That distance is capped at ``longest_tail``, since the tail may be junk.
    """

    name: str
    signal: str
    reach: float
    least_spread: float
    longest_tail: float = 0.0
    also_too_low: bool = False


RULES = (
    QualityRule(
        "word_length",
        "word_chars / n_words",
        reach=7.5,
        least_spread=0.1,
        also_too_low=True,
    ),
    QualityRule(
        "symbols",
        "n_symbols / n_words",
        reach=3.0,
        least_spread=0.02,
        longest_tail=0.04,
    ),
    QualityRule("capitals", "n_capitals / word_chars", reach=22.5, least_spread=0.002),
    QualityRule(
        "repeated_lines",
        "n_dup_lines / n_lines",
        reach=3.0,
        least_spread=0.06,
        longest_tail=0.17,
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words / n_words",
        reach=3.0,
        least_spread=0.05,
        longest_tail=0.15,
    ),
)


def count_text(text: bytes) -> tuple[int, ...]:
    """Compute the :data:`COUNTS` for one text. Words are split on ASCII whitespace, and blank lines are ignored."""
    words = text.split()
    decoded = text.decode(errors="replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_whitespace = len(text) - sum(map(len, words))
    return (
        len(words),
        len(decoded) - n_whitespace,
        len(text) - len(text.translate(None, SYMBOL_CHARS)),
        len(lines) - len(set(lines)),
        _count_repeated_ngram_words(words),
        len(lines),
        np.count_nonzero(IS_UPPERCASE.take(to_code_points(decoded))),
    )


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def compute_quality_counts(
    docs: DataFrame, group_by: Sequence[str] = GROUP_BY
) -> DataFrame:
    """Return ``doc_id, row_key, group``, the :data:`COUNTS` and ``base_failed`` for each document."""
    group = (
        array(*(F.col(name).cast("string") for name in group_by))
        .cast("array<string>")
        .alias("group")
    )
    texts_df = docs.select("doc_id", row_key(*group_by), group, "text")
    counts_df = map_texts(
        texts_df, count_text, ", ".join(f"{name} bigint" for name in COUNTS)
    )
    return counts_df.withColumn("base_failed", expr(BASE_FILTER_FAILED))


def sketch_signals(
    counts_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``rule``. Sketches of several corpora can be stored and unioned.

    Texts are deduplicated within each group so that duplicates can't narrow its spread.
    """
    deduped_df = (
        counts_df.where("NOT base_failed")
        .select("group", "row_key.content_hash", *COUNTS)
        .distinct()
    )
    signals = create_map(
        *(col for rule in rules for col in (lit(rule.name), expr(rule.signal)))
    )
    values_df = deduped_df.select("group", explode(signals).alias("rule", "value"))
    return quantile_sketch.sketch(values_df, ["group", "rule"], F.col("value"))


def thresholds(
    sketches: DataFrame, rules: Sequence[QualityRule] = RULES, min_docs: int = 50
) -> DataFrame:
    """Return each ``group`` with ``fences``, a map from rule name to its ``low`` and ``high`` bounds.

    A group with fewer than ``min_docs`` documents falls back to the merged sketches of its language, and
    then to those of the whole corpus.
    """
    sketches = materialize(sketches)
    group_prefixes = expr(
        "explode(transform(sequence(0, size(group)), n -> slice(group, 1, n)))"
    )
    pooled_df = quantile_sketch.merge(
        sketches.withColumn("pool", group_prefixes), ["pool", "rule"]
    )
    tail_level = least(lit(TAIL_QUANTILE), (F.col("total") - 1) / F.col("total"))
    quantiles_df = quantile_sketch.estimate_quantiles(
        pooled_df, ["pool", "rule"], {"lower": 0.25, "upper": 0.75, "tail": tail_level}
    )

    def build_bounds(rule: QualityRule) -> Column:
        tail_spread = least(F.col("tail") - F.col("lower"), lit(rule.longest_tail))
        margin = rule.reach * greatest(
            F.col("upper") - F.col("lower"), tail_spread, lit(rule.least_spread)
        )
        low = F.col("lower") - margin if rule.also_too_low else lit(0.0)
        bounds = struct(low.alias("low"), (F.col("upper") + margin).alias("high"))
        return F.max(when(F.col("rule") == rule.name, bounds))

    bounds_by_rule = create_map(
        *(col for rule in rules for col in (lit(rule.name), build_bounds(rule)))
    )
    pool_bounds_df = quantiles_df.groupBy("pool").agg(
        F.max("n").alias("n_docs"), bounds_by_rule.alias("fences")
    )
    eligible_pools = store(
        pool_bounds_df.where((F.col("n_docs") >= min_docs) | (size("pool") == 0))
    )
    candidates_df = lookup_join(
        sketches.select("group").distinct().withColumn("pool", group_prefixes),
        eligible_pools,
        ["pool"],
    )
    return candidates_df.groupBy("group").agg(
        max_by("fences", size("pool")).alias("fences")
    )


def evaluate_quality(
    docs: DataFrame,
    group_by: Sequence[str] = GROUP_BY,
    rules: Sequence[QualityRule] = RULES,
    min_docs: int = 50,
) -> DataFrame:
    """Return one row per document: ``doc_id``, the :data:`COUNTS`, ``base_failed, kept, broken_rules, row_key``.

    Texts are read once and never shuffled. A null or empty text has no words and fails the base filter.
    A null language or source forms its own group. Duplicate rows get the same verdict, bounds are
    inclusive, other columns are ignored, and empty input gives empty output. Counting a very long text
    takes about 200 bytes of memory per word.
    """
    counts_df = materialize(compute_quality_counts(docs, group_by))
    group_bounds = store(thresholds(sketch_signals(counts_df, rules), rules, min_docs))

    def flag_violation(rule: QualityRule) -> Column:
        bounds = F.col("fences")[rule.name]
        is_outlier = ~expr(rule.signal).between(bounds["low"], bounds["high"])
        return when(F.col("base_failed"), None).when(is_outlier, rule.name)

    broken_rules = array_compact(array(*map(flag_violation, rules)))
    evaluated_df = lookup_join(counts_df, group_bounds, ["group"], "left").withColumn(
        "broken_rules", broken_rules
    )
    is_kept = expr("NOT base_failed AND size(broken_rules) = 0").alias("kept")
    return evaluated_df.select(
        "doc_id", *COUNTS, "base_failed", is_kept, "broken_rules", "row_key"
    )


def drop_low_quality(
    docs: DataFrame, group_by: Sequence[str] = GROUP_BY, **options
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality` with the given options, preserving all columns."""
    return filter_by_verdicts(
        docs,
        row_key(*group_by),
        evaluate_quality(docs, group_by, **options).where("NOT kept"),
    )
