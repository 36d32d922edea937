"""Detect and collapse periodic runs in text: words, lines or whole passages that repeat consecutively.

These are common in scraped templates and generated text, and models trained on them learn to repeat themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from topicmill.llm.basic_factors import Runs, find_runs
from topicmill.llm.batches import (
    flatten,
    map_column,
    lengths_to_offsets,
    text_bytes,
    unflatten,
)
from topicmill.llm.word_arrays import NOT_WHITE_SPACE, tokenize_words

RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"

# Shorter repetitions, such as "very very", are ordinary language.
MIN_RUN_WORDS = 12


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Collapse every run in ``text`` to its first period and add a ``runs (start, length, period)`` column.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of at least
    ``min_words`` words that contains its smallest period at least twice.
    Runs can overlap and nest. Their positions are 0-based word indices into the original text, and they are sorted
    by start and then period, which is a total order. A word and its preceding whitespace are removed if the word
    falls after the first period of any run; everything else is preserved byte for byte.

    Null text stays null, and null or empty text has no runs. Rows are processed independently without a shuffle,
    so duplicate rows and null ids pass through, as do other columns unless they are named ``runs``. Empty input
    gives empty output. A very long text needs about 150 bytes of memory per word, or 250 if it is a single run.
    """
    passthrough_names = [
        name for name in docs.columns if name.lower() not in ("text", "runs")
    ]
    aliased_cols = (
        docs["`" + name.replace("`", "``") + "`"].alias(f"other_{i}")
        for i, name in enumerate(passthrough_names)
    )
    texts = docs.select(*aliased_cols, isnull("text").alias("is_null"), text_bytes())
    collapsed = map_column(
        texts,
        "text",
        lambda batch: _collapse_batch(batch, min_words),
        f"text binary, runs {RUNS_SCHEMA}",
    )
    passthrough_cols = {
        name: col(f"other_{i}") for i, name in enumerate(passthrough_names)
    }
    text = when(~col("is_null"), col("text").cast("string"))
    output_cols = (
        passthrough_cols.get(name, text).alias(name)
        for name in docs.columns
        if name.lower() != "runs"
    )
    return collapsed.select(*output_cols, "runs")


def _collapse_batch(texts: pa.Array, min_words: int) -> list[pa.Array]:
    """Collapse runs in a batch searched as one sequence. Word ids are unique per text, so runs never span texts."""
    content, offsets = flatten(texts)
    words = tokenize_words(content, offsets, NOT_WHITE_SPACE)
    encoded = words.spellings.dictionary_encode()
    text_indices = words.text_numbers
    runs = find_runs(
        text_indices * len(encoded.dictionary) + encoded.indices.to_numpy(), min_words
    )

    relative_runs = runs._replace(
        start=runs.start - words.offsets[text_indices[runs.start]]
    )
    run_structs = pa.StructArray.from_arrays(relative_runs, Runs._fields)
    run_lists = pa.ListArray.from_arrays(
        np.searchsorted(runs.start, words.offsets), run_structs
    )

    drop_starts, drop_ends = _make_ranges_disjoint(
        words.ends[runs.start + runs.period - 1],
        words.ends[runs.start + runs.length - 1],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([drop_starts, drop_ends]).ravel(), [len(content)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    n_dropped_before = lengths_to_offsets(drop_ends - drop_starts)[
        np.searchsorted(drop_ends, offsets, side="right")
    ]
    return [unflatten(content[keep_mask], offsets - n_dropped_before), run_lists]


def _make_ranges_disjoint(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, non-overlapping ranges with the same union as the input. Some may be empty."""
    order = np.argsort(starts)
    running_max_end = np.maximum.accumulate(ends[order])
    return (
        np.maximum(starts[order], np.append(0, running_max_end)[:-1]),
        running_max_end,
    )
