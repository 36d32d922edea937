"""Column functions for cleaning and tokenising raw text. Null text is treated as empty throughout."""

from __future__ import annotations

import string
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    expr,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    trim,
)

from topicmill.functions.expressions import ColumnOrName, let, sql_list

# Cleaning rules: punctuation removed without splitting the word, and HTML entities treated as word separators.
STRIPPED_PUNCTUATION = "'.;:?!"
HTML_ENTITIES = ("&quot", "&amp")

# Shorter words are counted in training but skipped when a document is scored.
MIN_SCORED_LENGTH = 3


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case A to Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace, including tabs and form feeds."""
    return btrim(null_to_empty(text), lit(string.whitespace))


def replace_line_breaks(text: ColumnOrName) -> Column:
    """Replace each line break with a space, so that the text fits on one line of a file."""
    return regexp_replace(null_to_empty(text), r"[\r\n]", " ")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of two or more whitespace characters, and each plus sign, with one space."""
    return regexp_replace(null_to_empty(text), r"\s{2,}|\+", " ")


def _prepare_text(text: ColumnOrName, join_hyphens: bool) -> Column:
    """Preprocess text so that its words are exactly the matches of ``[a-z]+``."""
    # Replace non-ASCII characters first, because Unicode lower-casing maps a few of them to ASCII letters.
    lowercased = lower(regexp_replace(null_to_empty(text), r"[^\x00-\x7F]", " "))
    cleaned = regexp_replace(
        lowercased, f"[{STRIPPED_PUNCTUATION}{'-' if join_hyphens else ''}]", ""
    )
    for entity in HTML_ENTITIES:
        cleaned = replace(cleaned, lit(entity), lit(" "))
    return cleaned


def normalize_text(text: ColumnOrName, join_hyphens: bool = False) -> Column:
    """Normalise text to lower-case letters and single spaces, without trimming: ``U.S.-made`` becomes ``us made``."""
    return regexp_replace(_prepare_text(text, join_hyphens), "[^a-z]+", " ")


def normalize_text_join_hyphens(text: ColumnOrName) -> Column:
    """Like :func:`normalize_text`, but join hyphenated words: ``U.S.-made`` becomes ``usmade``."""
    return normalize_text(text, join_hyphens=True)


def canonical_text(text: ColumnOrName) -> Column:
    """Return the cleaned words of the text, separated by single spaces. This is idempotent."""
    return trim(normalize_text(text))


def clean_words(text: ColumnOrName, join_hyphens: bool = False) -> Column:
    """Return the words of :func:`normalize_text` as an array, preserving order and duplicates."""
    return regexp_extract_all(_prepare_text(text, join_hyphens), lit("[a-z]+"), 0)


def has_words(text: ColumnOrName) -> Column:
    """Return whether the text contains any words after cleaning."""
    return _prepare_text(text, join_hyphens=False).rlike("[a-z]")


def tokenize(text: ColumnOrName) -> Column:
    """Split the text on ASCII whitespace without cleaning it. Never produces empty tokens."""
    return regexp_extract_all(null_to_empty(text), lit(r"\S+"), 0)


def document_length(text: ColumnOrName) -> Column:
    """Count the fields delimited by single spaces, including empty ones."""
    text = null_to_empty(text)
    return (octet_length(text) - octet_length(replace(text, lit(" "))) + 1).cast(
        "bigint"
    )


def _build_in_predicate(words: Collection[str]) -> str:
    return f"token IN ({sql_list(sorted(words))})" if words else "false"


def remove_stop_words(tokens_col: str, stop_words: Collection[str]) -> Column:
    """Drop exact matches of ``stop_words`` from the named array column, preserving order and duplicates."""
    return expr(
        f"filter(`{tokens_col}`, token -> NOT {_build_in_predicate(stop_words)})"
    )


def retain_words(tokens_col: str, words: Collection[str]) -> Column:
    """Keep only exact matches of ``words`` in the named array column, preserving order and duplicates."""
    return expr(f"filter(`{tokens_col}`, token -> {_build_in_predicate(words)})")


def filter_scoring_tokens(
    tokens: ColumnOrName, min_length: int = MIN_SCORED_LENGTH
) -> Column:
    """Keep the tokens that are long enough to be scored."""
    return F.filter(tokens, lambda token: length(token) >= min_length)


def term_occurrences(tokens: ColumnOrName, term: Column) -> Column:
    """Count the tokens that equal ``term``."""
    return size(F.filter(tokens, lambda token: token == term)).cast("bigint")


def _map_runs(
    sorted_array: Column,
    key: Callable[[Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``func(start, end)`` to each run of equal keys in a sorted array. The ``end`` index is exclusive."""

    def is_boundary(index: Column) -> Column:
        return (index == 0) | ~key(get(sorted_array, index)).eqNullSafe(
            key(get(sorted_array, index - 1))
        )

    def apply_to_runs(boundaries: Column) -> Column:
        starts = F.slice(boundaries, 1, size(boundaries) - 1)
        return transform(
            starts, lambda start, run_index: func(start, get(boundaries, run_index + 1))
        )

    return let(
        F.filter(sequence(lit(0), size(sorted_array)), is_boundary), apply_to_runs
    )


def bag_of_words(tokens: ColumnOrName) -> Column:
    """Count tokens within each row, as ``array<struct<term, term_count>>`` sorted by term.

    The counts come from run-length encoding the sorted tokens, which avoids shuffling every word.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        def to_term_count(start: Column, end: Column) -> Column:
            return struct(
                get(sorted_tokens, start).alias("term"),
                (end - start).cast("bigint").alias("term_count"),
            )

        return _map_runs(sorted_tokens, lambda token: token, to_term_count)

    return let(sort_array(tokens), run_length_encode)


def word_positions(tokens: ColumnOrName) -> Column:
    """Return the zero-based positions of each term, as ``array<struct<term, positions>>`` sorted by term."""

    def group_by_term(sorted_entries: Column) -> Column:
        def to_term_positions(start: Column, end: Column) -> Column:
            positions = transform(
                sequence(start, end - 1),
                lambda index: get(sorted_entries, index)["position"],
            )
            return struct(
                get(sorted_entries, start)["term"].alias("term"),
                positions.alias("positions"),
            )

        return _map_runs(
            sorted_entries, lambda occurrence: occurrence["term"], to_term_positions
        )

    occurrences = transform(
        tokens,
        lambda token, index: struct(token.alias("term"), index.alias("position")),
    )
    return let(sort_array(occurrences), group_by_term)
