"""Replace personal data (PII) with realistic surrogates, using only built-in DataFrame functions.

Entities map one-to-one to surrogates across the corpus, so a model can still resolve
coreferences. Only the mentions are shuffled to build this mapping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    length,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from topicmill.functions.expressions import let, string_array
from topicmill.llm import pii_patterns as patterns
from topicmill.llm import surrogates
from topicmill.llm.pinned import drop_address_columns
from topicmill.llm.rows import join_by_row_key, row_key
from topicmill.operators.joins import lookup_join
from topicmill.sources.scratch import (
    SizedFrame,
    materialize,
    new_scratch_path,
    store,
    temporary_tables,
)

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, length: int>>"
# Surrogate formats widen as they fill up, so only a corpus with over two billion IPv4 addresses can hit this limit.
MAX_ATTEMPTS = 200

# During detection, each mention is tagged and wrapped in delimiters. Delimiters in the input get a same-size placeholder.
_BORDER, _BORDER_STAND_IN = "\x1e", "\x1f"
_NAME_TAG, _OTHER_TAG = "N", "E"


def replace_entities(
    docs: DataFrame, secret: str | None = None, with_spans: bool = True
) -> DataFrame:
    """Replace PII in ``text`` with surrogates; ``with_spans`` adds ``n_entities`` and ``entities (kind, start, length)``.

    Spans are 0-based character offsets into the new text. Detects e-mail, IP and MAC addresses, phone,
    card, bank and social security numbers, keys and passwords, street addresses, dates of birth and names.
    A name must appear once with a title, an introduction or a listed given name; each of its words and initials
    is then replaced throughout that document, including in uppercase. A date of birth keeps its year.

    Surrogates are derived from ``secret``, so runs with the same secret agree except where a collision had to be
    resolved. Without a secret, the key is a digest of the corpus's entities. Keep query plans and event logs
    private, since they expose the key. Scratch tables with original values are removed before returning.

    Null text stays null, and text without entities is unchanged. Duplicate rows and null ids are
    treated like any other row. Other columns pass through unless their name matches an added column. Empty input
    gives empty output. Runtime is linear in the text length, regardless of how many names it contains.
    """
    spark = docs.sparkSession
    output_path = new_scratch_path(spark, "surrogates")
    with temporary_tables(spark):
        detections = materialize(detect_entities(docs))
        edits = store(
            _build_edits(
                detections,
                assign_surrogates(_get_distinct_entities(detections), secret),
            ),
            output_path,
        )

    text = col("doc.text")
    new_text = when(col("edits").isNull(), text).otherwise(
        let(make_valid_utf8(text).cast("binary"), _apply_edits)
    )
    spans = coalesce("spans", array().cast(SPANS_SCHEMA))
    span_cols = (
        {"n_entities": size(spans).cast("bigint"), "entities": spans}
        if with_spans
        else {}
    )
    input_cols = {
        name: col("doc")[name]
        for name in drop_address_columns(docs).columns
        if name.lower() not in span_cols
    }
    output_cols = input_cols | {"text": new_text} | span_cols
    return join_by_row_key(docs, row_key(), edits, "left").select(
        *(value.alias(name) for name, value in output_cols.items())
    )


def _apply_edits(content: Column) -> Column:
    """Apply a row's ``edits`` to the bytes of its text, which allow constant-time access by offset."""

    def slice_text(start: Column, n_bytes: Column) -> Column:
        return substring(content, start + 1, n_bytes).cast("string")

    parts = transform(
        "edits",
        lambda edit: concat(
            slice_text(edit["gap_start"], edit["gap_bytes"]), edit["replacement"]
        ),
    )
    return concat(array_join(parts, ""), slice_text(col("rest_start"), length(content)))


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership with binary search, since Spark's built-in array and map lookups are linear scans."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    bits = sequence(log2(size(sorted_array) + 1).cast("int"), lit(0), lit(-1))
    return get(sorted_array, aggregate(bits, lit(0), advance)) == value


def _mark_names(marked_text: Column, people: Column) -> Column:
    """Mark each word that is part of a name in ``people``, skipping entities already marked in ``marked_text``."""

    def extract_name_words(person: Column) -> Column:
        without_titles = regexp_replace(person, f"^(?:{patterns.TITLE} )+", "")
        return transform(
            regexp_extract_all(without_titles, lit(patterns.NAME_WORD), 0),
            surrogates.fold_case,
        )

    def map_alternate_parts(
        text: Column, parity: int, func: Callable[[Column], Column], separator: str
    ) -> Column:
        parts = split(text, _BORDER)
        mapped_parts = transform(
            parts,
            lambda part, index: when(index % 2 == parity, func(part)).otherwise(part),
        )
        return array_join(mapped_parts, separator)

    def mark_text(names: Column) -> Column:
        def mark_word(word: Column) -> Column:
            is_name = let(
                surrogates.fold_case(word),
                lambda folded: _sorted_array_contains(folded, names),
            )
            return when(
                is_name, concat(lit(_BORDER + _NAME_TAG), word, lit(_BORDER))
            ).otherwise(word)

        def mark_gap(gap: Column) -> Column:
            return map_alternate_parts(
                regexp_replace(gap, patterns.NAME_WORD, f"{_BORDER}$0{_BORDER}"),
                1,
                mark_word,
                "",
            )

        return map_alternate_parts(marked_text, 0, mark_gap, _BORDER)

    return let(sort_array(flatten(transform(people, extract_name_words))), mark_text)


def detect_entities(docs: DataFrame) -> DataFrame:
    """Return the ``people`` and ``mentions`` of each distinct row with entities, with the gap size before each mention."""
    people = array_distinct(regexp_extract_all("text", lit(patterns.PERSON), 0))
    docs_with_people = docs.select(row_key(), "text", people.alias("people"))
    sanitized_text = replace(
        make_valid_utf8("text"), lit(_BORDER), lit(_BORDER_STAND_IN)
    )
    marked_text = regexp_replace(
        sanitized_text, patterns.ANY_ENTITY, f"{_BORDER}{_OTHER_TAG}$0{_BORDER}"
    )
    marked_text = when(
        size("people") > 0, _mark_names(marked_text, col("people"))
    ).otherwise(marked_text)
    # Filter with explode: a plain filter would be pushed below the projection and scan each text twice.
    text_with_mentions = explode(
        F.filter(array(marked_text), lambda text: text.contains(_BORDER))
    ).alias("marked")

    def parse_mentions(parts: Column) -> Column:
        def parse_mention(index: Column) -> Column:
            gap_sizes = length(parts[index - 1]).alias("gap"), octet_length(
                parts[index - 1]
            ).alias("gap_bytes")
            is_name = parts[index].startswith(_NAME_TAG).alias("is_name")
            return struct(
                substr(parts[index], lit(2)).alias("mention"), is_name, *gap_sizes
            )

        return transform(sequence(lit(1), size(parts) - 1, lit(2)), parse_mention)

    mentions = let(split("marked", _BORDER), parse_mentions).alias("mentions")
    return (
        docs_with_people.select("*", text_with_mentions)
        .select("row_key", "people", mentions)
        .distinct()
    )


def _explode_mentions(detections: DataFrame) -> DataFrame:
    """Return one row per mention. A mention that matches no pattern without its context is classified as a secret."""
    mention = col("mention")
    kind_cases = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in patterns.ENTITIES.items()
    )
    return (
        detections.select("row_key", posexplode("mentions").alias("position", "found"))
        .select("row_key", "position", "found.*")
        .withColumn(
            "kind", coalesce(when(col("is_name"), "name"), *kind_cases, lit("secret"))
        )
        .withColumn("value", surrogates.canonicalize(col("kind"), mention))
    )


def _get_distinct_entities(detections: DataFrame) -> DataFrame:
    """Return the distinct ``(kind, value)``, with ``gender`` set by majority vote of the titles before a given name."""
    votes = _explode_mentions(detections).select("kind", "value", lit(0).alias("vote"))
    people = detections.select(explode("people").alias("person"))
    first_word = f"({patterns.CASED_WORD}(?= )|{patterns.UNCASED_WORD})"
    for title, vote in ((patterns.FEMALE_TITLE, 1), (patterns.MALE_TITLE, -1)):
        given_name = regexp_extract(
            "person", f"^{title} (?:{patterns.TITLE} )*+{first_word}", 1
        )
        title_votes = people.select(
            lit("name"), surrogates.fold_case(given_name).alias("value"), lit(vote)
        )
        votes = votes.union(title_votes.where("value != ''"))
    gender = when(F.sum("vote") > 0, "female").when(F.sum("vote") < 0, "male")
    return votes.groupBy("kind", "value").agg(gender.alias("gender"))


def assign_surrogates(entities: DataFrame, secret: str | None) -> SizedFrame:
    """Return ``(kind, value, surrogate)`` for the distinct ``entities (kind, value, gender)``, one-to-one within a kind.

    A candidate is rejected if it is a real value in the corpus or another entity's surrogate; when candidates
    collide, the entity with the smallest value wins. Rejected entities are retried. Listed given names and the
    days of a year are few enough that all may occur, so they are permuted among themselves instead.
    """
    originals = store(
        entities,
        digest="array(bit_xor(xxhash64(kind, value)), bit_xor(xxhash64(value, kind)))",
    )
    key = hashlib.sha256(
        str(originals.totals["digest"] if secret is None else secret).encode()
    ).digest()
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")
    permuted = when(kind == "name", surrogates.listed_name_surrogate(key, value))
    permuted = permuted.when(
        kind == "birth_date", surrogates.date_surrogate(key, value)
    )
    candidate = coalesce(
        "swapped",
        surrogates.generate_surrogate(kind, value, col("gender"), col("seed"), attempt),
    )
    is_available = col("taken").isNull() & ~array_contains(
        string_array(patterns.LISTED_NAMES), col("surrogate")
    )
    is_first = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value")) == 1
    )

    pending, assignments = originals.frame, []
    reserved = originals.frame.select("kind", value.alias("surrogate"))
    for attempt_number in range(MAX_ATTEMPTS):
        candidates = (
            pending.withColumns({"attempt": lit(attempt_number), "swapped": permuted})
            .withColumn("seed", surrogates.keyed_seed(key, kind, value, attempt))
            .select("kind", "value", "gender", "swapped", candidate.alias("surrogate"))
            .join(
                reserved.withColumn("taken", lit(True)), ["kind", "surrogate"], "left"
            )
            .withColumn(
                "stands", col("swapped").isNotNull() | (is_available & is_first)
            )
        )
        stored_candidates = store(candidates, n_failed="count_if(NOT stands)")
        accepted = stored_candidates.frame.where("stands")
        assignments.append(accepted.select("kind", "value", "surrogate"))
        if not stored_candidates.totals["n_failed"]:
            return store(reduce(DataFrame.union, assignments))
        pending = stored_candidates.frame.where("NOT stands").select(
            "kind", "value", "gender"
        )
        reserved = reserved.union(
            accepted.where("swapped IS NULL").select("kind", "surrogate")
        )
    raise RuntimeError(
        f"Some entities found no unused surrogate in {MAX_ATTEMPTS} attempts."
    )


def _build_edits(detections: DataFrame, assignments: SizedFrame) -> DataFrame:
    """Return the ordered ``edits``, their ``spans`` in the new text, and ``rest_start`` for each row with entities.

    Edits refer to the original text only by the byte ranges to keep, so they contain no original values.
    """
    running_window = (
        Window.partitionBy("row_key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    replacements = (
        lookup_join(_explode_mentions(detections), assignments, ["kind", "value"])
        .withColumn(
            "replacement",
            surrogates.format_surrogate(col("kind"), col("mention"), col("surrogate")),
        )
        .withColumns(
            {
                "length": length("replacement"),
                "n_bytes": col("gap_bytes") + octet_length("mention"),
            }
        )
        .withColumn(
            "start",
            F.sum(col("gap") + col("length")).over(running_window) - col("length"),
        )
        .withColumn(
            "gap_start",
            (F.sum("n_bytes").over(running_window) - col("n_bytes")).cast("int"),
        )
    )
    edit = struct("gap_start", "gap_bytes", "replacement")
    span = struct("kind", "start", "length")
    sorted_changes = sort_array(
        collect_list(struct(edit.alias("edit"), span.alias("span")))
    ).alias("changes")
    changes_by_row = replacements.groupBy("row_key").agg(
        sorted_changes, F.sum("n_bytes").cast("int").alias("rest_start")
    )
    return changes_by_row.selectExpr(
        "row_key", "changes.edit AS edits", "changes.span AS spans", "rest_start"
    )
