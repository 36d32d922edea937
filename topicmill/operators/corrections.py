"""Context-sensitive spelling correction for out-of-vocabulary (OOV) words (Kernighan, Church and Gale, 1990).

An OOV word has three kinds of *candidate*: a known word within two edits, a concatenation of several
known words, or a correctly spelled new word. A candidate's score, in nats, is its log probability,
minus its edit penalties, plus its affinity with the word on either side::

    affinity(left, right) = ln(1 + T * n(left right) / (n(left) * n(right)))

where *n* is the count in the reference corpus and *T* is its total word count. This ranks candidates
like an equally weighted interpolation of a bigram and a unigram model. A new word's probability is the
fraction of words seen only once (Good, 1953) times the probability of its spelling. The latter is its
character trigram probability plus the probability of forming it from a known word and a common suffix.

Candidates are generated once per distinct word and scored once per distinct context, and all models stay DataFrames.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    element_at,
    expr,
    length,
    monotonically_increasing_id,
    struct,
    substring,
)

from topicmill.functions.expressions import rounding_key
from topicmill.functions.text import MIN_SCORED_LENGTH
from topicmill.operators.counts import word_counts
from topicmill.operators.joins import lookup_join, bloom_prefilter
from topicmill.operators.segmentation import split_words
from topicmill.operators.spelling import find_spelling_candidates
from topicmill.session import run_concurrently
from topicmill.sources.scratch import SizedFrame, materialize, store

# Penalties in nats, assuming 1 in 100 words is misspelled, in one of about 200 ways, and 1 in 400 spaces is missing.
EDIT_COST = 10.0
JOINING_COST = 6.0
# 26 letters plus the end-of-word marker.
N_SYMBOLS = 27
MAX_SUFFIX_LETTERS = 3

_CONTEXT_COLUMNS = ["left_word", "term", "right_word"]


def _explode_with_context(docs: DataFrame) -> DataFrame:
    """Explode ``(doc_id, words)`` into words with their ``position`` and neighbours (null at document boundaries)."""
    context_sql = "get(words, position - 1) AS left_word, term, get(words, position + 1) AS right_word"
    explode_sql = f"inline_outer(transform(words, (term, position) -> struct(position, {context_sql})))"
    return docs.selectExpr("doc_id", explode_sql).where("term IS NOT NULL")


def _char_trigrams(words: DataFrame, *keys: str) -> DataFrame:
    """Explode each padded ``term`` into character trigrams (``triple``) with their bigram prefix (``pair``)."""
    padded = words.selectExpr(*keys, "binary(concat('^^', term, '$')) AS letters")
    trigrams_sql = "explode(transform(sequence(1, length(letters) - 2), start -> substring(letters, start, 3))) AS triple"
    return padded.selectExpr(*keys, trigrams_sql).withColumn(
        "pair", substring("triple", 1, 2)
    )


def _score_char_trigrams(oov_words: SizedFrame, vocab: SizedFrame) -> DataFrame:
    """Return the character trigram log probability, ``by_letters``, of each ``word_id``."""
    ngram_counts = materialize(
        _char_trigrams(vocab.frame).groupBy("pair", "triple").count()
    )
    trigram_counts = store(ngram_counts.selectExpr("triple", "count AS n_triple"))
    bigram_counts = store(
        ngram_counts.groupBy("pair").agg(F.sum("count").alias("n_pair"))
    )
    trigrams = lookup_join(
        _char_trigrams(oov_words.frame, "word_id"), trigram_counts, ["triple"], "left"
    )
    trigrams = lookup_join(trigrams, bigram_counts, ["pair"], "left")
    log_prob = expr(
        f"sum(ln((coalesce(n_triple, 0) + 1) / (coalesce(n_pair, 0) + {N_SYMBOLS})))"
    )
    return trigrams.groupBy("word_id").agg(log_prob.alias("by_letters"))


def _split_suffixes(words: DataFrame, vocab: SizedFrame) -> DataFrame:
    """Return one row per split of a word into a known stem (``term``) and a short suffix (``ending``)."""
    splits = words.withColumn("n", expr(f"explode(sequence(1, {MAX_SUFFIX_LETTERS}))"))
    parts = {
        "term": expr("left(term, length(term) - n)"),
        "ending": expr("right(term, n)"),
    }
    return lookup_join(
        splits.where("n < length(term)").withColumns(parts),
        vocab.select("term"),
        ["term"],
        "left_semi",
    )


def _score_unseen_words(oov_words: SizedFrame, vocab: SizedFrame) -> DataFrame:
    """Return each ``term`` with the ``log_prob`` that the next word of a text is a new word with this spelling.

    A suffix's probability is the fraction of known words formed with it. Stems are uniform over the vocabulary.
    """
    suffix_counts = store(_split_suffixes(vocab.frame, vocab).groupBy("ending").count())
    suffix_prob = expr(f"sum(count) / {vocab.n_rows}D / {vocab.n_rows}D AS by_ending")
    inflected = (
        lookup_join(_split_suffixes(oov_words.frame, vocab), suffix_counts, ["ending"])
        .groupBy("word_id")
        .agg(suffix_prob)
    )
    scored = oov_words.frame.join(
        _score_char_trigrams(oov_words, vocab), "word_id"
    ).join(inflected, "word_id", "left")
    oov_log_prob = math.log(
        (vocab.totals["n_once"] + 1) / (vocab.totals["n_words"] + 1)
    )
    return scored.withColumn(
        "log_prob",
        expr("coalesce(ln(exp(by_letters) + by_ending), by_letters)") + oov_log_prob,
    )


def _generate_candidates(occurrences: DataFrame, vocab: SizedFrame) -> SizedFrame:
    """Return one row per ``term`` and candidate, with the candidate's ``pieces``, ``n_edits`` and ``prior`` score."""
    oov_counts = occurrences.groupBy("term").agg(count("*").alias("term_count"))
    oov_words = store(oov_counts.withColumn("word_id", monotonically_increasing_id()))
    new_words, spelling_candidates, segmentations = run_concurrently(
        oov_counts.sparkSession,
        lambda: _score_unseen_words(oov_words, vocab),
        lambda: find_spelling_candidates(oov_words.frame, vocab.frame),
        lambda: split_words(oov_words.frame, vocab.frame),
    )
    edit_candidates = lookup_join(
        spelling_candidates.toDF("unseen", "term", "distance"), vocab, ["term"]
    )
    log_prob = f"ln(term_count / {vocab.totals['n_words']}D)"
    candidate_dfs = [
        new_words.selectExpr(
            "term", "array(term) AS pieces", "0 AS n_edits", "log_prob AS prior"
        ),
        edit_candidates.selectExpr(
            "unseen", "array(term)", "distance", f"{log_prob} - {EDIT_COST}D * distance"
        ),
        segmentations.selectExpr(
            "term",
            "pieces",
            "size(pieces) - 1",
            f"log_prob - {JOINING_COST}D * (size(pieces) - 1)",
        ),
    ]
    return store(reduce(DataFrame.union, candidate_dfs))


def _bigram_affinities(
    bigrams: DataFrame, reference_docs: DataFrame, vocab: SizedFrame
) -> SizedFrame:
    """Compute the ``affinity`` of each of ``bigrams (first_word, second_word)`` found in the reference corpus."""
    distinct_bigrams = store(bigrams.dropna().distinct())
    corpus_bigrams = (
        _explode_with_context(reference_docs)
        .select("term", "right_word")
        .toDF(*bigrams.columns)
    )
    prefiltered = bloom_prefilter(corpus_bigrams, distinct_bigrams, bigrams.columns)
    # Materialize, or Spark would push the exact join below the aggregation and shuffle every word of the corpus.
    bigram_counts = materialize(
        prefiltered.groupBy(bigrams.columns).agg(count("*").alias("n_both"))
    )
    matched = materialize(
        bigram_counts.join(
            distinct_bigrams.frame.hint("merge"), bigrams.columns, "left_semi"
        )
    )
    for side in ("first", "second"):
        matched = lookup_join(
            matched.withColumn("term", col(f"{side}_word")), vocab, ["term"]
        )
        matched = matched.withColumnRenamed("term_count", f"n_{side}")
    affinity = (
        f"ln(1 + {vocab.totals['n_words']}D * n_both / n_first / n_second) AS affinity"
    )
    return store(matched.selectExpr(*bigrams.columns, affinity))


def _score_candidates(
    candidates: DataFrame, reference_docs: DataFrame, vocab: SizedFrame
) -> DataFrame:
    """Compute each candidate's ``score`` in its context: its prior plus its affinity with both neighbours."""
    sides = [
        {"first_word": col("left_word"), "second_word": element_at("pieces", 1)},
        {"first_word": element_at("pieces", -1), "second_word": col("right_word")},
    ]
    bigrams = reduce(
        DataFrame.union, (candidates.withColumns(side).select(*side) for side in sides)
    )
    affinities = _bigram_affinities(bigrams, reference_docs, vocab)
    scored = candidates.withColumnRenamed("prior", "score")
    for side in sides:
        matched = lookup_join(scored.withColumns(side), affinities, list(side), "left")
        scored = matched.withColumn(
            "score", expr("score + coalesce(affinity, 0)")
        ).drop("affinity", *side)
    return scored


def propose_corrections(docs: DataFrame, reference_docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, position, term, correction, n_edits, confidence)`` for each OOV word occurrence in ``docs``.

    Both inputs are ``(doc_id, words)`` and should retain stop words, which are informative context. Words
    shorter than three letters are skipped, and positions are 0-based. ``correction`` is the best candidate,
    with its words separated by spaces. A missing space counts as one edit, and a word left unchanged has
    zero. ``confidence`` is that candidate's probability, normalized over all candidates. Ties are broken by
    fewest edits, then alphabetically. Context uses the original neighbours, even if they are corrected too.
    """
    totals = {
        "n_words": "coalesce(sum(term_count), 0)",
        "n_once": "count_if(term_count = 1)",
    }
    vocab = store(word_counts(reference_docs), **totals)
    # Mark document boundaries with an empty string, since null join keys wouldn't match.
    eligible_words = (
        _explode_with_context(docs)
        .where(length("term") >= MIN_SCORED_LENGTH)
        .fillna("", _CONTEXT_COLUMNS)
    )
    occurrences = materialize(
        lookup_join(
            eligible_words,
            vocab.in_demand("term_count").select("term"),
            ["term"],
            "left_anti",
        )
    )
    candidates = materialize(
        lookup_join(
            occurrences.select(_CONTEXT_COLUMNS).distinct(),
            _generate_candidates(occurrences, vocab),
            ["term"],
        )
    )

    odds = expr(
        f"exp(score - max(score) OVER (PARTITION BY {', '.join(_CONTEXT_COLUMNS)}))"
    )
    sort_key = struct(
        -rounding_key(col("score"), 9),
        "n_edits",
        array_join("pieces", " ").alias("correction"),
    )
    by_context = (
        _score_candidates(candidates, reference_docs, vocab)
        .withColumn("odds", odds)
        .groupBy(_CONTEXT_COLUMNS)
    )
    best_candidates = store(
        by_context.agg(
            F.min(sort_key).alias("best"), expr("1 / sum(odds) AS confidence")
        )
    )
    corrections = lookup_join(occurrences, best_candidates, _CONTEXT_COLUMNS)
    return corrections.select(
        "doc_id", "position", "term", "best.correction", "best.n_edits", "confidence"
    )


def apply_corrections(docs: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace the word at each ``position`` in ``docs (doc_id, words)`` with the words of its ``correction``."""
    sorted_fixes = expr(
        "sort_array(collect_list(struct(position, split(correction, ' ') AS pieces))) AS fixes"
    )
    with_fixes = lookup_join(
        docs, store(corrections.groupBy("doc_id").agg(sorted_fixes)), ["doc_id"], "left"
    )

    def slice_unchanged(fix_index: str, end: str) -> str:
        """Build SQL for the words between the fix preceding ``fix_index`` and position ``end`` (exclusive)."""
        start = f"coalesce(get(fixes, {fix_index} - 1).position + 1, 0)"
        return f"slice(words, {start} + 1, {end} - {start})"

    segments = f"transform(fixes, (fix, fix_no) -> concat({slice_unchanged('fix_no', 'fix.position')}, fix.pieces))"
    corrected = (
        f"concat(flatten({segments}), {slice_unchanged('size(fixes)', 'size(words)')})"
    )
    return with_fixes.withColumn(
        "words", expr(f"if(fixes IS NULL, words, {corrected})")
    ).select(docs.columns)
