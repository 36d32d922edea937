"""DuckDB reference SQL for the queries in :mod:`topicmill.plans.search`."""

from topicmill.plans.shared_sql import (
    INSTANCES,
    NO_STOP_WORDS,
    RAW_TOKENS,
    SCORED_TEST_WORDS,
    TRAIN_WORDS,
    clean_text_sql,
    words,
)

_SAVED_SEARCHES = "(SELECT query_id, query_text AS text FROM search_queries)"
_TRACKED_PHRASES = f"(SELECT DISTINCT trim({clean_text_sql('term')}) AS query_id, query_id AS text FROM watch_terms)"


def phrase_hits_sql(articles: str, searches: str = _SAVED_SEARCHES) -> str:
    """Build SQL that matches ``searches`` (``query_id``, ``text``) against ``articles`` (``doc_id``, ``text``)."""
    return f"""
WITH asked AS {words(searches, "query_id", NO_STOP_WORDS)},
sizes AS (SELECT query_id, count(*) AS n_words, count(DISTINCT term) AS n_terms FROM asked GROUP BY ALL),
found AS (
    SELECT query_id, doc_id, term, (article.position - 1)::INTEGER AS place, asked.position - 1 AS word_no
    FROM asked JOIN {words(articles, stop=NO_STOP_WORDS)} AS article USING (term)
),
starts AS (
    SELECT query_id, doc_id, (place - word_no)::INTEGER AS start FROM found JOIN sizes USING (query_id)
    GROUP BY query_id, doc_id, start, n_words HAVING count(*) = n_words
),
places AS (SELECT DISTINCT query_id, doc_id, term, place FROM found),
windows AS (
    SELECT opening.query_id, opening.doc_id, opening.place AS window_start,
        max(next.place) - opening.place + 1 AS window_length
    FROM (
        SELECT query_id, doc_id, place, n_terms, needed.term
        FROM places JOIN sizes USING (query_id)
        JOIN (SELECT DISTINCT query_id, term FROM asked) AS needed USING (query_id)
    ) AS opening ASOF JOIN places AS next
        ON opening.query_id = next.query_id AND opening.doc_id = next.doc_id AND opening.term = next.term
        AND opening.place <= next.place
    GROUP BY opening.query_id, opening.doc_id, opening.place, n_terms HAVING count(*) = n_terms
)
SELECT query_id, doc_id, coalesce(phrase_positions, []) AS phrase_positions, window_start, window_length
FROM windows LEFT JOIN (
    SELECT query_id, doc_id, list(start ORDER BY start) AS phrase_positions FROM starts GROUP BY ALL
) USING (query_id, doc_id)
QUALIFY row_number() OVER (PARTITION BY query_id, doc_id ORDER BY window_length, window_start) = 1
"""


def _excerpts_sql(spans: str) -> str:
    tokens = "(SELECT doc_id, unnest(tokens) AS text, generate_subscripts(tokens, 1) AS token FROM tokenized)"
    return f"""
WITH spans AS ({spans}),
tokenized AS (SELECT doc_id, {RAW_TOKENS} AS tokens FROM train_docs),
homes AS (
    SELECT doc_id, token, row_number() OVER (PARTITION BY doc_id ORDER BY token, position) - 1 AS word_no
    FROM {words(tokens, "doc_id, token", NO_STOP_WORDS)}
)
SELECT spans.*,
    coalesce(array_to_string(tokens[greatest(opening.token - 8, 1):opening.token - 1], ' '), '') AS left_context,
    array_to_string(tokens[opening.token:closing.token], ' ') AS passage,
    coalesce(array_to_string(tokens[closing.token + 1:closing.token + 8], ' '), '') AS right_context
FROM spans JOIN tokenized USING (doc_id)
JOIN homes AS opening ON opening.doc_id = spans.doc_id AND opening.word_no = spans.position
JOIN homes AS closing ON closing.doc_id = spans.doc_id AND closing.word_no = spans.position + n_words - 1
"""


PHRASE_SEARCH = phrase_hits_sql("train_docs")

SEARCH_EXCERPTS = _excerpts_sql(f"""
    SELECT query_id, (row_number() OVER best_first)::INTEGER AS hit_rank, doc_id,
        len(phrase_positions)::INTEGER AS n_phrases, coalesce(phrase_positions[1], window_start) AS position,
        if(n_phrases > 0, n_asked, window_length)::INTEGER AS n_words
    FROM ({PHRASE_SEARCH}) JOIN (
        SELECT query_id, count(*) AS n_asked FROM {words(_SAVED_SEARCHES, "query_id", NO_STOP_WORDS)} GROUP BY ALL
    ) USING (query_id)
    WINDOW best_first AS (
        PARTITION BY query_id ORDER BY len(phrase_positions) DESC, window_length, window_start, doc_id
    )
    QUALIFY hit_rank <= 10
""")

WATCH_TERM_CONCORDANCE = _excerpts_sql(f"""
    SELECT query_id AS term, doc_id, unnest(phrase_positions) AS position,
        len(string_split(query_id, ' '))::INTEGER AS n_words
    FROM ({phrase_hits_sql("train_docs", _TRACKED_PHRASES)})
""")

SEARCH_SUGGESTIONS = f"""
WITH postings AS (SELECT DISTINCT doc_id, term FROM {words("train_docs", stop=NO_STOP_WORDS)}),
vocabulary AS (SELECT term AS candidate, count(*) AS doc_freq FROM postings GROUP BY ALL),
asked AS (
    SELECT DISTINCT query_id, term, term IN (SELECT candidate FROM vocabulary) AS is_known
    FROM {words(_SAVED_SEARCHES, "query_id", NO_STOP_WORDS)}
),
trials AS (
    SELECT query_id, term, candidate, doc_freq, levenshtein(term, candidate)::INTEGER AS distance
    FROM (SELECT *, unnest(range(length(term) - 2, length(term) + 3)) AS n_letters FROM asked WHERE NOT is_known)
    JOIN vocabulary ON length(candidate) = n_letters WHERE distance <= 2
),
known AS (SELECT query_id, coalesce(list(term) FILTER (is_known), []) AS needed FROM asked GROUP BY query_id),
articles AS (SELECT doc_id, list(term) AS held FROM postings GROUP BY doc_id),
tried AS (
    SELECT trials.*, count(*) FILTER (list_has_all(held, needed)) AS n_found
    FROM trials JOIN known USING (query_id) JOIN postings ON postings.term = candidate JOIN articles USING (doc_id)
    GROUP BY ALL
)
SELECT query_id, term, candidate AS suggestion, distance, coalesce(n_found, 0) AS n_docs
FROM asked LEFT JOIN tried USING (query_id, term) WHERE NOT is_known
QUALIFY row_number() OVER (
    PARTITION BY query_id, term ORDER BY n_found = 0, distance, n_found DESC, doc_freq DESC, candidate
) = 1
"""

SPELLING_VARIANTS = f"""
WITH known AS (
    SELECT term AS candidate, count(*) AS n FROM {TRAIN_WORDS}
    WHERE doc_id IN (SELECT doc_id FROM {INSTANCES}) GROUP BY ALL
),
unknown AS (
    SELECT term, count(*) AS n_occurrences FROM {SCORED_TEST_WORDS}
    WHERE term NOT IN (SELECT candidate FROM known) GROUP BY ALL
),
close AS (
    SELECT term, candidate, n, levenshtein(term, candidate)::INTEGER AS distance
    FROM (SELECT term, unnest(range(length(term) - 2, length(term) + 3)) AS n_letters FROM unknown)
    JOIN known ON length(candidate) = n_letters WHERE distance <= 2
)
SELECT term, n_occurrences, count(candidate) AS n_candidates,
    first(candidate ORDER BY distance, n DESC, candidate) AS suggestion, min(distance) AS distance
FROM unknown LEFT JOIN close USING (term) GROUP BY term, n_occurrences
"""

# Enumerates every segmentation, so it is very slow for words with many possible splits.
SPLIT_JOINED_WORDS = f"""
WITH RECURSIVE seen AS (SELECT term, count(*) AS n FROM {words("train_docs", stop=NO_STOP_WORDS)} GROUP BY ALL),
known AS (
    SELECT term AS piece, round(1000000 * ln(total / n))::BIGINT AS cost, ln(n / total) AS log_prob
    FROM seen, (SELECT sum(n) AS total FROM seen) WHERE length(term) >= 2
),
unknown AS (
    SELECT term, count(*) AS n_occurrences FROM {words("test_docs", stop=NO_STOP_WORDS)}
    WHERE term NOT IN (SELECT term FROM seen) GROUP BY ALL
),
splits AS (
    SELECT term, term AS rest, []::VARCHAR[] AS pieces, 0::BIGINT AS cost, 0::DOUBLE AS log_prob FROM unknown
    UNION ALL
    SELECT term, rest[cut + 1:], list_append(pieces, piece), begun.cost + known.cost, begun.log_prob + known.log_prob
    FROM (SELECT *, unnest(range(2, length(rest) + 1)) AS cut FROM splits) AS begun JOIN known ON piece = rest[:cut]
)
SELECT term, n_occurrences, pieces, log_prob FROM splits JOIN unknown USING (term) WHERE rest = ''
QUALIFY row_number() OVER (PARTITION BY term ORDER BY cost, list_transform(pieces, lambda piece: -length(piece))) = 1
"""


def _with_adjacent_words_sql(articles: str) -> str:
    return f"""(
        SELECT *, lag(term) OVER article AS left_word, lead(term) OVER article AS right_word
        FROM {words(articles, stop=NO_STOP_WORDS)} WINDOW article AS (PARTITION BY doc_id ORDER BY position)
    )"""


def _char_trigrams_sql(terms: str) -> str:
    return f"""(
        SELECT term, substring('^^' || term || '$', place, 3) AS triple, substring(triple, 1, 2) AS pair
        FROM (SELECT term, unnest(range(1, length(term) + 2)) AS place FROM {terms})
    )"""


def _suffixes_sql(terms: str) -> str:
    return f"""(
        SELECT term, right(term, cut) AS ending FROM (SELECT term, unnest([1, 2, 3]) AS cut FROM {terms})
        WHERE left(term, -cut) IN (SELECT term FROM vocabulary)
    )"""


CONTEXTUAL_CORRECTIONS = f"""
WITH known_words AS {_with_adjacent_words_sql("train_docs")},
vocabulary AS (SELECT term, count(*) AS n FROM known_words GROUP BY ALL),
totals AS (SELECT coalesce(sum(n), 0) AS n_words, count(*) FILTER (n = 1) AS n_once FROM vocabulary),
occurrences AS (
    SELECT * FROM {_with_adjacent_words_sql("test_docs")} WHERE length(term) >= 3 AND term NOT IN (SELECT term FROM vocabulary)
),
unseen AS (SELECT DISTINCT term FROM occurrences),
known_letters AS {_char_trigrams_sql("vocabulary")},
spelt AS (
    SELECT term, sum(ln((coalesce(n_triple, 0) + 1) / (coalesce(n_pair, 0) + 27))) AS by_letters
    FROM {_char_trigrams_sql("unseen")}
    LEFT JOIN (SELECT triple, count(*) AS n_triple FROM known_letters GROUP BY ALL) USING (triple)
    LEFT JOIN (SELECT pair, count(*) AS n_pair FROM known_letters GROUP BY ALL) USING (pair) GROUP BY term
),
inflected AS (
    SELECT term, sum(n_formed) / (SELECT count(*) FROM vocabulary) ** 2 AS by_ending FROM {_suffixes_sql("unseen")}
    JOIN (SELECT ending, count(*) AS n_formed FROM {_suffixes_sql("vocabulary")} GROUP BY ALL) USING (ending) GROUP BY term
),
readings AS (
    SELECT term, [term] AS pieces, 0 AS n_edits, (SELECT ln((n_once + 1) / (n_words + 1)) FROM totals)
        + coalesce(ln(exp(by_letters) + by_ending), by_letters) AS log_prior
    FROM spelt LEFT JOIN inflected USING (term)
    UNION ALL
    SELECT unseen.term, [vocabulary.term], levenshtein(unseen.term, vocabulary.term) AS distance,
        ln(n / (SELECT n_words FROM totals)) - 10 * distance
    FROM (SELECT term, unnest(range(length(term) - 2, length(term) + 3)) AS n_letters FROM unseen) AS unseen
    JOIN vocabulary ON length(vocabulary.term) = n_letters WHERE distance <= 2
    UNION ALL
    SELECT term, pieces, len(pieces) - 1, log_prob - 6 * (len(pieces) - 1) FROM ({SPLIT_JOINED_WORDS})
),
affinities AS (
    SELECT one.term AS first_word, other.term AS second_word,
        ln(1 + (SELECT n_words FROM totals) * count(*) / (one.n * other.n)) AS affinity
    FROM known_words JOIN vocabulary AS one USING (term) JOIN vocabulary AS other ON other.term = right_word
    GROUP BY one.term, other.term, one.n, other.n
),
scored AS (
    SELECT doc_id, position, term, array_to_string(pieces, ' ') AS correction, n_edits,
        log_prior + coalesce(on_left.affinity, 0) + coalesce(on_right.affinity, 0) AS score
    FROM occurrences JOIN readings USING (term)
    LEFT JOIN affinities AS on_left ON on_left.first_word = left_word AND on_left.second_word = pieces[1]
    LEFT JOIN affinities AS on_right ON on_right.first_word = pieces[-1] AND on_right.second_word = right_word
)
SELECT doc_id, (place - 1)::INTEGER AS position, term, correction, n_edits::INTEGER AS n_edits,
    1 / sum(exp(score - top)) OVER (PARTITION BY doc_id, place) AS confidence
FROM (SELECT * RENAME (position AS place), max(score) OVER (PARTITION BY doc_id, position) AS top FROM scored)
QUALIFY row_number() OVER (PARTITION BY doc_id, place ORDER BY round(score, 9) DESC, n_edits, correction) = 1
"""
