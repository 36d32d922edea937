"""Pure Python reference implementations of the operators, written from their definitions, for small inputs only."""

import base64
import math
import re
from collections import Counter
from functools import reduce
from itertools import groupby, pairwise

from topicmill.llm.quality import RULES


def find_runs_brute_force(words, min_length):
    """Return ``(start, length, period)`` for every periodic run, trying each period in ascending order."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            n_words = len(list(group))
            if is_match and n_words + period >= max(min_length, 2 * period):
                periods.setdefault((start, n_words + period), period)
            start += n_words
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_word_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def ranking(docs, queries, k):
    """Yield each query's top ``k`` matches as ``(query_id, rank, doc_id, score)`` by scoring every document."""
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if terms(text)]
    doc_freq = Counter(term for _, bag in bags for term in bag)
    n_terms = sum(bag.total() for _, bag in bags)

    def score(bag, query_terms):
        length_norm = 50 + 50 * bag.total() * len(bags) // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * bag[term] // (1000 * bag[term] + 20 * length_norm))
            for term in query_terms
        )

    for query_id in {query_id for query_id, _ in queries}:
        query_terms = {
            term for key, text in queries if key == query_id for term in terms(text)
        }
        top_k = sorted(
            (-score(bag, query_terms), doc_id is None, doc_id or 0)
            for doc_id, bag in bags
        )[:k]
        for rank, (neg_score, is_null, doc_id) in enumerate(top_k, 1):
            if neg_score:
                yield query_id, rank, None if is_null else doc_id, -neg_score


def load_token_ranks(path):
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, path.read_text().splitlines())
    }


def compute_quality_metrics(text):
    """Return a text's counts with a flag for failing the base checks, and its signals in ``RULES`` order.

    The signals are None if the text fails the base checks.
    """
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    chars = "".join(words)
    repeat_starts = [
        start
        for start in range(len(words))
        if trigram_counts[tuple(words[start : start + 3])] > 1
    ]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(3)})
    n_duplicate_lines = len(lines) - len(set(lines))
    counts = (
        len(words),
        len(chars),
        sum(char in "#*$%&|<>" for char in chars),
        n_duplicate_lines,
        n_repeated,
    )
    if len(words) < 50 or 2 * n_repeated > len(words):
        return (*counts, True), None
    mean_word_length, symbol_ratio, repeat_ratio = (
        count / len(words) for count in (len(chars), counts[2], n_repeated)
    )
    uppercase_ratio = sum(map(str.isupper, chars)) / len(chars)
    return (*counts, False), (
        mean_word_length,
        symbol_ratio,
        uppercase_ratio,
        n_duplicate_lines / len(lines),
        repeat_ratio,
    )


def compute_quality_verdicts(docs):
    """Yield each document's id, counts and verdict, using exact quantiles.

    The quantiles come from the narrowest cohort with at least 50 texts: same language and source,
    then same language, then the whole corpus.
    """
    metrics = {text: compute_quality_metrics(text) for _, text, *_ in docs}
    eligible = {
        (text, lang, source) for _, text, lang, source in docs if metrics[text][1]
    }

    def passes_rule(rule, value, values):
        quantiles = 0.25, 0.75, min(0.995, 1 - 1 / len(values))
        q1, q3, tail = (
            sorted(values)[math.ceil(quantile * len(values) - 1e-9) - 1]
            for quantile in quantiles
        )
        margin = rule.reach * max(
            q3 - q1, min(tail - q1, rule.longest_tail), rule.least_spread
        )
        return value <= q3 + margin and (value >= q1 - margin or not rule.also_too_low)

    for doc_id, text, *group in docs:
        cohorts = [
            [
                metrics[other_text][1]
                for other_text, *other_group in eligible
                if other_group[:n] == group[:n]
            ]
            for n in (2, 1, 0)
        ]
        cohort, (counts, signals) = (
            next((cohort for cohort in cohorts if len(cohort) >= 50), cohorts[-1]),
            metrics[text],
        )
        yield doc_id, *counts, bool(signals) and all(
            map(passes_rule, RULES, signals, zip(*cohort))
        )


def predict_language_probabilities(model, text):
    """Return each language's probability, hashing one n-gram at a time.

    Only supports text made of letters, whitespace and ASCII punctuation.
    """
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    ngrams = [
        normalized[start : start + length]
        for length in range(1, 5)
        for start in range(len(normalized) - length + 1)
    ]
    counts = Counter(
        reduce(lambda h, char: (h + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0) >> 15
        for ngram in ngrams
    )
    margins = sum(
        math.sqrt(count / len(ngrams)) * model.weights[index]
        for index, count in counts.items()
    )
    likelihoods = [
        math.prod(
            (1 + math.exp(-bit * margin)) ** -weight
            for bit, margin, weight in zip(codeword, margins, bit_weights)
        )
        for codeword, bit_weights in zip(model.codewords, model.trust)
    ]
    return {
        language: likelihood / sum(likelihoods)
        for language, likelihood in zip(model.languages, likelihoods)
    }


def predict_toxicity_probability(model, features):
    """Return the calibrated toxicity score by traversing each tree."""

    def get_leaf_value(tree, node=0):
        while node < len(tree.features):
            node = 2 * node + (
                2 if features[tree.features[node]] > tree.thresholds[node] else 1
            )
        return tree.leaves[node - len(tree.features)]

    score = model.trees.intercept + sum(map(get_leaf_value, model.trees.trees))
    points = list(zip(model.calibration.scores, model.calibration.probabilities))
    for (x0, y0), (x1, y1) in pairwise(points):
        if x0 <= score < x1:
            return float(y0 + (y1 - y0) * (score - x0) / (x1 - x0))
    return float(points[0 if score < points[0][0] else -1][1])
