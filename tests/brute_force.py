"""Pure Python reference implementations of the library's computations, written for clarity and small inputs only."""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, stop=frozenset(), join_hyphens: bool = False) -> list[str]:
    punctuation = "'.;:?!-" if join_hyphens else "'.;:?!"
    cleaned = "".join(
        char for char in (text or "").translate(_LOWER) if char not in punctuation
    )
    cleaned = cleaned.replace("&quot", " ").replace("&amp", " ")
    normalized = "".join(
        char if char in string.ascii_lowercase else " " for char in cleaned
    )
    return [word for word in normalized.split() if word not in stop]


def topics(line: str | None, strip: bool = True) -> list[str]:
    line = (line or "").strip(string.whitespace if strip else "")
    return [code.translate(_LOWER) for code in line.split(",") if "CAT" in code]


class InMemoryArchive:
    """An archive loaded into memory, with each article's word counts and topics keyed by id."""

    def __init__(self, folder: str):
        self.folder = folder
        self.stop = {row["term"] for row in self.rows("stop_words")}
        self.train, self.test = (
            {
                row["doc_id"]: Counter(words(row["text"], self.stop))
                for row in self.rows(table)
            }
            for table in ("train_docs", "test_docs")
        )
        self.train_topics = {
            row["doc_id"]: topics(row["label_line"])
            for row in self.rows("train_labels")
        }
        test_topics = {
            row["doc_id"]: topics(row["label_line"], strip=False)
            for row in self.rows("test_labels")
        }
        self.truth = {
            doc_id: test_topics[doc_id]
            for doc_id in self.test
            if test_topics.get(doc_id)
        }
        self.instances = [
            (topic, bag, 1.0)
            for doc_id, bag in self.train.items()
            for topic in self.train_topics.get(doc_id, [])
        ]

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def unit_vectors(self, bags: dict[int, Counter]) -> dict[int, dict[str, float]]:
        return compute_unit_vectors(bags, self.train)


def idf(corpus: dict[int, Counter]) -> dict[str, float]:
    doc_freq = Counter(word for bag in corpus.values() for word in bag)
    return {word: math.log(len(corpus) / count) for word, count in doc_freq.items()}


def compute_unit_vectors(
    bags: dict[int, Counter], corpus: dict[int, Counter]
) -> dict[int, dict[str, float]]:
    weights = idf(corpus)
    tfidf = {
        key: {w: n * weights[w] for w, n in bag.items() if weights.get(w)}
        for key, bag in bags.items()
    }
    return {key: unit(vector) for key, vector in tfidf.items() if vector}


def unit(vector: dict[str, float]) -> dict[str, float]:
    norm = math.sqrt(dot(vector, vector))
    return {word: value / norm for word, value in vector.items()}


def dot(left: dict[str, float], right: dict[str, float]) -> float:
    return sum(left[word] * right[word] for word in left.keys() & right.keys())


def components(edges) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


class NaiveBayes:
    """Multinomial naive Bayes with Laplace smoothing, fitted on ``(label, word counts, weight)`` instances."""

    def __init__(self, instances):
        self.docs = Counter()
        self.counts = defaultdict(Counter)
        for label, bag, weight in instances:
            self.docs[label] += weight
            for word, n in bag.items():
                self.counts[label][word] += n * weight
        vocab_size = len({word for counts in self.counts.values() for word in counts})
        self.divisors = {
            label: self.counts[label].total() + vocab_size for label in self.docs
        }

    def score(self, bag: Counter, label: str) -> float:
        likelihood = {
            word: (self.counts[label][word] + 1) / self.divisors[label]
            for word in bag
            if len(word) >= 3
        }
        return math.log(self.docs[label] / self.docs.total()) + sum(
            bag[w] * math.log(p) for w, p in likelihood.items()
        )

    def posteriors(self, bag: Counter) -> dict[str, float]:
        scores = {label: self.score(bag, label) for label in sorted(self.docs)}
        exp_scores = {
            label: math.exp(score - max(scores.values()))
            for label, score in scores.items()
        }
        return {
            label: value / sum(exp_scores.values())
            for label, value in exp_scores.items()
        }

    def predict(self, bag: Counter) -> tuple[str, float]:
        return max(self.posteriors(bag).items(), key=lambda entry: entry[1])
