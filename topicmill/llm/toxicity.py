"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The density features use a short fixed word list plus a lexicon of toxic words and stems learned from
the labels. Featurizing a document with a lexicon learned from it would leak its label, so training is
cross-fitted: each fold uses the lexicon of the other folds, and is calibrated on out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    min_by,
    sqrt,
    when,
)

from topicmill.llm.batches import map_column, map_texts, text_bytes
from topicmill.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from topicmill.llm.sampling import sample_per_class
from topicmill.llm.simhash import shingle_hashes
from topicmill.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    FeatureExtractor,
    normalize_token,
    get_lexicon_terms,
)
from topicmill.sources.scratch import materialize, store, temporary_tables

# Default limit on the number of labelled rows used for training.
MAX_ROWS = 12_000
N_FOLDS = 4
FAMILY_SHINGLE_WORDS = 5
# A term enters the lexicon if it occurs in at least this many toxic documents, and its log ratio of
# toxic to clean document frequency exceeds MIN_WEIGHT after subtracting two standard errors.
MIN_TOXIC_DOCS = 3
MIN_WEIGHT = 0.5
MAX_LEXICON_BYTES = 128 * 2**20

Lexicon = tuple[tuple[str, float], ...]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size is bounded by the number of terms and trees."""

    insults: frozenset[str]
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration


def train(
    docs: DataFrame,
    labels: DataFrame,
    insults: Collection[str] = INSULTS,
    max_rows: int = MAX_ROWS,
) -> ToxicityModel:
    """Fit a model on ``docs (doc_id, text)`` and at most ``max_rows`` of ``labels (doc_id, toxic)``, half per class.

    Null labels and null ids are ignored, an id with both labels counts as toxic, and if an id has
    several texts the first in byte order is used. With only one class, every score equals that
    class; with no labels, every score is 0. The lexicon includes every term found to be toxic in
    the sample. Raises ``ValueError`` if it exceeds :data:`MAX_LEXICON_BYTES`.
    """
    insults = frozenset(insults)
    with temporary_tables(docs.sparkSession):
        examples = materialize(_sample_training_examples(docs, labels, max_rows))
        lexicon, *fold_lexicons = _fit_lexicons(examples, insults)
        rows = _build_out_of_fold_features(examples, insults, fold_lexicons)
    fold = rows[:, 0]
    toxic = rows[:, 1]
    features = rows[:, 3:]
    # Spread each class's total weight evenly over its examples to restore the class balance of the labels.
    _, class_indices, class_sizes = np.unique(
        toxic, return_inverse=True, return_counts=True
    )
    sample_weights = (np.bincount(class_indices, rows[:, 2]) / class_sizes)[
        class_indices
    ]

    oof_scores = np.zeros(len(rows))
    for held_out in (fold == fold_id for fold_id in range(N_FOLDS)):
        oof_scores[held_out] = fit_trees(features[~held_out], toxic[~held_out]).predict(
            features[held_out]
        )
    return ToxicityModel(
        insults,
        lexicon,
        fit_trees(features, toxic),
        fit_isotonic(oof_scores, toxic, sample_weights),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row of ``docs (doc_id, text)``: the probability that its full text is toxic.

    A null text is scored as an empty string. Rows are scored independently, so duplicate rows and null
    ids pass through; other columns are ignored, and empty input gives empty output. Identical texts tie
    exactly, as do texts that calibration maps to the same value. No shuffle is needed. A very long text
    uses about 100 bytes of memory per word.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        extractor = _get_cached_feature_reader(model.insults, model.lexicon)
        features = np.array(
            [
                extractor.read(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
        )
        return [pa.array(model.calibration.predict(model.trees.predict(features)))]

    return map_column(
        docs.select("doc_id", text_bytes()), "text", score_batch, "score double"
    )


@lru_cache(maxsize=1)
def _get_cached_feature_reader(
    insults: frozenset[str], lexicon: Lexicon
) -> FeatureExtractor:
    """Return a per-process feature extractor, so that its token cache is reused across tasks."""
    return FeatureExtractor(insults, dict(lexicon))


def _minhash(text: bytes) -> int:
    """Compute the text's MinHash, which near-duplicates usually share."""
    return int(shingle_hashes(text, FAMILY_SHINGLE_WORDS).min(initial=2**63 - 1))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample ``(fold, toxic, weight, text)`` rows, keeping one text per near-duplicate cluster and class.

    Without deduplication, every rare word in a heavily duplicated toxic text would be learned as an
    insult. The weight is the number of labels that the cluster represents.
    """
    valid_labels = labels.where("doc_id IS NOT NULL").selectExpr(
        "doc_id", "int(int(toxic) > 0) AS toxic"
    )
    sample = sample_per_class(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "toxic",
        max_rows,
    )
    labelled = docs.select("doc_id", text_bytes()).join(broadcast(sample), "doc_id")
    texts = labelled.groupBy("doc_id", "toxic", "weight").agg(
        F.min("text").alias("text")
    )
    hashed = map_texts(
        texts, lambda text: (text, _minhash(text)), "text binary, family bigint"
    )
    first_text = min_by("text", "doc_id").alias("text")
    deduplicated = hashed.groupBy("family", "toxic").agg(
        first_text, expr("count(*) * max(weight) AS weight")
    )
    return deduplicated.select(
        (col("family") % N_FOLDS).alias("fold"), "toxic", "weight", "text"
    )


def _fit_lexicons(examples: DataFrame, insults: frozenset[str]) -> list[Lexicon]:
    """Return the lexicon fitted on all examples, followed by one per fold with that fold held out."""
    splits = [lit(True), *(col("fold") != fold_id for fold_id in range(N_FOLDS))]
    counts = [
        [count_if(in_split & (col("toxic") == label)) for label in (1, 0)]
        for in_split in splits
    ]
    class_sizes = examples.select(
        *(array(*split_counts) for split_counts in counts)
    ).first()

    def term_weight(
        toxic_freq: Column, clean_freq: Column, n_toxic: int, n_clean: int
    ) -> Column:
        log_ratio = log(
            (toxic_freq + 0.5) / (n_toxic + 1) / ((clean_freq + 0.5) / (n_clean + 1))
        )
        lower_bound = log_ratio - 2 * sqrt(
            1 / (toxic_freq + 0.5) + 1 / (clean_freq + 0.5)
        )
        return when(
            (toxic_freq >= MIN_TOXIC_DOCS) & (lower_bound > MIN_WEIGHT), lower_bound
        ).otherwise(0.0)

    def extract_distinct_terms(text: bytes) -> list[set[str]]:
        tokens = set(text.decode(errors="replace").lower().split())
        return [
            set(chain.from_iterable(_token_terms(token, insults) for token in tokens))
        ]

    weights = array(
        *(
            term_weight(*split_counts, *sizes)
            for split_counts, sizes in zip(counts, class_sizes)
        )
    )
    postings = map_texts(
        examples, extract_distinct_terms, "terms array<string>"
    ).withColumn("term", explode("terms"))
    weighted = (
        postings.groupBy("term")
        .agg(weights.alias("weights"))
        .where("term != '' AND array_max(weights) > 0")
    )
    stored = store(weighted)
    if stored.n_bytes > MAX_LEXICON_BYTES:
        raise ValueError(
            f"A lexicon of {stored.n_rows} terms is too large for every task to hold. Lower max_rows."
        )
    rows = sorted(stored.frame.collect())
    return [
        tuple((term, term_weights[i]) for term, term_weights in rows if term_weights[i])
        for i in range(len(splits))
    ]


@lru_cache(maxsize=2**16)
def _token_terms(token: str, insults: frozenset[str]) -> list[str]:
    return get_lexicon_terms(normalize_token(token, insults)[0])


def _build_out_of_fold_features(
    examples: DataFrame, insults: frozenset[str], fold_lexicons: list[Lexicon]
) -> np.ndarray:
    """Return a sorted matrix with one row per example: its fold, label, weight and features."""
    extractors: dict[int, FeatureExtractor] = {}

    def extract_features(text: bytes) -> list[list[float]]:
        fold = _minhash(text) % N_FOLDS
        if fold not in extractors:
            extractors[fold] = FeatureExtractor(insults, dict(fold_lexicons[fold]))
        return [extractors[fold].read(text.decode(errors="replace"))]

    feature_rows = map_texts(
        examples, extract_features, "features array<double>"
    ).collect()
    rows = sorted(
        [row.fold, row.toxic, row.weight, *row.features] for row in feature_rows
    )
    return np.array(rows, float).reshape(-1, 3 + len(FEATURES))
