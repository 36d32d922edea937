"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over hashed
character n-grams. Loss-weighted decoding (Escalera et al., 2010) selects the nearest codeword, weighting
each bit by its classifier's training accuracy on that language, so a few bit errors are tolerated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, pmod, xxhash64

from topicmill.llm.batches import map_texts
from topicmill.llm.characters import IS_LETTER, IS_WORD_SEPARATOR, to_code_points
from topicmill.llm.sampling import sample_per_class
from topicmill.shipping import distribute_package
from topicmill.sources.scratch import SizedFrame, store, temporary_tables

UNDETERMINED = "und"
# Default limit on the number of labelled rows used for training.
MAX_ROWS = 3000

LONGEST_NGRAM = 4
FEATURE_BITS = 17
# Limiting the code length keeps the model weights within 32 MB.
MAX_CODE_BITS = 63
# Word counts of the random passages sampled from each training document, in addition to its full text.
PASSAGE_WORDS = (1, 2, 3, 6, 20)
# Approximate size of the features that one task trains on. A single text has at most 1 MB of features.
SHARD_BYTES = 64 * 2**20

SPACE = np.uint32(ord(" "))
# 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
FEATURE = np.dtype([("index", "<u4"), ("value", "<f4")])


def ngram_features(text: str) -> np.ndarray:
    """Return a sparse unit vector of square-rooted hashed n-gram frequencies, empty if the text has no letters."""
    code_points = to_code_points(f" {text.lower()} ")
    if not IS_LETTER.take(code_points).any():
        return np.zeros(0, FEATURE)
    is_separator = IS_WORD_SEPARATOR.take(code_points)
    code_points = np.where(is_separator, SPACE, code_points)[
        np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    ]
    hashes = [code_points * HASH_MULTIPLIER]
    for shift in range(1, LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] + code_points[shift:]) * HASH_MULTIPLIER)
    indices, counts = np.unique(
        np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True
    )
    features = np.empty(len(indices), FEATURE)
    features["index"], features["value"] = indices, np.sqrt(counts / counts.sum())
    return features


def build_codebook(n_languages: int) -> np.ndarray:
    """Build a codebook with one row of +1/-1 values per language.

    Uses an exhaustive code (every binary split) if it fits in :data:`MAX_CODE_BITS`. Otherwise, picks
    the random candidate with the largest minimum Hamming distance.
    """
    n_splits = 2 ** max(1, n_languages - 1) - 1
    if n_splits <= MAX_CODE_BITS:
        return (
            np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1
        ) * 2.0 - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1, MAX_CODE_BITS
    )
    return max(
        (rng.permuted(balanced_splits, axis=0) for _ in range(100)), key=least_distance
    )


def least_distance(codewords: np.ndarray) -> float:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (codewords.shape[1] - codewords @ codewords.T) / 2
    return float(
        distances[np.triu_indices(len(codewords), 1)].min(initial=codewords.shape[1])
    )


@dataclass(frozen=True)
class LanguageIdModel:
    """The per-bit classifiers, with the codebook and weights used to decode their output."""

    languages: Sequence[str]
    codewords: np.ndarray
    # One column of n-gram weights per bit.
    weights: np.ndarray
    # Decoding weight of each bit for each language. Each row sums to the code length divided by the
    # minimum Hamming distance, so that loss differences are on the scale of one classifier's log-odds.
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability, based on the weighted logistic loss of ``margins`` against its codeword."""
        losses = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        return odds / odds.sum()


def train(
    labelled_df: DataFrame, max_rows: int = MAX_ROWS, epochs: int = 3
) -> LanguageIdModel:
    """Train a model on at most ``max_rows`` rows of ``labelled_df (text, lang)``, sampled equally per language.

    Rows with a null language or no letters are skipped and duplicates count once, so each language
    contributes either its quota or all of its distinct texts. Other columns are ignored, and empty input
    produces a model with no languages. Training runs on the executors and only the model is collected
    to the driver, regardless of text length.
    """
    valid_df = labelled_df.select("text", col("lang").cast("string")).where(
        col("text").rlike(r"\p{L}")
    )
    with temporary_tables(labelled_df.sparkSession):
        sample_df = sample_per_class(valid_df, "lang", max_rows).select("lang", "text")
        features_df = map_texts(
            sample_df,
            lambda text: [list(_iter_training_examples(text))],
            "examples array<binary>",
        )
        exploded_df = features_df.select(
            "lang", explode("examples").alias("example")
        ).where("length(example) > 0")
        examples = store(exploded_df, languages="sort_array(collect_set(lang))")
        languages = list(examples.totals["languages"])
        codewords = build_codebook(len(languages))
        weights, n_correct = _fit_in_shards(examples, languages, codewords, epochs)
    bit_weights = (n_correct + 1) / (n_correct + 1).sum(axis=1, keepdims=True)
    return LanguageIdModel(
        languages,
        codewords,
        weights,
        bit_weights * codewords.shape[1] / max(1, least_distance(codewords)),
    )


def _fit_in_shards(
    examples: SizedFrame, languages: list[str], codewords: np.ndarray, epochs: int
) -> list[np.ndarray]:
    """Return the weights averaged over shards (Zinkevich et al., 2010) and correct-prediction counts per language and bit."""
    n_shards = examples.n_bytes // SHARD_BYTES + 1
    n_bits = codewords.shape[1]

    def fit_shard(shard: pa.Table) -> pa.Table:
        pairs = sorted(zip(shard["lang"].to_pylist(), shard["example"].to_pylist()))
        labels = [languages.index(language) for language, _ in pairs]
        features = [np.frombuffer(example, FEATURE) for _, example in pairs]
        weights = _fit_bit_classifiers(features, codewords[labels], epochs)
        n_correct = np.zeros(codewords.shape, np.float32)
        for example, label in zip(features, labels):
            n_correct[label] += (
                _compute_margins(weights, example) * codewords[label] > 0
            )
        weights_and_counts = np.vstack([weights / n_shards, n_correct])
        nonzero_rows = np.flatnonzero(weights_and_counts.any(axis=1))
        row_values = pa.ListArray.from_arrays(
            np.arange(len(nonzero_rows) + 1) * n_bits,
            weights_and_counts[nonzero_rows].ravel(),
        )
        return pa.table({"number": nonzero_rows, "numbers": row_values})

    distribute_package(examples.frame.sparkSession)
    shards = examples.frame.withColumn(
        "shard", pmod(xxhash64("example"), n_shards)
    ).groupBy("shard")
    sum_expr = expr(
        f"array({', '.join(f'float(sum(numbers[{bit}]))' for bit in range(n_bits))}) AS numbers"
    )
    row_sums = (
        shards.applyInArrow(fit_shard, "number bigint, numbers array<float>")
        .groupBy("number")
        .agg(sum_expr)
        .toArrow()
    )
    weights_and_counts = np.zeros(
        (2**FEATURE_BITS + len(languages), n_bits), np.float32
    )
    weights_and_counts[row_sums["number"].to_numpy()] = (
        pc.list_flatten(row_sums["numbers"]).to_numpy().reshape(-1, n_bits)
    )
    return [
        weights_and_counts[: 2**FEATURE_BITS],
        weights_and_counts[2**FEATURE_BITS :].astype(float),
    ]


def _iter_training_examples(text: bytes) -> Iterator[bytes]:
    """Yield serialized features for random passages and for the full text.

    Passages are included because full texts are too easy to classify for the model to generalize to short ones.
    """
    words = text.decode(errors="replace").split()
    rng = np.random.default_rng(zlib.crc32(text))
    for length in (
        *(length for length in PASSAGE_WORDS if length < len(words)),
        len(words),
    ):
        start = rng.integers(len(words) - length + 1)
        yield ngram_features(" ".join(words[start : start + length])).tobytes()


def _compute_margins(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(features["value"]) @ weights.take(
        features["index"], axis=0
    )


def _fit_bit_classifiers(
    examples: Sequence[np.ndarray],
    target_bits: np.ndarray,
    epochs: int,
    initial_lr: float = 4.0,
) -> np.ndarray:
    """Fit logistic regressions for all bits at once, using SGD with a learning rate that decays linearly to zero."""
    weights = np.zeros((2**FEATURE_BITS, target_bits.shape[1]), np.float32)
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for index, lr in zip(order, np.linspace(initial_lr, 0, len(order), endpoint=False)):
        example = examples[index]
        error = (
            target_bits[index] - np.tanh(_compute_margins(weights, example) / 2)
        ) / 2
        weights[example["index"]] += np.outer(
            example["value"], (lr * error).astype(np.float32)
        )
    return weights


def identify(
    docs: DataFrame, model: LanguageIdModel, min_lead: float = 0.5
) -> DataFrame:
    """Predict the language of each row of ``docs (doc_id, text)`` from its full text.

    Returns ``doc_id, lang_pred, score, ambiguous``. A prediction is ambiguous if its ``score`` exceeds the
    runner-up's by less than ``min_lead``; ties are broken alphabetically by language. If the text is null
    or has no letters, or the model has no languages, the result is ``und``, ambiguous, with score 0.

    Rows are processed independently, without a shuffle. Other columns are ignored, and empty input
    returns no rows. Very long texts need about 60 bytes of memory per character.
    """

    def predict_language(text: bytes) -> tuple[str, float, bool]:
        features = ngram_features(text.decode(errors="replace"))
        if not len(features) or not model.languages:
            return UNDETERMINED, 0.0, True
        probabilities = model.decode(_compute_margins(model.weights, features))
        *_, runner_up, best = 0.0, *np.sort(probabilities).tolist()
        return (
            model.languages[probabilities.argmax()],
            best,
            best - runner_up < min_lead,
        )

    return map_texts(
        docs.select("doc_id", "text"),
        predict_language,
        "lang_pred string, score double, ambiguous boolean",
    )
