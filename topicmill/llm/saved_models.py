"""Save and load the classifiers and the vector index, so that they can be reused across runs.

Each model is saved as one NumPy archive in a new version of its output. The archive contains only
numbers and JSON, so loading it executes no code. An index version also contains a segment of entries
and references segments from earlier versions, which must be retained for as long as that version is.
"""

from __future__ import annotations

import io
import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from topicmill.llm.boosting import BoostedTrees, Calibration, Tree
from topicmill.llm.language_id import LanguageIdModel
from topicmill.llm.neighbours import VectorIndex, build_index, extend_index
from topicmill.llm.one_bit_codes import Quantizer
from topicmill.llm.toxicity import ToxicityModel
from topicmill.sources import filesystem
from topicmill.sources.versions import (
    MissingOutputError,
    get_latest_version_path,
    new_version,
    parts_to_keep,
)

LANGUAGE_FILE = "languages.npz"
TOXICITY_FILE = "toxicity.npz"
QUANTIZER_FILE = "quantizer.npz"
SEGMENTS_FILE = "segments.json"
TREE_ARRAYS = ("features", "thresholds", "leaves")

# Once an index has this many segments, the newer ones are compacted into one.
MAX_SEGMENTS = 8


def save_language_model(
    spark: SparkSession, model: LanguageIdModel, output: str
) -> None:
    """Save a language identification model as a new version of ``output``."""
    _save_model_arrays(
        spark,
        output,
        LANGUAGE_FILE,
        asdict(model) | {"languages": json.dumps(list(model.languages))},
    )


def load_language_model(spark: SparkSession, output: str) -> LanguageIdModel:
    """Load the latest committed language identification model."""
    arrays = _load_model_arrays(spark, output, LANGUAGE_FILE)
    return LanguageIdModel(
        json.loads(arrays["languages"].item()),
        arrays["codewords"],
        arrays["weights"],
        arrays["trust"],
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, output: str) -> None:
    """Save a toxicity model as a new version of ``output``."""
    tree_arrays = {
        name: [getattr(tree, name) for tree in model.trees.trees]
        for name in TREE_ARRAYS
    }
    extra_fields = {
        "words": json.dumps([sorted(model.insults), model.lexicon]),
        "intercept": model.trees.intercept,
    }
    _save_model_arrays(
        spark,
        output,
        TOXICITY_FILE,
        tree_arrays | asdict(model.calibration) | extra_fields,
    )


def load_toxicity_model(spark: SparkSession, output: str) -> ToxicityModel:
    """Load the latest committed toxicity model."""
    arrays = _load_model_arrays(spark, output, TOXICITY_FILE)
    insults, lexicon = json.loads(arrays["words"].item())
    trees = BoostedTrees(
        arrays["intercept"].item(),
        list(map(Tree, *(arrays[name] for name in TREE_ARRAYS))),
    )
    calibration = Calibration(arrays["scores"], arrays["probabilities"])
    return ToxicityModel(
        frozenset(insults), tuple(map(tuple, lexicon)), trees, calibration
    )


def save_vector_index(vectors: DataFrame, output: str, **options) -> None:
    """Build an index of ``vectors (vec_id, embedding)`` and save it as a new version of ``output``."""
    with new_version(vectors.sparkSession, output) as version:
        _finalize_index(
            build_index(vectors, path=f"{version}/entries", **options), version, {}
        )


def extend_vector_index(vectors: DataFrame, output: str) -> None:
    """Append ``vectors`` to the index in ``output`` and save the result as a new version.

    Existing entries are read only during the occasional compaction of the newer segments.
    """
    spark = vectors.sparkSession
    index, segment_sizes, segments = _read_index(
        spark, get_latest_version_path(spark, output)
    )
    n_retained = parts_to_keep(list(segment_sizes.values()), MAX_SEGMENTS)
    new_segment_df = reduce(
        DataFrame.union,
        (df.select("vec_id", "embedding") for df in [vectors, *segments[n_retained:]]),
    )
    with new_version(spark, output) as version:
        _finalize_index(
            extend_index(index, new_segment_df, f"{version}/entries"),
            version,
            dict(list(segment_sizes.items())[:n_retained]),
        )


def load_vector_index(spark: SparkSession, output: str) -> VectorIndex:
    """Load the latest committed vector index. Raise ``MissingOutputError`` if a segment is missing or incomplete."""
    return _read_index(spark, get_latest_version_path(spark, output))[0]


def _finalize_index(
    index: VectorIndex, version: str, retained_sizes: dict[str, int]
) -> None:
    spark = index.entries.sparkSession
    segment_sizes = retained_sizes | {
        version.rpartition("/")[2]: filesystem.get_total_bytes(
            spark, f"{version}/entries"
        )
    }
    _write_arrays(
        spark,
        f"{version}/{QUANTIZER_FILE}",
        asdict(index.quantizer) if index.quantizer else {},
    )
    filesystem.write_note(
        spark, f"{version}/{SEGMENTS_FILE}", json.dumps(segment_sizes, indent=1)
    )


def _read_index(
    spark: SparkSession, version: str
) -> tuple[VectorIndex, dict[str, int], list[DataFrame]]:
    """Return the index, its segment sizes in bytes keyed by version name, and the segments, oldest first."""
    segment_sizes = json.loads(
        filesystem.read_metadata_file(spark, f"{version}/{SEGMENTS_FILE}")
    )
    segments = []
    for name, expected_bytes in segment_sizes.items():
        path = f"{version.rpartition('/')[0]}/{name}/entries"
        if filesystem.get_total_bytes(spark, path) < expected_bytes:
            raise MissingOutputError(f"{path} is missing or incomplete")
        segments.append(spark.read.parquet(path))
    arrays = _read_arrays(spark, f"{version}/{QUANTIZER_FILE}")
    quantizer = (
        Quantizer(arrays["centres"], arrays["n_probes"].item(), arrays["rotation"])
        if arrays
        else None
    )
    return (
        VectorIndex(reduce(DataFrame.union, segments), quantizer),
        segment_sizes,
        segments,
    )


def _save_model_arrays(
    spark: SparkSession, output: str, name: str, arrays: Mapping[str, object]
) -> None:
    with new_version(spark, output) as version:
        _write_arrays(spark, f"{version}/{name}", arrays)


def _load_model_arrays(
    spark: SparkSession, output: str, name: str
) -> Mapping[str, np.ndarray]:
    return _read_arrays(spark, f"{get_latest_version_path(spark, output)}/{name}")


def _write_arrays(spark: SparkSession, path: str, arrays: Mapping[str, object]) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    filesystem.write_note(spark, path, buffer.getvalue())


def _read_arrays(spark: SparkSession, path: str) -> Mapping[str, np.ndarray]:
    return np.load(
        io.BytesIO(spark.read.format("binaryFile").load(path).first().content)
    )
