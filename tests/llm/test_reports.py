"""Tests for the built-in reports against pure Python references. All texts and PII are synthetic."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pytest
import xxhash

from tests.comparison import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_classifiers import generate_language_text
from tests.llm.test_deduplication import reference_components, reference_fingerprint
from tests.llm.test_tokens import packed, build_tiktoken_encoding
from topicmill.llm import language_id, queries, toxicity
from topicmill.llm.tokens import resolve_vocabulary_path
from topicmill.llm.toxicity_features import FeatureExtractor
from topicmill.sources.tables import frame_from_rows

LOW_QUALITY_TEXTS = [
    generate_text(70).upper(),
    generate_text(71).replace(" ", " | "),
    generate_text(72, syllables="schaft keit ungen lich"),
]
PII_TEXTS = [
    f"{generate_text(n)} Écris à n{n % 5}@mail.example, 192.0.2.{n % 7} or (212) 555-010{n % 3}."
    for n in range(20)
]
ROWS = make_edge_case_rows() + [
    (1000 + n, text, "en", "web")
    for n, text in enumerate(
        [*LOW_QUALITY_TEXTS, *PII_TEXTS, *(generate_text(n % 90) for n in range(120))]
    )
]


def write_tables(tables_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reports"), documents=documents(spark, ROWS)
    )


def capture_trained_models(monkeypatch, module):
    """Patch `module.train` and return a list that collects each model it trains."""
    models, original_train = [], module.train
    monkeypatch.setattr(
        module,
        "train",
        lambda *tables: models.append(original_train(*tables)) or models[-1],
    )
    return models


def to_utf8_bytes(text):
    return (text or "").encode()


def test_packed_pieces(spark, folder, plain_ids):
    pieces = queries.packed_pieces(spark, folder).collect()
    token_ids_by_doc = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        token_ids_by_doc[doc_id].append(plain_ids(text, 0))
    position_counts = Counter()
    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        byte_range = slice(4 * row.start, 4 * (row.start + row.length))
        assert (4 * row.doc_tokens, row.ids_crc32) in [
            (len(ids), zlib.crc32(ids[byte_range]))
            for ids in token_ids_by_doc[row.doc_id]
        ]
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        position_counts.update(
            (row.doc_id, position)
            for position in range(row.start, row.start + row.length)
        )
    assert position_counts == Counter(
        (doc_id, position)
        for doc_id in token_ids_by_doc
        for ids in token_ids_by_doc[doc_id]
        for position in range(len(ids) // 4)
    )
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * (len(sequence_lengths) - 1)


def test_quality_verdicts_match_exact_quantile_reference(spark, folder):
    verdicts_df = queries.quality_verdicts(spark, folder).drop("broken_rules")
    expected = list(plain.compute_quality_verdicts(ROWS))
    assert {1000, 1001, 1002} <= {
        row[0] for row in expected if not row[-2] and not row[-1]
    }
    assert_rows_equal(verdicts_df, expected)


def test_balanced_shards_split_hash_sorted_texts_evenly_by_bytes(spark, tmp_path):
    rows = [(n, generate_text(n % 900, n % 900 % 40) or None) for n in range(1000)]
    tables_dir = write_tables(tmp_path, documents=documents(spark, rows))
    result = sorted(
        queries.balanced_shards(spark, tables_dir).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    expected = [
        (
            doc_id,
            len(to_utf8_bytes(text)) + 8,
            zlib.crc32(to_utf8_bytes(text)),
            "bytes",
            None,
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in result
        ],
        expected,
    )

    hashes = [
        xxhash.xxh64_intdigest(to_utf8_bytes(rows[row.doc_id][1]), 42) ^ 2**63
        for row in result
    ]
    assert hashes == sorted(hashes)
    sizes = [row.size for row in result]
    shard_counts = Counter(row.shard for row in result)
    assert [row.slot for row in result] == [
        slot for shard in range(24) for slot in range(shard_counts[shard])
    ]
    for row, byte_offset in zip(result, accumulate(sizes, initial=0)):
        assert row.shard - 0.1 <= 24 * byte_offset / sum(sizes) < row.shard + 1.1


def test_near_duplicate_components(spark, folder):
    fingerprints = {text: reference_fingerprint(text) for _, text, *_ in ROWS}
    roots = reference_components(set(fingerprints.values()), 3)
    ids_by_component = defaultdict(list)
    component_by_text = {
        text: roots.get(fingerprint, fingerprint)
        for text, fingerprint in fingerprints.items()
    }
    for doc_id, text, *_ in ROWS:
        ids_by_component[component_by_text[text]] += [] if doc_id is None else [doc_id]
    expected = [
        (
            doc_id,
            f"{fingerprints[text]:016x}",
            min(ids_by_component[component_by_text[text]], default=None),
        )
        for doc_id, text, *_ in ROWS
    ]
    assert_rows_equal(
        queries.near_duplicate_components(spark, folder).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )


def test_token_file_index(spark, folder, plain_ids):
    index = sorted(
        queries.token_file_index(spark, folder).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, len(plain_ids(text, 2)) // 4, zlib.crc32(plain_ids(text, 2)))
        for doc_id, text, *_ in ROWS
    ]
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in index], expected
    )
    assert [row.doc_id for row in index] == sorted(
        (row[0] for row in ROWS), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in index] == list(
        accumulate((row.n_tokens for row in index), initial=0)
    )[:-1]


def test_byte_pair_round_trip(spark, folder):
    encoding = build_tiktoken_encoding(
        plain.load_token_ranks(Path(resolve_vocabulary_path(queries.TOKEN_RANKS)))
    )

    def compute_count_and_digests(text):
        ids = encoding.encode_ordinary(text or "")
        return (
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(to_utf8_bytes(text)).hexdigest(),
        )

    assert_rows_equal(
        queries.byte_pair_round_trip(spark, folder),
        [(doc_id, *compute_count_and_digests(text)) for doc_id, text, *_ in ROWS],
    )


def test_surrogate_texts_replace_pii_one_to_one(spark, folder):
    pii_pattern = re.compile(r"\w+@\w+\.example|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}")
    result = queries.surrogate_texts(spark, folder).collect()
    original_texts = {doc_id: text for doc_id, text, *_ in ROWS}
    pairs = set()
    for row in (row for row in result if row.n_entities):
        replacements = [
            row.text[span.start : span.start + span.length] for span in row.entities
        ]
        pairs.update(
            zip(
                pii_pattern.findall(original_texts[row.doc_id]),
                replacements,
                strict=True,
            )
        )
    surrogate_map = dict(pairs)
    assert (
        len(pairs)
        == len(surrogate_map)
        == len(set(surrogate_map.values()) - surrogate_map.keys())
        == 5 + 7 + 3
    )
    assert all(map(pii_pattern.fullmatch, surrogate_map.values()))
    expected = [
        (doc_id, text and pii_pattern.sub(lambda match: surrogate_map[match[0]], text))
        for doc_id, text, *_ in ROWS
    ]
    assert_rows_equal([(row.doc_id, row.text) for row in result], expected)


def test_predicted_languages_ignore_duplicates_null_texts_and_held_out_labels(
    spark, tmp_path, monkeypatch
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    models = capture_trained_models(monkeypatch, language_id)
    rows = [
        (n, generate_language_text(lang, n, 30), lang)
        for n, lang in enumerate(["many"] * 300 + ["few"] * 60)
    ]
    result_df = queries.predicted_languages(
        spark, write_tables(tmp_path / "plain", documents=documents(spark, rows))
    )
    predictions = sorted(result_df.collect())
    assert [row[:3] for row in predictions] == [
        (doc_id, is_held_out(doc_id), lang) for doc_id, _, lang in rows
    ]
    for row, (_, text, _) in zip(predictions[::9], rows[::9]):
        assert plain.predict_language_probabilities(models[0], text)[
            row.lang_pred
        ] == pytest.approx(row.score, abs=1e-5)

    duplicated_text = next(
        text for doc_id, text, _ in reversed(rows) if not is_held_out(doc_id)
    )
    noise_df = spark.range(1000, 451_000).selectExpr(
        "id", f"if(id > 401000, '{duplicated_text}', NULL)", "'few'"
    )
    relabelled_df = documents(
        spark,
        [
            (doc_id, text, "other" if is_held_out(doc_id) else lang)
            for doc_id, text, lang in rows
        ],
    )
    noisy_dir = write_tables(
        tmp_path / "flooded",
        documents=relabelled_df.select("doc_id", "text", "lang").union(noise_df),
    )
    queries.predicted_languages(spark, noisy_dir)
    assert (
        models[1].languages == ["few", "many"]
        and (models[1].weights == models[0].weights).all()
    )


def test_toxicity_scores_match_tree_predictions_and_ignore_held_out_labels(
    spark, tmp_path, monkeypatch
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def compute_scores(dir_name, is_toxic):
        labels_df = frame_from_rows(
            spark,
            [(doc_id, int(is_toxic(doc_id))) for doc_id, _ in rows],
            "doc_id bigint, toxic int",
        )
        return queries.toxicity_scores(
            spark, write_tables(tmp_path / dir_name, documents=docs, labels=labels_df)
        )

    models = capture_trained_models(monkeypatch, toxicity)
    rows = [
        (
            n,
            generate_text(n, 30)
            + " you grobling!!" * random.Random(n).randint(0, 3) * (n % 4 == 0),
        )
        for n in range(200)
    ]
    docs = documents(spark, rows)
    result_df = compute_scores("true", lambda doc_id: doc_id % 4 == 0)
    extractor = FeatureExtractor(models[0].insults, dict(models[0].lexicon))
    probabilities = {
        doc_id: plain.predict_toxicity_probability(models[0], extractor.read(text))
        for doc_id, text in rows
    }
    expected = [
        (doc_id, is_held_out(doc_id), probability, int(probability >= 0.5))
        for doc_id, probability in probabilities.items()
    ]
    assert_rows_equal(result_df, expected)
    assert_rows_equal(
        compute_scores(
            "flipped", lambda doc_id: (doc_id % 4 == 0) != is_held_out(doc_id)
        ),
        expected,
    )
