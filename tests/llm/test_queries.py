"""Tests for the built-in reports and the corpus pipeline, run on Parquet tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.shuffles import get_shuffled_columns
from topicmill.llm import queries, queries_sql
from topicmill.session import BROADCAST_BYTES_KEY


def write_documents(spark, tables_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    docs.write.parquet(str(tables_dir / "documents.parquet"))
    return str(tables_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_documents(spark, tmp_path_factory.mktemp("odd"), make_edge_case_rows())


def test_exact_duplicates_match_sql(spark, odd_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, odd_dir), queries_sql.EXACT_DUPLICATES, odd_dir
    )


def test_quality_counts_match_sql(spark, odd_dir):
    counts_df = queries.quality_verdicts(spark, odd_dir).drop("kept", "broken_rules")
    assert_matches_sql(counts_df, queries_sql.QUALITY_COUNTS, odd_dir)


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (queries.predicted_languages, "documents", "lang_pred = lang", 0.99),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample_dir, query, table, is_right, least
):
    labels_df = spark.read.parquet(str(Path(sample_dir) / f"{table}.parquet"))
    held_out_df = query(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least


def test_pipeline_applies_every_stage_with_and_without_broadcast(
    spark, tmp_path, plain_ids, monkeypatch, setting
):
    # Synthetic cases: a low-quality text, an exact duplicate, a near duplicate and an email address.
    injected_texts = [
        generate_text(70).upper(),
        generate_text(71),
        generate_text(71) + "\n",
        generate_text(72),
        generate_text(72).lower(),
        generate_text(73) + " a@b.example",
    ]
    rows = make_edge_case_rows() + [
        (1000 + n, text, "en", "web") for n, text in enumerate(injected_texts)
    ]
    tables_dir = write_documents(spark, tmp_path, rows)
    stage_inputs = []

    def with_input_capture(stage):
        return lambda session, docs, tables: stage_inputs.append(
            docs.collect()
        ) or stage(session, docs, tables)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, tables_dir).collect()

    remaining_by_stage = [
        sorted(
            row.doc_id - 1000 for row in stage_rows if row.doc_id in range(1000, 1006)
        )
        for stage_rows in stage_inputs
    ]
    assert remaining_by_stage == [
        [0, 1, 2, 3, 4, 5],
        [1, 2, 3, 4, 5],
        [2, 3, 4, 5],
        [2, 3, 5],
        [2, 3, 5],
    ]
    assert len({tuple(stage_rows[0].asDict()) for stage_rows in stage_inputs}) == 1
    (anonymized_row,) = set(stage_inputs[4]) - set(stage_inputs[3])
    assert (
        anonymized_row.doc_id == 1005
        and "a@b." not in anonymized_row.text
        and anonymized_row.n_chars == len(anonymized_row.text)
    )
    anonymized_pieces = sorted(
        (row.start, row.ids) for row in pieces if row.doc_id == 1005
    )
    assert b"".join(ids for _, ids in anonymized_pieces) == plain_ids(
        anonymized_row.text, 0
    )
    assert sum(4 * row.length for row in pieces) == sum(
        len(plain_ids(row.text, 0)) for row in stage_inputs[4]
    )

    def with_shuffle_tracking(stage):
        def run(*args):
            result_df = stage(*args)
            shuffles_corpus.append(
                bool(get_shuffled_columns(result_df) & {"doc", "text", "ids"})
            )
            return result_df

        return run

    # Use distinct input rows: choosing which of several identical rows to keep adds a small extra shuffle.
    shuffles_corpus = []
    distinct_dir = write_documents(
        spark, tmp_path / "distinct", list(dict.fromkeys(rows))
    )
    monkeypatch.undo()
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            (name, with_shuffle_tracking(stage))
            for name, stage in corpus_pipeline.STAGES
        ],
    )
    with setting(BROADCAST_BYTES_KEY, 0), setting(
        "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        assert_rows_equal(corpus_pipeline.run(spark, distinct_dir), pieces)
    assert shuffles_corpus == [True, False, False, False, False]


def test_pipeline_script_handles_empty_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(
        [
            "--tables",
            write_documents(spark, tmp_path, []),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(spark.read.parquet(str(next((tmp_path / "out").glob("v*")))), [])
