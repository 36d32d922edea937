"""End-to-end tests for the CLI commands, from input files to output files."""

from math import log
from pathlib import Path

import pytest

from tests import archives
from tests.archives import TINY_ARCHIVE_TABLES
from tests.comparison import assert_rows_equal, read_part_file_lines
from topicmill import cli
from topicmill.plans.catalog import discover_queries

FILES = {
    "articles": "The oil-price, oil!\n\nThe vote\n",
    "labels": "M14,MCAT\nE11\nGCAT,G15,ECAT\n",
    "test": "Vote\noil\n\n",
    "truth": "ECAT\nGCAT\nC15\nMCAT\n",
    "stop": "the\n",
    "custom": "the\nvote\n",
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that resolves path options under `tmp_path` and returns the exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)

    def invoke(*args, **paths):
        options = [
            f"--{name.replace('_', '-')}={tmp_path / path}"
            for name, path in paths.items()
        ]
        exit_code = cli.main([*args, *options])
        return exit_code, "".join(capsys.readouterr())

    return invoke


def newest(output_dir):
    return max(output_dir.glob("v*"))


def test_classify_then_evaluate_then_rerun(run, tmp_path):
    paths = {
        "train_articles": "articles",
        "train_labels": "labels",
        "stop_words": "stop",
        "output": "out",
    }
    assert run("classify", test_articles="test", **paths)[0] == 0
    assert read_part_file_lines(newest(tmp_path / "out")) == ["ecat", "mcat", "ecat"]
    assert run("evaluate", labels="truth", predictions="out") == (
        0,
        "T 1\nF 1\nS 1\naccuracy 50.00%\n",
    )

    run("classify", test_articles="stop", **paths)
    assert run("evaluate", labels="truth", predictions="out") == (
        0,
        "T 1\nF 0\nS 0\naccuracy 100.00%\n",
    )


def test_reports_line_count_mismatch(run, tmp_path):
    paths = {
        "train_articles": "articles",
        "train_labels": "truth",
        "test_articles": "test",
        "stop_words": "stop",
    }
    exit_code, message = run("classify", output="out", **paths)
    assert exit_code == 1
    assert "has 3 lines" in message and "has 4" in message
    assert not (tmp_path / "out").exists()


def test_reports_missing_input(run):
    exit_code, message = run("evaluate", labels="nowhere", predictions="truth")
    assert exit_code == 1 and "nowhere" in message


def test_count_words(run, tmp_path):
    run("count-words", articles="articles", stop_words="custom", output="out")
    assert read_part_file_lines(newest(tmp_path / "out")) == [
        "1\toil\t1",
        "2\toilprice\t1",
    ]


def test_clean_labels_and_label_pairs(spark, run, tmp_path):
    assert "Cleaned 3 lines" in run("clean-labels", labels="labels", output="clean")[1]
    assert read_part_file_lines(newest(tmp_path / "clean")) == [
        "MCAT",
        "empty list",
        "GCAT,ECAT",
    ]
    run("cleaned-label-pairs", labels="clean", output="pairs")
    pairs_df = spark.read.parquet(str(newest(tmp_path / "pairs")))
    assert_rows_equal(pairs_df, [(0, "MCAT"), (1, None), (2, "GCAT"), (2, "ECAT")])
    assert "GCAT" in run("label-pairs", labels="labels")[1]


def test_tfidf(spark, run, tmp_path):
    run("tfidf", articles="articles", output="out")
    version_dir = newest(tmp_path / "out")
    assert {path.name for path in version_dir.iterdir() if path.is_dir()} == {
        "term_frequencies",
        "idf",
        "weights",
    }
    weights_df = (
        spark.read.parquet(str(version_dir / "weights"))
        .where("doc_id = 2")
        .select("term", "tfidf")
    )
    assert_rows_equal(weights_df, [("the", log(3 / 2) / 2), ("vote", log(3) / 2)])


def test_tfidf_of_raw_tokens(spark, run, tmp_path):
    run("raw-tfidf", articles="articles", output="out")
    weights_df = (
        spark.read.parquet(str(newest(tmp_path / "out") / "weights"))
        .where("doc_id = 0")
        .select("term", "tfidf")
    )
    assert_rows_equal(
        weights_df,
        [("The", log(3 / 2) / 3), ("oil-price,", log(3) / 3), ("oil!", log(3) / 3)],
    )


def test_write_likelihood_tables_then_classify(spark, run, tmp_path):
    run("likelihood-tables", articles="articles", labels="labels", output="tables")
    run(
        "classify-by-likelihoods",
        likelihoods="tables",
        articles="articles",
        output="out",
    )
    assert_rows_equal(
        spark.read.parquet(str(newest(tmp_path / "out"))),
        [
            (0, "mcat", log(1 / 3 * (2 / 7) ** 3)),
            (1, "ecat", log(1 / 3)),
            (2, "ecat", log(1 / 3 * (2 / 6) ** 2)),
        ],
    )


def test_backlog_is_processed_in_multiple_micro_batches(run, tmp_path):
    for file_index in range(2):
        message = (7, 8, None, archives.START, archives.START, "Oil")
        archives.write_table(
            tmp_path / "feed" / f"{file_index}.parquet", "article_feed", [message]
        )
    options = ["--files-per-batch=1", "--forget-after=30 days"]
    _, cli_output = run(
        "follow-word-counts", *options, articles="feed", stop_words="stop", output="out"
    )
    assert "|oil|1|1|" in cli_output.replace(" ", "")
    assert len(list((tmp_path / "out" / "changes").glob("v*"))) >= 2


def test_merge_and_enrich_stop_lists(run, tmp_path):
    run("merge-stop-lists", standard="stop", custom="custom", output="merged")
    assert read_part_file_lines(newest(tmp_path / "merged")) == ["the", "vote"]
    run(
        "enrich-stop-list",
        "--count=1",
        articles="articles",
        stop_words="merged",
        output="enriched",
    )
    assert read_part_file_lines(newest(tmp_path / "enriched")) == ["oil", "the", "vote"]


def test_standard_stop_list_defaults_to_english(run, tmp_path):
    run("merge-stop-lists", custom="custom", output="merged")
    assert {"and", "dont", "vote"} < set(
        read_part_file_lines(newest(tmp_path / "merged"))
    )


def test_export_archive_and_run_end_to_end(run, tmp_path):
    archives.write_archive(tmp_path / "archive", TINY_ARCHIVE_TABLES)
    run("export", archive="archive", output="files")
    assert read_part_file_lines(tmp_path / "files" / "train_labels") == [
        "MCAT",
        "GCAT",
        "GCAT",
    ]
    assert (
        "accuracy 66.67%"
        in run("train-predict-evaluate", archive="archive", output="out")[1]
    )


def test_train_then_predict(run, tmp_path):
    archives.write_archive(tmp_path / "archive", TINY_ARCHIVE_TABLES)
    run("train", archive="archive", output="model")
    run("predict", model="model", articles="test", output="out")
    assert read_part_file_lines(newest(tmp_path / "out")) == ["gcat", "mcat", "gcat"]


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [
        name
        for name in [*cli.COMMANDS, *discover_queries()]
        if f"`{name}`" not in readme
    ] == []


def test_list_and_run_queries_by_name(run, tmp_path):
    archives.write_archive(tmp_path / "archive", TINY_ARCHIVE_TABLES)
    assert "document_lengths" in run("list-queries")[1]
    assert "n_fields" in run("query", "--name=document_lengths", archive="archive")[1]
    with pytest.raises(SystemExit):
        run("query", "--name=nothing", archive="archive")


def test_search_commands_on_text_files(run, spark, tmp_path):
    def read_output(output_name):
        return spark.read.parquet(str(newest(tmp_path / output_name)))

    (tmp_path / "new").write_text("price, oil\nvotte oilprice\n")
    run("index-positions", articles="articles", output="index")
    run("find-phrases", index="index", searches="new", output="phrases")
    assert_rows_equal(read_output("phrases"), [(0, 0, [2], 1, 2)])
    run(
        "quote-phrases",
        index="index",
        articles="articles",
        searches="new",
        output="quotes",
    )
    assert_rows_equal(
        read_output("quotes"), [(0, 0, 2, 2, "The", "oil-price, oil!", "")]
    )
    run(
        "quote-phrases",
        "--best=1",
        "--context=0",
        index="index",
        articles="articles",
        searches="new",
        output="quotes",
    )
    assert_rows_equal(
        read_output("quotes"), [(0, 1, 0, 1, 2, 2, "", "oil-price, oil!", "")]
    )
    run("mend-searches", index="index", searches="new", output="mended")
    assert_rows_equal(
        read_output("mended"),
        [(1, "votte", "vote", 1, 1), (1, "oilprice", None, None, 0)],
    )

    paths = {"articles": "new", "known_articles": "articles"}
    run("check-spelling", output="spellings", **paths)
    assert_rows_equal(
        read_output("spellings"),
        [("votte", 1, 1, "vote", 1), ("oilprice", 1, 0, None, None)],
    )
    run("split-joined-words", output="splits", **paths)
    assert_rows_equal(
        read_output("splits"),
        [("oilprice", 1, ["oil", "price"], log(2 / 6) + log(1 / 6))],
    )
    exit_code, cli_output = run(
        "find-related", "--audited=2", stop_words="stop", output="related", **paths
    )
    assert exit_code == 0 and cli_output.endswith("recall 100.0%\n")
    assert_rows_equal(read_output("related"), [(0, 0, 3 / 10**0.5)])


def test_complete_labels(run, tmp_path):
    (tmp_path / "coded").write_text("M14,MCAT\n" * 9 + "\nM14\n")
    assert (
        "Completed 1 lines" in run("complete-labels", labels="coded", output="out")[1]
    )
    assert read_part_file_lines(newest(tmp_path / "out") / "labels") == [
        "M14,MCAT"
    ] * 9 + ["", "M14,MCAT"]


def test_correct_articles(run, tmp_path):
    # The typos are synthetic test data.
    (tmp_path / "known").write_text("The oil exporters met today\n" * 30)
    (tmp_path / "new").write_text("Oil exportrs met.Today\n\nZebra\n")
    assert (
        "Corrected 2 words"
        in run(
            "correct-articles", articles="new", known_articles="known", output="out"
        )[1]
    )
    assert read_part_file_lines(newest(tmp_path / "out") / "articles") == [
        "oil exporters met today",
        "",
        "zebra",
    ]
