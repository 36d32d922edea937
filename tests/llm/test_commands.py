"""End-to-end CLI tests in which commands read each other's output. All texts and the email address are synthetic."""

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text
from topicmill import cli as archive_cli
from topicmill.llm import cli, language_id, saved_models, token_files, toxicity
from topicmill.llm.queries import TOKEN_RANKS
from topicmill.llm.tokens import resolve_vocabulary_path
from topicmill.sources.versions import get_latest_version_path

PATH_OPTIONS = {
    "documents",
    "embeddings",
    "encoded",
    "index",
    "model",
    "output",
    "queries",
}
SYLLABLES = {
    "en": "ba de ki lo mu ne ra so tu vi",
    "xx": "ach esh ith ock ung yrk ost ipf",
}
ROWS = [
    (
        n,
        generate_text(n, 60, SYLLABLES[lang]) + " You stupid idiot!!" * (n % 3 == 0),
        lang,
        "web",
    )
    for n, lang in enumerate(["en", "xx"] * 30)
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a command runner that resolves table and model paths under ``tmp_path``, seeded with a ``raw`` table."""
    monkeypatch.setattr(archive_cli, "build_session", lambda master: spark)
    documents(spark, ROWS).write.parquet(str(tmp_path / "raw"))

    def run_command(name, **options):
        paths = {key: tmp_path / options[key] for key in options.keys() & PATH_OPTIONS}
        return cli.main(
            [
                name,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in (options | paths).items()
                ),
            ]
        )

    return run_command


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(
        get_latest_version_path(spark, str(tmp_path / name))
    )


def test_cleaning_commands_can_be_chained(spark, tmp_path, run, written):
    dirty_rows = [
        (100, "short"),
        (101, ROWS[1][1]),
        (102, ROWS[2][1].lower()),
        (103, generate_text(103) + " a@b.example"),
    ]
    documents(spark, dirty_rows).write.mode("append").parquet(str(tmp_path / "raw"))
    assert run("filter-quality", documents="raw", output="good", group_by="") == 0
    assert run("drop-copies", documents="good", output="distinct") == 0
    assert run("drop-near-copies", documents="distinct", output="apart") == 0
    assert run("replace-personal-data", documents="apart", output="safe") == 0
    assert run("shard", documents="safe", output="shards", shards=2) == 0

    rows = written("shards").orderBy("shard", "slot").collect()
    assert [row.doc_id for row in rows] == [*range(60), 103]
    assert (
        rows[-1].shard == 1 and rows[-1].n_entities == 1 and "a@b." not in rows[-1].text
    )


def test_token_commands_match_reference_tokenizer(
    spark, tmp_path, run, written, tokenizer_file, plain_ids
):
    assert (
        run(
            "encode",
            documents="raw",
            output="ids",
            ranks=resolve_vocabulary_path(TOKEN_RANKS),
        )
        == 0
    )
    assert (
        run(
            "decode",
            encoded="ids",
            output="texts",
            ranks=resolve_vocabulary_path(TOKEN_RANKS),
        )
        == 0
    )
    assert (
        run(
            "write-tokens",
            documents="raw",
            output="files",
            tokenizer=tokenizer_file,
            end_id=50256,
        )
        == 0
    )
    assert (
        run(
            "pack",
            documents="raw",
            output="packed",
            tokenizer=tokenizer_file,
            end_id=50256,
            window=64,
        )
        == 0
    )

    assert_rows_equal(
        written("texts"),
        [(doc_id, plain_ids(text), text.encode()) for doc_id, text, *_ in ROWS],
    )
    ids_with_eos = {doc_id: plain_ids(text, 50256) for doc_id, text, *_ in ROWS}
    assert (
        dict(
            token_files.read_token_files(spark, str(tmp_path / "files"))
            .select("doc_id", "ids")
            .collect()
        )
        == ids_with_eos
    )
    assert sum(4 * sum(row.lengths) for row in written("packed").collect()) == sum(
        map(len, ids_with_eos.values())
    )


@pytest.mark.parametrize(
    ("train", "save", "use", "apply"),
    [
        (
            "train-languages",
            "save_language_model",
            "identify-languages",
            language_id.identify,
        ),
        ("train-toxicity", "save_toxicity_model", "score-toxicity", toxicity.score),
    ],
)
def test_saved_model_scores_match_fitted_model(
    spark, tmp_path, run, written, monkeypatch, train, save, use, apply
):
    spark.range(60).selectExpr(
        "id AS doc_id", "int(id % 3 = 0) AS toxic"
    ).write.parquet(str(tmp_path / "labels"))
    label_options = {"labels": tmp_path / "labels"} if train == "train-toxicity" else {}
    fitted_models = []
    save_model = getattr(saved_models, save)
    monkeypatch.setattr(
        saved_models,
        save,
        lambda *args: fitted_models.append(args[1]) or save_model(*args),
    )

    assert run(use, documents="raw", model="model", output="scores") == 1
    assert run(train, documents="raw", model="model", **label_options) == 0
    assert run(use, documents="raw", model="model", output="scores") == 0
    expected = apply(documents(spark, ROWS), *fitted_models).collect()
    assert len({row.score for row in expected}) > 1
    assert_rows_equal(written("scores"), expected)


def test_collapses_repeated_runs_and_ranks_the_output(spark, tmp_path, run, written):
    documents(spark, [(100, "buy now " * 9)]).write.mode("append").parquet(
        str(tmp_path / "raw")
    )
    spark.sql("SELECT 7 AS query_id, 'Buy!' AS text").write.parquet(
        str(tmp_path / "asked")
    )
    assert run("collapse-runs", documents="raw", output="collapsed") == 0
    assert (
        run("rank-documents", documents="collapsed", queries="asked", output="ranking")
        == 0
    )
    assert_rows_equal(
        written("collapsed").where("size(runs) > 0").select("text", "runs"),
        [("buy now ", [(0, 18, 2)])],
    )
    assert_rows_equal(written("ranking").drop("score"), [(7, 1, 100)])


def test_saved_embedding_index_supports_search_and_append(
    spark, tmp_path, run, written, capsys
):
    spark.range(1, 4).selectExpr(
        "id AS vec_id", "array(1F, id * id) AS embedding"
    ).write.parquet(str(tmp_path / "all"))
    assert run("index-embeddings", embeddings="all", index="index") == 0
    assert (
        run("find-neighbours", index="index", queries="all", output="found", count=1)
        == 0
    )
    assert_rows_equal(
        written("found"), [(1, 1, 2, 3.0), (2, 1, 1, 3.0), (3, 1, 2, 5.0)]
    )

    spark.sql("SELECT 4 AS vec_id, array(1D, 8.5D) AS embedding").write.parquet(
        str(tmp_path / "more")
    )
    assert run("add-embeddings", embeddings="more", index="index") == 0
    assert (
        run(
            "find-neighbours",
            index="index",
            queries="all",
            output="found",
            count=1,
            audited=2,
        )
        == 0
    )
    assert_rows_equal(
        written("found"), [(1, 1, 2, 3.0), (2, 1, 1, 3.0), (3, 1, 4, 0.5)]
    )
    assert "recall 100.0%" in capsys.readouterr().out
