"""Tests for realigning shifted label files, using deliberately injected errors."""

import random
from functools import cache
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest

from tests import archives, brute_force
from tests.comparison import assert_rows_equal, read_part_file_lines
from topicmill.archive import Archive
from topicmill.jobs.repair import realign_labels, train_code_model
from topicmill.operators import line_paths, realignment
from topicmill.operators.code_clues import CLUES_SCHEMA
from topicmill.sources.tables import frame_from_rows


def gap_cost(n_lines):
    return n_lines and line_paths.MISALIGNMENT_COST + line_paths.GAP_EXTENSION_COST * (
        n_lines - 1
    )


@pytest.mark.parametrize("seed", range(30))
def test_best_path_is_optimal(seed):
    rng = np.random.default_rng(seed)
    evidence = rng.normal(0, 7, rng.integers(1, 9, 2))
    skip_costs = rng.choice([1.0, line_paths.MISALIGNMENT_COST], evidence.shape[1])

    def gap_penalty(top, left, bottom, right):
        return gap_cost(bottom - top) + min(
            gap_cost(right - left), skip_costs[left:right].sum()
        )

    @cache
    def best_score_from(top, left):
        cells = (
            (row, column)
            for row, column in np.ndindex(evidence.shape)
            if row >= top and column >= left
        )
        scores = (
            evidence[cell]
            - gap_penalty(top, left, *cell)
            + best_score_from(cell[0] + 1, cell[1] + 1)
            for cell in cells
        )
        return max([-gap_penalty(top, left, *evidence.shape), *scores])

    rows, columns = line_paths.best_path(evidence, skip_costs)
    gaps = zip(
        [0, *rows + 1],
        [0, *columns + 1],
        [*rows, len(evidence)],
        [*columns, len(skip_costs)],
    )
    assert (
        evidence[rows, columns].sum() - sum(gap_penalty(*gap) for gap in gaps)
        >= best_score_from(0, 0) - 1e-9
    )


@pytest.mark.parametrize("seed", range(20))
def test_path_margins_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    n_rows, n_columns = rng.integers(1, 7, 2)
    evidence = rng.normal(0, 7, (n_rows, n_columns))
    lines = rng.integers(3, size=n_columns)

    def score(rows, columns):
        gaps = [
            *np.diff([-1, *rows, n_rows]) - 1,
            *np.diff([-1, *columns, n_columns]) - 1,
        ]
        return sum(evidence[pair] for pair in zip(rows, columns)) - sum(
            map(gap_cost, gaps)
        )

    paths_by_length = (
        product(combinations(range(n_rows), n), combinations(range(n_columns), n))
        for n in range(7)
    )
    paths = [
        (dict(zip(rows, lines[[*columns]])), score(rows, columns))
        for group in paths_by_length
        for rows, columns in group
    ]
    skip_costs = np.full(n_columns, line_paths.MISALIGNMENT_COST)
    best = dict(zip(*line_paths.best_path(evidence, skip_costs)))
    runner_up_scores = [
        max(total for path, total in paths if path.get(row) != lines[column])
        for row, column in best.items()
    ]
    assert np.allclose(
        line_paths.compute_path_margins(evidence, skip_costs, lines, best),
        score(best, best.values()) - np.array(runner_up_scores),
    )


def test_absent_code_is_penalized_only_if_line_has_another_code_of_same_type():
    clues = [
        {"code": "ccat", "if_present": 1, "if_absent": -2},
        {"code": "c15", "if_present": 10, "if_absent": -20},
    ]
    lines = [["c15", "ccat"], ["c15"], ["ccat"], ["m14"], ["mcat"], ["m14", "mcat"], []]
    evidence = line_paths.evidence_matrix([clues], lines) / line_paths.EVIDENCE_WEIGHT
    assert evidence.tolist() == [[11, 10, 1, -20, -2, -22, 0]]


def run_alignment(spark, n_articles, source_ids, guessed=lambda line_no: True):
    """Align articles with the label lines of the articles in ``source_ids``, using about 70% accurate predictions."""
    rng = random.Random(0)
    true_codes = [rng.randrange(20) for _ in range(max([n_articles, *source_ids]) + 1)]
    predicted_codes = (
        code if rng.random() < 0.7 else rng.randrange(20)
        for code in true_codes[:n_articles]
    )
    clues = [
        (n, [(f"c{code}", 2.6, -1.2)] if guessed(n) else [])
        for n, code in enumerate(predicted_codes)
    ]
    segments = realignment.align_lines(
        frame_from_rows(spark, clues, f"line_no bigint, clues {CLUES_SCHEMA}"),
        frame_from_rows(
            spark,
            enumerate(f"C{true_codes[n]},X{n}" for n in source_ids),
            "line_no bigint, text string",
        ),
        block_lines=600,
        probe_lines=64,
    )
    return segments, dict(sorted(realignment.explode_line_pairs(segments).collect()))


def test_aligns_shifts_much_larger_than_block_size(spark):
    source_ids = [
        *range(900),
        *range(2200, 3000),
        *range(9000, 10_500),
        *range(3000, 4000),
    ]
    source_ids = [
        n for n in source_ids for _ in range({50: 0, 51: 0, 150: 2}.get(n % 200, 1))
    ]
    segments, pairs = run_alignment(spark, 4000, source_ids)
    assert (np.diff(list(pairs.values())) > 0).all()
    matchable_ids = {n for n in source_ids if n < 4000}
    assert (
        sum(source_ids[line] == n for n, line in pairs.items())
        >= 0.985 * len(matchable_ids)
        >= 0.98 * len(pairs)
    )
    shifts = np.subtract(list(pairs.values()), list(pairs)).tolist()
    changes = zip(pairs, shifts, np.diff(shifts, prepend=0).tolist())
    assert_rows_equal(
        realignment.shift_changes(segments), [change for change in changes if change[2]]
    )
    low_confidence = dict(
        realignment.explode_line_pairs(segments.where("NOT is_sure")).collect()
    )
    misaligned = {n for n, line in pairs.items() if source_ids[line] != n}
    assert len(misaligned & low_confidence.keys()) >= len(misaligned) / 2 and len(
        low_confidence
    ) <= 0.05 * len(pairs)


def test_alignment_is_identity_without_evidence(spark):
    segments, pairs = run_alignment(
        spark, 700, range(700), guessed=lambda line_no: False
    )
    assert pairs == {n: n for n in range(700)}
    assert_rows_equal(realignment.shift_changes(segments), [])


@pytest.mark.parametrize(
    ("n_articles", "n_labels"), [(0, 5), (5, 0), (40, 3000), (3000, 40)]
)
def test_handles_empty_or_much_shorter_file(spark, n_articles, n_labels):
    _, pairs = run_alignment(spark, n_articles, range(n_labels))
    assert pairs.items() >= {(n, n) for n in range(min(n_articles, n_labels) - 3)}


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    tables = brute_force.InMemoryArchive(sample_dir)
    label_lines = {
        row["doc_id"]: row["label_line"] for row in tables.rows("test_labels")
    }
    rows = sorted(
        (row["doc_id"], row["text"], label_lines.get(row["doc_id"]))
        for row in tables.rows("test_docs")
    )
    texts, labels = (
        [(row[column] or "").replace("\n", " ").replace("\r", " ") for row in rows]
        for column in (1, 2)
    )
    return train_code_model(Archive(spark, sample_dir)), texts, labels


def run_repair(spark, folder, code_model, texts, labels):
    for name, lines in (("articles", texts), ("labels", labels)):
        (folder / name).write_text("".join(f"{line}\n" for line in lines))
    return realign_labels(
        spark,
        code_model,
        *(str(folder / name) for name in ("articles", "labels", "out")),
    )


def test_aligned_file_is_unchanged(spark, tmp_path, sample):
    repaired = run_repair(spark, tmp_path, *sample)
    assert read_part_file_lines(Path(repaired.folder) / "labels") == sample[2]
    assert (repaired.shifts.count(), repaired.set_aside.count()) == (0, 0)


def test_detects_missing_duplicate_and_extraneous_lines(spark, tmp_path, sample):
    code_model, texts, labels = sample
    corrupted_labels = (
        labels[:100]
        + labels[103:221]
        + labels[220:350]
        + ["Z1,ZCAT"] * 5
        + labels[350:]
    )
    repaired = run_repair(spark, tmp_path, code_model, texts, corrupted_labels)
    shifts = sorted(repaired.shifts.collect())
    assert [(row.shift, row.change) for row in shifts] == [(-3, -3), (-2, 1), (3, 5)]
    assert np.allclose([row.line_no for row in shifts], [103, 221, 350], atol=4)
    assert repaired.set_aside.count() == 6
    output_labels = read_part_file_lines(Path(repaired.folder) / "labels")
    assert (
        len(output_labels) == len(texts)
        and sum(map(str.__ne__, output_labels, labels)) <= 10
    )
    low_confidence = {row.line_no for row in repaired.doubtful.collect()}
    assert {
        n for n, line in enumerate(output_labels) if line not in ("", labels[n])
    } <= low_confidence
    assert len(low_confidence) <= 0.05 * len(texts)


def test_model_trained_on_empty_archive_shifts_no_lines(spark, tmp_path):
    code_model = train_code_model(
        Archive(spark, archives.write_archive(tmp_path / "empty", {}))
    )
    repaired = run_repair(
        spark, tmp_path, code_model, ["oil", "", "vote"], ["GCAT", "GCAT", ""]
    )
    assert_rows_equal(
        repaired.assignments, [(0, 0, "GCAT"), (1, 1, "GCAT"), (2, 2, "")]
    )


def test_inputs_are_not_broadcast_at_each_bisection_step(spark, setting, written_plans):
    clues_expr = "array(struct(concat('c', id) AS code, 5D AS if_present, -5D AS if_absent)) AS clues"
    clues = spark.range(40).selectExpr("id AS line_no", clues_expr)
    lines = spark.range(40).selectExpr("id AS line_no", "concat('c', id) AS text")
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        pairs = realignment.explode_line_pairs(
            realignment.align_lines(clues, lines, block_lines=32, probe_lines=8)
        )
    assert sorted(map(tuple, pairs.collect())) == [(n, n) for n in range(40)]
    assert not any("BroadcastExchange" in plan for plan in written_plans)
