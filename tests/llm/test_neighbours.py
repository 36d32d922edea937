"""Tests for nearest neighbour search against brute-force distances. All vectors are synthetic."""

import math

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, connect_duckdb
from tests.plan_checks import get_physical_plan
from topicmill.llm import neighbours, queries, queries_sql, saved_models
from topicmill.llm.one_bit_codes import fit_quantizer, nearest_cells, squared_distances
from topicmill.sources.tables import frame_from_rows
from topicmill.sources.versions import MissingOutputError, get_latest_version_path


def table(spark, rows):
    vectors_df = frame_from_rows(spark, rows, "vec_id bigint, embedding array<double>")
    return vectors_df.selectExpr(
        "*",
        *(
            f"'own' AS {name}"
            for name in ("cell", "code", "length", "draw", "query_id")
        ),
    )


def search(spark, rows, query_rows, k):
    return neighbours.nearest_neighbours(
        neighbours.build_index(table(spark, rows), k), table(spark, query_rows), k
    )


def test_distance_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        rng.standard_normal((n, 100)) * np.linspace(0.1, 3, 100) for n in (2000, 100)
    )
    quantizer = fit_quantizer(vectors, n_cells=1)
    codes, *scalars = quantizer.encode(vectors, np.zeros(len(vectors), int))
    estimates, errors = quantizer.estimate(query_vectors, 0, codes, *scalars)
    deviations = (
        estimates - (exact_sq_distances := squared_distances(query_vectors, vectors))
    ) / errors
    assert codes.shape == (2000, 32) and abs(deviations.mean()) < 0.05
    assert (deviations > neighbours.CONFIDENCE).mean() < 0.012
    assert (
        estimates - neighbours.CONFIDENCE * errors
        <= np.sort(exact_sq_distances)[:, [9]]
    ).mean() < 0.1


def test_clustered_vectors_with_many_duplicates_reach_high_recall_with_few_probes(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((40, 24))[
        rng.integers(40, size=6000)
    ] + 0.3 * rng.standard_normal((6000, 24))
    vectors[::3] = vectors[0]
    index = neighbours.build_index(table(spark, enumerate(vectors.tolist())))
    assert (
        index.entries.count() == len(vectors)
        and index.quantizer.n_probes <= len(index.quantizer.centres) / 4
    )

    queries_df = table(spark, [(n, vectors[n].tolist()) for n in range(0, 6000, 50)])
    result = neighbours.nearest_neighbours(
        index, queries_df, 10, block_bytes=20_000
    ).collect()
    ground_truth = {
        n: np.argsort(np.linalg.norm(vectors - vectors[n], axis=1), kind="stable")
        for n in range(0, 6000, 50)
    }
    ground_truth = {
        n: order[order != n][:10].tolist() for n, order in ground_truth.items()
    }
    assert sorted(row[:2] for row in result) == [
        (n, rank) for n in ground_truth for rank in range(1, 11)
    ]
    assert (
        np.mean(
            [
                row.vec_id in ground_truth[row.query_id]
                for row in result
                if row.query_id % 3
            ]
        )
        >= 0.95
    )
    assert all(
        row.vec_id == ground_truth[row.query_id][row.rank - 1]
        for row in result
        if row.query_id % 3 == 0
    )
    assert all(
        math.isclose(
            row.distance, math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
        for row in result
    )


@pytest.mark.parametrize("offset", [0, 1000])
def test_probes_every_cell_with_a_vector_within_the_distance_bound(offset):
    vectors = np.random.default_rng(3).integers(1, 12, (3000, 3)) + float(offset)
    quantizer = fit_quantizer(vectors, n_cells=40)
    cells = nearest_cells(vectors, quantizer.centres)
    n_probed = 0
    for query_ids in np.arange(200)[:, None]:
        sq_distances = np.square(vectors - vectors[query_ids]).sum(axis=1)
        upper_bound = np.sort(sq_distances)[query_ids % 30]
        query_block = neighbours._QueryBlock(
            quantizer,
            10,
            query_ids,
            vectors[query_ids],
            cells[query_ids],
            np.array([np.inf]),
            upper_bound,
        )
        assert set(cells[sq_distances <= upper_bound]) <= {
            *cells[query_ids],
            *query_block.cells(),
        }
        n_probed += len(query_block.cells())
    assert 0 < n_probed < 200 * 4


def test_query_block_scans_only_probed_cells(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((60, 16))[
        rng.integers(60, size=8000)
    ] + 0.1 * rng.standard_normal((8000, 16))
    index = neighbours.build_index(table(spark, enumerate(vectors.tolist())), k=1)
    scanned_dfs = []
    original_map_batches = neighbours.map_batches

    def spy_map_batches(df, function, schema):
        scanned_dfs.extend([df] if "alignment" in df.columns else [])
        return original_map_batches(df, function, schema)

    monkeypatch.setattr(neighbours, "map_batches", spy_map_batches)
    result_df = neighbours.nearest_neighbours(
        index, table(spark, enumerate(vectors[:200].tolist())), 1, block_bytes=16_000
    )
    assert len(scanned_dfs) >= 6 and sum(df.count() for df in scanned_dfs) < 2 * len(
        vectors
    )
    assert "PushedFilters: [In(cell" in get_physical_plan(scanned_dfs[0])
    nearest_ids = np.argsort(squared_distances(vectors[:200], vectors), axis=1)[:, 1]
    assert (
        sum(row.vec_id == nearest_ids[row.query_id] for row in result_df.collect())
        >= 190
        and result_df.count() == 200
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        (1, [1.0]),
        (1, [1.0]),
        (7, [1.0, 3.0]),
        (-7, [1.0, -3.0]),
    ]
    expected = [(1, 1, -7, 3.0), (1, 2, 7, 3.0)]
    expected += [
        row
        for query_id in (7, -7)
        for row in [
            (query_id, 1, 1, 3.0),
            (query_id, 2, 1, 3.0),
            (query_id, 3, -query_id, 6.0),
        ]
    ]
    assert_rows_equal(search(spark, rows, rows, 10), expected)


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])] * 9000, [(1, [2.0])])],
)
def test_returns_no_rows_without_candidates_or_queries(spark, rows, asked):
    assert_rows_equal(search(spark, rows, asked, 3), [])


def test_nearest_embeddings_report_has_high_recall_on_sample_data(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        expected = {
            (row[0], row[2]): row[3]
            for row in connection.sql(queries_sql.EXACT_NEIGHBOURS).fetchall()
        }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair], abs_tol=1e-12)
        for pair in actual.keys() & expected.keys()
    )


def test_recall_counts_true_neighbours_and_distance_ties(spark):
    vectors = np.random.default_rng(4).integers(1, 9, (900, 3)) + 1000.0
    vectors[::3] = vectors[0]
    index = neighbours.build_index(table(spark, enumerate(vectors.tolist())))
    query_vectors = vectors[:40]
    sq_distances = np.square(query_vectors[:, None] - vectors).sum(axis=2) + np.where(
        np.eye(40, 900), np.inf, 0
    )
    # Simulate a low-recall search by taking every third neighbour from the exact ranking.
    distances = np.sqrt(np.sort(sq_distances))
    rows = [
        (query_id, distance)
        for query_id in range(40)
        for distance in distances[query_id, :15:3].tolist()
    ]
    result_df = frame_from_rows(spark, rows, "query_id bigint, distance double")
    recall = neighbours.measure_recall(
        result_df, index, table(spark, enumerate(query_vectors.tolist())), 5
    )
    assert recall == (distances[:, :15:3] <= distances[:, [4]]).mean() < 1


def test_extended_index_contains_each_vector_once_after_segment_merges(
    spark, tmp_path, monkeypatch
):
    # The updates add two segments to an empty index, merge all but the oldest two, then add one more.
    segments_to_keep = iter([1, 2, 2, 3])
    monkeypatch.setattr(
        saved_models, "parts_to_keep", lambda sizes, max_parts: next(segments_to_keep)
    )
    rng = np.random.default_rng(5)
    output_path = str(tmp_path)
    vectors = rng.standard_normal((20, 12))[
        rng.integers(20, size=2000)
    ] + 0.3 * rng.standard_normal((2000, 12))
    rows = list(enumerate(vectors.tolist()))
    saved_models.save_vector_index(table(spark, []), output_path)
    for start in range(0, 2000, 500):
        saved_models.extend_vector_index(
            table(spark, [*rows[start : start + 500], (-1, None)]), output_path
        )

    index = saved_models.load_vector_index(spark, output_path)
    queries_df = table(spark, rows[::20])
    assert_rows_equal(index.entries.select("vec_id", "embedding"), rows)
    assert (
        spark.read.parquet(
            f"{get_latest_version_path(spark, output_path)}/entries"
        ).count()
        == 500
    )
    assert (
        neighbours.measure_recall(
            neighbours.nearest_neighbours(index, queries_df, 10), index, queries_df, 10
        )
        >= 0.95
    )
    assert neighbours.extend_index(index, table(spark, [])).entries.count() == 2000
    with pytest.raises(ValueError, match="13 dimensions"):
        neighbours.extend_index(index, table(spark, [(1, [1.0] * 13)]))

    next(tmp_path.glob("v000001-*/entries/*.parquet")).write_text(
        "corrupted for the test"
    )
    with pytest.raises(MissingOutputError, match="v000001"):
        saved_models.load_vector_index(spark, output_path)


def test_clusters_too_small_to_be_sampled_need_few_probes(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((500, 32)).repeat(
        20, axis=0
    ) + 0.1 * rng.standard_normal((10_000, 32))
    rows = list(enumerate(vectors.tolist()))
    index = neighbours.build_index(table(spark, rows))
    queries_df = table(spark, rows[::50])
    assert index.quantizer.n_probes <= len(index.quantizer.centres) / 10
    assert (
        neighbours.measure_recall(
            neighbours.nearest_neighbours(index, queries_df, 10), index, queries_df, 10
        )
        >= 0.95
    )
