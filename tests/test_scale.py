"""Tests for the distributed primitives that jobs rely on to scale: lookup joins, ranking and pair counts."""

import random
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    count,
    desc,
    expr,
    spark_partition_id,
)

from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.plan_checks import get_physical_plan
from topicmill.operators import joins
from topicmill.operators.components import connected_components
from topicmill.operators.ordering import (
    count_ordered_pairs,
    number_rows,
    numbered_in_order,
    top_per_group,
)
from topicmill.plans.evaluation import accuracy_by_bureau
from topicmill.sources import filesystem, lines, scratch
from topicmill.sources.tables import frame_from_rows


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'k7' WHEN id % 6 = 1 THEN NULL ELSE concat('k', id % 500) END"
    return spark.range(3000).selectExpr("id", f"{key_expr} AS term")


@pytest.fixture
def large_table(spark):
    return scratch.store(
        spark.range(0, 800).selectExpr("concat('k', id % 400) AS term", "id AS payload")
    )


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the DataFrames passed to ``F.broadcast``."""
    broadcast_dfs = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    return broadcast_dfs


@pytest.fixture
def demand(skewed_rows):
    return scratch.JoinHints(skewed_rows.groupBy("term").agg(count("*").alias("uses")))


@pytest.fixture
def written_rows(monkeypatch):
    """Record the row count of each table materialized by lookup joins."""
    row_counts = []
    monkeypatch.setattr(
        joins,
        "store",
        lambda df: row_counts.append((stored := scratch.store(df)).n_rows) or stored,
    )
    return row_counts


@pytest.mark.parametrize("in_small_batches", [None, False, True])
def test_large_lookup_join_matches_plain_join(
    skewed_rows, large_table, demand, tight_memory, in_small_batches
):
    if in_small_batches is not None:
        large_table = large_table.in_demand(
            replace(demand, in_small_batches=in_small_batches)
        )
    lookup_table = joins.LookupTable(large_table, ["term"])
    for how in ["inner", "left", "left_semi", "left_anti"]:
        assert_rows_equal(
            lookup_table.join(skewed_rows, how),
            skewed_rows.join(large_table.frame, "term", how),
        )


def test_broadcasts_only_hot_keys_without_materializing_input(
    skewed_rows, large_table, demand, tight_memory, broadcasts, written_rows
):
    joins.lookup_join(skewed_rows, large_table.in_demand(demand), ["term"], "left")
    hot_keys, hot_entries = broadcasts
    assert hot_keys.count() == 2
    assert_rows_equal(hot_entries, [("k7", 7), ("k7", 407)])
    assert max(written_rows) == 2


def test_hot_key_too_large_to_broadcast_is_spread_across_partitions(
    spark, skewed_rows, demand, tight_memory, setting, broadcasts
):
    note_expr = "repeat('x', if(id = 7, 5000, 1)) AS note"
    table = scratch.store(
        spark.range(400).selectExpr("concat('k', id) AS term", note_expr)
    )
    with setting("spark.sql.shuffle.partitions", 16), setting(
        "spark.sql.adaptive.enabled", False
    ):
        joined_df = joins.lookup_join(skewed_rows, table.in_demand(demand), ["term"])
        assert_rows_equal(joined_df, skewed_rows.join(table.frame, "term"))
        assert (
            joined_df.where("term = 'k7'")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 4
        )
    assert all(
        scratch.measure_size(df).n_bytes <= joins.get_broadcast_threshold(spark)
        for df in broadcasts
    )


def test_small_batch_lookup_avoids_sort_merge_join(
    skewed_rows, large_table, demand, tight_memory
):
    lookup_table = joins.LookupTable(
        large_table.in_demand(replace(demand, in_small_batches=True)), ["term"]
    )
    joined_df = lookup_table.join(skewed_rows.where("id IN (2, 3)"))
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df, [("k2", 2, 2), ("k2", 2, 402), ("k7", 3, 7), ("k7", 3, 407)]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(-100, 0), 100)
    pairs = [*zip(path, path[1:]), *((500, n) for n in range(400, 500))]
    pairs += [rng.sample(range(300), 2) for _ in range(170)]
    edges = frame_from_rows(
        spark, [(max(pair), min(pair)) for pair in pairs], "high bigint, low bigint"
    )
    roots = brute_force.components(pairs)
    assert_rows_equal(
        connected_components(edges).frame,
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_size_estimate_includes_nested_values(spark):
    nested_df = spark.range(10).selectExpr(
        "map(repeat('k', 100), array(struct(repeat('v', 1000), id))) AS nested"
    )
    stored = scratch.store(nested_df, n_maps="count(nested)")
    assert (stored.n_rows, stored.totals) == (10, {"n_maps": 10})
    assert (
        11_000 < stored.n_bytes == scratch.measure_size(stored.frame).n_bytes < 14_000
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_row_numbers_do_not_depend_on_partitioning(spark, setting, n_partitions):
    df = spark.range(500).selectExpr("id * 37 % 500 AS value")
    with setting("spark.sql.shuffle.partitions", n_partitions), setting(
        "spark.sql.adaptive.enabled", False
    ):
        assert_rows_equal(
            number_rows(df, [desc("value")], "place", start=1),
            [(n, 500 - n) for n in range(500)],
        )


def test_top_per_group_applies_limit_before_shuffle(skewed_rows):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_group(skewed_rows, ["term"], ["id"], 3, "place")
    )


def test_ordered_pairs_match_brute_force(spark):
    rng = random.Random(1)
    events = [
        (rng.choice("aab"), rng.randint(-25, 25), rng.randint(-1, 2), rng.randint(0, 2))
        for _ in range(150)
    ]
    df = frame_from_rows(
        spark, events, "name string, position bigint, low bigint, high bigint"
    )
    grouped_counts = count_ordered_pairs(df, ["name"], span=10).groupBy("name")

    def count_pairs(name, compare):
        group_events = [event for event in events if event[0] == name]
        return sum(
            low[2] * high[3]
            for low in group_events
            for high in group_events
            if compare(low[1], high[1])
        )

    assert_rows_equal(
        grouped_counts.agg(expr("bigint(sum(n_ordered))"), expr("bigint(sum(n_tied))")),
        [
            (name, count_pairs(name, int.__le__), count_pairs(name, int.__eq__))
            for name in "ab"
        ],
    )


def test_unused_text_column_is_pruned(spark, awkward_dir):
    assert "text#" not in get_physical_plan(accuracy_by_bureau(spark, awkward_dir))


def make_session_stub(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_root_on_cluster_requires_checkpoint_dir():
    assert (
        scratch.get_shared_root(make_session_stub("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_session_stub("yarn", None))


def test_only_temporary_tables_are_deleted_on_exit(spark):
    (persistent_file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    with scratch.temporary_tables(spark):
        (temporary_file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert filesystem.exists(spark, persistent_file)
    assert not filesystem.exists(spark, temporary_file)


def test_iteration_scratch_retains_only_last_step_tables(spark):
    iteration_scratch, df, files = (
        scratch.IterationScratch(spark),
        spark.range(1).coalesce(1),
        [],
    )
    for _ in range(3):
        with iteration_scratch.step():
            df = scratch.materialize(df.selectExpr("id + 1 AS id"))
        files += df.inputFiles()
    assert [filesystem.exists(spark, file) for file in files] == [False, False, True]
    assert_rows_equal(df, [(3,)])


def test_numbered_range_partitions_are_written_in_order_without_extra_sort(
    spark, tmp_path, setting
):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with numbered_in_order(df, [desc("value")], "place", start=1) as numbered_df:
            lines.write_lines(
                numbered_df, concat_ws(" ", "place", "value"), str(tmp_path / "out")
            )
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert len(parts) > 1
    assert "".join(part.read_text() for part in parts).splitlines() == [
        f"{n} {5000 - n}" for n in range(1, 5001)
    ]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000)
    table = scratch.store(spark.range(0, 20_000, 20).selectExpr("int(id) AS id"))
    candidate_ids = {
        row.id for row in joins.bloom_prefilter(df, table, ["id"]).collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 20)) and len(candidate_ids) < 1500
