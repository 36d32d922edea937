"""Tests for sharding: balanced sizes, key ordering and contiguous slots, including with a hot key."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, octet_length

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.plan_checks import get_physical_plan
from topicmill.llm import sharding
from topicmill.sources.tables import frame_from_rows


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_and_ordered_and_only_hot_key_is_split(spark, tmp_path):
    rng = random.Random(0)
    records = [
        (n, 7 if n % 3 == 0 else rng.randint(-4000, 4000), rng.randint(1, 100))
        for n in range(9000)
    ]
    input_df = frame_from_rows(spark, records, "doc_id bigint, key int, size int")
    sharded_df = sharding.assign_shards(input_df, 6, col("key"), col("size"))
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
    assert_rows_equal([row[:3] for row in rows], records)
    assert_contiguous_slots(rows)
    assert [row.key for row in rows] == sorted(row.key for row in rows)

    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(6)
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert [key for key, n_shards in shards_per_key.items() if n_shards > 1] == [7]

    sharding.write_shards(sharded_df, str(tmp_path))
    part_files = sorted(tmp_path.glob("v*/shard=2/part-*"))
    written_slots = [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ]
    assert written_slots == [row.slot for row in rows if row.shard == 2]


def test_oversized_ranges_from_small_sample_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 2)
    sort_keys_df = spark.range(4000).selectExpr(
        "concat(hex(id), '-0') AS place", "1L AS size", "1L AS n_records"
    )
    splitters, ranges = sharding.choose_splitters(sort_keys_df, 40)
    range_sizes = Counter(bisect_right(splitters, f"{n:X}-0") for n in range(4000))
    assert range_sizes == {row.range: row.size for row in ranges}
    assert max(range_sizes.values()) <= 81


def test_edge_case_rows_each_get_one_slot(spark):
    docs_df = documents(spark, make_edge_case_rows()).withColumn("shard", lit("old"))
    rows = sharding.assign_shards(
        docs_df, 24, col("source"), octet_length("text")
    ).collect()
    assert_rows_equal(
        [row[:-2] for row in rows], with_conflicting_columns(make_edge_case_rows())
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} <= set(range(24))


def test_empty_input_produces_no_shards(spark):
    assert_rows_equal(
        sharding.assign_shards(
            documents(spark, []), 24, col("doc_id"), octet_length("text")
        ),
        [],
    )
