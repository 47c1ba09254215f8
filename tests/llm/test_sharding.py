"""The Feistel shuffle is a permutation that depends only on the rows and the seed."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metricloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 255, 256, 257, 10_001])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(permutation.backward(positions)) == list(indices)


@pytest.mark.parametrize("size", [1, 17, 1003])
def test_permutation_matches_reference_feistel_network_with_cycle_walking(size):
    def splitmix64(x):
        x = (x + 0x9E3779B97F4A7C15) % 2**64
        x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        x = (x ^ x >> 27) * 0x94D049BB133111EB % 2**64
        return x ^ x >> 31

    def permute(index):
        radix = next(2**bits for bits in range(1, 33) if 4**bits >= size)
        left, right = divmod(index, radix)
        for round_index in range(8):
            round_key = splitmix64(splitmix64(5) + round_index)
            left, right = right, left ^ splitmix64(right ^ round_key) % radix
        return (
            right * radix + left
            if right * radix + left < size
            else permute(right * radix + left)
        )

    actual = FeistelPermutation(size, seed=5).forward(np.arange(size))
    assert actual.tolist() == [permute(index) for index in range(size)]


def test_consecutive_indices_map_uniformly_over_large_range():
    permutation = FeistelPermutation(10**15)
    positions = permutation.forward(np.arange(20_000))
    assert np.histogram(positions, 10, (0, 10**15))[0] == pytest.approx(
        [2000] * 10, rel=0.1
    )
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.03
    with pytest.raises(ValueError, match="only numbers"):
        permutation.forward(np.array([10**15]))


def test_shard_and_slot_derive_from_row_number_regardless_of_partitioning(spark):
    df = spark.range(1003).selectExpr("7 * id - 50 AS doc_id")
    positions = FeistelPermutation(1003, seed=5).forward(np.arange(1003)).tolist()
    expected = [(7 * i - 50, pos % 8, pos // 8) for i, pos in enumerate(positions)]
    for input_df in (df, df.repartition(3).sortWithinPartitions(F.desc("doc_id"))):
        assert_same_rows(assign_shards(input_df, 8, seed=5), expected)
    assert sorted(assign_shards(df, 8, seed=6).collect()) != expected


def test_null_keys_ties_and_duplicate_rows_get_unique_slots(spark):
    rows = [(doc_id, text) for doc_id in (None, 1) for text in EDGE_CASE_TEXTS]
    forward_df, reversed_df = (
        assign_shards(
            with_clashing_columns(
                make_df(spark, "doc_id long, text string", input_rows)
            ),
            5,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(5 * row.slot + row.shard for row in forward_df.collect()) == list(
        range(len(rows))
    )
    assert_same_rows(forward_df, reversed_df.collect())
    assert_extra_columns_preserved(forward_df, replaced="shard slot")


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard, n_rows in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(n_rows))
