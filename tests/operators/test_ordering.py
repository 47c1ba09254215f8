"""Test row numbering across partitions and top-k reports."""

import random
import re
from itertools import groupby

from pyspark.sql import functions as F

from metricloom.operators import dedup, ordered, ranking
from metricloom.operators.ordered import with_row_number, with_rank, with_sequence
from tests.support import assert_same_rows, make_df, get_physical_plan


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 5, 5, rng.randrange(100)]) for _ in range(400)]
    sorted_values = sorted(values, key=lambda x: (x is None, -(x or 0)))
    numbered_df = with_row_number(
        make_df(spark, "x int", zip(values)), [F.desc_nulls_last("x")]
    )
    assert numbered_df.collect() == [
        (x, row_number) for row_number, x in enumerate(sorted_values, 1)
    ]


def test_identical_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        (F.col("id") * 0).alias("x")
    )
    assert get_max_partition_size(with_row_number(duplicates_df, ["x"])) <= 2000


def test_per_key_sequence_continues_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]), t)
        for t in range(900)
    ]
    expected = []
    for key, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        times = [t for _, t in group]
        lagged = [None, *((t,) for t in times)]
        expected += [
            (key, t, i + 1, (times[0],), lagged[i]) for i, t in enumerate(times)
        ]
    rng.shuffle(rows)
    assert_same_rows(
        with_sequence(make_df(spark, "k string, t int", rows), ["k"], ["t"]), expected
    )


def test_with_sequence_splits_hot_key_across_tasks(spark):
    df = spark.range(8000).selectExpr("if(id % 4 > 0, 0, id) AS k", "id AS t")
    result_pdf = (
        with_sequence(df, ["k"], ["t"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert result_pdf["sequence_no"].max() == 6001
    assert result_pdf["task"].value_counts().max() <= 2000


def test_with_sequence_shuffles_payload_once_without_materializing(spark):
    df = spark.range(8000).selectExpr("id % 3 AS k", "id AS t", "string(id) AS payload")
    result_df = with_sequence(df, ["k"], ["t"]).select("payload", "sequence_no")
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+]: (.*)", get_physical_plan(result_df, "formatted")
    )
    assert sum("payload" in columns for columns in shuffles) == 1
    assert result_df.inputFiles() == []


def test_partition_count_scales_with_input_size(spark, sample_dir, monkeypatch):
    df = spark.read.parquet(f"{sample_dir}/ticket_orders.parquet")
    assert (
        ordered.estimate_partition_count(df)
        == ordered.estimate_partition_count(df.join(df, "user_id"))
        == 8
    )
    monkeypatch.setattr(ordered, "SLICE_BYTES", 10_000)
    n_partitions = ordered.estimate_partition_count(df)
    assert (
        n_partitions > 20
        and ordered.estimate_partition_count(df.union(df)) >= 2 * n_partitions - 1
    )
    assert with_row_number(df, ["order_id"]).rdd.getNumPartitions() == n_partitions


def test_ties_share_rank_across_partitions(spark):
    rows = [(n % 2, n % 5 if n < 200 else 0) for n in range(600)]
    expected = [(g, x, 1 + sum(h == g and y > x for h, y in rows)) for g, x in rows]
    assert_same_rows(
        with_rank(make_df(spark, "g int, x int", rows), "x", ["g"]), expected
    )


def test_only_rows_with_duplicate_keys_are_numbered(spark, monkeypatch):
    input_counts = []

    def with_sequence_spy(df, *args):
        input_counts.append(df.count())
        return with_sequence(df, *args)

    monkeypatch.setattr(dedup, "with_sequence", with_sequence_spy)
    duplicates_df = dedup.find_duplicate_rows(
        spark.range(5000), [F.expr("greatest(id, 2)")], "id"
    )
    assert_same_rows(duplicates_df, [(1, 0, 2), (2, 0, 3)])
    assert input_counts == [3]


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS g", "id AS x")
    top_df = ranking.top_k(df, [F.desc("x")], 2, by=["g"])
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert "TakeOrderedAndProject" in get_physical_plan(
        ranking.top_k(df, [F.desc("x")], 2)
    )


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = make_df(
        spark, "k string, n int", zip(["b", "b", "a", "a", None, None, None], range(7))
    )
    assert_same_rows(
        ranking.rows_of_most_frequent(df, "k", 1), [("a", 2, 1), ("a", 3, 1)]
    )


def test_head_and_tail_overlap_for_small_table(spark):
    result_df = ranking.head_and_tail(
        make_df(spark, "x int", zip([2, None, 1])), ["x"], 2
    )
    assert_same_rows(
        result_df, [("head", 1, 1), ("head", 2, 2), ("tail", 1, None), ("tail", 2, 2)]
    )
