"""Test that KeyFilter has no false negatives, few false positives and does not shuffle rows."""

import pytest
from pyspark.sql import functions as F

from metricloom.operators.membership import KeyFilter
from tests.support import assert_same_rows, make_df, get_physical_plan


@pytest.mark.parametrize(
    ("word_bits", "most_strangers"), [(20, 2), (7, 2500), (1, 30_000)]
)
def test_no_false_negatives_at_any_filter_saturation(spark, word_bits, most_strangers):
    skewed_df = spark.range(1500).select(
        F.greatest(F.col("id") - 500, F.lit(0)).alias("id")
    )
    key_filter = KeyFilter.of(skewed_df, F.xxhash64("id"), word_bits)
    filtered_df = key_filter.narrow(spark.range(31_000), F.xxhash64("id"))
    matched_keys = {key for (key,) in filtered_df.collect()}
    assert (
        matched_keys >= set(range(1000)) and len(matched_keys) <= 1000 + most_strangers
    )
    assert key_filter.words.count() <= 2 ** word_bits and len(key_filter.ranges) <= 64
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


def test_empty_filter_keeps_only_null_hashes(spark):
    df = make_df(
        spark, "hash long, word string, row int", [(5, "a", 1), (None, "b", 2)]
    )
    empty_filter = KeyFilter.of(df.filter("hash IS NULL"), F.col("hash"))
    assert_same_rows(empty_filter.narrow(df, F.col("hash")), [(None, "b", 2)])


def test_filter_supports_min_and_max_int64_hashes(spark):
    bounds = [(-(2**63),), (2**63 - 1,)]
    key_filter = KeyFilter.of(make_df(spark, "h long", bounds), F.col("h"))
    assert_same_rows(
        key_filter.narrow(make_df(spark, "h long", [*bounds, (0,)]), F.col("h")), bounds
    )
