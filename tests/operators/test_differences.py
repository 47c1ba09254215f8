"""Table diffs based on bucket digests match a reference multiset difference."""

import random
from collections import Counter

import pytest

from metricloom.operators.differences import (
    change_counts,
    except_rows,
    rows_in_changed_buckets,
    table_diff,
)
from tests.support import assert_same_rows, check_concurrently, make_df

SCHEMA = "k int, a string, b string"


@pytest.fixture(scope="module")
def tables():
    """Return mostly overlapping old and new rows, with nulls in every column.

    A third of the shared rows are duplicates of a single row.
    """
    rng = random.Random(1)
    texts = [None, "", "x", "X", "x "]

    def make_rows(n_rows, keys):
        return [
            (rng.choice([None, *keys]), *rng.choices(texts, k=2)) for _ in range(n_rows)
        ]

    shared_rows = make_rows(600, range(300)) + [(1, "x", None)] * 300
    old_rows = [
        *shared_rows,
        *make_rows(30, range(280, 330)),
        (500, None, "x"),
        (1, "x", None),
    ]
    return old_rows, [
        *make_rows(30, range(290, 360)),
        *shared_rows[::-1],
        (500, "x", None),
    ]


def test_detects_all_change_types_regardless_of_bucket_count(spark, tables):
    (old_counts, new_counts), expected = map(Counter, tables), []
    for row in (
        row for row in old_counts | new_counts if old_counts[row] != new_counts[row]
    ):
        key_in_old, key_in_new = (
            any(other[0] == row[0] for other in counts)
            for counts in (old_counts, new_counts)
        )
        update_type = "recounted" if old_counts[row] and new_counts[row] else "changed"
        change_type = (
            update_type
            if key_in_old and key_in_new
            else "added" if key_in_new else "removed"
        )
        expected.append((*row, old_counts[row], new_counts[row], change_type))
    assert len({row[-1] for row in expected}) == 4

    def check_diff(n_buckets):
        old_df, new_df = (make_df(spark, SCHEMA, rows) for rows in tables)
        diff_df = table_diff(old_df, new_df.select("b", "a", "k"), ["k"], n_buckets)
        assert_same_rows(diff_df, expected)
        totals = change_counts(diff_df).groupBy().sum().first()
        assert totals == (
            (new_counts - old_counts).total(),
            (old_counts - new_counts).total(),
        )

    check_concurrently(spark, check_diff, [1, 7, 2**15])


@pytest.mark.parametrize("distinct", [False, True])
def test_except_rows_matches_multiset_or_set_difference(spark, tables, distinct):
    diff_counts = Counter(tables[0]) - Counter(tables[1])
    expected = [
        (*row, n)
        for row, n in diff_counts.items()
        if not (distinct and row in tables[1])
    ]
    left_df, right_df = (make_df(spark, SCHEMA, rows) for rows in tables)
    assert_same_rows(except_rows(left_df, right_df, distinct), expected)


def test_unchanged_buckets_are_pruned_before_shuffle(spark):
    old_df = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id % 10 AS v"
    )
    assert rows_in_changed_buckets(old_df, old_df.repartition(5), ["k"]).isEmpty()
    assert (
        1
        <= rows_in_changed_buckets(old_df, old_df.filter("k != 77"), ["k"]).count()
        < 40
    )


def test_detects_changed_null_position_in_array(spark):
    old_df, new_df = (
        make_df(spark, "xs array<int>", [(xs,)]) for xs in ([1, None], [None, 1])
    )
    assert_same_rows(
        table_diff(old_df, new_df, n_buckets=1).select("change"),
        zip(["added", "removed"]),
    )


def test_rejects_mismatched_schemas(spark):
    with pytest.raises(ValueError, match="same columns and types"):
        table_diff(make_df(spark, "k int", []), make_df(spark, "k long", []))
