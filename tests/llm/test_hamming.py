"""Tests that multi-index hashing exactly matches a brute-force Hamming search."""

import random

import pytest

from metricloom.llm import frames
from metricloom.llm.hamming import find_nearest_codes, sign_code
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, evaluate, make_df

SCHEMA = "vec_id long, code binary"


def brute_force(rows, queries, k, exclude_self=True):
    for query_id, query in queries:
        ranked = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), row_id)
            for row_id, code in rows
            if len(code) == len(query) and not (exclude_self and row_id == query_id)
        )
        yield from ((query_id, rank, n, d) for rank, (d, n) in enumerate(ranked[:k], 1))


@pytest.mark.parametrize(("n_bytes", "cell_rows"), [(2, 2**14), (8, 64), (13, 200)])
def test_matches_brute_force_on_random_clustered_and_duplicate_codes(
    spark, monkeypatch, n_bytes, cell_rows
):
    monkeypatch.setattr(frames, "QUERIES_PER_TASK", 10)
    rng = random.Random(n_bytes)
    hot_code = rng.getrandbits(8 * n_bytes)
    generators = [
        lambda: hot_code,
        lambda: hot_code ^ rng.getrandbits(10),
        lambda: rng.getrandbits(8 * n_bytes),
    ]
    rows = [(n - 20, rng.choice(generators)().to_bytes(n_bytes)) for n in range(1500)]
    queries = [*rows[::50], (9999, (~hot_code % 256**n_bytes).to_bytes(n_bytes))]
    result_df = find_nearest_codes(
        make_df(spark, SCHEMA, rows),
        make_df(spark, SCHEMA, queries),
        k=7,
        cell_rows=cell_rows,
    )
    assert_same_rows(result_df, brute_force(rows, queries, 7))


@pytest.mark.parametrize("skip_own", [True, False])
def test_skips_invalid_and_duplicate_rows_and_returns_all_when_fewer_than_k(
    spark, skip_own
):
    valid_rows = [
        (1, b"\x00"),
        (2, b"\xff"),
        (3, b"\x0f"),
        (6, b"\x00\x00"),
        (7, b"\x00\x01"),
    ]
    skipped_rows = [(1, b"\x00"), (3, b"\xf0"), (4, None), (5, b""), (None, b"\x00")]
    df = with_clashing_columns(make_df(spark, SCHEMA, valid_rows + skipped_rows))
    result_df = find_nearest_codes(df, df, skip_own=skip_own)
    assert_same_rows(result_df, brute_force(valid_rows, valid_rows, 10, skip_own))


def test_empty_codes_or_queries_return_no_rows(spark):
    df = make_df(spark, SCHEMA, [(1, b"a")])
    empty_df = make_df(spark, SCHEMA, [])
    assert (
        find_nearest_codes(df, empty_df).collect()
        == find_nearest_codes(empty_df, df).collect()
        == []
    )


def test_only_positive_components_set_a_bit(spark):
    vectors = [[1.0, 0.0, -1.0, None, float("nan"), 2.0], [1.0] * 9, [], None]
    assert evaluate(spark, "array<float>", sign_code, vectors) == [
        b"\x84",
        b"\xff\x80",
        None,
        None,
    ]
