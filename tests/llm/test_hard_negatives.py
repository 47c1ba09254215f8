"""Tests that packed dot products are exact and tiled hard-negative mining matches brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.llm import frames
from metricloom.llm.hard_negatives import (
    MiningConfig,
    PackedVectors,
    embedding_hard_negatives,
    mine_hard_negatives,
    quantize,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, evaluate, make_df, select

SCHEMA = "vec_id long, embedding array<long>, label int"


def brute_force(rows, anchor_stride, config=MiningConfig()):
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor, v)), n, label) for n, v, label in rows
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1]))
        positives = [
            (s, n) for s, n, label in scored if label == anchor_label and n != anchor_id
        ]
        for positive_score, positive_id in positives[: config.n_positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            negatives = [
                (s, n)
                for s, n, label in scored
                if label != anchor_label and low <= 100 * s <= high
            ]
            for rank, (score, negative_id) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize(
    ("largest", "n_fields"),
    [(0, 64), (1, 12), (20, 4), (300, 3), (10**4, 2), (10**9, 1)],
)
def test_packed_dot_products_are_exact_at_bound(largest, n_fields):
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (101, 9))
    vectors[:4] = [[largest], [-largest], [-largest], [largest]]
    packed = PackedVectors(vectors, bound=9 * largest**2)
    expected = vectors[:30].astype(object) @ vectors.astype(object).T
    assert (
        packed.n_fields == n_fields
        and packed.scores(vectors[:30]).tolist() == expected.tolist()
    )


def test_rejects_scores_exceeding_64_bits():
    with pytest.raises(OverflowError):
        PackedVectors(np.array([[2**32]]), bound=2**64)


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 3, 50, 100, block_rows=70)]
)
def test_tiling_matches_brute_force_with_ties_duplicates_and_label_skew(
    spark, monkeypatch, mining
):
    monkeypatch.setattr(frames, "QUERIES_PER_TASK", 8)
    rng, rows = random.Random(1), []
    for vec_id in range(-100, 500):
        vector = (
            [2, -1, 3, 0] if rng.random() < 1 / 3 else rng.choices(range(-4, 5), k=4)
        )
        rows.append((vec_id, vector, 0 if rng.random() < 1 / 3 else rng.randrange(60)))
    result_df = mine_hard_negatives(
        make_df(spark, SCHEMA, rows), F.col("vec_id") % 25 == 0, mining
    )
    expected = list(brute_force(rows, 25, mining))
    assert len(expected) > 100
    assert_same_rows(result_df, expected)


def test_score_bounds_are_inclusive(spark):
    scores = [29, 30, 90, 91]
    rows = [(0, [1], 0), (1, [100], 0), (2, [-100], 0), *((n, [n], 1) for n in scores)]
    result_df = mine_hard_negatives(make_df(spark, SCHEMA, rows), F.col("vec_id") == 0)
    assert_same_rows(result_df, [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)])


def test_skips_invalid_and_duplicate_rows_and_zero_pads_short_vectors(spark):
    valid_rows = [
        (1, [3, 1], 1),
        (2, [3], 1),
        (3, [2, 0, 7], 2),
        (4, [], 2),
        (5, [0, 0], 1),
    ]
    skipped_rows = [
        (6, None, 1),
        (7, [1, None], 2),
        (8, [2, 1], None),
        (None, [2, 1], 2),
        (1, [3, 1], 1),
    ]
    df = with_clashing_columns(
        make_df(spark, SCHEMA, [*valid_rows, *skipped_rows, (2, [0], 9)])
    )
    assert_same_rows(mine_hard_negatives(df, F.lit(True)), brute_force(valid_rows, 1))


@pytest.mark.parametrize(
    "rows", [[], [(1, [1], 0)], [(100, [1], 0)], [(100, [1], 0), (1, [1], 0)]]
)
def test_returns_no_rows_without_anchors_positives_or_negatives(spark, rows):
    assert mine_hard_negatives(
        make_df(spark, SCHEMA, rows), F.col("vec_id") == 100
    ).isEmpty()


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.0039], [], [1.0, None], [math.nan], [-math.inf], None]
    actual = evaluate(spark, "array<float>", lambda x: quantize(x, 256), vectors)
    assert actual == [[128, -1, 0], [], None, None, None, None]
    with pytest.raises(TypeError, match="whole numbers"):
        mine_hard_negatives(
            make_df(spark, SCHEMA.replace("<long", "<float"), []), F.lit(True)
        )


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = select(sample_dir, "SELECT vec_id, embedding, label FROM embeddings")
    quantized = [
        (n, [math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    ]
    result_df = embedding_hard_negatives(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    )
    assert_same_rows(result_df, brute_force(quantized, 100))
