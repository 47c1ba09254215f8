"""Test resampling and sketches on inputs large enough to exercise their statistical guarantees."""

import math
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from metricloom.operators import resampling, sketches
from metricloom.operators.experiments import Arms
from tests.support import assert_same_rows, get_physical_plan


def test_sampling_is_uniform_with_duplicate_rows(spark):
    df = spark.range(9000).selectExpr("if(id < 3000, -1, id) AS x")
    sample_counts = Counter(row.x for row in resampling.sample_rows(df, 600).collect())
    assert sample_counts.pop(-1) == pytest.approx(200, abs=45)
    assert set(sample_counts.values()) == {1}


def test_sampling_does_not_shuffle_payload(spark):
    df = spark.range(9000).selectExpr("string(id) AS payload")
    plan = get_physical_plan(resampling.sample_rows(df, 5), "formatted")
    assert "payload" not in "".join(re.findall(r"\) Exchange\nInput .*", plan))


def test_sample_size_above_row_count_returns_all_rows(spark):
    df = spark.range(4).selectExpr("id DIV 2 AS x")
    assert_same_rows(resampling.sample_rows(df, 5).drop("draw_no"), df.collect())


@pytest.mark.parametrize(
    "job",
    [
        lambda df, seed: resampling.sample_rows(df, 5, seed),
        lambda df, seed: resampling.resampled_means(
            df, "user", "id", by=["arm"], seed=seed
        ),
        lambda df, seed: resampling.bootstrap_lift(
            df, Arms("arm"), "good", "user", seed=seed
        ),
    ],
    ids=["sample", "means", "lift"],
)
def test_results_depend_on_seed_but_not_partitioning_or_row_order(spark, job):
    df = spark.range(3000).selectExpr(
        "id",
        "id % 400 AS user",
        "if(id % 2 = 0, 'A', 'B') AS arm",
        "pmod(hash(id), 2) AS good",
    )
    baseline = job(df, 1).collect()
    assert_same_rows(
        job(df.repartition(3).sortWithinPartitions(F.desc("id")), 1), baseline
    )
    assert sorted(job(df, 2).collect()) != sorted(baseline)


def test_resampled_means_match_theoretical_standard_error(spark):
    means_pdf = resampling.resampled_means(spark.range(200_000), "id", "id").toPandas()
    expected_std_error = 200_000 / math.sqrt(12) / math.sqrt(2000)
    assert means_pdf["sample_mean"].std() == pytest.approx(expected_std_error, rel=0.25)
    assert means_pdf["n_drawn"].mean() == pytest.approx(2000, rel=0.01)


def test_active_users_are_deduplicated_across_days(spark):
    visits_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id DIV 30000)) AS day",
        "string(id % 100000) AS user",
    )
    result_df = sketches.active_users(
        sketches.daily_user_sketches(visits_df, "day", "user"), ["week"]
    )
    estimates = [row.approx_users for row in sorted(result_df.collect())]
    assert estimates == pytest.approx([100_000, 100_000, 90_000], rel=0.05)


def test_estimates_overlaps_of_sets_exceeding_sketch_capacity(spark):
    members_df = spark.range(600_000).selectExpr(
        "id DIV 200000 AS s", "id - s * 50000 AS k"
    )
    overlaps = sorted(sketches.approx_overlaps(members_df, "s", "k").collect())
    assert [row[:2] for row in overlaps] == [(0, 1), (0, 2), (1, 2)]
    assert [row.shared for row in overlaps] == pytest.approx(
        [50_000, 0, 50_000], abs=5000
    )
    assert [row.size_a for row in overlaps] == pytest.approx([200_000] * 3, rel=0.05)


def test_approx_overlaps_returns_each_pair_once_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(sketches, "BLOCK_SKETCHES", 3)
    members_df = spark.range(1, 9).selectExpr(
        "id AS s", "explode(sequence(1, id)) AS k"
    )
    expected = [(a, b, a, b, a) for a, b in combinations(range(1, 9), 2)]
    assert_same_rows(sketches.approx_overlaps(members_df, "s", "k"), expected)


def test_approx_percentiles_stay_within_rank_error_bound(spark):
    permuted_df = spark.range(500_000).selectExpr("id * 7919 % 500000 AS x")
    results = sketches.approx_percentiles(permuted_df, "x", [1, 50, 99]).collect()
    assert [row.estimate for row in results] == pytest.approx(
        [5000, 250_000, 495_000], abs=101
    )
