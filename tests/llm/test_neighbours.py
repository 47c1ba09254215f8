"""Tests for Hilbert curve indexing and nearest-neighbour recall against brute force."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricloom.llm.neighbours import (
    QuantizedCodes,
    CurveSearchConfig,
    hilbert_index,
    find_nearest_vectors,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("cluster_distance", "widest_window"), [(10, 64), (0, 600)])
def test_recall_generalizes_beyond_probe_sample(spark, cluster_distance, widest_window):
    rng = np.random.default_rng(1)
    centres = cluster_distance * rng.normal(size=(100, 24))
    vectors = centres[rng.integers(100, size=4000)] + rng.normal(size=(4000, 24))
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    config = CurveSearchConfig(probe_queries=40, block_rows=500)
    result = find_nearest_vectors(df, F.col("vec_id") % 20 == 0, config)
    assert result.window <= widest_window and result.recall >= config.target_recall

    neighbours_pdf = result.rows.toPandas().sort_values("rank")
    n_true_positives = 0
    for query_id, rows in neighbours_pdf.groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert list(rows["rank"]) == list(range(1, 11))
        assert list(rows["distance"]) == sorted(distances[rows["neighbour_id"]])
        n_true_positives += rows["neighbour_id"].isin(distances.argsort()[1:11]).sum()
    assert len(neighbours_pdf) == 2000 and n_true_positives >= 0.92 * 2000


def test_ranks_duplicate_vectors_by_id_without_widening_window(spark):
    df = make_df(spark, SCHEMA, [(n, [1e6, 0.1, 0.2]) for n in range(300)])
    result = find_nearest_vectors(
        df, F.col("vec_id").isin(1, 299), CurveSearchConfig(k=2, min_window=1)
    )
    expected = [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (299, 1, 0, 0.0), (299, 2, 1, 0.0)]
    assert_same_rows(result.rows, expected)
    assert result.window == 2


def test_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [(-1, [3.0, 0.0]), (-1, [3.0, 0.0]), (-2, [0.0, 4.0]), (None, [1.0, 1.0])]
    df = with_clashing_columns(
        make_df(spark, SCHEMA, [*rows, *enumerate(invalid_vectors)])
    )
    assert_same_rows(
        find_nearest_vectors(df, F.lit(True)).rows, [(-1, 1, -2, 5.0), (-2, 1, -1, 5.0)]
    )


@pytest.mark.parametrize("is_query", [True, False])
def test_single_vector_has_no_neighbours(spark, is_query):
    assert find_nearest_vectors(
        make_df(spark, SCHEMA, [(1, [2.0])]), F.lit(is_query)
    ).rows.isEmpty()


def test_query_with_rare_dimension_matches_same_dimension_vectors(spark):
    rows = [(n, [float(n), 1.0]) for n in range(1, 40)] + [
        (0, [1.0]),
        (50, [3.0]),
        (60, [-2.0]),
    ]
    result = find_nearest_vectors(
        make_df(spark, SCHEMA, rows), F.col("vec_id") <= 1, CurveSearchConfig(k=2)
    )
    assert_same_rows(
        result.rows, [(0, 1, 50, 2), (0, 2, 60, 3), (1, 1, 2, 1), (1, 2, 3, 2)]
    )


@pytest.mark.parametrize("scale", [0, 1e-60, 1e-41, 1, 1e30, 1e60, 1e150])
@pytest.mark.parametrize("width", [1, 48])
def test_quantized_codes_bound_exact_distances(scale, width):
    rng = np.random.default_rng(width)
    vectors, queries = scale * rng.standard_t(3, size=(2, 60, width))
    codes = QuantizedCodes(np.median(vectors, axis=0))
    lower, upper = codes.bounds(
        queries, *codes.decode(pa.chunked_array([codes.encode(vectors)]))
    )
    distances = np.linalg.norm(queries[:, None] - vectors, axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert scale != 1 or np.median((upper - lower) / distances) < 0.05


def test_search_within_window_is_exact_below_quantization_resolution(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 16))
    vectors[:300] = 3 * vectors[0] + 1e-6 * vectors[:300]
    config = CurveSearchConfig(n_curves=3, min_window=900, block_rows=200)
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, 900, 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest = distances.argsort()[1:11].tolist()
        expected += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(nearest, 1)
        ]
    result_df = find_nearest_vectors(df, F.col("vec_id") % 20 == 0, config).rows
    assert_same_rows(result_df.drop("distance"), expected)
