"""Approximate Euclidean nearest neighbour search using windows on shifted Hilbert curves.

Each vector gets one key per curve. Spark range-partitions and numbers the keys without shuffling
the vectors. A query's candidates are the rows within a window of its position on any curve.

Only int8-quantized codes are shuffled to the curve blocks. Each code stores its quantization error,
which gives lower and upper distance bounds, and a candidate is pruned only when k others are
guaranteed to be nearer. The rest are merged across curves and reranked once using the original
vectors. Blocks whose rows are too close for the codes to distinguish fall back to exact scoring.

The required window size depends on the data: small for clustered vectors, a large fraction of the
table for unstructured ones. It is therefore calibrated by running a brute-force search on a bounded
sample of the queries and choosing the smallest window that reaches the target recall.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.llm.arrays import to_matrix, to_rows
from metricloom.llm.frames import (
    BoundedJoins,
    bounded_sample,
    limit_duplicates,
    cogroup_by_block,
    top_k_per_query,
    rank_neighbours,
)
from metricloom.operators.ordered import with_row_number
from metricloom.session import add_package_to_worker_path
from metricloom.sources.scratch import materialize
from metricloom.sources.tables import empty_table

# Hilbert curves over random projections of a vector space.

# Maximum grid shift along an axis, as a fraction of the data range.
_MAX_SHIFT = 0.25


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling's 2004 transform)."""
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_bits
            axis ^= swap_bits
    index = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are a Gray code, so XOR each with the previous decoded bit.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


@dataclass(frozen=True)
class ShiftedCurves:
    """Hilbert curves, each with a standardised low-dimensional projection and a grid shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_curves: int, n_axes: int, seed: int
    ) -> "ShiftedCurves":
        """Generate random orthogonal projections, scaled by the spread of the sample."""
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        n_axes = min(n_axes, sample.shape[1])
        directions = np.linalg.qr(
            rng.normal(size=(n_curves, sample.shape[1], n_axes))
        ).Q
        spread = np.quantile(
            np.abs((sample - centre) @ directions), 0.75, axis=1, keepdims=True
        )
        shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, n_axes))
        return cls(centre, directions / np.where(spread > 0, spread, 1), shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        bits = min(62 // self.shifts.shape[1], 30)
        keys = []
        for projection, shift in zip(self.projections, self.shifts):
            # tanh spreads values roughly evenly over the grid and keeps outliers in range.
            scaled = 0.5 + 0.5 * np.tanh(
                np.nan_to_num((vectors - self.centre) @ projection)
            )
            keys.append(
                hilbert_index((scaled + shift) / (1 + _MAX_SHIFT) * 2**bits, bits)
            )
        return np.column_stack(keys)


# Int8 scalar quantization with distance bounds.

# Bounds the rounding error of a squared distance from a matrix product, relative to the norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class QuantizedCodes:
    """Quantizes offsets from the centre to int8 ``steps``, storing the residual norm as ``error``."""

    centre: np.ndarray

    @property
    def layout(self) -> np.dtype:
        """The binary layout of one code, as a structured dtype."""
        return np.dtype(
            [("step", "<f4"), ("error", "<f4"), ("steps", "i1", self.centre.shape)]
        )

    @np.errstate(all="ignore")
    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Encode each row as a binary code. Vectors that overflow float32 get an infinite error."""
        offsets = vectors - self.centre
        codes = np.zeros(len(vectors), self.layout)
        step = (np.abs(offsets).max(axis=1) / 127).astype(np.float32)
        codes["step"] = np.where(np.isfinite(step), step, 0)
        codes["steps"] = np.nan_to_num(offsets / step[:, None]).round().clip(-127, 127)
        error = np.linalg.norm(offsets - self._offsets(codes), axis=1).astype(
            np.float32
        )
        codes["error"] = np.nextafter(error, np.float32(np.inf))
        return pa.array(codes.view(f"V{codes.itemsize}").tolist(), pa.binary())

    def decode(self, column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the dequantized offsets and their quantization error bounds."""
        codes = np.frombuffer(b"".join(column.to_pylist()), self.layout)
        return self._offsets(codes), codes["error"].astype(np.float64)

    @np.errstate(all="ignore")
    def bounds(
        self, queries: np.ndarray, offsets: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to each decoded row."""
        query_offsets = queries - self.centre
        sq_norms = np.square(query_offsets).sum(axis=1)[:, None] + np.square(
            offsets
        ).sum(axis=1)
        approx_distances = np.sqrt(
            np.maximum(sq_norms - 2 * query_offsets @ offsets.T, 0)
        )
        margin = errors + np.sqrt(_ROUNDING_TOLERANCE * sq_norms)
        return np.fmax(approx_distances - margin, 0), np.fmin(
            approx_distances + margin, np.inf
        )

    @staticmethod
    def _offsets(codes: np.ndarray) -> np.ndarray:
        return codes["steps"] * codes["step"].astype(np.float64)[:, None]


# Approximate Euclidean nearest neighbour search using windows on shifted Hilbert curves.

logger = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, distance double, neighbour_id long"
_RESULT_SCHEMA = "query_id long, rank int, neighbour_id long, distance double"
_BOUNDS_SCHEMA = "query_id long, neighbour_id long, lower double, upper double"
_CANDIDATES_SCHEMA = f"{_BOUNDS_SCHEMA}, curve int, block long, position long"
_BLOCK_KEYS = ["curve", "block"]
_MATMUL_ROWS = 16


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings. Only ``fit_rows`` and ``probe_queries`` vectors are collected to the driver.

    If pruning leaves a query with more than ``k + max_undecided`` candidates in a block, it is
    scored against that block's original vectors instead. This never changes the result.
    """

    k: int = 10
    target_recall: float = 0.95
    n_curves: int = 24
    n_axes: int = 10
    min_window: int = 64
    block_rows: int = 4096
    fit_rows: int = 2048
    probe_queries: int = 256
    seed: int = 0
    max_undecided: int = 64


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The result rows, the window radius in rows per curve, and the recall on the probe queries.

    If vector dimensions vary, this holds the largest window and the lowest recall.
    """

    rows: DataFrame
    window: int
    recall: float


def find_nearest_vectors(
    df: DataFrame,
    is_query: Column,
    config: CurveSearchConfig = CurveSearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourSearchResult:
    """Find up to ``k`` approximate nearest neighbours of each ``is_query`` row, excluding itself.

    The output columns are ``query_id``, a 1-based ``rank``, ``neighbour_id`` and the exact
    ``distance`` as a double. Ties go to the smaller id. Null ids are ignored, as are vectors that
    are null, all zero or contain a null or non-finite value. Vectors are only compared with others
    of the same dimension. Duplicate ids are deduplicated, keeping the smallest vector.
    """
    add_package_to_worker_path()
    valid_df = materialize(_prepare_vectors(df, is_query, id_col, vector_col))
    vectors = materialize(
        limit_duplicates(valid_df.drop("is_query"), "vector", config.k + 1)
    )
    queries = valid_df.filter(F.col("is_query"))
    vector_size = F.size("vector")
    query_vectors = queries.select("vector").distinct()
    distinct_queries = materialize(
        vectors.filter(F.col("copy") == 1).join(query_vectors, "vector", "left_semi")
    )
    n_rows, n_queries = (
        dict(frame.groupBy(vector_size).count().collect())
        for frame in (vectors, distinct_queries)
    )

    results = [
        NeighbourSearchResult(
            empty_table(df.sparkSession, StructType.fromDDL(_RESULT_SCHEMA)), 0, 1.0
        )
    ]
    for dim in (dim for dim in n_queries if n_rows[dim] > 1):
        frames = (
            frame.filter(vector_size == dim)
            for frame in (vectors, queries, distinct_queries)
        )
        results.append(
            _search_fixed_width(*frames, dim, (n_rows[dim], n_queries[dim]), config)
        )
    return NeighbourSearchResult(
        reduce(DataFrame.unionByName, (result.rows for result in results)),
        max(result.window for result in results),
        min(result.recall for result in results),
    )


def _search_fixed_width(
    vectors: DataFrame,
    queries: DataFrame,
    distinct_queries: DataFrame,
    dim: int,
    counts: tuple[int, int],
    config: CurveSearchConfig,
) -> NeighbourSearchResult:
    (n_rows, _), k_with_self = counts, config.k + 1
    sample = bounded_sample(vectors, "id", config.fit_rows, config.seed).toArrow()
    curves = ShiftedCurves.fit(
        _to_vector_matrix(sample, dim), config.n_curves, config.n_axes, config.seed
    )
    positions = materialize(_compute_curve_positions(vectors, curves, n_rows))
    probes = bounded_sample(distinct_queries, "id", config.probe_queries, config.seed)
    gaps = _compute_position_gaps(
        materialize(_find_exact_neighbours(vectors, probes, dim, k_with_self)),
        positions,
    )
    required_window = (
        gaps[math.ceil(config.target_recall * len(gaps)) - 1] if len(gaps) else 0
    )
    window = int(max(required_window, config.min_window, config.k))
    recall = float((gaps <= window).mean()) if len(gaps) else 1.0
    logger.info(
        "windows of 2 x %d among %d rows give a recall of %.3f", window, n_rows, recall
    )

    windows = _CurveWindows(
        positions, QuantizedCodes(curves.centre), counts, window, config
    )
    hits = _compute_exact_distances(
        _merge_candidates(windows.candidates(vectors, distinct_queries), k_with_self),
        vectors,
        distinct_queries,
        dim,
    )
    neighbours = _as_queries(distinct_queries).join(
        top_k_per_query(hits, k_with_self), "query_id"
    )
    return NeighbourSearchResult(
        rank_neighbours(queries.join(neighbours, "vector"), config.k), window, recall
    )


def _prepare_vectors(
    df: DataFrame, is_query: Column, id_col: str, vector_col: str
) -> DataFrame:
    typed_df = df.select(F.col(id_col).cast("long"), vector_col, is_query).toDF(
        "id", "vector", "is_query"
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("vector", lambda x: x != 0)
    valid_df = typed_df.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
    return (
        valid_df.groupBy("id")
        .agg(F.min("vector"), F.max("is_query"))
        .toDF(*typed_df.columns)
    )


def _compute_curve_positions(
    vectors: DataFrame, curves: ShiftedCurves, n_rows: int
) -> DataFrame:
    """Return each id's 0-based ``positions`` on all curves, breaking ties between keys by id."""

    def compute_keys(batch: pa.Array) -> pa.Array:
        return to_rows(curves.keys(to_matrix(batch, len(curves.centre))))

    keys = F.posexplode(F.arrow_udf(compute_keys, "array<long>")("vector")).alias(
        "curve", "key"
    )
    ordered = with_row_number(
        materialize(vectors.select("id", keys)), ["curve", "key", "id"]
    )
    # Each curve contains every row once, so sorting the global positions orders them by curve.
    global_positions = F.sort_array(F.collect_list("position"))
    curve_positions = F.transform(
        global_positions, lambda position: (position - 1) % n_rows
    )
    return ordered.groupBy("id").agg(curve_positions.alias("positions"))


def _find_exact_neighbours(
    vectors: DataFrame, probes: DataFrame, dim: int, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded set of queries in one scan of all vectors."""
    queries = _as_queries(probes).toArrow()

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [slice(0, len(batch))] * len(queries)
            yield from _top_k_in_spans(batch, queries, spans, dim, k).to_batches()

    return top_k_per_query(vectors.mapInArrow(scan_batches, _HITS_SCHEMA), k)


def _compute_position_gaps(
    exact_neighbours: DataFrame, positions: DataFrame
) -> np.ndarray:
    """Return each query-neighbour pair's minimum position gap across curves, sorted ascending."""
    pairs = exact_neighbours.select("query_id", F.inline("nearest")).filter(
        F.col("neighbour_id") != F.col("query_id")
    )
    # Safe to broadcast: there are at most k + 1 pairs per probe query.
    joined = F.broadcast(pairs).join(positions.toDF("query_id", "own"), "query_id")
    joined = F.broadcast(joined).join(
        positions.toDF("neighbour_id", "other"), "neighbour_id"
    )
    curve_gaps = F.zip_with(
        "own",
        "other",
        lambda query_pos, neighbour_pos: F.abs(query_pos - neighbour_pos),
    )
    gaps = joined.select(F.array_min(curve_gaps).alias("gap"))
    return np.sort(gaps.toArrow()["gap"].to_numpy())


@dataclass(frozen=True)
class _CurveWindows:
    """Curves partitioned into blocks, with a window of ``reach`` rows on each side of a query."""

    positions: DataFrame
    codes: QuantizedCodes
    counts: tuple[int, int]
    reach: int
    search: CurveSearchConfig

    def candidates(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return the top-k candidates in each query window, with their distance bounds."""
        (n_rows, n_queries), block_size = self.counts, self.search.block_rows
        quantizer = self.codes
        radius = self.reach
        config = self.search
        dim = len(self.codes.centre)
        queries_per_block = n_queries * (2 * radius + block_size) / n_rows

        def encode(batch: pa.Array) -> pa.Array:
            return quantizer.encode(to_matrix(batch, dim))

        def prune_block(block: pa.Table, block_queries: pa.Table) -> pa.Table:
            return _prune_candidates(
                *_sort_and_find_spans(block, block_queries, radius), quantizer, config
            )

        def score_block(block: pa.Table, block_queries: pa.Table) -> pa.Table:
            return _top_k_in_spans(
                *_sort_and_find_spans(block, block_queries, radius), dim, config.k + 1
            )

        window_start = F.greatest(F.col("position") - radius, F.lit(0))
        window_end = F.least(F.col("position") + radius, F.lit(n_rows - 1))
        window_blocks = F.explode(
            F.sequence(
                F.floor(window_start / block_size), F.floor(window_end / block_size)
            )
        )
        queries_by_block = _as_queries(self._on_curves(queries)).withColumn(
            "block", window_blocks
        )
        encoded = self._on_curves(
            vectors.withColumn("vector", F.arrow_udf(encode, "binary")("vector"))
        )
        cogrouped = cogroup_by_block(
            encoded, queries_by_block, _BLOCK_KEYS, queries_per_block
        )
        candidates = materialize(
            cogrouped.applyInArrow(prune_block, _CANDIDATES_SCHEMA)
        )

        candidate_bounds = candidates.dropna(subset="neighbour_id").drop(
            *_BLOCK_KEYS, "position"
        )
        fallbacks = candidates.filter(F.col("neighbour_id").isNull())
        if not (n_fallbacks := fallbacks.count()):
            return candidate_bounds
        fallback_blocks = BoundedJoins(n_fallbacks).side(
            fallbacks.select(_BLOCK_KEYS).distinct()
        )
        fallback_vectors = self._on_curves(vectors).join(
            fallback_blocks, _BLOCK_KEYS, "left_semi"
        )
        fallback_queries = fallbacks.select("query_id", *_BLOCK_KEYS, "position")
        fallback_queries = fallback_queries.join(
            _as_queries(queries).select("query_id", "vector"), "query_id"
        )
        scored = cogroup_by_block(
            fallback_vectors, fallback_queries, _BLOCK_KEYS, queries_per_block
        ).applyInArrow(score_block, _HITS_SCHEMA)
        return candidate_bounds.union(
            scored.select("query_id", "neighbour_id", "distance", "distance")
        )

    def _on_curves(self, df: DataFrame) -> DataFrame:
        curve_positions = F.posexplode("positions").alias("curve", "position")
        exploded = df.join(self.positions, "id").select("id", "vector", curve_positions)
        return exploded.withColumn(
            "block", F.floor(F.col("position") / self.search.block_rows)
        )


def _sort_and_find_spans(
    block: pa.Table, queries: pa.Table, radius: int
) -> tuple[pa.Table, pa.Table, list]:
    """Sort both tables by position and find the slice of the block within each query's window."""
    block = block.sort_by("position")
    queries = queries.sort_by("position")
    centres = queries["position"].to_numpy()
    starts, ends = np.searchsorted(
        block["position"], [centres - radius, centres + radius + 1]
    )
    return block, queries, list(map(slice, starts, ends))


def _prune_candidates(
    block: pa.Table,
    queries: pa.Table,
    spans: list[slice],
    quantizer: QuantizedCodes,
    config: CurveSearchConfig,
) -> pa.Table:
    """Prune each span by distance bounds. If too many rows remain, emit one null-neighbour row."""
    offsets, errors = quantizer.decode(block["vector"])
    query_vectors = _to_vector_matrix(queries, len(quantizer.centre))
    k = config.k
    candidates = [(np.arange(0), np.arange(0), errors[:0], errors[:0])]
    for i, span in enumerate(spans):
        if i % _MATMUL_ROWS == 0:
            batch_span = slice(span.start, spans[i : i + _MATMUL_ROWS][-1].stop)
            bounds = quantizer.bounds(
                query_vectors[i : i + _MATMUL_ROWS],
                offsets[batch_span],
                errors[batch_span],
            )
        bounds_idx = i % _MATMUL_ROWS, slice(
            span.start - batch_span.start, span.stop - batch_span.start
        )
        lower, upper = (bound[bounds_idx] for bound in bounds)
        # Keep k + 1 neighbours because the query matches itself.
        shortlist = np.flatnonzero(
            lower <= (np.partition(upper, k)[k] if len(upper) > k else np.inf)
        )
        row_idx = span.start + shortlist
        if len(shortlist) > k + config.max_undecided:
            shortlist, row_idx = shortlist[:1], np.array([-1])
        candidates.append(
            (np.full(len(shortlist), i), row_idx, lower[shortlist], upper[shortlist])
        )
    query_idx, row_idx, lower, upper = map(np.concatenate, zip(*candidates))
    query_ids, *location_cols = (
        queries.select(["query_id", *_BLOCK_KEYS, "position"]).take(query_idx).columns
    )
    neighbour_ids = block["id"].take(pa.array(row_idx, mask=row_idx < 0))
    names = ["query_id", "neighbour_id", "lower", "upper", *_BLOCK_KEYS, "position"]
    return pa.table([query_ids, neighbour_ids, lower, upper, *location_cols], names)


def _merge_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs and drop those whose query has ``k`` candidates guaranteed to be nearer."""
    pairs = candidates.groupBy("query_id", "neighbour_id").agg(
        F.max("lower").alias("lower"), F.min("upper").alias("upper")
    )
    kth_upper = F.nth_value("upper", k).over(
        Window.partitionBy("query_id").orderBy("upper")
    )
    is_candidate = F.col("lower") <= F.coalesce(kth_upper, F.lit(math.inf))
    return (
        pairs.withColumn("stays", is_candidate)
        .filter("stays")
        .select("query_id", "neighbour_id")
    )


def _compute_exact_distances(
    pairs: DataFrame, vectors: DataFrame, queries: DataFrame, dim: int
) -> DataFrame:
    """Compute the exact ``distance`` of each pair from the original vectors."""

    def euclidean_distance(
        query_vectors: pa.Array, neighbour_vectors: pa.Array
    ) -> pa.Array:
        differences = to_matrix(neighbour_vectors, dim).astype(np.float64) - to_matrix(
            query_vectors, dim
        )
        return pa.array(np.linalg.norm(differences, axis=1))

    with_neighbours = pairs.join(
        vectors.select("id", "vector").toDF("neighbour_id", "other"), "neighbour_id"
    )
    vector_pairs = with_neighbours.join(
        queries.select("id", "vector").toDF("query_id", "own"), "query_id"
    )
    distance = F.arrow_udf(euclidean_distance, "double")("own", "other").alias(
        "distance"
    )
    return vector_pairs.select("query_id", distance, "neighbour_id")


def _top_k_in_spans(
    block: pa.Table, queries: pa.Table, spans: list[slice], dim: int, k: int
) -> pa.Table:
    """Find each query's top ``k`` in its span: shortlist by matrix product, then rerank exactly."""
    ids = block["id"].to_numpy()
    vectors = _to_vector_matrix(block, dim)
    query_ids = queries["query_id"].to_numpy()
    query_vectors = _to_vector_matrix(queries, dim)
    sq_norms = np.square(vectors).sum(axis=1)
    hits = [(ids[:0], sq_norms[:0], ids[:0])]
    for i, span in enumerate(spans):
        if i % _MATMUL_ROWS == 0:
            # Spans are sorted, so one matrix product covers the next batch of queries.
            start = span.start
            stop = spans[i : i + _MATMUL_ROWS][-1].stop
            products = query_vectors[i : i + _MATMUL_ROWS] @ vectors[start:stop].T
        query_products = products[
            i % _MATMUL_ROWS, span.start - start : span.stop - start
        ]
        approx_scores = sq_norms[span] - 2 * query_products
        error = _ROUNDING_TOLERANCE * (
            sq_norms[span] + query_vectors[i] @ query_vectors[i]
        )
        threshold = (
            np.partition(approx_scores + error, k)[k]
            if len(approx_scores) > k
            else np.inf
        )
        shortlist = np.flatnonzero(~(approx_scores - error > threshold))
        distances = np.linalg.norm(vectors[span][shortlist] - query_vectors[i], axis=1)
        top_k = np.lexsort((ids[span][shortlist], distances))[:k]
        hits.append(
            (
                np.full(len(top_k), query_ids[i]),
                distances[top_k],
                ids[span][shortlist][top_k],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "distance", "neighbour_id"]
    )


def _to_vector_matrix(table: pa.Table, dim: int) -> np.ndarray:
    return to_matrix(table["vector"], dim).astype(np.float64)


def _as_queries(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "query_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for every 100th embedding, using Hilbert curves."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    nearest = find_nearest_vectors(embeddings, is_query=F.col("vec_id") % 100 == 0).rows
    return nearest.withColumnsRenamed({"neighbour_id": "vec_id", "distance": "score"})
