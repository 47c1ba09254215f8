"""Exact Hamming k-NN search using incremental multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, each with its own hash table. Probing proceeds in steps: step
``m * r + j`` probes table j at segment distance r. A code at distance d is found by step d at the
latest, so a query is finished once its steps cover its k-th verified distance. Each pass doubles
the search radii of the pending queries, capped at that distance.

The tables are partitioned into cells by segment prefix, and each query is routed only to the cells
within its radius. Oversized cells are salted into multiple parts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName
from metricloom.llm.arrays import (
    expand_runs,
    from_lists,
    lengths_to_offsets,
    batch_slices,
    find_runs,
)
from metricloom.llm.frames import (
    limit_duplicates,
    cogroup_by_block,
    top_k_per_query,
    rank_neighbours,
)
from metricloom.session import add_package_to_worker_path
from metricloom.sources.scratch import materialize

_CELL_KEYS = ["segment", "prefix"]
_ROUTED_SCHEMA = "query_id long, code binary, bound int, segment int, prefix long"
_HITS_SCHEMA = "query_id long, distance int, neighbour_id long"
_HIT_LIST_TYPE = "array<struct<distance int, neighbour_id long>>"
_BATCH_ROWS = 2**16


def sign_code(vector: ColumnOrName) -> Column:
    """Pack a vector into one bit per component, set if positive. Null or empty input gives null."""
    add_package_to_worker_path()

    def pack(vectors: pa.Array) -> pa.Array:
        values, lengths = from_lists(vectors)
        signs = np.split(values > 0, lengths_to_offsets(lengths)[1:])[:-1]
        return pa.array(
            [np.packbits(bits).tobytes() or None for bits in signs], pa.binary()
        )

    return F.arrow_udf(pack, "binary")(vector)


def find_nearest_codes(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    row_id: str = "vec_id",
    code: str = "code",
    skip_own: bool = True,
    cell_rows: int = 2**14,
) -> DataFrame:
    """Find each query's ``k`` nearest rows by Hamming distance, or all rows if there are fewer.

    Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and ``distance``. Ties go to the
    smaller id. ``skip_own`` excludes the row with the query's own id. In both inputs, rows with a
    null id or a null or empty code are dropped, and ids are deduplicated, keeping the smallest
    code. Only codes of the same length are compared.
    """
    add_package_to_worker_path()
    rows, queries = (_deduplicate_by_id(df, row_id, code) for df in (rows, queries))
    search_k = k + skip_own
    length = F.length("code").alias("n_bytes")
    rows = materialize(limit_duplicates(rows, "code", search_k).drop("copy"))
    unique_queries = materialize(
        queries.groupBy("code").agg(F.min("id").alias("query_id"))
    )
    sizes = (
        rows.groupBy(length)
        .count()
        .join(unique_queries.select(length).distinct(), "n_bytes")
    )

    results = _init_query_state(unique_queries, 0).limit(0)
    for n_bytes, n_rows in sizes.collect():
        codes, query_codes = (
            df.filter(F.length("code") == n_bytes) for df in (rows, unique_queries)
        )
        layout = _Layout.for_index(8 * n_bytes, n_rows, cell_rows)
        index = _build_index(codes, layout, cell_rows)
        results = results.unionByName(_search(*index, layout, query_codes, search_k))
    return rank_neighbours(queries.join(results, "code"), k, skip_own)


@dataclass(frozen=True)
class _Layout:
    """Index layout: bit b is in segment ``b % n_segments``, whose prefix determines the cell."""

    n_bits: int
    n_segments: int
    prefix_bits: int

    @classmethod
    def for_index(cls, n_bits: int, n_rows: int, cell_rows: int) -> "_Layout":
        """Choose segments of about log2(n_rows) bits, giving roughly one row per hash bucket."""
        n_segments = math.ceil(n_bits / max(n_rows.bit_length(), 4))
        prefix_bits = min((n_rows // cell_rows).bit_length(), n_bits // n_segments)
        return cls(n_bits, n_segments, prefix_bits)

    def suffix_bits(self, segment: int) -> int:
        return len(range(segment, self.n_bits, self.n_segments)) - self.prefix_bits

    def matrix(self, codes: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            -1, self.n_bits // 8
        )

    def split(self, codes: np.ndarray, segment: int) -> list[np.ndarray]:
        """Split the given segment of each code into an integer prefix and suffix."""
        bits = np.unpackbits(codes, axis=1)[:, segment :: self.n_segments]
        parts = np.split(bits, [self.prefix_bits], axis=1)
        return [part @ (1 << np.arange(part.shape[1])) for part in parts]

    def radius(self, segment: int, last_step: np.ndarray | int) -> np.ndarray | int:
        """Return the radius probed in the segment's table by the end of ``last_step``."""
        return (last_step - segment) // self.n_segments

    def reach(self, steps: range) -> float:
        """Return the maximum fraction of a table's cells that a query probes in these steps."""
        radii = range(self.radius(0, steps[-1]) + 1)
        return (
            sum(math.comb(self.prefix_bits, radius) for radius in radii)
            / 2**self.prefix_bits
        )


def _deduplicate_by_id(df: DataFrame, row_id: str, code: str) -> DataFrame:
    typed_df = df.select(
        F.col(row_id).cast("long").alias("id"), F.col(code).alias("code")
    )
    valid_df = typed_df.filter(F.col("id").isNotNull() & (F.length("code") > 0))
    return valid_df.groupBy("id").agg(F.min("code").alias("code"))


def _build_index(
    rows: DataFrame, layout: _Layout, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index entries and the number of ``parts`` in each cell.

    Each row has one entry per segment, with its cell keys and a ``part`` salt.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = layout.matrix(batch["code"])
            for segment in range(layout.n_segments):
                yield _append_cell_keys(batch, segment, layout.split(codes, segment)[0])

    entries = materialize(
        rows.mapInArrow(assign_cells, "id long, code binary, segment int, prefix long")
    )
    n_parts = F.ceil(F.count("*") / (2 * cell_rows)).cast("int").alias("parts")
    cells = materialize(entries.groupBy(_CELL_KEYS).agg(n_parts))
    skewed_cells = cells.filter(F.col("parts") > 1)
    salt = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int") + 1
    return (
        entries.join(skewed_cells, _CELL_KEYS, "left")
        .withColumn("part", salt)
        .drop("parts"),
        cells,
    )


def _search(
    index: DataFrame, cells: DataFrame, layout: _Layout, queries: DataFrame, k: int
) -> DataFrame:
    """Compute ``nearest`` for each query, iterating until the probed steps cover its ``bound``."""
    pending = _init_query_state(queries, layout.n_bits)
    finished = pending.limit(0)
    steps = range(layout.n_segments)
    while n_pending := pending.count():
        routed = pending.drop("nearest").mapInArrow(
            partial(_route_queries, layout, steps), _ROUTED_SCHEMA
        )
        all_salts = F.explode(F.sequence(F.lit(1), "parts"))
        probes = routed.join(cells, _CELL_KEYS).withColumn("part", all_salts)
        cogrouped = cogroup_by_block(
            index, probes, [*_CELL_KEYS, "part"], n_pending * layout.reach(steps)
        )
        hits = cogrouped.applyInArrow(
            _make_probe_function(layout, steps, k), _HITS_SCHEMA
        )
        updated = materialize(_merge_hits(pending, hits, k, layout.n_bits))
        finished = finished.unionByName(updated.filter(F.col("bound") < steps.stop))
        pending = updated.filter(F.col("bound") >= steps.stop)
        steps = range(steps.stop, 2 * steps.stop)
    return finished


def _init_query_state(queries: DataFrame, n_bits: int) -> DataFrame:
    empty_hits = F.array().cast(_HIT_LIST_TYPE).alias("nearest")
    return queries.select("query_id", "code", empty_hits, F.lit(n_bits).alias("bound"))


def _append_cell_keys(
    batch: pa.RecordBatch, segment: int, prefixes: np.ndarray
) -> pa.RecordBatch:
    segments = pa.array(np.full(len(batch), segment, np.int32))
    return batch.append_column("segment", segments).append_column(
        "prefix", pa.array(prefixes)
    )


def _route_queries(
    layout: _Layout, steps: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to the cells whose prefix is within its search radius."""
    max_radius = layout.radius(0, steps[-1])
    bits = [1 << position for position in range(layout.prefix_bits)]
    masks = np.array(
        [sum(combo) for n in range(max_radius + 1) for combo in combinations(bits, n)]
    )
    for batch in batches:
        codes = layout.matrix(batch["code"])
        last_steps = np.minimum(batch["bound"], steps[-1])
        for segment in range(layout.n_segments):
            prefixes = layout.split(codes, segment)[0]
            radii = layout.radius(segment, last_steps)
            n_cells = np.searchsorted(np.bitwise_count(masks), radii, side="right")
            for query, mask_idx in _expand_runs_in_batches(n_cells):
                yield _append_cell_keys(
                    batch.take(query), segment, prefixes[query] ^ masks[mask_idx]
                )


def _make_probe_function(layout: _Layout, steps: range, k: int) -> Callable:
    """Return a function that probes one cell over ``steps`` and verifies candidate distances."""

    def probe(cell: pa.Table, queries: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy()
        query_ids = queries["query_id"].to_numpy()
        codes = layout.matrix(cell["code"])
        query_codes = layout.matrix(queries["code"])
        bounds = queries["bound"].to_numpy()
        hits = [(ids[:0], np.empty(0, np.int32), ids[:0])]
        for query, row in _iter_candidates(layout, steps, codes, query_codes, queries):
            distance = np.bitwise_count(codes[row] ^ query_codes[query]).sum(
                axis=1, dtype=np.int32
            )
            matches = np.flatnonzero(distance <= bounds[query])
            ranked = matches[
                np.lexsort((ids[row[matches]], distance[matches], query[matches]))
            ]
            top_k = ranked[expand_runs(find_runs(query[ranked])[1])[1] < k]
            hits.append((query_ids[query[top_k]], distance[top_k], ids[row[top_k]]))
        columns = list(map(np.concatenate, zip(*hits)))
        return pa.table(columns, ["query_id", "distance", "neighbour_id"])

    return probe


def _iter_candidates(
    layout: _Layout,
    steps: range,
    codes: np.ndarray,
    query_codes: np.ndarray,
    queries: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, row indices) for the buckets first probed in ``steps``."""
    if not (len(codes) and len(queries)):
        return
    segment, prefix = (queries[name][0].as_py() for name in _CELL_KEYS)
    suffixes = layout.split(codes, segment)[1]
    n_buckets = 2 ** layout.suffix_bits(segment)
    by_bucket = np.argsort(suffixes)
    sizes = np.bincount(suffixes, minlength=n_buckets)
    starts = lengths_to_offsets(sizes)

    # Sort the XOR masks by popcount so that a range of radii maps to a contiguous slice.
    masks = np.argsort(np.bitwise_count(np.arange(n_buckets)))
    query_prefixes, query_suffixes = layout.split(query_codes, segment)
    prefix_distance = np.bitwise_count(query_prefixes ^ prefix).astype(np.int64)
    mask_starts, mask_stops = (
        np.searchsorted(
            np.bitwise_count(masks),
            layout.radius(segment, step) - prefix_distance,
            side="right",
        )
        for step in (steps.start - 1, np.minimum(queries["bound"], steps[-1]))
    )
    for query, mask_offset in _expand_runs_in_batches(mask_stops - mask_starts):
        buckets = query_suffixes[query] ^ masks[mask_starts[query] + mask_offset]
        for probe_idx, row_offset in _expand_runs_in_batches(sizes[buckets]):
            yield query[probe_idx], by_bucket[starts[buckets[probe_idx]] + row_offset]


def _expand_runs_in_batches(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch_slice in batch_slices(lengths, _BATCH_ROWS):
        run_idx, offset = expand_runs(lengths[batch_slice])
        yield run_idx + batch_slice.start, offset


def _merge_hits(pending: DataFrame, hits: DataFrame, k: int, n_bits: int) -> DataFrame:
    """Merge new hits into each query's top k, tightening ``bound`` to the k-th distance, if any."""
    previous_hits = pending.select("query_id", F.inline("nearest"))
    top_hits = top_k_per_query(hits.unionByName(previous_hits), k)
    return (
        pending.select("query_id", "code")
        .join(top_hits, "query_id", "left")
        .withColumn("nearest", F.coalesce("nearest", F.array().cast(_HIT_LIST_TYPE)))
        .withColumn(
            "bound", F.coalesce(F.get("nearest", k - 1)["distance"], F.lit(n_bits))
        )
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact ten nearest neighbours of every 50th embedding by sign-bit distance."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes = materialize(
        embeddings.select("vec_id", sign_code("embedding").alias("code"))
    )
    nearest = find_nearest_codes(codes, queries=codes.filter(F.col("vec_id") % 50 == 0))
    return nearest.withColumnRenamed("neighbour_id", "vec_id")
