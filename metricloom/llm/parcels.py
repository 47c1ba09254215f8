"""Verify candidate pairs between two groups of texts without repeatedly shuffling the texts.

Pages that share a template but fall just below the similarity threshold are all candidates of one
another. The texts in a tile that have candidates in a group are therefore packed once into a
parcel: an inverted index in which each template shingle takes one bit per text. Parcels are bundled
by packed size, and only bundles are shuffled for comparison. Packing is lossless, so the result is
exact.
"""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.arrays import (
    expand_runs,
    from_lists,
    lengths_to_offsets,
    batch_slices,
    find_runs,
    to_rows,
)
from metricloom.llm.frames import BoundedJoins
from metricloom.sources.scratch import materialize

_ROUTE_KEYS = ["own", "other"]
_PARCEL_SCHEMA = (
    "own long, other long, part long, weight long, components array<long>, sizes array<long>,"
    " shingles array<long>, n_holders array<int>, listed array<int>, bits binary"
)
# Store a posting list as a bitmap when its shingle occurs in more than 1/N of the texts.
_BITMAP_THRESHOLD = 16
# Minimum size in bytes counted per text, which caps the number of texts in a bundle.
_TEXT_BYTES = 128
# Shingles shared by more than 1/N of the text pairs are counted with a dense matrix product.
_DENSE_THRESHOLD = 1024
_CELLS_PER_BATCH = 2**20

MinOverlapFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Parcel(NamedTuple):
    """An inverted index from shingles to texts, with each text's component and full set size."""

    components: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    n_holders: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table) -> "Parcel":
        """Build the inverted index from rows of ``component``, ``size`` and ``shingles``."""
        hashes, lengths = from_lists(texts["shingles"])
        order = np.argsort(hashes, kind="stable")
        starts, doc_freqs = find_runs(hashes[order])
        metadata = (texts[name].to_numpy() for name in ("component", "size"))
        return cls(
            *metadata, hashes[order[starts]], doc_freqs, expand_runs(lengths)[0][order]
        )

    @classmethod
    def unpack(cls, row: pa.Table) -> "Parcel":
        """Deserialize a parcel from a row produced by :meth:`pack`."""
        names = ("components", "sizes", "shingles", "n_holders", "listed")
        components, sizes, shingles, doc_freqs, sparse_postings = (
            from_lists(row[name])[0] for name in names
        )
        in_bitmap = np.repeat(doc_freqs > len(sizes) // _BITMAP_THRESHOLD, doc_freqs)
        bits = np.unpackbits(np.frombuffer(row["bits"][0].as_py(), np.uint8)).view(bool)
        postings = np.empty(len(in_bitmap), np.int64)
        postings[in_bitmap], postings[~in_bitmap] = (
            np.flatnonzero(bits) % len(sizes),
            sparse_postings,
        )
        return cls(components, sizes, shingles, doc_freqs.astype(np.int64), postings)

    def pack(self) -> pa.Table:
        """Serialize to one row, with common shingles' postings in ``bits``, others in ``listed``."""
        is_common = self.n_holders > len(self.sizes) // _BITMAP_THRESHOLD
        arrays = {
            "components": self.components,
            "sizes": self.sizes,
            "shingles": self.shingles,
            "n_holders": self.n_holders.astype(np.int32),
            "listed": self.holders[np.repeat(~is_common, self.n_holders)].astype(
                np.int32
            ),
        }
        bits = np.packbits(self._incidence(np.flatnonzero(is_common), bool)).tobytes()
        list_cols = {name: to_rows(values[None]) for name, values in arrays.items()}
        return pa.table({**list_cols, "bits": pa.array([bits], pa.binary())})

    def overlaps(self, other: "Parcel") -> np.ndarray:
        """Count the shingles shared by each text in this parcel and each text in ``other``."""
        _, left_idx, right_idx = np.intersect1d(
            self.shingles, other.shingles, True, return_indices=True
        )
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int32)
        n_pairs = self.n_holders[left_idx] * other.n_holders[right_idx]
        is_dense = n_pairs > counts.size // _DENSE_THRESHOLD

        dense = np.flatnonzero(is_dense)
        batch_size = max(_CELLS_PER_BATCH // max(counts.shape), 1)
        for batch in (
            dense[start : start + batch_size]
            for start in range(0, len(dense), batch_size)
        ):
            left = self._incidence(left_idx[batch], np.float32)
            counts += (left.T @ other._incidence(right_idx[batch], np.float32)).astype(
                np.int32
            )

        sparse = np.flatnonzero(~is_dense)
        for batch in (
            sparse[span] for span in batch_slices(n_pairs[sparse], _CELLS_PER_BATCH)
        ):
            shingle_idx, pair_idx = expand_runs(n_pairs[batch])
            left_offsets, right_offsets = np.divmod(
                pair_idx, other.n_holders[right_idx[batch]][shingle_idx]
            )
            rows = self._holder(left_idx[batch][shingle_idx], left_offsets)
            np.add.at(
                counts,
                (rows, other._holder(right_idx[batch][shingle_idx], right_offsets)),
                np.int32(1),
            )
        return counts

    def _holder(self, shingle_idx: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.holders[lengths_to_offsets(self.n_holders)[shingle_idx] + offsets]

    def _incidence(self, shingle_idx: np.ndarray, dtype: type) -> np.ndarray:
        """Build the shingle-by-text incidence matrix for the given shingle indices."""
        rows, offsets = expand_runs(self.n_holders[shingle_idx])
        matrix = np.zeros((len(shingle_idx), len(self.sizes)), dtype)
        matrix[rows, self._holder(shingle_idx[rows], offsets)] = 1
        return matrix


def drop_singleton_shingles(df: DataFrame) -> DataFrame:
    """Return ``id`` and ``shingles``, dropping shingles that occur in only one row."""
    # With a plain explode, Spark would recompute the shingles to filter out empty rows.
    by_shingle = df.select("id", F.explode_outer("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    counts = by_shingle.agg(F.min("id").alias("id"), F.count("*").alias("n"))
    # collect_list is bounded by the number of shingles in a single text.
    singletons = (
        counts.filter(F.col("n") == 1).groupBy("id").agg(F.collect_list("shingle"))
    )
    shared = F.coalesce(F.array_except("shingles", "private"), "shingles").alias(
        "shingles"
    )
    return df.join(singletons.toDF("id", "private").hint("merge"), "id", "left").select(
        "id", shared
    )


def build_bundle_pairs(routed_texts: DataFrame, bundle_bytes: int) -> DataFrame:
    """Pack texts into one parcel per route (``own``, ``other``) and ``part``, and pair the bundles.

    Each parcel is replicated once per bundle on the reverse route. ``side`` is the id of its own
    bundle, and ``facing`` is the id of the bundle to compare it with.
    """
    parcels = materialize(
        routed_texts.groupBy(*_ROUTE_KEYS, "part").applyInArrow(
            _pack_parcel, _PARCEL_SCHEMA
        )
    )
    n_bundles = F.least(F.ceil(F.sum("weight") / bundle_bytes), F.count("*"))
    routes = materialize(parcels.groupBy(_ROUTE_KEYS).agg(n_bundles.alias("n_bundles")))
    joins = BoundedJoins(routes.count())
    reverse_routes = routes.toDF("other", "own", "n_facing")
    with_counts = joins.by_group(
        parcels, routes.join(reverse_routes, _ROUTE_KEYS), *_ROUTE_KEYS
    )
    replicated = with_counts.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("n_facing") - 1))
    )
    return replicated.select(
        F.xxhash64("own", "other", F.pmod("part", "n_bundles")).alias("side"),
        F.xxhash64("other", "own", "facing").alias("facing"),
        *parcels.drop(*_ROUTE_KEYS, "part", "weight").columns,
    )


def bundle_links(meetings: DataFrame, needed: MinOverlapFunction) -> DataFrame:
    """Return enough (``id``, ``root``) edges to connect the components that have matching texts.

    ``needed`` maps two set sizes to the minimum overlap for a match, and is non-decreasing in both.
    """
    pair_keys = F.least("side", "facing").alias("low"), F.greatest(
        "side", "facing"
    ).alias("high")
    keyed = meetings.select("*", *pair_keys).drop("facing")
    # Bundles are small but compute-heavy, so partitions must not be coalesced by size.
    n_partitions = int(meetings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = keyed.repartition(n_partitions, "low", "high").groupBy("low", "high")
    return grouped.applyInArrow(
        lambda parcels: _find_bundle_components(parcels, needed), "id long, root long"
    )


def _pack_parcel(texts: pa.Table) -> pa.Table:
    row = Parcel.of(texts).pack()
    size_bytes = pa.array([max(row.nbytes, _TEXT_BYTES * len(texts))])
    key = (
        texts.select([*_ROUTE_KEYS, "part"])
        .slice(0, 1)
        .append_column("weight", size_bytes)
    )
    return pa.table(
        [*key.columns, *row.columns], [*key.column_names, *row.column_names]
    )


def _find_bundle_components(parcels: pa.Table, needed: MinOverlapFunction) -> pa.Table:
    """Map each component in a bundle pair to the smallest id connected to it, omitting roots."""
    ids = np.unique(from_lists(parcels["components"])[0])
    roots = np.arange(len(ids))
    for left, right in _iter_parcel_pairs(parcels):
        left_idx, right_idx = (
            np.searchsorted(ids, parcel.components) for parcel in (left, right)
        )
        if np.ptp(roots[np.append(left_idx, right_idx)]) == 0:
            continue
        overlaps = left.overlaps(right)
        for text_idx in np.flatnonzero(
            overlaps.max(axis=1) >= needed(left.sizes, right.sizes.min())
        ):
            matched_roots = roots[
                right_idx[
                    overlaps[text_idx] >= needed(left.sizes[text_idx], right.sizes)
                ]
            ]
            if (matched_roots != roots[left_idx[text_idx]]).any():
                merged_roots = np.union1d(matched_roots, roots[left_idx[text_idx]])
                roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"id": ids, "root": ids[roots]}).filter(ids != ids[roots])


def _iter_parcel_pairs(parcels: pa.Table) -> Iterator[tuple[Parcel, Parcel]]:
    """Yield parcel pairs across two bundles, or within a self-paired one, unpacking two at a time."""
    bundle_ids = parcels["side"].to_numpy()
    low, high = (
        np.flatnonzero(bundle_ids == parcels[name][0].as_py())
        for name in ("low", "high")
    )
    is_self_pair = parcels["low"][0] == parcels["high"][0]
    for pair in (
        combinations_with_replacement(low, 2) if is_self_pair else product(low, high)
    ):
        yield tuple(Parcel.unpack(parcels.slice(row_idx, 1)) for row_idx in pair)
