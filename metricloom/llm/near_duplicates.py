"""Near-duplicate detection with an exact Jaccard self-join on word shingles.

Most texts have no near duplicate and are pruned by their segment signatures alone. The rest are
deduplicated by shingle set and indexed with their one-deletion neighbourhoods. Probes are then
allocated by cost, and the resulting candidates are verified.

The module is organized bottom-up: shingle sets, the segment index, connected components,
verification, and finally the join that combines them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import quoted
from metricloom.functions.draws import uniform_draw
from metricloom.llm.arrays import (
    GOLDEN_GAMMA,
    expand_runs,
    from_lists,
    to_matrix,
    map_texts,
    lengths_to_offsets,
    find_runs,
    mix64,
    tokenize_whitespace,
    text_batch_slices,
    to_list_array,
    to_rows,
    whole_text,
)
from metricloom.llm.frames import BoundedJoins
from metricloom.llm.parcels import (
    bundle_links,
    build_bundle_pairs,
    drop_singleton_shingles,
)
from metricloom.session import add_package_to_worker_path
from metricloom.sources.scratch import materialize

# Word shingle sets, partitioned into segments for pigeonhole filtering.
#
# Set sizes are binned into bands that double in width, and each pair is matched in the band of its
# smaller set. A set is therefore indexed in its primary band and, if its size is near the lower
# bound, also in the band below (flagged GUEST). Each band splits the shingle hash space into its
# own number of equal-width segments.

# Segments per shingle by which two similar sets may differ. Extra segments let a set skip its most
# expensive probes.
_SEGMENT_SURPLUS = 1.25
_MIN_SEGMENTS = 32

# Posting flags, stored in the low bits of the tag below the segment number.
SHORTENED, DIVISIBLE, GUEST = 1, 2, 4
FLAG_BITS = 3


class ShingleSets(NamedTuple):
    """Distinct 64-bit shingle hashes for a batch of texts, sorted ascending within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


class Postings(NamedTuple):
    """Signatures of each text's non-empty segment subsets, in full or with one shingle deleted."""

    owners: np.ndarray
    tags: np.ndarray
    signatures: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``n_words``) and minimum Jaccard similarity (``percent``) for a match."""

    n_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 60 <= self.percent <= 100:
            raise ValueError("n_words must be at least 1, and percent from 60 to 100")

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle set of each text.

        A text shorter than ``n_words`` yields one shingle, and a text with no words yields none.
        """
        words = tokenize_whitespace(texts)
        counts = np.bincount(words.texts, minlength=len(texts))
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded = np.zeros(len(words.texts) + self.n_words * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.texts)) + self.n_words * words.texts] = (
            words.hashes()
        )
        rolling = np.zeros(len(padded) - self.n_words, np.uint64)
        for offset in range(self.n_words):
            rolling *= GOLDEN_GAMMA
            rolling += padded[offset : offset + len(rolling)]
        n_shingles = np.maximum(counts - self.n_words + 1, counts > 0)
        text_idx, positions = expand_runs(n_shingles)
        hashes = mix64(
            rolling[lengths_to_offsets(counts + self.n_words)[text_idx] + positions]
        )
        for text_hashes in np.split(hashes, lengths_to_offsets(n_shingles)[1:]):
            text_hashes.sort()
        distinct = find_runs(text_idx, hashes)[0]
        return ShingleSets(
            hashes[distinct], np.bincount(text_idx[distinct], minlength=len(texts))
        )

    def holds(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with these sizes and this overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (sizes + other_sizes - overlap)

    def needed_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap at which sets of these sizes meet the Jaccard threshold."""
        return -(-self.percent * (sizes + other_sizes) // (100 + self.percent))

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        """Return the primary band and the band below it for each set size."""
        return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)[:, None] - [0, 1]

    def probes_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the probes required per band, or 0 where no match is possible.

        A set needs one more probe than its largest possible symmetric difference with a match.
        """
        lower_band_max = (1 << self.bands(sizes)[:, 0]) // 2
        max_sizes = np.column_stack([100 * sizes // self.percent, lower_band_max])
        max_diff = (
            (100 - self.percent) * (sizes[:, None] + max_sizes) // (100 + self.percent)
        )
        is_eligible = (max_sizes > 0) & (
            100 * max_sizes >= self.percent * sizes[:, None]
        )
        return np.where(is_eligible, max_diff + 1, 0)

    def postings(self, sets: ShingleSets, with_deletions: bool) -> Postings:
        """Build the postings of each set, optionally including one-deletion variants.

        A subset's signature is based on the sum of its hashes, so a deletion is one subtraction.
        """
        bands = self.bands(sets.sizes)
        is_eligible = self.probes_needed(sets.sizes) > 0
        segments_per_shingle = _SEGMENT_SURPLUS * (100 - self.percent) / self.percent
        n_segments = (segments_per_shingle * 2.0**bands).astype(
            np.uint64
        ) + _MIN_SEGMENTS
        all_text_idx, parts = sets.owners, []
        for band_idx in (0, 1):
            in_band = is_eligible[:, band_idx][all_text_idx]
            text_idx = all_text_idx[in_band]
            hashes = sets.hashes[in_band]
            segments = (hashes >> 32) * n_segments[:, band_idx][text_idx] >> 32
            starts, lengths = find_runs(text_idx, segments)
            tags = segments[starts].astype(np.int64) << FLAG_BITS | GUEST * band_idx
            tags |= DIVISIBLE * (lengths > 1)
            sums = (
                np.add.reduceat(hashes, starts)
                + mix64(bands[:, band_idx])[text_idx[starts]]
            )
            parts.append((text_idx[starts], tags, sums))
            if with_deletions:
                subset = expand_runs(lengths)[0]
                deleted = np.flatnonzero(lengths[subset] > 1)
                variant_sums = sums[subset[deleted]] - hashes[deleted]
                parts.append(
                    (text_idx[deleted], tags[subset[deleted]] | SHORTENED, variant_sums)
                )
        text_idx, tags, sums = map(np.concatenate, zip(*parts))
        return Postings(text_idx, tags.astype(np.int32), mix64(sums).view(np.int64))


# Candidate generation for the Jaccard join, using an inverted segment index (Deng et al., 2015).
#
# A set can probe each segment up to twice. The first probe finds sets with an identical subset in
# that segment. The second finds those that differ by one shingle, using the one-deletion
# neighbourhoods of both sides. A set missed by every probe differs by at least as many shingles as
# there were probes, so one probe more than the maximum allowed difference is sufficient. Each set
# allocates its probes greedily to the shortest posting lists. If all its probes have zero cost, it
# has no match and is pruned from the index.
#
# The index is never materialized. Postings are hash-partitioned by signature into bounded-size
# buckets, each of which returns its posting list lengths. Postings are shuffled as arrays, with one
# row per batch and bucket.

_SUMMARY = (
    "id long, spread long, size long, fingerprint binary,"
    " bands array<long>, needed array<long>, firsts array<long>, seconds array<long>"
)
_POSTINGS = "bucket int, id array<long>, tag array<int>, key array<int>"
_SHARED = "bucket int, id array<long>, tag array<int>"
_HITS = f"{_SHARED}, n_whole array<int>, n_short array<int>, leader array<long>"
_MEMBERS = "id long, size long, home long, leader long, grade long, probes boolean"

_BATCH_BYTES = 2**22
_BUCKETS_PER_TASK = 4
_SAMPLED_PER_LIST = 16
_MAX_CROWDED_LISTS = 2**19
# A text's blocking key (``home``) is the smallest leader whose canopy covers at least
# 1 / _HOME_SHARE of the text's posting lists.
_HOME_SHARE = 8
_WHOLE_BAND = -1


def summarize_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's set size and fingerprint, and its needed and available probes per band."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part]
            for batch in batches
            for part in text_batch_slices(batch["text"])
        ):
            sets = similarity.sets(rows["text"])
            text_idx, tags, _ = similarity.postings(sets, with_deletions=False)
            entries = 2 * text_idx + (tags & GUEST > 0)
            hashes_by_text = np.split(sets.hashes, lengths_to_offsets(sets.sizes)[1:])[
                :-1
            ]
            available_probes = (
                np.bincount(probe_entries, minlength=2 * len(rows)).reshape(-1, 2)
                for probe_entries in (entries, entries[tags & DIVISIBLE > 0])
            )
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "spread": _spread(rows["id"].to_numpy()),
                    "size": sets.sizes,
                    "fingerprint": [
                        blake2b(h, digest_size=16).digest() for h in hashes_by_text
                    ],
                    "bands": to_rows(similarity.bands(sets.sizes)),
                    "needed": to_rows(similarity.probes_needed(sets.sizes)),
                    **dict(zip(("firsts", "seconds"), map(to_rows, available_probes))),
                }
            )

    return texts.mapInArrow(summarize_batches, _SUMMARY)


@dataclass(frozen=True)
class SegmentIndex:
    """Index layout. ``crowded`` holds the signature, length and leader of skewed posting lists."""

    similarity: SimilarityConfig
    bucket_postings: int
    crowded: pa.Table

    @classmethod
    def plan(
        cls, texts: DataFrame, similarity: SimilarityConfig, bucket_postings: int
    ) -> "SegmentIndex":
        """Sample the texts to find skewed posting lists that would fill at least 1/16 of a bucket.

        Their postings are distributed across all buckets and resolved from ``crowded``. This
        affects partitioning and probe cost estimates, but never the result.
        """
        fraction = min(1.0, 16 * _SAMPLED_PER_LIST / bucket_postings)

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, _, signatures in _iter_postings(
                batches, similarity, with_deletions=True
            ):
                yield pa.record_batch({"id": ids, "signature": signatures})

        sample = texts.where(uniform_draw("id") < fraction)
        lists = sample.mapInArrow(emit_postings, "id long, signature long").groupBy(
            "signature"
        )
        stats = lists.agg(
            (F.count("*") / fraction).alias("length"), F.min("id").alias("leader")
        )
        skewed = stats.where(F.col("length") * fraction >= _SAMPLED_PER_LIST / 2)
        hot_keys = (
            skewed.orderBy(F.desc("length"), "signature")
            .limit(_MAX_CROWDED_LISTS)
            .toArrow()
        )
        return cls(similarity, bucket_postings, hot_keys.sort_by("signature"))

    def screen(self, texts: DataFrame, summaries: DataFrame) -> DataFrame:
        """Return the summaries of texts that exact-subset probes alone cannot prune."""
        (n_postings,) = summaries.agg(
            F.sum(F.col("firsts")[0] + F.col("firsts")[1])
        ).first()
        return self._consult(texts, summaries, n_postings, False).applyInArrow(
            _filter_undecided, _SUMMARY
        )

    def canopies(self, texts: DataFrame, summaries: DataFrame) -> DataFrame:
        """Assign texts to canopies, which are overlapping groups of candidates.

        Every matching pair shares a canopy in which at least one of the two has ``probes`` set. A
        canopy is the union of the posting lists with the same ``leader`` (smallest id) and
        ``grade`` (length class). One row per text carries ``home``, a blocking key that it shares
        with its likely matches.
        """
        entries = summaries.select(
            "size", F.inline(F.arrays_zip("bands", "needed", "firsts", "seconds"))
        )
        lacks_probes = F.col("needed") > F.col("firsts") + F.col("seconds")
        n_postings, fallback_bands = entries.agg(
            F.sum(
                F.when(F.col("needed") > 0, F.col("firsts") + F.col("size")).otherwise(
                    0
                )
            ),
            F.collect_set(F.when(lacks_probes, F.col("bands"))),
        ).first()

        def allocate(hits: pa.Table, known: pa.Table) -> pa.Table:
            return _allocate_probes(
                _unpack_buckets(hits), known.sort_by("id"), fallback_bands
            )

        return self._consult(texts, summaries, n_postings, True).applyInArrow(
            allocate, _MEMBERS
        )

    def _consult(
        self,
        texts: DataFrame,
        summaries: DataFrame,
        n_postings: int | None,
        with_deletions: bool,
    ) -> PandasCogroupedOps:
        """Look up all postings and cogroup the hits with their texts' summaries."""
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        min_buckets = (n_postings or 1) / self.bucket_postings
        n_tasks = max(math.ceil(min_buckets / _BUCKETS_PER_TASK), 2 * n_cores)
        n_buckets = n_tasks * math.ceil(min_buckets / n_tasks)

        def group_by_bucket(df: DataFrame) -> GroupedData:
            return df.repartitionById(n_tasks, "bucket").groupBy("bucket")

        def partition_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, tags, signatures in _iter_postings(
                batches, self.similarity, with_deletions
            ):
                yield self._deal(
                    ids, tags if with_deletions else tags & GUEST, signatures, n_buckets
                )

        def find_bucket_hits(bucket: pa.Table) -> pa.Table:
            hits = self._hits(_unpack_buckets(bucket))
            payload = (
                hits if with_deletions else {name: hits[name] for name in ("id", "tag")}
            )
            return pa.table(_pack_buckets(_spread(hits["id"]) % n_buckets, **payload))

        buckets = group_by_bucket(texts.mapInArrow(partition_postings, _POSTINGS))
        hits = buckets.applyInArrow(
            find_bucket_hits, _HITS if with_deletions else _SHARED
        )
        bucketed = summaries.withColumn(
            "bucket", (F.col("spread") % n_buckets).cast("int")
        )
        return group_by_bucket(hits).cogroup(group_by_bucket(bucketed))

    def _deal(
        self, ids: np.ndarray, tags: np.ndarray, signatures: np.ndarray, n_buckets: int
    ) -> pa.RecordBatch:
        """Hash-partition postings into buckets by signature.

        The high 32 bits select the bucket and the low 32 bits are the key; a collision only adds
        candidates. Postings of skewed lists are partitioned by id instead, with the list index as
        their key and a bitwise-inverted tag.
        """
        buckets = (signatures >> 32) % n_buckets
        keys = signatures.astype(np.int32)
        if len(hot_keys := self.crowded["signature"].to_numpy()):
            list_idx = np.searchsorted(hot_keys[:-1], signatures)
            skewed = np.flatnonzero(hot_keys[list_idx] == signatures)
            buckets[skewed], keys[skewed] = (
                _spread(ids[skewed]) % n_buckets,
                list_idx[skewed],
            )
            tags[skewed] = ~tags[skewed]
        return _pack_buckets(buckets, id=ids, tag=tags, key=keys)

    def _hits(self, postings: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Return a bucket's postings that match another, with their list's counts and leader."""
        ids, tags, keys = (postings[name] for name in ("id", "tag", "key"))
        skewed = np.flatnonzero(tags < 0)
        regular = np.flatnonzero(tags >= 0)
        by_key = np.sort(keys[regular].astype(np.int64) << 32 | regular) & 0xFFFFFFFF
        lengths = find_runs(keys[by_key])[1]
        by_key = by_key[np.repeat(lengths > 1, lengths)]
        lengths = lengths[lengths > 1]
        starts = lengths_to_offsets(lengths)[:-1]
        list_idx = expand_runs(lengths)[0]
        n_short = np.add.reduceat(tags[by_key] & SHORTENED, starts)
        leaders = np.minimum.reduceat(ids[by_key], starts)
        is_hit = (n_short < lengths)[list_idx]
        matched = by_key[is_hit]
        list_idx = list_idx[is_hit]

        skew_stats = self.crowded.take(keys[skewed])
        estimate = np.minimum(skew_stats["length"].to_numpy(), 2**30 - 1)
        return {
            "id": np.append(ids[matched], ids[skewed]),
            "tag": np.append(tags[matched], ~tags[skewed]),
            "n_whole": np.append((lengths - n_short)[list_idx], estimate).astype(
                np.int32
            ),
            "n_short": np.append(n_short[list_idx], estimate).astype(np.int32),
            "leader": np.append(leaders[list_idx], skew_stats["leader"].to_numpy()),
        }


def _iter_postings(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    with_deletions: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield posting ids, tags and signatures for a few megabytes of text at a time."""
    for rows in (
        b[part] for b in batches for part in text_batch_slices(b["text"], _BATCH_BYTES)
    ):
        parts = []
        for chunk in (rows[part] for part in text_batch_slices(rows["text"])):
            text_idx, *rest = similarity.postings(
                similarity.sets(chunk["text"]), with_deletions
            )
            parts.append((chunk["id"].to_numpy()[text_idx], *rest))
        yield tuple(map(np.concatenate, zip(*parts)))


def _filter_undecided(hits: pa.Table, summaries: pa.Table) -> pa.Table:
    by_id = summaries.sort_by("id")
    n_shared = np.bincount(
        _get_entry_indices(_unpack_buckets(hits), by_id), minlength=2 * len(by_id)
    )
    may_match = _get_entry_values(by_id, "firsts") - n_shared < _get_entry_values(
        by_id, "needed"
    )
    return by_id.drop_columns("bucket").filter(may_match.reshape(-1, 2).any(axis=1))


def _allocate_probes(
    hits: dict[str, np.ndarray], known: pa.Table, fallback_bands: list[int]
) -> pa.Table:
    """Return the canopy memberships of texts with a non-zero probe cost, flagging those probed.

    Empty subsets are not indexed. A small set that occupies too few segments for its required
    probes falls back to probing a canopy that covers its entire band.
    """
    entries = _get_entry_indices(hits, known)
    bands = _get_entry_values(known, "bands")
    available_probes = _get_entry_values(known, "firsts") + _get_entry_values(
        known, "seconds"
    )
    surplus = available_probes - _get_entry_values(known, "needed")
    probes, may_match = _select_cheapest_probes(entries, hits, surplus)
    grades = np.frexp(hits["n_whole"] + hits["n_short"])[1] // 2
    list_rows = np.array([entries // 2, hits["leader"], grades, probes])[
        :, may_match[entries]
    ]
    fallback = np.flatnonzero(may_match & np.isin(bands, fallback_bands))
    band_rows = np.array(
        [
            fallback // 2,
            bands[fallback],
            np.full(len(fallback), _WHOLE_BAND),
            surplus[fallback] < 0,
        ]
    )

    rows = np.concatenate([list_rows, band_rows], axis=1)
    text_idx, leaders, grades, probes = rows[:, np.lexsort(rows[2::-1])]
    starts, n_lists = find_runs(text_idx, leaders, grades)
    member_idx = text_idx[starts]
    leaders = leaders[starts]
    frequent = np.flatnonzero(
        _HOME_SHARE * n_lists >= np.bincount(text_idx)[member_idx]
    )
    first_frequent = frequent[find_runs(member_idx[frequent])[0]]
    blocking_keys = known["id"].to_numpy().copy()
    blocking_keys[member_idx[first_frequent]] = leaders[first_frequent]
    members = known.select(["id", "size"]).take(member_idx)
    blocking_key_col = pa.array(
        blocking_keys[member_idx], mask=np.diff(member_idx, prepend=-1) == 0
    )
    added = [
        blocking_key_col,
        leaders,
        grades[starts],
        np.add.reduceat(probes, starts) > 0,
    ]
    return pa.table(
        [*members.columns, *added], ["id", "size", "home", "leader", "grade", "probes"]
    )


def _select_cheapest_probes(
    entries: np.ndarray, hits: dict[str, np.ndarray], surplus: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the hits to probe and of the entries that need at least one such probe.

    Each entry may skip its ``surplus`` most expensive probes.
    """
    tags, n_whole = hits["tag"], hits["n_whole"]
    is_whole = tags & SHORTENED == 0
    first_cost = np.where(is_whole, n_whole - 1, 0)
    second_cost = np.where(is_whole, hits["n_short"], n_whole)
    slots, slot_idx = np.unique(entries << 32 | tags >> FLAG_BITS, return_inverse=True)
    costs = np.array(
        [np.bincount(slot_idx, cost, len(slots)) for cost in (first_cost, second_cost)]
    )
    # A second probe must rank after the first, and requires a subset with more than one shingle.
    costs[1] = costs.max(axis=0) * (
        np.bincount(slot_idx, tags & DIVISIBLE, len(slots)) > 0
    )

    steps, nonzero_idx = np.nonzero(costs)
    order = np.lexsort((steps, costs[steps, nonzero_idx], slots[nonzero_idx] >> 32))
    n_nonzero = np.bincount(slots[nonzero_idx] >> 32, minlength=len(surplus))
    entry, rank = expand_runs(n_nonzero)
    selected = np.zeros(costs.shape, bool)
    selected[steps[order], nonzero_idx[order]] = rank < (n_nonzero - surplus)[entry]
    probes = selected[0, slot_idx] & (first_cost > 0) | selected[1, slot_idx] & (
        second_cost > 0
    )
    return probes, n_nonzero > surplus


def _get_entry_indices(hits: dict[str, np.ndarray], known: pa.Table) -> np.ndarray:
    """Return each hit's entry index. A text has two entries: its primary band and the one below."""
    return 2 * np.searchsorted(known["id"].to_numpy(), hits["id"]) + (
        hits["tag"] & GUEST > 0
    )


def _get_entry_values(known: pa.Table, name: str) -> np.ndarray:
    return to_matrix(known[name], 2).ravel()


def _spread(ids: np.ndarray) -> np.ndarray:
    return (mix64(ids) >> 1).view(np.int64)


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, collecting each column's values into a list."""
    order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    starts, lengths = find_runs(buckets[order])
    lists = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]].astype(np.int32), **lists})


def _unpack_buckets(table: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: from_lists(table[name])[0]
        for name in table.column_names
        if name != "bucket"
    }


# Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).
#
# Each step is an aggregation and a join, so a node's neighbours never have to fit in one task. A
# step maps each edge to at most one edge, so the initial edge count bounds all later tables.


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to ``root``, the smallest id in its component.

    The roots themselves are omitted.
    """
    edges = _orient_edges(pairs)
    joins = BoundedJoins(2 * edges.count())
    node = F.col("id")
    root = F.col("root")
    min_id = F.col("lowest")
    while not _is_star_forest(edges):
        symmetric = _with_min_neighbour(edges.union(edges.select(root, node)), joins)
        large_stars = symmetric.where(root > node).select(
            root.alias("id"), min_id.alias("root")
        )
        source = F.when(root == min_id, node).otherwise(root)
        edges = _orient_edges(
            _with_min_neighbour(large_stars, joins).select(source, min_id)
        )
    return edges.distinct()


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.toDF("a", "b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")
    )
    return materialize(oriented.where(F.col("id") != F.col("root")))


def _with_min_neighbour(edges: DataFrame, joins: BoundedJoins) -> DataFrame:
    min_ids = edges.groupBy("id").agg(
        F.least(F.min("root"), F.col("id")).alias("lowest")
    )
    return joins.by_group(edges, min_ids, "id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id that points to a root has no other neighbour."""
    by_node = edges.union(edges.select("root", "id")).groupBy("id")
    is_inner = ((F.min("root") < F.col("id")) & (F.min("root") < F.max("root"))).alias(
        "is_inner"
    )
    return by_node.agg(is_inner).where(F.col("is_inner")).isEmpty()


# Exact, tiled verification of the Jaccard join candidates, without materializing candidate pairs.
#
# Texts are partitioned into bounded-size tiles. A task intersects the sets of one or two tiles and
# emits only enough edges to preserve connectivity. The first pass compares each tile with itself
# and one other tile of the same blocking key, which connects even a very large group of near
# duplicates in linear time. The second pass verifies the candidates that are still in different
# components, so no match is missed.
#
# When groups span few tiles, raw texts are replicated to those tiles. That would be quadratic for
# large groups just below the threshold, such as pages generated from one template. In that case,
# shingles that occur in only one text are dropped first, and texts with too few left for any match
# are pruned. A text with too few left to match a set of its own size is flagged ``aloof``. Two such
# texts are never compared, because the smaller cannot reach the overlap required by the larger. The
# remaining candidates are shuffled in packed bundles. Both strategies find the same matches.

_CANOPY = ["leader", "grade"]
# A text occupies one tile slot per this many shingles.
_SHINGLES_PER_PLACE = 512
# Shingles in more than 1 / _DENSE_FROM of the texts are counted with a dense matrix product.
_DENSE_FROM = 32
_DENSE_CELLS = 2**22
# Switch to bundles when texts would, on average, be replicated to more tiles per group than this.
_MAX_VISITS = 3


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. These bound memory use and do not affect the result."""

    bucket_postings: int = 2**19
    tile_texts: int = 1024
    bundle_bytes: int = 2**22


def find_verified_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    sizes: TaskLimits,
) -> DataFrame:
    """Verify candidates and map each non-root ``id`` to ``root``, its component's smallest id."""
    joins = BoundedJoins(members.count())
    blocks = members.where(F.col("home").isNotNull()).select(
        "id", "size", F.col("home").alias("group")
    )
    tiles = _assign_tiles(blocks, sizes.tile_texts, joins)
    # Task n compares tile n and its parent in a binary tree.
    part = F.col("part")
    self_and_children = F.array(part, 2 * part + 1, 2 * part + 2)
    target_parts = F.filter(
        self_and_children, lambda tile_idx: tile_idx < F.col("parts")
    )
    tasks = F.transform(target_parts, lambda tile_idx: F.xxhash64("group", tile_idx))
    task_rows = texts.join(joins.side(tiles), "id").select(
        F.explode(tasks).alias("task"), F.col("id").alias("component"), "text"
    )
    roots = find_connected_components(_links(task_rows, similarity))

    labelled = _with_components(
        members.join(joins.side(tiles), "id"), roots, "id", joins
    )
    unresolved = materialize(_find_unresolved_members(labelled, joins))
    if unresolved.isEmpty():
        return roots
    merged = find_connected_components(
        _find_remaining_edges(unresolved, texts, similarity, sizes, joins)
    )
    return merged.union(
        _with_components(roots, merged, "root", joins).select("id", "component")
    )


def _find_remaining_edges(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    sizes: TaskLimits,
    joins: BoundedJoins,
) -> DataFrame:
    """Run the second pass, which finds edges between the components of unresolved canopies."""
    blocking_key = F.max(F.struct("n_members", "leader"))["leader"].alias("home")
    keyed = unresolved.groupBy("id", "size", "component").agg(blocking_key)
    size = F.col("size")
    n_shareable = F.col("n_shareable")

    def build_routes(candidates: DataFrame, is_low_overlap: Column) -> DataFrame:
        grouped = _regroup_by_canopy(
            candidates.withColumn("aloof", is_low_overlap), sizes.tile_texts, joins
        )
        tiles = joins.side(_assign_tiles(grouped, sizes.tile_texts, joins))
        return _find_candidate_groups(unresolved.join(tiles, "id"), joins)

    routes = materialize(build_routes(keyed, is_low_overlap=F.lit(False)))
    (mean_fanout,) = routes.agg(
        F.try_divide(F.sum(size * routes.other_parts), F.sum(size))
    ).first()
    if (mean_fanout or 0) <= _MAX_VISITS:
        return _links(_replicate_to_tiles(routes, texts), similarity)

    def hash_shingles(chunk: pa.Array) -> pa.Array:
        hashes, lengths = similarity.sets(chunk)
        return to_list_array(hashes.view(np.int64), lengths)

    pending = texts.join(
        joins.side(unresolved.select("id").distinct()), "id", "left_semi"
    )
    shingled = pending.select(
        "id", map_texts("text", hash_shingles, "array<long>").alias("shingles")
    )
    sets = materialize(drop_singleton_shingles(shingled))
    counts = sets.select("id", F.size("shingles").cast("long").alias("n_shareable"))
    eligible = keyed.join(joins.side(counts), "id").where(
        similarity.holds(n_shareable, size, n_shareable)
    )
    routes = build_routes(
        eligible, is_low_overlap=~similarity.holds(n_shareable, size, size)
    )
    group_keys = F.xxhash64("group").alias("own"), F.xxhash64("other").alias("other")
    hashed_routes = routes.select("id", "component", "size", "part", *group_keys)
    pairs = build_bundle_pairs(
        hashed_routes.join(sets.hint("merge"), "id"), sizes.bundle_bytes
    )
    return bundle_links(pairs, similarity.needed_overlap)


def _places(tile_texts: int) -> Column:
    return F.least(F.ceil(F.col("size") / _SHINGLES_PER_PLACE), F.lit(tile_texts))


def _assign_tiles(texts: DataFrame, tile_texts: int, joins: BoundedJoins) -> DataFrame:
    """Split each ``group`` into ``parts`` tiles by total size, and hash each text to a ``part``."""
    parts = F.ceil(F.sum(_places(tile_texts)) / tile_texts).alias("parts")
    sized = joins.by_group(texts, texts.groupBy("group").agg(parts), "group")
    part = F.pmod(F.xxhash64("id"), "parts").alias("part")
    return materialize(sized.select("id", "group", "parts", part))


def _with_components(
    df: DataFrame, roots: DataFrame, key: str, joins: BoundedJoins
) -> DataFrame:
    """Add a ``component`` column with the root of the id in ``key``, defaulting to that id."""
    joined = df.join(joins.side(roots.toDF(key, "component")), key, "left")
    return joined.withColumn("component", F.coalesce("component", key))


def _find_unresolved_members(members: DataFrame, joins: BoundedJoins) -> DataFrame:
    """Return the members of probed canopies that span multiple tiles and multiple components."""
    spans_components = F.min("component") < F.max("component")
    spans_tiles = (F.min("group") < F.max("group")) | (F.min("part") < F.max("part"))
    canopies = members.groupBy(_CANOPY).agg(
        F.count("*").alias("n_members"),
        (F.bool_or("probes") & spans_components & spans_tiles).alias("is_open"),
    )
    unresolved = joins.by_group(members, canopies.where(F.col("is_open")), *_CANOPY)
    return unresolved.select(*_CANOPY, "n_members", "id", "size", "probes", "component")


def _regroup_by_canopy(
    candidates: DataFrame, tile_texts: int, joins: BoundedJoins
) -> DataFrame:
    """Group texts by their largest canopy and the low-overlap flag ``aloof``.

    A large component within such a group gets its own group, identified by ``whole``.
    """
    texts = materialize(candidates)
    is_large = (2 * F.sum(_places(tile_texts)) > tile_texts).alias("is_large")
    keys = ["home", "component"]
    sized = joins.by_group(texts, texts.groupBy(keys).agg(is_large), *keys)
    large_component = F.when(F.col("is_large"), F.col("component")).alias("whole")
    return sized.withColumn("group", F.struct("home", "aloof", large_component))


def _find_candidate_groups(members: DataFrame, joins: BoundedJoins) -> DataFrame:
    """Return one row per text and ``other`` group that may hold a match from another component."""
    canopy_groups = members.groupBy(*_CANOPY, "group", "parts").agg(F.bool_or("probes"))
    others = canopy_groups.toDF(*_CANOPY, "other", "other_parts", "other_probes")
    is_probed = F.col("probes") | F.col("other_probes")
    may_differ = F.coalesce(F.col("group.whole") != F.col("other.whole"), F.lit(True))
    may_match = ~(F.col("group.aloof") & F.col("other.aloof"))
    candidates = joins.by_group(members, others, *_CANOPY).where(
        is_probed & may_differ & may_match
    )
    routes = candidates.select(
        "id", "component", "size", "group", "part", "other", "other_parts"
    )
    return routes.distinct()


def _replicate_to_tiles(routes: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each text to every tile of its candidate groups."""
    replicas = routes.join(texts.hint("merge"), "id").withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
    )
    tile_pair = F.array(F.xxhash64("group", "part"), F.xxhash64("other", "other_part"))
    return replicas.select(
        F.xxhash64(F.sort_array(tile_pair)).alias("task"), "component", "text"
    )


def _links(visits: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare ``task, component, text`` rows per task and return edges that span the matches."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[part]
            for batch in batches
            for part in text_batch_slices(batch["text"])
        )
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        edges = [np.empty((2, 0), np.int64)]
        for _, task_rows in groupby(rows, itemgetter(0)):
            _, ids, task_texts = zip(*task_rows)
            if len(ids) > 1:
                roots = _find_local_components(
                    similarity.sets(pa.array(task_texts)), similarity
                )
                edges.append(np.array([ids, np.take(ids, roots)]))
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["id", "root"])

    sorted_by_task = visits.repartition("task").sortWithinPartitions("task")
    return sorted_by_task.mapInArrow(verify, "id long, root long")


def _find_local_components(
    sets: ShingleSets, similarity: SimilarityConfig
) -> np.ndarray:
    """Label each set with the smallest index in its component, using breadth-first search."""
    overlap = _intersection_sizes(sets)
    roots = np.full(len(sets.sizes), -1)
    for start in range(len(roots)):
        if roots[start] < 0:
            roots[start], queue = start, [start]
            for node in queue:
                is_match = similarity.holds(
                    overlap[node].astype(np.int64), sets.sizes[node], sets.sizes
                )
                unvisited = np.flatnonzero(is_match & (roots < 0))
                roots[unvisited] = start
                queue.extend(unvisited.tolist())
    return roots


def _intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    n_sets = len(sets.sizes)
    order = np.argsort(sets.hashes)
    text_idx = sets.owners[order]
    doc_freq = find_runs(sets.hashes[order])[1]
    shingle_idx, positions = expand_runs(doc_freq)
    is_common = doc_freq > max(1, n_sets // _DENSE_FROM)

    overlap = np.zeros((n_sets, n_sets), np.int32)
    active = np.flatnonzero(~is_common[shingle_idx])
    lag = 1
    while len(active := active[positions[active] >= lag]):
        np.add.at(
            overlap.ravel(),
            text_idx[active] * n_sets + text_idx[active - lag],
            np.int32(1),
        )
        lag += 1
    overlap += overlap.T

    rows = text_idx[is_common[shingle_idx]]
    columns = expand_runs(doc_freq[is_common])[0]
    n_columns = int(is_common.sum())
    width = max(_DENSE_CELLS // n_sets, 1)
    for start in range(0, n_columns, width):
        span = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((n_sets, min(width, n_columns - start)), np.float32)
        incidence[rows[span], columns[span] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
    return overlap


# Near-duplicate grouping and removal, using an exact Jaccard self-join on word shingles.


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskLimits = TaskLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its component.

    Text is split on ASCII whitespace and A-Z is lower-cased. Shingles are compared by 64-bit hash.
    A text shorter than a shingle yields a single shingle; a null or blank text yields none and
    matches nothing. Rows with a null id are dropped, and duplicate ids keep the row whose text
    sorts last. Texts are never truncated, and the similarity threshold is inclusive.
    """
    unique_docs = _deduplicate_by_id(docs.dropna(subset=doc_id), doc_id, text)
    summaries, duplicates = _run_similarity_join(
        unique_docs.select(doc_id, text), similarity, sizes
    )
    return summaries.join(
        BoundedJoins(duplicates.count()).side(duplicates), "id", "left"
    ).select(
        F.col("id").alias(doc_id),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskLimits = TaskLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_duplicate_groups`.

    Retained rows are unchanged. Documents with no words and rows with a null id are all kept.
    Duplicate ids are reduced to one row.
    """
    unique_docs = _deduplicate_by_id(docs.dropna(subset=doc_id), doc_id, text)
    _, duplicates = _run_similarity_join(
        unique_docs.select(doc_id, text), similarity, sizes
    )
    drop_ids = BoundedJoins(duplicates.count()).side(
        duplicates.select(F.col("id").alias(doc_id))
    )
    deduplicated = unique_docs.join(
        drop_ids, unique_docs[doc_id] == drop_ids[doc_id], "left_anti"
    )
    return deduplicated.union(docs.where(F.col(doc_id).isNull()))


def _run_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, sizes: TaskLimits
) -> tuple[DataFrame, DataFrame]:
    """Self-join (id, text) rows, returning all summaries and each duplicate's ``id, root``."""
    add_package_to_worker_path()
    texts = docs.select(
        docs[0].cast("long").alias("id"), whole_text(docs[1]).alias("text")
    )
    summaries = materialize(summarize_shingle_sets(texts, similarity))
    index = SegmentIndex.plan(texts, similarity, sizes.bucket_postings)
    candidates = materialize(index.screen(texts, summaries))

    joins = BoundedJoins(candidates.count())
    min_ids = candidates.groupBy("fingerprint").agg(F.min("id").alias("original"))
    with_canonical = materialize(joins.by_group(candidates, min_ids, "fingerprint"))
    canonical = with_canonical.where(F.col("id") == F.col("original"))
    canonical_ids = BoundedJoins(canonical.count()).side(canonical.select("id"))
    canonical_texts = materialize(texts.join(canonical_ids, "id", "left_semi"))
    members = materialize(index.canopies(canonical_texts, canonical))
    roots = find_verified_components(members, canonical_texts, similarity, sizes)

    labels = canonical.join(joins.side(roots), "id", "left").select("original", "root")
    labelled = joins.by_group(
        with_canonical.select("id", "original"), labels, "original"
    )
    duplicates = labelled.select(
        "id", F.coalesce("root", "original").alias("root")
    ).where(F.col("id") != F.col("root"))
    return summaries, materialize(duplicates)


def _deduplicate_by_id(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Keep one row per id. Check uniqueness first to avoid shuffling the texts unnecessarily."""
    if (
        docs.groupBy(F.col(doc_id).alias("id"))
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        return docs
    row = F.struct(*map(quoted, docs.columns))
    max_row = F.max_by(row, F.struct(text, F.xxhash64(F.to_json(row)))).alias("row")
    return materialize(
        docs.groupBy(F.col(doc_id).alias("id")).agg(max_row).select("row.*")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_duplicate_groups(docs.select("doc_id", "text"))
