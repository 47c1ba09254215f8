"""Find heavy hitters: keys above a given share of all rows, in high-cardinality data.

Each task reduces its rows to a fixed-size frequency summary (Misra and Gries, 1982). A counter
never overestimates, and underestimates by at most the summary's ``slack``, which stays below the
task's row count divided by the number of counters. Summaries are merged by summing their counters
and slack (Agarwal et al., 2012). This yields a small set of candidate keys, which a second scan
counts exactly. Only the summaries and the candidates are shuffled.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.operators.pinned import materialize_summary
from metricloom.session import add_package_to_worker_path
from metricloom.sources.scratch import materialize

_SUMMARY_SCHEMA = """dimension string, capacity long, n_rows long, slack long,
    hashes array<long>, counts array<long>"""
# Buffer this many rows per update, so that a summary is not rebuilt for every small batch.
_BATCH_ROWS = 2**18


@dataclass
class MisraGriesSummary:
    """A Misra-Gries summary of 64-bit hashes, with at most ``capacity`` counters."""

    capacity: int
    n_rows: int = 0
    slack: int = 0
    hashes: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def add(self, new_hashes: np.ndarray) -> None:
        """Count a batch of hashes, then decrement all counters equally to stay within capacity."""
        hashes, inverse = np.unique(
            np.append(self.hashes, new_hashes), return_inverse=True
        )
        counts = np.bincount(inverse[len(self.hashes) :], minlength=len(hashes))
        counts[inverse[: len(self.hashes)]] += self.counts
        n_excess = len(counts) - self.capacity
        cutoff = (
            int(np.partition(counts, n_excess - 1)[n_excess - 1]) if n_excess > 0 else 0
        )
        self.hashes, self.counts = (
            hashes[counts > cutoff],
            counts[counts > cutoff] - cutoff,
        )
        self.n_rows += len(new_hashes)
        self.slack += cutoff


def heavy_hitters(
    df: DataFrame, members: Mapping[str, Column], share: float
) -> DataFrame:
    """Return each ``dimension`` and ``member`` above ``share`` of all rows, with exact ``n_rows``.

    ``members`` maps each dimension name to its column expression; values are returned as strings.
    The threshold is exclusive. Null is never reported as a member, but counts toward the total.
    """
    # Twice the minimum capacity leaves fewer than 2 / share candidates to verify.
    summaries = build_frequency_summaries(
        df, members, capacity=math.ceil(2 / _threshold(share))
    )
    return verify_heavy_hitters(df, members, materialize(summaries), share)


def build_frequency_summaries(
    df: DataFrame, members: Mapping[str, Column], capacity: int
) -> DataFrame:
    """Build one summary per partition and dimension, in a single scan without a shuffle.

    Summaries of different tables or days can be persisted and unioned later.
    """
    add_package_to_worker_path()
    dimensions = list(members)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = {name: MisraGriesSummary(capacity) for name in dimensions}
        for table in _coalesce_batches(batches):
            for summary, hashes in zip(summaries.values(), table.columns):
                summary.add(hashes.to_numpy())
        for name, summary in summaries.items():
            record = {"dimension": name} | asdict(summary)
            yield pa.record_batch({column: [value] for column, value in record.items()})

    hashed = df.select(
        *(F.xxhash64(value).alias(name) for name, value in members.items())
    )
    return hashed.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)


def verify_heavy_hitters(
    df: DataFrame, members: Mapping[str, Column], summaries: DataFrame, share: float
) -> DataFrame:
    """Compute :func:`heavy_hitters` from summaries that cover each row of ``df`` exactly once.

    Hash collisions can only inflate the estimates, and are resolved here by counting actual values.
    """
    threshold = _threshold(share)

    def exceeds_threshold(count: Column) -> Column:
        decimal_count, decimal_total = (
            n.cast("decimal(19, 0)") for n in (count, F.col("total"))
        )
        return (
            decimal_count * threshold.denominator > decimal_total * threshold.numerator
        )

    sums = [F.sum("n_rows").alias("total"), F.sum("slack").alias("slack")]
    totals = materialize_summary(summaries.groupBy("dimension").agg(*sums))
    if not totals.rows.filter(exceeds_threshold(F.col("slack"))).isEmpty():
        raise ValueError(
            f"the summaries have too few counters to find a share of {share}"
        )
    merged = (
        summaries.select("dimension", F.inline(F.arrays_zip("hashes", "counts")))
        .groupBy("dimension", F.col("hashes").alias("hash"))
        .agg(F.sum("counts").alias("at_least"))
    )
    upper_bound = F.col("at_least") + F.col("slack")
    candidate_rows = totals.join_to(merged, ["dimension"]).filter(
        exceeds_threshold(upper_bound)
    )
    candidates = materialize_summary(
        candidate_rows.select("dimension", "hash", "total")
    )

    member_structs = (
        F.struct(
            F.lit(name).alias("dimension"),
            F.xxhash64(value).alias("hash"),
            value.cast("string").alias("member"),
        )
        for name, value in members.items()
    )
    unpivoted = df.select(F.inline(F.array(*member_structs))).filter(
        F.col("member").isNotNull()
    )
    return (
        candidates.join_to(unpivoted, ["dimension", "hash"])
        .groupBy("dimension", "member", "total")
        .agg(F.count("*").alias("n_rows"))
        .filter(exceeds_threshold(F.col("n_rows")))
        .select(
            "dimension",
            "member",
            "n_rows",
            (F.col("n_rows") / F.col("total")).alias("share"),
        )
    )


def _threshold(share: float) -> Fraction:
    if not 0 < share < 1:
        raise ValueError("share must lie between 0 and 1")
    return Fraction(str(share))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
