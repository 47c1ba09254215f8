"""Deterministically shuffle rows into shards using a Feistel permutation of the row numbers.

Rows are numbered from 0 in key order. A seeded permutation maps each row number to a position, and
positions are assigned to shards round-robin. The permutation is computed on the fly, so a data
loader that knows the row count and the seed can map a row to its shard and slot, and back, without
a lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import quoted
from metricloom.llm.arrays import mix64
from metricloom.llm.frames import unique_column_name
from metricloom.operators.ordered import with_row_number
from metricloom.session import add_package_to_worker_path
from metricloom.sources.scratch import materialize

N_SHARDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)``.

    The network permutes a domain with an even bit width. Out-of-range results are permuted again
    until they are in range (cycle walking), which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0
    n_passes: int = 8

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(self.n_passes, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = (max(self.size - 1, 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add 0-based ``shard`` and ``slot`` (index within the shard). Shard sizes differ by at most one.

    The result depends on the rows and the seed, not on their physical layout. Null keys sort first,
    ties between keys are broken by a content hash, and duplicate rows each get their own slot.
    All of ``df`` is shuffled once, so pass only the required columns.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row_struct = F.struct(*map(quoted, df.columns))
    packed = df.select(F.struct(*key_cols).alias("key"), row_struct.alias("row"))
    numbered = with_row_number(
        packed.withColumn("tie", F.xxhash64(F.to_json("row"))), ["key", "tie"]
    )
    position_col = unique_column_name(df, "position")
    permutation = FeistelPermutation(numbered.count(), seed)
    add_package_to_worker_path()

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    shuffled = numbered.select(
        "row.*", permute(F.col("position") - 1).alias(position_col)
    )
    shard_cols = {
        "shard": (F.col(position_col) % n_shards).cast("int"),
        "slot": F.floor(F.col(position_col) / n_shards),
    }
    return shuffled.withColumns(shard_cols).drop(position_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new Parquet directory per shard, with file name order matching slot order.

    Rows are range-partitioned by shard and slot, so no task has to write a whole shard.
    """
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.mode("errorifexists").partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle into balanced shards."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    digests = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(materialize(digests), N_SHARDS).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
