"""Prefilter a large table to the rows whose key may exist in another table, without shuffling it.

The other table's keys are stored in a fixed-size blocked Bloom filter (Putze et al., 2007). The
high bits of a key's hash select its word, so the occupied words also show which hash ranges occur.
Those ranges are pushed down to the scan, which enables file skipping on tables clustered by hash.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.sources.scratch import materialize

_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over 64-bit hashes: false positives are possible, false negatives are not."""

    words: DataFrame
    ranges: list[tuple[int, int]]
    shift: int

    @classmethod
    def of(
        cls, df: DataFrame, key_hash: Column, word_bits: int = 20, n_ranges: int = 64
    ) -> "KeyFilter":
        """Build a filter with at most ``2 ** word_bits`` words and ``n_ranges`` hash ranges.

        With ten keys per word, the false positive rate is about 1 in 16.
        """
        shift = 64 - word_bits
        hashes = df.select(key_hash.alias("hash")).dropna()
        by_word = hashes.groupBy(F.shiftright("hash", shift).alias("word"))
        words = materialize(by_word.agg(F.bit_or(_bit_mask(hashes.hash)).alias("bits")))
        occupied_words = np.sort(words.select("word").toArrow()["word"].to_numpy())
        widest_gaps = np.argsort(-np.diff(occupied_words), kind="stable")[
            : n_ranges - 1
        ]
        runs = [
            run
            for run in np.split(occupied_words, np.sort(widest_gaps) + 1)
            if len(run)
        ]
        ranges = [
            (int(run[0]) << shift, ((int(run[-1]) + 1) << shift) - 1) for run in runs
        ]
        return cls(words, ranges, shift)

    def narrow(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Keep the rows whose hash may be in the filter, including null (unknown) hashes."""
        in_range = reduce(
            operator.or_,
            (key_hash.between(*bounds) for bounds in self.ranges),
            key_hash.isNull(),
        )
        rows = df.filter(in_range).select(
            F.struct("*").alias("row"), key_hash.alias("hash")
        )
        probes = rows.withColumn("word", F.shiftright("hash", self.shift))
        mask = _bit_mask(rows.hash)
        might_contain = rows.hash.isNull() | (F.col("bits").bitwiseAND(mask) == mask)
        joined = probes.join(F.broadcast(self.words), "word", "left")
        return joined.filter(might_contain).select("row.*")


def _bit_mask(key_hash: Column) -> Column:
    """Return the bits that a hash sets in its word, using six low hash bits per position."""
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
