"""Compare two tables as multisets of rows, shuffling only the buckets that differ.

Rows are bucketed by hash. A bucket's digest is the sum of its row hashes, so it is independent of
row order and partitioning, and can be partially aggregated before the shuffle. Buckets with equal
digests hold the same rows (collision probability 2^-126) and are filtered out in the second scan.
The savings are greatest when there are few differences relative to the number of buckets.

Comparisons are null-safe, and strings must match exactly.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from metricloom.functions.columns import quoted
from metricloom.operators.joins import salted_join
from metricloom.operators.pinned import materialize_summary
from metricloom.sources.scratch import materialize

N_BUCKETS = 2**15

# Hashes are summed in chunks small enough to avoid overflow with trillions of rows per bucket.
_CHUNK_BITS = 21


def table_diff(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str] | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Return each distinct row whose counts ``n_old`` and ``n_new`` differ, with its ``change`` type.

    The type is 'added' if ``old`` has no row with its key, 'removed' if ``new`` has none,
    'recounted' if both contain the identical row, and 'changed' otherwise. The key need not be
    unique and defaults to all columns. Adding ``n_new - n_old`` copies of each row to ``old``
    gives ``new``.
    """
    key = list(key or old.columns)
    n_old, n_new = F.col("n_old"), F.col("n_new")
    row_counts = _copies(rows_in_changed_buckets(old, new, key, n_buckets))
    keyed = materialize(row_counts.withColumn("_key", F.struct(*map(quoted, key))))
    key_presence = keyed.groupBy("_key").agg(
        F.bool_or(n_old > 0).alias("_in_old"), F.bool_or(n_new > 0).alias("_in_new")
    )
    change_type = (
        F.when(~F.col("_in_old"), "added")
        .when(~F.col("_in_new"), "removed")
        .when((n_old > 0) & (n_new > 0), "recounted")
        .otherwise("changed")
    )
    diff = salted_join(keyed.filter(n_old != n_new), key_presence, ["_key"])
    return diff.select(*map(quoted, row_counts.columns), change_type.alias("change"))


def except_rows(
    left: DataFrame,
    right: DataFrame,
    distinct: bool = False,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Return distinct rows more frequent in ``left`` than ``right``, with the excess as ``n_surplus``.

    With ``distinct``, return only rows absent from ``right``. The two modes correspond to SQL's
    EXCEPT ALL and EXCEPT, with a count in place of duplicate rows.
    """
    row_counts = _copies(rows_in_changed_buckets(left, right, left.columns, n_buckets))
    surplus = F.col("n_old") - F.col("n_new")
    surplus_rows = row_counts.filter(F.col("n_new") == 0 if distinct else surplus > 0)
    return surplus_rows.select(*map(quoted, left.columns), surplus.alias("n_surplus"))


def change_counts(diff: DataFrame) -> DataFrame:
    """Count the rows added and removed for each change type in a :func:`table_diff` result."""
    delta = F.col("n_new") - F.col("n_old")
    return diff.groupBy("change").agg(
        F.sum(F.greatest(delta, F.lit(0))).alias("n_gained"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("n_lost"),
    )


def rows_in_changed_buckets(
    old: DataFrame, new: DataFrame, key: Sequence[str], n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Return both tables' rows from key buckets whose digests differ, with an ``_is_new`` flag."""
    if dict(old.dtypes) != dict(new.dtypes):
        schema_diff = sorted(set(old.dtypes) ^ set(new.dtypes))
        raise ValueError(
            f"the tables must have the same columns and types, but differ in {schema_diff}"
        )
    flagged = (
        df.withColumn("_is_new", F.lit(is_new))
        for df, is_new in ((old, False), (new, True))
    )
    bucket = F.pmod(_hash(old, key, seed=0), n_buckets)
    combined = reduce(DataFrame.unionByName, flagged).withColumn("_bucket", bucket)

    hashes = {f"_hash{seed}": _hash(old, old.columns, seed) for seed in (1, 2)}
    chunks = [F.lit(1)] + [
        F.shiftright(name, i * _CHUNK_BITS).bitwiseAND(2**_CHUNK_BITS - 1)
        for name in hashes
        for i in range(64 // _CHUNK_BITS)
    ]
    sign = F.when(F.col("_is_new"), 1).otherwise(-1)
    differs = reduce(or_, (F.sum(sign * chunk) != 0 for chunk in chunks)).alias(
        "_differs"
    )
    digests = combined.withColumns(hashes).groupBy("_bucket").agg(differs)
    changed_buckets = materialize_summary(
        digests.filter(F.col("_differs")).select("_bucket")
    )
    return changed_buckets.join_to(combined, ["_bucket"]).drop("_bucket")


def _copies(flagged: DataFrame) -> DataFrame:
    is_new = F.col("_is_new")
    grouped = flagged.groupBy(*map(quoted, flagged.drop("_is_new").columns))
    return grouped.agg(
        F.count_if(~is_new).alias("n_old"), F.count_if(is_new).alias("n_new")
    )


def _hash(df: DataFrame, columns: Sequence[str], seed: int) -> Column:
    """Hash columns with null flags, since Spark's hashes skip nulls. Nested values hash as JSON."""
    hash_inputs = []
    for name in columns:
        value = F.col(quoted(name))
        is_atomic = isinstance(df.schema[name].dataType, AtomicType)
        hash_inputs += [value if is_atomic else F.to_json(value), value.isNull()]
    return F.xxhash64(F.lit(seed), *hash_inputs)
