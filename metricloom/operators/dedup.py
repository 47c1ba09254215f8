"""Find and remove duplicates. Keys are compared with null-safe equality.

Everything except :func:`find_duplicate_rows` is a plain aggregation, so partial aggregation
collapses any number of duplicates before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, as_column, quoted
from metricloom.operators.ordered import with_sequence
from metricloom.sources.scratch import materialize


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def group_by_hashed_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys``, prepending their hash if the key is composite.

    Spark uses sort-based aggregation for strings, which is fastest with a high-cardinality first key.
    """
    quoted_keys = [quoted(key) for key in keys]
    hash_prefix = [F.hash(*quoted_keys).alias("_hash")] if len(keys) > 1 else []
    return df.groupBy(*hash_prefix, *quoted_keys)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: ColumnOrName) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order_by``.

    ``order_by`` must never be null and should be unique within each key. To order by multiple or
    nullable columns, build it with :func:`metricloom.functions.columns.sort_key`.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    if not non_key_cols:
        return df.distinct()
    first_values = [
        F.min_by(quoted(name), "_order").alias(name) for name in non_key_cols
    ]
    with_order = df.withColumn("_order", as_column(order_by))
    return (
        group_by_hashed_keys(with_order, keys)
        .agg(*first_values)
        .select(*map(quoted, df.columns))
    )


def dedup_ignoring_id(
    df: DataFrame, row_id: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the row with the smallest id.

    ``count_as`` names an optional column for the number of input rows behind each output row.
    """
    grouped = group_by_hashed_keys(df, [name for name in df.columns if name != row_id])
    deduped = grouped.agg(
        F.min(quoted(row_id)).alias(row_id), F.count("*").alias("_copies")
    )
    count_cols = [F.col("_copies").alias(count_as)] if count_as else []
    return deduped.select(*map(quoted, df.columns), *count_cols)


def dedup_normalized(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Lowercase the string keys, then keep the first row for each key."""
    return keep_first(
        df.withColumns({key: F.lower(key) for key in keys}), keys, order_by
    )


def duplicate_counts(
    df: DataFrame, keys: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Return one row of ``n_rows, n_keys, n_repeated_keys, n_surplus``. Keys default to all columns."""
    key_counts = df.groupBy(*(keys or map(quoted, df.columns))).agg(
        F.count("*").alias("_copies")
    )
    return key_counts.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("_copies") > 1).alias("n_repeated_keys"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("n_surplus"),
    )


def count_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the exact duplicate rows in each table."""
    table_counts = [
        duplicate_counts(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, table_counts)


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[ColumnOrName], row_id: str
) -> DataFrame:
    """Return all but the first row of each key, with ``kept_id`` and ``copy_no`` (starting at 2).

    Candidate duplicates are found by aggregating key hashes, and only those rows are numbered.
    """
    key_columns = {f"_key{i}": as_column(key) for i, key in enumerate(keys)}
    keyed = df.withColumns(key_columns).withColumn("_hash", F.xxhash64(*key_columns))
    duplicate_hashes = keyed.groupBy("_hash").count().filter(F.col("count") > 1)
    candidates = materialize(
        keyed.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")
    )
    numbered = with_sequence(candidates, list(key_columns), [row_id])
    return numbered.filter(F.col("sequence_no") > 1).select(
        *df.columns,
        F.col("first_row")[row_id].alias("kept_id"),
        F.col("sequence_no").alias("copy_no"),
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Raise :class:`DuplicateKeyError` if any key is duplicated; otherwise return ``df``."""
    duplicate = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"{list(keys)} must be unique, but found {duplicate.asDict()}"
        )
    return df
