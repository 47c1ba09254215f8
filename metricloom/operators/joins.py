"""Joins, join key audits, key set overlaps and hierarchy traversal.

A side is broadcast only if its measured size allows. Otherwise both are shuffled, and adaptive
query execution (AQE) splits skewed partitions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.columns import quoted
from metricloom.operators.ordered import (
    PARTS_PER_SLICE,
    SAMPLED_PER_PART,
    estimate_partition_count,
)
from metricloom.operators.pinned import materialize_summary
from metricloom.sources.scratch import materialize


def left_join_one_to_many(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Perform a one-to-many left join, keeping both join keys and suffixing shared column names.

    Spark cannot split a hot key on the right of a left join, but it can in an inner join. The
    result is therefore built as an inner join, unioned with the unmatched left rows.
    """
    shared_cols = set(left.columns) & set(right.columns)
    left_names, right_names = (
        {name: name + suffix for name in shared_cols} for suffix in suffixes
    )
    left = left.withColumnsRenamed(left_names)
    right = right.withColumnsRenamed(right_names)
    right_key = right_names.get(right_on, right_on)
    join_condition = F.col(left_names.get(left_on, left_on)) == F.col(right_key)
    unmatched = left.join(
        right.select(right_key).distinct(), join_condition, "left_anti"
    )
    return left.join(right, join_condition).unionByName(
        unmatched, allowMissingColumns=True
    )


def salted_join(
    details: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted 'inner' or 'left' join to a table of any size with few rows per key.

    Hot keys are detected from a sample of ``details``. Only their ``summary`` rows are replicated,
    in proportion to each key's frequency. Sampling never affects the result.
    """
    sample_size = estimate_partition_count(details) * PARTS_PER_SLICE * SAMPLED_PER_PART
    sample = details.sample(min(sample_size / max(details.count(), 1), 1.0), seed=0)
    n_salts = F.ceil(F.count("*") / SAMPLED_PER_PART).cast("int").alias("_n_salts")
    hot_keys = materialize_summary(
        sample.groupBy(*map(quoted, on)).agg(n_salts).filter(F.col("_n_salts") > 1)
    )
    # Null keys never match, but a left join still shuffles their rows, so salt them too.
    key = F.struct(*map(quoted, on)).alias("_hot_key")
    salted, replicated = (
        hot_keys.select(key, "_n_salts").join_to(
            df.select("*", key), ["_hot_key"], "left"
        )
        for df in (details, summary)
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    temp_cols = ("_hot_key", "_n_salts")
    salted = salted.withColumn("_salt", F.spark_partition_id() % n_salts).drop(
        *temp_cols
    )
    replicated = replicated.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(*temp_cols)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def require_disjoint_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the non-key columns of ``right``, raising ``ValueError`` if any is in ``left``."""
    right_cols = [name for name in right.columns if name not in keys]
    if shared_cols := set(right_cols) & set(left.columns):
        raise ValueError(
            f"both tables have {sorted(shared_cols)}; rename them on one side"
        )
    return right_cols


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    amount: str,
    currency: str,
    date: str,
    base: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the amount converted to the ``base`` currency at the rate for its date.

    ``rates`` has at most one row per ``date`` and ``currency``, giving the ``price`` of ``units``
    of that currency. A foreign amount without a rate yields null; rates are not forward-filled.
    """
    renames = {"date": date, "currency": currency, "price": "_price", "units": "_units"}
    quotes = materialize_summary(rates.select(*renames).toDF(*renames.values()))
    base_amount = F.try_divide(F.col(amount) * F.col("_price"), "_units")
    converted = F.when(F.col(currency) == base, F.col(amount)).otherwise(base_amount)
    return quotes.join_to(df, [date, currency], "left").select(
        *df.columns, converted.alias(output_col)
    )


def global_min(df: DataFrame, column: str) -> Column:
    """Return the column's minimum over the whole table as a scalar subquery."""
    return df.agg(F.min(column)).scalar()


def filter_first_period(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where ``column`` equals its global minimum."""
    return df.filter(F.col(column) == global_min(df, column))


def filter_to_range(
    df: DataFrame, column: str, other: DataFrame, other_column: str
) -> DataFrame:
    """Keep the rows where ``column`` is between the min and max of ``other_column``, inclusive."""
    upper_bound = other.agg(F.max(other_column)).scalar()
    return df.filter(
        F.col(column).between(global_min(other, other_column), upper_bound)
    )


def aligned_ratio(
    numerators: DataFrame,
    denominators: DataFrame,
    on: Sequence[str],
    numerator: str,
    denominator: str,
    name: str = "ratio",
) -> DataFrame:
    """Divide two series aligned by a full outer join. Unmatched keys get a null ratio."""
    joined = numerators.join(denominators, list(on), "full")
    return joined.withColumn(name, F.try_divide(numerator, denominator))


def audit_join_keys(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Report a left join's null keys, unmatched rows and output size from key counts alone."""
    left_keys = left.select(F.col(left_on).alias("key"), F.lit(True).alias("on_left"))
    right_keys = right.select(
        F.col(right_on).alias("key"), F.lit(False).alias("on_left")
    )
    tagged = left_keys.unionByName(right_keys.filter(F.col("key").isNotNull()))
    key_counts = tagged.groupBy("key").agg(
        F.count_if("on_left").alias("n_left"),
        F.count_if(~F.col("on_left")).alias("n_right"),
    )
    return key_counts.agg(
        F.sum("n_left").alias("left_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("n_left"))).alias("left_null"),
        F.sum(F.when(F.col("n_right") == 0, F.col("n_left"))).alias("left_unmatched"),
        F.count(F.when(F.col("n_left") > 0, F.col("key"))).alias("left_keys"),
        F.count_if(F.col("n_right") > 0).alias("right_keys"),
        F.count_if((F.col("n_left") > 0) & (F.col("n_right") > 0)).alias("shared_keys"),
        F.sum(F.col("n_left") * F.greatest("n_right", F.lit(1))).alias("joined_rows"),
    ).fillna(0)


# Exact overlaps between a few sets of keys.


def intersection_sizes(
    members: DataFrame, key: str, label: str, sets: Sequence[str]
) -> DataFrame:
    """Return one row counting the distinct non-null keys in every intersection of ``sets``.

    Each row of ``members`` assigns its ``key`` to the set named by its ``label``. Output columns
    are named 'a', 'b', 'a&b' and so on. All counts come from one shuffle by key, without a join.
    """
    bits = {name: 1 << i for i, name in enumerate(sets)}
    bit = F.coalesce(
        *(F.when(F.col(label) == name, value) for name, value in bits.items())
    )
    valid_members = members.filter(F.col(key).isNotNull()).filter(
        F.col(label).isin(*sets)
    )
    memberships = valid_members.groupBy(key).agg(F.bit_or(bit).alias("_sets"))
    masks = {
        "&".join(subset): sum(bits[name] for name in subset)
        for size in range(1, len(sets) + 1)
        for subset in combinations(sets, size)
    }
    sizes = [
        F.count_if(F.col("_sets").bitwiseAND(mask) == mask).alias(name)
        for name, mask in masks.items()
    ]
    return memberships.agg(*sizes)


def key_overlap(
    members: DataFrame, key: str, label: str, sets: Sequence[str]
) -> DataFrame:
    """Unpivot :func:`intersection_sizes` and add each size as a share of the first set."""
    sizes = intersection_sizes(members, key, label, sets)
    with_base = sizes.withColumn("_base", F.col(quoted(sets[0])))
    rows = with_base.unpivot(
        "_base", [quoted(c) for c in sizes.columns], "set_name", "n_keys"
    )
    return rows.select(
        "set_name", "n_keys", F.try_divide("n_keys", "_base").alias("share_of_base")
    )


def shared_keys(
    sets: Mapping[str, DataFrame], key: str, entity: str, at_least: int
) -> DataFrame:
    """Return the non-null keys that occur in ``at_least`` or more of the named tables.

    ``in_<name>`` flags whether a table contains the key, and ``n_<name>`` counts the key's distinct
    non-null ``entity`` values in that table. Requiring all tables gives their intersection.
    """
    labelled = [
        df.select(F.lit(name).alias("_set"), key, entity) for name, df in sets.items()
    ]
    members = reduce(DataFrame.unionByName, labelled)
    distinct_members = members.filter(F.col(key).isNotNull()).distinct()
    is_in = {name: F.col("_set") == name for name in sets}
    flags = [F.bool_or(is_in[name]).alias(f"in_{name}") for name in sets]
    counts = [
        F.count(F.when(is_in[name], F.col(entity))).alias(f"n_{name}") for name in sets
    ]
    n_sets = sum(F.col(quoted(f"in_{name}")).cast("int") for name in sets)
    return distinct_members.groupBy(key).agg(*flags, *counts).filter(n_sets >= at_least)


# Parent-child hierarchy traversal.


def find_roots(edges: DataFrame, child: str, parent: str) -> DataFrame:
    """Add each child's ``root`` and ``depth``, given edges with one non-null parent per child.

    If the path leads into a cycle, both are null and ``reaches_cycle`` is true.

    Uses pointer jumping: each iteration advances to the ancestor's furthest known ancestor, which
    doubles the resolved depth, so a path of a million edges takes twenty iterations. Depths are
    contiguous, so once an iteration resolves no nodes, all remaining nodes lead into cycles.
    """
    initial_cols = [
        F.col(child).alias("node"),
        F.col(parent).alias("parent"),
        F.col(parent).alias("ancestor"),
        F.lit(1).cast("bigint").alias("depth"),
    ]
    pending = materialize(edges.select(*initial_cols, F.lit(False).alias("done")))
    resolved = []
    while True:
        updated = materialize(
            _jump_pointers(pending, reduce(DataFrame.unionByName, [pending, *resolved]))
        )
        newly_resolved = updated.filter(F.col("done"))
        pending = updated.filter(~F.col("done"))
        if newly_resolved.isEmpty():
            break
        resolved.append(newly_resolved)
    return reduce(DataFrame.unionByName, [pending, *resolved]).select(
        F.col("node").alias(child),
        F.col("parent").alias(parent),
        F.when(F.col("done"), F.col("ancestor")).alias("root"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        (~F.col("done")).alias("reaches_cycle"),
    )


def _jump_pointers(pending: DataFrame, known: DataFrame) -> DataFrame:
    ancestor_lookup = known.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("further"),
        F.col("depth").alias("extra"),
        F.col("done").alias("at_root"),
    )
    return pending.join(ancestor_lookup, "ancestor", "left").select(
        "node",
        "parent",
        F.coalesce("further", "ancestor").alias("ancestor"),
        (F.col("depth") + F.coalesce("extra", F.lit(0))).alias("depth"),
        F.coalesce("at_root", F.lit(True)).alias("done"),
    )
