"""Clean column names, types, missing values and outliers in raw tables."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from metricloom.functions.columns import (
    all_not_null,
    any_not_null,
    as_measure,
    quoted,
    stable_mean,
)
from metricloom.functions.parsing import (
    ISO_FORMATS,
    parse_date,
    parse_timestamp,
    parse_number,
)
from metricloom.operators.pinned import materialize_summary
from metricloom.operators.quantiles import quantiles
from metricloom.sources.csv import snake_case_names


class TrimResult(NamedTuple):
    """The rows retained after trimming, and the ``bound`` applied to each group.

    ``mark(df, name)`` adds a boolean column flagging the rows within bounds, without filtering.
    """

    rows: DataFrame
    bounds: DataFrame
    mark: Callable[[DataFrame, str], DataFrame]


class EntityTables(NamedTuple):
    """The parent and child tables extracted from a denormalized table."""

    parents: DataFrame
    children: DataFrame


def snake_case_columns(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename all columns to snake case, raising an error on name collisions."""
    return df.toDF(*snake_case_names(df.columns, overrides))


def to_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as numbers; anything but a plain decimal number becomes null."""
    return df.withColumns({name: parse_number(name) for name in columns})


def to_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as dates; anything but a valid YYYY-MM-DD date becomes null."""
    return df.withColumns({name: parse_date(name) for name in columns})


def parse_timestamps(
    df: DataFrame,
    column: str,
    formats: Sequence[str] = ISO_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Add ``status`` ('parsed', 'missing' or 'malformed'), ``parsed_ts`` and ``parsed_date``.

    If ``strict``, validate eagerly and raise on malformed values. Nulls are always allowed.
    """
    timestamp = parse_timestamp(column, formats)
    status = F.when(F.isnull(column), "missing").when(
        F.isnull("parsed_ts"), "malformed"
    )
    parsed = df.withColumn("parsed_ts", timestamp).select(
        *map(quoted, df.columns),
        status.otherwise("parsed").alias("status"),
        "parsed_ts",
        F.col("parsed_ts").cast("date").alias("parsed_date"),
    )
    if strict and (
        bad_row := parsed.filter(F.col("status") == "malformed").select(column).first()
    ):
        raise ValueError(
            f"{column} holds {bad_row[0]!r}, which is not spelled as {list(formats)}"
        )
    return parsed


def write_parsed_timestamps(parsed: DataFrame, output_dir: str) -> DataFrame:
    """Write the :func:`parse_timestamps` result, its malformed rows and their count to Parquet."""
    spark = parsed.sparkSession
    parsed.write.parquet(f"{output_dir}/parsed")
    stored = spark.read.parquet(f"{output_dir}/parsed")
    stored.filter(F.col("status") == "malformed").write.parquet(
        f"{output_dir}/malformed_rows"
    )
    malformed = spark.read.parquet(f"{output_dir}/malformed_rows")
    malformed.agg(F.count("*").alias("n_malformed")).write.parquet(
        f"{output_dir}/malformed_count"
    )
    return stored


def impute_group_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Impute missing values in each column with that column's group mean.

    A value stays null if the row has a null group key or its group has no non-null values.
    """
    means = [stable_mean(as_measure(name)).alias(f"_mean_{name}") for name in columns]
    group_means = materialize_summary(
        df.filter(all_not_null(by)).groupBy(*by).agg(*means)
    )
    imputed_cols = {
        name: F.coalesce(as_measure(name), f"_mean_{name}") for name in columns
    }
    joined = group_means.join_to(df, by, "left")
    return joined.withColumns(imputed_cols).select(*map(quoted, df.columns))


def trim_percentile(
    df: DataFrame,
    column: str,
    level: float = 0.99,
    floor: float | None = None,
    by: Sequence[str] = (),
) -> TrimResult:
    """Keep rows with ``floor <= value < quantile``, which also drops missing values.

    The exact quantile is computed per group over all values, including those below the floor.
    """
    bounds = materialize_summary(quantiles(df, [column], {"bound": level}, by))
    value = F.col(column)
    if by:
        group_bounds = bounds.select(*map(quoted, by), F.col("bound").alias("_bound"))
        bound = F.col("_bound")
    else:
        # Use a literal for the global bound to allow predicate pushdown to the file scan.
        bound_row = bounds.rows.first()
        group_bounds, bound = None, F.lit(bound_row["bound"] if bound_row else None)
    in_bounds = value < bound if floor is None else (value >= floor) & (value < bound)

    def flag_in_bounds(rows: DataFrame, name: str) -> DataFrame:
        with_bounds = group_bounds.join_to(rows, by, "left") if group_bounds else rows
        return with_bounds.withColumn(name, F.coalesce(in_bounds, F.lit(False))).drop(
            "_bound"
        )

    trimmed = (group_bounds.join_to(df, by) if group_bounds else df).filter(in_bounds)
    return TrimResult(
        trimmed.select(*map(quoted, df.columns)), bounds.rows, flag_in_bounds
    )


def extract_entity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select one entity's columns from a denormalized table, dropping rows where all are null."""
    return df.select(*columns).filter(any_not_null(columns))


def split_entities(
    df: DataFrame, parent_columns: Sequence[str], child_columns: Sequence[str]
) -> EntityTables:
    """Split a one-to-many join into parent and child tables, deduplicating only the parents."""
    return EntityTables(
        extract_entity(df, parent_columns).distinct(), extract_entity(df, child_columns)
    )


# Numeric downcasting: infer and apply the narrowest type that fits each column.

# Maps each integer type to the bit width of the next narrower type.
_NARROWER_BITS = {"bigint": 32, "int": 16, "smallint": 8}

FLOAT_TOLERANCE = 0.0005


def infer_narrowest_types(
    df: DataFrame, columns: Sequence[str], tolerance: float = FLOAT_TOLERANCE
) -> DataFrame:
    """Compute each column's ``n_values``, minimum, maximum and ``target_type`` in a single scan.

    A fractional column fits 'float' if casting to 32 bits introduces no error above ``tolerance``.
    """
    column_stats = []
    for name in columns:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        value = F.col(name) if is_integral else as_measure(name)
        dtype = (
            _narrowest_integer_type(value)
            if is_integral
            else _narrowest_float_type(value, tolerance)
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("n_values"),
                F.min(value).cast("double").alias("minimum"),
                F.max(value).cast("double").alias("maximum"),
                dtype.alias("target_type"),
            )
        )
    return df.agg(F.array(*column_stats).alias("findings")).select(F.inline("findings"))


def downcast(df: DataFrame, inferred_types: DataFrame) -> DataFrame:
    """Cast columns to the types from :func:`infer_narrowest_types` (one row per column)."""
    target_types = inferred_types.select("column_name", "target_type").collect()
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in target_types}
    )


def _narrowest_integer_type(value: Column) -> Column:
    # Bitwise NOT maps -128 to 127, so one comparison covers both ends of a signed range.
    magnitude = F.greatest(F.max(value), F.bitwise_not(F.min(value)))
    candidates = [
        F.when(magnitude >= 2 ** (bits - 1), name)
        for name, bits in _NARROWER_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("tinyint"))


def _narrowest_float_type(value: Column, tolerance: float) -> Column:
    max_error = F.max(F.abs(value.cast("float").cast("double") - value))
    return F.when(max_error > tolerance, "double").otherwise("float")
