"""Read and write CSV exports, handling header normalization, quoting and missing-value tokens."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from metricloom.functions.columns import quoted
from metricloom.functions.parsing import (
    is_number,
    is_integer,
    parse_as,
    parse_timestamp,
)
from metricloom.operators.pinned import materialize_summary
from metricloom.sources.quoting import check_quoting
from metricloom.sources.schemas import TEXT, Table, schema_of
from metricloom.sources.scratch import materialize

# Tokens read as null. Empty fields are always read as null.
MISSING_TOKENS = ("NA", "N/A", "NaN", "null")
UNREADABLE_COLUMN = "unreadable"

# Quotes are escaped by doubling. Backslashes, NULs and leading or trailing spaces are preserved.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Preserve microseconds; by default Spark writes only milliseconds.
_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def snake_case_names(
    headers: Sequence[str], overrides: Mapping[str, str] | None = None
) -> list[str]:
    """Lowercase the headers and replace each run of spaces with one underscore.

    ``overrides`` maps exact raw headers to column names. Name collisions raise ``ValueError``,
    because picking either header would silently mix up two columns.
    """
    overrides = overrides or {}
    names = [overrides.get(h) or re.sub(" +", "_", h.lower()) for h in headers]
    name_counts = Counter(names)
    collisions = [
        header for header, name in zip(headers, names) if name_counts[name] > 1
    ]
    if collisions:
        raise ValueError(
            f"headers {collisions} collide after renaming; add an override"
        )
    return names


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, in the dialect :func:`read_csv` expects."""
    # In a single-column table a null would be an empty line, which Spark omits, so quote it.
    null_options = {"nullValue": '""'} if len(df.columns) == 1 else {}
    options = {"header": True, **_DIALECT, **_TIMESTAMP_FORMATS, **null_options}
    df.write.mode("errorifexists").options(**options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory into the table's schema, matching columns by header.

    Unparseable values become null and their rows are kept. A missing required value, a malformed
    record or a mismatched header fails the job. Undeclared columns are ignored. Multiline CSV files
    are not splittable, so deliver a large export as many files, or pass ``multiline=False`` if no
    field contains a line break.
    """
    return read_flagged_csv(spark, path, table, missing_tokens, multiline).drop(
        UNREADABLE_COLUMN
    )


def read_flagged_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read like :func:`read_csv`, listing each row's unparseable fields in ``unreadable``."""
    raw_df = read_csv_text(spark, path, table, missing_tokens, multiline)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in table.optional
        if name not in raw_df.columns
    }
    return _parse_columns(raw_df.withColumns(missing_columns), table)


def ingest_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    output_dir: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Convert a CSV export to a typed Parquet table and write a report of parse failures.

    The stored table also lists each row's unparseable fields in its ``unreadable`` column.
    """
    flagged = read_flagged_csv(spark, path, table, missing_tokens, multiline)
    flagged.write.parquet(f"{output_dir}/{table.name}")
    stored = spark.read.parquet(f"{output_dir}/{table.name}")
    count_unreadable(stored, table).write.parquet(f"{output_dir}/unreadable_values")
    return stored.drop(UNREADABLE_COLUMN)


def count_unreadable(flagged: DataFrame, table: Table) -> DataFrame:
    """Count the parse failures flagged by :func:`read_flagged_csv` per non-string column."""
    return _count_unreadable(
        flagged, [f.name for f in table.schema if f.dataType != TEXT]
    )


def unreadable_values(df: DataFrame, table: Table) -> DataFrame:
    """Count parse failures per string column of ``df`` that ``table`` declares as another type."""
    return _count_unreadable(
        _parse_columns(df, table), _get_columns_to_parse(df, table)
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    table: Table | None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = True,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all columns as strings, with snake-case names and null for missing-value tokens."""
    raw_df = spark.read.options(**_DIALECT, multiLine=multiline).csv(path)
    headers = [
        header or "" for header in raw_df.first() or (table.columns if table else ())
    ]
    if not headers:
        raise ValueError(f"{path} has no header")
    default_overrides = table.header_overrides if table else {"": "unnamed"}
    names = snake_case_names(headers, {**default_overrides, **(overrides or {})})
    if table:
        table.require_columns(names, path)

    # With the raw headers as the schema, Spark validates every file's header against them.
    # This requires headers that are non-empty and unique ignoring case.
    spark_can_validate = all(headers) and len(
        {header.lower() for header in headers}
    ) == len(headers)
    if not spark_can_validate and len(raw_df.inputFiles()) > 1:
        _validate_headers(spark, path, headers)
    schema = schema_of(**dict.fromkeys(headers if spark_can_validate else names, TEXT))
    strict_options = {"mode": "FAILFAST", "unescapedQuoteHandling": "RAISE_ERROR"}
    reader = spark.read.schema(schema).options(
        header=True, enforceSchema=not spark_can_validate
    )
    records = (
        reader.options(**_DIALECT, **strict_options, multiLine=multiline)
        .csv(path)
        .toDF(*names)
    )
    n_empty_lines = check_quoting(spark, path, multiline)
    if len(names) == 1:
        # Spark skips empty lines, but in a single-column file each one is a null record.
        records = records.union(
            spark.range(n_empty_lines).select(F.lit(None).cast(TEXT))
        )

    # Spark validates a record's field count only when it reads every column. This always-true
    # filter references them all to prevent column pruning.
    fields = [F.col(quoted(name)) for name in names]
    unpruned = records.filter(F.length(F.coalesce(*fields, F.lit(""))) >= 0)
    null_tokens = ["", *missing_tokens]
    return unpruned.select(
        *(F.when(~field.isin(null_tokens), field) for field in fields)
    ).toDF(*names)


def _get_columns_to_parse(df: DataFrame, table: Table) -> dict[str, DataType]:
    string_columns = {field.name for field in df.schema if field.dataType == TEXT}
    return {
        f.name: f.dataType
        for f in table.schema
        if f.name in string_columns and f.dataType != TEXT
    }


def _parse_columns(df: DataFrame, table: Table) -> DataFrame:
    """Parse string columns to their declared types and list each row's unparseable fields.

    Columns of the same type are parsed as one array. With one parser per column, the generated
    method for a wide table would be too large for the JVM to compile.
    """
    target_types = _get_columns_to_parse(df, table)
    raw_values = {name: F.col(quoted(name)) for name in table.columns}
    parsed_arrays, values = {}, dict(raw_values)
    for type_index, data_type in enumerate(dict.fromkeys(target_types.values())):
        names = [name for name in target_types if target_types[name] == data_type]
        parsed_arrays[f"_parsed{type_index}"] = _parse_as_array(
            names, data_type, table.date_spellings
        )
        values |= {
            name: F.col(f"_parsed{type_index}")[i] for i, name in enumerate(names)
        }
    failed_columns = [
        F.when(raw_values[name].isNotNull() & values[name].isNull(), name)
        for name in target_types
    ]
    for name in table.required:
        actual_value = F.coalesce(raw_values[name].cast("string"), F.lit("none"))
        error_message = F.concat(
            F.lit(f"{table.name}.{name} needs a value, but has "), actual_value
        )
        values[name] = F.coalesce(values[name], F.raise_error(error_message))
    return df.withColumns(parsed_arrays).select(
        *(value.alias(name) for name, value in values.items()),
        F.concat_ws(",", *failed_columns).alias(UNREADABLE_COLUMN),
    )


def _parse_as_array(
    names: Sequence[str], data_type: DataType, date_formats: Sequence[str]
) -> Column:
    raw_values = F.array(*map(quoted, names))
    return F.transform(
        raw_values, lambda value: parse_as(value, data_type, date_formats)
    )


def _count_unreadable(flagged: DataFrame, names: Iterable[str]) -> DataFrame:
    failed_columns = F.split(UNREADABLE_COLUMN, ",")
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.array_contains(failed_columns, name)).alias("n_unreadable"),
        )
        for name in names
    ]
    # The cast sets the element schema even when there are no columns to count.
    counts_array = F.array(*counts).cast(
        "array<struct<column_name string, n_unreadable bigint>>"
    )
    failed_rows = flagged.filter(F.col(UNREADABLE_COLUMN) != "")
    return failed_rows.agg(counts_array.alias("counts")).select(F.inline("counts"))


def _validate_headers(spark: SparkSession, path: str, headers: Sequence[str]) -> None:
    """Check that every file's first record matches ``headers``, without a full scan."""
    session = spark.newSession()
    # A very high open cost puts each file in its own partition.
    session.conf.set("spark.sql.files.openCostInBytes", str(2**40))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    schema = schema_of(**{f"field{i}": TEXT for i in range(len(headers))})
    records = session.read.schema(schema).options(multiLine=True, **_DIALECT).csv(path)
    file_records = records.fillna("").select(
        F.input_file_name().alias("file"), F.array("*").alias("all")
    )
    header_rows = file_records.mapInArrow(
        lambda batches: islice(batches, 1), file_records.schema
    )
    if (
        mismatched_file := header_rows.filter(F.col("all") != F.lit(list(headers)))
        .agg(F.min("file"))
        .first()[0]
    ):
        raise ValueError(
            f"in {mismatched_file} the header does not conform to {list(headers)}"
        )


# Full-scan schema inference for CSV exports that have no declared schema.


class InferredExport(NamedTuple):
    """The export cast to its inferred schema, and an inference profile with one row per column."""

    rows: DataFrame
    profile: DataFrame


def infer_csv(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = True,
    overrides: Mapping[str, str] | None = None,
    date_spellings: Sequence[str] = (),
) -> InferredExport:
    """Read a CSV with snake-case names, inferring types from all records rather than a sample.

    A column is 'bigint' if all values are integers in range, 'double' if all are plain decimal
    numbers, and 'string' if any is non-numeric or all are null. ``n_non_numeric`` counts the values
    that prevent a numeric type. If all values match a format in ``date_spellings``, the type is
    'timestamp_ntz', or 'date' if all are at midnight. ``overrides`` maps exact raw headers to names.
    """
    raw_df = materialize(
        read_csv_text(spark, path, None, missing_tokens, multiline, overrides)
    )
    timestamp = (
        parse_timestamp("field", date_spellings) if date_spellings else F.lit(None)
    )
    fields = raw_df.select(
        F.posexplode(F.array(*map(quoted, raw_df.columns))).alias("place", "field")
    )
    count_aggs = [
        F.count("*").alias("n_rows"),
        F.count("field").alias("n_filled"),
        F.count_if(is_number("field")).alias("n_numbers"),
        F.count_if(is_integer("field")).alias("n_whole"),
        F.count(timestamp).alias("n_moments"),
        F.count_if(timestamp == timestamp.cast("date")).alias("n_dates"),
    ]
    names = F.posexplode(F.lit(raw_df.columns)).alias("place", "column_name")
    columns = spark.range(1, numPartitions=1).select(names)
    column_stats = columns.join(
        fields.groupBy("place").agg(*count_aggs), "place", "left"
    ).fillna(0)
    type_summary = column_stats.select(
        (F.col("place") + 1).alias("position"),
        "column_name",
        F.when(F.col("n_filled") == 0, "string")
        .when(F.col("n_dates") == F.col("n_filled"), "date")
        .when(F.col("n_moments") == F.col("n_filled"), "timestamp_ntz")
        .when(F.col("n_numbers") < F.col("n_filled"), "string")
        .when(F.col("n_whole") == F.col("n_filled"), "bigint")
        .otherwise("double")
        .alias("inferred_type"),
        "n_rows",
        (F.col("n_rows") - F.col("n_filled")).alias("n_missing"),
        (F.col("n_filled") - F.col("n_numbers")).alias("n_non_numeric"),
    )
    profile = materialize_summary(type_summary).rows

    def cast_column(name: str, type_name: str) -> Column:
        field = F.col(quoted(name))
        is_temporal = type_name in ("date", "timestamp_ntz")
        return (parse_timestamp(field, date_spellings) if is_temporal else field).cast(
            type_name
        )

    inferred_types = profile.select("column_name", "inferred_type").collect()
    return InferredExport(
        raw_df.withColumns({n: cast_column(n, t) for n, t in inferred_types}), profile
    )
