"""Load the declared tables from Parquet or CSV."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.columns import quoted
from metricloom.sources.csv import (
    UNREADABLE_COLUMN,
    count_unreadable,
    infer_csv,
    read_flagged_csv,
)
from metricloom.sources.files import SharedPath
from metricloom.sources.schemas import LONG, TEXT, Table, schema_of
from metricloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

# 'csv-lines' assumes that no field contains a line break, which makes files splittable.
# 'auto' resolves to 'parquet' if the path or its files end in '.parquet', and otherwise to 'csv'.
EXPORT_FORMATS = ("auto", "parquet", "csv", "csv-lines")

_UNREADABLE_REPORT = schema_of(
    table_name=TEXT, path=TEXT, column_name=TEXT, n_unreadable=LONG
)


@dataclass(frozen=True)
class LoadedExports:
    """The loaded tables by name, and a load report. A missing export yields an empty table."""

    tables: dict[str, DataFrame]
    report: DataFrame


class ExportReader:
    """Reads a job's exports and counts the CSV values that failed to parse.

    A study scans its inputs many times, so CSV is parsed once and staged in a scratch table. Pass
    ``stage=False`` if the data is scanned only once. ``header_overrides`` and ``date_spellings``
    extend those declared on the :class:`Table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        export_format: str = "auto",
        stage: bool = True,
        header_overrides: Mapping[str, str] | None = None,
        date_spellings: Sequence[str] = (),
    ):
        if export_format not in EXPORT_FORMATS:
            raise ValueError(
                f"export_format must be one of {EXPORT_FORMATS}: {export_format!r}"
            )
        self.spark = spark
        self.export_format = export_format
        self.stage = stage
        self.header_overrides = dict(header_overrides or {})
        self.date_spellings = tuple(date_spellings)
        self._multiline = export_format != "csv-lines"
        self._unreadable = [empty_table(spark, _UNREADABLE_REPORT)]

    def read(self, path: str, table: Table) -> DataFrame:
        """Read a file or directory using the table's declared schema."""
        if self._is_parquet(path):
            table.require_columns(self.spark.read.parquet(path).columns, path)
            # Spark moves partition columns to the end, so restore the declared column order.
            return (
                self.spark.read.schema(table.schema)
                .parquet(path)
                .select(*map(quoted, table.columns))
            )
        table = replace(
            table,
            header_overrides={**table.header_overrides, **self.header_overrides},
            date_spellings=table.date_spellings + self.date_spellings,
        )
        df = read_flagged_csv(self.spark, path, table, multiline=self._multiline)
        df = materialize(df) if self.stage else df
        source_columns = {"table_name": F.lit(table.name), "path": F.lit(path)}
        self._unreadable.append(count_unreadable(df, table).withColumns(source_columns))
        return df.drop(UNREADABLE_COLUMN)

    def read_undeclared(self, path: str) -> DataFrame:
        """Read an export without a declared schema, inferring column types for CSV."""
        if self._is_parquet(path):
            return self.spark.read.parquet(path)
        options = {
            "overrides": self.header_overrides,
            "date_spellings": self.date_spellings,
        }
        return infer_csv(self.spark, path, multiline=self._multiline, **options).rows

    def load_all(self, exports: Iterable[tuple[Table, str]]) -> LoadedExports:
        """Read each table from its path, tolerating missing paths. Other errors are raised."""
        tables, report_dfs = {}, []
        for table, path in exports:
            try:
                df, is_loaded = self.read(path, table), F.lit(True)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                logger.warning("export %s is absent from %s", table.name, path)
                df, is_loaded = empty_table(self.spark, table.schema), F.lit(False)
            tables[table.name] = df
            report_columns = [
                F.lit(table.name).alias("table_name"),
                is_loaded.alias("loaded"),
                F.when(is_loaded, F.count("*")).alias("n_rows"),
                F.when(is_loaded, len(df.columns)).alias("n_columns"),
            ]
            report_dfs.append(df.agg(*report_columns))
        return LoadedExports(tables, reduce(DataFrame.unionByName, report_dfs))

    def unreadable_values(self) -> DataFrame:
        """Count the unparseable values set to null, per typed column of each CSV read so far."""
        return reduce(DataFrame.unionByName, self._unreadable)

    def _is_parquet(self, path: str) -> bool:
        if self.export_format != "auto":
            return self.export_format == "parquet"
        has_parquet_suffix = path.rstrip("/").endswith(".parquet")
        return has_parquet_suffix or SharedPath(
            self.spark, path
        ).first_data_file().endswith(".parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
