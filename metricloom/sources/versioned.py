"""Versioned Parquet tables with atomic commits for incremental jobs.

Each write goes to its own directory and becomes visible only once a commit marker references it.
Readers never see partial writes, interrupted writes can be retried, and nothing is ever overwritten
or deleted. Markers are named by version alone, which provides optimistic concurrency control: if
two writers start from the same version, only one can commit.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from metricloom.sources.files import SharedPath
from metricloom.sources.tables import empty_table

_VERSION = "_version"
_IS_KEY = "is_key"


class ConcurrentWriteError(RuntimeError):
    """Another writer has committed to the table since it was opened. Reopen it and retry."""


class _Commit(NamedTuple):
    folder: str
    is_snapshot: bool
    label: str


class _CommitLog:
    """A table's commit markers. Each records a commit's data directory, snapshot flag and label."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        n_versions = sum(
            map(str.isdigit, SharedPath(spark, f"{self._path}/_commits").names())
        )
        self.commits = [
            self._parse(self._marker(version).read_text())
            for version in range(n_versions)
        ]

    def write(self, df: DataFrame, label: str, is_snapshot: bool) -> None:
        version = len(self.commits)
        entry = json.dumps([f"{version:010d}-{uuid.uuid4().hex}", is_snapshot, label])
        commit = self._parse(entry)
        df.withColumn(_VERSION, F.lit(version).cast("bigint")).write.parquet(
            commit.folder
        )
        if not self._marker(version).publish(entry):
            raise ConcurrentWriteError(
                f"another writer made version {version} of {self._path}"
            )
        self.commits.append(commit)

    def size(self, commits: Sequence[_Commit]) -> int:
        return sum(SharedPath(self._spark, commit.folder).size() for commit in commits)

    def _marker(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._path}/_commits/{version:010d}")

    def _parse(self, entry: str) -> _Commit:
        dir_name, is_snapshot, label = json.loads(entry)
        return _Commit(f"{self._path}/{dir_name}", is_snapshot, label)


class AppendTable:
    """An append-only table of labelled batches. Appends are idempotent per label."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._log = _CommitLog(spark, path)

    @property
    def labels(self) -> list[str]:
        """Labels of the committed batches, oldest first."""
        return [commit.label for commit in self._log.commits if commit.label]

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch, unless one with this label is already committed."""
        self._commit(df, label)

    def read(self) -> DataFrame:
        """Return all rows committed before the table was opened, or later through this instance."""
        return self._scan(self._log.commits).drop(_VERSION)

    def read_batches(self, *labels: str) -> DataFrame:
        """Return the rows committed under the given labels."""
        label_set = set(labels)
        return self._scan([c for c in self._log.commits if c.label in label_set]).drop(
            _VERSION
        )

    def _commit(self, df: DataFrame, label: str, is_snapshot: bool = False) -> None:
        if label not in self.labels:
            self._log.write(df.to(self.schema), label, is_snapshot)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_VERSION, LongType())])
        if not commits:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(commit.folder for commit in commits)
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key, where appends act as upserts.

    Each batch writes only its own rows, as a delta. Every ``compact_every`` batches, if the deltas
    together are at least as large as the base, the table is compacted into a snapshot from which
    later reads start. A large table is therefore rewritten only when it doubles in size.
    ``arrange`` controls how the rows of each batch and snapshot are partitioned into files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 20,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        # Parquet preserves column metadata, which lets read_current recover the key columns.
        fields = [
            StructField(f.name, f.dataType, True, {_IS_KEY: f.name in key})
            for f in schema
        ]
        super().__init__(spark, path, StructType(fields))
        self.key = list(key)
        self.compact_every = compact_every
        self.arrange = arrange

    def append(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must have unique keys. Rows with other keys are unchanged."""
        super().append(self.arrange(df), label)
        base, *deltas = self._live_commits()
        is_compaction_due = deltas and len(deltas) % self.compact_every == 0
        if is_compaction_due and self._log.size(deltas) >= self._log.size([base]):
            self.replace(self.read(), label="")

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table's contents with ``df``, unless this label is already committed."""
        self._commit(self.arrange(df), label, is_snapshot=True)

    def read(self) -> DataFrame:
        """Return the latest row per key. Only deltas are aggregated; the base is just filtered."""
        live_commits = self._live_commits()
        base_df = self._scan(live_commits[:1]).drop(_VERSION)
        if len(live_commits) <= 1:
            return base_df
        deltas_df = self._scan(live_commits[1:])
        latest = F.max_by(F.struct(*self.schema.names), _VERSION).alias("latest")
        join_condition = [
            base_df[name].eqNullSafe(deltas_df[name]) for name in self.key
        ]
        unchanged_df = base_df.join(deltas_df, join_condition, "left_anti")
        return unchanged_df.union(
            deltas_df.groupBy(*self.key).agg(latest).select("latest.*")
        )

    def read_versions(self) -> DataFrame:
        """Return the current rows and those superseded since the last snapshot, without merging."""
        return self._scan(self._live_commits()).drop(_VERSION)

    def _live_commits(self) -> list[_Commit]:
        snapshot_versions = [
            version for version, c in enumerate(self._log.commits) if c.is_snapshot
        ]
        return self._log.commits[max(snapshot_versions, default=0) :]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the :class:`KeyedTable` at ``path``. Safe to call during writes."""
    commits = _CommitLog(spark, path).commits
    if not commits:
        raise FileNotFoundError(f"nothing has been committed to {path}")
    schema = spark.read.parquet(commits[-1].folder).drop(_VERSION).schema
    return KeyedTable(
        spark, path, schema, [f.name for f in schema if f.metadata[_IS_KEY]]
    ).read()
