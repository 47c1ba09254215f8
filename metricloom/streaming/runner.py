"""Read incoming files as a stream, and commit each micro-batch to a table exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metricloom.sources.files import SharedPath
from metricloom.sources.schemas import Table
from metricloom.sources.versioned import KeyedTable

BATCH_BYTES_SETTING = "spark.metricloom.streaming.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30

# State is never evicted, so it would outgrow the default on-heap state store. These settings use
# RocksDB with changelog checkpointing, so a batch saves only its changes, and disable row counting.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


class StreamSink(Protocol):
    """A streaming sink that tracks its committed batches."""

    path: str

    @property
    def labels(self) -> list[str]: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and its sink table."""

    query: StreamingQuery
    table: StreamSink

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, and return the table's rows."""
        self.query.awaitTermination()
        return self.table.read()


def read_parquet_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream the Parquet files at ``path``, splitting any backlog into size-limited batches."""
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    if SharedPath(spark, path).is_file():
        # Spark streams only from directories and glob patterns, so match the file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def start_stream(
    stream_df: DataFrame,
    commit: Callable[[DataFrame, str], None],
    sink: StreamSink,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamJob:
    """Pass each micro-batch to ``commit``, whose last step must commit the batch label to ``sink``.

    The label stays the same if the batch is replayed after a failure. With a trigger ``interval``
    such as '5 minutes' the query runs until stopped; without one it processes the available files
    and terminates. Spark cannot prune columns through ``commit``, so select those it needs first.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_committed = len(sink.labels)
        if batch_id == n_committed:
            commit(batch_df, f"batch-{batch_id}")
        elif batch_id == n_committed - 1:
            # Already committed, but the batch must be evaluated for Spark to checkpoint its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{sink.path} has {n_committed} batches but was sent batch {batch_id}"
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return StreamJob(writer.start(checkpointLocation=f"{sink.path}/_checkpoint"), sink)


def start_upserts(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    path: str,
    interval: str | None = None,
) -> StreamJob:
    """Upsert a streaming aggregation into the table at ``path``, writing only the changed rows."""
    spark = aggregated_df.sparkSession
    table = KeyedTable(spark, path, aggregated_df.schema, key_columns)
    with _use_rocksdb_state_store(spark):
        return start_stream(aggregated_df, table.append, table, interval, "update")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that the session has not already set.

    A query copies the configuration when it starts, so the session can be restored afterwards.
    """
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
