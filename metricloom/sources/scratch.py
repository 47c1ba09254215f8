"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from metricloom.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_TABLES: ContextVar[list[SharedPath] | None] = ContextVar(
    "working_tables", default=None
)


def configure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, and set it on the SparkContext if unset.

    Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="metricloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{configure_checkpoint_dir(spark).rstrip('/')}/metricloom/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so repeated scans do not recompute it.

    Later scans benefit from column pruning, and Spark plans joins from the table's actual size.
    This call creates the table's directory, which is deleted when the application exits. Unless
    ``lasting`` is set, it is deleted earlier, when an enclosing :func:`working_tables` block exits.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    table_dir = SharedPath(df.sparkSession, path)
    tracked_dirs = _SCRATCH_TABLES.get()
    table_dir.remove_at_exit()
    if tracked_dirs is not None and not lasting:
        tracked_dirs.append(table_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[None]:
    """Track the scratch tables that this thread creates in the block, and delete them on exit.

    A long job then retains only one step's scratch tables at a time. The step must write its result
    before the block exits.
    """
    tracked_dirs: list[SharedPath] = []
    token = _SCRATCH_TABLES.set(tracked_dirs)
    try:
        yield
    finally:
        _SCRATCH_TABLES.reset(token)
        for table_dir in tracked_dirs:
            table_dir.remove()
