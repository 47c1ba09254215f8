"""Spark session defaults and PYTHONPATH setup for Python workers."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

# Performance tuning only; the library works in any session without these settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A study runs hundreds of small stages, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def add_package_to_worker_path() -> None:
    """Add the package's location on the driver to the PYTHONPATH of local Python workers.

    Remote workers need the package installed, or submitted with ``--py-files``.
    """
    environment = SparkSession.active().sparkContext.environment
    import_root = str(Path(__file__).resolve().parent.parent)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])
