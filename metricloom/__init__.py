"""Product and business analytics on Apache Spark: cleaning, metrics, experiments and tests."""

__version__ = "0.1.0"
