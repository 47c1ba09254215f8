"""Shared fixtures for all tests."""

from tests.fixtures import empty_dir, hostile_dir, sample_dir, spark

__all__ = ["empty_dir", "hostile_dir", "sample_dir", "spark"]
