"""Operators that prepare a text corpus for training language models.

All operators accept empty DataFrames and extra columns. Output columns overwrite any input columns
with the same name.
"""
